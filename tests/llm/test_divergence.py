"""Source divergence against a plain restatement in exact integers."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelcast.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = TERM.findall((text or "").translate(SMALL))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, found in docs.items():
        kept = [w for w, n in found.items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // total for w in kept}

        sources = {s: shares(c) for (k, s), c in uses.items() if k == lang}
        everywhere = shares(sum((c for (k, _), c in uses.items() if k == lang), Counter()))
        for s, own in sources.items():
            pairs = [(sum(abs(own[w] - other[w]) for w in kept), o) for o, other in sources.items() if o != s]
            words = [(own[w] - everywhere[w], w) for w in kept if uses[lang, s][w] and own[w] > everywhere[w]]
            for part, items, most in (("pair", pairs, None), ("term", words, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("blocks", [(32, 1 << 14, 400_000), (2, 5, 10)])
def test_divergence_equals_exact_integers(spark, monkeypatch, blocks):
    for name, value in zip(("SOURCES_PER_BLOCK", "TERMS_PER_BLOCK", "TERMS_HELD"), blocks):
        monkeypatch.setattr(divergence, name, value)
    rng = np.random.default_rng(3)
    words = [f"w{chr(97 + i % 26)}{'é' * (i // 26)}" for i in range(60)] + ["THE", "İx", "a1b"]
    rows = [(f"l{i % 2}", f"s{int(rng.integers(0, 7))}", " ".join(rng.choice(words, int(rng.integers(1, 60)))))
            for i in range(150)]
    rows += [rows[0], (None, None, None), ("l0", "silent", ""), ("l0", None, "12 ,"), ("l2", "a", "x"),
             ("l2", "b", None), ("l1", "s1", "the " * 20_000)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                  "lang string, source string, text string, item string, value int")
    found = [tuple(r) for r in divergence.source_divergence(table, min_docs=8, top_terms=5).collect()]
    assert set(found) == expected(rows, 8, 5) and len(found) == len(set(found))
    assert ("l2", "a", "pair", "b", 0, 1) in found


def test_no_documents_have_no_divergence(spark):
    assert divergence.source_divergence(
        spark.createDataFrame([], "lang string, source string, text string")).count() == 0
