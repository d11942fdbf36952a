"""Benchmark decontamination: test items whose word windows occur in training texts."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, texts_of, utf8

# Lower-cases A-Z and blanks every ASCII byte that is neither a digit nor a letter.
WORDS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else
              b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
              for b in range(256))


class ItemWindows:
    """The windows of `window` consecutive words of a set of items, and which items hold them.

    An item of fewer words is one window by itself. Words are numbered; a run of a text's
    words that all occur in some item is hashed per window length, and a hash that is known
    is verified against the words themselves.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.number: dict[bytes, int] = {}
        self.items: dict[tuple, set] = defaultdict(set)
        for item, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1)
                     for w in text.translate(WORDS).split()]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.items[tuple(words[i:i + size])].add(item)
        self.items = dict(self.items)
        self.weights = np.random.default_rng(0).integers(1, 2**63, window, np.uint64) | np.uint64(1)
        self.hashes = {
            size: np.unique(np.array([w for w in self.items if len(w) == size], np.uint64)
                            @ self.weights[:size])
            for size in {len(w) for w in self.items}}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """(start, end) of every occurring window, and the items that hold one."""
        known = np.fromiter(map(self.number.get, words, [0] * len(words)), np.uint64, len(words))
        spans, found = [], set()
        for size, hashes in self.hashes.items():
            if len(words) < size:
                continue
            starts = np.ones(len(words) - size + 1, bool)
            for i in range(size):
                starts &= known[i:i + len(starts)] > 0
            at = np.flatnonzero(starts)
            if not len(at):
                continue
            sums = sum(known[at + i] * self.weights[i] for i in range(size))
            for i in at[np.isin(sums, hashes)].tolist():
                if items := self.items.get(tuple(known[i:i + size].tolist())):
                    spans.append((i, i + size))
                    found |= items
        return spans, found


def _merge(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted, non-overlapping spans as start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 10,
                  bytes_per_pass: int = 32 << 20) -> DataFrame:
    """(key, n_words, hit_words, items) for every row of `docs`.

    hit_words holds the merged word ranges [start, end, ...) that lie in an occurrence of an
    item's window; items the ids (as strings, sorted) of the items with occurring windows.
    Null texts have no words. Items without words never occur; items without an id mark
    words but are not listed; repeated items count once. The items are broadcast in groups
    of `bytes_per_pass` text bytes on average, one pass over the texts for each group, so a
    benchmark of any size fits.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, body binary, n_words long, hit_words array<int>, items array<string>"
    items = benchmark.select(F.col(item).cast("string").alias("item"), utf8(item_text).alias("body")
                             ).filter("length(body) > 0").distinct()
    size = items.agg(F.sum(F.length("body") + 64)).first()[0] or 0
    passes = max(1, -(-size // bytes_per_pass))
    rows = docs.select(key, utf8(text).alias("body"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<int>)").alias("hit_words"),
                       F.expr("cast(array() as array<string>)").alias("items"))
    for i in range(passes):
        group = items.filter(F.expr(f"pmod(xxhash64(item, body), {passes}) = {i}")).collect()
        known = docs.sparkSession.sparkContext.broadcast(
            ItemWindows([(r.item, bytes(r.body)) for r in group], window))

        def scan(batch, known=known, last=i == passes - 1):
            counts, hits, found = [], [], []
            for body, before, listed in zip(texts_of(batch.column(1)), batch.column(3),
                                            batch.column(4)):
                words = body.translate(WORDS).split()
                spans, ids = known.value.find(words)
                earlier = before.as_py()
                counts.append(len(words))
                hits.append(_merge(spans + [*zip(earlier[::2], earlier[1::2])]))
                found.append(sorted({*listed.as_py(), *ids} - {None}))
            return [batch.column(0), [None] * len(counts) if last else batch.column(1),
                    counts, hits, found]

        rows = map_batches(rows, scan, schema)
    return rows.drop("body")


def cut_words(text: bytes, ranges: list[int]) -> bytes:
    """`text` without the words in `ranges` and without what stands between them."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORDS))]
    out, kept = [], 0
    for start, end in zip(ranges[::2], ranges[1::2]):
        out.append(text[kept:words[start][0]])
        kept = words[end - 1][1]
    return b"".join(out) + text[kept:]


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    spans_only: bool = False, **options) -> DataFrame:
    """`docs` without the documents that hold benchmark text, or without those words only.

    Keys must identify documents: rows that repeat a key are judged together. Documents
    without a hit come back unchanged, null texts included.
    """
    hit = (find_overlaps(docs, benchmark, key, text, **options).filter("size(hit_words) > 0")
           .groupBy(F.col(key).alias("hit_key")).agg(F.first("hit_words").alias("hit_words")))
    same = docs[key].eqNullSafe(hit["hit_key"])
    if not spans_only:
        return docs.join(hit, same, "left_anti")

    @F.udf("binary")
    def cut(body, ranges):
        return body if ranges is None else cut_words(bytes(body), ranges)

    clean = F.when(hit["hit_words"].isNull(), docs[text]).otherwise(
        cut(utf8(docs[text]), hit["hit_words"]).cast("string"))
    return docs.join(hit, same, "left").select(
        *[clean.alias(text) if c == text else docs[c] for c in docs.columns])
