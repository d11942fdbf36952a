"""How far each source's choice of words lies from the other sources of its language."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import materialise, texts_of, utf8

# Capitals become small, small letters and all bytes beyond ASCII stay, the rest is blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
TERMS_HELD = 400_000
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 1 << 11
SCALE = 1_000_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often a term stands in a source's texts, and in how
    many of them. `docs` has lang, source and the text as UTF-8 `body`.

    A task adds up what it reads before anything is shuffled, and hands it on whenever it
    holds `TERMS_HELD` terms, so its memory does not grow with the vocabulary.
    """
    schema = "lang string, source string, term string, n long, docs long"

    def rows(tallies):
        for (lang, source), (uses, texts) in tallies.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(uses), pa.string()), pa.array([source] * len(uses), pa.string()),
                pa.array(uses, pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()),
                pa.array(map(texts.__getitem__, uses), pa.int64())], schema.replace(",", "").split()[::2])

    def count(batches):
        tallies = {}
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          texts_of(batch.column(2))):
                words = text.translate(LETTERS).split()
                uses, texts = tallies.setdefault((lang, source), (Counter(), Counter()))
                uses.update(words)
                texts.update(set(words))
            if sum(len(uses) for uses, _ in tallies.values()) > TERMS_HELD:
                yield from rows(tallies)
                tallies = {}
        yield from rows(tallies)

    return (docs.select("lang", "source", "body").mapInArrow(count, schema)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(uses: str, words: str) -> Column:
    """A term's smoothed share of a source's words, in whole billionths; decimals hold the
    products of long counts exactly."""
    return F.expr(f"1 + {SCALE}BD * cast({uses} + 5 as decimal(20,0)) div "
                  f"nullif(cast({words} as decimal(20,0)) + 5 * terms, 0)")


def _cell(cell: pa.Table) -> pa.Table:
    """What the terms of one block add to the divergence of each pair of sources in two blocks.

    Terms that neither source uses have each source's least share; `terms` counts those of the
    whole language once, in the first term block, and each term seen here corrects that.
    """
    names = cell.column("source").combine_chunks().dictionary_encode()
    source, seen = names.indices.to_numpy(), cell.column("term").is_valid().to_numpy()
    term = cell.column("term").combine_chunks().dictionary_encode().indices
    share, block = cell.column("share").to_numpy(), np.zeros(len(names.dictionary), np.int64)
    least = np.zeros(len(block), np.int64)
    least[source[~seen]], block[source] = share[~seen], cell.column("block").to_numpy()
    used = np.tile(least[:, None], (1, 1 + max(term.drop_null().to_pylist(), default=-1)))
    used[source[seen], term.drop_null().to_numpy()] = share[seen]
    low, high, terms = (cell.column(c)[0].as_py() for c in ("low", "high", "terms"))
    first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
    a, b, value = [], [], []
    for i in first:
        apart = np.abs(least[second] - least[i])
        a.append(np.full(len(second), i))
        b.append(second)
        value.append(np.abs(used[second] - used[i]).sum(axis=1) + (terms - used.shape[1]) * apart)
    a, b, value = (np.concatenate(x) for x in (a, b, value))
    if low != high:
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([value, value])
    a, b, value = a[(other := a != b)], b[other], value[other]
    return pa.table({"lang": cell.column("lang").take(pa.array(np.zeros(len(a), int))),
                     "source": names.dictionary.take(pa.array(a)), "item": names.dictionary.take(pa.array(b)),
                     "value": value})


def source_divergence(docs: DataFrame, language: str = "lang", source: str = "source",
                      text: str = "text", min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): where a language's sources differ in their words.

    Terms are runs of letters and of characters beyond ASCII, capitals A-Z made small; a
    language keeps those found in `min_docs` of its documents. Part `pair` ranks each source's
    distance to every other source of the language: the sum over kept terms of the difference
    of their shares, in billionths. Part `term` ranks the `top_terms` terms that a source uses
    more than its language does. Null languages, sources and texts count as empty ones; rows
    that repeat count again, and a language without kept terms has distances of 0.

    Terms that a source lacks have one least share, so only terms in use are shuffled. The
    pairs are summed in cells of (sources, other sources, terms), each a bounded block, and the
    cells are added up along the terms.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    texts = docs.select(blank(language).alias("lang"), blank(source).alias("source"), utf8(text).alias("body"))
    counts = count_terms(texts)
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("everywhere"))
            .filter(F.col("docs") >= min_docs).withColumnRenamed("docs", "lang_docs"))
    # Both sides read all columns of the counts, so the texts are counted and shuffled once.
    uses = materialise(counts.join(kept, ["lang", "term"]))
    languages = (uses.groupBy("lang", "term").agg(F.sum("n").alias("n"))
                 .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_words")))
    sources = materialise(
        texts.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .join(languages, "lang", "left").fillna(0)
        .withColumn("across", F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCES_PER_BLOCK))
        .withColumn("deep", F.greatest(F.ceil(F.col("terms") / TERMS_PER_BLOCK), F.lit(1))))
    shares = uses.join(sources, ["lang", "source"]).withColumn("share", _share("n", "words"))

    by_block = shares.select("lang", "source", "across", "terms", "term", "share",
                             F.expr("pmod(xxhash64(term), deep)").alias("depth"))
    least = sources.select("lang", "source", "across", "terms", F.lit(None).cast("string").alias("term"),
                           F.coalesce(_share("0", "words"), F.lit(0)).alias("share"),
                           F.explode(F.expr("sequence(0L, deep - 1)")).alias("depth"))
    cells = (by_block.union(least).withColumn("block", F.expr("pmod(xxhash64(source), across)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, across - 1)")))
             .select("lang", "source", "term", "share", "block", "depth", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), F.expr("if(depth = 0, terms, 0L)").alias("terms")))
    pairs = (cells.groupBy("lang", "low", "high", "depth")
             .applyInArrow(_cell, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    words = (shares.withColumn("value", F.col("share") - _share("everywhere", "lang_words"))
             .filter("value > 0").select("lang", "source", F.col("term").alias("item"), "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                            rank.alias("rank"))
    return ranked(pairs, "pair").union(ranked(words, "term").filter(F.col("rank") <= top_terms))
