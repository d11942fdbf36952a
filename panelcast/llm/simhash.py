"""Near-duplicate texts by SimHash, linked through a vantage-point tree in Hamming space."""

from __future__ import annotations

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, materialise, texts_of, utf8
from panelcast.llm.components import SALTS, Forest, connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(data: bytes, words_per_shingle: int) -> int:
    """64-bit fingerprint: bit i is set if it is set in over half the shingle hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = data.lower().split()
    if not words:
        return 0
    shorter = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shorter))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """(key, code) with the fingerprint of every whole text as a signed long."""
    kind = docs.schema[key].dataType.simpleString()
    return map_batches(
        docs.select(key, utf8(text).alias("body")),
        lambda b: [b.column(0), [simhash(t, words_per_shingle) for t in texts_of(b.column(1))]],
        f"`{key}` {kind}, code long")


class VantageTree:
    """A balanced vantage-point tree whose nodes of one level share their vantage point.

    A code's path holds, per level, whether it lies farther from the level's vantage point
    than the median. By the triangle inequality two codes within `radius` bits differ by at
    most `radius` in each distance, so a code need only visit the other side of a level
    where the median lies that close. Of the two visits that would find a pair, only the
    one towards the higher leaf is made.
    """

    def __init__(self, levels: int, radius: int):
        self.points = np.random.default_rng(HASH_SEED).integers(0, 2**64, levels, np.uint64)
        self.radius, self.medians = radius, np.zeros(levels, np.int64)

    def distances(self, codes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(codes.view(np.uint64)[:, None] ^ self.points).astype(np.int64)

    def fit(self, codes: DataFrame, total: int) -> None:
        """Take each level's median from the counts of all codes per distance."""
        def count(batch):
            far = self.distances(batch.column("code").to_numpy())
            level, bits = np.nonzero(tallies := np.array(
                [np.bincount(d, minlength=65) for d in far.T]).reshape(-1, 65))
            return [level, bits, tallies[level, bits]]

        rows = (map_batches(codes.select("code"), count, "level int, bits int, n long")
                .groupBy("level", "bits").agg(F.sum("n").alias("n")).collect())
        tallies = np.zeros((len(self.points), 65), np.int64)
        for r in rows:
            tallies[r.level, r.bits] = r.n
        self.medians = (tallies.cumsum(axis=1) * 2 < total).sum(axis=1)

    def visits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, home): every leaf that each code is stored in or has to query."""
        far = self.distances(codes)
        side = far > self.medians
        near = np.where(side, far - self.radius <= self.medians, far + self.radius > self.medians)
        row, leaf = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        home = leaf
        for i in range(len(self.points)):
            home = 2 * home + side[:, i]
            both = near[row, i]
            own = 2 * leaf + side[row, i]
            row, leaf = np.concatenate([row, row[both]]), np.concatenate([own, own[both] ^ 1])
            ahead = leaf >= home[row]
            row, leaf = row[ahead], leaf[ahead]
        return row, leaf, leaf == home[row]


def _link_leaf(queries: np.ndarray, stored: np.ndarray, radius: int, forest: Forest) -> None:
    step = max(1, (1 << 22) // max(1, len(stored)))
    for i in range(0, len(queries), step):
        near = np.bitwise_count(queries[i:i + step, None] ^ stored) <= radius
        a, b = np.nonzero(near)
        forest.link(a + i, b + len(queries))


def near_codes(codes: DataFrame, max_bits: int, leaf_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all codes within `max_bits` of each other.

    `codes` has one row per distinct fingerprint: node (long), code (long). Leaves that
    hold more than `leaf_rows` codes are cut into blocks, and every block of queries meets
    every block of stored codes, so no task's memory grows with a dense region. A task
    returns the links of a spanning forest of what it found, never all pairs of a group.
    """
    total = codes.count()
    levels = max(0, math.ceil(math.log2(max(total, 1) / leaf_rows)))
    tree = VantageTree(levels, max_bits)
    if levels:
        tree.fit(codes, total)

    def place(batch):
        node, code = (batch.column(i).to_numpy() for i in (0, 1))
        row, leaf, home = tree.visits(code)
        return [node[row], code[row], leaf, home]

    placed = materialise(map_batches(codes.select("node", "code"), place,
                                     "node long, code long, leaf long, home boolean"))
    cells = placed.groupBy("leaf").agg(
        F.ceil(F.count("*") / (4 * leaf_rows)).alias("across"),
        F.ceil(F.count_if("home") / leaf_rows).alias("down"))
    sized = placed.join(cells, "leaf").withColumn("h", F.xxhash64("code"))
    queries = sized.filter("down > 0").select(
        "node", "code", "leaf", F.lit(False).alias("stored"), F.expr("pmod(h, across)").alias("x"),
        F.explode(F.expr("sequence(0L, down - 1)")).alias("y"))
    stored = sized.filter("home").select(
        "node", "code", "leaf", F.lit(True).alias("stored"),
        F.explode(F.expr("sequence(0L, across - 1)")).alias("x"), F.expr("pmod(h, down)").alias("y"))

    def link(table: pa.Table) -> pa.Table:
        kept = table.column("stored").to_numpy()
        node, code = (table.column(c).to_numpy() for c in ("node", "code"))
        order = np.argsort(kept, kind="stable")
        node, code, n = node[order], code[order].view(np.uint64), int((~kept).sum())
        forest = Forest(len(node))
        _link_leaf(code[:n], code[n:], max_bits, forest)
        a, b = forest.edges()
        a, b = node[a], node[b]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return queries.union(stored).groupBy("leaf", "x", "y").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, code, component_id): documents whose fingerprints chain within `max_bits` bits.

    component_id is the smallest key reachable. Null and empty texts have fingerprint zero
    and link like any other. Rows with a null key get their fingerprint's component but do
    not name one. Copies collapse to one node before any search.
    """
    prints = materialise(fingerprints(docs, key, text, words_per_shingle))
    nodes = materialise(prints.groupBy("code").agg(F.min(key).alias("node"))
                        .filter("node is not null"))
    groups = connected_components(near_codes(nodes, max_bits))
    labels = (nodes.join(groups, "node", "left")
              .select("code", F.coalesce("component", "node").alias("component_id")))
    # Copies share a fingerprint and may be very many, so both sides also meet on a salt.
    return (prints.withColumn("salt", F.expr(f"pmod(xxhash64(`{key}`), {SALTS})"))
            .join(labels.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))),
                  ["code", "salt"], "left").select(key, "code", "component_id"))
