"""Connected components: vectorised within a task, and distributed over an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import materialise

SALTS = 16


class Forest:
    """Union-find over 0..n-1 that merges whole arrays of links at once."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                self.parent[nodes] = found
                return found
            found = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One (root, node) link for every node that is not a root."""
        nodes = np.arange(len(self.parent))
        roots = self.roots(nodes)
        tied = roots != nodes
        return roots[tied], nodes[tied]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b: long), component = smallest node.

    Alternates two contractions until nothing changes: every node's larger neighbours,
    then its smaller ones, are attached to the smallest node it knows. Each round halves
    paths, so rounds grow with the logarithm of the longest chain, and each is written to
    the shared checkpoint folder. Hubs are reduced by partial minima and salted joins.
    """
    links = materialise(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter("u <> v").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        seen = state
        links = materialise(_towards_smaller(_towards_larger(links)))


def _attach(links: DataFrame, least: DataFrame) -> DataFrame:
    """Link each v of `links` (u, v) to the smallest node m that `least` knows for u.

    A hub may hold a large share of the links, so both sides also meet on a salt taken
    from v.
    """
    salted = links.withColumn("salt", F.expr(f"pmod(hash(v), {SALTS})"))
    copies = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["u", "salt"]).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _towards_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return _attach(both.filter("v > u"), least)


def _towards_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return _attach(links, least).filter("u <> v").union(least.select("u", "m")).distinct()
