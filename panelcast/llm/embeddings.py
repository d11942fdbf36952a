"""Near-duplicate vectors by cosine, found in navigable small-world graphs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, materialise
from panelcast.llm.components import Forest, connected_components

NEIGHBOURS = 16
FIRST_BEAM = 32
QUERIES_AT_ONCE = 512
# So many vectors of a graph are compared directly as they join it.
JOIN_AT_ONCE = 2048
AUDITED = 128
RECALL = 0.99
# Vectors wanted in a cell, and the share of pairs at the wanted cosine that may share no cell.
CELL_ROWS = 1024
MISSED = 0.001
MOST_DIRECTIONS = 64
# How far below the wanted cosine a vector may lie and still pass the search on.
MARGIN = 0.03
# Single precision finds candidates; double precision decides.
ROUNDING = 1e-5
FLOOD_AT_ONCE = 1 << 13
LINKS_AT_ONCE = 1 << 17


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    Every layer links its members to near but mutually distinct neighbours; a layer holds
    about one in `NEIGHBOURS` members of the one below. Vectors join in groups: those
    already there are searched through the graph, those of the same group compared directly.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        heights = np.random.default_rng(seed).exponential(1 / math.log(NEIGHBOURS), len(vectors))
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for level in range(int(heights.max(initial=0)), -1, -1):
            self._add_layer(np.flatnonzero(heights >= level))

    def _add_layer(self, members: np.ndarray) -> None:
        links = np.full((len(self.vectors), 2 * NEIGHBOURS), -1)
        done = 0
        while done < len(members):
            group = members[done:done + JOIN_AT_ONCE]
            inside = self.vectors[group] @ self.vectors[group].T
            np.fill_diagonal(inside, -2)
            top = np.argpartition(-inside, min(FIRST_BEAM, len(group)) - 1, axis=1)[:, :FIRST_BEAM]
            near, scores = group[top], np.take_along_axis(inside, top, 1)
            if done:
                entry = self._descend(self.vectors[group], members[0])
                ids, sims = self._beam(self.vectors[group], links, entry, FIRST_BEAM)
                near, scores = np.hstack([near, ids]), np.hstack([scores, sims])
            chosen = np.concatenate([self._diverse(near[i:i + QUERIES_AT_ONCE], scores[i:i + QUERIES_AT_ONCE])
                                     for i in range(0, len(group), QUERIES_AT_ONCE)])
            links[group, :NEIGHBOURS] = chosen
            self._link_back(links, group, chosen)
            done += len(group)
        self.layers.append((members, links))

    def _diverse(self, near: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Of each row's candidates the nearest ones that are no closer to one another than
        to the row's vector, filled up with the nearest of the rest."""
        order = np.argsort(-scores, axis=1)[:, :2 * FIRST_BEAM]
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        found = self.vectors[near]
        between = found @ found.transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        usable = (near >= 0) & (scores > -2)
        for i in range(near.shape[1]):
            rival = (between[:, i, :] > scores[:, i, None]) & kept
            kept[:, i] = usable[:, i] & ~rival.any(axis=1)
        rank = np.argsort(~kept * 1 + ~usable * 2, axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.take_along_axis(np.where(usable, near, -1), rank, 1)
        return np.pad(out, ((0, 0), (0, NEIGHBOURS - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, group: np.ndarray, chosen: np.ndarray) -> None:
        """Give chosen neighbours a link back; a full row drops one of its older back links."""
        source, target = np.repeat(group, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        first = np.r_[True, target[1:] != target[:-1]] if len(target) else np.zeros(0, bool)
        nth = np.arange(len(target)) - np.maximum.accumulate(np.where(first, np.arange(len(target)), 0))
        used = (links[target, NEIGHBOURS:] >= 0).sum(axis=1)
        slot = np.where(used + nth < NEIGHBOURS, used + nth, (source * 7919 + nth) % NEIGHBOURS)
        links[target, NEIGHBOURS + slot] = source

    def _descend(self, queries: np.ndarray, fallback: int) -> np.ndarray:
        entry = np.full(len(queries), self.layers[0][0][0] if self.layers else fallback)
        for _, links in self.layers:
            entry = self._beam(queries, links, entry, 4)[0][:, 0]
        return entry

    def _beam(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, width: int):
        """The `width` best vectors met per query, best first; -1 fills up."""
        rows = np.arange(len(queries))
        ids = np.full((len(queries), width), -1)
        sims = np.full((len(queries), width), -2.0, np.float32)
        ids[:, 0], sims[:, 0] = entry, np.einsum("qd,qd->q", queries, self.vectors[entry])
        open_ = ids >= 0
        met = np.zeros((len(queries), len(self.vectors)), bool)
        met[rows, entry] = True
        spread = min(4, width)
        while len(active := np.flatnonzero(open_.any(axis=1))):
            best = np.argsort(~open_[active], axis=1, kind="stable")[:, :spread]
            ready = np.take_along_axis(open_[active], best, 1)
            open_[active[:, None], best] = False
            near = np.where(ready[:, :, None], links[ids[active[:, None], best]], -1)
            near = near.reshape(len(active), -1)
            new = (near >= 0) & ~met[active[:, None], near]
            q, c = np.nonzero(new)
            met[active[q], near[q, c]] = True
            score = np.full(near.shape, -2.0, np.float32)
            score[q, c] = np.einsum("nd,nd->n", queries[active[q]], self.vectors[near[q, c]])
            near = np.where(new, near, -1)
            score = self._once(near, score)
            all_sims = np.hstack([sims[active], score])
            top = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            sims[active] = np.take_along_axis(all_sims, top, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], near]), top, 1)
            fresh = np.hstack([open_[active], score > -2])
            open_[active] = np.take_along_axis(fresh, top, 1)
            ids[active] = np.where(sims[active] > -2, ids[active], -1)
        return ids, sims

    @staticmethod
    def _once(near: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Scores with all but the first of a row's equal candidates taken out."""
        order = np.argsort(near, axis=1, kind="stable")
        ranked = np.take_along_axis(near, order, 1)
        again = np.zeros(near.shape, bool)
        np.put_along_axis(again, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
        return np.where(again, np.float32(-2), score)

    def within(self, queries: np.ndarray, least: float, members: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs with cosine of `least` or more.

        Every vector in range passes the search on to its neighbours. The search starts in each
        query's surroundings, to which a beam leads, or at the query itself if the queries are
        the graph's own `members`, whose matches with themselves are left out. Some queries are
        audited against all vectors, and the beam is doubled until `RECALL` of their pairs are found.
        """
        sample = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
        truth = int((queries[sample] @ self.vectors.T >= least).sum()) - members * len(sample)
        width = 0 if members else FIRST_BEAM
        while True:
            q, v = self._search(queries, least, width)
            if members:
                q, v = q[q != v], v[q != v]
            if np.isin(q, sample).sum() >= RECALL * truth or width >= len(self.vectors):
                return q, v
            width = min(max(FIRST_BEAM, 2 * width), len(self.vectors))

    def _search(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        found = [(np.zeros(0, int),) * 2]
        for i in range(0, len(queries), QUERIES_AT_ONCE):
            block = queries[i:i + QUERIES_AT_ONCE]
            if width:
                start = self._beam(block, self.layers[-1][1], self._descend(block, 0), width)
            else:
                start = np.arange(i, i + len(block))[:, None], np.ones((len(block), 1), np.float32)
            q, v = self._flood(block, *start, least)
            found.append((q + i, v))
        return tuple(np.concatenate(c) for c in zip(*found))

    def _flood(self, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray, least: float):
        met = np.zeros((len(queries), len(self.vectors)), bool)
        q, c = np.nonzero(sims >= least - MARGIN)
        v, score = ids[q, c], sims[q, c]
        met[q, v] = True
        hits, links = [(q[score >= least], v[score >= least])], self.layers[-1][1]
        todo = [(q, v)]
        while todo:
            q, v = todo.pop()
            if len(q) > FLOOD_AT_ONCE:
                todo.append((q[FLOOD_AT_ONCE:], v[FLOOD_AT_ONCE:]))
                q, v = q[:FLOOD_AT_ONCE], v[:FLOOD_AT_ONCE]
            near = links[v]
            q, near = np.repeat(q, near.shape[1]), near.ravel()
            new = (near >= 0) & ~met[q, near]
            pair = np.unique(q[new] * len(self.vectors) + near[new])
            q, v = pair // len(self.vectors), pair % len(self.vectors)
            met[q, v] = True
            score = np.einsum("nd,nd->n", queries[q], self.vectors[v])
            hits.append((q[score >= least], v[score >= least]))
            near_by = score >= least - MARGIN
            if near_by.any():
                todo.append((q[near_by], v[near_by]))
        return tuple(np.concatenate(c) for c in zip(*hits))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _corner(projected: np.ndarray) -> np.ndarray:
    """Which direction, or its opposite, each row points to most."""
    best = np.abs(projected).argmax(axis=1)
    return 2 * best + (projected[np.arange(len(projected)), best] > 0)


def cell_directions(dim: int, rows: int, least: float) -> np.ndarray:
    """Random directions (tables x turns x directions x dim) that put near vectors into one cell.

    In each table a vector's cell is named by the direction it points to most, once per turn.
    How often two vectors share a cell depends on their angle alone; there are enough tables for
    all but `MISSED` of the pairs at cosine `least` to share one. Where that would take more
    tables than there are cells, all vectors stay in one cell.
    """
    rng, cells = np.random.default_rng(dim), -(-rows // CELL_ROWS)
    turns = max(1, math.ceil(math.log(cells) / math.log(2 * min(dim, MOST_DIRECTIONS))))
    many = min(dim, math.ceil(cells ** (1 / turns) / 2))
    one, aside = _unit(rng.normal(size=(2000, dim))), rng.normal(size=(2000, dim))
    aside -= np.einsum("nd,nd->n", one, aside)[:, None] * one
    other = least * one + math.sqrt(max(0, 1 - least * least)) * _unit(aside + 1e-30)
    shared = (_corner(one[:, :many]) == _corner(other[:, :many])).mean() ** turns
    tables = math.ceil(math.log(MISSED) / math.log1p(-min(max(shared, 1e-9), 1 - 1e-9)))
    if tables >= cells:
        return np.zeros((1, 0, 1, dim))
    return np.array([[np.linalg.qr(rng.normal(size=(dim, many)))[0].T for _ in range(turns)]
                     for _ in range(tables)])


def _cells(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Every vector's cell in each table."""
    found = np.zeros((len(vectors), len(directions)), np.int64)
    for table, turns in enumerate(directions):
        for turn in turns:
            found[:, table] = found[:, table] * 2 * len(turn) + _corner(vectors @ turn.T)
    return found


def _links(group: pa.Table, least: float) -> pa.Table:
    """Links between the vectors of a cell, or between two shards of it: per vector with any, how
    many rows it links to and the smallest vector it is connected with here. Pairs that share a
    cell of an earlier table are left to that one."""
    nodes, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
    unit = _unit(_matrix(group.column("v").combine_chunks(), len(nodes)))
    cells = _matrix(group.column("cells").combine_chunks(), len(nodes))[:, :group.column("table")[0].as_py()]
    first = group.column("shard").to_numpy() == group.column("i")[0].as_py()
    indexed, asking = np.flatnonzero(first), np.flatnonzero(~first)
    graph = SmallWorld(unit[indexed].astype(np.float32))
    if len(asking):
        q, v = graph.within(unit[asking].astype(np.float32), least - ROUNDING)
        q, v = asking[q], indexed[v]
    else:
        q, v = graph.within(graph.vectors, least - ROUNDING, members=True)
        pair = np.unique(np.minimum(q, v) * len(nodes) + np.maximum(q, v))
        q, v = indexed[pair // len(nodes)], indexed[pair % len(nodes)]
    right = [np.zeros(0, bool)]
    for i in range(0, len(q), LINKS_AT_ONCE):
        a, b = q[i:i + LINKS_AT_ONCE], v[i:i + LINKS_AT_ONCE]
        right.append((np.einsum("nd,nd->n", unit[a], unit[b]) >= least) & ~(cells[a] == cells[b]).any(axis=1))
    q, v = q[np.concatenate(right)], v[np.concatenate(right)]
    count = (np.bincount(q, copies[v], len(nodes)) + np.bincount(v, copies[q], len(nodes))).astype(int)
    forest = Forest(len(nodes))
    forest.link(q, v)
    linked = np.flatnonzero(count)
    return pa.table({"node": nodes[linked], "root": nodes[forest.roots(linked)], "n": count[linked]})


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return (values.astype(float) if pa.types.is_floating(lists.type.value_type) else values).reshape(rows, -1)


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 min_cosine: float = 0.95, shard_rows: int = 8192) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    n_links counts the other rows whose cosine is `min_cosine` or more in double precision;
    component_id is the smallest key reachable by links and kept marks the row that has it.
    Vectors that are null, empty, all zero or hold null or non-finite parts link with
    nothing, and vectors of different lengths never link. Equal vectors are searched once.
    Vectors are dealt to cells that near ones share, several times over, and each cell gets one
    graph, which its own vectors search. A cell of more than `shard_rows` vectors is cut into
    shards that all meet, so only dense surroundings cost more than their share.
    """
    number = "float" if dict(rows.dtypes)[vector] == "array<float>" else "double"
    parts = F.col(vector).cast(f"array<{number}>")
    usable = (F.size(parts) > 0) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x)
                                            & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    table = rows.select(F.col(key), F.when(usable, F.transform(
        parts, lambda x: x + F.lit(0).cast(number))).alias("v"))
    nodes = materialise(table.filter("v is not null").groupBy("v")
                        .agg(F.min(key).alias("node"), F.count("*").alias("copies"))
                        .filter("node is not null").withColumn("dim", F.size("v")))
    directions = {r.dim: cell_directions(r.dim, r["count"], min_cosine)
                  for r in nodes.groupBy("dim").count().collect()}

    def place(batch: pa.RecordBatch) -> list:
        dims, cells = batch.column("dim").to_numpy(), [None] * batch.num_rows
        for dim in np.unique(dims):
            here = np.flatnonzero(dims == dim)
            vectors = _unit(_matrix(batch.column("v").take(pa.array(here)), len(here)))
            for i, found in zip(here, _cells(vectors, directions[dim])):
                cells[i] = found
        return [*batch.columns, cells]

    cell = ["dim", "table", "cell"]
    placed = map_batches(nodes, place, f"v array<{number}>, node long, copies long, dim int, cells array<long>") \
        .select("*", F.posexplode("cells").alias("table", "cell"))
    crowded = (placed.groupBy(*cell).count().filter(F.col("count") > shard_rows)
               .select(*cell, F.ceil(F.col("count") / shard_rows).cast("int").alias("shards")))
    dealt = (placed.join(F.broadcast(crowded), cell, "left")
             .withColumn("shards", F.coalesce("shards", F.lit(1)))
             .withColumn("shard", F.expr("cast(pmod(xxhash64(node), shards) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, shards - 1)")))
             .select(*cell, "node", "copies", "v", "cells", "shard", F.least("shard", "other").alias("i"),
                     F.greatest("shard", "other").alias("j")))
    links = materialise(dealt.groupBy(*cell, "i", "j").applyInArrow(
        lambda group: _links(group, min_cosine), "node long, root long, n long"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (nodes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
             .join(groups, "node", "left")
             .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", F.col(key).cast("long"))
    return table.join(known, "v", "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col(key) == component, F.lit(False)).alias("kept"))
