"""Shared beginnings of conversations that branch off one another, as a trie of turns."""

from __future__ import annotations

import hashlib
import pickle
import zlib
from dataclasses import dataclass, field
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import materialise

FAMILY = 5
LONGEST_HEAD = 8
PRIME = (1 << 127) - 1
TURNS_PER_BLOCK = 4096
IDS_PER_PIECE = 4096
SALTS = 16
PATH = "conv_id long, depth long, node binary, above binary, turn binary, size long"
ARROW = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()),
                   ("above", pa.binary()), ("turn", pa.binary()), ("size", pa.int64())])


def head_turns(conv: int) -> int:
    """How many turns a conversation takes from the one it branches off."""
    return zlib.crc32(str(conv).encode()) % (LONGEST_HEAD + 1)


@dataclass
class Run:
    """Turns in a row: their number, their product and the first few (digest, size) of them.

    The product is a polynomial in `base` over the turns' digests, so the products of two runs
    give that of one after the other, and a run's product without its beginning.
    """

    base: int
    count: int = 0
    product: int = 0
    first: list[tuple[bytes, int]] = field(default_factory=list)

    def add(self, turn: bytes, size: int) -> None:
        self.product = (self.product * self.base + int.from_bytes(turn, "big")) % PRIME
        self.count += 1
        if self.count <= LONGEST_HEAD:
            self.first.append((turn, size))

    def head(self, turns: int) -> Run:
        part = Run(self.base)
        for turn in self.first[:turns]:
            part.add(*turn)
        return part

    def then(self, later: Run) -> Run:
        shifted = self.product * pow(self.base, later.count, PRIME)
        return Run(self.base, self.count + later.count, (shifted + later.product) % PRIME,
                   (self.first + later.first)[:LONGEST_HEAD])

    def after(self, head: Run) -> Run:
        rest = self.count - head.count
        return Run(self.base, rest, (self.product - head.product * pow(self.base, rest, PRIME)) % PRIME)


def _joined(earlier: dict[int, Run], later: dict[int, Run]) -> dict[int, Run]:
    """The runs of the last conversation and of the one it branches off, over two stretches."""
    last = max(later)
    runs = {}
    for conv in {last - last % FAMILY, last} & (earlier.keys() | later.keys()):
        both = conv in earlier and conv in later
        runs[conv] = earlier[conv].then(later[conv]) if both else later.get(conv) or earlier[conv]
    return runs


def _stretches(batches, runs: dict[int, Run], base: int):
    """Each turn in order, as (conv, turn, size, runs before it); `runs` is kept up to date."""
    for batch in batches:
        for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "size"))):
            if conv not in runs or conv != max(runs):
                root = conv - conv % FAMILY
                kept = {root: runs[root]} if root in runs else {}
                runs.clear()
                runs.update(kept | {conv: Run(base)})
            yield conv, turn, size
            runs[conv].add(turn, size)


def _rebuilt(conv: int, runs: dict[int, Run]) -> tuple[int, Run, Run]:
    """(own turns left out, turns taken over, all rebuilt turns so far) of a conversation."""
    own, root = runs[conv], runs.get(conv - conv % FAMILY)
    left_out = 0 if own is root else head_turns(conv)
    taken = root.head(left_out) if root and left_out else Run(own.base)
    return left_out, taken, taken.then(own.after(own.head(min(left_out, own.count))))


def _paths(turns: DataFrame, base: int) -> DataFrame:
    """One row per rebuilt conversation and depth: its node, the node above and the last turn.

    Every part of the ordered turns is summed up by itself first. What comes before a part is
    put together from these sums, at most two runs for each part, so a conversation may
    reach over any number of parts.
    """
    def sums(batches):
        runs, part = {}, None
        for batch in batches:
            part = part or batch.column("part")[:1]
            for _ in _stretches([batch], runs, base):
                pass
        if runs:
            packed = pickle.dumps(runs)
            yield pa.RecordBatch.from_arrays([part, pa.array([packed])], ["part", "runs"])

    before, runs = {}, {}
    for row in turns.mapInArrow(sums, "part int, runs binary").sort("part").collect():
        before[row.part] = pickle.dumps(runs)
        runs = _joined(runs, pickle.loads(row.runs))
    shared = turns.sparkSession.sparkContext.broadcast(before)
    name = lambda run: run.product.to_bytes(16, "big")

    def paths(batches):
        runs, now = None, None
        for batch in batches:
            if runs is None and batch.num_rows:
                runs = pickle.loads(shared.value[batch.column("part")[0].as_py()])
            rows = []
            for conv, turn, size in _stretches([batch], runs, base):
                own = runs[conv]
                if conv != now:
                    now, (left_out, taken, path) = conv, _rebuilt(conv, runs)
                    if not own.count:
                        nodes = [name(taken.head(i)) for i in range(taken.count + 1)]
                        rows.append((conv, 0, nodes[0], None, None, 0))
                        rows += [(conv, i + 1, nodes[i + 1], nodes[i], *taken.first[i])
                                 for i in range(taken.count)]
                if own.count >= left_out:
                    above = name(path)
                    path.add(turn, size)
                    rows.append((conv, path.count, name(path), above, turn, size))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * len(ARROW), ARROW.types)], schema=ARROW)

    return turns.mapInArrow(paths, PATH)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(depth, node, ends_sha256) from one row per conversation (conv_id, depth, node).

    Ids are joined to bounded pieces first; a node's pieces then pass one by one through its
    hash, so even one that ends most conversations is never held whole.
    """
    pieces = (ends.groupBy("depth", "node", F.expr(f"conv_id div {IDS_PER_PIECE}").alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition("depth", "node").sortWithinPartitions("depth", "node", "piece"))

    def digest(batches):
        last, running = None, None
        for batch in batches:
            done = []
            for depth, node, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "node", "ids"))):
                if (depth, node) != last:
                    if last:
                        done.append((*last, running.hexdigest()))
                    last, running = (depth, node), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield rows(done)
        if last:
            yield rows([(*last, running.hexdigest())])

    def rows(done):
        columns = zip(*done) if done else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.binary(), pa.string()))], ["depth", "node", "ends_sha256"])

    return pieces.mapInArrow(digest, "depth long, node binary, ends_sha256 string")


def _from_here_on(rows: DataFrame, values: list[str]) -> DataFrame:
    """`rows` with each value summed over the conversation's depths from that row on.

    Sums are taken in blocks of depths, so a very long conversation is shared by many tasks.
    """
    rows = rows.withColumn("block", F.expr(f"depth div {TURNS_PER_BLOCK}"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "block", *[F.coalesce(F.sum(v).over(later), F.lit(0)).alias(f"later_{v}") for v in values])
    inside = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    return rows.join(blocks, ["conv_id", "block"]).select(
        "depth", "node", *[(F.sum(v).over(inside) + F.col(f"later_{v}")).alias(v) for v in values])


def prefix_trie(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie over all rebuilt conversations, for storing each shared
    beginning once.

    A conversation takes over the first turns of the one it branches off (see `head_turns`;
    the first of each `FAMILY` ids is branched off by the others) and goes on with its own.
    A node is a beginning that some rebuilt conversation has: depth counts its turns, conv_id is
    the smallest conversation with it, parent_conv_id that of the beginning one turn shorter,
    n_convs, n_children and n_leaves count conversations, next turns and ends without
    continuation, saved_tokens the bytes of turns from here on that need not be stored again,
    and ends_sha256 digests the ids of conversations that end here.

    Turns go by `order`, null first, then by role and text; repeated rows are turns of their
    own. Null roles and texts are empty, and turns without a conversation are left out. No
    rebuilt text is made: a node's name is the product of its turns' digests, put together from
    the products of both conversations. Names are trusted only if all beginnings under one name
    have the same last turn and the same node above; otherwise they are drawn anew.

    What lies below a node is summed without walking the trie: each node counts for its
    smallest conversation alone, which also has every node above it.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    ordered = (turns.select(F.col(conversation).cast("long").alias("conv_id"), F.col(order).alias("at"),
                            blank(role).alias("role"), blank(text).alias("text")).filter("conv_id is not null")
               .repartitionByRange("conv_id", "at").sortWithinPartitions("conv_id", "at", "role", "text"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    stored = materialise(ordered.select(F.spark_partition_id().alias("part"), "conv_id", digest.alias("turn"),
                                        F.octet_length("text").cast("long").alias("size")))
    key = ["depth", "node"]
    for attempt in count():
        paths = materialise(_paths(stored, zlib.crc32(b"turns %d" % attempt) | 1 << 100))
        nodes = materialise(paths.groupBy(*key, "above", "turn").agg(
            F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.min("size").alias("size")))
        if nodes.groupBy(*key).count().filter("count > 1").isEmpty():
            break

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("node")
                                                 ).agg(F.count("*").alias("n_children"))
    nodes = materialise(nodes.join(children, key, "left").fillna(0, ["n_children"]))
    owned = nodes.select(F.col("owner").alias("conv_id"), "depth", F.expr("if(n_children = 0, 1L, 0L)").alias("n_leaves"),
                         F.expr("(n_convs - 1) * size").alias("saved_tokens"))
    below = _from_here_on(paths.select("conv_id", *key).join(owned, ["conv_id", "depth"], "left").fillna(0),
                          ["n_leaves", "saved_tokens"])
    below = below.groupBy(*key).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = _end_digests(paths.groupBy("conv_id").agg(F.max("depth").alias("depth"),
                                                     F.max_by("node", "depth").alias("node")))
    return (nodes.join(below, key).join(ends, key, "left").join(_parents(nodes), key, "left")
            .select(F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _parents(nodes: DataFrame) -> DataFrame:
    """(depth, node, parent_conv_id) for all nodes but the root.

    Mostly a node's smallest conversation is the smallest one above it too. Where another one is,
    the node above has several conversations and maybe very many children, so both sides also
    meet on a salt.
    """
    above = nodes.select("owner", (F.col("depth") + 1).alias("depth"), F.lit(True).alias("inherits"))
    lower = nodes.filter("depth > 0").join(above, ["owner", "depth"], "left")
    same = lower.filter("inherits").select("depth", "node", F.col("owner").alias("parent_conv_id"))
    shared = nodes.filter("n_convs > 1 and n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("owner").alias("parent_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    branches = (lower.filter("inherits is null").drop("owner")
                .withColumn("salt", F.expr(f"pmod(hash(node), {SALTS})")))
    return same.union(branches.join(shared, ["depth", "above", "salt"]).select("depth", "node", "parent_conv_id"))
