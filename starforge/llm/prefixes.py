"""The prefix trie of conversations: what they share from their first turn on, and what sharing saves.

A conversation is the path of its turns from the root. Turns are named by fixed-length digests, so a
path is a byte string, sorting paths puts every node's conversations side by side, and text never leaves
the first stage. Splitter paths, taken from a bounded sample, cut the sorted order into shards. A node
whose conversations fall into several shards must be the beginning of a splitter. These nodes, the
skeleton, are broadcast. Every shard walks its paths in order and finishes all other nodes by itself;
for a node of the skeleton it returns its part of the counts. Spark adds the parts up, and what is left,
the sums from child to parent within the skeleton, is as small as the broadcast.

Equal conversations may spread over shards, since ids order them, so a conversation with very many copies
is no shard of its own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import saved

#: Bytes of a turn's digest.
TURN = 16
#: Conversations per shard (more where that would make more than MOST_SHARDS), sampled conversations per
#: shard, and ids per row of the lists that are hashed for nodes of the skeleton.
SHARD, MOST_SHARDS, SAMPLE, IDS = 20_000, 10_000, 20, 10_000

_PARTS = ("node int, parent int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, size long, ends_sha256 string, ids string")
_FIELDS = [f.split()[0] for f in _PARTS.split(", ")]
_ARROW = pa.schema([(f.split()[0], {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in _PARTS.split(", ")])


def skeleton_of(splitters: list[tuple[bytes, int]]) -> dict[bytes, int]:
    """Every beginning of a splitter path, the empty one included, with a number."""
    found = {b""}
    for path, _ in splitters:
        found.update(path[:end] for end in range(TURN, len(path) + 1, TURN))
    return {path: i for i, path in enumerate(sorted(found))}


@dataclass
class Node:
    number: int | None  # in the skeleton
    depth: int
    size: int  # code points of the last turn's text
    lowest: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None
    waiting: list = field(default_factory=list)  # finished children that lack this node's id


class Walk:
    """Paths in ascending order in, finished nodes and parts of skeleton nodes out."""

    def __init__(self, skeleton: dict[bytes, int]):
        self.skeleton, self.path, self.out = skeleton, b"", []
        self.stack = [Node(skeleton[b""], 0, 0)]

    def add(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        shared, most = 0, min(len(path), len(self.path))
        if path == self.path:
            shared = most
        while shared < most and path[shared:shared + TURN] == self.path[shared:shared + TURN]:
            shared += TURN
        self.close(shared // TURN)
        for depth in range(shared // TURN + 1, len(path) // TURN + 1):
            self.stack.append(Node(self.skeleton.get(path[:depth * TURN]), depth, sizes[depth - 1]))
        self.path = path
        node = self.stack[-1]
        node.n += 1
        node.lowest = conv_id if node.lowest is None else min(node.lowest, conv_id)
        if node.number is None:
            if node.ends is None:
                node.ends = hashlib.sha256(str(conv_id).encode())
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) == IDS:
                self.list_ids(node)

    def close(self, depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while len(self.stack) > depth + 1:
            node = self.stack.pop()
            if node.number is not None:
                self.part(node)
                continue
            above = self.stack[-1]
            leaves, saves = node.leaves or 1, node.saved + (node.n - 1) * node.size
            ends = (node.ends or hashlib.sha256()).hexdigest()
            self.out += [(*row[:4], node.lowest, *row[5:]) for row in node.waiting]
            row = (None, above.number, node.lowest, node.depth, None, node.n, node.children, leaves, saves, node.size, ends, None)
            (self.out if above.number is not None else above.waiting).append(row)
            above.n += node.n
            above.lowest = node.lowest if above.lowest is None else min(above.lowest, node.lowest)
            above.children += 1
            above.leaves += leaves
            above.saved += saves

    def finish(self) -> None:
        self.close(0)
        if self.path or self.stack[0].n:
            self.part(self.stack[0])

    def part(self, node: Node) -> None:
        if node.ends:
            self.list_ids(node)
        self.out.append((node.number, None, node.lowest, node.depth, None, node.n, node.children, node.leaves, node.saved, node.size, None, None))

    def list_ids(self, node: Node) -> None:
        self.out.append((node.number, None, node.ends[0], *[None] * 8, ",".join(map(str, node.ends))))
        node.ends = []


def _paths(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id, path, sizes`` per conversation."""
    said = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    name = F.substring(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 2 * TURN)
    paths = (said.where("conv_id is not null")
             .select("conv_id", F.struct("turn", name.alias("name"), F.char_length("text").alias("size")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select("conv_id", F.unhex(F.array_join("t.name", "")).alias("path"), F.col("t.size").alias("sizes")))
    if conversations is None:
        return paths
    ids = conversations.select(F.col(conv_id).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    empty = ids.join(paths.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(b"").alias("path"), F.lit([]).cast("array<int>").alias("sizes"))
    return paths.unionByName(empty)


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Path and id of the first conversation of every shard but the first."""
    count = paths.count()
    shards = min(MOST_SHARDS, -(-count // SHARD))
    if shards < 2:
        return []
    every = max(1, count // (SAMPLE * shards))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id").collect()
    found = sorted((bytes(r.path), r.conv_id) for r in sample)
    return sorted({found[len(found) * i // shards] for i in range(1, shards)}) if found else []


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per node: per distinct beginning of conversations, equal in role and text turn by turn.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` its turns (0 for the root), and
    ``parent_conv_id`` the parent's ``conv_id`` (null for the root). ``n_convs`` counts the conversations
    that begin so, ``n_children`` and ``n_leaves`` the children and the childless nodes below or at the
    node. ``saved_tokens`` is what storing each node once saves at and below it, in code points of text.
    ``ends_sha256`` is the SHA-256 of the ids, ascending and with commas between, of the conversations that
    end here. Turns are in ascending order, null first, ties by content; a null role or text is an empty
    one; turns without a conversation are left out. ``conversations`` may name conversations without turns.
    """
    spark = turns.sparkSession
    paths = saved(_paths(turns, conversations, conv_id, turn, role, text), "paths")
    splitters = _splitters(paths)
    skeleton = skeleton_of(splitters)
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value[0], (bytes(p), c)) for p, c in zip(path, conv)], dtype="int32")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Walk(shared.value[1])
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                found.add(*row)
            if len(found.out) >= IDS:
                yield _batch(found.out)
                found.out = []
        found.finish()
        if found.out:
            yield _batch(found.out)

    ordered = (paths.withColumn("shard", shard("path", "conv_id")).repartitionById(len(splitters) + 1, "shard")
               .sortWithinPartitions("shard", "path", "conv_id").drop("shard"))
    parts = saved(ordered.mapInArrow(walk, _PARTS), "nodes")

    top = _skeleton_nodes(parts, skeleton)
    hashes = parts.where("ids is not null").select("node", F.col("conv_id").alias("first"), "ids").repartition("node").sortWithinPartitions(
        "node", "first").mapInPandas(_hash_lists, "node int, ends_sha256 string")
    # Both sides are as small as the skeleton.
    top = spark.createDataFrame(top, "node int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    finished = parts.where("node is null").join(
        F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    nothing = hashlib.sha256().hexdigest()
    top = top.join(hashes, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))
    return finished.select(*result).unionByName(top.select(*result))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every node's list of ids, which comes in pieces and in order."""
    node, running = None, None
    for batch in batches:
        for number, ids in zip(batch["node"].tolist(), batch["ids"]):
            if number != node:
                if running:
                    yield pd.DataFrame({"node": [node], "ends_sha256": [running.hexdigest()]})
                node, running = number, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
    if running:
        yield pd.DataFrame({"node": [node], "ends_sha256": [running.hexdigest()]})


def _skeleton_nodes(parts: DataFrame, skeleton: dict[bytes, int]) -> list[tuple]:
    """The finished nodes of the skeleton, from what the shards counted for them."""
    added = parts.where("node is not null and ids is null").groupBy("node").agg(
        F.min("conv_id").alias("lowest"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = {r.node: r.asDict() | {"above": None} for r in added.collect()}
    for path in sorted(skeleton, key=len, reverse=True):
        node = nodes.get(skeleton[path])
        if node is None:
            continue
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if path:
            above = nodes[skeleton[path[:-TURN]]]
            node["above"] = above
            above["n_children"] += 1
            above["lowest"] = min(x for x in (above["lowest"], node["lowest"]) if x is not None)
            for count in ("n_convs", "n_leaves", "saved_tokens"):
                above[count] += node[count]
    return [(n["node"], n["lowest"], n["depth"], n["above"] and n["above"]["lowest"], n["n_convs"], n["n_children"], n["n_leaves"], n["saved_tokens"])
            for n in nodes.values()]
