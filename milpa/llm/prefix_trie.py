"""The trie of conversations that begin alike: what they share, and how many tokens a prefix cache would save.

Every distinct sequence of first turns is a node. Its digest follows from that of its parent and the turn
itself. Nodes are split into shards, each with whole subtrees. A shard gives its nodes slots by a minimal
perfect hash of their digests, scatters their counts into flat arrays and adds them up from the deepest
nodes to their parents' slots. Nodes above the shards, the trunk, are shared by very many turns and so are
few; they are added up last, with the sums of the shards below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.sources.sinks import stored

# Turns, at most, under the root of a shard; its arrays take about a hundred bytes for each distinct one.
SHARD_TURNS = 1 << 15
BATCH_ROWS = 50_000
# Neighbouring ids that are joined into one text before they are hashed in order.
ID_RANGE = 4096
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
PREFIX = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                    ("tokens", pa.int64()), ("left", pa.int64())])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of conversations, whose turns come as digests and token counts; the empty one is the root."""
    columns = [[] for _ in PREFIX]
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            nodes = [ROOT]
            for turn in turns:
                nodes.append(hashlib.blake2b(nodes[-1] + turn["digest"], digest_size=16).digest())
            rows = (nodes, [None, *nodes[:-1]], range(len(nodes)), [conv_id] * len(nodes),
                    [0, *(turn["tokens"] for turn in turns)], range(len(turns), -1, -1))
            for column, values in zip(columns, rows):
                column.extend(values)
            if len(columns[0]) >= BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PREFIX)], schema=PREFIX)
                columns = [[] for _ in PREFIX]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PREFIX)], schema=PREFIX)


class SlotTable:
    """Slots 0 to n-1 for n distinct digests, by a minimal perfect hash.

    Each level hashes what the levels before left over into twice as many places and settles those that are alone in
    theirs. The digest kept at a slot tells whether a looked-up one belongs there.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, left, settled = [], np.arange(len(digests)), 0
        self.digests = np.empty_like(digests)
        while len(left):
            places = self._places(digests[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            slots = np.where(alone, settled + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            settled, found = settled + alone.sum(), alone[places]
            self.digests[slots[places[found]]] = digests[left[found]]
            left = left[~found]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        odd = np.uint64(2 * level + 1)
        mixed = (digests["high"] ^ digests["low"] * odd) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that isn't in the table."""
        slots = np.full(len(digests), -1)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[self._places(digests[open_], level, len(table))]
        return np.where((slots >= 0) & (self.digests[slots] == digests), slots, -1)


def _digests(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), [("high", "<u8"), ("low", "<u8")])


def _summed(nodes: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves below and saved tokens of each node of a shard, added up by the slots of their parents."""
    digests = _digests(nodes["node"])
    table = SlotTable(digests)
    slots, parents = table.find(digests), table.find(_digests(nodes["parent"].where(nodes["parent"].notna(), b"\xff" * 16)))
    names = ["children", "leaves", "saved", "conv_id", "depth"]
    children, leaves, saved, ids, depth = (np.empty(len(nodes), np.int64) for _ in names)
    parent = np.empty(len(nodes), np.int64)
    for values, name in zip((children, leaves, saved, ids, depth), names):
        values[slots] = nodes[name]
    parent[slots] = parents
    inner = np.flatnonzero(parent >= 0)
    np.add.at(children, parent[inner], 1)
    leaves[children == 0] = 1
    deepest = inner[np.argsort(-depth[inner], kind="stable")]
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pd.array(ids[parents], "Int64")
    above[parents < 0] = pd.NA
    return pd.DataFrame({"node": nodes["node"], "n_children": children[slots], "n_leaves": leaves[slots],
                         "saved_tokens": saved[slots], "parent_conv_id": above})


SUMMED = "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint, parent_conv_id bigint"


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of all ids at a node, from their texts in order, of which only one is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for found, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if found != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = found, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                          pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct sequence of first turns in ``turns(conv_id, turn, role, text)``, the empty one included.

    ``node`` and ``parent`` are digests of the sequence and of the one without its last turn (null at the root). The
    ``n_convs`` conversations that begin so are the members, ``conv_id`` is the smallest, ``parent_conv_id`` that of
    the parent, and ``ends_sha256`` the digest of the ids, in order, of those that end here. ``n_leaves`` counts
    childless nodes from here down. ``saved_tokens`` adds up, from here down, the words of each last turn
    for all members but one: what needn't be read again if they share a cache.

    ``conversations(conv_id)`` lists all conversations; those without turns end at the root. Null roles and texts
    count as empty. Turns are ordered by number, null first, then by role and a hash of the text; repeated turns
    are turns of their own. Rows without ``conv_id`` are no conversation and are left out, as are turns of
    conversations that aren't listed. Without any conversation the result is empty. Other columns are
    ignored. A conversation's digests, 16 bytes a turn, are held by one task, not its texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(text).alias("order"), F.unhex(F.md5(F.concat(
        F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"))
    said = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    listed = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    told = listed.join(said, "conv_id", "left").select("conv_id", F.coalesce(F.transform(
        "turns", lambda t: F.struct(t["digest"].alias("digest"), t["tokens"].alias("tokens"))), F.array()).alias("turns"))
    prefixes = stored(told.mapInArrow(_prefixes, "node binary, parent binary, depth bigint, conv_id bigint, tokens bigint, left bigint"),
                      "prefix_trie")
    return _added_up(prefixes, shard_turns)


def _added_up(prefixes: DataFrame, shard_turns: int) -> DataFrame:
    nodes = stored(prefixes.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.max("tokens").alias("tokens"), F.sum(F.col("left") + 1).alias("weight"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("tokens")), "prefix_trie")
    start = [F.lit(0).cast("long").alias(name) for name in ("children", "leaves")]
    heavy = F.col("weight") > shard_turns
    trunk = nodes.where(heavy)
    # A node's own shard is the first light node on the way of any of its members.
    roots = (prefixes.join(trunk.select("node"), "node", "left_anti").groupBy("conv_id")
             .agg(F.min_by("node", "depth").alias("shard")))
    light = nodes.where(~heavy).join(roots, "conv_id")
    tasks = max(1, -(-nodes.count() // shard_turns))
    below = stored(light.withColumn("task", F.pmod(F.xxhash64("shard"), F.lit(tasks)))
                   .select("task", "node", "parent", "depth", "conv_id", "saved", *start)
                   .groupBy("task").applyInPandas(_summed, SUMMED), "prefix_trie")
    from_shards = (light.where("node = shard").join(below, "node").groupBy(F.col("parent").alias("node"))
                   .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("more")))
    above = (trunk.join(from_shards, "node", "left").select(
        "node", "parent", "depth", "conv_id", (F.col("saved") + F.coalesce("more", F.lit(0))).alias("saved"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("children", "leaves")])
        .groupBy().applyInPandas(_summed, SUMMED))
    owners = trunk.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    ids = (prefixes.where("left = 0").groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (ids.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(_id_digests, "node binary, ends_sha256 string"))
    return (nodes.join(below.unionByName(above), "node").join(owners, "parent", "left").join(ends, "node", "left")
            .select("node", "parent", "depth", "conv_id", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
