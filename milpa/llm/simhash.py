"""Near-duplicate documents by SimHash fingerprints, compared at shared anchor points.

A fingerprint has 64 bits, and two documents link when theirs differ in at most two. To find such
pairs without comparing all, a covering code picks 2^37 anchor points such that every fingerprint lies
within nine bits of exactly one nearest anchor (nine blocks of a perfect Hamming code, one bit in each).
Two fingerprints at most two bits apart have a point between them that is at most one bit from both.
So each fingerprint is replicated to the anchor of every point at most one bit away: all of them lie
within the covering radius plus the threshold, and any linking pair meets at one of them. Only
fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from milpa.llm.keys import document_key, with_further_columns
from milpa.llm.storage import read_corpus
from milpa.operators.components import connected_components
from milpa.sources.sinks import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

BLOCKS, BLOCK_BITS, CODEWORDS = 9, 7, 16
# Hashes counted at a time, so that a very long text needs no more memory than a short one.
CHUNK = 1 << 16
# Linked pairs gathered before they are merged into the groups of an anchor.
PAIRS = 1 << 20
# Fingerprints at an anchor from which on only those are compared that have a part of their bits in common.
CROWD = 512


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, repeats included; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words
    than a shingle is one shingle. A bit is set if it is set in more than half of the shingle hashes.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    first, last = starts[: len(found) - width + 1].tolist(), ends[width - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(first), CHUNK):
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED)
                           for a, b in zip(first[at:at + CHUNK], last[at:at + CHUNK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(first), bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([text_fingerprint(x) for x in texts], dtype="int64")


def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each 7-bit block: its codeword's number, and those of the other codewords one flip can lead to.

    The code is Hamming's: the positions of the set bits, counted from 1, cancel out in a codeword,
    and in any other block they name the one bit to flip. Missing alternatives are -1.
    """
    def syndrome(block: int) -> int:
        return int(np.bitwise_xor.reduce([i + 1 for i in range(BLOCK_BITS) if block >> i & 1] or [0]))

    def nearest(block: int) -> int:
        wrong = syndrome(block)
        return block ^ (1 << wrong - 1) if wrong else block

    blocks = range(1 << BLOCK_BITS)
    numbers = {x: i for i, x in enumerate(x for x in blocks if not syndrome(x))}
    home = np.array([numbers[nearest(x)] for x in blocks])
    others = np.full((len(blocks), 3), -1)
    for x in blocks:
        near = sorted({numbers[nearest(x ^ 1 << i)] for i in range(BLOCK_BITS)} - {home[x]})
        others[x, : len(near)] = near
    return home, others


HOME, OTHERS = _code_tables()


def anchors_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor numbers for every fingerprint, as (position in ``prints``, anchor) pairs."""
    values = prints.astype(np.int64).view(np.uint64)
    blocks = [(values >> np.uint64(BLOCK_BITS * i) & np.uint64(127)).astype(np.int64) for i in range(BLOCKS)]
    top = np.int64(1) << 4 * BLOCKS
    home = sum(HOME[x] << 4 * i for i, x in enumerate(blocks)) + (values >> np.uint64(63)).astype(np.int64) * top
    rows = np.arange(len(values))
    where, anchors = [rows, rows], [home, home ^ top]
    for i, x in enumerate(blocks):
        for other in OTHERS[x].T:
            there = np.flatnonzero(other >= 0)
            where.append(there)
            anchors.append(home[there] + ((other[there] - HOME[x[there]]) << 4 * i))
    return np.concatenate(where), np.concatenate(anchors)


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        where, anchors = anchors_of(prints)
        yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(prints[where])], ["anchor", "print"])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair ``a``, ``b``; ``root`` points every member to its group's first."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(root, higher := root[root]):
            root = higher


def linked_prints(anchors: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that link at an anchor, each beside the first of its group there.

    ``anchors`` must be sorted. Groups stand for their pairs: every pair within ``distance`` ends up in
    one group, and the result has at most one row per fingerprint and anchor.
    """
    root = np.arange(len(prints))
    left, step, held = root[:-1], 1, []
    while left.size:
        left = left[left + step < len(prints)]
        left = left[anchors[left] == anchors[left + step]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
        held.append((near, near + step))
        if not left.size or sum(len(a) for a, _ in held) > PAIRS or step % 1024 == 0:
            root, held = _merge(root, *map(np.concatenate, zip(*held))), []
        step += 1
    members = np.flatnonzero(root != np.arange(len(prints)))
    return prints[members], prints[root[members]]


def linked_in_parts(anchors: np.ndarray, prints: np.ndarray, distance: int,
                    crowd: int = CROWD) -> tuple[np.ndarray, np.ndarray]:
    """The same links as :func:`linked_prints`, without comparing all fingerprints of a crowded anchor.

    Cut into one part more than ``distance``, two linked fingerprints have a part in common. So those at an anchor of
    more than ``crowd`` are compared where they agree on some part of their bits.
    """
    starts = np.flatnonzero(np.diff(anchors, prepend=anchors[0] - 1))
    sizes = np.diff(np.append(starts, len(anchors)))
    crowded = np.repeat(sizes > crowd, sizes)
    found = [linked_prints(anchors[~crowded], prints[~crowded], distance)]
    place, prints = np.repeat(np.arange(len(sizes)), sizes)[crowded].astype(np.uint64), prints[crowded]
    width = -(-64 // (distance + 1))
    for part in range(0, 64 if len(prints) else 0, width):
        shared = prints >> np.uint64(part) & np.uint64((1 << width) - 1)
        order = np.lexsort((shared, place))
        change = (np.diff(shared[order]) != 0) | (np.diff(place[order]) != 0)
        found.append(linked_prints(np.append(0, np.cumsum(change)), prints[order], distance))
    return tuple(map(np.concatenate, zip(*found)))


def _compare(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(anchors, prints):
            a, b = linked_in_parts(anchors, prints.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        anchors = prints = np.empty(0, np.int64)
        for batch in batches:
            more = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            anchors, prints = np.concatenate((anchors, more[0])), np.concatenate((prints, more[1]))
            if len(anchors) and anchors[0] != anchors[-1]:
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
                yield linked(anchors[:whole], prints[:whole])
                anchors, prints = anchors[whole:], prints[whole:]
        if len(anchors):
            yield linked(anchors, prints)

    return compare


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The near-duplicate group of every row of ``documents(doc_id, text)``.

    Documents link when their fingerprints (``print``) differ in at most two bits, and links chain. ``root``,
    one of the fingerprints, stands for the group, and ``component_id`` is the smallest ``doc_id`` in it.
    Equal fingerprints are compared once, whatever the number of their documents. ``key`` is the
    :func:`~milpa.llm.keys.document_key`.

    A null text counts as empty, and texts without words have fingerprint 0, which links like any
    other. Rows that repeat a ``doc_id`` are kept. A null ``doc_id`` never names a component unless all
    of its documents lack one. Other columns are ignored, and an empty table gives an empty result.
    """
    prints = stored(documents.select("doc_id", document_key().alias("key"), _fingerprints("text").alias("print")),
                    "simhash")
    unique = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = (unique.select("print").mapInArrow(_replicate, "anchor bigint, print bigint")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(MAX_DISTANCE), "a bigint, b bigint"))
    nodes = connected_components(links).withColumnRenamed("node", "print")
    members = stored(unique.join(nodes, "print"), "simhash")
    first = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = members.select("print", "root").join(first, "root")
    groups = stored(unique.join(merged, "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"),
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id")),
        "simhash")
    return prints.join(groups, "print").select("doc_id", "key", "print", "root", "component_id")


@with_further_columns
def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` from each near-duplicate group, with all its columns: the smallest ``doc_id``.

    Rows without an id stay only where no row of the group has one.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = (near_duplicate_groups(documents).groupBy("root").agg(F.min(order).alias("first"))
            .select(F.col("first.key").alias("_key")))
    return (documents.withColumn("_key", document_key()).join(stored(kept, "simhash"), "_key", "left_semi")
            .dropDuplicates(["_key"]).drop("_key"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    return near_duplicate_groups(read_corpus(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
