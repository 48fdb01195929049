"""Shards of nearly equal bytes, cut by a histogram sort.

Documents are ordered by a key made of two hashes: of the text first, then of the row. The boundaries
between shards are found by counting: each pass sums the exact bytes between candidate keys, keeps a
boundary that is close enough to its target, and looks closer around the others. Only then do documents
move, once. A boundary settles on the text hash if it can, so equal texts share a shard unless there are so
many copies that shards would come out uneven.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milpa.llm.keys import with_further_columns
from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored

SHARDS = 8
# How far a boundary may lie from its target, as a share of a shard's bytes.
TOLERANCE = 0.005
# Bits of each hash in the key, and of the key that a pass looks at.
HASH_BITS, PASS_BITS = 60, 12
# Documents of a shard that are put in order together.
CHUNK_DOCUMENTS = 10_000


def _key(name: str) -> Column:
    """The half ``name`` of a document's key."""
    hashed = {"_text": F.xxhash64(F.coalesce("text", F.lit(""))), "_row": F.xxhash64("doc_id", "text")}[name]
    return F.shiftrightunsigned(hashed, 64 - HASH_BITS).alias(name)


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _prefix(bits: int) -> tuple[Column, Column]:
    """The first ``bits`` bits of the key, as a part of each hash."""
    text, row = min(bits, HASH_BITS), max(0, bits - HASH_BITS)
    return F.shiftright("_text", HASH_BITS - text), F.shiftright("_row", HASH_BITS - row)


def _halves(prefix: int, bits: int) -> tuple[int, int]:
    """The same of a number that holds the first ``bits`` bits of a key."""
    row = max(0, bits - HASH_BITS)
    return prefix >> row, prefix & (1 << row) - 1


def splitters(keyed: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The first keys of shards 1 and up, for ``keyed(_text, _row, size)``.

    A pass brings at most 4096 sums for each unsettled boundary to Spark's driver.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    near = tolerance * total / shards
    found: dict[int, int] = {}
    # Boundaries by the part of the key they lie in, with the bytes below that part.
    parts = {0: (0, list(range(1, shards)))} if total else {}
    for bits in range(0, 2 * HASH_BITS, PASS_BITS):
        if not parts:
            break
        text, row = _prefix(bits)
        inside = reduce(or_, [(text == x) & (row == y) for x, y in (_halves(p, bits) for p in parts)])
        text, row = _prefix(bits + PASS_BITS)
        sums = (keyed.where(inside).groupBy(text.alias("text"), row.alias("row"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("text", "row").collect())
        row_bits = max(0, bits + PASS_BITS - HASH_BITS)
        last = bits + PASS_BITS == 2 * HASH_BITS
        closer: dict[int, tuple[int, list[int]]] = {}
        below = dict.fromkeys(parts, 0)
        for count in sums:
            prefix = count.text << row_bits | count.row
            part = prefix >> PASS_BITS
            start = parts[part][0] + below[part]
            below[part] += count.size
            for shard in parts[part][1]:
                before = total * shard / shards - start
                after = count.size - before
                if before < 0 or after <= 0:
                    continue
                if min(before, after) <= near or count.rows == 1 or last:
                    found[shard] = prefix + (after < before) << 2 * HASH_BITS - bits - PASS_BITS
                else:
                    closer.setdefault(prefix, (start, []))[1].append(shard)
        parts = closer
    return [_halves(found[shard], 2 * HASH_BITS) for shard in sorted(found)]


@with_further_columns
def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with ``shard``, from 0, and ``slot``, the place in it, from 0 without gaps.

    A document weighs its UTF-8 bytes and one more; a null text has none. Shards are close to equal in
    bytes, but for what a single document or rows equal in id and text outweigh. Within a shard, documents
    are in no order of content. An empty table gives an empty result; columns ``shard`` and ``slot`` of
    ``documents`` are replaced, others stay.
    """
    text, row = _key("_text"), _key("_row")
    keyed = stored(documents.select(text, row, _size().alias("size")), "sharding")
    bounds = splitters(keyed, shards)
    chunks = max(1, keyed.count() // (shards * CHUNK_DOCUMENTS))
    key = F.struct("_text", "_row")
    firsts = [F.when(key >= F.struct(F.lit(x).cast("long"), F.lit(y).cast("long")), 1).otherwise(0) for x, y in bounds]
    shard = sum(firsts, F.lit(0)).cast("int")
    chunk = F.pmod("_row", F.lit(chunks))
    counts = keyed.groupBy(shard.alias("shard"), chunk.alias("_chunk")).agg(F.count("*").alias("rows"))
    along = Window.partitionBy("shard").orderBy("_chunk")
    offsets = stored(counts.select("shard", "_chunk", (F.sum("rows").over(along) - F.col("rows")).alias("_offset")),
                     "sharding")
    within = Window.partitionBy("shard", "_chunk").orderBy("_text", "_row")
    placed = (documents.drop("shard", "slot").withColumns({"_text": text, "_row": row})
              .withColumns({"shard": shard, "_chunk": chunk})
              .withColumn("_place", F.row_number().over(within)).join(offsets, ["shard", "_chunk"]))
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("_offset") + F.col("_place") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    return sharded(documents).select(
        "doc_id", _size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
