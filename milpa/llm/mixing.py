"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of each source form one long row, cut into blocks. Every shard of the mixture draws how many
blocks it takes from each source, by the sources' targets. A source's draws are numbered through all shards
and sent through a pseudorandom permutation of its blocks, a new one for each pass over the source. So
every block is taken before any is repeated, and no shard has to know what the others took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milpa.llm.keys import document_key, uniform, with_further_columns
from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in alphabetical order, starting over after the last.
WEIGHTS = (5, 2, 1)
# How often a mixture may repeat a source.
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 16
# Blocks drawn by one task, and in one go.
BLOCKS_PER_TASK, RUN_BLOCKS = 100_000, 1 << 10
# Documents put in order together while a source's words are numbered.
CHUNK_DOCUMENTS = 10_000
SEED = 11
ROUNDS = 12


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words to take from each source of ``sizes(source, size)``: ``target``, with ``place`` and ``source_size``.

    The mixture is as large as all sources together. Sources share it by weight, but none gives more than
    MAX_REPEATS times its size; what it can't give is shared among the others by weight, and so on. That
    settles at one level of words per weight, which every source reaches or falls short of at its limit.
    The windows run over one row for each source.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", F.element_at(weights, (F.col("place") - 1) % len(WEIGHTS) + 1))
               .withColumn("limit", MAX_REPEATS * F.col("source_size")))
    reach = F.col("limit") / F.col("weight")
    order = Window.orderBy(reach, "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (sources.withColumn("level", left / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("level") <= reach * (1 + 1e-12), F.col("level"))).over(everything))
            .select("source", "place", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, sends ``number``.

    A swap-or-not shuffle: each round pairs the numbers up and swaps some of the pairs.
    """
    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, step), size) - x, size)
        return F.when(F.xxhash64(*key, step, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, swap)


def drawn_blocks(targets: DataFrame, words: int, seed: int = SEED) -> DataFrame:
    """The blocks of a mixture of ``words`` words: ``place`` of the source, ``block``, ``shard``.

    A shard takes the whole part of each source's share as it is and draws the rest at random, by the
    fractions that are left, so totals stay within a few blocks of the targets.
    """
    shards = max(1, -(-words // (BLOCK_WORDS * SHARD_BLOCKS)))
    order = Window.orderBy("place")
    shares = (targets.where("target > 0")
              .withColumn("share", F.col("target") / (BLOCK_WORDS * shards))
              .withColumn("part", F.col("share") - F.floor("share"))
              .withColumn("upto", F.sum("part").over(order))
              .withColumn("parts", F.sum("part").over(Window.partitionBy())))
    extra = F.sequence(F.lit(1), F.round("parts").cast("int"))

    def lands_here(i: Column) -> Column:
        at = uniform(F.lit(seed), F.col("shard"), i) * F.col("parts")
        return (at >= F.col("upto") - F.col("part")) & (at < F.col("upto"))

    draws = F.floor("share") + F.when(F.round("parts") >= 1, F.size(F.filter(extra, lands_here))).otherwise(0)
    counts = (shares.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("draws", draws)
              .withColumn("end", F.sum("draws").over(Window.partitionBy("place").orderBy("shard")))
              .where("draws > 0"))
    # A few rows become many here, so they are dealt out to tasks by number, not by their present size.
    tasks = words // (BLOCK_WORDS * BLOCKS_PER_TASK) + 1
    runs = counts.select("place", "shard", "blocks", "end", F.explode(F.sequence(
        F.col("end") - F.col("draws"), F.col("end") - 1, F.lit(RUN_BLOCKS).cast("long"))).alias("first"))
    slots = runs.repartition(tasks, "place", "first").select("place", "shard", "blocks", F.explode(F.sequence(
        F.col("first"), F.least("end", F.col("first") + RUN_BLOCKS) - 1)).alias("slot"))
    number = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("place"),
                      F.floor(F.col("slot") / F.col("blocks")))
    return (slots.where(F.col("slot") < MAX_REPEATS * F.col("blocks"))
            .select("place", "shard", number.alias("block")))


def _packed(documents: DataFrame) -> DataFrame:
    """``documents(row, key, place, size)`` with ``start``, each one's first word in its source's row of words.

    Documents are dealt into chunks by key; only the chunks' sums are added up along a whole source.
    """
    chunks = max(1, documents.count() // CHUNK_DOCUMENTS)
    dealt = documents.withColumn("chunk", F.pmod("key", F.lit(chunks)))
    sums = dealt.groupBy("place", "chunk").agg(F.sum("size").alias("chunk_size"))
    along = Window.partitionBy("place").orderBy("chunk")
    offsets = sums.select("place", "chunk", (F.sum("chunk_size").over(along) - F.col("chunk_size")).alias("offset"))
    within = Window.partitionBy("place", "chunk").orderBy("key", "row")
    return (dealt.withColumn("start", F.sum("size").over(within) - F.col("size"))
            .join(offsets, ["place", "chunk"]).withColumn("start", F.col("start") + F.col("offset")))


def mixture_shares(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """What the mixture takes of each document of ``documents(doc_id, text, source)``.

    ``size`` and ``taken`` count words, repeats included; ``source_size`` and ``target`` are those of the
    source. A document is taken at most MAX_REPEATS times. ``key`` is the document's
    :func:`~milpa.llm.keys.document_key`. Null texts have no words, null sources are a source of their own,
    repeated rows are documents of their own. The same table and seed give the same mixture. Other columns
    are ignored; an empty table gives an empty result.
    """
    sized = stored(documents.select(
        "doc_id", "source", document_key().alias("key"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    targets = stored(source_targets(sized), "mixing")
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    placed = (sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select("doc_id", "row", "key", "size", "place", "source_size", "target"))
    packed = _packed(placed.where("size > 0").select("row", "key", "place", "size"))
    end, at = F.col("start") + F.col("size"), F.col("block") * BLOCK_WORDS
    blocks = (packed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
        .select("row", "place", "block", (F.least(end, at + BLOCK_WORDS) - F.greatest("start", at)).alias("words")))
    times = drawn_blocks(targets, words, seed).groupBy("place", "block").agg(F.count("*").alias("times"))
    # Both sides grow with the corpus, though the draws start from a small table.
    taken = (blocks.join(times.hint("merge"), ["place", "block"]).groupBy("row")
             .agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    return placed.join(taken, "row", "left").select(
        "doc_id", "key", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


@with_further_columns
def mixed(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """``documents`` in the proportions of the mixture: each row is left out, kept or repeated as a whole.

    A document appears as often as the mixture takes its words on average; where that is not a whole number,
    it is rounded up or down at random, so that the sources stay at their targets. Documents without words, null
    texts among them, are never taken.
    """
    shares = (mixture_shares(documents, seed).where("taken > 0").groupBy(F.col("key").alias("_key"))
              .agg(F.avg(F.col("taken") / F.col("size")).alias("_times")))
    copies = F.floor(F.col("_times") + uniform(F.lit(seed), F.col("_key"))).cast("int")
    return (documents.join(shares, document_key() == F.col("_key"))
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_key", "_times", "_copies", "_copy"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all documents by source."""
    return mixture_shares(read_corpus(spark, root, "documents")).drop("key")
