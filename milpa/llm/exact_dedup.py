"""Exact duplicates of whole texts, found by exchanging Golomb-coded fingerprints.

Every text gets a fingerprint of a few bytes. Each partition of the fingerprint table sorts its own and
sends them, coded as gaps, to the owners of their ranges. An owner sees all fingerprints of its range and
returns one bit for each received: whether another partition has it too. Only texts under a repeated
fingerprint are then brought together and compared byte by byte, so a chance collision never drops a
document, and the texts of all others stay out of that comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored

PRINT_BITS = 48
# Fingerprints an owner receives, about; it holds eight bytes for each while it compares them.
PRINTS_PER_OWNER = 1 << 20
# Suspect fingerprints sent to every executor, at about fifty bytes each, so that only their texts are shuffled.
BROADCAST_PRINTS = 2_000_000

MESSAGE = ("sender bigint, owner bigint, size bigint, width int, quotients binary, remainders binary, "
           "repeated binary")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted numbers from 0 up as gaps: ``(width, quotients, remainders)``.

    ``width`` low bits of each gap are kept as they are, the rest in unary. It follows from the mean gap,
    so that the unary part takes at most three bits a number.
    """
    gaps = np.diff(values, prepend=0)
    width = max(0, int(values[-1] // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(low).tobytes()


def golomb_decode(size: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The sorted numbers that :func:`golomb_encode` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:size]
    low = np.unpackbits(np.frombuffer(remainders, np.uint8))[: size * width].reshape(size, width)
    gaps = (np.diff(ends, prepend=-1) - 1 << width) + (low.astype(np.int64) << np.arange(width)).sum(axis=1)
    return np.cumsum(gaps)


def _send(range_bits: int):
    """Code the fingerprints of a partition, a message for each owner; owners have 2^range_bits numbers."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]
        if not found:
            return
        prints, counts = np.unique(np.concatenate(found), return_counts=True)
        owners, starts = np.unique(prints >> range_bits, return_index=True)
        sender = TaskContext.get().partitionId()
        for owner, start, end in zip(owners.tolist(), starts, [*starts[1:], len(prints)]):
            coded = golomb_encode(prints[start:end] - (owner << range_bits))
            repeated = np.packbits(counts[start:end] > 1).tobytes()
            row = (sender, owner, int(end - start), *coded, repeated)
            yield pa.RecordBatch.from_pylist([dict(zip(MESSAGE_SCHEMA.names, row))], schema=MESSAGE_SCHEMA)

    return send


MESSAGE_SCHEMA = pa.schema([("sender", pa.int64()), ("owner", pa.int64()), ("size", pa.int64()),
                            ("width", pa.int32()), ("quotients", pa.binary()), ("remainders", pa.binary()),
                            ("repeated", pa.binary())])


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmaps: for each message, which of its fingerprints other partitions sent as well."""
    coded = messages[["size", "width", "quotients", "remainders"]]
    received = [golomb_decode(*row) for row in coded.itertuples(index=False)]
    _, place, counts = np.unique(np.concatenate(received), return_inverse=True, return_counts=True)
    shared = np.split(counts[place] > 1, np.cumsum(messages["size"])[:-1])
    return messages[["sender", "owner"]].assign(shared=[np.packbits(x).tobytes() for x in shared])


def _suspects(range_bits: int):
    """Read the bitmaps back: the fingerprints that occur more than once, here or elsewhere."""
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                prints = golomb_decode(row["size"], row["width"], row["quotients"], row["remainders"])
                marks = np.frombuffer(row["repeated"], np.uint8) | np.frombuffer(row["shared"], np.uint8)
                prints = prints[np.unpackbits(marks)[: row["size"]] == 1] + (row["owner"] << range_bits)
                yield pa.RecordBatch.from_arrays([pa.array(prints)], ["print"])

    return suspects


def repeated_prints(prints: DataFrame, print_bits: int, prints_per_owner: int = PRINTS_PER_OWNER) -> DataFrame:
    """The distinct values of ``prints(print)`` that occur more than once."""
    owners = max(1, prints.count() // prints_per_owner)
    range_bits = max(0, print_bits - (owners - 1).bit_length())
    messages = stored(prints.select("print").mapInArrow(_send(range_bits), MESSAGE), "exact_dedup")
    bitmaps = (messages.groupBy("owner")
               .applyInPandas(_answer, "sender bigint, owner bigint, shared binary"))
    return (messages.join(bitmaps, ["sender", "owner"]).select(*MESSAGE_SCHEMA.names, "shared")
            .mapInArrow(_suspects(range_bits), "print bigint").distinct())


def exact_duplicates(documents: DataFrame, print_bits: int = PRINT_BITS) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: which row stands for its text, and whether it stays.

    Of equal texts, the row with the largest ``doc_id`` stays (``kept``), and ``keep_id`` names it for all
    of them. Where rows repeat that ``doc_id`` too, one of them stays. A null text counts as empty and
    equals an empty one; a null ``doc_id`` stays only if no row of the group has an id. ``group_size``
    counts the rows with the text, ``text_sha256`` is its digest. Other columns are ignored; an empty
    table gives an empty result. Fewer ``print_bits`` only mean more texts to compare.

    Texts are held against the suspects before they are shuffled. Where there are more than BROADCAST_PRINTS of these,
    both sides are shuffled.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fingerprint = F.xxhash64("text").bitwiseAND((1 << print_bits) - 1).alias("print")
    prints = stored(texts.select("doc_id", F.monotonically_increasing_id().alias("row"), fingerprint,
                                 F.sha2("text", 256).alias("text_sha256")), "exact_dedup")
    suspects = stored(repeated_prints(prints, print_bits), "exact_dedup")
    few = suspects.count() <= BROADCAST_PRINTS
    equal = (texts.select("text", fingerprint)
             .join(F.broadcast(suspects) if few else suspects.hint("shuffle_hash"), "print", "left_semi")
             .groupBy("text").count().where("count > 1").select(F.sha2("text", 256).alias("text_sha256")))
    groups = stored(prints.join(equal, "text_sha256").groupBy("text_sha256")
                    .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")),
                    "exact_dedup")
    alone = F.col("group_size").isNull()
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("keep.row") == F.col("row"))).alias("kept"),
        "text_sha256")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_corpus(spark, root, "documents"))
