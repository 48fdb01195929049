"""Token counts of documents in flat token files, found by their separators.

A token file is nothing but identifiers of a fixed width, one document after another, each closed by an
end-of-document identifier; there is no index. The files are cut into blocks that tasks search on their own,
whatever documents lie across the cuts. Running sums over the blocks, one small row each, then tell how
many documents came before a block and how long the one is that goes on in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milpa.sources.sinks import stored

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 8
BLOCK_SCHEMA = pa.schema([("file", pa.string()), ("block", pa.int64()), ("tokens", pa.int64())])


def _blocks(width: int, block_tokens: int):
    """The blocks of each file: ``file``, ``block``, and ``tokens`` in it."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.column(0).to_pylist()):
            files, path = FileSystem.from_uri(file)
            tokens, rest = divmod(files.get_file_info(path).size, width)
            if rest:
                raise ValueError(f"{file} does not consist of whole tokens of {width} bytes")
            starts = np.arange(0, tokens, block_tokens)
            yield pa.RecordBatch.from_pydict({"file": [file] * len(starts), "block": np.arange(len(starts)),
                                              "tokens": np.minimum(block_tokens, tokens - starts)}, BLOCK_SCHEMA)

    return blocks


def _search(separator: int, dtype: str, block_tokens: int):
    """For each block: tokens up to its first separator, between separators, and after the last."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(dtype).itemsize
        for row in (row for batch in batches for row in batch.to_pylist()):
            files, path = FileSystem.from_uri(row["file"])
            with files.open_input_file(path) as data:
                data.seek(row["block"] * block_tokens * width)
                tokens = np.frombuffer(data.read(row["tokens"] * width), dtype)
            ends = np.flatnonzero(tokens == separator)
            head, tail = (ends[0], len(tokens) - 1 - ends[-1]) if len(ends) else (0, len(tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]]), pa.array([row["block"]]), pa.array([len(ends)]), pa.array([int(head)]),
                 pa.array([np.diff(ends) - 1], pa.list_(pa.int64())), pa.array([int(tail)])],
                ["file", "block", "ends", "head", "inner", "tail"])

    return search


def document_token_counts(files: DataFrame, separator: int, dtype: str = "<u2",
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``number``, ``tokens`` and ``closed`` for each document in the token files of ``files(file)``.

    Documents are numbered from 0 in each file; their separators are not counted. Two separators in a row
    enclose a document of 0 tokens. Tokens after the last separator are a document that is not ``closed``.
    An empty file has no documents. A file listed twice is read once, null paths are left out, and other
    columns are ignored. A file that ends within a token is an error.
    """
    paths = files.select("file").where("file IS NOT NULL").distinct()
    width = np.dtype(dtype).itemsize
    blocks = stored(paths.mapInArrow(_blocks(width, block_tokens), "file string, block bigint, tokens bigint"), "tokens")
    tasks = -(-blocks.count() // BLOCKS_PER_TASK)
    tasks = max(tasks, min(blocks.count(), files.sparkSession.sparkContext.defaultParallelism), 1)
    searched = stored(blocks.repartition(tasks).mapInArrow(
        _search(separator, dtype, block_tokens),
        "file string, block bigint, ends bigint, head bigint, inner array<bigint>, tail bigint"), "tokens")

    along = Window.partitionBy("file").orderBy("block")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    # ``open`` adds up the tokens behind last separators; what it had reached at the latest block with a
    # separator belongs to documents that were closed there.
    stitched = (searched.select("file", "block", "ends", "tail")
                .withColumn("number", F.coalesce(F.sum("ends").over(before), F.lit(0)))
                .withColumn("open", F.coalesce(F.sum("tail").over(before), F.lit(0)))
                .withColumn("done", F.when(F.col("ends") > 0, F.col("open")))
                .withColumn("carried", F.col("open") - F.coalesce(F.max("done").over(before), F.lit(0)))
                .withColumn("last", F.lead("block").over(along).isNull())
                .select("file", "block", "number", "carried", "last"))
    found = searched.join(stitched, ["file", "block"])
    closed = found.where("ends > 0").select("file", "number", F.posexplode(F.concat(
        F.array(F.col("carried") + F.col("head")), "inner")).alias("place", "tokens")).select(
        "file", (F.col("number") + F.col("place")).alias("number"), "tokens", F.lit(True).alias("closed"))
    rest = F.col("tail") + F.when(F.col("ends") == 0, F.col("carried")).otherwise(0)
    unclosed = found.where("last").select("file", (F.col("number") + F.col("ends")).alias("number"),
                                          rest.alias("tokens"), F.lit(False).alias("closed")).where("tokens > 0")
    return closed.unionByName(unclosed)
