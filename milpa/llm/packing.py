"""Documents packed into training sequences beside others that share their words.

A BM25 index over token identifiers finds, for the document that opens a sequence, the unused neighbours that
fill it; the last one is cut, and its rest opens the next sequence. The index is split into shards of some
hundred documents. These are dealt out by their rarest tokens, so that related ones meet in a
shard, while how common a token is gets counted over the whole corpus. What a shard can't fill moves on to
the next, and the last sequences of a task have the length of a smaller power of two, so nothing is padded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored

WINDOW = 2048
END_OF_DOCUMENT = 1
# Documents in a shard of the index.
SHARD_DOCUMENTS = 512
# How soon repeating a token stops to count, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Identifiers are two bytes wide while documents move.
VOCABULARY = 1 << 16
IDS = "<u2"
# Where the byte-level tokenizer cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64())])


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose merges are listed in the file ``path``, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def _tokens(vocabulary: str):
    """Compressed identifiers of each text with the end-of-document one, and its two rarest, for neighbours to meet.

    Byte pairs are numbered from the most frequent on, so the rarest have the largest identifiers.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, press = encoding(vocabulary).encode_ordinary, zstandard.ZstdCompressor(1).compress
        for batch in batches:
            packed, rare = [], []
            for text in batch.column("text").to_pylist():
                ids = np.array([*encode(text or ""), END_OF_DOCUMENT], IDS)
                packed.append(press(ids.tobytes()))
                first = ids.max()
                rare.append(int(first) << 16 | int(ids.max(where=ids < first, initial=0)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array(rare, pa.int64())],
                                             ["doc_id", "ids", "rare"])

    return tokens


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    unpress = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpress(ids), IDS) for ids in batch.column("ids").to_pylist()]


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of these documents each token occurs."""
    documents = np.zeros(VOCABULARY, np.int64)
    for batch in batches:
        for ids in _unpacked(batch):
            documents[np.unique(ids)] += 1
    found = np.flatnonzero(documents)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(documents[found])], ["token", "documents"])


class Shard:
    """A BM25 index of some documents, given as arrays of token identifiers."""

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray):
        terms, counts = zip(*(np.unique(ids, return_counts=True) for ids in documents))
        self.terms = [t[weights[t] > 0] for t in terms]
        sizes = np.array([len(ids) for ids in documents])
        held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / sizes.mean())
        document = np.repeat(np.arange(len(documents)), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts)
        order = np.argsort(term, kind="stable")
        self.document = document[order]
        self.score = (weights[term] * count * (SATURATION + 1) / (count + held_back[document]))[order]
        self.ends = np.cumsum(np.bincount(term, minlength=VOCABULARY))
        self.size = len(documents)

    def scores(self, seed: int) -> np.ndarray:
        """How much each document has in common with the document ``seed``."""
        ends = self.ends[self.terms[seed]]
        starts = np.where(self.terms[seed] > 0, self.ends[self.terms[seed] - 1], 0)
        sizes = ends - starts
        postings = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.document[postings], self.score[postings], self.size)


def _filled(pool: list[tuple], weights: np.ndarray, window: int, last: bool) -> Iterator[list[tuple]]:
    """Sequences of pieces ``(doc_id, start, ids, doc_tokens)`` from ``pool``, which keeps what doesn't fill one.

    The ``last`` pool is used up by sequences of ever smaller powers of two.
    """
    shard = Shard([ids for _, _, ids, _ in pool], weights)
    left = np.array([len(ids) for _, _, ids, _ in pool])
    total, seed = left.sum(), 0
    while total >= (1 if last else window):
        size = min(window, 1 << int(total).bit_length() - 1)
        if left[seed] == 0:
            seed = int(np.argmax(left > 0))
        pieces, room, chosen = [], size, [seed]
        if left[seed] < size:
            free = np.flatnonzero(left)
            free = free[free != seed]
            chosen = [seed, *free[np.argsort(-shard.scores(seed)[free], kind="stable")].tolist()]
        for i in chosen:
            doc_id, start, ids, doc_tokens = pool[i]
            cut = len(ids) - left[i]
            piece = ids[cut:cut + room]
            pieces.append((doc_id, start + int(cut), piece, doc_tokens))
            left[i] -= len(piece)
            room -= len(piece)
            if room == 0:
                seed = i
                break
        total -= size
        yield pieces
    pool[:] = [(doc_id, start + len(ids) - int(n), ids[len(ids) - n:], doc_tokens)
               for (doc_id, start, ids, doc_tokens), n in zip(pool, left) if n]


def _packed(weights: np.ndarray, window: int, shard_documents: int):
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        pool = []
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _unpacked(batch)):
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    yield [(doc_id, start, ids[start:start + window], len(ids))]
                if whole < len(ids):
                    pool.append((doc_id, whole, ids[whole:], len(ids)))
                if len(pool) >= shard_documents:
                    yield from _filled(pool, weights, window, last=False)
        if pool:
            yield from _filled(pool, weights, window, last=True)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows = TaskContext.get().partitionId() << 32, []
        for number, pieces in enumerate(sequences(batches)):
            offset = 0
            for doc_id, start, ids, doc_tokens in pieces:
                rows.append((doc_id, start, ids.astype("<u4").tobytes(), doc_tokens, first + number, offset))
                offset += len(ids)
            if len(rows) >= 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE)

    return packed


def packed_sequences(documents: DataFrame, vocabulary: str, window: int = WINDOW,
                     shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """All tokens of ``documents(doc_id, text)`` in sequences of ``window`` tokens, a row for each piece of a document.

    ``ids`` are the piece's identifiers, 4 bytes each, low byte first. It starts after ``start`` of its document's
    ``doc_tokens``, the end-of-document one included, and lies at ``offset`` in the sequence ``sequence_id``.
    Few sequences are shorter than ``window``; their lengths, like ``window`` itself, are powers of two.
    ``vocabulary`` is a file of byte-pair ranks of at most 65,536 identifiers, which every executor can open.

    A null text counts as empty and is packed as its end. Repeated rows are packed each on their own, also without a
    ``doc_id``. An empty table gives an empty result. Other columns are ignored. A task holds one shard of the
    index and one whole document.
    """
    tokens = stored(documents.select("doc_id", "text").mapInArrow(
        _tokens(vocabulary), "doc_id bigint, ids binary, rare bigint"), "packing")
    # One number for each identifier of the vocabulary, however large the corpus.
    counted = (tokens.select("ids").mapInArrow(_spread, "token bigint, documents bigint")
               .groupBy("token").agg(F.sum("documents").alias("documents")).collect())
    spread, total = np.zeros(VOCABULARY), tokens.count()
    for token, found in counted:
        spread[token] = found
    # Tokens in more than half of all documents tell nothing.
    weights = np.maximum(0, np.log((total - spread + 0.5) / (spread + 0.5))) * (spread > 0)
    return (tokens.repartitionByRange("rare", "doc_id").sortWithinPartitions("rare", "doc_id").select("doc_id", "ids")
            .mapInArrow(_packed(weights, window, shard_documents),
                        "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the pieces of all documents lie in the sequences, with digests of their identifiers.

    ``tokenizers`` is the folder of the vocabulary, by default the one that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_sequences(read_corpus(spark, root, "documents"), vocabulary).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
