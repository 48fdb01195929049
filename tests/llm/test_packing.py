"""Packed sequences hold every token once; the index agrees with scores worked out one by one."""

import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from milpa.llm.packing import VOCABULARY, Shard, packed_documents, packed_sequences

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def token_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*found.ids, 1] for found in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def sequences(pieces, window):
    """The pieces by sequence, which must follow one another and fill a power of two."""
    found = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        before = found.setdefault(p.sequence_id, [])
        assert p.offset == sum(q.length for q in before)
        before.append(p)
    for parts in found.values():
        size = sum(p.length for p in parts)
        assert size <= window and size & size - 1 == 0
    return found


@pytest.mark.parametrize("window, shard", [(64, 3), (2048, 512)])
def test_every_token_lies_in_one_piece(spark, window, shard):
    texts = [None, "", "one", "<|endoftext|> is text here", "Año 2024,\n\n  día  ", "x" * 50_000, "a word " * 9000, *["the same"] * 40,
             *[f"document {i} speaks of {['rivers', 'stars'][i % 2]} " * (i % 9) for i in range(60)]]
    rows = [(i if i % 11 else None, text) for i, text in enumerate(texts)] + [(1, "one"), (1, "one")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' ids", "1 rare").repartition(4)
    pieces = packed_sequences(frame, RANKS, window, shard).selectExpr("*", "octet_length(ids) div 4 as length").collect()
    sequences(pieces, window)
    got, expected = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        got.setdefault(p.doc_id, []).extend((p.start + i, t, p.doc_tokens) for i, t in enumerate(ids))
    for (doc_id, _), ids in zip(rows, token_ids([text for _, text in rows])):
        expected.setdefault(doc_id, []).extend((i, t, len(ids)) for i, t in enumerate(ids))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_whole_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    ids = dict(zip((d.doc_id for d in docs), token_ids([d.text for d in docs])))
    pieces = packed_documents(spark, root).collect()
    found = sequences(pieces, 2048)
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    assert sum(sum(p.length for p in parts) == 2048 for parts in found.values()) > 0.8 * len(found)
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert (p.doc_tokens, p.ids_crc32) == (len(ids[p.doc_id]), zlib.crc32(np.array(part, "<u4").tobytes()))


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_scores_are_those_of_the_formula():
    random = np.random.default_rng(7)
    documents = [np.minimum(random.zipf(1.3, random.integers(1, 80)), 500).astype("<u2") for _ in range(40)]
    weights = np.zeros(VOCABULARY)
    weights[2:] = random.random(VOCABULARY - 2)
    shard, mean = Shard(documents, weights), np.mean([len(d) for d in documents])
    for seed in (0, 17, 39):
        expected = []
        for ids in documents:
            counts = {int(t): int((ids == t).sum()) for t in set(documents[seed].tolist())}
            expected.append(sum(weights[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(ids) / mean)) for t, n in counts.items()))
        assert all(map(math.isclose, shard.scores(seed), expected))
