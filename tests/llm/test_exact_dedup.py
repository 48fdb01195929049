"""Exact duplicates against a dictionary of texts, also when most fingerprints collide."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milpa.llm import exact_dedup
from milpa.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode, repeated_prints


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(0, 2**48 - 1), min_size=1, max_size=200))
def test_coding_is_reversible(values):
    values = np.array(sorted(values))
    assert golomb_decode(len(values), *golomb_encode(values)).tolist() == values.tolist()


def plain(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(text or "", []).append(doc)
    result = []
    for text, ids in groups.items():
        known = [x for x in ids if x is not None]
        keep = max(known) if known else None
        stay = ids.index(keep)
        result += [(d, keep, len(ids), i == stay, hashlib.sha256(text.encode()).hexdigest()) for i, d in enumerate(ids)]
    return sorted(result, key=str)


@pytest.mark.parametrize("print_bits, broadcast", [(3, 2_000_000), (48, 2_000_000), (48, 0)])
def test_equals_grouping_by_text(spark, monkeypatch, print_bits, broadcast):
    monkeypatch.setattr(exact_dedup, "BROADCAST_PRINTS", broadcast)
    random.seed(2)
    rows = [(i, random.choice(["", None, "a", "A", "a ", "é", "x" * 300_000, "t"]) if i % 3 else f"text {i}")
            for i in range(300)]
    rows += [(7, "twice"), (7, "twice"), (None, "no id"), (None, "a"), (None, None)]
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 print", "2 row")
    got = exact_duplicates(frame, print_bits)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows)


def test_many_owners_and_senders(spark):
    values = [random.Random(4).randrange(2**20) for _ in range(4000)]
    frame = spark.createDataFrame([(v,) for v in values], "print long").repartition(6)
    got = repeated_prints(frame, 20, prints_per_owner=100)
    assert sorted(r.print for r in got.collect()) == sorted({v for v in values if values.count(v) > 1})


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
