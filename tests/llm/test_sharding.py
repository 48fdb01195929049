"""Shards: sizes near equal, every document once, slots without gaps."""

import random
from collections import defaultdict

import pytest

from milpa.llm.sharding import document_shards, sharded
from tests.conftest import data_root


def sizes_of(rows):
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


@pytest.mark.parametrize("copies", [0, 3000])
def test_near_equal_bytes(spark, copies):
    random.seed(1)
    rows = [(i, f"{i // 2} " + "é" * (i // 2 % 200)) for i in range(4000)] + [(None, None), (5, ""), (5, "")]
    rows += [(10_000 + i, "copied " * 30) for i in range(copies)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS shard", "7 AS size")
    result = sharded(frame)
    assert result.columns == ["doc_id", "text", "size", "shard", "slot"]
    found = result.collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(rows, key=str)
    sizes = sizes_of(found)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8 + 1500
    if not copies:
        homes = defaultdict(set)
        for r in found:
            homes[r.text or ""].add(r.shard)
        assert all(len(h) == 1 for h in homes.values())


def test_few_large_documents_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "x" * 500_000), (2, "y"), (3, None)], "doc_id long, text string")
    assert len(sharded(frame).collect()) == 3
    sizes_of(sharded(frame).collect())
    assert sharded(frame.limit(0)).count() == 0


def test_all_documents(spark):
    root = data_root("sf0.01")
    found = document_shards(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    sizes = [r[1] for r in found.groupBy("shard").sum("size").collect()]
    longest = found.selectExpr("max(size)").first()[0]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < longest + 0.01 * sum(sizes) / 8
