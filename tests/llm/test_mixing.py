"""Mixtures: targets against step-by-step sharing, and what is taken against the targets."""

import random
import re

import pytest

from milpa.llm.mixing import MAX_REPEATS, mixed, mixture_shares, permuted, source_targets
from pyspark.sql import functions as F


def plain_targets(sizes):
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and open_:
        total = sum(weight[n] for n in open_)
        for n in open_:
            target[n] += left * weight[n] / total
        left = sum(max(0.0, target[n] - 3 * sizes[n]) for n in open_)
        for n in list(open_):
            if target[n] >= 3 * sizes[n]:
                target[n] = 3.0 * sizes[n]
                open_.remove(n)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 2, "c": 1000, "d": 50, None: 7}, {"x": 5}, {"a": 0, "b": 9}, {None: 0},
    {"é": 10, "z": 500, "Z": 1, "a": 3, "b": 4000}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_targets(frame).collect()}
    assert found == pytest.approx(plain_targets(sizes), rel=1e-9)


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutation(spark, size):
    number = permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3))
    assert sorted(r[0] for r in spark.range(size).select(number).collect()) == list(range(size))


def documents(spark):
    random.seed(8)
    rows = []
    for i in range(900):
        source = random.choice(["a", "a", "a", "a", "b", "c", "d", None])
        rows.append((i, " ".join("w" * random.randrange(1, 5) for _ in range(random.randrange(400))), source))
    rows += [(900, None, "a"), (901, "", "e"), (902, "   x\ty\x0bz", "b"), (5, "twice", "a"), (5, "twice", "a"),
             (None, "no id", None), (903, "long text " * 60_000, "a")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 AS size", "2 AS key", "'x' AS place")


def test_takes_what_the_targets_say(spark):
    rows, frame = documents(spark)
    found = mixture_shares(frame).collect()
    words = sorted((len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in rows))
    assert sorted(r.size for r in found) == words
    assert all(0 <= r.taken <= MAX_REPEATS * r.size for r in found)
    by_source = {}
    for r in found:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    for (_, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 0.02 * target + 3 * 64
    assert sorted(map(str, mixture_shares(frame.repartition(7)).collect())) == sorted(map(str, found))


def test_mixed_documents_are_whole_and_in_proportion(spark):
    rows, frame = documents(spark)
    frame = frame.where("doc_id IS NULL OR doc_id <> 903")  # one text of a third of all words
    result = mixed(frame)
    assert result.columns == frame.columns
    taken = mixture_shares(frame).agg(F.sum("taken")).first()[0]
    out = result.select("doc_id", "text", "source").collect()
    assert set(map(tuple, out)) <= set(rows)
    assert abs(sum(len((r.text or "").split()) for r in out) - taken) < 0.05 * taken


def test_empty_table(spark):
    _, frame = documents(spark)
    assert mixture_shares(frame.limit(0)).count() == 0
    assert mixed(frame.where("text IS NULL")).count() == 0
