"""Forests without a depth limit: trees against a plain search, nodes split by Spark, accuracy."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from milpa.operators import deep_forests, modelling
from milpa.plans import crops as jobs
from milpa.sources.tables import CROP_FEATURES
from tests.conftest import data_root

FEATURES = ("a", "b")
SCHEMA = "id long, a double, b double, tch double"


def plain_error(x, y, w):
    """Squared error left by the best single split of the rows, or None where no feature varies."""
    def error(side):
        mean = np.average(y[side], weights=w[side])
        return (w[side] * (y[side] - mean) ** 2).sum()

    cuts = [(x[:, j] <= t) for j in range(x.shape[1]) for t in np.unique(x[:, j])[:-1]]
    return min((error(cut) + error(~cut) for cut in cuts), default=None)


def check_node(tree, i, x, y, w):
    """Node ``i`` and all below it split as a search over all splits would."""
    assert math.isclose(tree["value"][i], np.average(y, weights=w), abs_tol=1e-9)
    best = plain_error(x, y, w)
    if best is None or (y == y[0]).all():
        assert tree["feature"][i] == -1
        return
    left = x[:, tree["feature"][i]] <= tree["threshold"][i]
    whole = (w * (y - np.average(y, weights=w)) ** 2).sum()
    assert math.isclose(whole - tree["gain"][i], best, abs_tol=1e-6)
    for side, child in ((left, 0), (~left, 1)):
        check_node(tree, tree["below"][i] + child, x[side], y[side], w[side])


@pytest.mark.parametrize("seed", range(8))
def test_every_split_is_the_best(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 80))
    x, y = rng.integers(0, 6, (n, 3)).astype(float), rng.integers(0, 5, n).astype(float)
    w = rng.integers(1, 4, n).astype(float)
    check_node(deep_forests._grown(x, y, w), 0, x, y, w)


@pytest.mark.parametrize("node_rows", [10_000, 90])
def test_a_tree_knows_its_own_rows(spark, scratch_dir, node_rows):
    """Whether tasks or Spark split the nodes, a whole tree returns the labels it has seen."""
    rng = random.Random(3)
    rows = [(i, rng.gauss(0, 1), float(i % 7), rng.gauss(80, 9)) for i in range(400)]
    # Many rows that can't be told apart, a rare value beside a frequent one, and rows that don't count.
    rows += [(1000 + i, 50.0, 1.0, 60.0 + i % 2) for i in range(100)] + [(2000, None, 1.0, 5.0), (2001, 1.0, 1.0, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    forest = deep_forests.fit_deep_forest(frame, FEATURES, "tch", "id", scratch_dir, trees=2, node_rows=node_rows)
    assert forest.splits.isEmpty() == (node_rows == 10_000)
    for tree in range(2):
        one = deep_forests.DeepForest(
            FEATURES, 1, *[t.where(F.col("tree") == tree).withColumn("tree", F.lit(0)) for t in (forest.splits, forest.subtrees)])
        drawn = {r.id for r in frame.withColumn("tree", F.lit(tree)).where(deep_forests._drawn("id", 42) > 0).collect()}
        found = deep_forests.predict_deep(one, frame, node_rows=node_rows).collect()
        assert len(found) == len(rows)
        assert all(math.isclose(r.tch, r.tch_pred) for r in found if r.id in drawn and r.id < 1000)
        alike = {r.tch_pred for r in found if 1000 <= r.id < 2000}
        assert len(alike) == 1 and 60 < alike.pop() < 61
        assert [r.tch_pred for r in found if r.id == 2000] == [None]
    again = deep_forests.load_deep_forest(spark, scratch_dir, FEATURES, 2)
    a, b = ({r.id: r.tch_pred for r in deep_forests.predict_deep(f, frame).collect()} for f in (forest, again))
    assert all(a[i] == b[i] or math.isclose(a[i], b[i]) for i in a)


def test_samples_are_poisson_draws(spark):
    draws = spark.range(40_000).withColumn("tree", F.lit(1)).select(deep_forests._drawn("id", 5).alias("w"))
    mean, variance, none = draws.agg(F.avg("w"), F.var_pop("w"), F.avg((F.col("w") == 0).cast("int"))).first()
    assert abs(mean - 1) < 0.03 and abs(variance - 1) < 0.05 and abs(none - math.exp(-1)) < 0.01


def test_no_stored_table_repeats_the_rows_for_each_tree(spark, scratch_dir, monkeypatch):
    rng, sizes, stored = random.Random(5), [], deep_forests.stored
    frame = spark.createDataFrame([(i, rng.random(), rng.random(), rng.gauss(80, 9)) for i in range(2000)], SCHEMA)

    def counted(table, job):
        found = stored(table, job)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(deep_forests, "stored", counted)
    forest = deep_forests.fit_deep_forest(frame, FEATURES, "tch", "id", scratch_dir, trees=5, node_rows=300)
    assert forest.splits.select("tree").distinct().count() == 5
    assert deep_forests.predict_deep(forest, frame, node_rows=300).where("tch_pred IS NOT NULL").count() == 2000
    assert max(sizes) == 2000


def test_at_least_as_accurate_as_trees_of_limited_depth(spark, scratch_dir):
    _, split, limited = jobs.yield_forest(spark, data_root("sf0.1"), trees=30)
    train, test = split.filter("NOT is_test"), split.filter("is_test")
    base = modelling.metrics(modelling.predict(limited, test)).first()
    for name, node_rows in (("tasks", deep_forests.NODE_ROWS), ("spark", 2_000)):
        forest = deep_forests.fit_deep_forest(train, CROP_FEATURES, "tch", "plot_id", f"{scratch_dir}/{name}", 30,
                                              leaf_rows=jobs.DEEP_LEAF_ROWS, node_rows=node_rows)
        found = modelling.metrics(deep_forests.predict_deep(forest, test)).first()
        assert found.n == base.n and found.r2 >= base.r2
        ranking = deep_forests.deep_importance(forest).collect()
        assert len(ranking) == len(CROP_FEATURES) and math.isclose(sum(r.importancia for r in ranking), 1)
        assert {r.variable for r in ranking[:2]} == {"lluvia_mm", "fertilizacion"}


def test_study_counts_its_plots(spark):
    root = data_root("sf0.01")
    plots = jobs.load_plots(spark, root)
    study = jobs.deep_forest_study(spark, root).first()
    assert study.n_train + study.n_test == jobs.crops.with_status(plots, "train").count()
    assert study.n_pending == jobs.crops.with_status(plots, "score").count()
    assert study.r2 >= 0.6 and study.top_feature in ("lluvia_mm", "fertilizacion")
