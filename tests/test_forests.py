import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from milpa import schemas
from milpa.operators import modelling, profiling, scenarios
from milpa.plans import crops as jobs
from milpa.sources.tables import CROP_FEATURES
from tests.conftest import data_root


def test_forest_study_invariants(spark, scratch_dir):
    root = data_root("sf0.01")
    plots, split, model = jobs.yield_forest(spark, root, trees=40, depth=6)
    ranking = modelling.importance(model, CROP_FEATURES, spark).collect()
    values = [r.importancia for r in ranking]
    assert math.isclose(sum(values), 1.0, abs_tol=1e-9) and all(0 <= v <= 1 for v in values)
    assert values == sorted(values, reverse=True)
    assert {ranking[0].variable, ranking[1].variable} == {"lluvia_mm", "fertilizacion"}
    m = modelling.metrics(modelling.predict(model, split.filter("is_test"))).first()
    assert m.r2 >= 0.6

    lo, hi = split.filter(~F.col("is_test")).agg(F.min("tch"), F.max("tch")).first()
    baseline = profiling.baseline(plots, CROP_FEATURES)
    curve = scenarios.what_if(model, baseline, CROP_FEATURES, "fertilizacion", steps=40).collect()
    assert [r.step for r in curve] == list(range(40))
    assert all(lo <= r.tch_pred <= hi for r in curve)

    path = f"{scratch_dir}/model"
    model.write().overwrite().save(path)
    pending = jobs.crops.with_status(plots, "score")
    before = modelling.predict(model, pending).select("plot_id", "tch_pred")
    after = modelling.predict(PipelineModel.load(path), pending).select("plot_id", "tch_pred")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_partial_dependence_in_label_range(spark):
    root = data_root("sf0.01")
    plots, split, model = jobs.yield_forest(spark, root, trees=20, depth=5)
    complete = jobs.crops.quality_check(plots).filter(F.col("status").isin("train", "score"))
    baseline = profiling.baseline(plots, CROP_FEATURES)
    pd_rows = scenarios.partial_dependence(model, complete.select(*CROP_FEATURES), baseline,
                                           ("fertilizacion", "horas_sol"), 10).collect()
    lo, hi = split.filter(~F.col("is_test")).agg(F.min("tch"), F.max("tch")).first()
    assert len(pd_rows) == 100 and all(lo <= r.pd_tch <= hi for r in pd_rows)


def test_partial_dependence_is_the_mean_of_all_predictions(spark, monkeypatch):
    plots, _, model = jobs.yield_forest(spark, data_root("sf0.001"), trees=7, depth=5)
    complete = plots.dropna(subset=list(CROP_FEATURES)).select(*CROP_FEATURES)
    axes = ("fertilizacion", "horas_sol")
    # Scoring each plot once for each point is what takes too long with many plots.
    monkeypatch.setattr(scenarios, "predict", None)
    found = scenarios.partial_dependence(model, complete, profiling.ranges(complete, axes), axes, 4).collect()
    assert len(found) == 16
    grid = spark.createDataFrame([tuple(r[:2]) for r in found], "fertilizacion double, horas_sol double")
    scored = modelling.predict(model, complete.drop(*axes).crossJoin(grid)).groupBy(*axes).agg(F.avg("tch_pred")).collect()
    expected = {tuple(r[:2]): r[2] for r in scored}
    assert all(math.isclose(r.pd_tch, expected[r[0], r[1]], rel_tol=1e-9) for r in found)


def test_fitting_keeps_no_table_of_reached_nodes(spark):
    _, _, model = jobs.yield_forest(spark, data_root("sf0.001"), trees=2, depth=2)
    assert not model.stages[-1].getCacheNodeIds()


def test_forest_depends_on_its_rows_only(spark):
    _, split = jobs._forest_split(spark, data_root("sf0.1"))
    train = split.filter(~F.col("is_test"))
    found = [modelling.fit_forest(train.repartition(n), CROP_FEATURES, trees=5, max_depth=5).stages[-1].featureImportances
             for n in (1, 7)]
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(*found))


def test_forest_sizes_and_saved_model(spark):
    root = data_root("sf0.01")
    plots, split, model = jobs.yield_forest(spark, root, trees=120, depth=3)
    test = split.filter("is_test")
    sweep = {r.trees: r for r in jobs.forest_size_sweep(spark, root, depth=3).collect()}
    assert sorted(sweep) == [40, 120, 300]
    expected = modelling.metrics(modelling.predict(model, test)).first()
    assert math.isclose(sweep[120].r2, expected.r2, rel_tol=1e-9) and math.isclose(sweep[120].mae, expected.mae, rel_tol=1e-9)
    study = jobs.forest_yield_study(spark, root, depth=3).first()
    assert (study.n_train, study.n_test) == (split.filter("NOT is_test").count(), test.count())
    assert math.isclose(study.r2, expected.r2, rel_tol=1e-9)
    saved = jobs.model_save_load(spark, root, depth=3).select("plot_id", "tch_pred").collect()
    scored = modelling.predict(model, jobs.crops.with_status(plots, "score")).select("plot_id", "tch_pred").collect()
    assert dict(map(tuple, saved)) == dict(map(tuple, scored)) and saved


def test_forecast_backtest_and_sensitivity(spark):
    root = data_root("sf0.01")
    plots, split, model = jobs.yield_forest(spark, root, depth=4)
    checked = jobs.crops.quality_check(plots).toPandas()
    lo, hi = split.filter("NOT is_test").agg(F.min("tch"), F.max("tch")).first()
    season = checked["season"].max()
    now = checked[checked["season"] == season]
    pending = modelling.predict(model, jobs.crops.with_status(plots, "score")).select("plot_id", "tch_pred").toPandas()
    value = now["tch"].fillna(now["plot_id"].map(pending.set_index("plot_id")["tch_pred"]))
    expected = value.groupby(now["farm_id"]).mean()
    found = jobs.season_yield_forecast(spark, root, depth=4).collect()
    assert {r.farm_id for r in found} == set(now["farm_id"]) and {r.season for r in found} == {season}
    assert sum(r.parcelas for r in found) == len(now) and sum(r.cosechadas for r in found) == now["tch"].notna().sum()
    assert sum(r.sin_dato for r in found) == (now["tch"].isna() & (now["status"] == "reject")).sum()
    for r in found:
        mean = expected[r.farm_id]
        assert (r.tch_previsto is None and math.isnan(mean)) or math.isclose(r.tch_previsto, mean)

    tests = jobs.season_backtest(spark, root, depth=4).collect()
    known = checked[checked["status"] == "train"]
    assert [r.season for r in tests] == sorted(known["season"].unique())[1:]
    assert all(r.n_train == (known["season"] < r.season).sum() and r.n_test == (known["season"] == r.season).sum() for r in tests)

    curves = jobs.sensitivity_study(spark, root, depth=4).collect()
    assert len(curves) == 240 and all(lo <= r.tch_pred <= hi for r in curves)
    fertiliser = sorted((r.step, r.value, r.tch_pred) for r in curves if r.variable == "fertilizacion")
    assert fertiliser == sorted(map(tuple, jobs.what_if(spark, root, depth=4).collect()))
    for f in CROP_FEATURES:
        ys = [r.tch_pred for r in curves if r.variable == f]
        assert {r.efecto for r in curves if r.variable == f} == {max(ys) - min(ys)}


@pytest.mark.parametrize("first", [1, 2, 4])
def test_backtest_of_small_seasons(spark, scratch_dir, first):
    """Seasons with few plots, one without any that count, and a feature that never changes."""
    def plot(i, season, tch):
        return (i, 1, season, 1000.0 + i * 7 % 5, 50.0, 100.0 + i * i % 7, 8.0, 500.0 + i, 400.0, tch)

    plots = [plot(i, "2022-A", 80.0 + i) for i in range(first)] + [plot(9, "2022-B", None)]
    plots += [plot(10 + i, "2023-A", 90.0 - i) for i in range(3)] + [plot(20, "2023-B", 85.0)]
    spark.createDataFrame(plots, schemas.TABLE_SCHEMAS["crop_plots"]).write.parquet(f"{scratch_dir}/crop_plots.parquet")
    rows = jobs.season_backtest(spark, scratch_dir, depth=2).collect()
    assert [(r.season, r.n_train, r.n_test) for r in rows] == [("2023-A", first, 3), ("2023-B", first + 3, 1)]
    assert all(r.r2_lineal is None and r.mae_lineal is None and r.mae_bosque is not None for r in rows)
    assert rows[1].r2_bosque is None
