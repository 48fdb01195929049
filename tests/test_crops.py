import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from milpa.operators import crops as crop_ops
from milpa.operators import modelling, profiling, scenarios
from milpa.plans import crops as jobs
from milpa.sources.tables import load_plots
from tests.compare import assert_frames_match, duckdb_frame
from tests.conftest import data_root

CASES = [
    (jobs.plot_quality_check, crop_ops.PLOT_QUALITY_CHECK_SQL, False),
    (jobs.plot_profile, crop_ops.PLOT_PROFILE_SQL, True),
    (jobs.feature_baseline, crop_ops.FEATURE_BASELINE_SQL, True),
    (jobs.feature_histograms, crop_ops.FEATURE_HISTOGRAMS_SQL, True),
    (jobs.scenario_grid, crop_ops.SCENARIO_GRID_SQL, True),
    (jobs.farm_season_yield, crop_ops.FARM_SEASON_YIELD_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, scale):
    root = data_root(scale)
    assert_frames_match(job(spark, root), duckdb_frame(root, sql), ordered=ordered)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profiling.describe(df, ["x"]).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "x double")
    rows = profiling.histogram(df, ["x"], 18).collect()
    assert len(rows) == 18 and rows[0]["count"] == 1 and rows[-1]["count"] == 1
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert profiling.histogram(const, ["x"], 18).collect()[-1]["count"] == 2


@pytest.mark.parametrize("n", [1, 7, 10, 1000])
def test_split_is_exact_and_repeatable(spark, n):
    df = spark.range(n).withColumnRenamed("id", "k")
    a = modelling.split(df, "k", 0.3, 42)
    assert a.filter("is_test").count() == math.ceil(3 * n / 10)
    assert a.count() == n
    b = modelling.split(df.repartition(5).orderBy(F.rand(1)), "k", 0.3, 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_split_of_trainable_plots(spark):
    split = jobs.train_test_split(spark, data_root("sf0.01"))
    n = split.count()
    assert split.filter("is_test").count() == math.ceil(3 * n / 10)
    assert split.select("plot_id").distinct().count() == n


def test_least_squares_matches_numpy(spark):
    root = data_root("sf0.01")
    pdf = duckdb_frame(root, crop_ops.CLEAN_PLOTS_SQL + """
        SELECT DISTINCT plot_id, lluvia_mm, fertilizacion, horas_sol, tch FROM p
        WHERE lluvia_mm IS NOT NULL AND fertilizacion IS NOT NULL AND horas_sol IS NOT NULL AND tch IS NOT NULL""")
    x = np.column_stack([np.ones(len(pdf)), pdf[["lluvia_mm", "fertilizacion", "horas_sol"]].to_numpy()])
    beta = np.linalg.lstsq(x, pdf["tch"].to_numpy(), rcond=None)[0]
    got = {r.variable: r.value for r in jobs.linear_coefficients(spark, root).collect()}
    for name, b in zip(["intercept", "lluvia_mm", "fertilizacion", "horas_sol"], beta):
        assert math.isclose(got[name], b, rel_tol=1e-7, abs_tol=1e-9)


def test_held_out_metrics_close_to_training_fit(spark):
    root = data_root("sf0.01")
    m = jobs.regression_metrics(spark, root).first()
    r2_train = jobs.linear_coefficients(spark, root).first().r2_train
    assert abs(m.r2 - r2_train) <= 0.03


@pytest.mark.parametrize("budget,expected", [(419.0, 0), (420.0, 1), (1100.0, 289)])
def test_budget_boundaries(spark, budget, expected):
    root = data_root("sf0.01")
    plots = jobs.load_plots(spark, root)
    model = jobs.linear_model(spark, root)
    _, feasible = jobs._scenarios(spark, plots, model, budget)
    best = scenarios.best_scenario(feasible).collect()
    assert feasible.count() == expected
    assert len(best) == (1 if expected else 0)


def test_best_scenario_under_known_model(spark):
    # The yield formula behind the study's invented data, used as a known model.
    model = modelling.LinearModel(("lluvia_mm", "fertilizacion", "horas_sol"), 0.0,
                                  {"lluvia_mm": 0.018, "fertilizacion": 0.12, "horas_sol": 0.7})
    root = data_root("sf0.01")
    _, feasible = jobs._scenarios(spark, jobs.load_plots(spark, root), model)
    best = scenarios.best_scenario(feasible).first()
    assert (best.fertilizacion, best.horas_sol, best.costo) == (280.0, 6.0, 740.0)


def test_profit_pivot_holds_the_feasible_scenarios(spark):
    root = data_root("sf0.01")
    rows = jobs.profit_pivot(spark, root).collect()
    assert len(rows) == 17 and len(rows[0]) == 18
    feasible = jobs.feasible_scenarios(spark, root).collect()
    levels = {r.horas_sol for r in jobs.scenario_grid(spark, root).collect()}
    place = {level: i for i, level in enumerate(sorted(levels), 1)}
    cells = {(r[0], i): r[i] for r in rows for i in range(1, 18) if r[i] is not None}
    expected = {(r.fertilizacion, place[r.horas_sol]): r.beneficio for r in feasible}
    assert expected and cells.keys() == expected.keys()
    assert all(math.isclose(cells[k], expected[k], rel_tol=1e-9) for k in cells)


def test_approximate_split_needs_no_shuffle(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    out = modelling.split(df, "k", 0.3, 7, exact=False)
    share = out.filter("is_test").count() / 20000
    assert abs(share - 0.3) < 0.02
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()


def test_metrics_agree_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    root = data_root("sf0.01")
    plots = jobs.load_plots(spark, root).dropna(subset=["lluvia_mm", "fertilizacion", "horas_sol", "tch"])
    scored = modelling.predict(jobs.linear_model(spark, root), plots)
    m = modelling.metrics(scored).first()
    ev = RegressionEvaluator(labelCol="tch", predictionCol="tch_pred")
    assert math.isclose(m.r2, ev.setMetricName("r2").evaluate(scored), rel_tol=1e-9)
    assert math.isclose(m.mae, ev.setMetricName("mae").evaluate(scored), rel_tol=1e-9)


def test_rejected_plots_are_quarantined(spark):
    checked, rejected = jobs.quality_check_with_quarantine(spark, data_root("odd"))
    expected = sorted(r.plot_id for r in checked.filter("status = 'reject'").collect())
    assert expected and sorted(r.plot_id for r in rejected.collect()) == expected
    assert "lluvia_mm" in rejected.columns


def test_linear_study_and_predictions_agree_with_numpy(spark):
    root = data_root("sf0.01")
    plots = load_plots(spark, root)
    frame = plots.toPandas()
    features = ["lluvia_mm", "fertilizacion", "horas_sol"]
    known = frame.dropna(subset=[*features, "tch"])
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(known)), known[features]]), known["tch"], rcond=None)[0]
    pending = frame[frame["tch"].isna()].dropna(subset=features).set_index("plot_id")
    found = {r.plot_id: r.tch_pred for r in jobs.linear_predict(spark, root).collect()}
    assert set(found) == set(pending.index)
    expected = beta[0] + pending[features].to_numpy() @ beta[1:]
    assert np.allclose([found[i] for i in pending.index], expected)

    best = jobs.best_scenario(spark, root).first()
    top = jobs.top_scenarios(spark, root).collect()
    feasible = jobs.feasible_scenarios(spark, root).collect()
    ranked = sorted(feasible, key=lambda r: (-r.beneficio, r.fertilizacion, r.horas_sol))
    assert [(r.fertilizacion, r.horas_sol) for r in top] == [(r.fertilizacion, r.horas_sol) for r in ranked[:5]]
    assert (best.beneficio, best.feasible) == (ranked[0].beneficio, len(feasible))

    study = jobs.linear_yield_study(spark, root).first()
    split = modelling.split(jobs.crops.with_status(plots, "train"), "plot_id", 0.3, jobs.SPLIT_SEED).toPandas()
    train = split[~split["is_test"]]
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[features]]), train["tch"], rcond=None)[0]
    assert np.allclose((study.intercept, study.b_lluvia, study.b_fert, study.b_sol), beta)
    assert (study.n_train, study.n_test) == (len(train), len(split) - len(train))


def test_seasons_merge_into_the_model_of_all_plots(spark):
    plots = jobs.load_plots(spark, data_root("sf0.01"))
    merged = modelling.fit_moments(modelling.linear_moments(plots, jobs.LINEAR, "tch", "season").collect(), jobs.LINEAR)
    whole = modelling.fit_linear(plots, jobs.LINEAR)
    assert merged.n == whole.n and merged.intercept == pytest.approx(whole.intercept)
    assert merged.coefficients == pytest.approx(whole.coefficients)
    with pytest.raises(modelling.NotEnoughRows):
        modelling.fit_linear(plots.withColumn("horas_sol", F.col("fertilizacion") * 2 + 1), jobs.LINEAR)
