"""Crop-yield jobs over ``<root>/crop_plots.parquet``: profiling, models and scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.operators import crops, deep_forests, modelling, profiling, scenarios
from milpa.session import run_folder
from milpa.sources.sinks import written
from milpa.sources.tables import CROP_FEATURES, CROP_LABEL, load_plots

LINEAR = modelling.LINEAR_FEATURES
PROFILE_COLUMNS = (*CROP_FEATURES, CROP_LABEL)
FOREST_TREES = 120
# Levels of the jobs' trees unless they are told otherwise. Deeper trees fit closer and make a larger model.
FOREST_DEPTH = 8
# Smallest leaf of trees without a depth limit. Smaller ones follow the noise of single plots.
DEEP_LEAF_ROWS = 5
SPLIT_SEED = 42


def plot_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Every plot marked train, score or reject, with its count of missing features.

    Rejected plots are also written, whole, to a ``quarantine`` table in a run folder.
    """
    return quality_check_with_quarantine(spark, root)[0]


def quality_check_with_quarantine(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The marked plots, and the quarantine table of those rejected."""
    out = run_folder(spark, "plot_quality_check")
    checked = written(crops.quality_check(load_plots(spark, root)), f"{out}/checked")
    rejected = written(checked.filter(F.col("status") == "reject"), f"{out}/quarantine")
    return checked.select("plot_id", "season", "missing_features", "status"), rejected


def farm_season_yield(spark: SparkSession, root: str) -> DataFrame:
    """Plots, harvested plots and yield range per farm and season."""
    return crops.farm_season_yield(load_plots(spark, root))


def plot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of every feature and the label."""
    return profiling.describe(load_plots(spark, root), PROFILE_COLUMNS)


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Every feature and the label in 18 equal-width bins."""
    return profiling.histogram(load_plots(spark, root), PROFILE_COLUMNS, 18)


def feature_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, minimum and maximum of each feature."""
    return profiling.baseline(load_plots(spark, root), CROP_FEATURES)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """A seeded, exact 70/30 split of the trainable plots."""
    train = crops.with_status(load_plots(spark, root), "train")
    return modelling.split(train, "plot_id", 0.3, SPLIT_SEED).select("plot_id", "is_test")


def _complete(plots: DataFrame, cols) -> DataFrame:
    return plots.dropna(subset=list(cols))


def _fit_on_all(plots: DataFrame) -> modelling.LinearModel:
    return modelling.fit_linear(_complete(plots, (*LINEAR, CROP_LABEL)), LINEAR, CROP_LABEL)


def linear_model(spark: SparkSession, root: str) -> modelling.LinearModel:
    """The three-feature least-squares model fitted on every complete, labelled plot."""
    return _fit_on_all(load_plots(spark, root))


def linear_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of the least-squares yield model, with its training R²."""
    plots = _complete(load_plots(spark, root), (*LINEAR, CROP_LABEL))
    model = modelling.fit_linear(plots, LINEAR, CROP_LABEL)
    fit = modelling.metrics(modelling.predict(model, plots), CROP_LABEL).select(F.col("r2").alias("r2_train"))
    return modelling.coefficients(model, spark).crossJoin(F.broadcast(fit))


def linear_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predicted yield of the plots not yet harvested."""
    plots = load_plots(spark, root)
    model = _fit_on_all(plots)
    pending = plots.filter(F.col(CROP_LABEL).isNull()).dropna(subset=list(LINEAR))
    return modelling.predict(model, pending).select("plot_id", "season", "tch_pred")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Held-out R² and MAE of the least-squares model fitted on the training split."""
    plots = _complete(load_plots(spark, root), (*LINEAR, CROP_LABEL))
    split = modelling.split(plots, "plot_id", 0.3, SPLIT_SEED)
    model = modelling.fit_linear(split.filter(~F.col("is_test")), LINEAR, CROP_LABEL)
    test = modelling.predict(model, split.filter(F.col("is_test")))
    m = modelling.rounded_metrics(test, CROP_LABEL)
    n_train = split.filter(~F.col("is_test")).agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(m).select("n_train", F.col("n").alias("n_test"), "r2", "mae")


def _scenarios(spark: SparkSession, plots: DataFrame, model, budget: float = scenarios.DEFAULT_BUDGET):
    fixed = [f for f in model.features if f not in scenarios.DEFAULT_AXES]
    baseline = profiling.baseline(plots, fixed)
    grid = scenarios.scenario_grid(spark, scenarios.DEFAULT_AXES)
    full = scenarios.attach_baseline(grid, baseline, fixed)
    return full, scenarios.evaluate_scenarios(full, model, scenarios.DEFAULT_UNIT_COSTS,
                                              scenarios.DEFAULT_PRICE, budget)


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    """The 17 x 17 fertiliser and sun-hour decisions, with rainfall at its median."""
    baseline = profiling.baseline(load_plots(spark, root), ["lluvia_mm"])
    grid = scenarios.scenario_grid(spark, scenarios.DEFAULT_AXES)
    return (scenarios.attach_baseline(grid, baseline, ["lluvia_mm"])
            .select("fertilizacion", "horas_sol", "lluvia_mm").orderBy("fertilizacion", "horas_sol"))


def feasible_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Scenarios within the budget, with predicted yield, cost and profit."""
    plots = load_plots(spark, root)
    model = _fit_on_all(plots)
    _, feasible = _scenarios(spark, plots, model)
    return (feasible.select("fertilizacion", "horas_sol", "tch_pred", "costo", "beneficio")
            .orderBy("fertilizacion", "horas_sol"))


def profit_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Profit matrix: fertiliser levels down, sun-hour levels across, infeasible cells empty."""
    plots = load_plots(spark, root)
    model = _fit_on_all(plots)
    full, feasible = _scenarios(spark, plots, model)
    return scenarios.profit_matrix(feasible, full, "fertilizacion", "horas_sol", 17)


def top_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """The five most profitable feasible scenarios."""
    plots = load_plots(spark, root)
    model = _fit_on_all(plots)
    return scenarios.top_scenarios(_scenarios(spark, plots, model)[1])


def best_scenario(spark: SparkSession, root: str) -> DataFrame:
    """The most profitable feasible scenario and the number of feasible ones."""
    plots = load_plots(spark, root)
    model = _fit_on_all(plots)
    return scenarios.best_scenario(_scenarios(spark, plots, model)[1])


def linear_yield_study(spark: SparkSession, root: str) -> DataFrame:
    """The whole linear study: profile, split, fit, evaluate, explain and pick the best scenario.

    The profile and the coefficients are written as tables in a run folder beside the result.
    """
    out = run_folder(spark, "linear_yield_study")
    plots = written(load_plots(spark, root), f"{out}/plots")
    profiling.describe(plots, PROFILE_COLUMNS).write.mode("overwrite").parquet(f"{out}/profile")
    split = written(modelling.split(crops.with_status(plots, "train"), "plot_id", 0.3, SPLIT_SEED), f"{out}/split")
    train = split.filter(~F.col("is_test"))
    model = modelling.fit_linear(train, LINEAR, CROP_LABEL)
    modelling.coefficients(model, spark).write.mode("overwrite").parquet(f"{out}/coefficients")
    m = modelling.rounded_metrics(modelling.predict(model, split.filter(F.col("is_test"))), CROP_LABEL)
    best = scenarios.best_scenario(_scenarios(spark, plots, model)[1])
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    coef = spark.createDataFrame(
        [(model.intercept, model.coefficients["lluvia_mm"], model.coefficients["fertilizacion"],
          model.coefficients["horas_sol"])],
        "intercept double, b_lluvia double, b_fert double, b_sol double")
    return (n_train.crossJoin(m).crossJoin(coef).crossJoin(best)
            .select("n_train", F.col("n").alias("n_test"), "r2", "mae", "intercept", "b_lluvia", "b_fert",
                    "b_sol", F.col("fertilizacion").alias("best_fertilizacion"),
                    F.col("horas_sol").alias("best_horas_sol"), F.col("beneficio").alias("best_beneficio"),
                    "feasible"))


# --- forests --------------------------------------------------------------------------------


def _forest_split(spark: SparkSession, root: str):
    """The plots and the split of the trainable ones, both written once for all steps that follow."""
    out = run_folder(spark, "yield_forest")
    plots = written(load_plots(spark, root), f"{out}/plots")
    split = modelling.split(crops.with_status(plots, "train"), "plot_id", 0.3, SPLIT_SEED)
    return plots, written(split, f"{out}/split")


def yield_forest(spark: SparkSession, root: str, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH):
    """The yield forest fitted on the training split of the trainable plots."""
    plots, split = _forest_split(spark, root)
    model = modelling.fit_forest(split.filter(~F.col("is_test")), CROP_FEATURES, CROP_LABEL, trees, depth, 42)
    return plots, split, model


def forest_yield_study(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """The whole forest study: fit, evaluate, rank importance, sweep fertiliser and save the model.

    The importance table, the what-if curve and the fitted model are written to a run folder.
    """
    plots, split, model = yield_forest(spark, root, depth=depth)
    out = run_folder(spark, "forest_yield_study")
    model.write().overwrite().save(f"{out}/model")
    ranking = modelling.importance(model, CROP_FEATURES, spark)
    ranking.write.mode("overwrite").parquet(f"{out}/importance")
    baseline = profiling.baseline(plots, CROP_FEATURES)
    scenarios.what_if(model, baseline, CROP_FEATURES, "fertilizacion", steps=40) \
        .write.mode("overwrite").parquet(f"{out}/what_if")
    m = modelling.metrics(modelling.predict(model, split.filter(F.col("is_test"))), CROP_LABEL)
    n_train = split.filter(~F.col("is_test")).agg(F.count(F.lit(1)).alias("n_train"))
    top = ranking.limit(1).select(F.col("variable").alias("top_feature"))
    return (n_train.crossJoin(m).crossJoin(top)
            .select("n_train", F.col("n").alias("n_test"), "r2", "mae", "top_feature"))


def deep_forest_study(spark: SparkSession, root: str) -> DataFrame:
    """The yield forest without a depth limit: fitted, evaluated and used on the plots not yet harvested.

    The forest, the importance of the features and the predicted yields are tables in a run folder.
    """
    plots, split = _forest_split(spark, root)
    out = run_folder(spark, "deep_forest_study")
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    forest = deep_forests.fit_deep_forest(train, CROP_FEATURES, CROP_LABEL, "plot_id", f"{out}/model", FOREST_TREES,
                                          SPLIT_SEED, DEEP_LEAF_ROWS)
    ranking = written(deep_forests.deep_importance(forest), f"{out}/importance")
    # Plots to evaluate and plots to predict are scored together.
    asked = test.select("plot_id", "season", *CROP_FEATURES, CROP_LABEL).unionByName(
        crops.with_status(plots, "score").select("plot_id", "season", *CROP_FEATURES, CROP_LABEL))
    scored = written(deep_forests.predict_deep(forest, asked).select("plot_id", "season", CROP_LABEL, "tch_pred"), f"{out}/predicted")
    m = modelling.metrics(scored.filter(F.col(CROP_LABEL).isNotNull()), CROP_LABEL)
    pending = scored.agg(F.count_if(F.col(CROP_LABEL).isNull()).alias("n_pending"))
    top = ranking.orderBy(F.desc("importancia"), "variable").limit(1).select(F.col("variable").alias("top_feature"))
    return (train.agg(F.count(F.lit(1)).alias("n_train")).crossJoin(m).crossJoin(pending).crossJoin(top)
            .select("n_train", F.col("n").alias("n_test"), "n_pending", "r2", "mae", "top_feature"))


def feature_importance(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Impurity importance of the six features in the 120-tree yield forest."""
    _, _, model = yield_forest(spark, root, depth=depth)
    return modelling.importance(model, CROP_FEATURES, spark)


def what_if(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Forest prediction as fertiliser sweeps its observed range in 40 steps, the rest at medians."""
    plots, _, model = yield_forest(spark, root, depth=depth)
    baseline = profiling.baseline(plots, CROP_FEATURES)
    return scenarios.what_if(model, baseline, CROP_FEATURES, "fertilizacion", steps=40)


def partial_dependence(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Mean forest prediction over all complete plots on a 10 x 10 fertiliser and sun-hour grid."""
    plots, _, model = yield_forest(spark, root, depth=depth)
    complete = crops.quality_check(plots).filter(F.col("status").isin("train", "score")).select(*CROP_FEATURES)
    # The grid spans the observed range of the plots being averaged over.
    axes = ("fertilizacion", "horas_sol")
    return scenarios.partial_dependence(model, complete, profiling.ranges(complete, axes), axes, 10)


def forest_size_sweep(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Held-out R² and MAE of forests of 40, 120 and 300 trees on one split."""
    _, split = _forest_split(spark, root)
    return modelling.sweep_trees(split.filter(~F.col("is_test")), split.filter(F.col("is_test")),
                                 CROP_FEATURES, CROP_LABEL, (40, 120, 300), depth, 42)


def model_save_load(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Save the yield forest, reload it from storage and score the plots not yet harvested."""
    plots, _, model = yield_forest(spark, root, depth=depth)
    path = modelling.save_model(model, f"{run_folder(spark, 'yield_forest')}/model")
    pending = crops.with_status(plots, "score")
    return modelling.score_with(path, pending).select("plot_id", "season", "tch_pred")


def season_yield_forecast(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Each farm's yield in the latest season, measured or predicted by the yield forest."""
    plots, _, model = yield_forest(spark, root, depth=depth)
    season = plots.agg(F.max("season")).first()[0]
    checked = crops.quality_check(plots)
    pending = checked.filter((F.col("status") == "score") & (F.col("season") == season))
    return crops.season_forecast(checked, modelling.predict(model, pending), season)


def plot_fertiliser_plan(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """For every plot not yet harvested, the fertiliser amount with the highest expected profit."""
    plots, _, model = yield_forest(spark, root, depth=depth)
    pending = crops.with_status(plots, "score").select("plot_id", "farm_id", "season", *CROP_FEATURES)
    return scenarios.best_amounts(model, pending).select(
        "plot_id", "farm_id", "season", "fertilizacion_actual", "fertilizacion", "tch_pred", "costo", "beneficio", "mejora")


def season_backtest(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Both yield models fitted on all earlier seasons and scored on the next, season by season.

    A model that the earlier plots are too few or too alike to fit has null metrics.
    """
    out = run_folder(spark, "season_backtest")
    train = written(crops.with_status(load_plots(spark, root), "train"), f"{out}/plots")
    # Each season's part in the linear model, worked out once.
    moments = written(modelling.linear_moments(train, LINEAR, CROP_LABEL, "season"), f"{out}/moments").orderBy("season").collect()
    seasons = [r.season for r in moments]
    rows = []
    for season in seasons[1:]:
        earlier, now = train.filter(F.col("season") < season), train.filter(F.col("season") == season)
        forest = modelling.fit_forest(earlier, CROP_FEATURES, CROP_LABEL, FOREST_TREES, depth, 42)
        scores = modelling.metrics(modelling.predict(forest, now), CROP_LABEL).first()
        try:
            model = modelling.fit_moments([r for r in moments if r.season < season], LINEAR, CROP_LABEL)
            linear = modelling.metrics(modelling.predict(model, now), CROP_LABEL).first()
            line = (linear.r2, linear.mae)
        except modelling.NotEnoughRows:
            line = (None, None)
        rows.append((season, earlier.count(), scores.n, *line, scores.r2, scores.mae))
    return spark.createDataFrame(rows, "season string, n_train bigint, n_test bigint, r2_lineal double, mae_lineal double, "
                                       "r2_bosque double, mae_bosque double")


def sensitivity_study(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """What-if curves of the yield forest for every feature, with the size of each one's effect."""
    plots, _, model = yield_forest(spark, root, depth=depth)
    baseline = written(profiling.baseline(plots, CROP_FEATURES), f"{run_folder(spark, 'sensitivity_study')}/baseline")
    return scenarios.sensitivity(model, baseline, CROP_FEATURES, steps=40)
