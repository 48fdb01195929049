"""Yield models: seeded splits, least squares, regression forests and their metrics.

Only model parameters and one-row statistics reach the Spark driver. Least squares is solved from one
distributed aggregation of means and covariances (the normal equations, centred for numerical
stability); forests are MLlib pipelines, trained across the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.functions.columns import round_metric, weighted_sum
from milpa.session import parallelism

LINEAR_FEATURES = ("lluvia_mm", "fertilizacion", "horas_sol")
# Top bits of the 64-bit key hash that make the first level of the exact split.
_SPLIT_BUCKET_BITS = 16
# Training rows per partition for forests (six doubles and a label: tens of megabytes).
_FOREST_ROWS_PER_PARTITION = 200_000
# Smaller inputs are still spread over up to so many partitions, none of fewer rows than this. Each partition sends
# statistics of every node of every tree, so more of them cost more to shuffle than they save.
_FOREST_MIN_PARTITIONS = 24
_FOREST_MIN_ROWS_PER_PARTITION = 2_000


def _memory_mb(text: str) -> int:
    """Megabytes in a Spark memory setting such as ``'1g'``, ``'512m'`` or ``'2048'`` (MiB)."""
    text = text.strip().lower()
    scale = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if text and text[-1] == "b":
        text = text[:-1]
    if text and text[-1] in scale:
        return int(float(text[:-1]) * scale[text[-1]])
    return int(float(text))


def _split_statistics_mb(spark) -> int:
    """Memory for the split statistics one training task gathers per pass: a quarter of the heap
    shared by the tasks that run at once in one executor, between 16 and 256 MB."""
    conf = spark.conf
    local = conf.get("spark.master", "local").startswith("local")
    heap = conf.get("spark.driver.memory", "1g") if local else conf.get("spark.executor.memory", "1g")
    slots = parallelism(spark) if local else int(conf.get("spark.executor.cores", "1"))
    return max(16, min(256, _memory_mb(heap) // (4 * max(1, slots))))


def split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 42, exact: bool = True) -> DataFrame:
    """Add ``is_test`` so that exactly ``ceil(test_size * n)`` rows are held out.

    With ``exact=False`` a row is held out when its seeded hash falls in the lowest ``test_size``
    share of the hash range: the same rows for the same seed, no shuffle at all, and a test share
    that is ``test_size`` only on average.

    Rows are ordered by a seeded 64-bit hash of ``key`` (ties by the key itself) and the first
    ``k`` are the test set, so the assignment depends only on the keys and the seed, never on
    partitioning or row order. The k-th row is found without a global sort: rows are counted per
    top-16-bit hash bucket (at most 65,536 small rows), a running count over those buckets finds the
    bucket that holds the cut, and only the rows of that one bucket are ranked.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    if not exact:
        unit = (F.shiftright(h, 11).cast("double") + F.lit(float(2 ** 52))) / F.lit(float(2 ** 53))
        return df.withColumn("is_test", unit < F.lit(float(test_size)))
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - _SPLIT_BUCKET_BITS))
    per_bucket = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    running = per_bucket.withColumn(
        "_upto", F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)))
    k = F.ceil(F.lit(Decimal(str(test_size))) * F.sum("_c").over(Window.partitionBy()))
    cut = (running.withColumn("_k", k)
           .filter(F.col("_upto") >= F.col("_k"))
           .agg(F.min_by(F.struct(F.col("_bucket").alias("_b"),
                                  (F.col("_k") - F.col("_upto") + F.col("_c")).alias("_need")),
                         F.col("_bucket")).alias("_cut"))
           .select("_cut._b", "_cut._need"))
    marked = hashed.crossJoin(F.broadcast(cut))
    in_cut = (marked.filter(F.col("_bucket") == F.col("_b"))
              .withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", key)))
              .withColumn("is_test", F.col("_r") <= F.col("_need")).drop("_r"))
    others = marked.filter(F.col("_bucket") != F.col("_b")).withColumn("is_test", F.col("_bucket") < F.col("_b"))
    return others.unionByName(in_cut).drop("_h", "_bucket", "_b", "_need")


def select_features(df: DataFrame, label: str, features: Sequence[str] | None = None):
    """Separate features from the label: returns ``(feature names, df with features then label)``.

    Without ``features`` every numeric column other than the label is a feature.
    """
    if features is None:
        numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
        features = [f.name for f in df.schema.fields
                    if f.name != label and f.dataType.simpleString().split("(")[0] in numeric + ("decimal",)]
    features = list(features)
    return features, df.select(*features, label)


class NotEnoughRows(ValueError):
    """The rows don't determine the model: there are too few, or a feature follows from the others."""


@dataclass
class LinearModel:
    """A fitted least-squares model: ``label ~ intercept + sum(coefficient * feature)``."""

    features: tuple
    intercept: float
    coefficients: dict = field(default_factory=dict)
    n: int = 0

    def column(self) -> Column:
        """The prediction as a native column expression."""
        return weighted_sum({f: self.coefficients[f] for f in self.features}, self.intercept)


def linear_moments(df: DataFrame, features: Sequence[str] = LINEAR_FEATURES, label: str = "tch", *by: str) -> DataFrame:
    """What a least-squares fit needs of ``df``, one row for each value of ``by``: count, means and covariances.

    Only rows complete in ``features`` and ``label`` count. Rows of several groups merge (:func:`fit_moments`), so new
    data updates a model without reading the old.
    """
    cols = [*features, label]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}__{b}") for i, a in enumerate(cols) for b in cols[i:]]
    return df.dropna(subset=cols).groupBy(*by).agg(*aggs)


def fit_moments(moments: Sequence, features: Sequence[str] = LINEAR_FEATURES, label: str = "tch") -> LinearModel:
    """The least-squares model with an intercept of all rows behind ``moments``, rows of :func:`linear_moments`."""
    features, cols = tuple(features), [*features, label]
    n, mean, products = 0, np.zeros(len(cols)), np.zeros((len(cols), len(cols)))
    for row in moments:
        more = row["n"]
        if more:
            upper = {(i, j): row[f"c_{a}__{cols[j]}"] for i, a in enumerate(cols) for j in range(i, len(cols))}
            covariance = np.array([[upper[min(i, j), max(i, j)] for j in range(len(cols))] for i in range(len(cols))])
            apart = np.array([row[f"m_{c}"] for c in cols]) - mean
            products += covariance * more + np.outer(apart, apart) * (n * more / (n + more))
            mean, n = mean + apart * (more / (n + more)), n + more
    if n <= len(features):
        raise NotEnoughRows(f"{n} complete rows can't fit {len(features)} features")
    sxx, sxy = products[:-1, :-1], products[:-1, -1]
    # Scaled to variances of 1, so that the units of the features don't matter for their independence.
    spread = np.sqrt(np.diag(sxx))
    if not spread.all() or np.linalg.matrix_rank(sxx / np.outer(spread, spread), hermitian=True) < len(features):
        raise NotEnoughRows("some feature is constant or follows from the others")
    beta = np.linalg.solve(sxx, sxy)
    return LinearModel(features, float(mean[-1] - beta @ mean[:-1]), dict(zip(features, map(float, beta))), n)


def fit_linear(df: DataFrame, features: Sequence[str] = LINEAR_FEATURES, label: str = "tch") -> LinearModel:
    """Ordinary least squares with an intercept over rows complete in ``features`` and ``label``, in one aggregation."""
    return fit_moments([linear_moments(df, features, label).first()], features, label)


def coefficients(model: LinearModel, spark) -> DataFrame:
    """``(variable, value)``: the intercept first, then one row per feature."""
    rows = [("intercept", model.intercept)] + [(f, model.coefficients[f]) for f in model.features]
    return spark.createDataFrame(rows, "variable string, value double")


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "tch", trees: int = 120,
               max_depth: int = 8, seed: int = 42) -> PipelineModel:
    """A bagged regression forest that considers every feature at each split.

    The training rows are cached for the fit, which makes many passes over them. The node that a row has reached in each
    tree is not: it is quickly found again, while a table of them is larger than the rows and written anew for each level.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    forest = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction",
                                   numTrees=int(trees), maxDepth=int(max_depth), seed=int(seed),
                                   featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
                                   maxMemoryInMB=_split_statistics_mb(train.sparkSession), cacheNodeIds=False)
    features, rows = select_features(train, label, features)
    columns, rows = rows.columns, rows.dropna()
    # Bootstrap samples are drawn by partition and place in it. Both follow from the rows alone, so the
    # same rows and seed give the same forest on any cluster.
    n = rows.count()
    parts = max(1, min(_FOREST_MIN_PARTITIONS, math.ceil(n / _FOREST_MIN_ROWS_PER_PARTITION)),
                math.ceil(n / _FOREST_ROWS_PER_PARTITION))
    rows = rows.repartition(parts, *columns).sortWithinPartitions(*columns).persist()
    try:
        return Pipeline(stages=[assembler, forest]).fit(rows)
    finally:
        rows.unpersist()


def sweep_trees(train: DataFrame, test: DataFrame, features: Sequence[str], label: str = "tch",
                trees: Sequence[int] = (40, 120, 300), max_depth: int = 8, seed: int = 42) -> DataFrame:
    """Held-out ``r2`` and ``mae`` of forests of each size in ``trees``, on one fixed split."""
    out = None
    for n in trees:
        model = fit_forest(train, features, label, n, max_depth, seed)
        row = metrics(predict(model, test), label).select(F.lit(int(n)).alias("trees"), "r2", "mae")
        out = row if out is None else out.unionByName(row)
    return out


def predict(model, df: DataFrame, output: str = "tch_pred") -> DataFrame:
    """Score ``df`` with a :class:`LinearModel` or a fitted pipeline, adding column ``output``."""
    if isinstance(model, LinearModel):
        return df.withColumn(output, model.column())
    scored = model.transform(df)
    return scored.drop("_features").withColumnRenamed("prediction", output)


def save_model(model: PipelineModel, path: str) -> str:
    """Write a fitted pipeline to durable storage at ``path``, replacing what is there."""
    model.write().overwrite().save(path)
    return path


def score_with(path: str, df: DataFrame, output: str = "tch_pred") -> DataFrame:
    """Load the pipeline saved at ``path`` and score ``df`` with it."""
    return predict(PipelineModel.load(path), df, output)


def importance(model: PipelineModel, features: Sequence[str], spark, k: int | None = None) -> DataFrame:
    """Impurity-based importance per feature, summing to 1, largest first (ties by name)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    rows = [(f, float(values[i])) for i, f in enumerate(features)]
    out = (spark.createDataFrame(rows, "variable string, importancia double")
           .orderBy(F.desc("importancia"), F.asc("variable")))
    return out.limit(k) if k else out


def metrics(scored: DataFrame, label: str = "tch", prediction: str = "tch_pred") -> DataFrame:
    """One row: ``n``, ``r2 = 1 - SSE/SST`` (SST about the mean of these rows) and ``mae``."""
    err = F.col(label) - F.col(prediction)
    return (scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"),
                       (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
                       F.avg(F.abs(err)).alias("mae"))
            .select("n", F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
                    "mae"))


def rounded_metrics(scored: DataFrame, label: str = "tch", prediction: str = "tch_pred") -> DataFrame:
    """:func:`metrics` with R² to 3 places and MAE to 2, rounded half to even."""
    m = metrics(scored, label, prediction)
    return m.select("n", round_metric("r2", 3).alias("r2"), round_metric("mae", 2).alias("mae"))


def test_count(n: int, test_size: float = 0.3) -> int:
    """``ceil(test_size * n)`` computed exactly."""
    return int(math.ceil(Decimal(str(test_size)) * n))
