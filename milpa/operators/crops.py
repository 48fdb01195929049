"""Validation of crop plot records before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.sources.tables import CROP_FEATURES, CROP_LABEL


def quality_check(plots: DataFrame, features: Sequence[str] = CROP_FEATURES,
                  label: str = CROP_LABEL) -> DataFrame:
    """Mark each cleaned plot ``train``, ``score`` or ``reject``.

    ``missing_features`` counts the features that are null (the soil sensor code already reads as
    null). A plot with every feature is ``train`` when it has a label and ``score`` when it does not;
    any missing feature makes it ``reject``. Rejected plots stay in the output so they can be
    quarantined rather than silently lost.
    """
    missing = sum((F.col(c).isNull().cast("int") for c in features), F.lit(0))
    status = (F.when(F.col("missing_features") > 0, F.lit("reject"))
              .when(F.col(label).isNull(), F.lit("score"))
              .otherwise(F.lit("train")))
    return (plots.withColumn("missing_features", missing.cast("int"))
            .withColumn("status", status))


def with_status(plots: DataFrame, status: str, features: Sequence[str] = CROP_FEATURES) -> DataFrame:
    """Cleaned plots of one quality ``status``."""
    return quality_check(plots, features).filter(F.col("status") == F.lit(status))


def farm_season_yield(plots: DataFrame, label: str = CROP_LABEL) -> DataFrame:
    """Per farm and season: plots, harvested plots and the mean, minimum and maximum yield.

    A grouped aggregation with map-side partial results, so a farm holding many plots costs each
    task one partial row.
    """
    y = F.col(label)
    return (plots.groupBy("farm_id", "season")
            .agg(F.count(F.lit(1)).alias("plots"), F.count(y).alias("harvested"),
                 F.avg(y).alias("mean_tch"), F.min(y).alias("min_tch"), F.max(y).alias("max_tch"))
            .orderBy("farm_id", "season"))


def season_forecast(checked: DataFrame, predicted: DataFrame, season: str, label: str = CROP_LABEL) -> DataFrame:
    """Each farm's yield in ``season``: measured where harvested, ``tch_pred`` of ``predicted`` elsewhere.

    ``checked`` comes from :func:`quality_check`; ``predicted`` has the plots with status ``score``.
    """
    plots = checked.filter(F.col("season") == season).filter(F.col(label).isNotNull() | (F.col("status") == "reject"))
    nothing = F.lit(None).cast("double")
    each = (plots.select("farm_id", F.col(label).alias("_real"), nothing.alias("_pred"))
            .unionByName(predicted.filter(F.col("season") == season)
                         .select("farm_id", nothing.alias("_real"), F.col("tch_pred").alias("_pred"))))
    return (each.groupBy("farm_id")
            .agg(F.count(F.lit(1)).alias("parcelas"), F.count("_real").alias("cosechadas"),
                 F.count("_pred").alias("estimadas"),
                 F.avg("_real").alias("tch_real"), F.avg(F.coalesce("_real", "_pred")).alias("tch_previsto"))
            .select("farm_id", F.lit(season).alias("season"), "parcelas", "cosechadas", "estimadas",
                    (F.col("parcelas") - F.col("cosechadas") - F.col("estimadas")).alias("sin_dato"),
                    "tch_real", "tch_previsto"))


PLOT_QUALITY_CHECK_SQL = """
WITH p AS (
  SELECT DISTINCT plot_id, season, lluvia_mm,
         CASE WHEN humedad_suelo = -999 THEN NULL ELSE humedad_suelo END AS humedad_suelo,
         fertilizacion, horas_sol, costo_insumos, mano_obra, tch
  FROM crop_plots),
m AS (
  SELECT plot_id, season, tch,
         ((lluvia_mm IS NULL)::INT + (humedad_suelo IS NULL)::INT + (fertilizacion IS NULL)::INT
          + (horas_sol IS NULL)::INT + (costo_insumos IS NULL)::INT + (mano_obra IS NULL)::INT)
         AS missing_features
  FROM p)
SELECT plot_id, season, missing_features::INTEGER AS missing_features,
       CASE WHEN missing_features > 0 THEN 'reject' WHEN tch IS NULL THEN 'score' ELSE 'train' END
       AS status
FROM m"""

CLEAN_PLOTS_SQL = """
WITH p AS (
  SELECT DISTINCT plot_id, farm_id, season, lluvia_mm,
         CASE WHEN humedad_suelo = -999 THEN NULL ELSE humedad_suelo END AS humedad_suelo,
         fertilizacion, horas_sol, costo_insumos, mano_obra, tch
  FROM crop_plots),
long AS (
  SELECT v.variable, v.o, v.value FROM p,
  (VALUES ('lluvia_mm', 0, p.lluvia_mm), ('humedad_suelo', 1, p.humedad_suelo),
          ('fertilizacion', 2, p.fertilizacion), ('horas_sol', 3, p.horas_sol),
          ('costo_insumos', 4, p.costo_insumos), ('mano_obra', 5, p.mano_obra), ('tch', 6, p.tch))
   v(variable, o, value)
  WHERE v.value IS NOT NULL)
"""

PLOT_PROFILE_SQL = CLEAN_PLOTS_SQL + """
SELECT variable, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY variable, o ORDER BY o"""

FEATURE_BASELINE_SQL = CLEAN_PLOTS_SQL + """
SELECT variable, quantile_cont(value, 0.5) AS median, min(value) AS min, max(value) AS max
FROM long WHERE variable <> 'tch' GROUP BY variable, o ORDER BY o"""

FEATURE_HISTOGRAMS_SQL = CLEAN_PLOTS_SQL + """
, b AS (SELECT variable, o, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 18.0 AS w
        FROM long GROUP BY variable, o)
, c AS (SELECT l.variable,
               CASE WHEN b.w > 0 THEN least(floor((l.value - b.lo) / b.w) + 1, 18) ELSE 18 END::INTEGER AS bin,
               count(*) AS n
        FROM long l JOIN b USING (variable) GROUP BY 1, 2)
SELECT b.variable, g.bin::INTEGER AS bin, b.lo + (g.bin - 1) * b.w AS bin_low, b.lo + g.bin * b.w AS bin_high,
       coalesce(c.n, 0)::BIGINT AS count
FROM b CROSS JOIN range(1, 19) g(bin) LEFT JOIN c ON c.variable = b.variable AND c.bin = g.bin
ORDER BY b.o, g.bin"""

SCENARIO_GRID_SQL = CLEAN_PLOTS_SQL + """
, m AS (SELECT quantile_cont(value, 0.5) AS lluvia_mm FROM long WHERE variable = 'lluvia_mm')
SELECT CASE WHEN f.i = 16 THEN 280.0 ELSE f.i * 10.0 + 120.0 END AS fertilizacion,
       CASE WHEN h.i = 16 THEN 11.0 ELSE h.i * 0.3125 + 6.0 END AS horas_sol, m.lluvia_mm
FROM range(17) f(i), range(17) h(i), m ORDER BY 1, 2"""

FARM_SEASON_YIELD_SQL = """
WITH p AS (SELECT DISTINCT plot_id, farm_id, season, tch FROM crop_plots)
SELECT farm_id, season, count(*) AS plots, count(tch) AS harvested, avg(tch) AS mean_tch,
       min(tch) AS min_tch, max(tch) AS max_tch
FROM p GROUP BY farm_id, season ORDER BY farm_id, season"""
