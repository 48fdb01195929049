"""Column profiles: descriptive statistics, equal-width histograms and exact medians.

Each profile works on a *long* table ``(variable, value)`` made by :func:`melt`, so one grouped
aggregation covers any number of columns. Exact quantiles never sort a whole column: an approximate
quantile brackets each wanted rank, values below the bracket are only counted, and the few inside it
are ranked. Every column asked for has its rows in the result, also when all its values are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A bracket reaches this share of all ranks to either side, ten times the sketch's error. Columns of fewer
# than _SHORT values are ranked whole.
_BRACKET = 0.001
_SHORT = 10_000


def melt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(variable, value double)`` for every non-null value of ``columns``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in columns
    ]))
    return (df.select(pairs.alias("_p"))
            .select("_p.variable", "_p.value")
            .filter(F.col("value").isNotNull()))


def _named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column, ``variable``, with its ``_place`` in the order given."""
    names = F.array(*[F.struct(F.lit(i).alias("_place"), F.lit(c).alias("variable")) for i, c in enumerate(columns)])
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(names))


def exact_quantiles(long: DataFrame, probs: Sequence[float]) -> DataFrame:
    """``(variable, p, quantile)`` of ``(variable, value)``, interpolated at position ``p * (n - 1)``.

    One pass finds a bracket around each rank, a second counts the values below it and gathers those
    inside: about 0.2% of a long column, and all of a short one.
    """
    probs = [float(p) for p in probs]
    bounds = [min(max(p + side * _BRACKET, 0.0), 1.0) for p in probs for side in (-1, 1)]
    short = F.col("_n") < F.lit(_SHORT)
    brackets = (long.groupBy("variable")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_min"), F.max("value").alias("_max"),
                     F.percentile_approx("value", bounds, 10_000).alias("_b"))
                .select("variable", "_n", F.inline(F.array(*[F.struct(
                    F.lit(p).alias("p"), F.when(short, F.col("_min")).otherwise(F.col("_b")[2 * i]).alias("_lo"),
                    F.when(short, F.col("_max")).otherwise(F.col("_b")[2 * i + 1]).alias("_hi"))
                    for i, p in enumerate(probs)]))))
    # A row per column and quantile. Values below a bracket fall into one group without a value.
    inside = F.when(F.col("value") >= F.col("_lo"), F.col("value"))
    counts = (long.join(F.broadcast(brackets), "variable").filter(F.col("value") <= F.col("_hi"))
              .groupBy("variable", "p", "_n", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy("variable", "p").orderBy(F.asc_nulls_first("_v")))
    position = F.col("p") * (F.col("_n") - 1)

    def at(rank):
        return F.min(F.when(F.col("_upto") > F.least(rank, F.col("_n") - 1), F.col("_v")))

    part = F.first(position - F.floor(position))
    below, above = at(F.floor(position)), at(F.floor(position) + 1)
    return (counts.withColumn("_upto", upto).groupBy("variable", "p")
            .agg((below + (above - below) * part).alias("quantile")))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``n, mean, std`` (sample), ``min``, quartiles (linear interpolation) and ``max``.

    Quartiles follow the position ``p * (n - 1)`` from zero, so 1, 2, 3, 10 give 1.75, 2.5, 4.75.
    Returns one row per column, in the order given; without values ``n`` is 0 and the rest null.
    """
    long = melt(df, columns)
    stats = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = (exact_quantiles(long, (0.25, 0.5, 0.75)).groupBy("variable")
                 .agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
                        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]))
    return (_named(df, columns).join(stats, "variable", "left").join(quartiles, "variable", "left")
            .orderBy("_place")
            .select("variable", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min", "q1",
                    "median", "q3", "max"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 18) -> DataFrame:
    """Counts of each column in ``bins`` equal-width bins over its observed ``[min, max]``.

    Bin ``i`` covers ``[lo + (i-1)w, lo + iw)``; the last bin also holds the maximum, and a constant
    column puts every value in the last bin. Empty bins are kept with count 0, and without values all
    bins are, with null bounds. Returns ``(variable, bin, bin_low, bin_high, count)``.
    """
    long = melt(df, columns)
    bounds = ranges(df, columns)
    width = (F.col("max") - F.col("min")) / F.lit(float(bins))
    # One row per column: small by construction, so it is broadcast to the value scan.
    bounds = bounds.select("variable", F.col("min").alias("_lo"), width.alias("_w"))
    raw_bin = F.floor((F.col("value") - F.col("_lo")) / F.col("_w")) + 1
    bin_of = F.when(F.col("_w") > 0, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(bins)).cast("int")
    counts = (long.join(F.broadcast(bounds), "variable")
              .groupBy("variable", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = (_named(df, columns).join(bounds, "variable").withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .select("_place", "variable", "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high")))
    return (grid.join(counts, ["variable", "bin"], "left").orderBy("_place", "bin")
            .select("variable", "bin", "bin_low", "bin_high",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum and maximum per column, in the order given."""
    found = melt(df, columns).groupBy("variable").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return _named(df, columns).join(found, "variable", "left").orderBy("_place").select("variable", "min", "max")


def baseline(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median (mean of the two middle values for an even count), minimum and maximum per column."""
    medians = exact_quantiles(melt(df, columns), (0.5,)).select("variable", F.col("quantile").alias("median"))
    found = melt(df, columns).groupBy("variable").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return (_named(df, columns).join(found, "variable", "left").join(medians, "variable", "left")
            .orderBy("_place").select("variable", "median", "min", "max"))


def approx_quantiles(df: DataFrame, key: str, column: str, probs: Sequence[float],
                     accuracy: int = 10000, name: str | None = None) -> DataFrame:
    """Approximate ``column`` quantiles per ``key`` from mergeable sketches: ``(key, p, value)``.

    Each returned value occurs in the data, and its rank is within ``n / accuracy`` of ``p * n``.
    """
    probs = [float(p) for p in probs]
    name = name or column
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                         F.percentile_approx(column, probs, accuracy).alias("v"))
    return (df.filter(F.col(key).isNotNull() & F.col(column).isNotNull())
            .groupBy(key).agg(pairs.alias("_q"))
            .select(key, F.explode("_q").alias("_e"))
            .select(key, F.col("_e.p").alias("p"), F.col("_e.v").alias(name)))
