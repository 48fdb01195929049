"""Prescriptive analysis: decision grids, scored scenarios, profit matrices and what-if sweeps.

Grids are built by Spark from ``range`` and a cross product of the decision axes; their size is
fixed by the parameters (17 x 17 by default), never by the data, so they are broadcast. The values
of the features not being decided come from the plots' exact medians, a one-row table that is
broadcast as well. Scoring runs once over the whole grid.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milpa.functions.columns import linspace
from milpa.operators.modelling import LinearModel, predict

# Default decision axes: 17 fertiliser levels (120-280 kg/ha) and 17 sun-hour levels (6-11 h).
DEFAULT_AXES = {"fertilizacion": (120.0, 280.0, 17), "horas_sol": (6.0, 11.0, 17)}
# Default unit costs of the decisions, price per tonne of cane and budget per hectare.
DEFAULT_UNIT_COSTS = {"fertilizacion": 2.0, "horas_sol": 30.0}
DEFAULT_PRICE = 35.0
DEFAULT_BUDGET = 1100.0
# Plots that go through the trees of a forest together.
PLOTS_AT_ONCE = 100_000


def medians_row(baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row with the median of each feature as its own column, from a long baseline table."""
    return (baseline.groupBy().pivot("variable", list(features)).agg(F.first("median"))
            .select(*[F.col(f).cast("double").alias(f) for f in features]))


def scenario_grid(spark: SparkSession, axes: Mapping[str, tuple] = DEFAULT_AXES) -> DataFrame:
    """Every combination of the axes' evenly spaced levels, with a ``<axis>_step`` index per axis."""
    grid = None
    for name, (low, high, steps) in axes.items():
        levels = F.broadcast(linspace(spark, low, high, steps, name=name, index=f"{name}_step"))
        grid = levels if grid is None else grid.crossJoin(levels)
    return grid


def best_amounts(model, plots: DataFrame, feature: str = "fertilizacion", axes: Mapping[str, tuple] = DEFAULT_AXES,
                 unit_costs: Mapping[str, float] = DEFAULT_UNIT_COSTS, price: float = DEFAULT_PRICE,
                 budget: float = DEFAULT_BUDGET) -> DataFrame:
    """For each row of ``plots``, the amount of ``feature`` with the highest expected profit, all else as recorded.

    The choices are the levels of the axis that the budget allows, and the recorded amount, which it always allows.
    Equal profits go to the lowest amount. ``mejora`` is what the choice earns over the recorded amount.
    """
    low, high, steps = axes[feature]
    levels = F.array(*[F.lit(low + i * (high - low) / (steps - 1)) for i in range(steps)])
    recorded = f"{feature}_actual"
    choices = (plots.withColumnRenamed(feature, recorded)
               .withColumn(feature, F.explode(F.array_distinct(F.array_append(levels, F.col(recorded)))))
               .withColumn("costo", sum(F.lit(float(unit)) * F.col(name) for name, unit in unit_costs.items()))
               .filter((F.col("costo") <= F.lit(float(budget))) | (F.col(feature) == F.col(recorded))))
    scored = predict(model, choices, "tch_pred").withColumn("beneficio", F.lit(float(price)) * F.col("tch_pred") - F.col("costo"))
    choice = F.struct("beneficio", (-F.col(feature)).alias("_low"), feature, "tch_pred", "costo")
    kept = [c for c in plots.columns if c != feature]
    return (scored.groupBy(*kept, recorded)
            .agg(F.max(choice).alias("_best"), F.max(F.when(F.col(feature) == F.col(recorded), F.col("beneficio"))).alias("_now"))
            .select(*kept, recorded, f"_best.{feature}", "_best.tch_pred", "_best.costo", "_best.beneficio",
                    (F.col("_best.beneficio") - F.col("_now")).alias("mejora")))


def attach_baseline(grid: DataFrame, baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill ``features`` (those not varied by the grid) with their medians."""
    return grid.crossJoin(F.broadcast(medians_row(baseline, features)))


def evaluate_scenarios(scored_grid: DataFrame, model, unit_costs: Mapping[str, float] = DEFAULT_UNIT_COSTS,
                       price: float = DEFAULT_PRICE, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Cost, predicted yield and profit per scenario, keeping those with ``costo <= budget``.

    The budget filter runs before scoring, so infeasible scenarios are never scored.
    """
    cost = None
    for name, unit in unit_costs.items():
        term = F.lit(float(unit)) * F.col(name)
        cost = term if cost is None else cost + term
    feasible = scored_grid.withColumn("costo", cost).filter(F.col("costo") <= F.lit(float(budget)))
    return (predict(model, feasible, "tch_pred")
            .withColumn("beneficio", F.lit(float(price)) * F.col("tch_pred") - F.col("costo")))


def profit_matrix(scenarios: DataFrame, full_grid: DataFrame, index: str = "fertilizacion",
                  across: str = "horas_sol", steps: int = 17) -> DataFrame:
    """Profit with ``index`` levels down and one column per ``across`` level (``h00`` ...).

    Every level of the full grid gets a row, and an infeasible cell is null.
    """
    step_col = f"{across}_step"
    names = [f"h{i:02d}" for i in range(steps)]
    cells = scenarios.select(index, step_col, "beneficio")
    levels = full_grid.select(index).distinct()
    wide = (cells.groupBy(index).pivot(step_col, list(range(steps))).agg(F.first("beneficio")))
    wide = wide.select(index, *[F.col(str(i)).alias(names[i]) for i in range(steps)])
    return levels.join(wide, index, "left").orderBy(index).select(index, *names)


def top_scenarios(scenarios: DataFrame, axes: Sequence[str] = ("fertilizacion", "horas_sol"),
                  k: int = 5) -> DataFrame:
    """The ``k`` most profitable scenarios; ties go to the lower axis values."""
    return (scenarios.orderBy(F.desc("beneficio"), *[F.asc(a) for a in axes]).limit(k)
            .select(*axes, "tch_pred", "costo", "beneficio"))


def best_scenario(scenarios: DataFrame, axes: Sequence[str] = ("fertilizacion", "horas_sol")) -> DataFrame:
    """The most profitable scenario and how many were feasible; no row when none is."""
    pick = F.struct(*axes, "tch_pred", "costo", "beneficio")
    rank = F.struct((-F.col("beneficio")).alias("_b"), *[F.col(a) for a in axes])
    return (scenarios.agg(F.min_by(pick, rank).alias("_best"), F.count(F.lit(1)).alias("feasible"))
            .filter(F.col("feasible") > 0)
            .select(*[F.col(f"_best.{c}").alias(c) for c in (*axes, "tch_pred", "costo", "beneficio")],
                    "feasible"))


def what_if(model, baseline: DataFrame, features: Sequence[str], feature: str,
            low: float | None = None, high: float | None = None, steps: int = 40) -> DataFrame:
    """Predicted yield as ``feature`` sweeps ``[low, high]`` with the other features at their medians.

    ``low`` and ``high`` default to the observed range in ``baseline``. Returns ``(step, value,
    tch_pred)``.
    """
    spark = baseline.sparkSession
    bounds = baseline.filter(F.col("variable") == feature)
    sweep = (spark.range(steps, numPartitions=1).select(F.col("id").cast("int").alias("step"))
             .crossJoin(F.broadcast(bounds.select(
                 (F.lit(low).cast("double") if low is not None else F.col("min")).alias("_lo"),
                 (F.lit(high).cast("double") if high is not None else F.col("max")).alias("_hi")))))
    delta = (F.col("_hi") - F.col("_lo")) / F.lit(float(max(steps - 1, 1)))
    value = F.when(F.col("step") == steps - 1, F.col("_hi")).otherwise(
        F.col("step").cast("double") * delta + F.col("_lo"))
    sweep = sweep.select("step", value.alias(feature))
    others = [f for f in features if f != feature]
    rows = sweep.crossJoin(F.broadcast(medians_row(baseline, others)))
    return (predict(model, rows, "tch_pred")
            .select("step", F.col(feature).alias("value"), "tch_pred").orderBy("step"))


def sensitivity(model, baseline: DataFrame, features: Sequence[str], steps: int = 40) -> DataFrame:
    """:func:`what_if` for each of ``features``; ``efecto`` is the range of a feature's predictions."""
    curves = [what_if(model, baseline, features, f, steps=steps).withColumn("variable", F.lit(f)) for f in features]
    whole = Window.partitionBy("variable")
    return (reduce(DataFrame.unionByName, curves)
            .withColumn("efecto", F.max("tch_pred").over(whole) - F.min("tch_pred").over(whole))
            .select("variable", "step", "value", "tch_pred", "efecto"))


def _trees(model) -> list:
    """The trees of a fitted forest: a split is (feature, threshold, side up to it, side above it), a leaf its value."""
    def nested(nodes: Iterator):
        node = next(nodes)
        return (*node, nested(nodes), nested(nodes)) if isinstance(node, tuple) else node

    trees = []
    for line in map(str.strip, model.stages[-1].toDebugString.splitlines()):
        if line.startswith("Tree "):
            trees.append([])
        elif split := re.match(r"If \(feature (\d+) <= (\S+)\)", line):
            trees[-1].append((int(split[1]), float(split[2])))
        elif line.startswith("Predict: "):
            trees[-1].append(float(line.removeprefix("Predict: ")))
    return [nested(iter(nodes)) for nodes in trees]


def _grid_sums(trees: list, levels: dict[int, np.ndarray], axes: Sequence[str]):
    """Each task's sum of mean predictions for every point of a grid; ``levels`` has the points' values by feature.

    A plot and the whole grid go through a tree together and part only where it splits an axis, not once for each point.
    """
    def walk(node, x, rows, points, sums):
        if not isinstance(node, tuple):
            sums[points] += len(rows) * node
            return
        feature, threshold, *sides = node
        if feature in levels:
            low = levels[feature][points] <= threshold
            parts = (rows, points[low]), (rows, points[~low])
        else:
            low = x[feature][rows] <= threshold
            parts = (rows[low], points), (rows[~low], points)
        for side, (some, where) in zip(sides, parts):
            if len(some) and len(where):
                walk(side, x, some, where, sums)

    def add(batches):
        size = len(next(iter(levels.values())))
        sums, n, held = np.zeros(size), 0, []

        def through():
            x = np.concatenate(held, axis=1)
            for tree in trees:
                walk(tree, x, np.arange(x.shape[1]), np.arange(size), sums)
            held.clear()

        for batch in batches:
            held.append(np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
            n += batch.num_rows
            if sum(x.shape[1] for x in held) >= PLOTS_AT_ONCE:
                through()
        if held:
            through()
        if n:
            yield pa.RecordBatch.from_pydict(dict(zip(axes, levels.values())) | {
                "_sum": sums / len(trees), "_n": np.full(size, n)})

    return add


def partial_dependence(model, plots: DataFrame, baseline: DataFrame,
                       axes: Sequence[str] = ("fertilizacion", "horas_sol"), steps: int = 10) -> DataFrame:
    """Mean prediction over all ``plots`` with ``axes`` set to grid values (observed min to max).

    The grid has ``steps ** len(axes)`` points. ``plots`` has the features of the model, in its order.
    """
    spark = plots.sparkSession
    grid = None
    for a in axes:
        bounds = baseline.filter(F.col("variable") == a).select(F.col("min").alias("_lo"), F.col("max").alias("_hi"))
        delta = (F.col("_hi") - F.col("_lo")) / F.lit(float(max(steps - 1, 1)))
        level = (spark.range(steps, numPartitions=1).crossJoin(F.broadcast(bounds))
                 .select(F.when(F.col("id") == steps - 1, F.col("_hi"))
                         .otherwise(F.col("id").cast("double") * delta + F.col("_lo")).alias(a)))
        grid = level if grid is None else grid.crossJoin(level)
    if not isinstance(model, LinearModel):
        points = grid.collect()
        levels = {plots.columns.index(a): np.array([p[a] for p in points], float) for a in axes}
        schema = ", ".join(f"{a} double" for a in axes) + ", _sum double, _n long"
        features = plots.select(*[F.col(c).cast("double") for c in plots.columns])
        return (features.mapInArrow(_grid_sums(_trees(model), levels, axes), schema).groupBy(*axes)
                .agg((F.sum("_sum") / F.sum("_n")).alias("pd_tch")).orderBy(*axes))
    rows = plots.drop(*axes).crossJoin(F.broadcast(grid))
    return (predict(model, rows, "_pred").groupBy(*axes).agg(F.avg("_pred").alias("pd_tch"))
            .orderBy(*axes))
