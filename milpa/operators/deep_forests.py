"""Regression forests whose trees grow until their leaves can't be split, kept as tables.

Nodes with many rows are split a level at a time, from sums that the tasks gather over all rows and trees at once. Once a
node is small, one task grows all that hangs below it. Only the splits of large nodes, a few for each tree, reach Spark's
driver, so a forest may be as large as the rows it was fitted to.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milpa.session import parallelism
from milpa.sources.sinks import stored, written

# Rows of a node that one task may hold: some tens of megabytes.
NODE_ROWS = 200_000
# Places at which a larger node may be split, for each feature: quantiles of all rows, or of its own where those don't part it.
PLACES = [i / 128 for i in range(1, 128)]
QUANTILES = [i / 32 for i in range(1, 32)]
# Large nodes whose sums a task gathers in one pass: some 50 MB for six features.
NODES_AT_ONCE = 4096
SUBTREES = ("tree int, node string, feature array<int>, threshold array<double>, below array<int>, value array<double>, "
            "gain array<double>")

SPLITS = "tree int, node string, feature int, threshold double, gain double"
BUNDLES = "tree int, node string, rows binary"


@dataclass
class DeepForest:
    """A fitted forest. Rows with ``x[feature] <= threshold`` go to the first of a node's two children.

    ``splits(tree, node, feature, threshold, gain)`` holds the large nodes, named by the turns from the root (0 or 1).
    ``subtrees`` holds the rest, one row for each node where they begin, with an entry for each node in its arrays:
    ``below`` is the place of the first child, the second follows it, and leaves have the feature -1.
    """

    features: tuple
    trees: int
    splits: DataFrame
    subtrees: DataFrame


def _drawn(key: str, seed: int, tree: str | Column = "tree") -> Column:
    """How often a row is in the sample of a ``tree``: a Poisson draw of mean 1 that depends on key, tree and seed alone."""
    share = (F.shiftright(F.xxhash64(F.lit(int(seed)), tree, key), 11).cast("double") + 2.0 ** 52) / 2.0 ** 53
    at_most = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    drawn = F.when(share < float(at_most[0]), 0)
    for k, p in enumerate(at_most[1:], 1):
        drawn = drawn.when(share < float(p), k)
    return drawn.otherwise(len(at_most))


def _best_splits(rows: DataFrame, large: DataFrame, features: int) -> DataFrame:
    """The split of each node in ``large`` that explains most of its labels' variance; none where no feature varies."""
    rows = rows.join(large, ["tree", "node"])
    found = rows.groupBy("tree", "node").agg(
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("mean"), F.sum("w").alias("all"),
        *[F.percentile_approx(F.col("x")[i], QUANTILES, 1000).alias(f"q{i}") for i in range(features)],
        *[F.min(F.col("x")[i]).alias(f"lo{i}") for i in range(features)],
        *[F.max(F.col("x")[i]).alias(f"hi{i}") for i in range(features)])

    def candidates(i):
        low, high = F.col(f"lo{i}"), F.col(f"hi{i}")
        values = F.array_union(F.col(f"q{i}"), F.array(low, low + (high - low) / 2))
        return F.array_sort(F.filter(values, lambda c: c < high))

    nodes = stored(found.select("tree", "node", "mean", "all",
                                F.array(*[candidates(i) for i in range(features)]).alias("places")), "deep_forest")
    bins = F.transform("places", lambda p, i: F.size(F.filter(p, lambda c: c < F.col("x")[i])))
    sums = (rows.join(nodes, ["tree", "node"])
            .select("tree", "node", "w", (F.col("w") * (F.col("y") - F.col("mean"))).alias("wy"),
                    F.posexplode(bins).alias("feature", "bin"))
            .groupBy("tree", "node", "feature", "bin").agg(F.sum("w").alias("w"), F.sum("wy").alias("wy")))
    upto = Window.partitionBy("tree", "node", "feature").orderBy("bin")
    sides = (sums.select("tree", "node", "feature", "bin", F.sum("w").over(upto).alias("w"), F.sum("wy").over(upto).alias("wy"))
             .join(nodes, ["tree", "node"]).where(F.col("bin") < F.size(F.col("places")[F.col("feature")])))
    gain = F.col("wy") * F.col("wy") * F.col("all") / (F.col("w") * (F.col("all") - F.col("w")))
    return (sides.withColumn("gain", gain).groupBy("tree", "node")
            .agg(F.max(F.struct("gain", -F.col("feature"), -F.col("bin"),
                                F.col("places")[F.col("feature")][F.col("bin")].alias("threshold"), "feature")).alias("best"))
            .select("tree", "node", "best.feature", "best.threshold", "best.gain"))


@dataclass
class _Top:
    """The splits of large nodes as arrays. Tree ``i`` begins at place ``i``; a node's second child follows its first."""

    names: list
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray


def _top(splits: dict, trees: int) -> _Top:
    """``splits`` has a feature and threshold for each split node, by tree and name."""
    names, nodes = [(tree, "") for tree in range(trees)], []
    for tree, node in names:
        split = splits.get((tree, node))
        nodes.append((*split, len(names)) if split else (-1, 0.0, -1))
        if split:
            names += [(tree, f"{node}0"), (tree, f"{node}1")]
    return _Top(names, *map(np.array, zip(*nodes)))


def _fall(tree, x: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the rows ``row`` of ``x`` end that start from the nodes ``at``."""
    moving = np.flatnonzero(tree.feature[at] >= 0)
    while len(moving):
        node = at[moving]
        at[moving] = tree.below[node] + (x[row[moving], tree.feature[node]] > tree.threshold[node])
        moving = moving[tree.feature[at[moving]] >= 0]
    return at


def _sampled(batch: pa.RecordBatch, top: _Top, width: int):
    """Features and labels of a batch, and for each row in the sample of a tree: row, node and weight."""
    x, w = _matrix(batch, width), batch["w"].flatten().to_numpy().reshape(batch.num_rows, -1)
    row, tree = np.nonzero(w)
    return x, batch["y"].to_numpy(), row, _fall(top, x, row, tree.copy()), w[row, tree].astype(float)


def _node_sums(top: _Top, asked: list, places: np.ndarray, middle: float):
    """Weights and weighted labels of the nodes ``asked``, by feature and bin, as far as one task sees them."""
    slots = {name: i for i, name in enumerate(asked)}
    slot_of = np.array([slots.get(name, -1) for name in top.names])
    width, bins = len(places), places.shape[1] + 1

    def add(batches):
        sums = np.zeros((width, 2, len(asked) * bins))
        for batch in batches:
            x, y, row, at, w = _sampled(batch, top, width)
            slot = slot_of[at]
            row, w, slot = row[slot >= 0], w[slot >= 0], slot[slot >= 0] * bins
            wy = w * (y[row] - middle)
            for j in range(width):
                place = slot + np.searchsorted(places[j], x[:, j])[row]
                for k, values in enumerate((w, wy)):
                    sums[j, k] += np.bincount(place, values, len(asked) * bins)
        by_node = sums.reshape(width, 2, len(asked), bins).transpose(2, 0, 1, 3)
        yield pa.RecordBatch.from_pydict({
            "tree": pa.array([t for t, _ in asked], pa.int32()), "node": [n for _, n in asked],
            "sums": pa.array([node.tobytes() for node in by_node], pa.binary())})

    return add


def _best_place(places: np.ndarray, leaf: int):
    """The split of a node that explains most of its labels' variance; feature -1 where no place parts it."""
    def choose(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(part.as_buffer()) for part in table["sums"]).reshape(len(places), 2, -1)
        w, wy = sums[:, 0], sums[:, 1]
        whole = w[0].sum()
        left = np.cumsum(w, axis=1)[:, :-1]
        off = np.cumsum(wy - w * (wy[0].sum() / whole), axis=1)[:, :-1]
        fits = (left >= leaf) & (whole - left >= leaf)
        gain = np.where(fits, off ** 2 * whole / np.where(fits, left * (whole - left), 1), -1.0)
        j, i = np.unravel_index(np.argmax(gain), gain.shape)
        return pa.table({
            "tree": table["tree"][:1], "node": table["node"][:1], "feature": pa.array([j if fits.any() else -1], pa.int32()),
            "threshold": [float(places[j, i])], "gain": [float(gain[j, i])], "n0": [float(left[j, i])],
            "n1": [float(whole - left[j, i])]})

    return choose


def _bundles(names: list, at: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """The rows of each node in one piece, column by column: far less to move than single rows."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    pieces = [(names[at[rows[0]]], values[rows].T.tobytes()) for rows in np.split(order, starts[1:]) if len(rows)]
    return pa.RecordBatch.from_pydict({
        "tree": pa.array([tree for (tree, _), _ in pieces], pa.int32()), "node": pa.array([n for (_, n), _ in pieces], pa.string()),
        "rows": pa.array([piece for _, piece in pieces], pa.binary())})


def _unbundled(table: pa.Table, width: int) -> np.ndarray:
    """The columns of all pieces in ``table``, one after the other."""
    return np.concatenate([np.frombuffer(piece.as_buffer()).reshape(width, -1) for piece in table["rows"]], axis=1)


def _sample(top: _Top, width: int, left_out: set):
    """The sampled rows of all nodes in which ``top`` ends, but those ``left_out``."""
    kept = np.array([name not in left_out for name in top.names])

    def place(batches):
        for batch in batches:
            x, y, row, at, w = _sampled(batch, top, width)
            row, at, w = row[kept[at]], at[kept[at]], w[kept[at]]
            yield _bundles(top.names, at, np.column_stack([x[row], y[row], w]))

    return place


def _grown(x: np.ndarray, y: np.ndarray, w: np.ndarray, leaf: int = 1) -> dict[str, np.ndarray]:
    """The nodes of a tree over rows ``x`` with labels ``y`` and weights ``w``, all nodes of a level at once.

    No split leaves less than the weight ``leaf`` on a side.
    """
    columns = [np.ascontiguousarray(column) for column in x.T]
    # For each feature, the rows in the order of their nodes and, within a node, of the feature. Sorted once, then only parted.
    orders = [np.argsort(column, kind="stable") for column in columns]
    # The last order is that of the rows as given.
    orders.append(np.arange(len(y)))
    levels, sizes, below = [], np.array([len(y)]), 1
    while len(sizes):
        count, starts = len(sizes), np.cumsum(sizes) - sizes
        at, rows = np.repeat(np.arange(count), sizes), orders[-1]
        weight = np.add.reduceat(w[rows], starts)
        value = np.add.reduceat(w[rows] * y[rows], starts) / weight
        varied = np.minimum.reduceat(y[rows], starts) < np.maximum.reduceat(y[rows], starts)
        feature, threshold, gain = np.full(count, -1), np.zeros(count), np.zeros(count)
        before = np.cumsum(weight) - weight
        # Labels less their node's mean add up to nothing in each node, so one running sum serves them all.
        off = np.zeros(len(y))
        off[rows] = w[rows] * (y[rows] - value[at])
        inner = (at[:-1] == at[1:]) & varied[at[:-1]]
        for j, order in enumerate(orders[:-1]):
            v = columns[j][order]
            cut = np.flatnonzero(inner & (v[:-1] < v[1:]))
            node = at[cut]
            left = np.cumsum(w[order])[cut] - before[node]
            right = weight[node] - left
            wide = (left >= leaf) & (right >= leaf)
            cut, node, left, right = cut[wide], node[wide], left[wide], right[wide]
            if not len(cut):
                continue
            gains = np.cumsum(off[order])[cut] ** 2 * weight[node] / (left * right)
            first = np.flatnonzero(np.diff(node, prepend=-1))
            most = np.repeat(np.maximum.reduceat(gains, first), np.diff(first, append=len(cut)))
            best = np.flatnonzero(gains == most)
            best = best[np.flatnonzero(np.diff(node[best], prepend=-1))]
            best = best[(gains[best] > gain[node[best]]) | (feature[node[best]] < 0)]
            low, high = v[cut[best]], v[cut[best] + 1]
            middle = low + (high - low) / 2
            feature[node[best]], gain[node[best]] = j, gains[best]
            threshold[node[best]] = np.where(middle < high, middle, low)
        parted = feature >= 0
        levels.append((feature, threshold, np.where(parted, below + 2 * (np.cumsum(parted) - 1), -1), value, gain))
        below += 2 * int(parted.sum())
        # The side that each row goes to; 2 for those that stay in a leaf.
        side = np.full(len(y), 2, np.int8)
        going = parted[at]
        rows, node = rows[going], at[going]
        side[rows] = x[rows, feature[node]] > threshold[node]
        counts = np.bincount(2 * at[going] + side[rows], minlength=2 * count).reshape(-1, 2)[parted]
        sizes = counts.ravel()
        # Children lie side by side in every order, so their places are the same for all features.
        second = np.repeat(np.tile([False, True], len(counts)), sizes)
        for j, order in enumerate(orders):
            to, parts = side[order], np.empty(len(second), order.dtype)
            parts[~second], parts[second] = order[to == 0], order[to == 1]
            orders[j] = parts
    return dict(zip(("feature", "threshold", "below", "value", "gain"), map(np.concatenate, zip(*levels))))


def _matrix(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    x = table["x"]
    return (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x).flatten().to_numpy().reshape(-1, width)


def _subtree(features: int, leaf: int):
    def grow(table: pa.Table) -> pa.Table:
        *x, y, w = _unbundled(table, features + 2)
        # Rows arrive in any order; the same rows give the same tree.
        order = np.lexsort((w, y, *x))
        tree = _grown(np.column_stack(x)[order], y[order], w[order], leaf)
        kinds = {"feature": pa.int32(), "below": pa.int32()}
        return pa.table({"tree": table["tree"][:1], "node": table["node"][:1]} | {
            name: pa.array([values], pa.list_(kinds.get(name, pa.float64()))) for name, values in tree.items()})

    return grow


def _split_by_sums(rows: DataFrame, trees: int, width: int, leaf: int, node_rows: int) -> tuple[dict, set]:
    """The splits of the large nodes of all trees, and the large nodes that no quantile of all rows can part."""
    found = rows.agg(F.avg("y"), *[F.percentile_approx(F.col("x")[i], PLACES, 10_000) for i in range(width)]).first()
    places = np.array(found[1:], float)
    splits, stuck, ready = {}, set(), [(tree, "") for tree in range(trees)]
    while ready:
        asked, ready = ready[:NODES_AT_ONCE], ready[NODES_AT_ONCE:]
        top = _top({name: (s.feature, s.threshold) for name, s in splits.items()}, trees)
        best = (rows.mapInArrow(_node_sums(top, asked, places, found[0]), "tree int, node string, sums binary")
                .groupBy("tree", "node").applyInArrow(_best_place(places, leaf), SPLITS + ", n0 double, n1 double").collect())
        for s in best:
            if s.feature < 0:
                stuck.add((s.tree, s.node))
            else:
                splits[s.tree, s.node] = s
                ready += [(s.tree, f"{s.node}{turn}") for turn, n in enumerate((s.n0, s.n1)) if n > node_rows]
    return splits, stuck


def _split_by_own_quantiles(rows: DataFrame, width: int, node_rows: int) -> tuple[DataFrame, DataFrame]:
    """Splits of the large nodes among ``rows(tree, node, x, y, w)``, and the rows in the nodes where these end."""
    splits, small = rows.sparkSession.createDataFrame([], SPLITS), rows.limit(0)
    while True:
        sizes = stored(rows.groupBy("tree", "node").agg(
            F.count("*").alias("n"), (F.min("y") < F.max("y")).alias("varied")), "deep_forest")
        large = sizes.where((F.col("n") > node_rows) & F.col("varied")).select("tree", "node")
        if large.isEmpty():
            break
        best = stored(_best_splits(rows, large, width), "deep_forest")
        splits = splits.unionByName(best)
        parted = rows.join(best, ["tree", "node"], "left")
        small = small.unionByName(stored(parted.where("feature IS NULL").select(rows.columns), "deep_forest"))
        rows = stored(parted.where("feature IS NOT NULL").withColumn("node", _turn()).select(rows.columns), "deep_forest")
    # What is large and still can't be split is a leaf: a single row with the mean label stands for it.
    small = small.unionByName(rows)
    sizes = small.groupBy("tree", "node").agg(F.count("*").alias("n"))
    leaves = sizes.where(F.col("n") > node_rows).select("tree", "node")
    means = (small.join(leaves, ["tree", "node"]).groupBy("tree", "node")
             .agg(F.any_value("x").alias("x"), (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("y"), F.sum("w").alias("w")))
    return splits, small.join(leaves, ["tree", "node"], "left_anti").unionByName(means)


def _single_rows(top: _Top, width: int, wanted: set):
    """The sampled rows of the nodes ``wanted``, one by one."""
    kept = np.array([name in wanted for name in top.names])

    def place(batches):
        for batch in batches:
            x, y, row, at, w = _sampled(batch, top, width)
            row, at, w = row[kept[at]], at[kept[at]], w[kept[at]]
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([top.names[i][0] for i in at], pa.int32()),
                "node": pa.array([top.names[i][1] for i in at], pa.string()),
                "x": pa.array(list(x[row]), pa.list_(pa.float64())), "y": y[row], "w": w})

    return place


def _bundled(width: int):
    def bundle(batches):
        for batch in batches:
            names = list(zip(batch["tree"].to_pylist(), batch["node"].to_pylist()))
            places = {name: i for i, name in enumerate(dict.fromkeys(names))}
            yield _bundles(list(places), np.array([places[name] for name in names], int),
                           np.column_stack([_matrix(batch, width), batch["y"].to_numpy(), batch["w"].to_numpy()]))

    return bundle


def fit_deep_forest(train: DataFrame, features: Sequence[str], label: str, key: str, path: str, trees: int = 120,
                    seed: int = 42, leaf_rows: int = 1, node_rows: int = NODE_ROWS) -> DeepForest:
    """Fit a bagged forest without a depth limit and write it to ``path``.

    Every feature is considered at each split, and leaves hold at least ``leaf_rows`` rows of the sample; among nodes of more
    than ``node_rows`` rows, a rare value may stand alone. Only rows complete in ``features`` and ``label`` count. Each tree
    draws its sample by ``key``, so the same rows and seed give the same samples on any cluster.
    """
    spark, width = train.sparkSession, len(features)
    complete = train.select(key, *features, label).dropna(subset=[*features, label])
    n = complete.count()
    x = F.array(*[F.col(f).cast("double") for f in features])
    draws = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: _drawn(key, seed, tree).cast("tinyint"))
    parts = max(1, min(4 * parallelism(spark), n // 1000), n // node_rows)
    rows = stored(complete.repartition(parts, key).select(x.alias("x"), F.col(label).cast("double").alias("y"), draws.alias("w")),
                  "deep_forest")
    found, stuck = _split_by_sums(rows, trees, width, leaf_rows, node_rows) if n > node_rows else ({}, set())
    splits = spark.createDataFrame([tuple(s)[:5] for s in found.values()], SPLITS)
    top = _top({name: (s.feature, s.threshold) for name, s in found.items()}, trees)
    bundles = rows.mapInArrow(_sample(top, width, stuck), BUNDLES)
    if stuck:
        single = stored(rows.mapInArrow(_single_rows(top, width, stuck), "tree int, node string, x array<double>, y double, w double"),
                        "deep_forest")
        more, rest = _split_by_own_quantiles(single, width, node_rows)
        splits, bundles = splits.unionByName(more), bundles.unionByName(rest.mapInArrow(_bundled(width), BUNDLES))
    grown = bundles.groupBy("tree", "node").applyInArrow(_subtree(width, leaf_rows), SUBTREES)
    return DeepForest(tuple(features), trees, written(splits, f"{path}/splits"), written(grown, f"{path}/subtrees"))


def load_deep_forest(spark: SparkSession, path: str, features: Sequence[str], trees: int = 120) -> DeepForest:
    """The forest of ``trees`` trees over ``features`` that was written to ``path``."""
    return DeepForest(tuple(features), trees, *[spark.read.parquet(f"{path}/{name}") for name in ("splits", "subtrees")])


def _turn() -> Column:
    """The child that a row of a split node belongs to."""
    return F.concat("node", F.when(F.col("x")[F.col("feature")] <= F.col("threshold"), "0").otherwise("1"))


def _score(width: int):
    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return pa.table({"_row": pa.array([], pa.int64()), "value": pa.array([], pa.float64())})
        tree = SimpleNamespace(**{name: right[name][0].values.to_numpy() for name in ("feature", "threshold", "below", "value")})
        values = _unbundled(left, width + 1)
        n = values.shape[1]
        at = _fall(tree, values[:-1].T, np.arange(n), np.zeros(n, int))
        return pa.table({"_row": values[-1].view(np.int64), "value": tree.value[at]})

    return score


def _asked(top: _Top, trees: int, width: int):
    """The rows to score, in the nodes of each tree where ``top`` ends."""
    def place(batches):
        for batch in batches:
            x, row = _matrix(batch, width), np.tile(np.arange(batch.num_rows), trees)
            at = _fall(top, x, row, np.repeat(np.arange(trees), batch.num_rows))
            yield _bundles(top.names, at, np.column_stack([x, batch["_row"].to_numpy().view(float)])[row])

    return place


def _counted(top: _Top, trees: int, width: int):
    """How many of a task's rows fall into each node where ``top`` ends."""
    def count(batches):
        total = np.zeros(len(top.names), int)
        for batch in batches:
            row = np.tile(np.arange(batch.num_rows), trees)
            at = _fall(top, _matrix(batch, width), row, np.repeat(np.arange(trees), batch.num_rows))
            total += np.bincount(at, minlength=len(total))
        yield pa.RecordBatch.from_pydict({"tree": pa.array([t for t, _ in top.names], pa.int32()),
                                          "node": [n for _, n in top.names], "n": total})

    return count


def predict_deep(forest: DeepForest, df: DataFrame, output: str = "tch_pred", node_rows: int = NODE_ROWS) -> DataFrame:
    """``df`` with the mean prediction of the trees as ``output``; null where a feature is missing.

    Rows meet the parts of the trees that they fall into, at most about ``node_rows`` of them in a task at a time.
    """
    rows, width = stored(df.withColumn("_row", F.monotonically_increasing_id()), "deep_forest"), len(forest.features)
    x = F.array(*[F.col(f).cast("double") for f in forest.features])
    complete = rows.dropna(subset=list(forest.features)).select("_row", x.alias("x"))
    top = _top({(s.tree, s.node): (s.feature, s.threshold) for s in forest.splits.collect()}, forest.trees)
    parts = stored(complete.mapInArrow(_counted(top, forest.trees, width), "tree int, node string, n long")
                   .groupBy("tree", "node").agg(F.ceil(F.sum("n") / node_rows).alias("parts")).where("parts > 0"), "deep_forest")
    asked = (complete.mapInArrow(_asked(top, forest.trees, width), BUNDLES).join(F.broadcast(parts), ["tree", "node"])
             .withColumn("part", F.pmod(F.xxhash64("rows"), "parts")).drop("parts"))
    subtrees = (forest.subtrees.join(F.broadcast(parts), ["tree", "node"])
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts", "gain"))
    keys = ("tree", "node", "part")
    found = (asked.groupBy(*keys).cogroup(subtrees.groupBy(*keys)).applyInArrow(_score(width), "_row long, value double")
             .groupBy("_row").agg(F.avg("value").alias(output)))
    return rows.join(found, "_row", "left").drop("_row")


def deep_importance(forest: DeepForest) -> DataFrame:
    """Share of each feature in what the splits explain, averaged over the trees and summing to 1, largest first."""
    nodes = forest.subtrees.select("tree", F.inline(F.arrays_zip("feature", "gain"))).where("feature >= 0")
    gains = nodes.unionByName(forest.splits.select("tree", "feature", "gain")).groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
    tree = Window.partitionBy("tree")
    shares = gains.withColumn("share", F.col("gain") / F.sum("gain").over(tree)).groupBy("feature").agg(F.sum("share").alias("share"))
    names = F.array(*[F.lit(f) for f in forest.features])
    known = forest.splits.sparkSession.range(len(forest.features)).select(F.col("id").cast("int").alias("feature"))
    return (known.join(shares, "feature", "left")
            .select(names[F.col("feature")].alias("variable"),
                    F.coalesce(F.col("share") / F.sum("share").over(Window.partitionBy()), F.lit(0.0)).alias("importancia"))
            .orderBy(F.desc("importancia"), "variable"))
