"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.sources.sinks import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with ``low``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node in ``links(a, b)``.

    Alternates two rewrites that keep connectivity: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The links shrink to one star per component after a
    few passes, logarithmic in the number of nodes; no pass gathers a component in one place. Links
    of a node to itself and links with a null end are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upper = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upper = stored(upper.distinct(), "components")
        lowest = _lowest(upper)
        edges = stored(
            upper.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "components")
