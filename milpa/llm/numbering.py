"""Places of rows in a total order, without sorting a whole table or group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milpa.sources.sinks import stored


def numbered(rows: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in the order of the columns ``order``, nulls first, and ``total``.

    With ``group``, a column without nulls, each of its values has places and a total of its own. Rows are dealt
    out by ranges of the order, so a frequent group is spread over tasks. Only the sizes of these ranges, one row
    for each task and group, are added up to find where a range starts. Rows equal in ``order`` get places
    next to each other in no particular order.
    """
    groups = [group] if group else []
    ranged = stored(rows.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()), "numbering")
    by_part = Window.partitionBy(*groups).orderBy("_part")
    starts = (ranged.groupBy("_part", *groups).agg(F.count("*").alias("_n"))
              .withColumn("_start", F.sum("_n").over(by_part) - F.col("_n"))
              .withColumn("total", F.sum("_n").over(Window.partitionBy(*groups))).drop("_n"))
    within = Window.partitionBy("_part", *groups).orderBy(*order)
    return (ranged.join(starts, ["_part", *groups])
            .withColumn("place", F.col("_start") + F.row_number().over(within) - 1).drop("_part", "_start"))
