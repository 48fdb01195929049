"""Alerts on patterns in a user's sales, kept current as sales land in any order.

Every batch stores its sales and looks again at the users' days that they touch: their own and the next. A day
is judged from all its sales so far, so one that arrives late can add an alert or withdraw one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milpa.operators.alerts import by_day, patterns_by_day
from milpa.streaming.layers import LayeredTable, any_between, intervals, latest_rows, read_layers

EPOCH = dt.date(1970, 1, 1)


def _bounds(days: list[dt.date]) -> list[tuple]:
    """The times from which the sales of ``days`` and of the days before come."""
    def start(day: int):
        return F.lit(str(EPOCH + dt.timedelta(day))).cast("timestamp")

    numbers = [(day - EPOCH).days for day in days]
    return [(start(first - 1), start(last + 1)) for first, last in intervals(numbers)]


def alert_updates(path: str):
    """The ``foreachBatch`` function that brings the alerts under ``path`` up to date with landed sales."""
    sales = LayeredTable(f"{path}/sales", lambda rows: rows.distinct().repartitionByRange("ts").sortWithinPartitions("ts"))
    judged = LayeredTable(f"{path}/days", lambda rows: latest_rows(rows, "user_id", "day"))

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.filter("user_id IS NOT NULL AND amount IS NOT NULL").select("user_id", "txn_id", "ts", "amount")
                 .distinct().persist())
        try:
            sales.add(fresh, batch_id)
            touched = by_day(fresh).select("user_id", "day").distinct()
            days = [r.day for r in touched.select("day").distinct().collect()]
            near = read_layers(batch.sparkSession, f"{path}/sales", before=batch_id + 1).filter(any_between(F.col("ts"), _bounds(days)))
            whole = by_day(near.distinct()).join(touched, ["user_id", "day"], "left_semi")
            found = (patterns_by_day(whole).groupBy("user_id", "day")
                     .agg(F.collect_list(F.struct("txn_id", "ts", "amount", "primera_ts", "total_previo")).alias("alerts")))
            judged.add(touched.join(found, ["user_id", "day"], "left").withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        finally:
            fresh.unpersist()

    return update


def watch_patterns(landed: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                   trigger: str = "10 seconds") -> StreamingQuery:
    """Keep alerts under ``path`` for a stream of landed sales; a restart resumes after the last finished batch."""
    writer = landed.writeStream.foreachBatch(alert_updates(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand now, one for each large sale that completes the pattern."""
    days = latest_rows(read_layers(spark, f"{path}/days"), "user_id", "day")
    return days.select("user_id", F.inline("alerts")).select("txn_id", "user_id", "ts", "amount", "primera_ts", "total_previo")
