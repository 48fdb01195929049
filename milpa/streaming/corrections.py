"""Regional windows that close on time and are corrected by the sales that arrive later.

A window closes once a sale has arrived whose event time is more than the delay behind its end. Sales for closed
windows are late: they are kept in a table of their own, and each closed window that they change gets a correction.
What counts is the order in which messages were published, not how they are split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milpa.functions.columns import MONEY, duration_us
from milpa.streaming.ingest import write_batch
from milpa.streaming.layers import LayeredTable, Versions, newest_version, read_layers

ARRIVAL = ("publish_ts", "kafka_partition", "msg_offset")
# Sales that are put in order of arrival together are those published within this time.
CHUNK_US = 60_000_000


def with_lateness(sales: DataFrame, delay: str, size: str = "1 hour", seen: Column | None = None) -> DataFrame:
    """``sales`` with their ``window`` and whether they are ``late`` for it, given those that arrived before.

    ``seen`` is the latest event time that arrived before all of them. Only the latest time of each minute of
    arrival is carried on to later ones, so no task orders all sales.
    """
    chunk = F.floor(F.unix_micros("publish_ts") / CHUNK_US)
    dealt = sales.withColumn("_chunk", chunk)
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy("_chunk").agg(F.max("ts").alias("_top")).select("_chunk", F.max("_top").over(before).alias("_carried"))
    within = Window.partitionBy("_chunk").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("_carried"), F.max("ts").over(within), F.lit(None).cast("timestamp") if seen is None else seen)
    return (dealt.join(carried, "_chunk").withColumn("_newest", newest).withColumn("window", F.window("ts", size))
            .withColumn("late", F.coalesce(_closed(F.col("window.end"), F.col("_newest"), delay), F.lit(False)))
            .drop("_chunk", "_carried", "_newest"))


def _closed(end: Column, newest: Column, delay: str) -> Column:
    return F.unix_micros(newest) - F.unix_micros(end) >= duration_us(delay)


def _summed(rows: DataFrame) -> DataFrame:
    """Figures of several batches added up for each window and region."""
    total = {name: F.sum(name).cast("decimal(38,2)") for name in ("total_a_tiempo", "total_tardias")}
    return rows.groupBy("window_start", "window_end", "region").agg(
        F.sum("a_tiempo").alias("a_tiempo"), total["total_a_tiempo"].alias("total_a_tiempo"),
        F.sum("tardias").alias("tardias"), total["total_tardias"].alias("total_tardias"))


def window_updates(path: str, delay: str, size: str = "1 hour"):
    """A step for :func:`~milpa.streaming.ingest.write_batch` that keeps windows, late sales and corrections."""
    windows, late = LayeredTable(f"{path}/windows", _summed), LayeredTable(f"{path}/late")
    corrections, clock = LayeredTable(f"{path}/corrections"), Versions(f"{path}/clock")

    def update(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        seen = _newest(spark, path, before=batch_id)
        marked = with_lateness(fresh, delay, size, F.timestamp_micros(F.lit(seen).cast("bigint"))).persist()
        try:
            amount, is_late = F.col("amount").cast(MONEY), F.col("late")
            figures = (marked.filter("region IS NOT NULL")
                       .groupBy(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "region")
                       .agg(F.count_if(~is_late).alias("a_tiempo"), F.sum(F.when(~is_late, amount)).alias("total_a_tiempo"),
                            F.count_if(is_late).alias("tardias"), F.sum(F.when(is_late, amount)).alias("total_tardias")))
            late.add(marked.filter("late").drop("late").withColumn("batch_id", F.lit(batch_id)), batch_id)
            corrections.add(figures.filter("tardias > 0").select(
                "window_start", "window_end", "region", F.col("tardias").alias("num_transacciones"),
                F.col("total_tardias").cast("double").alias("total_ventas"), F.lit(batch_id).alias("batch_id")), batch_id)
            windows.add(figures, batch_id)
            (marked.agg(F.unix_micros(F.greatest(F.max("ts"), F.timestamp_micros(F.lit(seen).cast("bigint")))).alias("newest"))
             .write.mode("overwrite").parquet(clock.folder(batch_id)))
            clock.written_now(spark, batch_id)
        finally:
            marked.unpersist()

    return update


def _newest(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The latest event time that batches ``before`` one, or all, have seen, in microseconds."""
    version = newest_version(spark, f"{path}/clock", before=before)
    return None if version is None else spark.read.parquet(f"{path}/clock/version={version}").first()[0]


def correct_windows(messages: DataFrame, path: str, checkpoint: str, delay: str, size: str = "1 hour",
                    available_now: bool = False, trigger: str = "10 seconds") -> StreamingQuery:
    """Ingest a stream of raw messages under ``path`` and keep its regional windows there, with their corrections."""
    step = write_batch(f"{path}/sales", window_updates(path, delay, size))
    writer = messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def corrected_windows(spark: SparkSession, path: str, delay: str) -> DataFrame:
    """Every window and region as it stands: sales on time, late ones, both together, and whether it is closed."""
    newest = F.timestamp_micros(F.lit(_newest(spark, path)).cast("bigint"))
    both = F.coalesce(F.col("total_a_tiempo") + F.col("total_tardias"), "total_a_tiempo", "total_tardias")
    return _summed(read_layers(spark, f"{path}/windows")).select(
        "window_start", "window_end", "region", "a_tiempo", F.col("total_a_tiempo").cast("double").alias("total_a_tiempo"),
        "tardias", F.col("total_tardias").cast("double").alias("total_tardias"),
        (F.col("a_tiempo") + F.col("tardias")).alias("num_transacciones"), both.cast("double").alias("total_ventas"),
        _closed(F.col("window_end"), newest, delay).alias("cerrada"))


def late_sales(spark: SparkSession, path: str) -> DataFrame:
    """Every sale that arrived after its window had closed, null regions included."""
    return read_layers(spark, f"{path}/late")


def window_corrections(spark: SparkSession, path: str) -> DataFrame:
    """What each batch added to windows that were closed before."""
    return read_layers(spark, f"{path}/corrections")
