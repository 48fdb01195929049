"""A sales dashboard kept current on the message stream.

Each micro-batch adds its new sales to two small tables: totals per product, and the sales of the last
seconds of event time. Event time only moves forward, so a sale that has left the window never returns, and
neither table grows with the history of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milpa.functions.columns import MONEY, ratio
from milpa.operators.transactions import recent
from milpa.sources.sinks import written
from milpa.streaming.ingest import write_batch
from milpa.streaming.layers import Versions, newest_version

SPAN = "60 seconds"
TOTALS = "product_id string, n bigint, total decimal(38,2)"
RECENT = "ts timestamp, amount double"


def _panels(totals: DataFrame, last: DataFrame, k: int) -> DataFrame:
    def row(panel: str, sales: DataFrame, n, total) -> DataFrame:
        return sales.agg(F.coalesce(n, F.lit(0)).alias("n"), total.alias("total")).select(
            F.lit(panel).alias("panel"), F.lit("total").alias("item"), "n", "total")

    top = (totals.filter(F.col("product_id").isNotNull()).orderBy(F.desc("n"), "product_id").limit(k)
           .select(F.lit("top_productos").alias("panel"), F.col("product_id").alias("item"), "n", "total"))
    rows = (row("ultimos_60s", last, F.count(F.lit(1)), F.sum(F.col("amount").cast(MONEY)))
            .unionByName(row("global", totals, F.sum("n"), F.sum("total"))).unionByName(top))
    total = F.col("total").cast("double")
    return rows.select("panel", "item", F.col("n").alias("num_transacciones"), total.alias("total"),
                       ratio(total, F.col("n")).alias("promedio"))


def dashboard_updates(path: str, span: str = SPAN, k: int = 3):
    """A step for :func:`~milpa.streaming.ingest.write_batch` that brings the dashboard under ``path`` up to date.

    Each batch starts from what the one before it finished, so running a batch again gives the same figures. The
    panels are written last; the newest few versions stay.
    """
    versions = Versions(path)

    def update(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        version, before = versions.folder(batch_id), newest_version(spark, path, "panels", before=batch_id)
        totals = fresh.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum(F.col("amount").cast(MONEY)).alias("total"))
        last = fresh.select("ts", "amount")
        if before is not None:
            totals = totals.unionByName(spark.read.schema(TOTALS).parquet(f"{path}/version={before}/totals"))
            last = last.unionByName(spark.read.schema(RECENT).parquet(f"{path}/version={before}/recent"))
        totals = totals.groupBy("product_id").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,2)").alias("total"))
        totals = written(totals, f"{version}/totals")
        last = written(recent(last, span), f"{version}/recent")
        _panels(totals, last, k).write.mode("overwrite").parquet(f"{version}/panels")
        versions.written_now(spark, batch_id)

    return update


def run_dashboard(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                  trigger: str = "10 seconds") -> StreamingQuery:
    """Ingest a stream of raw messages under ``path`` and keep the dashboard there current."""
    step = write_batch(f"{path}/sales", dashboard_updates(f"{path}/dashboard"))
    writer = messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def current_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's newest finished panels."""
    newest = newest_version(spark, f"{path}/dashboard", "panels")
    return spark.read.parquet(f"{path}/dashboard/version={newest}/panels")
