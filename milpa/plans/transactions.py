"""Transaction jobs over ``<root>/txn_events.parquet``, with the parameters the reports use."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.operators import alerts, profiling, related, summaries, transactions as tx_ops, windows
from milpa.session import checkpoint_root, run_folder
from milpa.sources.sinks import CSV, csv_rows, read_csv, stored, write_results, written
from milpa.sources.tables import load_landed, load_transactions, normalise_transactions, read_table


def transactions_scan(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per sale: declared schema, repeated deliveries collapsed, canonical region."""
    return load_transactions(spark, root)


def high_value_filter(spark: SparkSession, root: str) -> DataFrame:
    """Sales strictly above 200."""
    return tx_ops.high_value(load_transactions(spark, root), 200.0)


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sales above the fixed outlier cut of 400."""
    return tx_ops.amount_outliers(load_transactions(spark, root, ("ts", "user_id", "amount", "region")), 400.0)


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region: count, exact total, average, minimum and maximum; largest total first."""
    return tx_ops.sales_by(load_transactions(spark, root, ("amount", "region")), "region")


def sales_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Per (second, region) count, total and average; the earliest 20 groups."""
    return tx_ops.sales_per_second(load_transactions(spark, root, ("ts", "amount", "region")), 20)


def suspicious_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than 3 sales over all history."""
    return tx_ops.suspicious_users(load_transactions(spark, root, ("ts", "user_id", "amount")), 3)


def global_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of overall sales figures."""
    return tx_ops.kpis(load_transactions(spark, root, ("ts", "amount")))


def recent_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Overall figures over the last 60 seconds of event time."""
    rows = tx_ops.recent(read_table(spark, root, "txn_events"), "60 seconds")
    return tx_ops.kpis(normalise_transactions(rows, ("ts", "amount")))


def top_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The 10 largest sales above 200."""
    return tx_ops.top_transactions(load_transactions(spark, root), 200.0, 10)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 products with the most sales."""
    return tx_ops.top_products(load_transactions(spark, root, ("product_id", "amount")), 5)


def top_users_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The 5 users with the largest total spend."""
    return tx_ops.top_users(load_transactions(spark, root, ("user_id", "amount")), 5, by="spend")


def top_users_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """The 5 users with the most sales."""
    return tx_ops.top_users(load_transactions(spark, root, ("user_id", "amount")), 5, by="activity")


def latest_transactions_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most recent sales by event time."""
    return tx_ops.latest(load_transactions(spark, root), 10)


def processing_time_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per sale: event time, landing time and the landing delay in seconds."""
    return tx_ops.processing_lag(load_landed(spark, root))


def landing_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: sales, sales landed over 5 minutes late, clock-skewed sales and the largest delay."""
    return tx_ops.landing_delay_summary(load_landed(spark, root), "5 minutes")


def amount_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of sale amounts."""
    return profiling.describe(load_transactions(spark, root, ("amount",)), ["amount"]).drop("variable")


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sale amounts in 18 equal-width bins."""
    return profiling.histogram(load_transactions(spark, root, ("amount",)), ["amount"], 18).drop("variable")


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per region."""
    return tx_ops.amount_quantiles_approx(load_transactions(spark, root, ("amount", "region")))


def distinct_users_by_region_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per region."""
    return tx_ops.distinct_users_approx(load_transactions(spark, root, ("user_id", "region")), "region")


def product_region_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the 20 best-selling products by region."""
    return tx_ops.product_region_pivot(load_transactions(spark, root, ("product_id", "amount", "region")), 20)


def tumbling_window_sales(spark: SparkSession, root: str) -> DataFrame:
    """Regional sales in 10-second tumbling windows."""
    return windows.tumbling_sales(load_transactions(spark, root, ("ts", "amount", "region")), "10 seconds")


def sliding_window_sales(spark: SparkSession, root: str) -> DataFrame:
    """Regional sales in 30-second windows sliding by 10 seconds."""
    return windows.sliding_sales(load_transactions(spark, root, ("ts", "amount", "region")), "30 seconds", "10 seconds")


def session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-user sessions closed by 5 minutes without a sale."""
    return windows.sessions(load_transactions(spark, root, ("ts", "user_id", "amount")), "5 minutes")


def burst_detection(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than 3 sales in one 30-second window."""
    return windows.burst_users(load_transactions(spark, root, ("ts", "user_id", "amount")), "30 seconds", 3)


def region_peak_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the 10-second window with the highest revenue."""
    sales = load_transactions(spark, root, ("ts", "amount", "region"))
    return windows.peak_windows(windows.tumbling_sales(sales, "10 seconds"))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: volume, spend, active span, sessions and peak 30-second burst."""
    return windows.user_activity(load_transactions(spark, root, ("ts", "user_id", "amount")))


def sql_over_view(spark: SparkSession, root: str) -> DataFrame:
    """Answer SQL over the transactions registered as the view ``transacciones``.

    The query here is a daily regional summary; any SQL over the view works the same way.
    """
    query = """
        SELECT to_date(ts) AS dia, region, count(*) AS num_transacciones,
               CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS total_ventas
        FROM transacciones WHERE region IS NOT NULL
        GROUP BY to_date(ts), region ORDER BY dia, region"""
    return tx_ops.run_sql(spark, query, transacciones=load_transactions(spark, root))


def transaction_report(spark: SparkSession, root: str, base: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """The batch report: four result tables saved as CSV under one run folder, with rows written.

    ``alto_valor`` (10 largest sales above 200), ``regiones`` (sales by region), ``fraude`` (users
    with more than 5 sales) and ``top_productos`` (5 best-selling products). The transactions are
    read once and kept in memory (spilling to disk) for the four plans. ``base`` defaults to
    ``<checkpoint root>/transaction_report`` and ``run_id`` to the time in UTC, so earlier runs stay;
    a run with the same id overwrites.
    """
    base = base or f"{checkpoint_root(spark)}/transaction_report"
    run_id = run_id or datetime.now(UTC).strftime("%Y%m%d_%H%M%S")
    tx = load_transactions(spark, root).persist()
    try:
        saved = write_results({
            "alto_valor": tx_ops.top_transactions(tx, 200.0, 10),
            "regiones": tx_ops.sales_by(tx, "region"),
            "fraude": tx_ops.suspicious_users(tx, 5),
            "top_productos": tx_ops.top_products(tx, 5),
        }, base, run_id)
    finally:
        tx.unpersist()
    return spark.createDataFrame(saved, "result_name string, rows bigint, path string")


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 products whose buyers overlap most with those of each product."""
    return related.related_products(load_transactions(spark, root, ("user_id", "product_id")), 5)


RUN_ROWS = "item string, num_transacciones bigint, total double"
REPORT_RESULTS = ("alto_valor", "regiones", "fraude", "top_productos")


def save_daily_reports(tx: DataFrame, base: str) -> DataFrame:
    """Save the report of every day in ``tx`` as CSV under ``base`` and return all runs found there.

    Each run has a folder, ``runs/run_id=<run>``, with one for each time it was saved and, in that, one for each of
    its results, empty ones included. A save counts once it is listed in ``saved``, which is written last: it then
    replaces that run as a whole, and a save that fails changes nothing. Other runs stay.
    """
    spark, save = tx.sparkSession, uuid.uuid4().hex
    folders = ("run_id", "save", "result_name")
    report = stored(tx_ops.daily_reports(tx).withColumn("save", F.lit(save)), "daily_reports")
    days = stored(tx.filter(F.col("ts").isNotNull()).select(tx_ops.daily_run("ts").alias("run_id"), F.lit(save).alias("save"))
                  .distinct(), "daily_reports")
    csv_rows(report).repartition("run_id").write.partitionBy(*folders).mode("append").options(**CSV).csv(f"{base}/runs")
    # A result without rows is a file with nothing but the header.
    empty = (days.withColumn("result_name", F.explode(F.array(*map(F.lit, REPORT_RESULTS))))
             .join(report.select("run_id", "result_name").distinct(), ["run_id", "result_name"], "left_anti"))
    header = ",".join(f'"{column.split()[0]}"' for column in RUN_ROWS.split(", "))
    (empty.select(F.lit(header).alias("value"), *folders).repartition("run_id")
     .write.partitionBy(*folders).mode("append").text(f"{base}/runs"))
    days.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(f"{base}/saved")
    newest = (spark.read.parquet(f"{base}/saved").groupBy("run_id").agg(F.max_by("save", F.struct("saved_at", "save")).alias("save")))
    rows = read_csv(spark, f"{base}/runs", f"{RUN_ROWS}, run_id string, save string, result_name string")
    return rows.join(newest, ["run_id", "save"]).select("run_id", "result_name", "item", "num_transacciones", "total")


def report_run_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales reports of all days, run, saved and read back."""
    return save_daily_reports(load_transactions(spark, root), f"{run_folder(spark, 'daily_reports')}/runs")


def sales_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Regional figures of every day, week and month, put together from stored hourly summaries."""
    sales = load_transactions(spark, root, ("ts", "user_id", "amount", "region"))
    return summaries.period_summaries(stored(summaries.hourly_summaries(sales), "hourly_summaries"))


def period_frequent_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least 1% of the sales of a day, week or month, from stored hourly summaries."""
    sales = load_transactions(spark, root, ("ts", "product_id"))
    return summaries.frequent_products(stored(summaries.hourly_products(sales), "hourly_products"))


def unusual_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Sales of more than 5 times what the same user spent on average before."""
    return alerts.unusual_purchases(load_transactions(spark, root, ("ts", "user_id", "amount")))


def fraud_watch(spark: SparkSession, root: str) -> DataFrame:
    """One case for each user with a burst, a suspicious pattern or an unusual purchase.

    All alerts are kept in one table with the rule that raised them.
    """
    out = run_folder(spark, "fraud_watch")
    sales = written(load_transactions(spark, root, ("ts", "user_id", "amount")), f"{out}/sales")
    signals = alerts.all_signals(rafagas=windows.burst_users(sales, "30 seconds", 3), patrones=alerts.pattern_alerts(sales),
                                 inusuales=alerts.unusual_purchases(sales))
    return alerts.user_cases(written(signals, f"{out}/signals"), sales)


_MONEY_SUM = "CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE)"
_MONEY_AVG = f"{_MONEY_SUM} / nullif(count(amount), 0)"

# The lab's six results, as SQL over the transactions view named by {v}.
LAB_QUERIES = {
    "alto_valor": "SELECT txn_id, ts, user_id, product_id, amount, region FROM {v} WHERE amount > 200",
    "ventas_region": f"""
        SELECT region, count(*) AS num_transacciones, {_MONEY_SUM} AS total_ventas,
               {_MONEY_AVG} AS promedio_venta, min(amount) AS min_venta, max(amount) AS max_venta
        FROM {{v}} WHERE region IS NOT NULL GROUP BY region ORDER BY total_ventas DESC NULLS LAST, region""",
    "ventas_segundo": f"""
        SELECT date_format(ts, 'yyyy-MM-dd HH:mm:ss') AS event_time, region, count(*) AS num_transacciones,
               {_MONEY_SUM} AS total_ventas, {_MONEY_AVG} AS promedio_venta
        FROM {{v}} WHERE region IS NOT NULL
        GROUP BY date_format(ts, 'yyyy-MM-dd HH:mm:ss'), region ORDER BY event_time, region LIMIT 20""",
    "usuarios_sospechosos": f"""
        SELECT user_id, count(*) AS num_transacciones, {_MONEY_SUM} AS total_amount,
               {_MONEY_AVG} AS promedio_amount, min(ts) AS primera_transaccion, max(ts) AS ultima_transaccion
        FROM {{v}} WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 3
        ORDER BY num_transacciones DESC, user_id""",
    "kpis": f"""
        SELECT count(*) AS total_transacciones, {_MONEY_SUM} AS total_revenue, {_MONEY_AVG} AS avg_transaction,
               min(amount) AS min_transaction, max(amount) AS max_transaction,
               min(ts) AS periodo_inicio, max(ts) AS periodo_fin
        FROM {{v}}""",
    "top_productos": f"""
        SELECT product_id, count(*) AS ventas, {_MONEY_SUM} AS revenue, {_MONEY_AVG} AS precio_promedio
        FROM {{v}} WHERE product_id IS NOT NULL
        GROUP BY product_id ORDER BY ventas DESC, product_id LIMIT 3""",
}


def lab_results(spark: SparkSession, root: str, view: str = "transacciones") -> dict[str, DataFrame]:
    """The six lab results, answered by SQL over one named view and written as tables in a run folder.

    The clean transactions are written first, so the six answers share one deduplication.
    """
    out = run_folder(spark, "transaction_lab")
    written(load_transactions(spark, root), f"{out}/{view}").createOrReplaceTempView(view)
    return {name: written(spark.sql(q.format(v=view)), f"{out}/{name}") for name, q in LAB_QUERIES.items()}


def transaction_lab_report(spark: SparkSession, root: str) -> DataFrame:
    """The rows of each of the six lab results, once they are written."""
    rows = [(name, result.count()) for name, result in lab_results(spark, root).items()]
    return spark.createDataFrame(rows, "result_name string, rows bigint")
