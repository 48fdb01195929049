"""Batch analytics over normalised transactions ``(txn_id, ts, user_id, product_id, amount, region)``.

Every operator is lazy and built from native expressions: filters reach the Parquet scan, grouped
figures use partial (map-side) aggregation before their shuffle, so a hot user or product costs one
partial row per task, and every top-k is a ``TakeOrderedAndProject`` rather than a global sort.
Money totals are exact decimal sums (:func:`milpa.functions.exact_sum`). Ties are always broken by
the key, so every result is repeatable.

The ``*_SQL`` constants state the same results in SQL over the raw ``txn_events`` table; the tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milpa.functions.columns import REGIONS, duration_us, exact_sum, format_ts, ratio
from milpa.operators.profiling import approx_quantiles

BUSINESS_COLUMNS = ("txn_id", "ts", "user_id", "product_id", "amount", "region")


def _money_measures(amount: str = "amount") -> list[Column]:
    total = exact_sum(amount)
    return [total.alias("_total"), F.count(amount).alias("_n_amounts")]


def high_value(tx: DataFrame, threshold: float = 200.0) -> DataFrame:
    """Sales with ``amount > threshold`` (strict; null amounts never pass)."""
    return tx.filter(F.col("amount") > F.lit(float(threshold))).select(*BUSINESS_COLUMNS)


def amount_outliers(tx: DataFrame, threshold: float = 400.0) -> DataFrame:
    """Sales above a fixed amount: a business cut, not a statistical test."""
    return (tx.filter(F.col("amount") > F.lit(float(threshold)))
            .select("txn_id", "ts", "user_id", "amount", "region"))


def sales_by(tx: DataFrame, key: str = "region") -> DataFrame:
    """Per key: count of sales, exact total, average, minimum and maximum amount; largest total first.

    Rows with a null key are left out. The count includes sales with a null amount; the amount
    figures skip them.
    """
    return (tx.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("num_transacciones"), *_money_measures(),
                 F.min("amount").alias("min_venta"), F.max("amount").alias("max_venta"))
            .select(key, "num_transacciones", F.col("_total").alias("total_ventas"),
                    ratio(F.col("_total"), F.col("_n_amounts")).alias("promedio_venta"),
                    "min_venta", "max_venta")
            .orderBy(F.desc_nulls_last("total_ventas"), F.asc(key)))


def sales_per_second(tx: DataFrame, limit: int = 20) -> DataFrame:
    """Count, total and average per (second as text, region), earliest first, first ``limit`` rows."""
    second = format_ts("ts").alias("event_time")
    return (tx.filter(F.col("region").isNotNull())
            .groupBy(second, "region")
            .agg(F.count(F.lit(1)).alias("num_transacciones"), *_money_measures())
            .select("event_time", "region", "num_transacciones",
                    F.col("_total").alias("total_ventas"),
                    ratio(F.col("_total"), F.col("_n_amounts")).alias("promedio_venta"))
            .orderBy("event_time", "region")
            .limit(limit))


def suspicious_users(tx: DataFrame, more_than: int = 3) -> DataFrame:
    """Users with more than ``more_than`` sales over all history; most active first."""
    return (tx.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("num_transacciones"), *_money_measures(),
                 F.min("ts").alias("primera_transaccion"), F.max("ts").alias("ultima_transaccion"))
            .filter(F.col("num_transacciones") > F.lit(int(more_than)))
            .select("user_id", "num_transacciones", F.col("_total").alias("total_amount"),
                    ratio(F.col("_total"), F.col("_n_amounts")).alias("promedio_amount"),
                    "primera_transaccion", "ultima_transaccion")
            .orderBy(F.desc("num_transacciones"), F.asc("user_id")))


def kpis(tx: DataFrame) -> DataFrame:
    """Exactly one row of overall figures, also for an empty input (count 0, the rest null)."""
    return (tx.agg(F.count(F.lit(1)).alias("total_transacciones"), *_money_measures(),
                   F.min("amount").alias("min_transaction"), F.max("amount").alias("max_transaction"),
                   F.min("ts").alias("periodo_inicio"), F.max("ts").alias("periodo_fin"))
            .select("total_transacciones", F.col("_total").alias("total_revenue"),
                    ratio(F.col("_total"), F.col("_n_amounts")).alias("avg_transaction"),
                    "min_transaction", "max_transaction", "periodo_inicio", "periodo_fin"))


def daily_run(ts: str) -> Column:
    """The run that reports the day of ``ts``, named by the midnight that ends it."""
    return F.date_format(F.date_add(F.to_date(ts), 1), "yyyyMMdd_HHmmss")


def daily_reports(tx: DataFrame, more_than: int = 5, threshold: float = 200.0) -> DataFrame:
    """The sales report of every UTC day: one row per ``run_id``, ``result_name`` and ``item``.

    Results: ``alto_valor`` (the 10 largest sales above
    ``threshold``), ``regiones``, ``fraude`` (users with more than ``more_than`` sales that day) and
    ``top_productos`` (the 5 with most sales).
    """
    sales = tx.filter(F.col("ts").isNotNull()).withColumn("run_id", daily_run("ts"))
    by_amount = Window.partitionBy("run_id").orderBy(F.desc("amount"), "txn_id")
    largest = (sales.filter(F.col("amount") > F.lit(float(threshold)))
               .withColumn("_rank", F.row_number().over(by_amount)).filter(F.col("_rank") <= 10)
               .select("run_id", F.lit("alto_valor").alias("result_name"), F.col("txn_id").cast("string").alias("item"),
                       F.lit(1).cast("bigint").alias("num_transacciones"), F.col("amount").alias("total")))
    keys = F.array(*[F.struct(F.lit(name).alias("result_name"), F.col(column).alias("item")) for name, column in
                     (("regiones", "region"), ("fraude", "user_id"), ("top_productos", "product_id"))])
    by_sales = Window.partitionBy("run_id", "result_name").orderBy(F.desc("num_transacciones"), "item")
    grouped = (sales.select("run_id", "amount", F.inline(keys)).filter(F.col("item").isNotNull())
               .groupBy("run_id", "result_name", "item")
               .agg(F.count(F.lit(1)).alias("num_transacciones"), exact_sum("amount").alias("total")))
    top = (grouped.filter(F.col("result_name") == "top_productos")
           .withColumn("_rank", F.row_number().over(by_sales)).filter(F.col("_rank") <= 5).drop("_rank"))
    return (largest.unionByName(grouped.filter(F.col("result_name") == "regiones"))
            .unionByName(grouped.filter((F.col("result_name") == "fraude") & (F.col("num_transacciones") > more_than)))
            .unionByName(top))


def recent(tx: DataFrame, span: str = "60 seconds") -> DataFrame:
    """Rows with ``as_of - span < ts <= as_of``, where ``as_of`` is the latest event time in the input.

    That time is looked up first, so that the filter is a constant and reaches the scan.
    """
    latest_ts = tx.agg(F.unix_micros(F.max("ts"))).first()[0]
    as_of = F.timestamp_micros(F.lit(latest_ts).cast("bigint"))
    return tx.filter((F.col("ts") > as_of - F.expr(f"INTERVAL {span}")) & (F.col("ts") <= as_of))


def top_transactions(tx: DataFrame, threshold: float = 200.0, k: int = 10) -> DataFrame:
    """The ``k`` largest sales above ``threshold``, with the event time as text to the second."""
    return (tx.filter(F.col("amount") > F.lit(float(threshold)))
            .orderBy(F.desc("amount"), F.asc("txn_id"))
            .limit(k)
            .select("txn_id", format_ts("ts").alias("event_time"), "user_id", "product_id",
                    "amount", "region"))


def top_products(tx: DataFrame, k: int = 5) -> DataFrame:
    """Products ranked by number of sales, with exact revenue and average price; ties to the smaller id."""
    return (tx.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("ventas"), *_money_measures())
            .select("product_id", "ventas", F.col("_total").alias("revenue"),
                    ratio(F.col("_total"), F.col("_n_amounts")).alias("precio_promedio"))
            .orderBy(F.desc("ventas"), F.asc("product_id"))
            .limit(k))


def top_users(tx: DataFrame, k: int = 5, by: str = "spend") -> DataFrame:
    """The ``k`` users with the largest total spend (``by='spend'``) or the most sales (``'activity'``)."""
    per_user = (tx.filter(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(exact_sum("amount").alias("total_amount"),
                     F.count(F.lit(1)).alias("num_transacciones")))
    if by == "spend":
        return (per_user.filter(F.col("total_amount").isNotNull())
                .orderBy(F.desc("total_amount"), F.asc("user_id")).limit(k)
                .select("user_id", "total_amount", "num_transacciones"))
    if by == "activity":
        return (per_user.orderBy(F.desc("num_transacciones"), F.asc("user_id")).limit(k)
                .select("user_id", "num_transacciones", "total_amount"))
    raise ValueError("by must be 'spend' or 'activity'")


def latest(tx: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable preview: the ``n`` most recent sales, ties to the larger ``txn_id``."""
    return tx.orderBy(F.desc("ts"), F.desc("txn_id")).limit(n).select(*BUSINESS_COLUMNS)


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """First ``n`` rows; pass ``order_by`` columns for a repeatable result."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def processing_lag(landed: DataFrame, processed_at: str | Column | None = "ingest_ts") -> DataFrame:
    """Event time, processing time and the delay between them in seconds (negative under clock skew).

    ``processed_at`` names the processing-time column (the landing time by default); ``None`` uses
    the time the query runs.
    """
    if processed_at is None:
        processed = F.current_timestamp()
    else:
        processed = F.col(processed_at) if isinstance(processed_at, str) else processed_at
    lag = (F.unix_micros(processed) - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    return landed.select("txn_id", "ts", processed.alias("ingest_ts"), lag.alias("lag_seconds"))


def landing_delay_summary(landed: DataFrame, late_after: str = "5 minutes") -> DataFrame:
    """Per event day: sales, sales landed more than ``late_after`` after their event time, sales
    landed before it (clock skew) and the largest delay in seconds.

    Tells how much lateness a stream's watermark has to absorb.
    """
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros("ts")
    late_us = F.lit(duration_us(late_after))
    return (landed.groupBy(F.to_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count_if(lag_us > late_us).alias("late_sales"),
                 F.count_if(lag_us < 0).alias("skewed_sales"),
                 (F.max(lag_us).cast("double") / F.lit(1e6)).alias("max_lag_seconds"))
            .orderBy("event_date"))


def amount_quantiles_approx(tx: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles per region, from mergeable sketches (rank error 1/accuracy)."""
    return approx_quantiles(tx, "region", "amount", probs, accuracy)


def distinct_users_approx(tx: DataFrame, key: str = "region", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per key, from HyperLogLog++ sketches merged across tasks."""
    return (tx.filter(F.col(key).isNotNull() & F.col("user_id").isNotNull())
            .groupBy(key).agg(F.approx_count_distinct("user_id", rsd).alias("users_approx")))


def product_region_pivot(tx: DataFrame, k: int = 20) -> DataFrame:
    """Exact revenue of the ``k`` best-selling products, products down and regions across.

    The ``k`` products are picked first (a top-k over per-product counts); the pivot then runs on the
    sales of those products only, with the five regions given up front so no extra pass is needed.
    """
    sales = tx.filter(F.col("product_id").isNotNull() & F.col("region").isNotNull())
    best = (sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("ventas"))
            .orderBy(F.desc("ventas"), F.asc("product_id")).limit(k))
    matrix = (sales.join(F.broadcast(best.select("product_id")), "product_id")
              .groupBy("product_id").pivot("region", list(REGIONS))
              .agg(exact_sum("amount")))
    return (matrix.join(F.broadcast(best), "product_id")
            .orderBy(F.desc("ventas"), F.asc("product_id"))
            .select("product_id", *REGIONS))


def run_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword as a temporary view, then run ``query`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# ---------------------------------------------------------------------------------------------
# The same results in SQL over the raw table, for checking.

NORMALISED_TRANSACTIONS_SQL = """
WITH tx AS (
  SELECT DISTINCT txn_id, ts AT TIME ZONE 'UTC' AS ts, user_id, product_id, amount,
         CASE lower(trim(region))
              WHEN 'norte' THEN 'Norte' WHEN 'sur' THEN 'Sur' WHEN 'este' THEN 'Este'
              WHEN 'oeste' THEN 'Oeste' WHEN 'centro' THEN 'Centro' END AS region
  FROM txn_events)
"""

TRANSACTIONS_SCAN_SQL = NORMALISED_TRANSACTIONS_SQL + "SELECT * FROM tx"

HIGH_VALUE_SQL = NORMALISED_TRANSACTIONS_SQL + "SELECT * FROM tx WHERE amount > 200"

AMOUNT_OUTLIERS_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT txn_id, ts, user_id, amount, region FROM tx WHERE amount > 400"""

SALES_BY_REGION_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT region, count(*) AS num_transacciones,
       sum(amount::DECIMAL(20,2))::DOUBLE AS total_ventas,
       sum(amount::DECIMAL(20,2))::DOUBLE / nullif(count(amount), 0) AS promedio_venta,
       min(amount) AS min_venta, max(amount) AS max_venta
FROM tx WHERE region IS NOT NULL GROUP BY region
ORDER BY total_ventas DESC NULLS LAST, region"""

SALES_PER_SECOND_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS event_time, region,
       count(*) AS num_transacciones,
       sum(amount::DECIMAL(20,2))::DOUBLE AS total_ventas,
       sum(amount::DECIMAL(20,2))::DOUBLE / nullif(count(amount), 0) AS promedio_venta
FROM tx WHERE region IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 20"""

SUSPICIOUS_USERS_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT user_id, count(*) AS num_transacciones,
       sum(amount::DECIMAL(20,2))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(20,2))::DOUBLE / nullif(count(amount), 0) AS promedio_amount,
       min(ts) AS primera_transaccion, max(ts) AS ultima_transaccion
FROM tx WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 3
ORDER BY num_transacciones DESC, user_id"""

GLOBAL_KPIS_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT count(*) AS total_transacciones,
       sum(amount::DECIMAL(20,2))::DOUBLE AS total_revenue,
       sum(amount::DECIMAL(20,2))::DOUBLE / nullif(count(amount), 0) AS avg_transaction,
       min(amount) AS min_transaction, max(amount) AS max_transaction,
       min(ts) AS periodo_inicio, max(ts) AS periodo_fin
FROM tx"""

RECENT_KPIS_SQL = NORMALISED_TRANSACTIONS_SQL + """
, bound AS (SELECT max(ts) AS as_of FROM tx)
SELECT count(*) AS total_transacciones,
       sum(amount::DECIMAL(20,2))::DOUBLE AS total_revenue,
       sum(amount::DECIMAL(20,2))::DOUBLE / nullif(count(amount), 0) AS avg_transaction,
       min(amount) AS min_transaction, max(amount) AS max_transaction,
       min(ts) AS periodo_inicio, max(ts) AS periodo_fin
FROM tx, bound WHERE ts > as_of - INTERVAL 60 SECOND AND ts <= as_of"""

TOP_TRANSACTIONS_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT txn_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS event_time,
       user_id, product_id, amount, region
FROM tx WHERE amount > 200 ORDER BY amount DESC, txn_id LIMIT 10"""

TOP_PRODUCTS_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT product_id, count(*) AS ventas,
       sum(amount::DECIMAL(20,2))::DOUBLE AS revenue,
       sum(amount::DECIMAL(20,2))::DOUBLE / nullif(count(amount), 0) AS precio_promedio
FROM tx WHERE product_id IS NOT NULL GROUP BY product_id
ORDER BY ventas DESC, product_id LIMIT 5"""

TOP_USERS_BY_SPEND_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT user_id, sum(amount::DECIMAL(20,2))::DOUBLE AS total_amount, count(*) AS num_transacciones
FROM tx WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(amount) > 0
ORDER BY total_amount DESC, user_id LIMIT 5"""

TOP_USERS_BY_ACTIVITY_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT user_id, count(*) AS num_transacciones, sum(amount::DECIMAL(20,2))::DOUBLE AS total_amount
FROM tx WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY num_transacciones DESC, user_id LIMIT 5"""

LATEST_TRANSACTIONS_SQL = NORMALISED_TRANSACTIONS_SQL + """
SELECT * FROM tx ORDER BY ts DESC, txn_id DESC LIMIT 10"""

PROCESSING_TIME_LAG_SQL = """
SELECT DISTINCT txn_id, ts AT TIME ZONE 'UTC' AS ts, ingest_ts AT TIME ZONE 'UTC' AS ingest_ts,
       (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM txn_events"""

LANDING_DELAY_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT txn_id, ts, ingest_ts FROM txn_events)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS sales,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 300000000) AS late_sales,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) < 0) AS skewed_sales,
       max(epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS max_lag_seconds
FROM l GROUP BY 1 ORDER BY 1"""

PRODUCT_REGION_PIVOT_SQL = NORMALISED_TRANSACTIONS_SQL + """
, sales AS (SELECT * FROM tx WHERE product_id IS NOT NULL AND region IS NOT NULL)
, best AS (SELECT product_id, count(*) AS ventas FROM sales GROUP BY product_id
           ORDER BY ventas DESC, product_id LIMIT 20)
SELECT b.product_id,
       sum(CASE WHEN region = 'Norte' THEN amount::DECIMAL(20,2) END)::DOUBLE AS Norte,
       sum(CASE WHEN region = 'Sur' THEN amount::DECIMAL(20,2) END)::DOUBLE AS Sur,
       sum(CASE WHEN region = 'Este' THEN amount::DECIMAL(20,2) END)::DOUBLE AS Este,
       sum(CASE WHEN region = 'Oeste' THEN amount::DECIMAL(20,2) END)::DOUBLE AS Oeste,
       sum(CASE WHEN region = 'Centro' THEN amount::DECIMAL(20,2) END)::DOUBLE AS Centro
FROM best b JOIN sales s ON s.product_id = b.product_id
GROUP BY b.product_id, b.ventas ORDER BY b.ventas DESC, b.product_id"""
