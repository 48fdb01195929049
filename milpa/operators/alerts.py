"""Behaviour that stands out among a user's own sales: patterns, unusual amounts, and cases made of all signals.

A user's sales are never ordered in one task. Patterns are short, so they are looked for in days; what a user
spent before a day is known from sums, one row for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milpa.functions.columns import MONEY, exact_sum
from milpa.operators.transactions import NORMALISED_TRANSACTIONS_SQL
from milpa.operators.windows import BURST_DETECTION_SQL

DAY_US = 86_400_000_000


def by_day(sales: DataFrame) -> DataFrame:
    """``sales`` with ``day``, each one twice: on its own day and, as what came before, on the next."""
    return sales.withColumn("day", F.explode(F.array(F.to_date("ts"), F.date_add(F.to_date("ts"), 1))))


def patterns_by_day(days: DataFrame, small: float = 50.0, large: float = 200.0, tests: int = 3) -> DataFrame:
    """Sales above ``large`` that directly follow ``tests`` of at most ``small``, all within 24 hours.

    ``days(user_id, day, txn_id, ts, amount)`` holds every sale of the users' days as :func:`by_day` gives them. Each
    alert is found on the day of its large sale.
    """
    order = Window.partitionBy("user_id", "day").orderBy("ts", "txn_id")
    before = [F.lag(F.struct("ts", "amount"), i).over(order) for i in range(tests, 0, -1)]
    sale = F.col("before")
    return (days.withColumn("before", F.array(*before))
            .filter((F.col("amount") > F.lit(float(large))) & (F.to_date("ts") == F.col("day")))
            .filter(F.forall(sale, lambda s: s.isNotNull() & (s["amount"] > 0) & (s["amount"] <= F.lit(float(small)))))
            .filter(F.unix_micros("ts") - F.unix_micros(sale[0]["ts"]) <= DAY_US)
            .select("txn_id", "user_id", "ts", "amount", sale[0]["ts"].alias("primera_ts"),
                    F.aggregate(sale, F.lit(0).cast(MONEY), lambda total, s: (total + s["amount"].cast(MONEY)).cast(MONEY))
                    .cast("double").alias("total_previo"), "day"))


def pattern_alerts(tx: DataFrame) -> DataFrame:
    """Three small test purchases directly followed by a large one, within a user's sales of 24 hours.

    Sales without a user or an amount are left out; any other sale in between breaks the pattern.
    """
    sales = tx.filter("user_id IS NOT NULL AND amount IS NOT NULL").select("user_id", "txn_id", "ts", "amount")
    return patterns_by_day(by_day(sales)).drop("day")


def unusual_purchases(tx: DataFrame, times: int = 5, least: int = 10) -> DataFrame:
    """Sales of more than ``times`` what the same user spent on average before, given ``least`` earlier sales.

    Only sales with a user and an amount above 0 count, and those of the same instant are not earlier.
    """
    sales = (tx.filter("user_id IS NOT NULL AND amount > 0").select("user_id", "txn_id", "ts", "amount")
             .withColumns({"_money": F.col("amount").cast(MONEY), "_day": F.to_date("ts")}))
    earlier_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (sales.groupBy("user_id", "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("_money").alias("_total"))
            .select("user_id", "_day", F.sum("_n").over(earlier_days).alias("_n"), F.sum("_total").over(earlier_days).alias("_total")))
    earlier = Window.partitionBy("user_id", "_day").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(MONEY)
    spent = F.coalesce("_total", zero) + F.coalesce("_today", zero)
    average = F.col("_spent").cast("double") / F.col("previas")
    return (sales.withColumns({"_today": F.sum("_money").over(earlier), "_sales": F.count(F.lit(1)).over(earlier)})
            .join(days, ["user_id", "_day"])
            .withColumns({"previas": F.coalesce("_n", F.lit(0)) + F.col("_sales"), "_spent": spent})
            .filter((F.col("previas") >= least) & (F.col("_money") * F.col("previas") > F.col("_spent") * times))
            .select("txn_id", "user_id", "ts", "amount", "previas", average.alias("promedio_previo"),
                    (F.col("amount") / average).alias("veces")))


def all_signals(**rules: DataFrame) -> DataFrame:
    """The alerts of all ``rules`` in one table: ``regla``, ``user_id`` and ``ts``, a burst's being its start."""
    out = None
    for name, alerts in rules.items():
        time = "window_start" if "window_start" in alerts.columns else "ts"
        rows = alerts.select(F.lit(name).alias("regla"), "user_id", F.col(time).alias("ts"))
        out = rows if out is None else out.unionByName(rows)
    return out


def user_cases(signals: DataFrame, tx: DataFrame, rules=("rafagas", "patrones", "inusuales")) -> DataFrame:
    """One case for each user with a signal: how many of each rule, when, and all that the user bought."""
    counts = [F.count_if(F.col("regla") == rule).alias(rule) for rule in rules]
    cases = signals.groupBy("user_id").agg(*counts, F.count_distinct("regla").cast("int").alias("reglas"),
                                           F.min("ts").alias("primera_senal"), F.max("ts").alias("ultima_senal"))
    totals = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_transacciones"), exact_sum("amount").alias("total_amount"))
    return cases.join(totals, "user_id")


# ---------------------------------------------------------------------------------------------
# The same results as SQL over the raw ``txn_events`` table, for checking.

EVENT_PATTERN_ALERTS_SQL = NORMALISED_TRANSACTIONS_SQL + """
, w AS (
  SELECT *, lag(ts, 3) OVER u AS primera_ts, lag(amount, 1) OVER u AS a1, lag(amount, 2) OVER u AS a2,
         lag(amount, 3) OVER u AS a3
  FROM tx WHERE user_id IS NOT NULL AND amount IS NOT NULL
  WINDOW u AS (PARTITION BY user_id ORDER BY ts, txn_id))
SELECT txn_id, user_id, ts, amount, primera_ts,
       (a1::DECIMAL(20,2) + a2::DECIMAL(20,2) + a3::DECIMAL(20,2))::DOUBLE AS total_previo
FROM w WHERE amount > 200 AND a1 > 0 AND a1 <= 50 AND a2 > 0 AND a2 <= 50 AND a3 > 0 AND a3 <= 50
  AND ts - primera_ts <= INTERVAL 24 HOUR"""

UNUSUAL_PURCHASES_SQL = NORMALISED_TRANSACTIONS_SQL + """
, w AS (
  SELECT *, count(*) OVER u - count(*) OVER same AS previas,
         sum(amount::DECIMAL(20,2)) OVER u - sum(amount::DECIMAL(20,2)) OVER same AS spent
  FROM tx WHERE user_id IS NOT NULL AND amount > 0
  WINDOW u AS (PARTITION BY user_id ORDER BY ts), same AS (PARTITION BY user_id, ts))
SELECT txn_id, user_id, ts, amount, previas, spent::DOUBLE / previas AS promedio_previo,
       amount / (spent::DOUBLE / previas) AS veces
FROM w WHERE previas >= 10 AND amount::DECIMAL(20,2) * previas > spent * 5"""

FRAUD_WATCH_SQL = f"""
WITH signals AS (
  SELECT 'rafagas' AS regla, user_id, window_start AS ts FROM ({BURST_DETECTION_SQL})
  UNION ALL SELECT 'patrones', user_id, ts FROM ({EVENT_PATTERN_ALERTS_SQL})
  UNION ALL SELECT 'inusuales', user_id, ts FROM ({UNUSUAL_PURCHASES_SQL})),
cases AS (
  SELECT user_id, count(*) FILTER (regla = 'rafagas') AS rafagas, count(*) FILTER (regla = 'patrones') AS patrones,
         count(*) FILTER (regla = 'inusuales') AS inusuales, count(DISTINCT regla)::INT AS reglas,
         min(ts) AS primera_senal, max(ts) AS ultima_senal
  FROM signals GROUP BY user_id),
totals AS (
  SELECT user_id, count(*) AS num_transacciones, sum(amount::DECIMAL(20,2))::DOUBLE AS total_amount
  FROM ({NORMALISED_TRANSACTIONS_SQL} SELECT * FROM tx) GROUP BY user_id)
SELECT * FROM cases JOIN totals USING (user_id)"""
