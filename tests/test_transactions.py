import datetime as dt
import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from milpa.operators import transactions as ops
from milpa.operators import related
from milpa.plans import transactions as jobs
from milpa.sources.tables import normalise_transactions
from tests.compare import assert_frames_match, duckdb_frame
from tests.conftest import data_root


def _tx(spark, rows):
    schema = "txn_id bigint, ts timestamp, user_id string, product_id string, amount double, region string"
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def test_region_spellings_collapse(spark):
    rows = [(1, T0, "u", "p", 1.0, " Este"), (2, T0, "u", "p", 2.0, "ESTE"), (3, T0, "u", "p", 3.0, "este  "),
            (3, T0, "u", "p", 3.0, "este  "), (4, T0, "u", "p", None, None)]
    out = ops.sales_by(normalise_transactions(_tx(spark, rows))).collect()
    assert [(r.region, r.num_transacciones, r.total_ventas) for r in out] == [("Este", 3, 6.0)]


def test_amount_filter_is_strict(spark):
    rows = [(1, T0, "u", "p", 200.0, "Sur"), (2, T0, "u", "p", 200.01, "Sur"), (3, T0, "u", "p", None, "Sur")]
    assert [r.txn_id for r in ops.high_value(_tx(spark, rows)).collect()] == [2]


def test_suspicious_threshold(spark):
    rows = [(i, T0, "a", "p", 1.0, "Sur") for i in range(3)] + [(10 + i, T0, "b", "p", 1.0, "Sur") for i in range(4)]
    assert [r.user_id for r in ops.suspicious_users(_tx(spark, rows), 3).collect()] == ["b"]


def test_top_k_ties_go_to_lower_key(spark):
    rows = [(1, T0, "u", "prod_2", 1.0, "Sur"), (2, T0, "u", "prod_1", 1.0, "Sur"), (3, T0, "u", "prod_3", 1.0, "Sur")]
    assert [r.product_id for r in ops.top_products(_tx(spark, rows), 2).collect()] == ["prod_1", "prod_2"]


def test_kpis_on_empty_input(spark):
    out = ops.kpis(_tx(spark, [])).collect()
    assert len(out) == 1 and out[0].total_transacciones == 0 and out[0].total_revenue is None


def test_lab_report_counts_each_result(spark):
    root = data_root("sf0.01")
    got = {r.result_name: r.rows for r in jobs.transaction_lab_report(spark, root).collect()}
    tx = jobs.transactions_scan(spark, root)
    assert got == {
        "alto_valor": ops.high_value(tx).count(),
        "ventas_region": ops.sales_by(tx).count(),
        "ventas_segundo": ops.sales_per_second(tx, 20).count(),
        "usuarios_sospechosos": ops.suspicious_users(tx, 3).count(),
        "kpis": 1,
        "top_productos": ops.top_products(tx, 3).count(),
    }


def test_report_round_trips_csv(spark, scratch_dir):
    root = data_root("sf0.01")
    first = {r.result_name: (r.rows, r.path) for r in jobs.transaction_report(spark, root, scratch_dir, "run").collect()}
    again = {r.result_name: (r.rows, r.path) for r in jobs.transaction_report(spark, root, scratch_dir, "run").collect()}
    assert first == again and set(first) == {"alto_valor", "regiones", "fraude", "top_productos"}
    assert first["alto_valor"][0] == 10 and first["regiones"][0] == 5
    back = spark.read.option("header", True).option("inferSchema", True).csv(first["regiones"][1])
    expected = ops.sales_by(jobs.transactions_scan(spark, root))
    assert sorted((r.region, r.num_transacciones) for r in back.collect()) == \
        sorted((r.region, r.num_transacciones) for r in expected.collect())


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and (lo - 0.01 * n <= p * n <= hi + 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    root = data_root(scale)
    tx = jobs.transactions_scan(spark, root).filter("amount IS NOT NULL AND region IS NOT NULL")
    by_region = {}
    for r in tx.select("region", "amount").collect():
        by_region.setdefault(r.region, []).append(r.amount)
    out = jobs.amount_quantiles_approx(spark, root).collect()
    assert len(out) == 5 * len(by_region)
    assert all(_rank_ok(by_region[r.region], r.amount, r.p) for r in out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_users_within_five_percent(spark, scale):
    root = data_root(scale)
    exact = {r.region: r.n for r in jobs.transactions_scan(spark, root)
             .filter("region IS NOT NULL AND user_id IS NOT NULL")
             .groupBy("region").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.region: r.users_approx for r in jobs.distinct_users_by_region_approx(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_lag_against_query_time(spark):
    rows = [(1, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 0, 0, 1, 500000))]
    landed = spark.createDataFrame(rows, "txn_id bigint, ts timestamp, ingest_ts timestamp")
    assert ops.processing_lag(landed).first().lag_seconds == 1.5
    now_lag = ops.processing_lag(landed, processed_at=None).first().lag_seconds
    assert now_lag > 0


@pytest.mark.parametrize("spelling", [" Norte", "NORTE", "norte  ", "nOrTe"])
def test_any_spelling_gives_the_same_totals(spark, spelling):
    rows = [(1, T0, "u", "p", 10.0, spelling), (2, T0, "u", "p", 5.5, "Norte")]
    out = ops.sales_by(normalise_transactions(_tx(spark, rows))).collect()
    assert [(r.region, r.num_transacciones, r.total_ventas) for r in out] == [("Norte", 2, 15.5)]


def test_lab_results_are_written_with_all_their_columns(spark):
    root = data_root("odd")
    results = jobs.lab_results(spark, root)
    tx = jobs.transactions_scan(spark, root)
    expected = {"alto_valor": ops.high_value(tx), "ventas_region": ops.sales_by(tx), "ventas_segundo": ops.sales_per_second(tx, 20),
                "usuarios_sospechosos": ops.suspicious_users(tx, 3), "kpis": ops.kpis(tx), "top_productos": ops.top_products(tx, 3)}
    for name, frame in expected.items():
        assert results[name].dtypes == frame.dtypes
        assert sorted(map(str, results[name].collect())) == sorted(map(str, frame.collect()))


def test_sql_over_view_equals_the_grouped_frame(spark):
    root = data_root("odd")
    tx = jobs.transactions_scan(spark, root).filter("region IS NOT NULL")
    expected = (tx.groupBy(F.to_date("ts").alias("dia"), "region").agg(
        F.count("*"), F.sum(F.col("amount").cast("decimal(20,2)")).cast("double")))
    assert sorted(map(str, map(tuple, jobs.sql_over_view(spark, root).collect()))) == sorted(map(str, map(tuple, expected.collect())))


def test_recent_rows_are_filtered_in_the_scan(spark):
    plan = jobs.recent_kpis(spark, data_root("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan
    assert ops.recent(jobs.transactions_scan(spark, data_root("odd")).limit(0)).count() == 0


def plain_related(rows):
    buyers = {}
    for user, product in rows:
        buyers.setdefault(product, set()).add(user)
    result = []
    for a, users in buyers.items():
        others = [(-len(users & buyers[b]) / len(users | buyers[b]), -len(users & buyers[b]), b)
                  for b in buyers if b != a and users & buyers[b]]
        result += [(a, i + 1, b, -n, -s) for i, (s, n, b) in enumerate(sorted(others)[:5])]
    return sorted(result)


def test_related_products(spark):
    root = data_root("odd")
    rows = [(r.user_id, r.product_id) for r in jobs.transactions_scan(spark, root).dropna(subset=["user_id", "product_id"]).collect()]
    assert sorted(map(tuple, jobs.related_products(spark, root).collect())) == plain_related(rows)


@pytest.mark.parametrize("seed", range(3))
def test_related_products_of_users_with_many_products(spark, seed):
    random = np.random.default_rng(seed)
    # Two users buy nearly everything, a few buy much, and many products have no other buyer.
    rows = {(f"u{u}", f"p{p}") for u, share in enumerate([0.95, 0.9, 0.5, 0.4, 0.3] + [0.03] * 60)
            for p in range(120) if random.random() < share and (u < 5 or p < 70)}
    tx = spark.createDataFrame([*rows, *list(rows)[:50], (None, "p1"), ("u1", None)], "user_id string, product_id string")
    assert sorted(map(tuple, related.related_products(tx, 5, many=6).collect())) == plain_related(rows)


def test_daily_reports_replace_their_own_run_only(spark, scratch_dir):
    tx = jobs.transactions_scan(spark, data_root("odd"))
    whole = sorted(map(str, jobs.save_daily_reports(tx, scratch_dir).collect()))
    day = tx.filter("to_date(ts) = DATE'2024-03-05'")
    assert sorted(map(str, jobs.save_daily_reports(day, scratch_dir).collect())) == whole
    runs = [r for r in jobs.save_daily_reports(day, scratch_dir).filter("run_id = '20240306_000000'").collect()]
    regions = {r.item: (r.num_transacciones, r.total) for r in runs if r.result_name == "regiones"}
    assert regions == {r.region: (r.num_transacciones, r.total_ventas) for r in ops.sales_by(day).collect()}
    top = [(int(r.item), r.total) for r in runs if r.result_name == "alto_valor"]
    assert sorted(top) == sorted((r.txn_id, r.amount) for r in ops.top_transactions(day, 200.0, 10).collect())
    users = {r.item for r in runs if r.result_name == "fraude"}
    assert users == {r.user_id for r in ops.suspicious_users(day, 5).collect()}
    products = {r.item for r in runs if r.result_name == "top_productos"}
    assert products == {r.product_id for r in ops.top_products(day, 5).collect()}


def test_a_rerun_replaces_all_results_and_keeps_texts(spark, scratch_dir):
    users = ["  a b ", '"q"', "line\nbreak\r\n", "", "\\N", "\\\\", ",", "ñ"]
    rows = [(i * 100 + j, user, f" p{i}", 300.0 + i) for i, user in enumerate(users) for j in range(6)]
    schema = "txn_id long, user_id string, product_id string, amount double"
    day = F.lit("2024-03-01 10:00:00").cast("timestamp")
    tx = spark.createDataFrame(rows, schema).withColumns({"ts": day, "region": F.lit("Sur")})
    saved = jobs.save_daily_reports(tx, scratch_dir).collect()
    assert {r.item for r in saved if r.result_name == "fraude"} == set(users)
    assert {r.result_name for r in saved} == {"alto_valor", "regiones", "fraude", "top_productos"}
    fewer = tx.filter("txn_id = 1").withColumns({"amount": F.lit(None).cast("double"), "region": F.lit(None).cast("string")})
    again = jobs.save_daily_reports(fewer, scratch_dir).collect()
    assert [tuple(r) for r in again] == [("20240302_000000", "top_productos", " p0", 1, None)]
    for name in jobs.REPORT_RESULTS:
        assert len(glob.glob(f"{scratch_dir}/runs/run_id=20240302_000000/save=*/result_name={name}/part-*")) == 2
