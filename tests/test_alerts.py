"""Alerts, cases, corrections and period summaries against SQL or plain searches; all sales here are made up."""

import datetime as dt
import random

import pytest

from milpa.operators import alerts as ops
from milpa.plans import transactions as jobs
from milpa.sources.tables import load_messages
from milpa.streaming import alerts, corrections
from tests.compare import assert_frames_match, duckdb_frame
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.unusual_purchases, ops.UNUSUAL_PURCHASES_SQL),
    (jobs.fraud_watch, ops.FRAUD_WATCH_SQL)])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_frames_match(job(spark, root), duckdb_frame(root, sql))


def made_up_sales(n=900):
    random.seed(8)
    start = dt.datetime(2024, 3, 1)
    return [(i, f"user_{random.randrange(3)}", start + dt.timedelta(hours=random.randrange(240)),
             random.choice([10.0, 20.0, 50.0, 50.01, 200.0, 201.0, 900.0, -5.0, None])) for i in range(n)]


def expected_alerts(sales):
    out = []
    for user in {s[1] for s in sales}:
        own = sorted((s for s in sales if s[1] == user and s[3] is not None), key=lambda s: (s[2], s[0]))
        for *small, large in zip(own, own[1:], own[2:], own[3:]):
            if large[3] > 200 and all(0 < s[3] <= 50 for s in small) and large[2] - small[0][2] <= dt.timedelta(hours=24):
                out.append((large[0], user, large[2], large[3], small[0][2], sum(s[3] for s in small)))
    return sorted(out)


def test_alerts_whatever_the_order_of_arrival(spark, scratch_dir):
    sales = made_up_sales()
    update = alerts.alert_updates(scratch_dir)
    late_last = sorted(sales, key=lambda s: (s[0] % 7 == 0, random.random()))
    counts = []
    for batch in range(4):
        if batch == 2:
            update = alerts.alert_updates(scratch_dir)  # as after a restart
        rows = late_last[batch * 225:(batch + 1) * 225]
        for _ in range(1 + batch % 2):  # some batches run again
            update(spark.createDataFrame(rows + rows[:9], "txn_id long, user_id string, ts timestamp, amount double"), batch)
        got = sorted(map(tuple, alerts.current_alerts(spark, scratch_dir).collect()))
        assert got == expected_alerts(late_last[:(batch + 1) * 225])
        counts.append({r[0] for r in got})
    assert any(before - after for before, after in zip(counts, counts[1:]))  # some were withdrawn


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_from_hourly_summaries(spark, scale):
    root = data_root(scale)
    sales = [r for r in jobs.transactions_scan(spark, root).collect() if r.region]
    groups = {}
    for r in sales:
        day = r.ts.replace(hour=0, minute=0, second=0, microsecond=0)
        for key in (("dia", day), ("semana", day - dt.timedelta(days=day.weekday())), ("mes", day.replace(day=1))):
            groups.setdefault((*key, r.region), []).append(r)
    got = {(r.periodo, r.inicio, r.region): r for r in jobs.sales_period_summary(spark, root).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        amounts, users, found = sorted(r.amount for r in rows if r.amount is not None), {r.user_id for r in rows} - {None}, got[key]
        assert found.num_transacciones == len(rows)
        assert (found.min_venta, found.max_venta) == ((amounts[0], amounts[-1]) if amounts else (None, None))
        assert found.total_ventas == (pytest.approx(sum(amounts)) if amounts else None)
        assert abs(found.compradores - len(users)) <= max(1, 0.05 * len(users))
        if amounts:
            low, high = amounts.index(found.mediana), len(amounts) - amounts[::-1].index(found.mediana)
            slack = 0.01 * len(amounts) + 1
            assert low - slack <= len(amounts) / 2 <= high + slack
        else:
            assert found.mediana is None
