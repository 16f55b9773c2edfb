"""Approximate aggregates against exact values computed by DuckDB.

Quantiles must be stored values whose rank lies within 1% of the group's
count of the target rank; distinct customer counts must stay within 5% on
nearly every day (the promise is 95% confidence).
"""

import bisect

import pytest

from compare import duck
from conftest import data_root
from terraroute.plans import queries as Q


def rank_ok(values, q, v):
    """True when v is a value whose rank range meets q * n within 1% of n."""
    n = len(values)
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    target = q * n
    slack = 0.01 * n + 1
    return lo < hi and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_pending_backlog_age_quantiles(spark, data):
    path = f"{data_root()}/{data}"
    ages = {}
    for depot, age in duck(path).sql("""
            SELECT coalesce(depot_id, 'depot-001'),
                   epoch_us(TIMESTAMP '2026-07-01 00:00:00' - created_at) / 3600e6
            FROM delivery_orders WHERE status = 'pending'""").fetchall():
        ages.setdefault(depot, []).append(age)
    got = {r["depot_id"]: r for r in Q.pending_backlog_age_quantiles(spark, path).collect()}
    assert set(got) == set(ages)
    for depot, vals in ages.items():
        vals.sort()
        r = got[depot]
        assert r["pending"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            nearest = min(vals, key=lambda v: abs(v - r[col]))
            assert abs(nearest - r[col]) <= 1e-6, (depot, col)
            assert rank_ok(vals, q, nearest), (depot, col)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_daily_customers(spark, data):
    path = f"{data_root()}/{data}"
    want = {day: (orders, customers) for day, orders, customers in duck(path).sql("""
            SELECT CAST(created_at AS DATE), count(*), count(DISTINCT upper(trim(customer_id)))
            FROM delivery_orders GROUP BY 1""").fetchall()}
    got = {r["day"]: (r["orders"], r["customers"])
           for r in Q.approx_daily_customers(spark, path).collect()}
    assert set(got) == set(want)
    within = 0
    for day, (orders, customers) in want.items():
        assert got[day][0] == orders
        err = abs(got[day][1] - customers)
        assert err <= max(0.10 * customers, 1), (day, got[day], customers)
        within += err <= max(0.05 * customers, 1)
    assert within >= 0.95 * len(want)
