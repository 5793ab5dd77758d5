"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import os

import numpy as np
import pytest

from martlake import jobs
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_sessions_within_ten_percent(spark, root):
    got = {r["product_id"]: r["sessions_estimate"] for r in jobs.approx_distinct_sessions_by_product(spark, root).collect()}
    exact = dict(duck_for(root).execute(
        "SELECT product_id, count(DISTINCT session_id) FROM web_logs WHERE session_id IS NOT NULL "
        "GROUP BY product_id").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.10 * exact[p] for p in exact)


def test_daily_visitors_within_five_percent(spark, root):
    got = {r["date_id"]: (r["visitors_estimate"], r["events"]) for r in jobs.approx_daily_visitors(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_for(root).execute(
        "WITH w AS (SELECT DISTINCT * FROM web_logs WHERE view_date IS NOT NULL) "
        "SELECT (year(view_date)*10000+month(view_date)*100+day(view_date))::INT, count(DISTINCT customer_id), count(*) "
        "FROM w GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for k, (v, n) in exact.items():
        assert abs(got[k][0] - v) <= 0.05 * v and got[k][1] == n


def test_quantiles_within_rank_error(spark, root):
    rows = jobs.approx_order_total_quantiles(spark, root).collect()
    totals = np.sort(jobs.order_totals(spark, root).toPandas()["total_amount"].astype(float).to_numpy())
    n = len(totals)
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["n"] == n
        lo = np.searchsorted(totals, r["value"], side="left") + 1   # ranks the value's ties span
        hi = np.searchsorted(totals, r["value"], side="right")
        assert hi >= lo, "estimate is not an element of the input"
        target = r["q"] * n
        assert min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n


def test_heavy_products(spark, root):
    got = {r["product_id"]: r for r in jobs.approx_heavy_products(spark, root).collect()}
    counts = dict(duck_for(root).execute(
        "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM web_logs) GROUP BY product_id").fetchall())
    n = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.02 * n:
            assert p in got
        if c < 0.01 * n:
            assert p not in got
    for p, r in got.items():
        assert abs(r["events_estimate"] - counts[p]) <= 0.001 * n
