"""Gaps and durations keep fractions of a second, also where a session's time zone skips hours."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake.plans.orders import customer_order_gaps
from martlake.plans.web import session_summary


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def _at(spark, rows, columns, time):
    return spark.createDataFrame(rows, columns).withColumn(time, F.col(time).cast("timestamp_ntz"))


def test_gaps(spark, zone):
    rows = [(1, "2025-03-09 02:30:00.900000"), (1, "2025-03-09 02:31:00.100000")]
    got = customer_order_gaps(_at(spark, rows, "customer_id long, order_date string", "order_date")).first()
    assert got.first_order == dt.datetime(2025, 3, 9, 2, 30, 0, 900000)
    assert got.last_order == dt.datetime(2025, 3, 9, 2, 31, 0, 100000)
    assert got.max_gap_days == pytest.approx(59.2 / 86400, abs=1e-12) == got.mean_gap_days


def test_minutes_are_rounded_down(spark, zone):
    rows = [(1, 7, 1, "view", "s", "2025-03-09 02:30:00.9"), (2, 7, 1, "view", "s", "2025-03-09 02:31:00.1")]
    events = _at(spark, rows, "web_log_id long, customer_id long, product_id long, action string, session_id string, "
                              "view_date string", "view_date")
    assert session_summary(events).first().duration_minutes == 0
