"""Results do not depend on the session time zone, even for wall-clock times
that a daylight-saving change skips in that zone (2025-03-09 02:00-03:00 in
Los Angeles)."""

from __future__ import annotations

import os

import pytest

from martlake import jobs
from martlake.plans import orders, star, web
from martlake.sources import generate
from martlake.streaming import jobs as streams
from tests.compare import frame_difference
from tests.conftest import duck_for

CASES = {
    "shipment_tracking": star.SHIPMENT_TRACKING_SQL,
    "customer_order_gaps": orders.CUSTOMER_ORDER_GAPS_SQL,
    "repeat_purchase_rate": orders.REPEAT_PURCHASE_RATE_SQL,
    "session_summary": web.SESSION_SUMMARY_SQL,
    "sales_fact": star.SALES_FACT_SQL,
    "dim_date": star.DIM_DATE_SQL,
}


@pytest.fixture()
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_match_in_a_daylight_saving_zone(los_angeles, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    actual = getattr(jobs, name)(los_angeles, root).toPandas()
    assert frame_difference(actual, duck_for(root).execute(CASES[name]).df()) is None


def test_hourly_stream_in_a_daylight_saving_zone(los_angeles, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = streams.stream_hourly_product_actions(los_angeles, root, f"{tmp_dir}/o", f"{tmp_dir}/c")
    expected = duck_for(root).execute(streams.HOURLY_PRODUCT_ACTIONS_SQL).df()
    assert frame_difference(out.toPandas(), expected) is None


def test_generators_ignore_the_session_zone(spark, los_angeles):
    def rows():
        ids = generate.id_range(spark, 3000, "customer_id")
        products = generate.id_range(spark, 5, "product_id")
        return sorted(generate.gen_web_logs(ids, products, 11).collect())

    in_la = rows()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows() == in_la
