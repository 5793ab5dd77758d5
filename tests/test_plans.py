"""Plan shape: no Python in task code, pruned scans, pushed filters, no nested-loop joins."""

from __future__ import annotations

import os

import pytest

from martlake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BATCH_JOBS = ["sales_by_month_category", "sales_by_customer", "top_products_by_month", "customer_overview",
              "product_overview", "session_summary", "web_action_funnel", "customer_order_gaps",
              "sell_through_by_store_product", "check_foreign_keys", "check_type_bounds", "dim_date",
              "inventory_coverage_gaps", "monthly_revenue_reconciliation", "web_purchase_without_order"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_nested_loops(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.hourly_order_profile(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<customer_id:bigint,order_date:timestamp_ntz,channel:string>" in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.sales_fact(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date)" in plan


def test_shipments_read_order_headers_once(spark, data_dir):
    plan = _plan(jobs.shipments_fact(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("order_headers.parquet") == 1


@pytest.mark.parametrize("name", ["web_action_funnel", "cart_abandonment_by_month", "approx_distinct_sessions_by_product"])
def test_reports_that_copies_cannot_change_do_not_remove_them(spark, data_dir, name):
    assert "web_log_id" not in _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))


def test_calendar_does_not_gather_order_ids(spark, data_dir):
    plan = _plan(jobs.dim_date(spark, os.path.join(data_dir, "sf0.001")))
    assert "keys=[order_id" not in plan
