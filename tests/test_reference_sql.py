"""Each job against its reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import os

import pytest

from martlake import jobs
from martlake.operators import checks, star_checks
from martlake.plans import baskets, identities, inventory, journeys, orders, overview, products, sales, shipments, star, web
from martlake.sinks import quarantine
from martlake.sources import catalog
from tests.compare import frame_difference
from tests.conftest import duck_for

CASES = {
    "dim_date": star.DIM_DATE_SQL,
    "dim_customers": star.DIM_CUSTOMERS_SQL,
    "dim_products": star.DIM_PRODUCTS_SQL,
    "dim_stores": star.DIM_STORES_SQL,
    "sales_fact": star.SALES_FACT_SQL,
    "inventory_fact": star.INVENTORY_FACT_SQL,
    "shipments_fact": star.SHIPMENTS_FACT_SQL,
    "web_activity_fact": star.WEB_ACTIVITY_FACT_SQL,
    "inventory_stock_status": star.INVENTORY_STOCK_STATUS_SQL,
    "shipment_tracking": star.SHIPMENT_TRACKING_SQL,
    "upsert_current_stock": star.CURRENT_STOCK_SQL,
    "sales_by_day": sales.SALES_BY_DAY_SQL,
    "sales_by_month_category": sales.SALES_BY_MONTH_CATEGORY_SQL,
    "sales_by_quarter_store": sales.SALES_BY_QUARTER_STORE_SQL,
    "sales_by_customer": sales.SALES_BY_CUSTOMER_SQL,
    "sales_by_product": sales.SALES_BY_PRODUCT_SQL,
    "sales_by_customer_type": sales.SALES_BY_CUSTOMER_TYPE_SQL,
    "top_products_by_month": sales.TOP_PRODUCTS_BY_MONTH_SQL,
    "customer_cohort_sales": sales.CUSTOMER_COHORT_SALES_SQL,
    "order_line_amounts": orders.ORDER_LINE_AMOUNTS_SQL,
    "order_totals": orders.ORDER_TOTALS_SQL,
    "channel_payment_mix": orders.CHANNEL_PAYMENT_MIX_SQL,
    "discount_floor_orders": orders.DISCOUNT_FLOOR_ORDERS_SQL,
    "monthly_revenue_reconciliation": orders.MONTHLY_REVENUE_RECONCILIATION_SQL,
    "customer_order_gaps": orders.CUSTOMER_ORDER_GAPS_SQL,
    "orders_before_registration": orders.ORDERS_BEFORE_REGISTRATION_SQL,
    "hourly_order_profile": orders.HOURLY_ORDER_PROFILE_SQL,
    "repeat_purchase_rate": orders.REPEAT_PURCHASE_RATE_SQL,
    "basket_size_distribution": orders.BASKET_SIZE_DISTRIBUTION_SQL,
    "store_monthly_ranking": sales.STORE_MONTHLY_RANKING_SQL,
    "inventory_by_store": inventory.INVENTORY_BY_STORE_SQL,
    "inventory_by_product": inventory.INVENTORY_BY_PRODUCT_SQL,
    "reorder_alerts": inventory.REORDER_ALERTS_SQL,
    "inventory_coverage_gaps": inventory.INVENTORY_COVERAGE_GAPS_SQL,
    "sell_through_by_store_product": inventory.SELL_THROUGH_BY_STORE_PRODUCT_SQL,
    "shipments_by_customer": shipments.SHIPMENTS_BY_CUSTOMER_SQL,
    "delivery_time_distribution": shipments.DELIVERY_TIME_DISTRIBUTION_SQL,
    "shipment_status_by_day": shipments.SHIPMENT_STATUS_BY_DAY_SQL,
    "web_by_customer": web.WEB_BY_CUSTOMER_SQL,
    "web_by_product": web.WEB_BY_PRODUCT_SQL,
    "session_summary": web.SESSION_SUMMARY_SQL,
    "web_action_funnel": web.WEB_ACTION_FUNNEL_SQL,
    "cart_abandonment_by_month": web.CART_ABANDONMENT_BY_MONTH_SQL,
    "web_purchase_without_order": web.WEB_PURCHASE_WITHOUT_ORDER_SQL,
    "daily_active_web_customers": web.DAILY_ACTIVE_WEB_CUSTOMERS_SQL,
    "dense_row_ids": web.DENSE_ROW_IDS_SQL,
    "customer_overview": overview.CUSTOMER_OVERVIEW_SQL,
    "product_overview": overview.PRODUCT_OVERVIEW_SQL,
    "customer_lifetime_value": overview.CUSTOMER_LIFETIME_VALUE_SQL,
    "stock_cover_days": inventory.STOCK_COVER_DAYS_SQL,
    "catalog_items": catalog.CATALOG_ITEMS_SQL,
    "product_name_collisions": products.PRODUCT_NAME_COLLISIONS_SQL,
    "check_star_schema": star_checks.CHECK_STAR_SCHEMA_SQL,
    "quarantine_and_load": quarantine.REJECTED_ROWS_SQL,
    "resolve_customer_identities": identities.CUSTOMER_IDENTITIES_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "attribute_online_orders": journeys.ATTRIBUTED_ORDERS_SQL,
    "product_view_to_purchase_lag": journeys.VIEW_TO_PURCHASE_LAG_SQL,
    "check_primary_keys": checks.CHECK_PRIMARY_KEYS_SQL,
    "check_unique_emails": checks.CHECK_UNIQUE_EMAILS_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_foreign_keys": checks.CHECK_FOREIGN_KEYS_SQL,
    "check_type_bounds": checks.CHECK_TYPE_BOUNDS_SQL,
}

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    root = os.path.join(data_dir, dataset)
    if not os.path.exists(os.path.join(root, "order_headers.parquet")):
        pytest.skip(f"{dataset} not present")
    actual = getattr(jobs, name)(spark, root).toPandas()
    expected = duck_for(root).execute(CASES[name]).df()
    assert frame_difference(actual, expected) is None, frame_difference(actual, expected)


def test_flagship_at_smallest_scale(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = jobs.sales_by_month_category(spark, root)
    assert [f.name for f in df.schema.fields] == ["year", "month", "category", "orders", "units", "revenue"]
    expected = duck_for(root).execute(sales.SALES_BY_MONTH_CATEGORY_SQL).df()
    assert frame_difference(df.toPandas(), expected) is None
