"""Entity overviews: one row per customer and per product, combining sales,
web activity, shipments and stock. Each fact is aggregated to one row per
entity first, so the final joins are one-to-one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.keys import DAY_MICROS, epoch_micros, ntz_literal
from martlake.plans.reports import count_where, revenue_sum
from martlake.plans.star import (CURRENT_STOCK_SQL, DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, SALES_FACT_SQL,
                                 SHIPMENTS_FACT_SQL, WEB_ACTIVITY_FACT_SQL)


def _zero(cols: list[str], money: tuple[str, ...] = ()) -> list[F.Column]:
    out = []
    for c in cols:
        if c in money:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
    return out


def customer_overview(dim_customers: DataFrame, sales: DataFrame, web: DataFrame,
                      shipments: DataFrame) -> DataFrame:
    """Store and online orders, revenue, web activity and shipments per known customer."""
    s = sales.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("store_id").isNotNull(), F.col("order_id"))).alias("pos_orders"),
        F.countDistinct(F.when(F.col("store_id").isNull(), F.col("order_id"))).alias("online_orders"),
        revenue_sum().alias("revenue"))
    w = web.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("web_events"), F.countDistinct("session_id").alias("sessions"),
        count_where(F.col("action") == "purchase").alias("web_purchases"))
    sh = shipments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        count_where(F.col("status") == config.DELIVERED).alias("delivered"))
    base = dim_customers.select("customer_id")
    joined = base.join(s, "customer_id", "left").join(w, "customer_id", "left").join(sh, "customer_id", "left")
    cols = ["orders", "pos_orders", "online_orders", "revenue", "web_events", "sessions", "web_purchases",
            "shipments", "delivered"]
    return joined.select("customer_id", *_zero(cols, money=("revenue",)))


def product_overview(dim_products: DataFrame, sales: DataFrame, web: DataFrame, stock: DataFrame) -> DataFrame:
    """Units sold, revenue, web interest and current stock per known product."""
    s = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), revenue_sum().alias("revenue"),
        F.countDistinct("order_id").alias("orders"))
    w = web.groupBy("product_id").agg(
        count_where(F.col("action") == "view").alias("views"),
        count_where(F.col("action") == "purchase").alias("web_purchases"))
    st = stock.groupBy("product_id").agg(
        F.sum("quantity_on_hand").alias("units_on_hand"),
        count_where(F.col("stock_status").isin(config.LOW_STOCK, config.OUT_OF_STOCK)).alias("stores_short"))
    base = dim_products.select("product_id")
    joined = base.join(s, "product_id", "left").join(w, "product_id", "left").join(st, "product_id", "left")
    cols = ["units", "revenue", "orders", "views", "web_purchases", "units_on_hand", "stores_short"]
    return joined.select("product_id", *_zero(cols, money=("revenue",)))


def customer_lifetime_value(dim_customers: DataFrame, totals: DataFrame,
                            as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per known customer: dated orders up to ``as_of``, net revenue, average order
    value (rounded half up to cents), first and last order and days since the
    last order (NULLs without orders)."""
    dated = totals.filter(F.col("order_date").isNotNull() & (F.col("order_date") <= ntz_literal(as_of)))
    per_customer = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("net_revenue"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    joined = dim_customers.select("customer_id").join(per_customer, "customer_id", "left")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("net_revenue"), F.lit(0)).cast("decimal(18,2)")
    since = (epoch_micros(ntz_literal(as_of)) - epoch_micros("last_order")) / DAY_MICROS
    return joined.select(
        "customer_id", orders.alias("orders"), revenue.alias("net_revenue"),
        F.when(orders > 0, (revenue / orders).cast("decimal(18,2)")).alias("avg_order_value"),
        "first_order", "last_order", since.alias("days_since_last_order"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

CUSTOMER_OVERVIEW_SQL = f"""
WITH s AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders,
         count(DISTINCT CASE WHEN store_id IS NOT NULL THEN order_id END) AS pos_orders,
         count(DISTINCT CASE WHEN store_id IS NULL THEN order_id END) AS online_orders,
         sum(revenue) AS revenue
  FROM ({SALES_FACT_SQL}) GROUP BY customer_id
), w AS (
  SELECT customer_id, count(*) AS web_events, count(DISTINCT session_id) AS sessions,
         count(*) FILTER (WHERE action = 'purchase') AS web_purchases
  FROM ({WEB_ACTIVITY_FACT_SQL}) GROUP BY customer_id
), sh AS (
  SELECT customer_id, count(*) AS shipments, count(*) FILTER (WHERE status = 'delivered') AS delivered
  FROM ({SHIPMENTS_FACT_SQL}) GROUP BY customer_id
)
SELECT c.customer_id, coalesce(s.orders, 0)::BIGINT AS orders, coalesce(s.pos_orders, 0)::BIGINT AS pos_orders,
       coalesce(s.online_orders, 0)::BIGINT AS online_orders, coalesce(s.revenue, 0)::DECIMAL(18,2) AS revenue,
       coalesce(w.web_events, 0)::BIGINT AS web_events, coalesce(w.sessions, 0)::BIGINT AS sessions,
       coalesce(w.web_purchases, 0)::BIGINT AS web_purchases, coalesce(sh.shipments, 0)::BIGINT AS shipments,
       coalesce(sh.delivered, 0)::BIGINT AS delivered
FROM ({DIM_CUSTOMERS_SQL}) c LEFT JOIN s USING (customer_id) LEFT JOIN w USING (customer_id)
LEFT JOIN sh USING (customer_id)
"""

PRODUCT_OVERVIEW_SQL = f"""
WITH s AS (
  SELECT product_id, sum(quantity) AS units, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders
  FROM ({SALES_FACT_SQL}) GROUP BY product_id
), w AS (
  SELECT product_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'purchase') AS web_purchases
  FROM ({WEB_ACTIVITY_FACT_SQL}) GROUP BY product_id
), st AS (
  SELECT product_id, sum(quantity_on_hand) AS units_on_hand,
         count(*) FILTER (WHERE stock_status IN ('low_stock', 'out_of_stock')) AS stores_short
  FROM ({CURRENT_STOCK_SQL}) GROUP BY product_id
)
SELECT p.product_id, coalesce(s.units, 0)::BIGINT AS units, coalesce(s.revenue, 0)::DECIMAL(18,2) AS revenue,
       coalesce(s.orders, 0)::BIGINT AS orders, coalesce(w.views, 0)::BIGINT AS views,
       coalesce(w.web_purchases, 0)::BIGINT AS web_purchases, coalesce(st.units_on_hand, 0)::BIGINT AS units_on_hand,
       coalesce(st.stores_short, 0)::BIGINT AS stores_short
FROM ({DIM_PRODUCTS_SQL}) p LEFT JOIN s USING (product_id) LEFT JOIN w USING (product_id)
LEFT JOIN st USING (product_id)
"""


def _customer_lifetime_value_sql() -> str:
    from martlake.plans.orders import ORDER_TOTALS_FULL_SQL

    return f"""
WITH t AS (
  SELECT customer_id, count(*) AS orders, sum(total_amount) AS net_revenue, min(order_date) AS first_order,
         max(order_date) AS last_order
  FROM ({ORDER_TOTALS_FULL_SQL})
  WHERE order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-07-01 00:00:00' GROUP BY customer_id
)
SELECT c.customer_id, coalesce(t.orders, 0)::BIGINT AS orders, coalesce(t.net_revenue, 0)::DECIMAL(18,2) AS net_revenue,
       CASE WHEN coalesce(t.orders, 0) > 0
            THEN (((t.net_revenue * 100)::BIGINT * 2 + t.orders) // (2 * t.orders) / 100)::DECIMAL(18,2) END
           AS avg_order_value,
       t.first_order, t.last_order,
       (epoch(TIMESTAMP '2025-07-01 00:00:00') - epoch(t.last_order)) / 86400.0 AS days_since_last_order
FROM ({DIM_CUSTOMERS_SQL}) c LEFT JOIN t USING (customer_id)
"""


CUSTOMER_LIFETIME_VALUE_SQL = _customer_lifetime_value_sql()
