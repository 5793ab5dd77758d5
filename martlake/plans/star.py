"""The star schema: four dimensions and four facts built from the raw tables.

* date keys are yyyyMMdd integers, so facts carry them without a lookup;
* every fact keeps its source row's id as its own key, so a rebuild keeps ids;
* foreign-key orphans (unknown customers, stores, products) are kept, never
  dropped; ``martlake.operators.checks`` reports them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.keys import date_key
from martlake.functions.money import money_or_null, to_money
from martlake.operators import rules
from martlake.sources.raw import RawTables


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per non-NULL customer_id; a resent id keeps one of its copies.

    Copies differ only in city, so the row with the least (name, email, city, ...)
    tuple is kept: a deterministic choice made by an aggregate that combines
    map-side, so a hot id is not gathered into one task.
    """
    cols = ["customer_name", "email", "city", "registration_date", "customer_type"]
    picked = (customers.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min(F.struct(*cols)).alias("c")))
    return picked.select("customer_id", *[F.col(f"c.{c}").alias(c) for c in cols])


def dim_products(products: DataFrame) -> DataFrame:
    """One row per product with its price as money; equal names stay separate rows."""
    return products.select("product_id", "product_name", "category", to_money("price").alias("price"))


def dim_stores(stores: DataFrame) -> DataFrame:
    """One row per physical store; online sales have no store row."""
    return stores.select("store_id", "store_name", "city", "region", "opening_date")


def calendar(lo: F.Column, hi: F.Column, bounds: DataFrame) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` (dates), with calendar attributes.

    ``bounds`` is a one-row frame holding both bounds; the calendar's size is the
    span in days, whatever the size of the facts.
    """
    days = bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"))


def key_to_date(key: F.Column) -> F.Column:
    return F.make_date((key / 10000).cast("int"), (key / 100 % 100).cast("int"), (key % 100).cast("int"))


def dim_date(sales: DataFrame, inventory: DataFrame, shipments: DataFrame, web: DataFrame) -> DataFrame:
    """Every day from the first to the last date key used by any fact."""
    keys = (sales.select(F.col("date_id").alias("k"))
            .unionByName(inventory.select(F.col("date_id").alias("k")))
            .unionByName(shipments.select(F.col("shipment_date_id").alias("k")))
            .unionByName(shipments.select(F.col("delivery_date_id").alias("k")))
            .unionByName(web.select(F.col("date_id").alias("k"))))
    return dim_date_from_keys(keys)


def dim_date_from_keys(keys: DataFrame) -> DataFrame:
    """The calendar from the least to the greatest non-NULL key of column ``k``."""
    bounds = keys.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).filter(F.col("lo").isNotNull())
    return calendar(key_to_date(F.col("lo")), key_to_date(F.col("hi")), bounds)


def fact_date_keys(raw: RawTables, shipments: DataFrame) -> DataFrame:
    """The date keys the four facts use, from plans cheaper than the facts themselves.

    Deduplication never changes which dates occur, so web and stock dates come
    straight from their scans; a sales date is a dated order with at least one
    line (a semi join against the lines' distinct order ids); shipment dates
    need the tracking rules and come from the shipments fact.
    """
    # Lines of an order need not be told apart here; doing so would hold the ids of all orders in memory.
    ordered = raw.order_items.select("order_id")
    sales_keys = (raw.order_headers.filter(F.col("order_date").isNotNull())
                  .join(ordered, "order_id", "left_semi").select(date_key("order_date").alias("k")))
    return (sales_keys
            .unionByName(raw.inventory.select(date_key("last_updated").alias("k")))
            .unionByName(raw.web_logs.select(date_key("view_date").alias("k")))
            .unionByName(shipments.select(F.col("shipment_date_id").alias("k")))
            .unionByName(shipments.select(F.col("delivery_date_id").alias("k"))))


def sales_fact(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct order line whose order exists with a known date.

    revenue = quantity × unit price before any discount (the fact has no
    discount column), NULL when unpriced or outside DECIMAL(10,2).
    """
    lines = rules.order_line_amounts(items, products)
    orders = headers.filter(F.col("order_date").isNotNull()).select(
        "order_id", date_key("order_date").alias("date_id"), "customer_id", "store_id")
    joined = lines.join(orders, "order_id")
    return joined.select(
        F.col("order_item_id").alias("sales_id"), "order_id", "date_id", "customer_id", "product_id",
        "store_id", "quantity", "unit_price",
        money_or_null(F.col("quantity") * F.col("unit_price")).alias("revenue"))


def inventory_fact(inventory: DataFrame) -> DataFrame:
    """Every stock row, later snapshots included, dated by its update day."""
    return inventory.select(
        "inventory_id", date_key("last_updated").alias("date_id"), "store_id", "product_id",
        "quantity_on_hand", "reorder_level",
        rules.stock_status(F.col("quantity_on_hand"), F.col("reorder_level")).alias("stock_status"))


def shipments_fact(shipments: DataFrame, headers: DataFrame,
                   as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """One row per shipment with its order's customer and ship/delivery date keys."""
    return rules.shipment_tracking(shipments, headers, as_of, carry=("customer_id",)).select(
        "shipment_id", "order_id", "customer_id",
        date_key("shipment_date").alias("shipment_date_id"),
        date_key("delivery_date").alias("delivery_date_id"),
        "status", "delivery_time_days")


def web_activity_fact(web_logs: DataFrame) -> DataFrame:
    """One row per distinct web_log_id; equal events with different ids both stay."""
    return rules.distinct_events(web_logs).select(
        F.col("web_log_id").alias("web_activity_id"), date_key("view_date").alias("date_id"),
        "customer_id", "product_id", "action", "session_id")


class Star:
    """The star schema of one raw dataset, each table built lazily on first use."""

    def __init__(self, raw: RawTables, as_of: dt.datetime = config.DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.raw.customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.raw.products)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return dim_stores(self.raw.stores)

    @cached_property
    def sales_fact(self) -> DataFrame:
        return sales_fact(self.raw.order_headers, self.raw.order_items, self.raw.products)

    @cached_property
    def inventory_fact(self) -> DataFrame:
        return inventory_fact(self.raw.inventory)

    @cached_property
    def shipments_fact(self) -> DataFrame:
        return shipments_fact(self.raw.shipments, self.raw.order_headers, self.as_of)

    @cached_property
    def web_activity_fact(self) -> DataFrame:
        return web_activity_fact(self.raw.web_logs)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date_from_keys(fact_date_keys(self.raw, self.shipments_fact))

    @cached_property
    def current_stock(self) -> DataFrame:
        return rules.current_stock(self.raw.inventory)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests as an
# independent statement of what each star table holds.
# ---------------------------------------------------------------------------

def _key_sql(c: str) -> str:
    return f"(year({c}) * 10000 + month({c}) * 100 + day({c}))::INTEGER"


def _money_sql(c: str) -> str:
    return f"CASE WHEN abs(round({c}, 2)) < 100000000 THEN round({c}, 2)::DECIMAL(10,2) END"


DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, email, city, registration_date, customer_type
FROM customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS FIRST, email NULLS FIRST,
                           city NULLS FIRST, registration_date NULLS FIRST, customer_type NULLS FIRST) = 1
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, {_money_sql('price')} AS price FROM products
"""

DIM_STORES_SQL = """
SELECT store_id, store_name, city, region, opening_date FROM stores
"""

DISTINCT_LINES_SQL = """
SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items
"""

SALES_FACT_SQL = f"""
SELECT l.order_item_id AS sales_id, l.order_id, {_key_sql('h.order_date')} AS date_id,
       h.customer_id, l.product_id, h.store_id, l.quantity, p.unit_price,
       CASE WHEN abs(l.quantity * p.unit_price) < 100000000
            THEN (l.quantity * p.unit_price)::DECIMAL(10,2) END AS revenue
FROM ({DISTINCT_LINES_SQL}) l
JOIN order_headers h ON h.order_id = l.order_id AND h.order_date IS NOT NULL
LEFT JOIN (SELECT product_id, {_money_sql('price')} AS unit_price FROM products) p
       ON p.product_id = l.product_id
"""

STOCK_STATUS_SQL = """
CASE WHEN quantity_on_hand = 0 THEN 'out_of_stock'
     WHEN quantity_on_hand < reorder_level THEN 'low_stock'
     WHEN quantity_on_hand >= reorder_level THEN 'active' END
"""

INVENTORY_FACT_SQL = f"""
SELECT inventory_id, {_key_sql('last_updated')} AS date_id, store_id, product_id,
       quantity_on_hand, reorder_level, {STOCK_STATUS_SQL} AS stock_status
FROM inventory
"""

SHIPMENT_TRACKING_SQL = """
WITH t AS (
  SELECT s.shipment_id, s.order_id, s.transit_days,
         h.order_date + to_days(s.dispatch_lag_days) AS ship,
         h.order_date + to_days(s.dispatch_lag_days) + to_days(s.transit_days) AS arrive
  FROM shipments s LEFT JOIN order_headers h ON h.order_id = s.order_id
), st AS (
  SELECT *, CASE WHEN ship > TIMESTAMP '2025-07-01 00:00:00' THEN 'pending'
                 WHEN arrive > TIMESTAMP '2025-07-01 00:00:00' THEN 'in_transit'
                 WHEN arrive <= TIMESTAMP '2025-07-01 00:00:00' THEN 'delivered' END AS status
  FROM t
)
SELECT shipment_id, order_id, ship::DATE AS shipment_date,
       CASE WHEN status = 'delivered' THEN arrive::DATE END AS delivery_date,
       status,
       CASE WHEN status = 'delivered' THEN transit_days END::INTEGER AS delivery_time_days
FROM st
"""

SHIPMENTS_FACT_SQL = f"""
SELECT t.shipment_id, t.order_id, h.customer_id,
       {_key_sql('t.shipment_date')} AS shipment_date_id,
       {_key_sql('t.delivery_date')} AS delivery_date_id,
       t.status, t.delivery_time_days
FROM ({SHIPMENT_TRACKING_SQL}) t LEFT JOIN order_headers h ON h.order_id = t.order_id
"""

WEB_ACTIVITY_FACT_SQL = f"""
SELECT DISTINCT web_log_id AS web_activity_id, {_key_sql('view_date')} AS date_id,
       customer_id, product_id, action, session_id
FROM web_logs
"""

CURRENT_STOCK_SQL = f"""
SELECT store_id, product_id, inventory_id, quantity_on_hand, reorder_level, last_updated,
       {STOCK_STATUS_SQL} AS stock_status
FROM inventory
QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                           ORDER BY last_updated DESC, inventory_id DESC) = 1
"""

DIM_DATE_SQL = f"""
WITH k AS (
  SELECT date_id AS k FROM ({SALES_FACT_SQL})
  UNION ALL SELECT date_id FROM ({INVENTORY_FACT_SQL})
  UNION ALL SELECT shipment_date_id FROM ({SHIPMENTS_FACT_SQL})
  UNION ALL SELECT delivery_date_id FROM ({SHIPMENTS_FACT_SQL})
  UNION ALL SELECT date_id FROM ({WEB_ACTIVITY_FACT_SQL})
), b AS (
  SELECT make_date((min(k) // 10000)::INTEGER, (min(k) // 100 % 100)::INTEGER, (min(k) % 100)::INTEGER) AS lo,
         make_date((max(k) // 10000)::INTEGER, (max(k) // 100 % 100)::INTEGER, (max(k) % 100)::INTEGER) AS hi
  FROM k
), d AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS full_date FROM b
)
SELECT {_key_sql('full_date')} AS date_id, full_date, day(full_date)::INTEGER AS day,
       month(full_date)::INTEGER AS month, strftime(full_date, '%B') AS month_name,
       quarter(full_date)::INTEGER AS quarter, year(full_date)::INTEGER AS year
FROM d
"""

INVENTORY_STOCK_STATUS_SQL = f"""
SELECT inventory_id, store_id, product_id, quantity_on_hand, reorder_level, last_updated,
       {STOCK_STATUS_SQL} AS stock_status
FROM inventory
"""
