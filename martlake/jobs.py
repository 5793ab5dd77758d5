"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables, and returns the job's result as a DataFrame (nothing is collected).

``python -m martlake <job> <folder>`` prints a job's result; see the README.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from martlake import config
from martlake.operators import checks, relational, rules, star_checks
from martlake.plans import approx, baskets, forecast, identities, journeys, overview
from martlake.plans import inventory as inventory_reports
from martlake.plans import orders as order_reports
from martlake.plans import products as product_reports
from martlake.plans import sales as sales_reports
from martlake.plans import shipments as shipment_reports
from martlake.plans import web as web_reports
from martlake.plans.star import Star
from martlake.sources import generate, journeys as shopping
from martlake.sources.catalog import flatten_catalog
from martlake.schemas import STAR_SPECS
from martlake.session import materialize, new_work_dir
from martlake.sources.raw import read_raw
from martlake.streaming import jobs as streams


def star_of(spark: SparkSession, root: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> Star:
    return Star(read_raw(spark, root), as_of)


# -- raw data ----------------------------------------------------------------

def quarantine_and_load(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the sound rows of all raw tables and reports the rejected ones by reason."""
    from martlake.sinks import quarantine, table_set

    store = table_set.TableSet(spark, new_work_dir(spark, "quarantine"))
    return quarantine.quarantine_and_load(read_raw(spark, root).as_dict(), store)


def check_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Builds the star tables and counts the rows that break each of their constraints."""
    star = star_of(spark, root)
    return star_checks.check_star_schema({n: materialize(star.table(n), n) for n in STAR_SPECS})


def resolve_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that belong to the same person by a shared email, however long the chain."""
    return identities.resolve_customer_identities(read_raw(spark, root).customers)


# -- sales reports -----------------------------------------------------------

def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per day."""
    return sales_reports.sales_by_day(star_of(spark, root).sales_fact)


def sales_by_month_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, units and revenue by product category."""
    star = star_of(spark, root)
    return sales_reports.sales_by_month_category(star.sales_fact, star.dim_products)


def sales_by_quarter_store(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly sales per store, online sales as their own row."""
    star = star_of(spark, root)
    return sales_reports.sales_by_quarter_store(star.sales_fact, star.dim_stores)


def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue and first and last purchase day per customer."""
    star = star_of(spark, root)
    return sales_reports.sales_by_customer(star.sales_fact, star.dim_customers)


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, buyers and orders per product."""
    star = star_of(spark, root)
    return sales_reports.sales_by_product(star.sales_fact, star.dim_products)


def sales_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customers, orders and revenue per customer type."""
    star = star_of(spark, root)
    return sales_reports.sales_by_customer_type(star.sales_fact, star.dim_customers)


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue products of each month."""
    return sales_reports.top_products_by_month(star_of(spark, root).sales_fact)


def customer_cohort_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and revenue by registration cohort and order month."""
    star = star_of(spark, root)
    return sales_reports.customer_cohort_sales(star.sales_fact, star.dim_customers)


# -- order rules and reports -------------------------------------------------

def forecast_product_demand(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2025, 6, 1)) -> DataFrame:
    """Expected units of each product on each of the 28 days from ``as_of`` on, beside those in fact sold."""
    star = star_of(spark, root)
    sales = star.sales_fact.select("product_id", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("sale_date"), "quantity")
    return forecast.forecast_product_demand(read_raw(spark, root).products, sales, as_of.date())


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in one order, with support, confidence and lift."""
    return baskets.products_bought_together(read_raw(spark, root).order_items)


def order_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order line priced from its product, with its line amount."""
    raw = read_raw(spark, root)
    return rules.order_line_amounts(raw.order_items, raw.products)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order's gross line total and net total after its discount, floored at zero."""
    raw = read_raw(spark, root)
    return rules.order_totals(raw.order_headers, raw.order_items, raw.products)


def _totals(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return order_reports.order_totals_full(raw.order_headers, raw.order_items, raw.products)


def channel_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders, discounted orders and net sales per channel and payment method."""
    return order_reports.channel_payment_mix(_totals(spark, root))


def discount_floor_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose discount wipes out their gross, so the total is floored at zero."""
    return order_reports.discount_floor_orders(_totals(spark, root))


def monthly_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross, discounts, net totals and what the zero floor adds back."""
    return order_reports.monthly_revenue_reconciliation(_totals(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Customers who order again within 30, 60 and 90 days, per first-order month."""
    return order_reports.repeat_purchase_rate(read_raw(spark, root).order_headers)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per channel and number of lines."""
    return order_reports.basket_size_distribution(_totals(spark, root))


def store_monthly_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by monthly revenue within their region, with month-over-month change."""
    star = star_of(spark, root)
    return sales_reports.store_monthly_ranking(star.sales_fact, star.dim_stores)


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest gap between consecutive orders of repeat customers."""
    return order_reports.customer_order_gaps(read_raw(spark, root).order_headers)


def orders_before_registration(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed before their customer registered."""
    star = star_of(spark, root)
    return order_reports.orders_before_registration(star.raw.order_headers, star.dim_customers)


def hourly_order_profile(spark: SparkSession, root: str) -> DataFrame:
    """Orders per channel and hour of day."""
    return order_reports.hourly_order_profile(read_raw(spark, root).order_headers)


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net totals."""
    return approx.approx_order_total_quantiles(_totals(spark, root))


# -- inventory ---------------------------------------------------------------

def inventory_stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Every stock row with its derived stock status."""
    return rules.inventory_stock_status(read_raw(spark, root).inventory)


def upsert_current_stock(spark: SparkSession, root: str) -> DataFrame:
    """Merge all stock snapshots into a current-stock table and read it back."""
    from martlake.sinks.current_stock import CurrentStockTable

    table = CurrentStockTable(spark, new_work_dir(spark, "current-stock"))
    table.merge(read_raw(spark, root).inventory)
    return table.read()


def inventory_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Units on hand and products per stock status, per store."""
    star = star_of(spark, root)
    return inventory_reports.inventory_by_store(star.current_stock, star.dim_stores)


def inventory_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units on hand and stores per stock status, per product."""
    star = star_of(spark, root)
    return inventory_reports.inventory_by_product(star.current_stock, star.dim_products)


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current store-product pairs out of stock or below their reorder level."""
    star = star_of(spark, root)
    return inventory_reports.reorder_alerts(star.current_stock, star.dim_stores, star.dim_products)


def inventory_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Store-product pairs with no stock row at all."""
    raw = read_raw(spark, root)
    return inventory_reports.inventory_coverage_gaps(raw.stores, raw.products, raw.inventory)


def sell_through_by_store_product(spark: SparkSession, root: str) -> DataFrame:
    """Store units sold against current stock per store and product."""
    star = star_of(spark, root)
    return inventory_reports.sell_through_by_store_product(star.sales_fact, star.current_stock)


# -- shipments ---------------------------------------------------------------

def shipment_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Shipment dates, status as of 2025-07-01 and delivery days from shipment plans."""
    raw = read_raw(spark, root)
    return rules.shipment_tracking(raw.shipments, raw.order_headers)


def shipments_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per status and mean delivery days per customer."""
    return shipment_reports.shipments_by_customer(star_of(spark, root).shipments_fact)


def delivery_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Delivered shipments per number of delivery days with shares."""
    return shipment_reports.delivery_time_distribution(star_of(spark, root).shipments_fact)


def shipment_status_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Shipments dispatched per day by status."""
    return shipment_reports.shipment_status_by_day(star_of(spark, root).shipments_fact)


# -- web activity ------------------------------------------------------------

def web_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Events, sessions and products per customer."""
    return web_reports.web_by_customer(star_of(spark, root).web_activity_fact)


def web_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Events of each action per product."""
    return web_reports.web_by_product(star_of(spark, root).web_activity_fact)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per web session."""
    return web_reports.session_summary(read_raw(spark, root).web_logs)


def web_action_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Viewers, carters and purchasers per product with conversion."""
    return web_reports.web_action_funnel(read_raw(spark, root).web_logs)


def cart_abandonment_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that added to cart but never purchased, per month."""
    return web_reports.cart_abandonment_by_month(read_raw(spark, root).web_logs)


def web_purchase_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Customer-days with web purchases but no order that day."""
    star = star_of(spark, root)
    return web_reports.web_purchase_without_order(star.web_activity_fact, star.raw.order_headers)


def attribute_online_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each online order credited to the web session its customer was last active in before ordering."""
    raw = read_raw(spark, root)
    return journeys.attribute_online_orders(raw.order_headers, raw.order_items, raw.web_logs)


def product_view_to_purchase_lag(spark: SparkSession, root: str) -> DataFrame:
    """Median minutes from a customer's first view of a product to its purchase in the same session."""
    return journeys.product_view_to_purchase_lag(read_raw(spark, root).web_logs)


def daily_active_web_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers, sessions and events per day on the web."""
    return web_reports.daily_active_web_customers(star_of(spark, root).web_activity_fact)


def dense_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free ids for web events in event-time order."""
    events = read_raw(spark, root).web_logs.select("web_log_id", "view_date").dropDuplicates(["web_log_id"])
    numbered = relational.dense_ids(
        events, [F.col("view_date").asc_nulls_last(), F.col("web_log_id").asc()], "row_number")
    return numbered.select("web_log_id", "row_number")


def approx_distinct_sessions_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions per product."""
    return approx.approx_distinct_sessions_by_product(read_raw(spark, root).web_logs)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct web customers per day."""
    return approx.approx_daily_visitors(star_of(spark, root).web_activity_fact)


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products drawing the largest shares of web events."""
    return approx.approx_heavy_products(star_of(spark, root).web_activity_fact)


# -- overviews and master data -------------------------------------------------

def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer combining sales, web activity and shipments."""
    star = star_of(spark, root)
    return overview.customer_overview(star.dim_customers, star.sales_fact, star.web_activity_fact,
                                      star.shipments_fact)


def product_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per product combining sales, web interest and current stock."""
    star = star_of(spark, root)
    return overview.product_overview(star.dim_products, star.sales_fact, star.web_activity_fact,
                                     star.current_stock)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, net revenue, average order value and recency per customer as of 2025-07-01."""
    star = star_of(spark, root)
    return overview.customer_lifetime_value(star.dim_customers, _totals(spark, root))


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Days current stock lasts at the last 30 days' store sales rate, per store and product."""
    star = star_of(spark, root)
    return inventory_reports.stock_cover_days(star.sales_fact, star.current_stock)


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    """The nested product catalog flattened to one row per item."""
    return flatten_catalog(read_raw(spark, root).product_catalog)


def product_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Product names shared by several product ids."""
    return product_reports.product_name_collisions(read_raw(spark, root).products)


# -- star schema tables ------------------------------------------------------

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covering every day used by any fact."""
    return star_of(spark, root).dim_date


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer id."""
    return star_of(spark, root).dim_customers


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with price as money."""
    return star_of(spark, root).dim_products


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical store."""
    return star_of(spark, root).dim_stores


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per order line with date key, customer, store, quantity, price and revenue."""
    return star_of(spark, root).sales_fact


def inventory_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every stock snapshot with its date key and status."""
    return star_of(spark, root).inventory_fact


def shipments_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment with customer, date keys, status and delivery days."""
    return star_of(spark, root).shipments_fact


def web_activity_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct web event with its date key."""
    return star_of(spark, root).web_activity_fact


# -- constraint checks -------------------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary keys of the eight raw tables."""
    return checks.check_primary_keys(read_raw(spark, root).as_dict())


def check_unique_emails(spark: SparkSession, root: str) -> DataFrame:
    """Customer emails found in more than one row."""
    return checks.check_unique_emails(read_raw(spark, root).as_dict())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of required raw columns."""
    return checks.check_not_nulls(read_raw(spark, root).as_dict())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key has no parent."""
    return checks.check_foreign_keys(read_raw(spark, root).as_dict())


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Over-long strings and money outside DECIMAL(10,2)."""
    return checks.check_all_type_bounds(read_raw(spark, root).as_dict())


# -- loads, star builds and layouts ------------------------------------------

def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validate the eight raw tables and publish all of them or none."""
    from martlake.sinks.load import load_raw_tables as load

    report, _ = load(read_raw(spark, root).as_dict(), new_work_dir(spark, "raw-load"))
    return report


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star schema into catalog tables laid out by month and key."""
    from martlake.sinks.star_build import build_star_schema as build

    location = new_work_dir(spark, "star")
    database = "star_" + location.rsplit("-", 1)[-1]
    return build(spark, star_of(spark, root), database, location)


def write_clustered_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write sales_fact partitioned by month and sorted by customer and product; read it back."""
    from martlake.sinks.layout import write_clustered

    path = new_work_dir(spark, "sales-fact")
    write_clustered(star_of(spark, root).sales_fact, path, "date_id", ["customer_id", "product_id"])
    return spark.read.parquet(path)


# -- streams -----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_web_activity(spark: SparkSession, root: str) -> DataFrame:
    """Read web_logs as a stream and keep web_activity_fact current."""
    out, ck = _stream_dirs(spark, "stream-web-activity")
    return streams.stream_web_activity(spark, root, out, ck)


def stream_hourly_product_actions(spark: SparkSession, root: str) -> DataFrame:
    """Per-product hourly action counts kept current from the web_logs stream."""
    out, ck = _stream_dirs(spark, "stream-hourly-actions")
    return streams.stream_hourly_product_actions(spark, root, out, ck)


def stream_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-session web summary kept current from the web_logs stream."""
    out, ck = _stream_dirs(spark, "stream-sessions")
    return streams.stream_session_summary(spark, root, out, ck)


def stream_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order totals kept current as order lines stream in."""
    raw = read_raw(spark, root)
    out, ck = _stream_dirs(spark, "stream-order-totals")
    return streams.stream_order_totals(spark, root, raw.order_headers, raw.products, out, ck)


def stream_current_stock(spark: SparkSession, root: str) -> DataFrame:
    """Current stock kept up to date from a stream of stock snapshots."""
    out, ck = _stream_dirs(spark, "stream-current-stock")
    return streams.stream_current_stock(spark, root, out, ck)


# -- generators ----------------------------------------------------------------
# Sizes follow the given tables, so the generated work grows with them.

SEED = 42


def gen_customers(spark: SparkSession, root: str) -> DataFrame:
    """A stand-in customer for every customer id of the customers table."""
    return generate.gen_customers(read_raw(spark, root).customers, SEED)


def gen_stores(spark: SparkSession, root: str) -> DataFrame:
    """A stand-in store for every store id of the stores table."""
    return generate.gen_stores(read_raw(spark, root).stores, SEED)


def gen_products(spark: SparkSession, root: str) -> DataFrame:
    """As many products as the products table holds, drawn from the catalog."""
    raw = read_raw(spark, root)
    return generate.gen_products(spark, raw.product_catalog, raw.products.count(), SEED)


def gen_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order headers, four per customer as in the default shape, drawing customers, stores and products."""
    raw = read_raw(spark, root)
    n = max(1, 4 * generate.distinct_ids(raw.customers, "customer_id").count())
    return generate.gen_orders(spark, raw.customers, raw.stores, raw.products, n, SEED)


def gen_order_items(spark: SparkSession, root: str) -> DataFrame:
    """1-4 lines for every order of order_headers."""
    raw = read_raw(spark, root)
    return generate.gen_order_items(raw.order_headers, raw.products, SEED)


def gen_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One stock row per store and product."""
    raw = read_raw(spark, root)
    return generate.gen_inventory(raw.stores, raw.products, SEED)


def gen_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One shipment per online order of order_headers."""
    return generate.gen_shipments(read_raw(spark, root).order_headers, SEED)


def gen_sessions(spark: SparkSession, root: str) -> DataFrame:
    """2-5 web sessions per customer."""
    return generate.gen_sessions(read_raw(spark, root).customers, SEED)


def gen_web_logs(spark: SparkSession, root: str) -> DataFrame:
    """1-5 web events per session of each customer."""
    raw = read_raw(spark, root)
    return generate.gen_web_logs(raw.customers, raw.products, SEED)


def gen_shopping_journeys(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Web sessions of each customer that lead from view to cart to purchase, with the orders they end in."""
    raw = read_raw(spark, root)
    return shopping.gen_shopping_journeys(raw.customers, raw.products, seed)


def generate_raw_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generate the eight raw tables at the scale of the given customers table, check and load them.

    Each generated table is staged in the shared folder as soon as it is made,
    so its children, the checks and the load read stored files instead of
    regenerating it.
    """
    from martlake.sinks.load import load_raw_tables as load

    raw = read_raw(spark, root)
    scale = generate.distinct_ids(raw.customers, "customer_id").count() / config.DEFAULT_CUSTOMERS
    cfg = config.GenerationConfig(seed=SEED, scale=scale)
    work = new_work_dir(spark, "generated")

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{work}/staging/{name}")
        return spark.read.parquet(f"{work}/staging/{name}")

    tables = generate.generate_raw_tables(spark, raw.product_catalog, cfg, stage)
    report, _ = load(tables, f"{work}/raw")
    return report
