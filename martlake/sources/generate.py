"""Distributed generators of the raw retail tables.

Every value is a seeded hash draw of the row's own keys
(``martlake.functions.draws``), so one seed gives the same rows at any
partition count and on any cluster, and rows are generated where they are
written, never on the driver. Children get dense ids from prefix sums of
their parents' child counts. The value domains, windows and shapes are those
of ``martlake.config``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.draws import (draw_bool, draw_choice, draw_date, draw_int, draw_money, draw_timestamp,
                                      row_hash)
from martlake.functions.keys import add_seconds
from martlake.functions.money import fits_money
from martlake.functions.names import company_name, person_name, session_key, unique_email
from martlake.operators import rules
from martlake.operators.relational import broadcast_if_small, dense_ids, fan_out, number_parents, prefix_sums, sample_parent
from martlake.sources.catalog import flatten_catalog


def _h(seed: int, tag: str, *keys):
    return row_hash(seed, tag, *keys)


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def id_range(spark: SparkSession, n: int, name: str) -> DataFrame:
    """Ids 1..n, generated in parallel."""
    return spark.range(1, n + 1).select(F.col("id").alias(name))


# -- master data ---------------------------------------------------------------

def gen_customers(customer_ids: DataFrame, seed: int) -> DataFrame:
    """A stand-in customer for each distinct non-NULL ``customer_id``."""
    ids = distinct_ids(customer_ids, "customer_id")
    cid = F.col("customer_id")
    return ids.select(
        "customer_id",
        person_name(_h(seed, "customers.first_name", cid), _h(seed, "customers.last_name", cid))
        .alias("customer_name"),
        unique_email(_h(seed, "customers.email", cid), cid).alias("email"),
        draw_choice(_h(seed, "customers.city", cid), config.CITIES).alias("city"),
        draw_date(_h(seed, "customers.registration", cid), config.CUSTOMER_REG_START,
                  config.CUSTOMER_REG_END).alias("registration_date"),
        draw_choice(_h(seed, "customers.type", cid), config.CUSTOMER_TYPES).alias("customer_type"))


def gen_stores(store_ids: DataFrame, seed: int) -> DataFrame:
    """A stand-in store for each distinct non-NULL ``store_id``; region is independent of city."""
    ids = distinct_ids(store_ids, "store_id")
    sid = F.col("store_id")
    return ids.select(
        "store_id",
        company_name(_h(seed, "stores.name", sid), _h(seed, "stores.suffix", sid)).alias("store_name"),
        draw_choice(_h(seed, "stores.city", sid), config.CITIES).alias("city"),
        draw_choice(_h(seed, "stores.region", sid), config.REGIONS).alias("region"),
        draw_date(_h(seed, "stores.opening", sid), config.STORE_OPEN_START, config.STORE_OPEN_END)
        .alias("opening_date"))


def gen_products(spark: SparkSession, catalog: DataFrame, n: int, seed: int) -> DataFrame:
    """Products 1..n: a category uniformly, then an item of it, then a price near its base.

    The flattened catalog is broadcast after its size is checked: drawing n
    products from a handful of categories must not shuffle by category.
    """
    in_category = Window.partitionBy("category_index")  # a category's items come from one row of the catalog
    items = flatten_catalog(catalog).filter(F.col("base_price").isNotNull()) \
        .withColumn("item_index", F.row_number().over(in_category.orderBy("item_index"))) \
        .withColumn("category_size", F.count(F.lit(1)).over(in_category).cast("int"))
    n_items = items.count()
    categories = items.select("category_index", "category_size").distinct()
    n_categories = categories.count()
    if n_categories == 0:
        raise ValueError("the product catalog has no priced items")
    cat_ord = dense_ids(categories.select("category_index"), ["category_index"], "_cat_ord")
    cats = cat_ord.join(categories, "category_index")
    pid = F.col("product_id")
    drawn = id_range(spark, n, "product_id").withColumn(
        "_cat_ord", (F.pmod(_h(seed, "products.category", pid), F.lit(n_categories)) + 1).cast("long"))
    with_cat = drawn.join(broadcast_if_small(cats, n_categories), "_cat_ord")
    with_item = with_cat.withColumn(
        "item_index", (F.pmod(_h(seed, "products.item", pid), F.col("category_size")) + 1).cast("int"))
    picked = with_item.join(broadcast_if_small(items, n_items), ["category_index", "item_index"])
    priced = price_jitter(picked, "base_price", "product_id", seed)
    return priced.select("product_id", F.col("item_name").alias("product_name"), "category", "price")


def price_jitter(df: DataFrame, base_col: str, key: str, seed: int, out: str = "price") -> DataFrame:
    """A price in whole cents within [0.8, 1.2] × the base price, drawn per ``key``."""
    lo, hi = (F.col(base_col).cast("decimal(12,2)") * F.lit(Decimal(str(x))) for x in config.PRICE_JITTER)
    return df.withColumn(out, draw_money(_h(seed, "products.price", F.col(key)), lo, hi))


# -- orders and lines ------------------------------------------------------------

def _line_count(seed: int):
    return draw_int(_h(seed, "order_items.count", F.col("order_id")), *config.LINES_PER_ORDER)


def _lines_before(order_ids: DataFrame, seed: int) -> DataFrame:
    """Adds the number of lines of all orders with smaller ids, from which the lines get their ids."""
    return prefix_sums(order_ids, ["order_id"], {"_before": _line_count(seed)})


def _sellable_products(products: DataFrame) -> tuple[DataFrame, int]:
    """Distinct products with a price that fits DECIMAL(10,2), numbered 1..P, with that price; and P."""
    priced = products.filter(F.col("price").isNotNull() & fits_money("price")).select(
        "product_id", F.round(F.col("price"), 2).cast("decimal(10,2)").alias("unit_price"))
    priced = priced.groupBy("product_id").agg(F.min("unit_price").alias("unit_price"))
    n = priced.count()
    return dense_ids(priced, ["product_id"], "_ordinal"), n


def _draw_lines(order_ids: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """(order_id, pos, product_id, quantity, unit_price) for each drawn line, and further columns of ``order_ids``."""
    sellable, n_products = _sellable_products(products)
    if n_products == 0:
        raise ValueError("no product has a usable price")
    lines = fan_out(order_ids.withColumn("_lines", _line_count(seed)), "_lines", "pos")
    oid, pos = F.col("order_id"), F.col("pos")
    with_product = sample_parent(lines, sellable.select("product_id", "_ordinal"), "product_id", n_products,
                                 seed, "order_items.product", ["order_id", "pos"])
    prices = broadcast_if_small(sellable.select("product_id", "unit_price"), n_products)
    return with_product.join(prices, "product_id").select(
        "order_id", "pos", "product_id",
        draw_int(_h(seed, "order_items.quantity", oid, pos), *config.QUANTITY_PER_LINE).cast("int")
        .alias("quantity"), "unit_price", *[c for c in order_ids.columns if c != "order_id"])


def gen_order_items(order_headers: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """1-4 lines per distinct order with a random sellable product, quantity and its price.

    order_item_id runs 1..N by order_id, then line position.
    """
    orders = distinct_ids(order_headers, "order_id")
    return number_lines(_draw_lines(_lines_before(orders, seed), products, seed))


def number_lines(lines: DataFrame) -> DataFrame:
    return lines.select((F.col("_before") + F.col("pos") + 1).alias("order_item_id"), "order_id", "product_id", "quantity", "unit_price")


def channel_store(orders: DataFrame, stores_num: DataFrame, n_stores: int, seed: int) -> DataFrame:
    """A uniformly drawn store for POS orders; NULL store for every other channel."""
    pos = orders.filter(F.col("channel") == config.POS)
    other = orders.filter(~(F.col("channel") == config.POS) | F.col("channel").isNull())
    other = other.withColumn("store_id", F.lit(None).cast("long"))
    if n_stores:
        pos = sample_parent(pos, stores_num, "store_id", n_stores, seed, "orders.store", ["order_id"])
    else:
        pos = pos.withColumn("store_id", F.lit(None).cast("long"))
    return pos.unionByName(other)


def channel_payment(orders: DataFrame, seed: int) -> DataFrame:
    """POS: cash, card or upi; any other channel: card, upi or wallet."""
    h = _h(seed, "orders.payment", F.col("order_id"))
    return orders.withColumn("payment_method", F.when(
        F.col("channel") == config.POS, draw_choice(h, config.POS_PAYMENT_METHODS))
        .otherwise(draw_choice(h, config.ONLINE_PAYMENT_METHODS)))


def order_discount(orders: DataFrame, seed: int) -> DataFrame:
    """A discount amount of 50.00-500.00 with probability 0.3, else 0.00; never NULL."""
    oid = F.col("order_id")
    discounted = draw_bool(_h(seed, "orders.discounted", oid), config.DISCOUNT_PROBABILITY)
    return orders.withColumn("discount", F.when(
        discounted, draw_money(_h(seed, "orders.discount", oid), *config.DISCOUNT_RANGE))
        .otherwise(F.lit(0).cast("decimal(10,2)")))


def _order_headers(spark: SparkSession, customers: DataFrame, stores: DataFrame, n: int, seed: int) -> DataFrame:
    customers_num, n_customers = number_parents(customers, "customer_id")
    stores_num, n_stores = number_parents(stores, "store_id")
    if n_customers == 0:
        raise ValueError("orders need at least one customer")
    oid = F.col("order_id")
    base = id_range(spark, n, "order_id").withColumn(
        "channel", draw_choice(_h(seed, "orders.channel", oid), config.CHANNELS))
    with_customer = sample_parent(base, customers_num, "customer_id", n_customers, seed, "orders.customer",
                                  ["order_id"])
    orders = order_discount(channel_payment(channel_store(with_customer, stores_num, n_stores, seed), seed), seed)
    return orders.select(
        "order_id", "customer_id", "store_id",
        draw_timestamp(_h(seed, "orders.date", oid), config.ORDER_START, config.ORDER_END).alias("order_date"),
        "channel", "payment_method", "discount")


def gen_orders(spark: SparkSession, customers: DataFrame, stores: DataFrame, products: DataFrame, n: int,
               seed: int) -> DataFrame:
    """n order headers with channel, store, customer, time, payment, discount and net total.

    The lines behind each total are drawn exactly as ``gen_order_items`` draws
    them for the same order ids, summed per order (partial aggregation), and
    joined back.
    """
    headers = _order_headers(spark, customers, stores, n, seed)
    return with_totals(headers, _draw_lines(id_range(spark, n, "order_id"), products, seed))


def with_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    gross = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("gross"))
    totals = headers.join(gross, "order_id", "left")
    total = F.greatest(F.lit(0), F.coalesce(F.col("gross"), F.lit(0)) - F.col("discount"))
    return totals.select(
        "order_id", "customer_id", "store_id", "order_date", "channel",
        total.try_cast("decimal(10,2)").alias("total_amount"), "payment_method", "discount")


# -- stock and shipments -------------------------------------------------------------

def gen_inventory(stores: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """One stock row per (store, product), numbered by store then product."""
    from martlake.plans.inventory import store_product_grid

    stores_num, n_stores = number_parents(stores, "store_id", "_s")
    products_num, n_products = number_parents(products, "product_id", "_p")
    grid = store_product_grid(stores_num, products_num)
    grid = (grid.join(broadcast_if_small(stores_num, n_stores), "store_id")
            .join(broadcast_if_small(products_num, n_products), "product_id"))
    sid, pid = F.col("store_id"), F.col("product_id")
    quantity = draw_int(_h(seed, "inventory.quantity", sid, pid), *config.QUANTITY_ON_HAND).cast("int")
    level = draw_int(_h(seed, "inventory.reorder", sid, pid), *config.REORDER_LEVEL).cast("int")
    return grid.select(
        ((F.col("_s") - 1) * F.lit(n_products) + F.col("_p")).cast("long").alias("inventory_id"),
        "store_id", "product_id", quantity.alias("quantity_on_hand"), level.alias("reorder_level"),
        draw_timestamp(_h(seed, "inventory.updated", sid, pid), config.INVENTORY_START, config.INVENTORY_END)
        .alias("last_updated"),
        rules.stock_status(quantity, level).alias("stock_status"))


def shipment_plans(order_headers: DataFrame, seed: int) -> DataFrame:
    """One plan per dated order whose channel is exactly Online: lag and transit days."""
    online = rules.online_orders(order_headers).filter(F.col("order_date").isNotNull()).select("order_id")
    online = online.distinct()
    numbered = dense_ids(online, ["order_id"], "shipment_id")
    oid = F.col("order_id")
    return numbered.select(
        "shipment_id", "order_id",
        draw_int(_h(seed, "shipments.lag", oid), *config.DISPATCH_LAG_DAYS).cast("int").alias("dispatch_lag_days"),
        draw_int(_h(seed, "shipments.transit", oid), *config.TRANSIT_DAYS).cast("int").alias("transit_days"))


def gen_shipments(order_headers: DataFrame, seed: int, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """One shipment per online order, with dates and status as of ``as_of``."""
    return rules.shipment_tracking(shipment_plans(order_headers, seed), order_headers, as_of)


# -- web activity ----------------------------------------------------------------------

def gen_sessions(customers: DataFrame, seed: int) -> DataFrame:
    """2-5 sessions per distinct customer, numbered from 0, with independent start times."""
    ids = distinct_ids(customers, "customer_id")
    cid = F.col("customer_id")
    counted = ids.withColumn("_n", draw_int(_h(seed, "sessions.count", cid), *config.SESSIONS_PER_CUSTOMER))
    sessions = fan_out(counted, "_n", "session_number")
    n = F.col("session_number")
    return sessions.select(
        session_key(cid, n).alias("session_id"), "customer_id", n.cast("int").alias("session_number"),
        draw_timestamp(_h(seed, "sessions.start", cid, n), config.WEBLOG_START, config.WEBLOG_END)
        .alias("session_start"))


def event_time(h, session_start):
    """The session start plus 0-60 whole minutes, drawn independently per event."""
    return add_seconds(session_start, draw_int(h, *config.EVENT_OFFSET_MINUTES) * 60)


def gen_web_logs(customers: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """1-5 events per session, each with a product, an action and a time within the hour.

    web_log_id runs 1..N by customer, session number and event position.
    """
    sessions = gen_sessions(customers, seed)
    cid, sn = F.col("customer_id"), F.col("session_number")
    counted = sessions.withColumn("_events", draw_int(_h(seed, "web_logs.count", cid, sn),
                                                      *config.EVENTS_PER_SESSION))
    events = fan_out(prefix_sums(counted, ["customer_id", "session_number"], {"_before": F.col("_events")}), "_events", "pos")
    products_num, n_products = number_parents(products, "product_id")
    if n_products == 0:
        raise ValueError("web events need at least one product")
    with_product = sample_parent(events, products_num, "product_id", n_products, seed, "web_logs.product",
                                 ["customer_id", "session_number", "pos"])
    pos = F.col("pos")
    return with_product.select(
        (F.col("_before") + pos + 1).alias("web_log_id"), "customer_id", "product_id",
        event_time(_h(seed, "web_logs.minutes", cid, sn, pos), F.col("session_start")).alias("view_date"),
        draw_choice(_h(seed, "web_logs.action", cid, sn, pos), config.WEB_ACTIONS).alias("action"),
        "session_id")


# -- a whole dataset ---------------------------------------------------------------------

def _keep(name: str, df: DataFrame) -> DataFrame:
    return df


def generate_raw_tables(spark: SparkSession, catalog: DataFrame, cfg: config.GenerationConfig,
                        stage: Callable[[str, DataFrame], DataFrame] = _keep) -> dict[str, DataFrame]:
    """The eight raw tables in their delivered shape (money as double, derived
    columns left to the loader), consistent with each other.

    ``stage(name, df)`` may store each table as soon as it is generated and
    return it read back, so later tables build on stored parents instead of
    re-running their plans; order lines are drawn once for both the order
    totals and the order_items table.
    """
    seed = cfg.seed
    customers = stage("customers", gen_customers(id_range(spark, cfg.n_customers(), "customer_id"), seed))
    stores = stage("stores", gen_stores(id_range(spark, cfg.n_stores(), "store_id"), seed))
    products = stage("products", gen_products(spark, catalog, cfg.n_products(), seed))
    headers = _order_headers(spark, customers, stores, cfg.n_orders(), seed)
    lines = stage("_lines", _draw_lines(_lines_before(id_range(spark, cfg.n_orders(), "order_id"), seed), products, seed))
    orders = stage("_orders", with_totals(headers, lines))
    items = stage("order_items", number_lines(lines).drop("unit_price"))
    return {
        "customers": customers,
        "stores": stores,
        "products": products.withColumn("price", F.col("price").cast("double")),
        "order_headers": orders.select("order_id", "customer_id", "store_id", "order_date", "channel",
                                       "payment_method", F.col("discount").cast("double").alias("discount")),
        "order_items": items,
        "inventory": stage("inventory", gen_inventory(stores, products, seed).drop("stock_status")),
        "shipments": stage("shipments", shipment_plans(orders, seed)),
        "web_logs": stage("web_logs", gen_web_logs(customers, products, seed)),
    }
