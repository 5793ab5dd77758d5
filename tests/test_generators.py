"""Generators: same rows at any partition count, valid keys, and the stated shares."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from martlake import config
from martlake.operators import checks, rules
from martlake.sources import generate
from martlake.sources.raw import read_table

SEED = 7


def _within_5se(observed: float, p: float, n: int) -> bool:
    return abs(observed - p) <= 5 * math.sqrt(p * (1 - p) / n)


@pytest.fixture(scope="module")
def catalog(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "product_catalog")


@pytest.fixture(scope="module")
def dataset(spark, catalog):
    cfg = config.GenerationConfig(seed=SEED, scale=0.2)
    tables = generate.generate_raw_tables(spark, catalog, cfg)
    return {n: df.cache() for n, df in tables.items()}


def test_same_rows_at_any_partition_count(spark, catalog):
    def run(partitions: int):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        ids = generate.id_range(spark, 300, "customer_id").repartition(partitions)
        customers = generate.gen_customers(ids, SEED)
        products = generate.gen_products(spark, catalog, 40, SEED)
        items = generate.gen_order_items(generate.id_range(spark, 200, "order_id"), products, SEED)
        return (sorted(customers.collect()), sorted(products.collect()), sorted(items.collect()))

    try:
        assert run(3) == run(11)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_seeds_change_the_rows(spark):
    ids = generate.id_range(spark, 50, "customer_id")
    a = sorted(generate.gen_customers(ids, 1).collect())
    b = sorted(generate.gen_customers(ids, 2).collect())
    assert a != b


def test_generated_dataset_is_clean(dataset):
    assert checks.check_primary_keys(dataset).count() == 0
    assert checks.check_unique_emails(dataset).count() == 0
    assert checks.check_not_nulls(dataset).count() == 0
    assert checks.check_foreign_keys(dataset).count() == 0
    assert checks.check_all_type_bounds(dataset).count() == 0


@pytest.mark.parametrize("table,key", [("order_items", "order_item_id"), ("web_logs", "web_log_id"),
                                       ("inventory", "inventory_id"), ("shipments", "shipment_id"),
                                       ("order_headers", "order_id"), ("customers", "customer_id")])
def test_ids_are_dense_from_one(dataset, table, key):
    row = dataset[table].agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count("*").alias("n"),
                             F.countDistinct(key).alias("d")).first()
    assert (row["lo"], row["hi"], row["d"]) == (1, row["n"], row["n"])


def test_orders_reconcile_with_their_lines(spark, catalog):
    customers = generate.gen_customers(generate.id_range(spark, 200, "customer_id"), SEED)
    stores = generate.gen_stores(generate.id_range(spark, 5, "store_id"), SEED)
    products = generate.gen_products(spark, catalog, 30, SEED)
    orders = generate.gen_orders(spark, customers, stores, products, 500, SEED)
    items = generate.gen_order_items(orders, products, SEED)
    gross = items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("gross"))
    joined = orders.join(gross, "order_id", "left")
    mismatched = joined.filter(
        F.col("total_amount") != F.greatest(F.lit(0), F.coalesce("gross", F.lit(0)) - F.col("discount")))
    assert mismatched.count() == 0
    assert orders.filter((F.col("channel") == "Online") & F.col("store_id").isNotNull()).count() == 0
    assert orders.filter((F.col("channel") == "POS") & F.col("store_id").isNull()).count() == 0
    assert items.groupBy("order_id").count().filter("count < 1 or count > 4").count() == 0


def test_shares_lie_within_five_standard_errors(dataset):
    orders = dataset["order_headers"]
    n = orders.count()
    online = orders.filter(F.col("channel") == "Online").count() / n
    discounted = orders.filter(F.col("discount") > 0).count() / n
    assert _within_5se(online, 0.5, n)
    assert _within_5se(discounted, 0.3, n)
    wallet = orders.filter(F.col("payment_method") == "wallet").count() / n
    assert _within_5se(wallet, 1 / 6, n)
    items = dataset["order_items"]
    lines = items.count() / n
    assert abs(lines - 2.5) <= 5 * math.sqrt(1.25 / n)
    inv = rules.inventory_stock_status(dataset["inventory"])
    m = inv.count()
    low = inv.filter(F.col("stock_status") == "low_stock").count() / m
    assert _within_5se(low, 59 / 501, m)
    web = dataset["web_logs"]
    w = web.count()
    purchases = web.filter(F.col("action") == "purchase").count() / w
    assert _within_5se(purchases, 0.2, w)
    sessions = web.select("session_id").distinct().count()
    customers = dataset["customers"].count()
    assert abs(sessions / customers - 3.5) <= 5 * math.sqrt(1.25 / customers)


def test_shipments_one_per_online_order(dataset):
    orders = dataset["order_headers"]
    online = orders.filter(F.col("channel") == "Online").count()
    plans = dataset["shipments"]
    assert plans.count() == online
    assert plans.select("order_id").distinct().count() == online


def test_web_events_stay_within_an_hour_of_their_session(spark):
    customers = generate.id_range(spark, 100, "customer_id")
    products = generate.id_range(spark, 10, "product_id")
    sessions = generate.gen_sessions(customers, SEED)
    events = generate.gen_web_logs(customers, products, SEED)
    joined = events.join(sessions.select("session_id", "session_start"), "session_id")
    late = joined.filter((F.col("view_date") < F.col("session_start")) |
                         (F.col("view_date") > F.timestamp_add("MINUTE", F.lit(60), F.col("session_start"))))
    assert late.count() == 0
    assert events.count() == joined.count()
