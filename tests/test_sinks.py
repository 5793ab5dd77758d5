"""Sinks: all-or-nothing loads, appends by name, clustered layout, current-stock merges, star build."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from martlake import config, jobs
from martlake.schemas import INPUT_SPECS, LOADED_SPECS
from martlake.sinks import versioned
from martlake.sinks.catalog import append_table, create_database, create_table
from martlake.sinks.current_stock import CurrentStockTable
from martlake.sinks.layout import write_clustered
from martlake.sinks.load import load_raw_tables, read_published
from martlake.sinks.star_build import build_star_schema
from martlake.plans.star import Star
from martlake.sources import generate
from martlake.sources.raw import read_raw, read_table
from tests.conftest import duck_for
from tests.rows import raw_set, ts


def test_clean_load_publishes_all_tables(spark, data_dir, tmp_dir):
    catalog = read_table(spark, os.path.join(data_dir, "sf0.001"), "product_catalog")
    tables = generate.generate_raw_tables(spark, catalog, config.GenerationConfig(seed=3, scale=0.05))
    db = f"raw_{uuid.uuid4().hex[:8]}"
    report, folder = load_raw_tables(tables, f"{tmp_dir}/raw", database=db)
    rows = {r["table_name"]: r for r in report.collect()}
    assert set(rows) == set(LOADED_SPECS) and all(r["loaded"] and r["bad_rows"] == 0 for r in rows.values())
    assert spark.table(f"{db}.order_items").count() == rows["order_items"]["rows_read"]
    assert spark.table(f"{db}.inventory").columns == LOADED_SPECS["inventory"].column_names
    assert folder and versioned.exists(spark, f"{folder}/{versioned.MARKER}")
    published = read_published(spark, f"{tmp_dir}/raw")
    assert published["orders"].count() == rows["orders"]["rows_read"]
    assert published["orders"].schema["total_amount"].dataType.simpleString() == "decimal(10,2)"
    assert published["inventory"].filter(F.col("stock_status").isNull()).count() == 0


def test_dirty_load_publishes_nothing(spark, tmp_dir):
    tables = raw_set(spark, order_items=[(100, 10, 1, 2), (100, 10, 1, 2), (101, 11, 2, 1)])
    report, folder = load_raw_tables(tables, f"{tmp_dir}/raw")
    rows = {r["table_name"]: r for r in report.collect()}
    assert folder is None
    assert rows["order_items"]["bad_rows"] == 2 and rows["order_items"]["rows_read"] == 3
    assert not any(r["loaded"] for r in rows.values())
    assert read_published(spark, f"{tmp_dir}/raw") is None


def test_readers_ignore_unmarked_versions(spark, tmp_dir):
    tables = raw_set(spark)
    _, first = load_raw_tables(tables, f"{tmp_dir}/raw")
    # a load that stopped before its marker: files present, no marker
    tables["customers"].write.parquet(versioned.version_path(f"{tmp_dir}/raw", 2) + "/customers")
    assert versioned.latest_version(spark, f"{tmp_dir}/raw") == 1
    assert read_published(spark, f"{tmp_dir}/raw")["customers"].count() == 2


def test_append_matches_columns_by_name(spark, data_dir, tmp_dir):
    items = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_items")
    db = f"t_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, f"{tmp_dir}/db")
    create_table(spark, db, INPUT_SPECS["order_items"])
    table = f"{db}.order_items"
    assert append_table(items.filter("order_item_id % 2 = 0"), table)
    odd = items.filter("order_item_id % 2 = 1")
    assert append_table(odd.select(*reversed(odd.columns)), table)
    assert not append_table(odd.limit(0), table)
    assert sorted(spark.table(table).collect()) == sorted(items.collect())


def test_clustered_layout_prunes_months(spark, data_dir, tmp_dir):
    star = Star(read_raw(spark, os.path.join(data_dir, "sf0.001")))
    path = f"{tmp_dir}/sales"
    write_clustered(star.sales_fact, path, "date_id", ["customer_id", "product_id"])
    back = spark.read.parquet(path)
    assert sorted(back.drop("month_id").collect()) == sorted(star.sales_fact.collect())
    one = back.filter(F.col("month_id") == 202503)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_id" in plan and "(month_id#" in plan and "= 202503)" in plan
    months = {int(n.split("=")[1]) for n in os.listdir(path) if n.startswith("month_id=")}
    assert months == {r[0] for r in star.sales_fact.select(F.floor(F.col("date_id") / 100)).distinct().collect()}
    assert one.count() == back.filter(F.floor(F.col("date_id") / 100) == 202503).count()


def test_current_stock_merges_are_idempotent_and_order_free(spark, data_dir, tmp_dir):
    inv = read_table(spark, os.path.join(data_dir, "sf0.01"), "inventory")
    whole = CurrentStockTable(spark, f"{tmp_dir}/a")
    whole.merge(inv)
    expected = sorted(whole.read().collect())
    whole.merge(inv)
    assert sorted(whole.read().collect()) == expected
    split = CurrentStockTable(spark, f"{tmp_dir}/b")
    split.merge(inv.filter("inventory_id % 2 = 1"))   # newer snapshots may come first
    split.merge(inv.filter("inventory_id % 2 = 0"))
    assert sorted(split.read().collect()) == expected


def test_star_build_reports_rows_and_key_violations(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    db = f"star_{uuid.uuid4().hex[:8]}"
    report = {r["table_name"]: r for r in build_star_schema(spark, Star(read_raw(spark, root)), db,
                                                            f"{tmp_dir}/star").collect()}
    con = duck_for(root)
    from martlake.plans import star as star_sql
    for name, sql in [("sales_fact", star_sql.SALES_FACT_SQL), ("web_activity_fact", star_sql.WEB_ACTIVITY_FACT_SQL),
                      ("dim_date", star_sql.DIM_DATE_SQL), ("shipments_fact", star_sql.SHIPMENTS_FACT_SQL)]:
        assert report[name]["rows_written"] == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    assert report["dim_customers"]["key_violations"] == 0
    orphans = con.execute(f"""SELECT count(*) FROM ({star_sql.SALES_FACT_SQL}) s
        WHERE (s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
           OR (s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products))
           OR (s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM stores))""").fetchone()[0]
    assert report["sales_fact"]["key_violations"] == orphans
    assert spark.table(f"{db}.sales_fact").count() == report["sales_fact"]["rows_written"]
    assert "month_id" in spark.table(f"{db}.sales_fact").columns
    again = {r["table_name"]: r for r in build_star_schema(spark, Star(read_raw(spark, root)), db,
                                                           f"{tmp_dir}/star").collect()}
    assert again == report  # a full rebuild replaces the tables instead of adding to them


def test_load_job_refuses_the_dirty_test_tables(spark, data_dir):
    report = jobs.load_raw_tables(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(report) == 8 and not any(r["loaded"] for r in report)
    assert sum(r["bad_rows"] for r in report) > 0
    assert all(r["rows_read"] > 0 for r in report)
    _ = ts


def test_a_database_follows_the_latest_load(spark, tmp_dir):
    db = f"raw_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_dir}/elsewhere'")
    for customers in (2, 1):
        tables = raw_set(spark)
        if customers == 1:
            tables = {n: df.limit(0) for n, df in tables.items()} | {"customers": tables["customers"].limit(1)}
        report, folder = load_raw_tables(tables, f"{tmp_dir}/raw", database=db)
        assert folder and all(r["loaded"] for r in report.collect())
        assert spark.table(f"{db}.customers").count() == customers
        assert read_published(spark, f"{tmp_dir}/raw")["customers"].count() == customers


def test_an_order_total_that_does_not_fit_publishes_nothing(spark, tmp_dir):
    tables = raw_set(spark)
    order, product = tables["order_items"].first()["order_id"], tables["order_items"].first()["product_id"]
    tables["products"] = tables["products"].withColumn(
        "price", F.when(F.col("product_id") == product, F.lit(99_999_999.0)).otherwise(F.col("price")))
    tables["order_items"] = tables["order_items"].withColumn(
        "quantity", F.when(F.col("order_id") == order, F.lit(5)).otherwise(F.col("quantity")).cast("int"))
    try:
        _, folder = load_raw_tables(tables, f"{tmp_dir}/raw")
    except Exception:
        folder = None
    assert folder is None
    assert read_published(spark, f"{tmp_dir}/raw") is None
    _, folder = load_raw_tables(raw_set(spark), f"{tmp_dir}/raw")  # the stopped load's folder is left alone
    assert folder and read_published(spark, f"{tmp_dir}/raw")["customers"].count() == 2
