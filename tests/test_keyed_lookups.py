"""Keyed lookups and date-bounded reports over a fact laid out by month and key."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from martlake.plans import sales as sales_reports
from martlake.plans.star import Star
from martlake.schemas import LOADED_SPECS, STAR_SPECS
from martlake.sinks.catalog import create_raw_schema, reset_star_schema
from martlake.sinks.layout import write_clustered
from martlake.sources.raw import read_raw
from tests.compare import frame_difference


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return Star(read_raw(spark, os.path.join(data_dir, "sf0.01")))


def test_sales_by_date_month_by_category_is_the_flagship(star):
    generic = sales_reports.sales_by_date(star.sales_fact, {"dim_products": star.dim_products}, "month",
                                          ("category",))
    flagship = sales_reports.sales_by_month_category(star.sales_fact, star.dim_products)
    assert frame_difference(generic.toPandas(), flagship.toPandas()) is None


def test_sales_by_date_grains_sum_to_the_same_revenue(star):
    totals = set()
    for grain in ("day", "month", "quarter", "year"):
        totals.add(sales_reports.sales_by_date(star.sales_fact, grain=grain).agg(F.sum("revenue")).first()[0])
    assert len(totals) == 1


def test_date_bounds_prune_month_folders(spark, star, tmp_dir):
    path = f"{tmp_dir}/sales"
    write_clustered(star.sales_fact, path, "date_id", ["customer_id", "product_id"])
    stored = spark.read.parquet(path)
    bounded = sales_reports.sales_by_date(stored, grain="day", date_from=20250301, date_to=20250331)
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_id" in plan and ">= 202503" in plan and "<= 202503" in plan
    expected = sales_reports.sales_by_day(star.sales_fact).filter("date_id BETWEEN 20250301 AND 20250331")
    assert frame_difference(bounded.toPandas(), expected.toPandas()) is None


def test_keyed_lookup_by_list_and_by_frame(spark, star):
    full = sales_reports.sales_by_customer(star.sales_fact, star.dim_customers)
    keys = [r[0] for r in full.orderBy("customer_id").limit(5).collect()] + [987654321]
    by_list = sales_reports.sales_by_customer(star.sales_fact, star.dim_customers, keys)
    by_frame = sales_reports.sales_by_customer(
        star.sales_fact, star.dim_customers, spark.createDataFrame([(k,) for k in keys], "id long"))
    expected = full.filter(F.col("customer_id").isin(keys))
    assert frame_difference(by_list.toPandas(), expected.toPandas()) is None
    assert frame_difference(by_frame.toPandas(), expected.toPandas()) is None
    plan = by_list._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(customer_id" in plan or "In(customer_id" in plan


def test_schema_ddl_creates_declared_tables(spark, tmp_dir):
    db = f"raw_{uuid.uuid4().hex[:8]}"
    names = create_raw_schema(spark, db, f"{tmp_dir}/raw")
    assert names == list(LOADED_SPECS)
    assert spark.table(f"{db}.orders").schema["total_amount"].dataType.simpleString() == "decimal(10,2)"
    with pytest.raises(Exception):
        create_raw_schema(spark, db, f"{tmp_dir}/raw")  # a second create fails: the tables exist
    star_db = f"star_{uuid.uuid4().hex[:8]}"
    reset_star_schema(spark, star_db, f"{tmp_dir}/star")
    reset_star_schema(spark, star_db, f"{tmp_dir}/star")  # a rerun starts again from empty tables
    for name in STAR_SPECS:
        assert spark.table(f"{star_db}.{name}").count() == 0
