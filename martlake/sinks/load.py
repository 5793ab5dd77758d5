"""All-or-nothing load of the eight raw tables.

Every row is checked against the declared constraints first. Only when no
table has a bad row are the tables conformed (money as DECIMAL(10,2)), their
derived columns filled in, and all eight written into a new folder whose
completion marker is written last. Readers accept only marked folders, so a
load that stops half-way publishes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.money import fits_money, to_money
from martlake.operators import checks, rules
from martlake.plans.orders import order_totals_full
from martlake.schemas import LOADED_SPECS, LOADED_TABLES
from martlake.sinks import versioned
from martlake.sinks.catalog import conform_types, create_database, point_table

# Input table each loaded table comes from.
SOURCE_OF = {"orders": "order_headers"}


def bad_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows read and rows breaking at least one rule."""
    flagged = checks.flag_bad_rows(tables)
    frames = []
    for loaded in LOADED_TABLES:
        source = SOURCE_OF.get(loaded, loaded)
        frames.append(flagged[source].agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if("_bad").cast("long").alias("bad_rows"))
            .select(F.lit(loaded).alias("table_name"), "rows_read", "bad_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conformed_tables(tables: dict[str, DataFrame], as_of: dt.datetime = config.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The eight raw tables in their loaded shape, derived columns filled in."""
    totals = order_totals_full(tables["order_headers"], tables["order_items"], tables["products"])
    total = F.col("total_amount")
    orders = totals.withColumn("total_amount", F.when(total.isNull() | fits_money("total_amount"), total).otherwise(
        F.raise_error(F.concat(F.lit("order total does not fit its type: "), total.cast("string")))))
    lines = rules.order_line_amounts(tables["order_items"], tables["products"])
    out = {
        "customers": tables["customers"],
        "stores": tables["stores"],
        "products": tables["products"].withColumn("price", to_money("price")),
        "orders": orders,
        "order_items": lines,
        "inventory": rules.inventory_stock_status(tables["inventory"]),
        "shipments": rules.shipment_tracking(tables["shipments"], tables["order_headers"], as_of),
        "web_logs": tables["web_logs"],
    }
    return {n: conform_types(df, LOADED_SPECS[n]) for n, df in out.items()}


def load_raw_tables(tables: dict[str, DataFrame], target: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                    database: str | None = None) -> tuple[DataFrame, str | None]:
    """Validates, then publishes all eight tables under ``target`` or none.

    When every row is valid, the conformed tables are written into a new version
    folder, whose marker is written last. Only then do the tables of the catalog
    database (``database``, or a new one) point to that version, so a load that
    stops half-way leaves them on the version before. An order total that does
    not fit its type fails the load.
    Returns the report (table_name, rows_read, bad_rows, loaded) and the
    published folder, or None when the load was refused.
    """
    spark = next(iter(tables.values())).sparkSession
    report = bad_row_report(tables).collect()  # eight rows
    ok = all(r["bad_rows"] == 0 for r in report)
    published = None
    if ok:
        published = versioned.next_version_path(spark, target)
        for name, df in conformed_tables(tables, as_of).items():
            df.write.parquet(f"{published}/{name}")
        versioned.write_marker(spark, published)
        db = database or "raw_" + uuid.uuid4().hex[:12]
        create_database(spark, db)
        for name in LOADED_TABLES:
            point_table(spark, db, LOADED_SPECS[name], f"{published}/{name}")
    rows = [(r["table_name"], r["rows_read"], r["bad_rows"], ok) for r in report]
    result = spark.createDataFrame(rows, "table_name string, rows_read bigint, bad_rows bigint, loaded boolean")
    return result, published


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame] | None:
    """The latest complete load under ``target``; unmarked folders are ignored."""
    v = versioned.latest_version(spark, target)
    if v is None:
        return None
    folder = versioned.version_path(target, v)
    return {n: spark.read.schema(LOADED_SPECS[n].schema).parquet(f"{folder}/{n}") for n in LOADED_TABLES}
