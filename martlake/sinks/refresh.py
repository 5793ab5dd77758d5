"""Keeps a stored star schema up to date without rebuilding what has not changed.

Only what newly arrived raw rows, or a later as-of time, can have touched is
computed again: the orders of arrived headers, lines and products, the shipments
that were not delivered yet, and the arrived stock rows and web events. Months
in which no row is new or different keep their files. All eight tables are
published together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.keys import month_id_of
from martlake.plans import star
from martlake.schemas import DIMENSIONS, FACT_LAYOUT, FACTS, INPUT_SPECS, STAR_SPECS
from martlake.session import materialize
from martlake.sinks.catalog import conform_types
from martlake.sinks.layout import clustered
from martlake.sinks.table_set import NO_MONTH, Folders, TableSet, month_key


def _keys(column: str, *frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [f.select(column) for f in frames]).filter(F.col(column).isNotNull()).distinct()


def touched_rows(store: TableSet, raw: dict[str, DataFrame], arrived: dict[str, DataFrame],
                 as_of: dt.datetime) -> dict[str, DataFrame]:
    """Rows of the star tables, but for dim_date, that arrived raw rows or the as-of time can have changed."""
    headers, items, shipments = raw["order_headers"], raw["order_items"], raw["shipments"]
    customers = raw["customers"].join(_keys("customer_id", arrived["customers"]), "customer_id", "left_semi")
    priced = items.join(_keys("product_id", arrived["products"]), "product_id", "left_semi")
    orders = _keys("order_id", arrived["order_headers"], arrived["order_items"], priced)
    tracked = store.read("shipments_fact", STAR_SPECS["shipments_fact"].schema)
    open_ = _keys("shipment_id", arrived["shipments"], tracked.filter(~F.col("status").eqNullSafe(config.DELIVERED)),
                  shipments.join(_keys("order_id", arrived["order_headers"]), "order_id", "left_semi"))
    return {
        "dim_customers": star.dim_customers(customers),
        "dim_products": star.dim_products(arrived["products"]),
        "dim_stores": star.dim_stores(arrived["stores"]),
        "sales_fact": star.sales_fact(headers.join(orders, "order_id", "left_semi"),
                                      items.join(orders, "order_id", "left_semi"), raw["products"]),
        "inventory_fact": star.inventory_fact(arrived["inventory"]),
        "shipments_fact": star.shipments_fact(shipments.join(open_, "shipment_id", "left_semi"), headers, as_of),
        "web_activity_fact": star.web_activity_fact(arrived["web_logs"]),
    }


def merge_table(store: TableSet, name: str, rows: DataFrame) -> tuple[Folders, int, int]:
    """Writes the months of a star table that ``rows`` change, and counts rows with a new key and with new values.

    ``rows`` have distinct keys. A row only ever moves from no month to one, so only its month and the rows without a
    month are compared. The written months become visible when the caller publishes them.
    """
    spec, fact = STAR_SPECS[name], name in FACTS
    key, month = spec.primary_key, month_id_of(FACT_LAYOUT[name][0]) if fact else F.lit(None).cast("int")
    rows = materialize(conform_types(rows, spec).withColumn("month_id", month), "touched")
    months = {month_key(r.month_id) for r in rows.select("month_id").distinct().collect()} | {NO_MONTH}
    if months.isdisjoint(store.folders().get(name, {})):  # nothing to compare with
        added = rows.count()
        return ({name: write_months(store, name, rows.select(*spec.column_names))} if added else {}), added, 0
    old = store.read(name, spec.schema, months)
    before = old.select(F.struct(*old.columns).alias("old"), F.col(key).alias("_key"))
    compared = rows.join(before, rows[key] == F.col("_key"), "left")
    changes = materialize(compared.filter(F.col("old").isNull() | (F.struct(*spec.column_names) != F.col("old")))
                          .select(*spec.column_names, "month_id", F.when(F.col("old").isNotNull(), month_of_old(name)).alias("left"),
                                  F.col("old").isNull().alias("added")), "changes")
    where = changes.groupBy("month_id", "left", "added").count().collect()
    added, changed = (sum(r["count"] for r in where if r.added == new) for new in (True, False))
    if not where:
        return {}, 0, 0
    written = {month_key(r.month_id) for r in where} | {month_key(r.left) for r in where if not r.added}
    kept = store.read(name, spec.schema, written).join(changes.select(key), key, "left_anti")
    merged = kept.select(*spec.column_names).unionByName(changes.select(*spec.column_names))
    return {name: ({month: [] for month in written} if fact else {}) | write_months(store, name, merged)}, added, changed


def write_months(store: TableSet, name: str, rows: DataFrame) -> dict[str, list[str]]:
    """Writes whole months of a fact, laid out by its keys, or a whole dimension."""
    return store.write(name, clustered(rows, *FACT_LAYOUT[name]), by_month=True) if name in FACTS else store.write(name, rows)


def month_of_old(name: str) -> F.Column:
    """The month that the stored version of a row was in."""
    return month_id_of(F.col("old").getField(FACT_LAYOUT[name][0])) if name in FACTS else F.lit(None).cast("int")


def refresh_star_schema(store: TableSet, raw: dict[str, DataFrame], arrived: dict[str, DataFrame],
                        as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Brings the star tables in ``store`` up to ``as_of``: (table_name, rows_before, rows_added, rows_changed, rows_after).

    ``raw`` are all eight raw tables, ``arrived`` their rows since the last refresh; tables missing there have none. An
    empty store is filled by passing all rows as arrived. The result equals a full build, provided that raw rows are
    only ever added and ``as_of`` never goes back. Rows that arrive again change nothing. Nothing is published if
    nothing changed.
    """
    spark, base = store.spark, store.version()
    arrived = {name: arrived.get(name, spark.createDataFrame([], spec.schema)) for name, spec in INPUT_SPECS.items()}
    before = {name: store.read(name, STAR_SPECS[name].schema).count() for name in DIMENSIONS + FACTS}
    changes: Folders = {}
    counts = {}
    for name, rows in touched_rows(store, raw, arrived, as_of).items():
        folders, *counts[name] = merge_table(store, name, rows)
        changes |= folders
    # The calendar reaches from the first to the last date of any fact; months that did not change keep their bounds.
    keys = store.read("dim_date", STAR_SPECS["dim_date"].schema).select(F.col("date_id").alias("k"))
    for name in FACTS:
        paths = [p for parts in changes.get(name, {}).values() for p in parts]
        for column in (fk.column for fk in STAR_SPECS[name].foreign_keys if fk.parent == "dim_date") if paths else ():
            keys = keys.union(spark.read.schema(STAR_SPECS[name].schema).parquet(*paths).select(column))
    folders, *counts["dim_date"] = merge_table(store, "dim_date", star.dim_date_from_keys(keys))
    changes |= folders
    if changes:
        store.publish(replaced=changes, base=base)
    return spark.createDataFrame([(n, before[n], *counts[n], before[n] + counts[n][0]) for n in DIMENSIONS + FACTS],
                                 "table_name string, rows_before long, rows_added long, rows_changed long, rows_after long")
