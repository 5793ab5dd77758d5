"""Appends batches of orders with their lines to stored ones: whole, or not at all.

Parquet tables accept repeated keys and unknown parents, so every batch is
checked against the stored rows first. Orders and lines become visible together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.schemas import INPUT_SPECS
from martlake.sinks.table_set import TableSet

HEADERS, LINES = INPUT_SPECS["order_headers"], INPUT_SPECS["order_items"]


@dataclass
class Appended:
    """What came of a batch, with the offending keys (table_name, key_value, column_name, value, reason)."""

    orders: int
    lines: int
    unknown_parents: int
    repeated_keys: int
    appended: bool
    offences: DataFrame


def find_offences(store: TableSet, orders: DataFrame, lines: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per order or line and fault: a customer, store or product that is unknown, or a key that is stored already
    or occurs twice in the batch. A line's order must be in the batch or stored."""
    known = parents | {"order_headers": orders.select("order_id").union(store.read("order_headers", HEADERS.schema).select("order_id"))}
    found = []
    for spec, rows in ((HEADERS, orders), (LINES, lines)):
        key = spec.primary_key
        columns = [F.lit(spec.name).alias("table_name"), F.col(key).alias("key_value")]
        for fk in spec.foreign_keys:
            parent = known[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            found.append(rows.filter(F.col(fk.column).isNotNull()).join(parent, fk.column, "left_anti")
                         .select(*columns, F.lit(fk.column).alias("column_name"), F.col(fk.column).alias("value"),
                                 F.lit("unknown_parent").alias("reason")))
        stored = store.read(spec.name, spec.schema).select(key)
        # Most keys occur once, so they are dealt before they are counted: a task then holds only its share of them.
        twice = rows.select(key).repartition(key).groupBy(key).count().filter("count > 1").select(key)
        found.append(rows.join(stored.union(twice), key, "left_semi")
                     .select(*columns, F.lit(key).alias("column_name"), F.col(key).alias("value"), F.lit("repeated_key").alias("reason")))
    return reduce(DataFrame.union, found)


def append_orders(store: TableSet, orders: DataFrame, lines: DataFrame, parents: dict[str, DataFrame]) -> Appended:
    """Appends a batch to the stored ``order_headers`` and ``order_items`` unless any of its rows is at fault.

    Columns are matched by name. ``parents`` are the customers, stores and products. An empty batch writes nothing and
    counts as appended. Another writer that publishes between check and append makes this one fail, not both succeed.
    """
    orders, lines = orders.select(*HEADERS.column_names), lines.select(*LINES.column_names)
    base = store.version()
    offences = find_offences(store, orders, lines, parents)
    faults = dict(offences.groupBy("reason").agg(F.count_distinct("table_name", "key_value")).collect())
    sent, sent_lines = orders.count(), lines.count()
    if not faults and sent + sent_lines:
        store.publish(added={"order_headers": store.write("order_headers", orders), "order_items": store.write("order_items", lines)},
                      base=base)
    return Appended(sent, sent_lines, faults.get("unknown_parent", 0), faults.get("repeated_key", 0), not faults, offences)
