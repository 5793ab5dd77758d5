"""Loads the raw tables although some rows are bad: those are set aside with a reason, and the consistent rest is published.

Parents are settled before their children, so that a rejected customer's orders
go too, and with them their lines and shipments. Repeats are found by partial
aggregation, never by sorting all rows of a key. The published tables and the
quarantine become visible together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.money import to_money
from martlake.operators.checks import bound_violations, check_foreign_key, mark_values
from martlake.operators.relational import broadcast_if_small
from martlake.schemas import INPUT_SPECS, LOADED_SPECS, TableSpec
from martlake.session import materialize
from martlake.sinks.load import conformed_tables
from martlake.sinks.table_set import TableSet

INVALID, REPEATED_KEY, ORPHAN, UNPRICED = "invalid", "repeated_key", "orphan", "unpriced"


def _invalid(spec: TableSpec) -> Column:
    rules = [F.col(c).isNull() for c in spec.required()] + [broken for _, broken in bound_violations(spec)]
    return reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for rule in rules])


def settle_table(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Splits a raw table into accepted rows and rejected ones (row, copies, reason), by the first reason that applies.

    ``accepted`` holds the parents' accepted rows. Of rows with one key the least stays, compared column by column with
    NULL first; of customers with one email the lowest id stays. What is wrong is found from the key columns and stored;
    only rows whose key repeats are compared whole, and rows that are in order are neither shuffled nor stored.
    """
    key, columns = spec.primary_key, spec.column_names
    row, rejected = F.struct(*columns).alias("row"), []

    def reject(gone: DataFrame, reason: str | Column) -> None:
        rejected.append(gone.select("row", F.col("copies").cast("long").alias("copies"),
                                    (F.lit(reason) if isinstance(reason, str) else reason).alias("reason")))

    marked = rows.select(*columns, _invalid(spec).alias("_invalid"))
    reject(marked.filter("_invalid").select(row, F.lit(1).alias("copies")), INVALID)
    left = marked.filter("not _invalid").select(*columns)

    repeated = materialize(left.groupBy(key).count().filter("count > 1").select(key), f"repeated-{spec.name}")
    n_repeated = repeated.count()
    if n_repeated:
        left = mark_values(left, key, repeated, n_repeated)
        counted = materialize(left.filter("_marked").groupBy(key, row).agg(F.count(F.lit(1)).alias("copies")), f"counted-{spec.name}")
        least = counted.groupBy(key).agg(F.min("row").alias("least"))
        reject(counted.join(least, key).withColumn("copies", F.col("copies") - (F.col("row") == F.col("least")).cast("int"))
               .filter("copies > 0"), REPEATED_KEY)
        left = left.filter("not _marked").select(*columns).union(least.select("least.*"))

    for column in spec.unique:
        first = materialize(left.groupBy(F.col(column).alias("_value")).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n"))
                            .filter("_n > 1 and _value is not null").select("_value", "_first"), f"repeated-{column}")
        again = left.join(broadcast_if_small(first, first.count()), F.col(column) == F.col("_value"), "left") \
            .withColumn("_again", F.coalesce(F.col(key) != F.col("_first"), F.lit(False)))
        reject(again.filter("_again").select(row, F.lit(1).alias("copies")), f"repeated_{column}")
        left = again.filter("not _again").select(*columns)

    faults = [check_foreign_key(left, spec.name, fk.column, accepted[fk.parent], fk.parent_column)
              .select(F.lit(ORPHAN).alias("reason"), "column_name", "value") for fk in spec.foreign_keys]
    if spec.name == "order_items":
        faults.append(accepted["products"].filter(to_money("price").isNull())
                      .select(F.lit(UNPRICED), F.lit("product_id"), F.col("product_id").cast("long")))
    if faults:
        found = materialize(reduce(DataFrame.union, faults), f"faults-{spec.name}")
        counts = {(r.reason, r.column_name): r["count"] for r in found.groupBy("reason", "column_name").count().collect()}
        left = left.withColumn("_reason", F.lit(None).cast("string"))
        for (reason, column), n in sorted(counts.items()):  # orphans come first
            values = found.filter((F.col("reason") == reason) & (F.col("column_name") == column)).select("value")
            left = mark_values(left, column, values, n) \
                .withColumn("_reason", F.coalesce("_reason", F.when(F.col("_marked"), reason))).drop("_marked")
        reject(left.filter("_reason is not null").select(row, F.lit(1).alias("copies"), "_reason"), F.col("_reason"))
        left = left.filter("_reason is null").select(*columns)
    return left, reduce(DataFrame.union, rejected)


def quarantine_and_load(tables: dict[str, DataFrame], store: TableSet, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Publishes the sound rows of the eight raw tables in ``store`` and quarantines all others: what was rejected, and why.

    The store then holds the loaded tables (``LOADED_SPECS``), derived from accepted rows alone, and for each input
    table ``rejected_<name>``, whose rows are the rejected rows whole, each as often as it was sent, with their
    ``reason``. All sixteen replace what the store held before at once, so a load that stops half-way changes nothing.

    Returns the number of rejected rows by table, first column and reason: (table_name, row_id, reason, n_rows).
    """
    accepted, reports, folders = {}, [], {}
    for name, spec in INPUT_SPECS.items():  # parents come before children
        accepted[name], rejected = settle_table(tables[name], spec, accepted)
        whole = rejected.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*", "reason")
        folders[f"rejected_{name}"] = store.write(f"rejected_{name}", whole)
        written = store.spark.read.schema(whole.schema).parquet(*next(iter(folders[f"rejected_{name}"].values())))
        reports.append(written.groupBy(F.col(spec.column_names[0]).cast("long").alias("row_id"), "reason")
                       .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "row_id", "reason", "n_rows"))
    for name, rows in conformed_tables(accepted, as_of).items():
        folders[name] = store.write(name, rows.select(*LOADED_SPECS[name].column_names))
    store.publish(replaced=folders)
    return reduce(DataFrame.union, reports)


# Reference SQL (DuckDB): rejected rows of the raw tables by their first reason.
def _settled_sql(spec: TableSpec) -> str:
    name, key, columns = spec.name, spec.primary_key, spec.column_names
    broken = [f"{c} IS NULL" for c in spec.required()] + [f"length({c}) > {n}" for c, n in spec.bounded_strings()]
    broken += [f"NOT abs(round({c}, 2)) < 100000000" for c in ("price", "discount") if c in columns]
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    orphan = " OR ".join(f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent}_settled "
                         f"WHERE reason IS NULL))" for fk in spec.foreign_keys) or "false"
    email = f"email IN (SELECT email FROM {name}_keyed o WHERE o.reason IS NULL AND o.{key} < k.{key} AND o.email = k.email)" \
        if spec.unique else "false"
    unpriced = "product_id IN (SELECT product_id FROM products WHERE price IS NULL)" if name == "order_items" else "false"
    return f"""{name}_valid AS (SELECT *, coalesce({' OR '.join(broken)}, false) AS bad FROM {name}),
{name}_keyed AS (SELECT *, CASE WHEN bad THEN 'invalid'
    WHEN row_number() OVER (PARTITION BY {key}, bad ORDER BY {order}) > 1 THEN 'repeated_key' END AS reason FROM {name}_valid),
{name}_settled AS (SELECT * REPLACE (CASE WHEN reason IS NOT NULL THEN reason WHEN {email} THEN 'repeated_email'
    WHEN {orphan} THEN 'orphan' WHEN {unpriced} THEN 'unpriced' END AS reason) FROM {name}_keyed k)"""


REJECTED_ROWS_SQL = "WITH " + ",\n".join(_settled_sql(s) for s in INPUT_SPECS.values()) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {s.column_names[0]}::BIGINT AS row_id, reason, count(*) AS n_rows FROM {n}_settled "
    f"WHERE reason IS NOT NULL GROUP BY ALL" for n, s in INPUT_SPECS.items())
