"""Constraint checks: the keys, uniqueness, NOT NULL, foreign keys and type
bounds that Parquet tables accept but never enforce, run as data-quality jobs.

Each check returns its violations; no rows means the data is valid. Every
table is scanned once per check, and repeated keys are found with an
aggregation (combined map-side), never with a window over the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.money import fits_money
from martlake.operators.relational import broadcast_if_small
from martlake.schemas import INPUT_SPECS, TableSpec
from martlake.session import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"), "n_rows")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values found in more than one row; comparison is exact (case-sensitive)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1)


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL counts of required columns, one row per column holding a NULL; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long_form = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_rows")) for c in columns
    ])).alias("r")).select("r.*")
    return long_form.filter(F.col("n_rows") > 0).select(F.lit(table).alias("table_name"), "column_name", "n_rows")


def check_foreign_key(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign-key values with no parent row, with the number of child rows.

    Child rows are counted per key value first (combined map-side), so the
    anti join sees each value once and a hot key is never shuffled row by row.
    """
    keys = parent.select(F.col(pk).alias(fk))
    per_value = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = per_value.join(keys, fk, "left_anti")
    return orphans.select(F.lit(table).alias("table_name"), F.lit(fk).alias("column_name"),
                          F.col(fk).cast("long").alias("value"), "n_rows")


def bound_violations(spec: TableSpec) -> list[tuple[str, Column]]:
    """(column, condition) pairs that flag values outside their declared type."""
    out = [(c, F.length(F.col(c)) > n) for c, n in spec.bounded_strings()]
    out += [(c, F.col(c).isNotNull() & ~fits_money(c)) for c in money_inputs(spec)]
    return out


def money_inputs(spec: TableSpec) -> list[str]:
    """Columns delivered as doubles that load as DECIMAL(10,2)."""
    return {"products": ["price"], "order_headers": ["discount"]}.get(spec.name, [])


def check_type_bounds(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Over-long strings and money outside DECIMAL(10,2), per (column, row id); one scan."""
    rules = bound_violations(spec)
    if not rules:
        return None
    row_id = spec.column_names[0]
    flagged = df.select(F.col(row_id).cast("long").alias("row_id"), F.filter(
        F.array(*[F.when(cond, F.lit(c)) for c, cond in rules]), lambda x: x.isNotNull()).alias("_cols"))
    hits = flagged.filter(F.size("_cols") > 0).select("row_id", F.explode("_cols").alias("column_name"))
    return hits.groupBy("column_name", "row_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(spec.name).alias("table_name"), "column_name", "row_id", "n_rows")


# ---------------------------------------------------------------------------
# Checks over all eight raw tables.
# ---------------------------------------------------------------------------

def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_primary_key(tables[n], n, s.primary_key) for n, s in INPUT_SPECS.items()])


def check_unique_emails(tables: dict[str, DataFrame]) -> DataFrame:
    return check_unique(tables["customers"], "email")


def check_not_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables[n], n, s.required()) for n, s in INPUT_SPECS.items()])


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [check_foreign_key(tables[n], n, fk.column, tables[fk.parent], fk.parent_column)
              for n, s in INPUT_SPECS.items() for fk in s.foreign_keys]
    return _union(frames)


def check_all_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [check_type_bounds(tables[n], s) for n, s in INPUT_SPECS.items()]
    return _union([f for f in frames if f is not None])


def broken_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys that repeat and foreign keys without a parent: (table_name, column_name, value), each once."""
    columns = ["table_name", "column_name", "value"]
    frames = [check_primary_key(tables[n], n, s.primary_key).filter(F.col("key_value").isNotNull())
              .select("table_name", F.lit(s.primary_key).alias("column_name"), F.col("key_value").alias("value"))
              for n, s in INPUT_SPECS.items()]
    return _union([*frames, check_foreign_keys(tables).select(*columns)])


def mark_values(df: DataFrame, column: str, values: DataFrame, n_values: int) -> DataFrame:
    """Adds the boolean ``_marked``: whether ``column`` is among ``values``, ``n_values`` rows of one column without repeats."""
    if not n_values:
        return df.withColumn("_marked", F.lit(False))
    listed = broadcast_if_small(values.toDF("_value"), n_values).withColumn("_marked", F.lit(True))
    return df.join(listed, F.col(column) == F.col("_value"), "left").drop("_value") \
        .withColumn("_marked", F.coalesce("_marked", F.lit(False)))


def flag_bad_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table with a boolean ``_bad``: the row breaks at least one rule.

    Broken keys and repeated emails are found by aggregating the key columns
    alone and are stored. Usually they are few, so that their rows are marked
    by a broadcast instead of shuffling whole tables.
    """
    broken = materialize(broken_keys(tables), "broken-keys")
    counts = {(r.table_name, r.column_name): r["count"] for r in broken.groupBy("table_name", "column_name").count().collect()}
    out = {}
    for name, spec in INPUT_SPECS.items():
        rules = [F.col(c).isNull() for c in spec.required()] + [cond for _, cond in bound_violations(spec)]
        df = tables[name].withColumn("_bad", reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in rules]))
        found = [(c, broken.filter((F.col("table_name") == name) & (F.col("column_name") == c)).select("value"), counts.get((name, c), 0))
                 for c in (spec.primary_key, *(fk.column for fk in spec.foreign_keys))]
        for c in spec.unique:
            repeated = materialize(check_unique(tables[name], c).select(c), f"repeated-{c}")
            found.append((c, repeated, repeated.count()))
        for column, values, n in found:
            df = mark_values(df, column, values, n).withColumn("_bad", F.col("_bad") | F.col("_marked")).drop("_marked")
        out[name] = df
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key}::BIGINT AS key_value, count(*) AS n_rows FROM {table} "
            f"GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(n, s.primary_key) for n, s in INPUT_SPECS.items())

CHECK_UNIQUE_EMAILS_SQL = """
SELECT email, count(*) AS n_rows FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_rows FROM {n} "
    f"HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for n, s in INPUT_SPECS.items() for c in s.required())

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{fk.column}' AS column_name, c.{fk.column}::BIGINT AS value, count(*) AS n_rows "
    f"FROM {n} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column}) GROUP BY c.{fk.column}"
    for n, s in INPUT_SPECS.items() for fk in s.foreign_keys)


def _bounds_sql() -> str:
    parts = []
    for n, s in INPUT_SPECS.items():
        rid = s.column_names[0]
        for c, m in s.bounded_strings():
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, {rid}::BIGINT AS row_id, "
                         f"count(*) AS n_rows FROM {n} WHERE length({c}) > {m} GROUP BY {rid}")
        for c in money_inputs(s):
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, {rid}::BIGINT AS row_id, "
                         f"count(*) AS n_rows FROM {n} WHERE {c} IS NOT NULL AND NOT abs(round({c}, 2)) < 100000000 "
                         f"GROUP BY {rid}")
    return "\nUNION ALL\n".join(parts)


CHECK_TYPE_BOUNDS_SQL = _bounds_sql()
