"""Checks the star tables against every constraint they declare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.checks import check_foreign_key
from martlake.plans import star
from martlake.schemas import STAR_SPECS, TableSpec

# The longest texts that the columns of the star hold, in characters.
MAX_LENGTHS = {
    **dict.fromkeys(("customer_name", "email", "city", "region", "store_name", "product_name", "category", "session_id"), 255),
    "customer_type": 100, "stock_status": 50, "status": 50, "action": 50, "month_name": 20}


def _row_rules(spec: TableSpec) -> list[tuple[str, str]]:
    """(column, rule) of the constraints that a row breaks by itself."""
    required = [(c.name, "not_null") for c in spec.columns if c.not_null and c.name != spec.primary_key]
    return required + [(c, "max_length") for c in spec.column_names if c in MAX_LENGTHS]


def _repeats(rows: DataFrame, column: str, nulls: bool) -> DataFrame:
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.filter((F.col("n") > 1) & F.col(column).isNotNull() | (F.col(column).isNull() if nulls else F.lit(False)))
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def check_star_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break each constraint of the star, also where none does: (table_name, column_name, rule, violations).

    NULL breaks only primary_key and not_null. Every table is scanned once for all its not_null and max_length rules;
    keys are counted by partial aggregation.
    """
    found = []

    def add(counted: DataFrame, table: str, column: str, rule: str) -> None:
        found.append(counted.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                    F.lit(rule).alias("rule"), F.col("violations").cast("long").alias("violations")))

    for name, spec in STAR_SPECS.items():
        rows = tables[name]
        add(_repeats(rows, spec.primary_key, nulls=True), name, spec.primary_key, "primary_key")
        for column in spec.unique:
            add(_repeats(rows, column, nulls=False), name, column, "unique")
        for fk in spec.foreign_keys:
            orphans = check_foreign_key(rows, name, fk.column, tables[fk.parent], fk.parent_column)
            add(orphans.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("violations")), name, fk.column, "foreign_key")
        rules = _row_rules(spec)
        if rules:
            broken = [F.count_if(F.col(c).isNull() if rule == "not_null" else F.char_length(c) > MAX_LENGTHS[c]) for c, rule in rules]
            found.append(rows.agg(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                                     F.lit(rule).alias("rule"), n.alias("violations"))
                                            for (c, rule), n in zip(rules, broken)]).alias("r")).select(F.inline("r")))
    return reduce(DataFrame.union, found)


# Reference SQL (DuckDB) over the raw tables.
def _rules_sql(spec: TableSpec) -> list[str]:
    row = "SELECT '{}' AS table_name, '{}' AS column_name, '{}' AS rule, ({})::BIGINT AS violations"
    name, key = spec.name, spec.primary_key
    made = [row.format(name, key, "primary_key", f"SELECT count(*) FROM {name} WHERE {key} IS NULL OR {key} IN "
                                                 f"(SELECT {key} FROM {name} GROUP BY {key} HAVING count(*) > 1)")]
    made += [row.format(name, c, "unique", f"SELECT count(*) FROM {name} WHERE {c} IN (SELECT {c} FROM {name} GROUP BY {c} "
                                           "HAVING count(*) > 1)") for c in spec.unique]
    made += [row.format(name, fk.column, "foreign_key", f"SELECT count(*) FROM {name} c WHERE {fk.column} IS NOT NULL AND NOT EXISTS "
                                                        f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})")
             for fk in spec.foreign_keys]
    return made + [row.format(name, c, rule, f"SELECT count(*) FROM {name} WHERE " + (
        f"{c} IS NULL" if rule == "not_null" else f"length({c}) > {MAX_LENGTHS[c]}")) for c, rule in _row_rules(spec)]


CHECK_STAR_SCHEMA_SQL = "WITH " + ", ".join(f"{n} AS ({getattr(star, n.upper() + '_SQL')})" for n in STAR_SPECS) + "\n" \
    + "\nUNION ALL\n".join(sql for spec in STAR_SPECS.values() for sql in _rules_sql(spec))
