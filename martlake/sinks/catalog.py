"""Catalog tables: the raw and star schemas as Parquet tables, and appends.

Parquet tables accept NOT NULL but do not enforce it, and reject keys and
unique constraints, so those are checked by ``martlake.operators.checks``
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.schemas import DIMENSIONS, FACTS, LOADED_SPECS, STAR_SPECS, TableSpec


def _ddl(spec: TableSpec) -> str:
    cols = []
    for c in spec.columns:
        null = " NOT NULL" if (c.not_null or c.name == spec.primary_key) else ""
        cols.append(f"`{c.name}` {c.dtype.simpleString()}{null}")
    return ", ".join(cols)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def create_table(spark: SparkSession, database: str, spec: TableSpec, if_not_exists: bool = False,
                 partition_by: tuple[str, ...] = ()) -> None:
    """An empty Parquet table with the spec's columns, types and NOT NULL rules."""
    guard = " IF NOT EXISTS" if if_not_exists else ""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE{guard} `{database}`.`{spec.name}` ({_ddl(spec)}) USING parquet{parts}")


def point_table(spark: SparkSession, database: str, spec: TableSpec, location: str) -> None:
    """Makes a catalog table show the Parquet files in ``location``; files it showed before stay where they are."""
    name = f"`{database}`.`{spec.name}`"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl(spec)}) USING parquet LOCATION '{location}'")


def create_raw_schema(spark: SparkSession, database: str, location: str | None = None) -> list[str]:
    """Creates the eight empty raw tables, parents first; fails if one exists."""
    create_database(spark, database, location)
    for spec in LOADED_SPECS.values():
        create_table(spark, database, spec)
    return [s.name for s in LOADED_SPECS.values()]


def drop_star_schema(spark: SparkSession, database: str) -> None:
    """Drops the facts, then the dimensions, where present."""
    for name in FACTS + DIMENSIONS:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def reset_star_schema(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Drops any star tables and recreates all eight empty: dimensions before facts."""
    create_database(spark, database, location)
    drop_star_schema(spark, database)
    for name in DIMENSIONS + FACTS:
        create_table(spark, database, STAR_SPECS[name])


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of the spec, matched by name and cast to the declared types."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def append_table(df: DataFrame, table: str) -> bool:
    """Appends a batch to an existing table, matching columns by name, never by position.

    Returns whether anything was written; an empty batch writes nothing.
    """
    spark = df.sparkSession
    target = spark.table(table)
    missing = set(target.columns) - set(df.columns)
    if missing:
        raise ValueError(f"batch lacks columns {sorted(missing)} of {table}")
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    if aligned.isEmpty():
        return False
    aligned.write.insertInto(table, overwrite=False)
    return True
