"""Appending to a relational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.schemas import TableSpec
from martlake.sinks.catalog import conform_types


def jdbc_append(df: DataFrame, url: str, table: str, spec: TableSpec, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Appends rows in batches over the caller's connection.

    Values are cast to the declared types first, and strings longer than their
    declared bound fail the job rather than being truncated. Each task writes
    in its own transaction (``isolationLevel``), so the caller should load into
    a staging table and publish it in one statement when all-or-nothing is
    needed across tasks.
    """
    from pyspark.sql import functions as F

    for name, bound in spec.bounded_strings():
        too_long = df.filter(F.length(F.col(name)) > bound).limit(1).count()
        if too_long:
            raise ValueError(f"{table}.{name} holds values longer than {bound} characters")
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **(properties or {})}
    conform_types(df, spec).write.jdbc(url, table, mode="append", properties=props)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Reads a table back, timestamps without time zone kept as such."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, properties=props)
