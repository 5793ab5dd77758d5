"""Reading the raw retail tables with their declared schemas.

Every table is read with an explicit schema, never inferred, so a file with a
drifted type fails at the scan instead of silently changing results. Column
pruning and filter pushdown reach the Parquet scan because nothing here
touches the rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlake.schemas import INPUT_SPECS, PRODUCT_CATALOG_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw input table (or the product catalog) with its declared schema."""
    schema = PRODUCT_CATALOG_SCHEMA if name == "product_catalog" else INPUT_SPECS[name].schema
    return spark.read.schema(schema).parquet(table_path(root, name))


class RawTables:
    """The raw tables of one dataset folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def product_catalog(self) -> DataFrame:
        return self._read("product_catalog")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def stores(self) -> DataFrame:
        return self._read("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def order_headers(self) -> DataFrame:
        return self._read("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._read("order_items")

    @cached_property
    def inventory(self) -> DataFrame:
        return self._read("inventory")

    @cached_property
    def shipments(self) -> DataFrame:
        return self._read("shipments")

    @cached_property
    def web_logs(self) -> DataFrame:
        return self._read("web_logs")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in INPUT_SPECS}


def read_raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)
