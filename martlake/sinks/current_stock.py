"""The current-stock table: one row per (store, product) holding its newest
stock snapshot, kept as immutable versions (see ``martlake.sinks.versioned``).

Merging is order-insensitive and idempotent: the newest snapshot of a pair
wins whatever the order of arrival, and merging the same rows again gives the
same table. An older snapshot never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import rules
from martlake.sinks import versioned

SNAPSHOT_COLUMNS = ["inventory_id", "store_id", "product_id", "quantity_on_hand", "reorder_level", "last_updated"]
TABLE_COLUMNS = ["store_id", "product_id", "inventory_id", "quantity_on_hand", "reorder_level", "last_updated",
                 "stock_status"]


class CurrentStockTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame | None:
        v = versioned.latest_version(self.spark, self.folder)
        if v is None:
            return None
        return self.spark.read.parquet(versioned.version_path(self.folder, v)).select(*TABLE_COLUMNS)

    def merge(self, snapshots: DataFrame) -> None:
        """Merge stock snapshots (rows shaped like ``inventory``) into the table."""
        rows = snapshots.select(*SNAPSHOT_COLUMNS)
        current = self.read()
        if current is not None:
            rows = rows.unionByName(current.select(*SNAPSHOT_COLUMNS))
        merged = rules.current_stock(rows).select(*TABLE_COLUMNS)
        path = versioned.next_version_path(self.spark, self.folder)
        merged.write.parquet(path)
        versioned.write_marker(self.spark, path)
