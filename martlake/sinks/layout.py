"""Fact layout in place of secondary indexes.

Facts are written partitioned by ``month_id`` (yyyyMM of the fact's date key),
so a filter on the month prunes whole folders, and rows are range-partitioned
and sorted by the indexed keys inside each month, so Parquet min/max
statistics let a lookup by customer or product skip most row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.keys import month_id_of


def clustered(df: DataFrame, date_col: str, keys: Sequence[str]) -> DataFrame:
    """The fact with ``month_id`` added, range-partitioned and sorted for writing.

    Range partitioning on (month_id, keys...) gives each task one contiguous key
    range, so each month is written as a few large files ordered by the keys;
    adaptive execution sizes the partitions from the data.
    """
    with_month = df.withColumn("month_id", month_id_of(date_col))
    order = ["month_id", *keys]
    return with_month.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, date_col: str, keys: Sequence[str]) -> None:
    """Writes the fact into a new folder, partitioned by month and sorted by ``keys``."""
    clustered(df, date_col, keys).write.mode("errorifexists").partitionBy("month_id").parquet(path)


def _clustered_sales_fact_sql() -> str:
    from martlake.plans.star import SALES_FACT_SQL

    return f"SELECT *, (date_id // 100)::INTEGER AS month_id FROM ({SALES_FACT_SQL})"


# Reference SQL (DuckDB): sales_fact with its month partition column.
CLUSTERED_SALES_FACT_SQL = _clustered_sales_fact_sql()
