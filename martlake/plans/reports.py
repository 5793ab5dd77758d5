"""Shared aggregation helpers for reports over the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def year_of_key(key: str = "date_id") -> Column:
    return F.floor(F.col(key) / 10000).cast("int")


def month_of_key(key: str = "date_id") -> Column:
    return (F.floor(F.col(key) / 100) % 100).cast("int")


def quarter_of_key(key: str = "date_id") -> Column:
    return (F.floor((month_of_key(key) - 1) / 3) + 1).cast("int")


def revenue_sum(c: str = "revenue") -> Column:
    """Sum of non-NULL money as DECIMAL(18,2), 0.00 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def restrict_keys(df: DataFrame, column: str, keys=None) -> DataFrame:
    """Rows whose ``column`` is among ``keys``: a list becomes an ``IN`` filter that
    reaches the Parquet scan (and row-group statistics of a key-sorted layout);
    a DataFrame of keys becomes a left-semi join. ``None`` keeps every row."""
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(column)).distinct(), column, "left_semi")
    return df.filter(F.col(column).isin(list(keys)))


def restrict_dates(df: DataFrame, date_from: int | None = None, date_to: int | None = None,
                   key: str = "date_id") -> DataFrame:
    """Rows with ``date_from <= key <= date_to`` (yyyyMMdd). On a fact laid out by
    month the matching ``month_id`` bounds are added too, so whole month
    folders are skipped: Spark cannot infer them from the date key by itself."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(key) >= date_from)
    if date_to is not None:
        cond = cond & (F.col(key) <= date_to)
    if "month_id" in df.columns:
        if date_from is not None:
            cond = cond & (F.col("month_id") >= date_from // 100)
        if date_to is not None:
            cond = cond & (F.col("month_id") <= date_to // 100)
    return df.filter(cond)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, spread_col: str, rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order).

    A single window over a large group would sort it in one task. Each group is
    first split into ``buckets`` sub-groups by a hash of ``spread_col``, the top
    k of every sub-group are kept, and only those candidates (at most
    k × buckets per group) are ranked together. The global top k of a group is
    always among its sub-groups' top k, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    candidates = staged.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (candidates.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .filter(F.col(rank_col) <= k).drop("_bucket", "_r"))
