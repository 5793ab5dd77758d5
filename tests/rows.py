"""Small input tables built in tests, with the declared raw schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martlake.schemas import INPUT_SPECS


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, INPUT_SPECS[name].schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def raw_set(spark: SparkSession, **overrides: list[tuple]) -> dict[str, DataFrame]:
    """A small, clean set of the eight raw tables; keyword arguments replace tables' rows."""
    # Names, e-mail addresses and stores below are made up for the tests.
    base = {
        "customers": [(1, "Asha Rao", "asha.1@example.com", "Mumbai", d("2023-01-05"), "new"),
                      (2, "Ravi Iyer", "ravi.2@example.com", "Delhi", d("2024-02-01"), "returning")],
        "stores": [(1, "Rao Traders", "Mumbai", "West", d("2020-03-01"))],
        "products": [(1, "Laptop", "Electronics", 800.0), (2, "Mouse", "Electronics", 200.0)],
        "order_headers": [(10, 1, 1, ts("2025-06-01 09:00:00"), "POS", "cash", 0.0),
                          (11, 2, None, ts("2025-06-28 00:00:00"), "Online", "card", 75.5)],
        "order_items": [(100, 10, 1, 2), (101, 11, 2, 1)],
        "inventory": [(1000, 1, 1, 5, 20, ts("2025-05-02 10:00:00")),
                      (1001, 1, 2, 50, 20, ts("2025-05-03 10:00:00"))],
        "shipments": [(500, 11, 0, 3)],
        "web_logs": [(1, 1, 1, ts("2025-01-02 10:00:00"), "view", "session_1_0")],
    }
    base.update(overrides)
    return {n: table(spark, n, rows) for n, rows in base.items()}
