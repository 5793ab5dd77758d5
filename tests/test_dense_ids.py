"""Dense ids against a brute-force numbering, with ties, NULLs and skewed keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.operators.relational import dense_ids, fan_out


def test_dense_ids_match_a_sorted_numbering(spark):
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(1, 400):
        # a third of the rows share one timestamp, some have none
        when = None if i % 37 == 0 else (base if i % 3 == 0 else base + dt.timedelta(minutes=i % 50))
        rows.append((i * 7 % 1009, when))
    schema = T.StructType([T.StructField("web_log_id", T.LongType()), T.StructField("view_date", T.TimestampNTZType())])
    df = spark.createDataFrame(rows, schema)
    out = dense_ids(df, [F.col("view_date").asc_nulls_last(), F.col("web_log_id").asc()], "row_number",
                    partitions=5)
    got = {r["web_log_id"]: r["row_number"] for r in out.collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or base, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_fan_out_skips_empty_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, -1), (4, 1)], "k long, n int")
    got = sorted((r["k"], r["pos"]) for r in fan_out(df, "n", "pos").collect())
    assert got == [(1, 0), (1, 1), (1, 2), (4, 0)]
