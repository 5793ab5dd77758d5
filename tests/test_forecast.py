"""Demand forecasts: accuracy on the given tables, and no look at what comes after."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from martlake import jobs
from martlake.plans.forecast import forecast_product_demand
from tests.rows import d

AS_OF = dt.date(2025, 6, 1)
COLUMNS = "product_id long, sale_date date, quantity int"


def _products(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "product_id long")


def test_forecast_beats_the_plain_mean(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = jobs.forecast_product_demand(spark, root).collect()
    assert len(found) == 28 * len({r.product_id for r in found})
    sales = jobs.sales_fact(spark, root).select("product_id", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("day"), "quantity")
    sums = sales.groupBy("product_id").agg(
        F.sum(F.when((F.col("day") < AS_OF) & (F.col("day") >= AS_OF - dt.timedelta(28)), F.col("quantity"))).alias("before"),
        F.sum(F.when((F.col("day") >= AS_OF) & (F.col("day") < AS_OF + dt.timedelta(28)), F.col("quantity"))).alias("after"))
    plain = {r.product_id: (r.before or 0, r.after or 0) for r in sums.collect()}
    error = lambda of: math.sqrt(sum((of(r) - r.units) ** 2 for r in found) / len(found))
    assert error(lambda r: r.forecast) <= error(lambda r: plain.get(r.product_id, (0, 0))[0] / 28)
    assert sum(r.units for r in found) == sum(plain[p][1] for p in {r.product_id for r in found} if p in plain)


def test_later_sales_change_no_forecast(spark):
    past = [(1, AS_OF - dt.timedelta(i), 2 + i % 3) for i in range(1, 90)] + [(2, d("2025-05-31"), 5), (None, d("2025-05-01"), 1)]
    later = [(1, AS_OF, 100), (1, AS_OF, 50), (3, d("2025-06-28"), 7), (3, d("2025-06-29"), 9), (2, None, 4)]
    runs = [{(r.product_id, r.sale_date): (r.forecast, r.units) for r in forecast_product_demand(
        _products(spark, 1, 2, 3, 3, None), spark.createDataFrame(rows, COLUMNS), AS_OF).collect()} for rows in (past, past + later)]
    assert len(runs[0]) == 3 * 28 and {k: f for k, (f, _) in runs[0].items()} == {k: f for k, (f, _) in runs[1].items()}
    assert {k: u for k, (_, u) in runs[1].items() if u} == {(1, AS_OF): 150, (3, d("2025-06-28")): 7}
    assert runs[0][3, AS_OF][0] == 0 and 2.5 < runs[0][1, AS_OF][0] < 3.5


def test_levels_follow_lasting_changes(spark):
    # Every product sells 10 a day, and from 16 weeks before the forecast 40.
    rows = [(p, AS_OF - dt.timedelta(i), 40 if i <= 112 else 10) for p in range(1, 6) for i in range(1, 337)]
    found = forecast_product_demand(_products(spark, *range(1, 6)), spark.createDataFrame(rows, COLUMNS), AS_OF).collect()
    assert all(38 <= r.forecast <= 42 for r in found)


def test_no_sales_at_all(spark):
    for rows in ([], [(1, d("2025-05-20"), 0), (1, d("2025-05-21"), None)]):
        found = forecast_product_demand(_products(spark, 1), spark.createDataFrame(rows, COLUMNS), AS_OF).collect()
        assert [(r.forecast, r.units) for r in found] == [(0.0, 0)] * 28
