"""Forecasts the units of each product sold per day.

A product's past is summed into periods as long as the forecast. Its level then
follows the periods by exponential smoothing, with the factor that would have
forecast its own past best. Products with little history lean on what worked for
all products. Weekdays get their share of all products' sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 28
PERIODS = 39  # of the past, three years: what lies before has no weight in any level
# How fast a level follows the last period: at 0 it is the mean of all periods, at 1 the last one alone.
FACTORS = (0.0, 0.1, 0.2, 0.35, 0.6, 1.0)
# The common error counts as much as this many periods of the product's own.
PRIOR_PERIODS = 12.0
# Units added to each weekday before shares are taken, so that few sales don't make up a pattern.
PRIOR_UNITS = 1000.0


def _smoothed(periods: Column, factor: float) -> Column:
    """The level after the last of ``periods``, oldest first, and the summed squared errors of forecasting each by those before it."""
    def follow(state: Column, units: Column) -> Column:
        error, seen = units - state["level"], state["seen"] + 1
        return F.struct((state["level"] + F.greatest(F.lit(factor), 1 / seen) * error).alias("level"),
                        (state["error"] + F.when(seen > 1, error * error).otherwise(0.0)).alias("error"), seen.alias("seen"))

    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("error"), F.lit(0.0).alias("seen"))
    return F.aggregate(periods, start, follow)


def forecast_product_demand(products: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected and actual units of every product on each of the ``DAYS`` days from ``as_of`` on.

    ``sales`` has (product_id, sale_date, quantity). Only sales before ``as_of`` shape the forecast. It is 0 for products
    never sold, and never NULL; a product without an id has no forecast.
    """
    ids = products.select("product_id").filter("product_id is not null").distinct()
    day = F.datediff("sale_date", F.lit(as_of))
    daily = sales.filter((day >= -DAYS * PERIODS) & (day < DAYS)).groupBy("product_id", day.alias("day")) \
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    past = daily.filter("day < 0").withColumn("period", F.floor((-1 - F.col("day")) / DAYS).cast("int"))

    # Periods count back from as_of. The oldest may be incomplete and is left out unless it is the only one.
    oldest = past.agg(F.min("day")).first()[0] or -DAYS
    n_periods = max(-oldest // DAYS, 1)
    sums = past.filter(F.col("period") < n_periods).groupBy("product_id", "period").agg(F.sum("units").alias("units")) \
        .groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("by_period"))
    periods = F.transform(F.sequence(F.lit(n_periods - 1), F.lit(0), F.lit(-1)),
                          lambda i: F.coalesce(F.col("by_period")[i], F.lit(0)).cast("double"))
    fitted = sums.withColumn("periods", periods).select(
        "product_id", F.array(*[_smoothed(F.col("periods"), f) for f in FACTORS]).alias("fits"),
        F.aggregate("periods", F.lit(0.0), lambda a, b: a + b).alias("units"))
    # Errors grow with a product's units, so the common error is one per unit.
    common = fitted.agg(*[F.try_divide(F.sum(F.col("fits")[i]["error"]), F.sum("units")).alias(f"e{i}") for i in range(len(FACTORS))]).first()
    expected = lambda i: F.lit(float(common[i] or 0)) * F.col("units") / n_periods * PRIOR_PERIODS
    best = F.array_min(F.array(*[F.struct((F.col("fits")[i]["error"] + expected(i)).alias("error"), F.lit(i).alias("i"),
                                          F.col("fits")[i]["level"].alias("level")) for i in range(len(FACTORS))]))
    levels = fitted.select("product_id", (best["level"] / DAYS).alias("level"))

    # Complete weeks only, so that each weekday has had as many days; one row for each.
    weeks = max(-oldest // 7, 1)
    of_week = {r.weekday: float(r.units) for r in past.filter(F.col("day") >= -7 * weeks)
               .groupBy(F.pmod("day", F.lit(7)).alias("weekday")).agg(F.sum("units").alias("units")).collect()}
    mean = sum(of_week.values()) / 7
    shares = F.array(*[F.lit((of_week.get(k, 0.0) + PRIOR_UNITS) / (mean + PRIOR_UNITS)) for k in range(7)])

    days = ids.join(levels, "product_id", "left").withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))))
    return days.join(daily.filter("day >= 0"), ["product_id", "day"], "left").select(
        "product_id", F.date_add(F.lit(as_of), F.col("day")).alias("sale_date"),
        (F.coalesce("level", F.lit(0.0)) * F.get(shares, F.col("day") % 7)).alias("forecast"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"))
