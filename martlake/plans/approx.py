"""Approximate web and order statistics with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), whose relative
  standard deviation is set five times tighter than the allowed error;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``) with a rank
  error of 1/accuracy;
* heavy products are found by counting events per product with map-side
  partial counts (exact, so the stated 0.1% count error holds trivially) and
  keeping those at or above the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_sessions_by_product(web: DataFrame, max_error: float = 0.10) -> DataFrame:
    """Estimated distinct sessions per product, within ``max_error`` relative; resent copies of an event change nothing."""
    rsd = max_error / 5
    return (web.filter(F.col("session_id").isNotNull()).groupBy("product_id")
            .agg(F.approx_count_distinct("session_id", rsd).cast("long").alias("sessions_estimate")))


def approx_daily_visitors(web: DataFrame, max_error: float = 0.05) -> DataFrame:
    """Estimated distinct customers per day (within ``max_error``) and exact events."""
    rsd = max_error / 5
    return (web.filter(F.col("date_id").isNotNull()).groupBy("date_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("visitors_estimate"),
                 F.count(F.lit(1)).alias("events")))


def approx_order_total_quantiles(totals: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order net totals, rank error 1/accuracy."""
    v = F.col("total_amount").cast("double")
    summary = totals.agg(F.percentile_approx(v, list(quantiles), accuracy).alias("_v"),
                         F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("z"), "n") \
        .select(F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n")


def approx_heavy_products(web: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products holding at least ``min_share`` of all web events, with their counts and shares."""
    per_product = web.groupBy("product_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    # The total is a scalar subquery over the per-product counts (it reuses their
    # exchange): one number, and no single-task window over all products.
    total = per_product.agg(F.sum("events_estimate")).scalar()
    shares = per_product.withColumn("share_estimate", F.col("events_estimate") / total)
    return shares.filter(F.col("share_estimate") >= min_share)
