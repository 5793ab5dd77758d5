"""Shipment reports over ``shipments_fact``: per customer, delivery-time
distribution and dispatches per day by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake import config
from martlake.plans.reports import count_where, restrict_keys
from martlake.plans.star import SHIPMENTS_FACT_SQL


def _status_counts():
    s = F.col("status")
    return [count_where(s == config.PENDING).alias("pending"),
            count_where(s == config.IN_TRANSIT).alias("in_transit"),
            count_where(s == config.DELIVERED).alias("delivered")]


def shipments_by_customer(shipments: DataFrame, keys=None) -> DataFrame:
    """Shipments per status and mean delivery days of delivered ones, per known customer."""
    known = restrict_keys(shipments, "customer_id", keys).filter(F.col("customer_id").isNotNull())
    delivered_days = F.when(F.col("status") == config.DELIVERED, F.col("delivery_time_days"))
    return known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipments"), *_status_counts(),
        F.avg(delivered_days).alias("avg_delivery_days"))


def delivery_time_distribution(shipments: DataFrame) -> DataFrame:
    """Delivered shipments per number of delivery days, with share and cumulative share."""
    delivered = shipments.filter(F.col("status") == config.DELIVERED)
    agg = delivered.groupBy("delivery_time_days").agg(F.count(F.lit(1)).alias("shipments"))
    # One row per distinct number of delivery days (a handful) reaches these windows.
    total = F.sum("shipments").over(Window.partitionBy())
    running = F.sum("shipments").over(
        Window.orderBy(F.col("delivery_time_days").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return agg.select("delivery_time_days", "shipments", (F.col("shipments") / total).alias("share"),
                      (running / total).alias("cumulative_share"))


def shipment_status_by_day(shipments: DataFrame) -> DataFrame:
    """Shipments dispatched per day, split by status as of the fact's as-of time."""
    dated = shipments.filter(F.col("shipment_date_id").isNotNull())
    return dated.groupBy("shipment_date_id").agg(F.count(F.lit(1)).alias("shipments"), *_status_counts())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

_STATUS_SQL = ("count(*) FILTER (WHERE status = 'pending') AS pending, count(*) FILTER (WHERE status = 'in_transit') AS in_transit, "
               "count(*) FILTER (WHERE status = 'delivered') AS delivered")

SHIPMENTS_BY_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS shipments, {_STATUS_SQL},
       avg(CASE WHEN status = 'delivered' THEN delivery_time_days END)::DOUBLE AS avg_delivery_days
FROM ({SHIPMENTS_FACT_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DELIVERY_TIME_DISTRIBUTION_SQL = f"""
WITH a AS (
  SELECT delivery_time_days, count(*) AS shipments FROM ({SHIPMENTS_FACT_SQL})
  WHERE status = 'delivered' GROUP BY delivery_time_days
)
SELECT delivery_time_days, shipments, shipments / sum(shipments) OVER () AS share,
       sum(shipments) OVER (ORDER BY delivery_time_days NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(shipments) OVER ()
           AS cumulative_share
FROM a
"""

SHIPMENT_STATUS_BY_DAY_SQL = f"""
SELECT shipment_date_id, count(*) AS shipments, {_STATUS_SQL}
FROM ({SHIPMENTS_FACT_SQL}) WHERE shipment_date_id IS NOT NULL GROUP BY shipment_date_id
"""
