"""The streaming jobs.

Each job reads its input folder as a stream, keeps its result current with
Spark's fault-tolerant state (deduplication keys and running aggregates live
in the checkpoint's state store), and writes to a sink that replays cleanly:
the file sink's commit log for appends, ``KeyedTable`` for upserts. Results
are exact whatever the micro-batch boundaries, late arrival or restarts,
because no step drops rows by watermark and every stateful step is keyed.

Distinct counts, which streaming aggregation does not support directly, are
counted as rows of a deduplicated branch: deduplicating on (group, value)
and then counting gives the number of distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.keys import date_key, hour_start
from martlake.operators import rules
from martlake.plans.web import duration_minutes
from martlake.streaming.keyed_table import KeyedTable
from martlake.streaming.sources import BATCH_BYTES, run_until_caught_up, table_stream

WEB_FACT_COLUMNS = ["web_activity_id", "date_id", "customer_id", "product_id", "action", "session_id"]


def stream_web_activity(spark: SparkSession, source: str, out: str, checkpoint: str,
                        glob: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Appends each new web event to ``web_activity_fact`` once, however often it is resent."""
    events = table_stream(spark, source, "web_logs", glob, batch_bytes)
    fact = events.dropDuplicates(["web_log_id"]).select(
        F.col("web_log_id").alias("web_activity_id"), date_key("view_date").alias("date_id"),
        "customer_id", "product_id", "action", "session_id")
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)
    return spark.read.parquet(out).select(*WEB_FACT_COLUMNS)


def _upsert(events_agg: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    writer = (events_agg.writeStream.outputMode("update").foreachBatch(table.upsert_batch)
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def stream_hourly_product_actions(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  glob: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per (product, hour, action): distinct events and customers, late events included."""
    dated = (table_stream(spark, source, "web_logs", glob, batch_bytes).filter(F.col("view_date").isNotNull())
             .withColumn("hour_start", hour_start("view_date")))
    keys = ["product_id", "hour_start", "action"]
    events = dated.dropDuplicates(["web_log_id"]).select(*keys, F.lit(1).alias("_e"), F.lit(0).alias("_c"))
    customers = (dated.dropDuplicates([*keys, "customer_id"])
                 .select(*keys, F.lit(0).alias("_e"), F.col("customer_id").isNotNull().cast("int").alias("_c")))
    counts = events.unionByName(customers).groupBy(*keys).agg(
        F.sum("_e").cast("long").alias("events"), F.sum("_c").cast("long").alias("customers"))
    table = KeyedTable(spark, out, keys)
    _upsert(counts, table, checkpoint)
    return table.read().select(*keys, "events", "customers")


def stream_session_summary(spark: SparkSession, source: str, out: str, checkpoint: str,
                           glob: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The per-session web summary, kept current as events arrive (days late included)."""
    events = table_stream(spark, source, "web_logs", glob, batch_bytes).filter(F.col("session_id").isNotNull())
    null_long = F.lit(None).cast("long")
    by_id = events.dropDuplicates(["web_log_id"]).select(
        "session_id", F.lit("e").alias("_k"), F.col("customer_id").alias("_cust"), null_long.alias("_prod"),
        "action", "view_date")
    by_customer = events.dropDuplicates(["session_id", "customer_id"]).select(
        "session_id", F.lit("c").alias("_k"), F.col("customer_id").alias("_cust"), null_long.alias("_prod"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("timestamp_ntz").alias("view_date"))
    by_product = events.dropDuplicates(["session_id", "product_id"]).select(
        "session_id", F.lit("p").alias("_k"), null_long.alias("_cust"), F.col("product_id").alias("_prod"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("timestamp_ntz").alias("view_date"))
    k = F.col("_k")
    summary = by_id.unionByName(by_customer).unionByName(by_product).groupBy("session_id").agg(
        F.min(F.when(k == "e", F.col("_cust"))).alias("customer_id"),
        F.count_if((k == "c") & F.col("_cust").isNotNull()).cast("long").alias("customers"),
        F.count_if(k == "e").cast("long").alias("events"),
        F.count_if((k == "p") & F.col("_prod").isNotNull()).cast("long").alias("products"),
        F.count_if((k == "e") & (F.col("action") == "purchase")).cast("long").alias("purchases"),
        F.min("view_date").alias("first_event"), F.max("view_date").alias("last_event"))
    table = KeyedTable(spark, out, ["session_id"])
    _upsert(summary, table, checkpoint)
    return table.read().withColumn("duration_minutes", duration_minutes("first_event", "last_event")).select(
        "session_id", "customer_id", "customers", "events", "products", "purchases", "first_event",
        "last_event", "duration_minutes")


def stream_order_totals(spark: SparkSession, source: str, headers: DataFrame, products: DataFrame,
                        out: str, checkpoint: str, glob: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Order totals over all lines received so far; resent lines and unknown orders add nothing.

    The stream keeps only per-order line counts and gross sums in its state; each
    micro-batch joins just the (small) product prices. The order headers, a
    large table, are joined once when the totals are read, which also drops
    lines of unknown orders and applies each order's discount.
    """
    lines = table_stream(spark, source, "order_items", glob, batch_bytes).dropDuplicates(["order_item_id"])
    priced = rules.price_lookup(lines, products).withColumn(
        "line_amount", rules.line_amount(F.col("quantity"), F.col("unit_price")))
    sums = priced.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_amount").alias("gross"))
    table = KeyedTable(spark, out, ["order_id"])
    _upsert(sums, table, checkpoint)
    known = table.read().join(headers.select("order_id", "discount"), "order_id")
    return rules.net_totals(known).select("order_id", "line_count", "gross", "discount", "total_amount")


def stream_current_stock(spark: SparkSession, source: str, out: str, checkpoint: str,
                         glob: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The newest snapshot per (store, product), merged batch by batch; older arrivals lose."""
    snapshots = table_stream(spark, source, "inventory", glob, batch_bytes)
    latest = snapshots.groupBy("store_id", "product_id").agg(
        F.max(F.struct("last_updated", "inventory_id", "quantity_on_hand", "reorder_level")).alias("s"))
    flat = latest.select("store_id", "product_id", "s.inventory_id", "s.quantity_on_hand", "s.reorder_level",
                         "s.last_updated")
    table = KeyedTable(spark, out, ["store_id", "product_id"])
    _upsert(flat, table, checkpoint)
    current = table.read()
    return current.select(
        "store_id", "product_id", "inventory_id", "quantity_on_hand", "reorder_level", "last_updated",
        rules.stock_status(F.col("quantity_on_hand"), F.col("reorder_level")).alias("stock_status"))


__all__ = ["stream_web_activity", "stream_hourly_product_actions", "stream_session_summary",
           "stream_order_totals", "stream_current_stock"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each stream holds once it has read its whole
# input, whatever the batch boundaries.
# ---------------------------------------------------------------------------

HOURLY_PRODUCT_ACTIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_logs WHERE view_date IS NOT NULL)
SELECT product_id, date_trunc('hour', view_date) AS hour_start, action,
       count(DISTINCT web_log_id) AS events, count(DISTINCT customer_id) AS customers
FROM e GROUP BY ALL
"""


def _streamed_order_totals_sql() -> str:
    from martlake.plans.orders import ORDER_LINE_AMOUNTS_SQL

    return f"""
WITH g AS (
  SELECT order_id, count(*) AS line_count, coalesce(sum(line_amount), 0)::DECIMAL(18,2) AS gross
  FROM ({ORDER_LINE_AMOUNTS_SQL}) GROUP BY order_id
), t AS (
  SELECT g.order_id, g.line_count, g.gross,
         CASE WHEN abs(round(h.discount, 2)) < 100000000 THEN round(h.discount, 2)::DECIMAL(10,2) END AS discount
  FROM g JOIN order_headers h USING (order_id)
)
SELECT order_id, line_count, gross, discount,
       greatest(0, gross - coalesce(discount, 0))::DECIMAL(18,2) AS total_amount
FROM t
"""


STREAMED_ORDER_TOTALS_SQL = _streamed_order_totals_sql()
