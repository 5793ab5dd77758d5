"""What web sessions lead to: orders credited to sessions, and the time from a view to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from martlake.functions.keys import epoch_micros
from martlake.operators.rules import online_orders


def attribute_online_orders(headers: DataFrame, items: DataFrame, web_logs: DataFrame) -> DataFrame:
    """Credits each dated online order to the session of its customer's latest event at or before it.

    The latest event is looked for within the order's day first and then among the last events of earlier days, so a
    task never sorts more than one customer's single day, or one row for each of its days. Of equally late events the
    largest id decides. ``product_seen`` tells whether the customer had come across a product of the order in that
    session by then. Orders without an earlier event keep a row with NULLs and false.
    """
    events = web_logs.filter("session_id is not null and view_date is not null")
    orders = online_orders(headers).filter("order_date is not null").select("order_id", "customer_id", "order_date")
    event = F.struct("view_date", "web_log_id", "session_id")
    no_event = F.lit(None).cast(events.select(event.alias("event")).schema["event"].dataType)
    # Events sort before orders of the same moment, so that those count as before them.
    both = events.select("customer_id", F.col("view_date").alias("at"), F.lit(0).alias("kind"), event.alias("event"),
                         F.lit(None).cast("long").alias("order_id")) \
        .unionByName(orders.select("customer_id", F.col("order_date").alias("at"), F.lit(1).alias("kind"),
                                   no_event.alias("event"), "order_id")) \
        .withColumn("day", F.to_date("at"))
    within = Window.partitionBy("customer_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    same_day = both.withColumn("event", F.max("event").over(within)).filter("kind = 1") \
        .select("order_id", "customer_id", "day", F.col("at").alias("order_date"), "event")
    days = both.groupBy("customer_id", "day").agg(F.max("event").alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.withColumn("last", F.max("last").over(earlier))
    credited = same_day.join(before, ["customer_id", "day"]) \
        .withColumn("event", F.coalesce("event", "last")) \
        .select("order_id", "customer_id", "order_date", "event.session_id", F.col("event.view_date").alias("last_event"))
    seen = events.groupBy("customer_id", "session_id", "product_id").agg(F.min("view_date").alias("first_seen"))
    bought = credited.join(items.select("order_id", "product_id").distinct(), "order_id")
    known = bought.join(seen, ["customer_id", "session_id", "product_id"]).filter("first_seen <= order_date") \
        .select("order_id").distinct().withColumn("product_seen", F.lit(True))
    return credited.join(known, "order_id", "left").select(
        "order_id", "customer_id", "session_id", "last_event",
        ((epoch_micros("order_date") - epoch_micros("last_event")) / 3_600_000_000).alias("hours_before"),
        F.coalesce("product_seen", F.lit(False)).alias("product_seen"))


def product_view_to_purchase_lag(web_logs: DataFrame) -> DataFrame:
    """Per product, the number of lags from a first view to the first purchase after it, and their exact median in minutes.

    A lag belongs to a session, customer and product. The median is found from counts: first the minutes that hold the
    middle ranks, then the lags within those minutes. So a product with a large share of all lags is never gathered in
    one task, and repeated events change nothing.
    """
    events = web_logs.filter("session_id is not null and view_date is not null")
    visit = ["session_id", "customer_id", "product_id"]
    views = events.filter("action = 'view'").groupBy(*visit).agg(F.min("view_date").alias("viewed"))
    lags = events.filter("action = 'purchase'").join(views, visit).filter("view_date >= viewed") \
        .groupBy(*visit).agg(F.min(epoch_micros("view_date") - epoch_micros("viewed")).alias("lag")) \
        .groupBy("product_id", "lag").agg(F.count(F.lit(1)).alias("n")).withColumn("minute", F.floor(F.col("lag") / 60_000_000))
    per_minute = lags.groupBy("product_id", "minute").agg(F.sum("n").alias("n"))
    product = Window.partitionBy("product_id")
    minutes = per_minute.withColumn("upto", F.sum("n").over(product.orderBy("minute"))) \
        .withColumn("lags", F.sum("n").over(product)) \
        .select("product_id", "minute", "lags", (F.col("upto") - F.col("n")).alias("before"),
                F.floor((F.col("lags") + 1) / 2).alias("low"), F.floor(F.col("lags") / 2 + 1).alias("high")) \
        .withColumn("end", F.lead("before", 1).over(product.orderBy("minute"))) \
        .filter("low > before and low <= coalesce(end, lags) or high > before and high <= coalesce(end, lags)")
    upto = F.sum("n").over(Window.partitionBy("product_id", "minute").orderBy("lag")) + F.col("before")
    ranked = lags.join(minutes, ["product_id", "minute"]).withColumn("upto", upto)
    holds = lambda rank: (F.col(rank) <= F.col("upto")) & (F.col(rank) > F.col("upto") - F.col("n"))
    return ranked.groupBy("product_id", "lags").agg(
        ((F.max(F.when(holds("low"), F.col("lag"))) + F.max(F.when(holds("high"), F.col("lag")))) / 120_000_000).alias("median_lag_minutes"))


# Reference SQL (DuckDB).
ATTRIBUTED_ORDERS_SQL = """
WITH e AS (SELECT DISTINCT web_log_id, customer_id, product_id, view_date, session_id FROM web_logs
           WHERE session_id IS NOT NULL AND view_date IS NOT NULL),
c AS (SELECT h.order_id, h.customer_id, h.order_date, e.session_id, e.view_date FROM order_headers h
      LEFT JOIN e ON e.customer_id = h.customer_id AND e.view_date <= h.order_date
      WHERE h.channel = 'Online' AND h.order_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY h.order_id ORDER BY e.view_date DESC NULLS LAST, e.web_log_id DESC) = 1)
SELECT order_id, customer_id, session_id, view_date AS last_event,
       (epoch_us(order_date) - epoch_us(view_date)) / 3600000000 AS hours_before,
       EXISTS (SELECT 1 FROM e JOIN order_items i ON i.product_id = e.product_id WHERE i.order_id = c.order_id
               AND e.customer_id = c.customer_id AND e.session_id = c.session_id AND e.view_date <= c.order_date) AS product_seen
FROM c
"""

VIEW_TO_PURCHASE_LAG_SQL = """
WITH v AS (SELECT session_id, customer_id, product_id, min(view_date) AS viewed FROM web_logs
           WHERE action = 'view' AND session_id IS NOT NULL GROUP BY ALL),
lags AS (SELECT product_id, (epoch_us(min(p.view_date)) - epoch_us(any_value(viewed))) / 60000000 AS lag
         FROM v JOIN web_logs p USING (session_id, customer_id, product_id)
         WHERE p.action = 'purchase' AND p.view_date >= viewed GROUP BY session_id, customer_id, product_id)
SELECT product_id, count(*) AS lags, median(lag) AS median_lag_minutes FROM lags GROUP BY product_id
"""
