"""Web-activity reports: per customer, per product, sessions, funnel, cart
abandonment, purchases without orders and daily activity.

Sessions are the labels given in the log, not derived from time gaps; events
are counted once per ``web_log_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.keys import date_key, epoch_micros
from martlake.operators.rules import distinct_events
from martlake.plans.reports import count_where, restrict_keys
from martlake.plans.star import WEB_ACTIVITY_FACT_SQL

_FUNNEL = ["view", "add_to_cart", "purchase"]


def web_by_customer(web: DataFrame, keys=None) -> DataFrame:
    """Events, distinct sessions and products, and first/last active day per customer."""
    return restrict_keys(web, "customer_id", keys).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("product_id").alias("products"),
        F.min("date_id").alias("first_date_id"), F.max("date_id").alias("last_date_id"))


def web_by_product(web: DataFrame, keys=None) -> DataFrame:
    """Events of each action (exact, case-sensitive) and distinct customers per product."""
    a = F.col("action")
    return restrict_keys(web, "product_id", keys).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[count_where(a == name).alias(name) for name in config.WEB_ACTIONS],
        F.countDistinct("customer_id").alias("customers"))


def session_summary(web_logs: DataFrame) -> DataFrame:
    """One row per labelled session: customers, events, products, purchases, span.

    Distinct counts are computed by Spark's two-phase distinct aggregation,
    which first groups by (session, value), so a huge session is spread over
    many tasks before its final single-row merge.
    """
    events = distinct_events(web_logs).filter(F.col("session_id").isNotNull())
    agg = events.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"), F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("events"), F.countDistinct("product_id").alias("products"),
        count_where(F.col("action") == "purchase").alias("purchases"),
        F.min("view_date").alias("first_event"), F.max("view_date").alias("last_event"))
    return agg.withColumn("duration_minutes", duration_minutes("first_event", "last_event"))


def duration_minutes(first: str, last: str) -> F.Column:
    """Whole minutes from first to last, rounded down."""
    return F.floor((epoch_micros(last) - epoch_micros(first)) / 60_000_000).cast("long")


def web_action_funnel(web: DataFrame) -> DataFrame:
    """Distinct viewers, carters and purchasers per product, and view-to-purchase conversion.

    (product, action, customer) triples are made distinct once, then counted,
    instead of three separate distinct aggregates. Resent copies of an event
    change nothing, so ``web`` may be the raw events.
    """
    a = F.col("action")
    funnel = a.isin(*_FUNNEL)
    triples = web.select("product_id", F.when(funnel, a).alias("_a"),
                         F.when(funnel, F.col("customer_id")).alias("_c")).distinct()
    known = F.col("_c").isNotNull()
    agg = triples.groupBy("product_id").agg(
        count_where(known & (F.col("_a") == "view")).alias("viewers"),
        count_where(known & (F.col("_a") == "add_to_cart")).alias("carters"),
        count_where(known & (F.col("_a") == "purchase")).alias("purchasers"))
    return agg.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("purchasers") / F.col("viewers")))


def cart_abandonment_by_month(web_logs: DataFrame) -> DataFrame:
    """Per month of the session's first event: sessions, cart sessions and abandoned carts.

    Resent copies of an event change none of these, so they are not removed.
    """
    events = web_logs.filter(F.col("session_id").isNotNull())
    sessions = events.groupBy("session_id").agg(
        F.min("view_date").alias("first_event"),
        F.max((F.col("action") == "add_to_cart").cast("int")).alias("_cart"),
        F.max((F.col("action") == "purchase").cast("int")).alias("_bought"))
    dated = sessions.filter(F.col("first_event").isNotNull())
    cart = F.col("_cart") == 1
    agg = dated.groupBy(F.year("first_event").alias("year"), F.month("first_event").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), count_where(cart).alias("cart_sessions"),
        count_where(cart & (F.coalesce(F.col("_bought"), F.lit(0)) == 0)).alias("abandoned"))
    return agg.withColumn("abandonment_rate",
                          F.when(F.col("cart_sessions") > 0, F.col("abandoned") / F.col("cart_sessions")))


def web_purchase_without_order(web: DataFrame, headers: DataFrame) -> DataFrame:
    """Customer-days with web purchase events but no order of that customer that day."""
    purchases = (web.filter((F.col("action") == "purchase") & F.col("date_id").isNotNull())
                 .groupBy("customer_id", "date_id").agg(F.count(F.lit(1)).alias("purchase_events")))
    ordered = (headers.filter(F.col("order_date").isNotNull())
               .select("customer_id", date_key("order_date").alias("date_id")).distinct())
    return purchases.join(ordered, ["customer_id", "date_id"], "left_anti")


def daily_active_web_customers(web: DataFrame) -> DataFrame:
    """Distinct customers and sessions and events per day."""
    dated = web.filter(F.col("date_id").isNotNull())
    return dated.groupBy("date_id").agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

WEB_BY_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT product_id) AS products, min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM ({WEB_ACTIVITY_FACT_SQL}) GROUP BY customer_id
"""

WEB_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS events, count(*) FILTER (WHERE action = 'view') AS view,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart, count(*) FILTER (WHERE action = 'remove_from_cart') AS remove_from_cart,
       count(*) FILTER (WHERE action = 'search') AS search, count(*) FILTER (WHERE action = 'purchase') AS purchase,
       count(DISTINCT customer_id) AS customers
FROM ({WEB_ACTIVITY_FACT_SQL}) GROUP BY product_id
"""

SESSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_logs WHERE session_id IS NOT NULL)
SELECT session_id, min(customer_id) AS customer_id, count(DISTINCT customer_id) AS customers,
       count(*) AS events, count(DISTINCT product_id) AS products, count(*) FILTER (WHERE action = 'purchase') AS purchases,
       min(view_date) AS first_event, max(view_date) AS last_event,
       floor(date_diff('second', min(view_date), max(view_date)) / 60)::BIGINT AS duration_minutes
FROM e GROUP BY session_id
"""

WEB_ACTION_FUNNEL_SQL = f"""
SELECT product_id,
       count(DISTINCT CASE WHEN action = 'view' THEN customer_id END) AS viewers,
       count(DISTINCT CASE WHEN action = 'add_to_cart' THEN customer_id END) AS carters,
       count(DISTINCT CASE WHEN action = 'purchase' THEN customer_id END) AS purchasers,
       CASE WHEN count(DISTINCT CASE WHEN action = 'view' THEN customer_id END) > 0
            THEN count(DISTINCT CASE WHEN action = 'purchase' THEN customer_id END)
                 / count(DISTINCT CASE WHEN action = 'view' THEN customer_id END) END AS conversion
FROM ({WEB_ACTIVITY_FACT_SQL}) GROUP BY product_id
"""

CART_ABANDONMENT_BY_MONTH_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_logs WHERE session_id IS NOT NULL),
s AS (
  SELECT session_id, min(view_date) AS first_event, bool_or(action = 'add_to_cart') AS cart,
         bool_or(action = 'purchase') AS bought
  FROM e GROUP BY session_id
)
SELECT year(first_event)::INTEGER AS year, month(first_event)::INTEGER AS month, count(*) AS sessions,
       count(*) FILTER (WHERE cart) AS cart_sessions, count(*) FILTER (WHERE cart AND NOT coalesce(bought, false)) AS abandoned,
       CASE WHEN count(*) FILTER (WHERE cart) > 0 THEN count(*) FILTER (WHERE cart AND NOT coalesce(bought, false)) / count(*) FILTER (WHERE cart) END
           AS abandonment_rate
FROM s WHERE first_event IS NOT NULL GROUP BY ALL
"""

WEB_PURCHASE_WITHOUT_ORDER_SQL = f"""
SELECT customer_id, date_id, count(*) AS purchase_events
FROM ({WEB_ACTIVITY_FACT_SQL}) w
WHERE action = 'purchase' AND date_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_date IS NOT NULL AND h.customer_id = w.customer_id
                  AND (year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date)) = w.date_id)
GROUP BY ALL
"""

DAILY_ACTIVE_WEB_CUSTOMERS_SQL = f"""
SELECT date_id, count(DISTINCT customer_id) AS customers, count(DISTINCT session_id) AS sessions,
       count(*) AS events
FROM ({WEB_ACTIVITY_FACT_SQL}) WHERE date_id IS NOT NULL GROUP BY date_id
"""

DENSE_ROW_IDS_SQL = """
WITH e AS (SELECT DISTINCT web_log_id, view_date FROM web_logs)
SELECT web_log_id, row_number() OVER (ORDER BY view_date ASC NULLS LAST, web_log_id ASC) AS row_number FROM e
"""
