"""Order reports: line amounts, net totals, channel and payment mix, the zero
floor, monthly reconciliation, order gaps, early orders and the hourly profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.keys import DAY_MICROS, date_key, epoch_micros, from_epoch_micros
from martlake.operators import rules
from martlake.plans.star import DIM_CUSTOMERS_SQL, DISTINCT_LINES_SQL, _money_sql



def order_totals_full(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order header with line_count, gross, discount (money) and total_amount."""
    return rules.order_net_total(headers, rules.order_gross_total(rules.order_line_amounts(items, products)))


def channel_payment_mix(totals: DataFrame) -> DataFrame:
    """Orders, discounted orders, discounts and net sales per (channel, payment_method)."""
    return totals.groupBy("channel", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("discount") > 0).cast("long").alias("discounted"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast("decimal(18,2)").alias("discount_total"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("net_total"))


def discount_floor_orders(totals: DataFrame) -> DataFrame:
    """Orders whose discount meets or exceeds their gross, so the total is floored at zero."""
    floored = totals.filter((F.col("discount") > 0) & (F.col("discount") >= F.col("gross")))
    return floored.select(
        "order_id", "gross", "discount", "total_amount",
        (F.col("discount") - F.col("gross")).cast("decimal(18,2)").alias("excess"))


def monthly_revenue_reconciliation(totals: DataFrame) -> DataFrame:
    """Per order month: gross, discounts, net, and what the zero floor adds back."""
    discount = F.coalesce(F.col("discount"), F.lit(0))
    dated = totals.filter(F.col("order_date").isNotNull())
    agg = dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross").cast("decimal(18,2)").alias("gross"),
        F.sum(discount).cast("decimal(18,2)").alias("discount"),
        F.sum("total_amount").cast("decimal(18,2)").alias("net"),
        F.count_if(F.col("gross") - discount < 0).cast("long").alias("floored_orders"))
    return agg.select("year", "month", "orders", "gross", "discount", "net",
                      (F.col("net") - (F.col("gross") - F.col("discount"))).cast("decimal(18,2)")
                      .alias("floor_added"), "floored_orders")


def customer_order_gaps(headers: DataFrame) -> DataFrame:
    """Per customer with two or more dated orders: mean and longest gap in days.

    Consecutive gaps are found in two exact steps so that no customer's whole
    history is sorted in one task: first within each (customer, day), then
    between the days of a customer, which is at most one row per active day.
    """
    dated = headers.filter(F.col("order_date").isNotNull()).select(
        "customer_id", F.to_date("order_date").alias("_day"), epoch_micros("order_date").alias("_t"))
    w_day = Window.partitionBy("customer_id", "_day").orderBy("_t")
    in_day = dated.withColumn("_gap", F.col("_t") - F.lag("_t").over(w_day))
    per_day = in_day.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.max("_gap").alias("_gap_in"))
    w_cust = Window.partitionBy("customer_id").orderBy("_day")
    across = per_day.withColumn("_gap_across", F.col("_first") - F.lag("_last").over(w_cust))
    agg = across.groupBy("customer_id").agg(
        F.sum("_n").alias("orders"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.greatest(F.max("_gap_in"), F.max("_gap_across")).alias("_max_gap"))
    repeat = agg.filter(F.col("orders") >= 2)
    return repeat.select(
        "customer_id", F.col("orders").cast("long").alias("orders"),
        from_epoch_micros(F.col("_first")).alias("first_order"),
        from_epoch_micros(F.col("_last")).alias("last_order"),
        ((F.col("_last") - F.col("_first")) / (F.col("orders") - 1) / DAY_MICROS).alias("mean_gap_days"),
        (F.col("_max_gap") / DAY_MICROS).alias("max_gap_days"))


def orders_before_registration(headers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Dated orders placed on a day before their (known) customer registered."""
    reg = dim_customers.select("customer_id", "registration_date")
    joined = headers.filter(F.col("order_date").isNotNull()).join(reg, "customer_id")
    early = joined.filter(F.to_date("order_date") < F.col("registration_date"))
    return early.select("order_id", "customer_id", "order_date", "registration_date")


def hourly_order_profile(headers: DataFrame) -> DataFrame:
    """Dated orders per channel and hour of day, with the hour's share of the channel."""
    dated = headers.filter(F.col("order_date").isNotNull())
    agg = dated.groupBy("channel", F.hour("order_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"))
    # At most 24 rows per channel reach this window.
    w = Window.partitionBy("channel")
    return agg.withColumn("share", F.col("orders") / F.sum("orders").over(w))


def repeat_purchase_rate(headers: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per first-order month: customers, and how many ordered again within 30, 60 and 90 days.

    The second order is the customer's second-earliest dated order (an order
    at the same moment as the first counts, with a gap of 0). It is found with
    two aggregations and a join on the customer, never by sorting a
    customer's orders in one task.
    """
    dated = headers.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", epoch_micros("order_date").alias("_t"))
    firsts = dated.groupBy("customer_id").agg(F.min("_t").alias("_first"))
    per_customer = dated.join(firsts, "customer_id").groupBy("customer_id").agg(
        F.first("_first").alias("_first"),
        F.count_if(F.col("_t") == F.col("_first")).alias("_at_first"),
        F.min(F.when(F.col("_t") > F.col("_first"), F.col("_t"))).alias("_next"))
    second = F.when(F.col("_at_first") >= 2, F.col("_first")).otherwise(F.col("_next"))
    gap_days = (second - F.col("_first")) / DAY_MICROS
    first_ts = from_epoch_micros(F.col("_first"))
    cohorts = per_customer.select(F.year(first_ts).alias("cohort_year"), F.month(first_ts).alias("cohort_month"),
                                  gap_days.alias("_gap"))
    agg = cohorts.groupBy("cohort_year", "cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.col("_gap") <= d).cast("long").alias(f"repeat_{d}") for d in windows])
    return agg.withColumn("repeat_rate", F.col(f"repeat_{windows[-1]}") / F.col("customers"))


def basket_size_distribution(totals: DataFrame) -> DataFrame:
    """Orders per channel and number of lines, with the share of the channel and mean net total."""
    agg = totals.groupBy("channel", "line_count").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("total_amount").cast("double")).alias("avg_total"))
    # At most one row per basket size and channel reaches this window.
    w = Window.partitionBy("channel")
    return agg.withColumn("share", F.col("orders") / F.sum("orders").over(w)).select(
        "channel", "line_count", "orders", "share", "avg_total")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

ORDER_LINE_AMOUNTS_SQL = f"""
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, p.unit_price,
       (l.quantity * p.unit_price)::DECIMAL(18,2) AS line_amount
FROM ({DISTINCT_LINES_SQL}) l
LEFT JOIN (SELECT product_id, {_money_sql('price')} AS unit_price FROM products) p USING (product_id)
"""

ORDER_TOTALS_FULL_SQL = f"""
WITH g AS (
  SELECT order_id, count(*) AS line_count, sum(line_amount) AS gross
  FROM ({ORDER_LINE_AMOUNTS_SQL}) GROUP BY order_id
), t AS (
  SELECT h.*, coalesce(g.line_count, 0)::BIGINT AS line_count,
         coalesce(g.gross, 0)::DECIMAL(18,2) AS gross_amount,
         {_money_sql('h.discount')} AS discount_money
  FROM order_headers h LEFT JOIN g USING (order_id)
)
SELECT order_id, customer_id, store_id, order_date, channel, payment_method,
       line_count, gross_amount AS gross, discount_money AS discount,
       greatest(0, gross_amount - coalesce(discount_money, 0))::DECIMAL(18,2) AS total_amount
FROM t
"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, line_count, gross, discount, total_amount FROM ({ORDER_TOTALS_FULL_SQL})
"""

CHANNEL_PAYMENT_MIX_SQL = f"""
SELECT channel, payment_method, count(*) AS orders, count(*) FILTER (WHERE discount > 0) AS discounted,
       coalesce(sum(discount), 0)::DECIMAL(18,2) AS discount_total,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS net_total
FROM ({ORDER_TOTALS_FULL_SQL}) GROUP BY ALL
"""

DISCOUNT_FLOOR_ORDERS_SQL = f"""
SELECT order_id, gross, discount, total_amount, (discount - gross)::DECIMAL(18,2) AS excess
FROM ({ORDER_TOTALS_SQL}) WHERE discount > 0 AND discount >= gross
"""

MONTHLY_REVENUE_RECONCILIATION_SQL = f"""
WITH a AS (
  SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS orders,
         sum(gross)::DECIMAL(18,2) AS gross, sum(coalesce(discount, 0))::DECIMAL(18,2) AS discount,
         sum(total_amount)::DECIMAL(18,2) AS net,
         count(*) FILTER (WHERE gross - coalesce(discount, 0) < 0) AS floored_orders
  FROM ({ORDER_TOTALS_FULL_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT year, month, orders, gross, discount, net, (net - (gross - discount))::DECIMAL(18,2) AS floor_added,
       floored_orders
FROM a
"""

CUSTOMER_ORDER_GAPS_SQL = """
WITH o AS (
  SELECT customer_id, order_date, epoch(order_date)::BIGINT AS t,
         epoch(order_date)::BIGINT - lag(epoch(order_date)::BIGINT)
             OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM order_headers WHERE order_date IS NOT NULL
)
SELECT customer_id, count(*) AS orders, min(order_date) AS first_order, max(order_date) AS last_order,
       (max(t) - min(t)) / (count(*) - 1) / 86400.0 AS mean_gap_days, max(gap) / 86400.0 AS max_gap_days
FROM o GROUP BY customer_id HAVING count(*) >= 2
"""

ORDERS_BEFORE_REGISTRATION_SQL = f"""
SELECT h.order_id, h.customer_id, h.order_date, c.registration_date
FROM order_headers h JOIN ({DIM_CUSTOMERS_SQL}) c USING (customer_id)
WHERE h.order_date IS NOT NULL AND h.order_date::DATE < c.registration_date
"""

HOURLY_ORDER_PROFILE_SQL = """
WITH a AS (
  SELECT channel, hour(order_date)::INTEGER AS hour, count(*) AS orders, count(DISTINCT customer_id) AS customers
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT channel, hour, orders, customers, orders / sum(orders) OVER (PARTITION BY channel) AS share FROM a
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH o AS (
  SELECT customer_id, epoch(order_date)::BIGINT AS t,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS k
  FROM order_headers WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
), c AS (
  SELECT customer_id, min(t) AS first_t, min(CASE WHEN k = 2 THEN t END) AS second_t FROM o GROUP BY customer_id
), g AS (
  SELECT year(make_timestamp(first_t * 1000000))::INTEGER AS cohort_year,
         month(make_timestamp(first_t * 1000000))::INTEGER AS cohort_month,
         (second_t - first_t) / 86400.0 AS gap FROM c
)
SELECT cohort_year, cohort_month, count(*) AS customers, count(*) FILTER (WHERE gap <= 30) AS repeat_30,
       count(*) FILTER (WHERE gap <= 60) AS repeat_60, count(*) FILTER (WHERE gap <= 90) AS repeat_90,
       count(*) FILTER (WHERE gap <= 90) / count(*) AS repeat_rate
FROM g GROUP BY ALL
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH a AS (
  SELECT channel, line_count, count(*) AS orders, avg(total_amount::DOUBLE) AS avg_total
  FROM ({ORDER_TOTALS_FULL_SQL}) GROUP BY ALL
)
SELECT channel, line_count, orders, orders / sum(orders) OVER (PARTITION BY channel) AS share, avg_total FROM a
"""
