"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of an order that one task pairs with others; larger orders are cut into blocks, and each two blocks paired.
BLOCK = 1000


def products_bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products held together by an order, with support, confidence both ways and lift.

    An order holds a product if it has a line of it with a quantity above 0; repeated lines don't matter. No order's
    pairs are formed in one task if it holds more than ``block`` products.
    """
    held = items.filter("quantity > 0 and order_id is not null and product_id is not null") \
        .select("order_id", "product_id").distinct()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = held.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    first = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("low"), F.col("other").alias("high"))
    second = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("other").alias("low"), F.col("own").alias("high"))
    pairs = first.join(second, ["order_id", "low", "high"]).filter("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("order_id").alias("total"))  # one row
    a = orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    together = F.col("orders_together")
    return pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", (together / F.col("n_a")).alias("confidence_ab"),
        (together / F.col("n_b")).alias("confidence_ba"),
        (together * F.col("total").cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


# Reference SQL (DuckDB).
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE quantity > 0),
n AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, orders_together / na.n AS confidence_ab, orders_together / nb.n AS confidence_ba,
       orders_together * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (na.n::DOUBLE * nb.n) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
