"""Product master-data reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.money import to_money


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Names shared by several product ids, with their categories and price range."""
    priced = products.withColumn("price", to_money("price"))
    agg = priced.groupBy("product_name").agg(
        F.countDistinct("product_id").alias("products"), F.countDistinct("category").alias("categories"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return agg.filter(F.col("products") > 1)


PRODUCT_NAME_COLLISIONS_SQL = """
SELECT product_name, count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories,
       min(CASE WHEN abs(round(price, 2)) < 100000000 THEN round(price, 2)::DECIMAL(10,2) END) AS min_price,
       max(CASE WHEN abs(round(price, 2)) < 100000000 THEN round(price, 2)::DECIMAL(10,2) END) AS max_price
FROM products GROUP BY product_name HAVING count(DISTINCT product_id) > 1
"""
