"""The product catalog: a nested table of categories and their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.money import to_money


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One row per catalog item with category and item positions and category size.

    category_index ranks categories by name in code-point order; item_index is
    the 1-based position within the category's list. Empty or NULL lists give
    no rows. The catalog is one row per category, so ranking its categories in
    one window is bounded by the number of categories.
    """
    ranked = catalog.withColumn("category_index", F.dense_rank().over(Window.orderBy("category")).cast("int"))
    items = ranked.select("category", "category_index", F.size("items").cast("int").alias("category_size"),
                          F.posexplode("items").alias("pos", "item"))
    return items.select(
        "category", "category_index", (F.col("pos") + 1).cast("int").alias("item_index"),
        F.col("item.item_name").alias("item_name"), to_money("item.base_price").alias("base_price"),
        "category_size")


CATALOG_ITEMS_SQL = """
WITH c AS (SELECT category, items, dense_rank() OVER (ORDER BY category COLLATE "C")::INTEGER AS category_index
           FROM product_catalog),
e AS (SELECT category, category_index, len(items)::INTEGER AS category_size,
             unnest(items) AS item, unnest(generate_series(1, len(items))) AS item_index FROM c)
SELECT category, category_index, item_index::INTEGER AS item_index, item.item_name AS item_name,
       CASE WHEN abs(round(item.base_price, 2)) < 100000000 THEN round(item.base_price, 2)::DECIMAL(10,2) END
           AS base_price, category_size
FROM e
"""
