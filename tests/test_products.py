"""Generated products: their number, their prices and how they spread over the catalog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from martlake.sources.generate import gen_products

ITEMS = "category string, items array<struct<item_name: string, base_price: double>>"


def test_unpriced_items_cost_no_products(spark):
    catalog = spark.createDataFrame([("A", [("a1", 10.03), ("a2", None), ("a3", 5.0)]), ("B", [("b1", 0.99)]),
                                     ("C", [("c1", None)])], ITEMS)
    n = 3000
    made = gen_products(spark, catalog, n, seed=4)
    assert made.agg(F.count("*"), F.countDistinct("product_id"), F.min("product_id"), F.max("product_id")).first() == (n, n, 1, n)
    found = {r.product_name: r for r in made.groupBy("product_name").agg(
        F.count("*").alias("n"), F.min("price").alias("low"), F.max("price").alias("high")).collect()}
    assert set(found) == {"a1", "a3", "b1"}
    # Categories with a priced item are equally likely, and so are the priced items of one.
    assert abs(found["b1"].n - n / 2) < 150 and abs(found["a1"].n - n / 4) < 150
    bounds = {"a1": ("8.03", "12.03"), "a3": ("4.00", "6.00"), "b1": ("0.80", "1.18")}
    for name, (low, high) in bounds.items():
        assert Decimal(low) <= found[name].low and found[name].high <= Decimal(high)
