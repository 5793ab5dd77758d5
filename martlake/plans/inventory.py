"""Inventory reports over current stock (the latest snapshot per store and
product): per store, per product, reorder alerts, coverage gaps and sell-through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.keys import date_key
from martlake.plans.reports import count_where, restrict_keys
from martlake.plans.star import CURRENT_STOCK_SQL, DIM_PRODUCTS_SQL, DIM_STORES_SQL, SALES_FACT_SQL

# Keys of one side of the store x product grid that meet in one group.
GRID_BLOCK = 1_000


def _status_counts():
    s = F.col("stock_status")
    return [F.sum("quantity_on_hand").cast("long").alias("units_on_hand"),
            count_where(s == config.OUT_OF_STOCK).alias("out_of_stock"),
            count_where(s == config.LOW_STOCK).alias("low_stock"),
            count_where(s == config.ACTIVE).alias("active")]


def inventory_by_store(stock: DataFrame, dim_stores: DataFrame, keys=None) -> DataFrame:
    """Products, units on hand and products per stock status, per store."""
    agg = restrict_keys(stock, "store_id", keys).groupBy("store_id").agg(F.count(F.lit(1)).alias("products"), *_status_counts())
    names = dim_stores.select("store_id", "store_name")
    return agg.join(names, "store_id", "left").select(
        "store_id", "store_name", "products", "units_on_hand", "out_of_stock", "low_stock", "active")


def inventory_by_product(stock: DataFrame, dim_products: DataFrame, keys=None) -> DataFrame:
    """Stores, units on hand and stores per stock status, per product."""
    agg = restrict_keys(stock, "product_id", keys).groupBy("product_id").agg(F.count(F.lit(1)).alias("stores"), *_status_counts())
    names = dim_products.select("product_id", "product_name")
    return agg.join(names, "product_id", "left").select(
        "product_id", "product_name", "stores", "units_on_hand", "out_of_stock", "low_stock", "active")


def reorder_alerts(stock: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Current store-product pairs that are out of stock or below their reorder level."""
    short = stock.filter(F.col("stock_status").isin(config.OUT_OF_STOCK, config.LOW_STOCK))
    out = (short.join(dim_stores.select("store_id", "store_name"), "store_id", "left")
           .join(dim_products.select("product_id", "product_name"), "product_id", "left"))
    return out.select(
        "store_id", "product_id", "store_name", "product_name", "quantity_on_hand", "reorder_level",
        "stock_status", (F.col("reorder_level") - F.col("quantity_on_hand")).cast("int").alias("shortfall"))


def store_product_grid(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct store_id with every distinct product_id.

    The grid is inherently |stores| × |products| rows. Both key sets are cut into
    blocks, each key is repeated once per block of the other side, and the sides
    are joined on the pair of blocks. So no task holds a whole side, and a group
    makes about ``GRID_BLOCK``² rows.
    """
    s = stores.select("store_id").filter(F.col("store_id").isNotNull()).distinct()
    p = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    s_blocks, p_blocks = (side.count() // GRID_BLOCK + 1 for side in (s, p))
    own = lambda key, blocks: F.pmod(F.xxhash64(key), F.lit(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    s = s.withColumn("_s", own("store_id", s_blocks)).withColumn("_p", each(p_blocks))
    p = p.withColumn("_p", own("product_id", p_blocks)).withColumn("_s", each(s_blocks))
    return s.join(p, ["_s", "_p"]).select("store_id", "product_id")


def inventory_coverage_gaps(stores: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Store-product pairs of known stores and products with no stock row at all.

    Stores that stock every known product have no gap and are left out before pairs are formed.
    """
    known = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    present = inventory.select("store_id", "product_id").distinct()
    complete = present.join(known, "product_id", "left_semi").groupBy("store_id") \
        .agg(F.count(F.lit(1)).alias("stocked")).filter(F.col("stocked") == known.count())
    open_stores = stores.select("store_id").join(complete, "store_id", "left_anti")
    return store_product_grid(open_stores, known).join(present, ["store_id", "product_id"], "left_anti")


def sell_through_by_store_product(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Store units sold against current stock per store and product (online sales excluded)."""
    sold = (sales.filter(F.col("store_id").isNotNull()).groupBy("store_id", "product_id")
            .agg(F.sum("quantity").cast("long").alias("units_sold")))
    on_hand = stock.select("store_id", "product_id", "quantity_on_hand", "stock_status")
    both = sold.join(on_hand, ["store_id", "product_id"], "full_outer")
    q = F.col("quantity_on_hand")
    return both.select(
        "store_id", "product_id", F.coalesce(F.col("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        "quantity_on_hand", "stock_status",
        F.when(q > 0, F.coalesce(F.col("units_sold"), F.lit(0)) / q).alias("sold_to_stock"))


def stock_cover_days(sales: DataFrame, stock: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    """Per current stock row: store units sold in the ``days`` days before ``as_of``
    and how many days the stock on hand lasts at that daily rate (NULL when
    nothing sold or the stock is not positive)."""
    end = date_key(F.lit(as_of.date()))
    start = date_key(F.date_sub(F.lit(as_of.date()), days))
    recent = (sales.filter(F.col("store_id").isNotNull() & (F.col("date_id") >= start) & (F.col("date_id") < end))
              .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold")))
    joined = stock.select("store_id", "product_id", "quantity_on_hand").join(
        recent, ["store_id", "product_id"], "left")
    sold = F.coalesce(F.col("units_sold"), F.lit(0)).cast("long")
    rate = sold / F.lit(float(days))
    return joined.select(
        "store_id", "product_id", "quantity_on_hand", sold.alias("units_sold_30d"),
        rate.alias("daily_units"),
        F.when((sold > 0) & (F.col("quantity_on_hand") > 0), F.col("quantity_on_hand") / rate).alias("cover_days"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

_STATUS_COUNTS_SQL = ("sum(quantity_on_hand)::BIGINT AS units_on_hand, "
                      "count(*) FILTER (WHERE stock_status = 'out_of_stock') AS out_of_stock, "
                      "count(*) FILTER (WHERE stock_status = 'low_stock') AS low_stock, "
                      "count(*) FILTER (WHERE stock_status = 'active') AS active")

INVENTORY_BY_STORE_SQL = f"""
WITH a AS (SELECT store_id, count(*) AS products, {_STATUS_COUNTS_SQL} FROM ({CURRENT_STOCK_SQL}) GROUP BY store_id)
SELECT a.store_id, d.store_name, a.products, a.units_on_hand, a.out_of_stock, a.low_stock, a.active
FROM a LEFT JOIN ({DIM_STORES_SQL}) d USING (store_id)
"""

INVENTORY_BY_PRODUCT_SQL = f"""
WITH a AS (SELECT product_id, count(*) AS stores, {_STATUS_COUNTS_SQL} FROM ({CURRENT_STOCK_SQL}) GROUP BY product_id)
SELECT a.product_id, d.product_name, a.stores, a.units_on_hand, a.out_of_stock, a.low_stock, a.active
FROM a LEFT JOIN ({DIM_PRODUCTS_SQL}) d USING (product_id)
"""

REORDER_ALERTS_SQL = f"""
SELECT c.store_id, c.product_id, s.store_name, p.product_name, c.quantity_on_hand, c.reorder_level,
       c.stock_status, (c.reorder_level - c.quantity_on_hand)::INTEGER AS shortfall
FROM ({CURRENT_STOCK_SQL}) c
LEFT JOIN ({DIM_STORES_SQL}) s USING (store_id)
LEFT JOIN ({DIM_PRODUCTS_SQL}) p USING (product_id)
WHERE c.stock_status IN ('out_of_stock', 'low_stock')
"""

INVENTORY_COVERAGE_GAPS_SQL = """
SELECT s.store_id, p.product_id
FROM (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL) s,
     (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.store_id = s.store_id AND i.product_id = p.product_id)
"""

SELL_THROUGH_BY_STORE_PRODUCT_SQL = f"""
WITH sold AS (
  SELECT store_id, product_id, sum(quantity)::BIGINT AS units_sold
  FROM ({SALES_FACT_SQL}) WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.store_id, c.store_id) AS store_id, coalesce(s.product_id, c.product_id) AS product_id,
       coalesce(s.units_sold, 0)::BIGINT AS units_sold, c.quantity_on_hand, c.stock_status,
       CASE WHEN c.quantity_on_hand > 0 THEN coalesce(s.units_sold, 0) / c.quantity_on_hand END AS sold_to_stock
FROM sold s FULL OUTER JOIN ({CURRENT_STOCK_SQL}) c ON s.store_id = c.store_id AND s.product_id = c.product_id
"""

STOCK_COVER_DAYS_SQL = f"""
WITH sold AS (
  SELECT store_id, product_id, sum(quantity) AS units
  FROM ({SALES_FACT_SQL})
  WHERE store_id IS NOT NULL AND date_id >= 20250601 AND date_id < 20250701 GROUP BY ALL
)
SELECT c.store_id, c.product_id, c.quantity_on_hand, coalesce(s.units, 0)::BIGINT AS units_sold_30d,
       coalesce(s.units, 0) / 30.0 AS daily_units,
       CASE WHEN coalesce(s.units, 0) > 0 AND c.quantity_on_hand > 0
            THEN c.quantity_on_hand / (coalesce(s.units, 0) / 30.0) END AS cover_days
FROM ({CURRENT_STOCK_SQL}) c LEFT JOIN sold s USING (store_id, product_id)
"""
