"""Sales reports over ``sales_fact``: by day, month and category, quarter and
store, customer, product and customer type, top products and cohorts.

Calendar parts come from the yyyyMMdd key by arithmetic, so no report joins
the calendar. Dimension attributes are joined after aggregation, when the
result is at most one row per dimension member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.plans.reports import (month_of_key, quarter_of_key, restrict_dates, restrict_keys, revenue_sum,
                                    top_k_per_group, year_of_key)
from martlake.plans.star import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, DIM_STORES_SQL, SALES_FACT_SQL


def _measures():
    return [F.countDistinct("order_id").alias("orders"),
            F.sum("quantity").cast("long").alias("units"),
            revenue_sum().alias("revenue")]


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue per day with sales."""
    return sales.groupBy("date_id").agg(*_measures())


GRAINS = {
    "day": lambda: [F.col("date_id")],
    "month": lambda: [year_of_key().alias("year"), month_of_key().alias("month")],
    "quarter": lambda: [year_of_key().alias("year"), quarter_of_key().alias("quarter")],
    "year": lambda: [year_of_key().alias("year")],
}


def sales_by_date(sales: DataFrame, dimensions: dict[str, DataFrame] | None = None, grain: str = "day",
                  by: tuple[str, ...] = (), date_from: int | None = None, date_to: int | None = None) -> DataFrame:
    """Orders, units and revenue per day, month, quarter or year, optionally split by
    dimension columns (``by``, taken from ``dimensions``: dim_products, dim_stores,
    dim_customers keyed by their id). Date bounds are yyyyMMdd keys; on a fact laid
    out by month they also prune month folders."""
    lines = restrict_dates(sales, date_from, date_to)
    wanted = list(by)
    for name, dim in (dimensions or {}).items():
        key = dim.columns[0]
        cols = [c for c in wanted if c in dim.columns and c != key]
        if cols:
            lines = lines.join(dim.select(key, *cols), key, "left")
            wanted = [c for c in wanted if c not in cols]
    if wanted:
        raise ValueError(f"no dimension holds {wanted}")
    return lines.groupBy(*GRAINS[grain](), *by).agg(*_measures())


def sales_by_month_category(sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly orders, units and revenue per product category (the flagship report).

    Lines of unknown products and NULL categories form one NULL-category group.
    An order with lines in two categories counts once in each.
    """
    categories = dim_products.select("product_id", "category")
    lines = sales.join(categories, "product_id", "left")
    return (lines.groupBy(year_of_key().alias("year"), month_of_key().alias("month"), "category")
            .agg(*_measures()))


def sales_by_quarter_store(sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Quarterly sales per store; online sales form the NULL-store row."""
    agg = (sales.groupBy(year_of_key().alias("year"), quarter_of_key().alias("quarter"), "store_id")
           .agg(*_measures()))
    stores = dim_stores.select("store_id", "store_name", "region")
    return agg.join(stores, "store_id", "left").select(
        "year", "quarter", "store_id", "store_name", "region", "orders", "units", "revenue")


def sales_by_customer(sales: DataFrame, dim_customers: DataFrame, keys=None) -> DataFrame:
    """Orders, units, revenue and first/last purchase day per customer (or only ``keys``)."""
    agg = restrict_keys(sales, "customer_id", keys).groupBy("customer_id").agg(
        *_measures(), F.min("date_id").alias("first_date_id"), F.max("date_id").alias("last_date_id"))
    names = dim_customers.select("customer_id", "customer_name")
    return agg.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "orders", "units", "revenue", "first_date_id", "last_date_id")


def sales_by_product(sales: DataFrame, dim_products: DataFrame, keys=None) -> DataFrame:
    """Units, revenue, distinct buyers and orders per product (grouped by id, not name)."""
    agg = restrict_keys(sales, "product_id", keys).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"), revenue_sum().alias("revenue"),
        F.countDistinct("customer_id").alias("buyers"), F.countDistinct("order_id").alias("orders"))
    names = dim_products.select("product_id", "product_name", "category")
    return agg.join(names, "product_id", "left").select(
        "product_id", "product_name", "category", "units", "revenue", "buyers", "orders")


def sales_by_customer_type(sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Monthly customers, orders and revenue per customer type (unknown customers: NULL type)."""
    types = dim_customers.select("customer_id", "customer_type")
    lines = sales.join(types, "customer_id", "left")
    return (lines.groupBy(year_of_key().alias("year"), month_of_key().alias("month"), "customer_type")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.countDistinct("order_id").alias("orders"), revenue_sum().alias("revenue")))


def top_products_by_month(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue per month; ties go to the lower product_id."""
    per_product = (sales.groupBy(year_of_key().alias("year"), month_of_key().alias("month"), "product_id")
                   .agg(revenue_sum().alias("revenue"), F.sum("quantity").cast("long").alias("units")))
    ranked = top_k_per_group(per_product, ["year", "month"],
                             [F.col("revenue").desc(), F.col("product_id").asc()], k, "product_id")
    return ranked.select("year", "month", "rank", "product_id", "revenue", "units")


def customer_cohort_sales(sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Active customers, orders and revenue by registration-month cohort and order month."""
    cohorts = dim_customers.select(
        "customer_id",
        F.year("registration_date").alias("cohort_year"),
        F.month("registration_date").alias("cohort_month"))
    lines = sales.join(cohorts, "customer_id")
    return (lines.groupBy("cohort_year", "cohort_month", year_of_key().alias("order_year"),
                          month_of_key().alias("order_month"))
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.countDistinct("order_id").alias("orders"), revenue_sum().alias("revenue")))


def store_monthly_ranking(sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Store sales per month ranked within the store's region, with the change on
    the store's previous calendar month (NULL when it had no sales then).

    Online sales (no store) are left out. Ranking runs over one row per store and
    month, so each window holds at most the stores of one region.
    """
    per_store = (sales.filter(F.col("store_id").isNotNull())
                 .groupBy(year_of_key().alias("year"), month_of_key().alias("month"), "store_id")
                 .agg(revenue_sum().alias("revenue"), F.countDistinct("order_id").alias("orders")))
    with_region = per_store.join(dim_stores.select("store_id", "region"), "store_id", "left")
    month_no = F.col("year") * 12 + F.col("month")
    previous = with_region.select("store_id", (month_no + 1).alias("_m"), F.col("revenue").alias("prev_revenue"))
    joined = with_region.withColumn("_m", month_no).join(previous, ["store_id", "_m"], "left")
    w = Window.partitionBy("year", "month", "region").orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    return joined.select(
        "year", "month", "region", "store_id", "orders", "revenue",
        F.row_number().over(w).cast("int").alias("rank"), "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).cast("decimal(18,2)").alias("revenue_change"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

_MEASURES_SQL = ("count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, "
                 "coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue")
_YEAR = "(date_id // 10000)::INTEGER"
_MONTH = "(date_id // 100 % 100)::INTEGER"
_QUARTER = "((date_id // 100 % 100 - 1) // 3 + 1)::INTEGER"

SALES_BY_DAY_SQL = f"""
SELECT date_id, {_MEASURES_SQL} FROM ({SALES_FACT_SQL}) GROUP BY date_id
"""

SALES_BY_MONTH_CATEGORY_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, p.category, {_MEASURES_SQL}
FROM ({SALES_FACT_SQL}) s LEFT JOIN ({DIM_PRODUCTS_SQL}) p USING (product_id)
GROUP BY ALL
"""

SALES_BY_QUARTER_STORE_SQL = f"""
WITH a AS (
  SELECT {_YEAR} AS year, {_QUARTER} AS quarter, store_id, {_MEASURES_SQL}
  FROM ({SALES_FACT_SQL}) GROUP BY ALL
)
SELECT a.year, a.quarter, a.store_id, d.store_name, d.region, a.orders, a.units, a.revenue
FROM a LEFT JOIN ({DIM_STORES_SQL}) d USING (store_id)
"""

SALES_BY_CUSTOMER_SQL = f"""
WITH a AS (
  SELECT customer_id, {_MEASURES_SQL}, min(date_id) AS first_date_id, max(date_id) AS last_date_id
  FROM ({SALES_FACT_SQL}) GROUP BY customer_id
)
SELECT a.customer_id, d.customer_name, a.orders, a.units, a.revenue, a.first_date_id, a.last_date_id
FROM a LEFT JOIN ({DIM_CUSTOMERS_SQL}) d USING (customer_id)
"""

SALES_BY_PRODUCT_SQL = f"""
WITH a AS (
  SELECT product_id, sum(quantity)::BIGINT AS units, coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue,
         count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders
  FROM ({SALES_FACT_SQL}) GROUP BY product_id
)
SELECT a.product_id, d.product_name, d.category, a.units, a.revenue, a.buyers, a.orders
FROM a LEFT JOIN ({DIM_PRODUCTS_SQL}) d USING (product_id)
"""

SALES_BY_CUSTOMER_TYPE_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, d.customer_type,
       count(DISTINCT s.customer_id) AS customers, count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue
FROM ({SALES_FACT_SQL}) s LEFT JOIN ({DIM_CUSTOMERS_SQL}) d USING (customer_id)
GROUP BY ALL
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH a AS (
  SELECT {_YEAR} AS year, {_MONTH} AS month, product_id,
         coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue, sum(quantity)::BIGINT AS units
  FROM ({SALES_FACT_SQL}) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, product_id ASC)::INTEGER AS rank
  FROM a
)
SELECT year, month, rank, product_id, revenue, units FROM r WHERE rank <= 10
"""

CUSTOMER_COHORT_SALES_SQL = f"""
SELECT year(d.registration_date)::INTEGER AS cohort_year, month(d.registration_date)::INTEGER AS cohort_month,
       {_YEAR} AS order_year, {_MONTH} AS order_month,
       count(DISTINCT s.customer_id) AS customers, count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue
FROM ({SALES_FACT_SQL}) s JOIN ({DIM_CUSTOMERS_SQL}) d USING (customer_id)
GROUP BY ALL
"""

STORE_MONTHLY_RANKING_SQL = f"""
WITH a AS (
  SELECT {_YEAR} AS year, {_MONTH} AS month, store_id, coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue,
         count(DISTINCT order_id) AS orders
  FROM ({SALES_FACT_SQL}) WHERE store_id IS NOT NULL GROUP BY ALL
), r AS (SELECT a.*, d.region FROM a LEFT JOIN ({DIM_STORES_SQL}) d USING (store_id))
SELECT r.year, r.month, r.region, r.store_id, r.orders, r.revenue,
       row_number() OVER (PARTITION BY r.year, r.month, r.region ORDER BY r.revenue DESC, r.store_id)::INTEGER AS rank,
       p.revenue AS prev_revenue, (r.revenue - p.revenue)::DECIMAL(18,2) AS revenue_change
FROM r LEFT JOIN a p ON p.store_id = r.store_id AND p.year * 12 + p.month + 1 = r.year * 12 + r.month
"""
