"""Business rules of the retail model as column expressions and small plans.

* order lines are priced from their product, and an order's net total is its
  gross line total less one per-order discount, floored at zero;
* a stock row is out of stock at zero, low below its reorder level, else active;
* a shipment leaves ``dispatch_lag_days`` after its order and arrives
  ``transit_days`` later; its status is judged against an as-of time on full
  timestamps, before any truncation to dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.keys import add_days, ntz_literal
from martlake.functions.money import to_money


def distinct_events(web_logs: DataFrame) -> DataFrame:
    """Web events without resent copies: one row per ``web_log_id``.

    Few events are resent, so they are dealt by id first: looking for copies in
    what each task has read would sort all of it in memory and drop next to nothing.
    """
    return web_logs.repartition("web_log_id").dropDuplicates(["web_log_id"])


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines counted once per ``order_item_id``: resent copies collapse.

    Few lines are resent, so they are dealt by id first, as events are.
    """
    return items.repartition("order_item_id").dropDuplicates(["order_item_id"])


def product_prices(products: DataFrame) -> DataFrame:
    """``product_id`` and its price as money (NULL when missing or out of range)."""
    return products.select("product_id", to_money("price").alias("unit_price"))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit price as DECIMAL(18,2); NULL when the price is NULL."""
    return (quantity * unit_price).try_cast("decimal(18,2)")


def price_lookup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's price as ``unit_price`` (NULL for an unknown product)."""
    return items.join(product_prices(products), "product_id", "left")


def order_line_amounts(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order line with its product's price and its line amount.

    Lines of unknown products or orders are kept (with a NULL price for an
    unknown product). Joining on ``product_id`` lets adaptive execution pick a
    broadcast when the product table is small and a skew-split sort-merge join
    otherwise; the hot product is split, not funnelled into one task.
    """
    priced = price_lookup(distinct_lines(items), products)
    return priced.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("line_amount"))


def order_totals(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: line count, gross, discount and net total floored at zero.

    Lines are summed per order first (partial aggregation before the shuffle),
    then joined to the headers, so orders without lines keep a row.
    """
    gross = order_gross_total(order_line_amounts(items, products))
    return order_net_total(headers, gross).select("order_id", "line_count", "gross", "discount", "total_amount")


def order_gross_total(lines: DataFrame) -> DataFrame:
    """Per order: number of lines and the sum of their amounts (NULL amounts skipped)."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_amount").alias("gross"))


def order_net_total(headers: DataFrame, gross: DataFrame) -> DataFrame:
    """Every header with its gross (0.00 without lines), discount as money and
    ``total_amount`` = max(0, gross - discount), a NULL discount counting as 0."""
    return net_totals(headers.join(gross, "order_id", "left"))


def net_totals(df: DataFrame) -> DataFrame:
    """Adds ``discount`` as money and the floored ``total_amount`` to rows with a raw
    ``discount`` and a ``gross`` (NULL gross means no priced line)."""
    gross = F.coalesce(F.col("gross"), F.lit(0)).cast("decimal(18,2)")
    discount = to_money("discount")
    total = F.greatest(F.lit(0).cast("decimal(18,2)"),
                       gross - F.coalesce(discount, F.lit(0).cast("decimal(10,2)")))
    return (df.withColumn("line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("long"))
            .withColumn("gross", gross)
            .withColumn("discount", discount)
            .withColumn("total_amount", total.cast("decimal(18,2)")))


def stock_status(quantity: Column, reorder_level: Column) -> Column:
    """out_of_stock at 0; low_stock strictly below the level; active otherwise.

    Zero is tested first. A NULL level leaves a non-zero quantity without a status.
    """
    return (F.when(quantity == 0, F.lit(config.OUT_OF_STOCK))
            .when(quantity < reorder_level, F.lit(config.LOW_STOCK))
            .when(quantity >= reorder_level, F.lit(config.ACTIVE)))


def inventory_stock_status(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "inventory_id", "store_id", "product_id", "quantity_on_hand", "reorder_level",
        "last_updated", stock_status(F.col("quantity_on_hand"), F.col("reorder_level")).alias("stock_status"))


def current_stock(inventory: DataFrame) -> DataFrame:
    """Latest snapshot per (store_id, product_id): newest ``last_updated``, ties to
    the larger ``inventory_id``.

    A max over a struct is an ordinary aggregate, so it is combined map-side
    before the shuffle and needs no sort; a hot pair never lands whole in one task.
    """
    latest = inventory.groupBy("store_id", "product_id").agg(
        F.max(F.struct("last_updated", "inventory_id", "quantity_on_hand", "reorder_level")).alias("s"))
    return latest.select(
        "store_id", "product_id", "s.inventory_id", "s.quantity_on_hand", "s.reorder_level",
        "s.last_updated",
        stock_status(F.col("s.quantity_on_hand"), F.col("s.reorder_level")).alias("stock_status"))


def online_orders(orders: DataFrame) -> DataFrame:
    """Orders whose channel is exactly ``Online`` (case and spaces count)."""
    return orders.filter(F.col("channel") == F.lit(config.ONLINE))


def ship_time(order_date: Column, lag_days: Column) -> Column:
    return add_days(order_date, lag_days)


def shipment_schedule(plans: DataFrame, order_date: str = "order_date", lag: str = "dispatch_lag_days",
                      transit: str = "transit_days") -> DataFrame:
    """Adds ``ship`` = order time + lag and ``arrive`` = ship + transit, as full timestamps."""
    ship = ship_time(F.col(order_date), F.col(lag))
    return plans.withColumn("ship", ship).withColumn("arrive", add_days(ship, F.col(transit)))


def shipment_status(ship: Column, arrive: Column, as_of: dt.datetime) -> Column:
    """pending if it ships after ``as_of``; else in_transit if it arrives after; else delivered."""
    t = ntz_literal(as_of)
    return (F.when(ship > t, F.lit(config.PENDING))
            .when(arrive > t, F.lit(config.IN_TRANSIT))
            .when(arrive <= t, F.lit(config.DELIVERED)))


def shipment_tracking(shipments: DataFrame, headers: DataFrame,
                      as_of: dt.datetime = config.DEFAULT_AS_OF, carry: tuple[str, ...] = ()) -> DataFrame:
    """The loaded shipments table from shipment plans and their orders' times.

    Status is derived from full timestamps first; dates are truncated last.
    Delivery date and days are kept only for delivered shipments. ``carry``
    names further columns of the order to add.
    """
    orders = headers.select("order_id", "order_date", *carry)
    plans = shipment_schedule(shipments.join(orders, "order_id", "left"))
    ship, arrive = F.col("ship"), F.col("arrive")
    status = shipment_status(ship, arrive, as_of)
    delivered = status == F.lit(config.DELIVERED)
    return plans.select(
        "shipment_id", "order_id",
        F.to_date(ship).alias("shipment_date"),
        F.when(delivered, F.to_date(arrive)).alias("delivery_date"),
        status.alias("status"),
        F.when(delivered, F.col("transit_days")).cast("int").alias("delivery_time_days"), *carry)
