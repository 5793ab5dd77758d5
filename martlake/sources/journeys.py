"""Generates web sessions in which each action follows from those before it.

A shopper finds products by search or view, puts viewed ones into the cart, and
takes them out again or buys them. What happens next depends on the cart, so a
session's steps are folded one after the other, within the session's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake import config
from martlake.functions.draws import draw_int, row_hash
from martlake.functions.keys import add_seconds
from martlake.operators.relational import broadcast_if_small, number_parents, prefix_sums
from martlake.sources.generate import gen_sessions

# Out of 100 steps with something in the cart, so many buy it and so many take it out. Of the steps that do neither,
# those drawn below ADDS put a viewed product into the cart if there is one; the others search or view.
BUYS, REMOVES, ADDS, SEARCHES = 35, 10, 80, 30

_STATE = "struct<cart:array<bigint>,viewed:array<bigint>,found:bigint,events:array<struct<product:bigint,action:string>>>"


def _next_step(state: Column, step: Column, n_products: int, seed: int) -> Column:
    """The state after one more event. ``viewed`` holds the viewed products outside the cart, ``found`` the last one searched."""
    draw = lambda tag: row_hash(seed, f"journeys.{tag}", "customer_id", "session_number", step)
    turn = F.pmod(draw("turn"), F.lit(100))
    full, seen = F.size(state["cart"]) > 0, F.size(state["viewed"]) > 0
    action = F.when(full & (turn < BUYS), "purchase").when(full & (turn < BUYS + REMOVES), "remove_from_cart") \
        .when(seen & (turn < ADDS), "add_to_cart") \
        .when(state["found"].isNull() & (F.pmod(draw("search"), F.lit(100)) < SEARCHES), "search").otherwise("view")
    any_product = (F.pmod(draw("product"), F.lit(n_products)) + 1).cast("long")

    def after(event: Column) -> Column:
        product, done = event["product"], event["action"]
        cart = F.when(done == "add_to_cart", F.array_append(state["cart"], product)) \
            .when(done.isin("purchase", "remove_from_cart"), F.array_remove(state["cart"], product)).otherwise(state["cart"])
        viewed = F.when(done == "add_to_cart", F.array_remove(state["viewed"], product)) \
            .when((done == "view") & ~F.array_contains(state["cart"], product),
                  F.array_append(F.array_remove(state["viewed"], product), product)).otherwise(state["viewed"])
        found = F.when(done == "search", product).when(done != "view", state["found"])
        return F.struct(cart.alias("cart"), viewed.alias("viewed"), found.alias("found"),
                        F.array_append(state["events"], event).alias("events")).cast(_STATE)

    product = F.when(action.isin("purchase", "remove_from_cart"), F.get(state["cart"], F.lit(0))) \
        .when(action == "add_to_cart", F.element_at(state["viewed"], -1)) \
        .when(action == "view", F.coalesce(state["found"], any_product)).otherwise(any_product)
    # As an array's only element, the event is drawn once and not for each use.
    return F.transform(F.array(F.struct(product.alias("product"), action.alias("action"))), after)[0]


def gen_shopping_journeys(customers: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Web events of 2-5 sessions per distinct customer whose actions follow one another, with the orders they end in.

    ``web_log_id`` runs 1..N by customer, session and time. The purchases of a session share an ``order_id``; these run
    1..M in the same order. Without customers there are no events; without products that is an error.
    """
    products_num, n_products = number_parents(products, "product_id")
    if n_products == 0:
        raise ValueError("web events need at least one product")
    draw = lambda tag, *keys: row_hash(seed, f"journeys.{tag}", "customer_id", "session_number", *keys)
    steps = F.sequence(F.lit(1).cast("long"), draw_int(draw("count"), *config.EVENTS_PER_SESSION))
    start = F.struct(F.array(), F.array(), F.lit(None), F.array()).cast(_STATE)
    sessions = gen_sessions(customers, seed).select(
        "customer_id", "session_number", "session_id", "session_start",
        F.array_sort(F.transform(steps, lambda i: draw_int(draw("minutes", i), *config.EVENT_OFFSET_MINUTES))).alias("minutes"),
        F.aggregate(steps, start, lambda state, i: _next_step(state, i, n_products, seed))["events"].alias("events"))
    buys = F.exists("events", lambda e: e["action"] == "purchase")
    numbered = prefix_sums(sessions, ["customer_id", "session_number"],
                           {"events_before": F.size("events"), "orders_before": buys.cast("int")})
    events = numbered.select("*", F.posexplode("events").alias("pos", "event")).select(
        (F.col("events_before") + F.col("pos") + 1).alias("web_log_id"), "customer_id", F.col("event.product").alias("_ordinal"),
        add_seconds(F.col("session_start"), F.get("minutes", F.col("pos")) * 60).alias("view_date"), "event.action", "session_id",
        F.when(F.col("event.action") == "purchase", F.col("orders_before") + 1).alias("order_id"))
    return events.join(broadcast_if_small(products_num, n_products), "_ordinal") \
        .select("web_log_id", "customer_id", "product_id", "view_date", "action", "session_id", "order_id")
