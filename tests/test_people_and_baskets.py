"""Identities, baskets, credited orders and purchase lags on hand-built rows with chains, ties and repeats."""

from __future__ import annotations

import itertools
import random

import pytest

from martlake.plans import baskets, identities, journeys
from tests.rows import d, table, ts


def test_long_chains_of_ids_and_emails_are_one_person(spark):
    # Made-up addresses: customer i shares one with i - 1 and one with i + 1.
    day = d("2024-01-01")
    rows = [(i, None, f" Mail{i + k}@Example.com\t" if k else f"mail{i}@example.com", None, day, None) for i in range(10, 60) for k in (0, 1)]
    rows += [(1, None, "", None, day, None), (2, None, "  ", None, day, None), (3, None, None, None, day, None),
             (None, None, "mail20@example.com", None, day, None), (70, None, "Éa@example.com", None, day, None), (71, None, "éA@example.com", None, day, None)]
    random.Random(1).shuffle(rows)
    found = {r.customer_id: (r.person_id, r.person_ids) for r in identities.resolve_customer_identities(table(spark, "customers", rows)).collect()}
    assert found == {i: (10, 50) for i in range(10, 60)} | {1: (1, 1), 2: (2, 1), 3: (3, 1), 70: (70, 2), 71: (70, 2)}


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_of_large_baskets_in_blocks(spark, block):
    held = {1: set(range(40)), 2: {3, 5, 7}, 3: {5}, 4: {100, 101}}
    rows = [(i, order, product, 1) for i, (order, product) in enumerate((o, p) for o, ps in held.items() for p in ps)]
    rows += rows[:5] + [(900, 2, 3, 4), (901, 2, 8, -1), (902, 9, 8, 0)]
    found = baskets.products_bought_together(table(spark, "order_items", rows), block).collect()
    pairs = {}
    for products in held.values():
        for pair in itertools.combinations(sorted(products), 2):
            pairs[pair] = pairs.get(pair, 0) + 1
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == pairs and len(found) == len(pairs)
    one = next(r for r in found if (r.product_a, r.product_b) == (3, 5))
    assert (one.confidence_ab, one.confidence_ba, one.lift) == pytest.approx((1, 2 / 3, 2 * 4 / (2 * 3)))


def test_orders_go_to_the_latest_session_before_them(spark):
    orders = [(i, c, None, ts(t) if t else None, channel, "card", 0.0) for i, c, t, channel in [
        (1, 1, "2025-03-05 12:00:00", "Online"), (2, 1, "2025-03-01 00:00:00", "Online"), (3, 1, "2025-06-01 00:00:00", "Online"),
        (4, 2, "2025-03-05 12:00:00", "Online"), (5, 1, "2025-03-05 12:00:00", "online"), (6, 1, None, "Online"),
        (7, 1, "2025-03-05 11:00:00", "Online")]]
    lines = [(1, 1, 7, 1), (1, 1, 7, 1), (2, 3, 9, 1), (3, 7, 7, 1)]
    logs = [(i, 1, p, ts(t) if t else None, "view", s) for i, p, t, s in [
        (10, 7, "2025-03-05 12:00:00", "a"), (11, 8, "2025-03-05 12:00:00", "b"), (11, 8, "2025-03-05 12:00:00", "b"),
        (9, 7, "2025-03-04 09:00:00", "b"), (12, 7, "2025-03-05 12:00:01", "c"), (13, 9, "2025-03-05 11:30:00", None),
        (14, 9, None, "c"), (15, 9, "2025-06-02 00:00:00", "c")]]
    made = journeys.attribute_online_orders(table(spark, "order_headers", orders), table(spark, "order_items", lines), table(spark, "web_logs", logs))
    found = {r.order_id: (r.session_id, r.hours_before, r.product_seen) for r in made.collect()}
    assert found == {1: ("b", 0.0, True), 2: (None, None, False), 3: ("c", pytest.approx(87 * 24 + 12 - 1 / 3600), False),
                     4: (None, None, False), 7: ("b", 26.0, True)}


def test_median_lags_of_ties_and_even_counts(spark):
    rng, rows, lags = random.Random(3), [], {}
    for session in range(60):
        product = session % 3
        lag = rng.choice([0, 0, 1, 30, 59, 60, 61, 3600, 90000])
        view = ts("2025-03-01 10:00:00") if session % 2 else ts("2025-03-01 23:59:30")
        rows += [(len(rows), 1, product, view, "view", f"s{session}")] * rng.randrange(1, 3)
        if session % 5:
            rows.append((len(rows) + 1000, 1, product, view.fromtimestamp(view.timestamp() + lag), "purchase", f"s{session}"))
            lags.setdefault(product, []).append(lag / 60)
        rows.append((len(rows) + 2000, 1, product, view.fromtimestamp(view.timestamp() - 5), "purchase", f"s{session}"))
    found = {r.product_id: (r.lags, r.median_lag_minutes) for r in journeys.product_view_to_purchase_lag(table(spark, "web_logs", rows)).collect()}

    def median(x):
        return (sorted(x)[(len(x) - 1) // 2] + sorted(x)[len(x) // 2]) / 2

    assert found == {p: (len(x), pytest.approx(median(x))) for p, x in lags.items()}
