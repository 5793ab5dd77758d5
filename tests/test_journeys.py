"""Generated shopping journeys: each action is possible where it stands, and ids have no gaps."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from martlake.sources.generate import gen_sessions, id_range
from martlake.sources.journeys import gen_shopping_journeys


def _journeys(spark, seed, customers=250, products=9):
    return sorted(gen_shopping_journeys(id_range(spark, customers, "customer_id"), id_range(spark, products, "product_id"), seed).collect())


def test_actions_follow_one_another(spark):
    events = _journeys(spark, 5)
    starts = {r.session_id: (r.customer_id, r.session_start) for r in gen_sessions(id_range(spark, 250, "customer_id"), 5).collect()}
    assert [e.web_log_id for e in events] == list(range(1, len(events) + 1))
    viewed, cart, last, orders = set(), set(), {}, defaultdict(set)
    for e in events:
        key = (e.session_id, e.product_id)
        customer, start = starts[e.session_id]
        assert e.customer_id == customer and 0 <= (e.view_date - start).total_seconds() <= 3600
        assert last.get(e.session_id, start) <= e.view_date
        last[e.session_id] = e.view_date
        if e.action == "view":
            viewed.add(key)
        elif e.action == "add_to_cart":
            assert key in viewed
            cart.add(key)
        elif e.action != "search":
            assert key in cart
            cart.remove(key)
        assert (e.order_id is not None) == (e.action == "purchase")
        if e.order_id:
            orders[e.order_id].add(e.session_id)
    assert set(last) == set(starts) and max(Counter(e.session_id for e in events).values()) == 5
    assert sorted(orders) == list(range(1, len(orders) + 1)) and {len(s) for s in orders.values()} == {1}
    assert len({s for x in orders.values() for s in x}) == len(orders)
    shares = Counter(e.action for e in events)
    assert len(shares) == 5 and min(shares.values()) > 0.01 * len(events)


def test_same_journeys_at_any_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(_journeys(spark, 5, 60))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] != _journeys(spark, 6, 60)


def test_no_customers_or_products(spark):
    assert _journeys(spark, 5, 0) == []
    with pytest.raises(ValueError):
        _journeys(spark, 5, 3, 0)
