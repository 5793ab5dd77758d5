"""Order totals against a brute-force computation on random small inputs."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martlake.operators import rules
from tests.rows import table

PRICES = {1: 100.10, 2: 50.05, 3: None, 4: 0.99}
WHEN = dt.datetime(2025, 3, 1)

lines_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from([1, 2, 3, 4, 9]), st.integers(-2, 5)), max_size=25)
discounts_strategy = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 10.5, 75.5, 500.0, 600.0])),
                              min_size=6, max_size=6)


def _money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy, discounts=discounts_strategy, resend=st.integers(0, 3))
def test_order_totals_match_brute_force(spark, lines, discounts, resend):
    items = [(i + 1, order, product, qty) for i, (order, product, qty) in enumerate(lines)]
    items += items[:resend]  # resent copies of the first lines
    headers = [(o, 1, None, WHEN, "Online", "card", discounts[o - 1]) for o in range(1, 7)]
    products = [(p, f"p{p}", "c", price) for p, price in PRICES.items()]
    got = {r["order_id"]: r for r in rules.order_totals(
        table(spark, "order_headers", headers), table(spark, "order_items", items),
        table(spark, "products", products)).collect()}
    assert set(got) == set(range(1, 7))
    seen = {}
    for item in items:
        seen[item[0]] = item
    for o in range(1, 7):
        mine = [it for it in seen.values() if it[1] == o]
        amounts = [qty * _money(PRICES[p]) for _, _, p, qty in mine if PRICES.get(p) is not None]
        gross = sum(amounts, Decimal("0.00"))
        discount = _money(discounts[o - 1])
        total = max(Decimal("0.00"), gross - (discount or Decimal("0")))
        row = got[o]
        assert row["line_count"] == len(mine)
        assert row["gross"] == gross and row["discount"] == discount and row["total_amount"] == total
