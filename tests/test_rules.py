"""Business rules on hand-built edge cases: totals, stock status and shipment status."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlake.operators import rules
from tests.rows import table, ts


def _totals(spark, items, headers, products):
    out = rules.order_totals(table(spark, "order_headers", headers), table(spark, "order_items", items),
                             table(spark, "products", products))
    return {r["order_id"]: r for r in out.collect()}


def test_order_totals_edge_cases(spark):
    products = [(1, "a", "c", 100.10), (2, "b", "c", 50.05), (3, "c", "c", 800.00), (4, "d", "c", 200.00)]
    headers = [
        (1, 1, None, ts("2025-01-01 00:00:00"), "Online", "card", 0.0),     # no discount
        (2, 1, None, ts("2025-01-01 00:00:00"), "Online", "card", 75.50),   # same product twice
        (3, 1, None, ts("2025-01-01 00:00:00"), "Online", "card", 500.00),  # floored at zero
        (4, 1, None, ts("2025-01-01 00:00:00"), "Online", "card", 200.00),  # exactly zero
        (5, 1, None, ts("2025-01-01 00:00:00"), "Online", "card", None),    # NULL discount
        (6, 1, None, ts("2025-01-01 00:00:00"), "Online", "card", 50.00),   # no lines
    ]
    items = [(1, 1, 1, 2), (2, 1, 2, 1), (3, 2, 3, 1), (4, 2, 3, 3), (5, 3, 4, 1), (6, 4, 4, 1), (7, 5, 4, 1),
             (7, 5, 4, 1)]  # the last line is a resent copy and counts once
    t = _totals(spark, items, headers, products)
    assert t[1]["total_amount"] == Decimal("250.25")
    assert t[2]["total_amount"] == Decimal("3124.50") and t[2]["line_count"] == 2
    assert t[3]["total_amount"] == Decimal("0.00") and t[3]["discount"] == Decimal("500.00")
    assert t[4]["total_amount"] == Decimal("0.00")
    assert t[5]["total_amount"] == Decimal("200.00") and t[5]["discount"] is None and t[5]["line_count"] == 1
    assert t[6]["total_amount"] == Decimal("0.00") and t[6]["gross"] == Decimal("0.00") and t[6]["line_count"] == 0


def test_line_amounts_unknown_and_unpriced_products(spark):
    products = [(1, "a", "c", None), (2, "b", "c", 100_000_000.0), (3, "c", "c", 9.999)]
    items = [(1, 1, 1, 2), (2, 1, 2, 1), (3, 1, 3, -2), (4, 1, 99, 1)]
    out = {r["order_item_id"]: r for r in rules.order_line_amounts(
        table(spark, "order_items", items), table(spark, "products", products)).collect()}
    assert out[1]["unit_price"] is None and out[1]["line_amount"] is None
    assert out[2]["unit_price"] is None
    assert out[3]["unit_price"] == Decimal("10.00") and out[3]["line_amount"] == Decimal("-20.00")
    assert out[4]["unit_price"] is None


def test_stock_status_boundaries(spark):
    rows = [(1, 1, 1, 0, 20, ts("2025-05-01 00:00:00")), (2, 1, 2, 1, 20, ts("2025-05-01 00:00:00")),
            (3, 1, 3, 19, 20, ts("2025-05-01 00:00:00")), (4, 1, 4, 20, 20, ts("2025-05-01 00:00:00")),
            (5, 1, 5, 500, 100, ts("2025-05-01 00:00:00")), (6, 1, 6, -3, 20, ts("2025-05-01 00:00:00")),
            (7, 1, 7, 5, None, ts("2025-05-01 00:00:00")), (8, 1, 8, 0, None, ts("2025-05-01 00:00:00"))]
    out = {r["inventory_id"]: r["stock_status"]
           for r in rules.inventory_stock_status(table(spark, "inventory", rows)).collect()}
    assert out == {1: "out_of_stock", 2: "low_stock", 3: "low_stock", 4: "active", 5: "active",
                   6: "low_stock", 7: None, 8: "out_of_stock"}


def test_current_stock_takes_latest_snapshot_and_larger_id_on_ties(spark):
    rows = [(1, 1, 1, 5, 20, ts("2025-05-01 00:00:00")), (2, 1, 1, 50, 20, ts("2025-06-01 00:00:00")),
            (3, 1, 2, 7, 20, ts("2025-06-01 00:00:00")), (4, 1, 2, 9, 20, ts("2025-06-01 00:00:00"))]
    out = {(r["store_id"], r["product_id"]): r for r in rules.current_stock(table(spark, "inventory", rows)).collect()}
    assert out[(1, 1)]["inventory_id"] == 2 and out[(1, 1)]["stock_status"] == "active"
    assert out[(1, 2)]["inventory_id"] == 4 and out[(1, 2)]["quantity_on_hand"] == 9


def test_shipment_status_as_of_july_first(spark):
    headers = [(1, 1, None, ts("2025-06-01 09:00:00"), "Online", "card", 0.0),
               (2, 1, None, ts("2025-06-28 00:00:00"), "Online", "card", 0.0),
               (3, 1, None, ts("2025-06-28 00:01:00"), "Online", "card", 0.0),
               (4, 1, None, ts("2025-06-29 00:00:00"), "Online", "card", 0.0),
               (5, 1, None, ts("2025-06-29 10:00:00"), "Online", "card", 0.0),
               (6, 1, None, None, "Online", "card", 0.0)]
    plans = [(1, 1, 1, 3), (2, 2, 0, 3), (3, 3, 0, 3), (4, 4, 2, 1), (5, 5, 2, 1), (6, 6, 0, 1), (7, 99, 0, 1)]
    out = {r["shipment_id"]: r for r in rules.shipment_tracking(
        table(spark, "shipments", plans), table(spark, "order_headers", headers)).collect()}
    day = dt.date.fromisoformat
    assert (out[1]["status"], out[1]["shipment_date"], out[1]["delivery_date"], out[1]["delivery_time_days"]) == \
        ("delivered", day("2025-06-02"), day("2025-06-05"), 3)
    assert (out[2]["status"], out[2]["delivery_date"]) == ("delivered", day("2025-07-01"))
    assert (out[3]["status"], out[3]["delivery_date"], out[3]["delivery_time_days"]) == ("in_transit", None, None)
    assert (out[4]["status"], out[4]["shipment_date"]) == ("in_transit", day("2025-07-01"))
    assert (out[5]["status"], out[5]["shipment_date"]) == ("pending", day("2025-07-01"))
    for sid in (6, 7):  # NULL order date, unknown order
        assert out[sid]["status"] is None and out[sid]["shipment_date"] is None


def test_events_are_dealt_by_id_before_copies_are_dropped(spark, capsys):
    rows = [(1, "view"), (2, "view"), (1, "view"), (3, "purchase")]
    events = rules.distinct_events(spark.createDataFrame(rows, "web_log_id long, action string"))
    assert sorted(map(tuple, events.collect())) == [(1, "view"), (2, "view"), (3, "purchase")]
    capsys.readouterr()
    events.explain()
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[-1]


def test_order_lines_are_dealt_before_copies_are_dropped(spark):
    rows = [(i % 50, i % 50 // 2, 1, 1) for i in range(60)]
    lines = rules.distinct_lines(spark.createDataFrame(rows, "order_item_id long, order_id long, product_id long, quantity int"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") > plan.rindex("Aggregate")  # the plan names the last step first
    assert lines.count() == 50
