"""Loads that set bad rows aside, and appends that refuse a whole batch."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.operators.checks import flag_bad_rows
from martlake.schemas import INPUT_SPECS, LOADED_SPECS
from martlake.sinks.append_orders import append_orders
from martlake.sinks.quarantine import REJECTED_ROWS_SQL, quarantine_and_load, settle_table
from martlake.sinks.table_set import TableSet
from martlake.sources.raw import read_raw
from tests.compare import frame_difference
from tests.conftest import duck_for
from tests.rows import d, raw_set, table, ts


def _loaded(store, name):
    return store.read(name, LOADED_SPECS[name].schema)


def test_every_row_is_published_or_rejected(spark, data_dir, tmp_dir):
    root = f"{data_dir}/sf0.001"
    raw, store = read_raw(spark, root).as_dict(), TableSet(spark, tmp_dir)
    report = quarantine_and_load(raw, store)
    assert not frame_difference(report.toPandas(), duck_for(root).execute(REJECTED_ROWS_SQL).df())
    for name in LOADED_SPECS:
        source = "order_headers" if name == "orders" else name
        spec = INPUT_SPECS[source]
        gone = store.read(f"rejected_{source}", spec.schema)
        assert _loaded(store, name).count() + gone.count() == raw[source].count()
    # What was accepted breaks no rule.
    accepted = {}
    for name, spec in INPUT_SPECS.items():
        accepted[name], _ = settle_table(raw[name], spec, accepted)
    assert all(rows.filter("_bad").count() == 0 for rows in flag_bad_rows(accepted).values())


def test_rejection_reaches_children_and_totals_follow(spark, tmp_dir, monkeypatch):
    # Made-up customers: 2 repeats the email of 1; 3 has no name.
    day = d("2024-01-01")
    raw = raw_set(spark, customers=[(1, "A", "a@example.com", None, day, "new"), (2, "B", "a@example.com", None, day, "new"),
                                    (3, None, "c@example.com", None, day, "new"), (3, "C", "c@example.com", None, day, "new")],
                  order_headers=[(10, 1, 1, ts("2025-06-01 09:00:00"), "POS", "cash", 50.0),
                                 (11, 2, None, ts("2025-06-28 00:00:00"), "Online", "card", 0.0)],
                  products=[(1, "Laptop", "Electronics", 800.0), (2, "Mouse", "Electronics", None)],
                  order_items=[(100, 10, 1, 2), (100, 10, 1, 2), (101, 11, 1, 1), (102, 10, 2, 1)])
    store = TableSet(spark, tmp_dir)
    found = {tuple(r) for r in quarantine_and_load(raw, store).collect()}
    assert found == {("customers", 2, "repeated_email", 1), ("customers", 3, "invalid", 1), ("order_headers", 11, "orphan", 1),
                     ("order_items", 100, "repeated_key", 1), ("order_items", 101, "orphan", 1), ("order_items", 102, "unpriced", 1),
                     ("shipments", 500, "orphan", 1)}
    assert [r.total_amount for r in _loaded(store, "orders").collect()] == [Decimal("1550.00")]
    gone = store.read("rejected_customers", INPUT_SPECS["customers"].schema.add("reason", "string"))
    assert {(r.customer_id, r.email, r.reason) for r in gone.collect()} == \
        {(2, "a@example.com", "repeated_email"), (3, "c@example.com", "invalid")}

    # A load that stops before it publishes changes nothing; the next one publishes a complete set.
    before, write = store.folders(), TableSet.write
    monkeypatch.setattr(TableSet, "write", lambda self, name, *a, **k: 1 / 0 if name == "shipments" else write(self, name, *a, **k))
    with pytest.raises(ZeroDivisionError):
        quarantine_and_load(raw_set(spark), store)
    assert store.folders() == before
    monkeypatch.undo()
    assert quarantine_and_load(raw_set(spark), store).count() == 0
    assert {n: _loaded(store, n).count() for n in ("customers", "orders", "shipments")} == {"customers": 2, "orders": 2, "shipments": 1}


def test_sound_rows_are_settled_without_a_shuffle(spark):
    raw, accepted = raw_set(spark, order_items=[(100, 10, 1, 2), (100, 10, 1, 2), (101, 77, 1, 1), (102, 10, 2, 1)]), {}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for name, spec in INPUT_SPECS.items():
            accepted[name], rejected = settle_table(raw[name], spec, accepted)
            if name == "order_items":
                assert {(r.row.order_item_id, r.copies, r.reason) for r in rejected.collect()} == \
                    {(100, 1, "repeated_key"), (101, 1, "orphan")}
            else:
                assert "hashpartitioning" not in accepted[name]._jdf.queryExecution().executedPlan().toString()
        assert {r.order_item_id for r in accepted["order_items"].collect()} == {100, 102}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_batch_is_appended_whole_or_refused(spark, tmp_dir, monkeypatch):
    raw, store = raw_set(spark), TableSet(spark, tmp_dir)
    orders, lines = raw["order_headers"], raw["order_items"]

    def append(headers, items):
        done = append_orders(store, headers, items, raw)
        stored = tuple(store.read(n, INPUT_SPECS[n].schema).count() for n in ("order_headers", "order_items"))
        return (done.unknown_parents, done.repeated_keys, done.appended, *stored), \
            {(r.key_value, r.column_name, r.reason) for r in done.offences.collect()} if not done.appended else set()

    reverse = orders.select(*reversed(orders.columns))
    assert append(reverse, lines) == ((0, 0, True, 2, 2), set())
    assert append(orders.limit(0), lines.limit(0))[0] == (0, 0, True, 2, 2)
    assert append(orders, lines.limit(0)) == ((0, 2, False, 2, 2), {(10, "order_id", "repeated_key"), (11, "order_id", "repeated_key")})
    new = table(spark, "order_headers", [(12, 9, 99, ts("2025-06-01 09:00:00"), "POS", "cash", 0.0)])
    assert append(new, table(spark, "order_items", [(102, 12, 1, 1), (103, 77, 8, 1)])) == \
        ((2, 0, False, 2, 2), {(12, "customer_id", "unknown_parent"), (12, "store_id", "unknown_parent"),
                               (103, "order_id", "unknown_parent"), (103, "product_id", "unknown_parent")})
    twice = table(spark, "order_items", [(104, 10, 1, 1), (104, 10, 2, 1)])
    assert append(orders.limit(0), twice)[0] == (0, 1, False, 2, 2)
    assert append(orders.limit(0), twice.limit(1))[0] == (0, 0, True, 2, 3)

    # Another writer publishes after the check: this batch fails instead of breaking what was checked.
    late = table(spark, "order_items", [(105, 10, 1, 1)])
    count, seen = type(late).count, []

    def publish_first(self):
        if not seen:
            seen.append(1)
            store.publish()
        return count(self)

    monkeypatch.setattr(type(late), "count", publish_first)
    with pytest.raises(Exception, match="exist"):
        append_orders(store, orders.limit(0), late, raw)
    monkeypatch.undo()
    assert store.read("order_items", INPUT_SPECS["order_items"].schema).count() == 3
