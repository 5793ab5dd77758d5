"""Refreshed star tables against a full build, and the folders that several tables share."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlake.plans.star import Star
from martlake.schemas import DIMENSIONS, FACTS, INPUT_SPECS, STAR_SPECS
from martlake.sinks.catalog import conform_types
from martlake.sinks.refresh import refresh_star_schema
from martlake.sinks.table_set import TableSet
from martlake.sources.raw import read_raw
from tests.compare import frame_difference
from tests.rows import raw_set, ts


class _Raw(dict):
    __getattr__ = dict.__getitem__


def _assert_full_build(store, raw, as_of):
    star = Star(_Raw(raw), as_of)
    for name in DIMENSIONS + FACTS:
        spec = STAR_SPECS[name]
        found = store.read(name, spec.schema).toPandas()
        assert not frame_difference(found, conform_types(star.table(name), spec).toPandas()), name


def test_refreshes_in_any_order_of_arrival_equal_a_full_build(spark, data_dir, tmp_dir):
    whole = read_raw(spark, f"{data_dir}/sf0.001").as_dict()
    # Rows arrive by a hash of their id: lines before their order, orders before their customer or product.
    split = {n: df.withColumn("_at", F.pmod(F.xxhash64(INPUT_SPECS[n].primary_key), F.lit(3))) for n, df in whole.items()}
    store = TableSet(spark, f"{tmp_dir}/star")
    for step, as_of in enumerate([dt.datetime(2025, 4, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)]):
        raw = {n: df.filter(F.col("_at") <= step).drop("_at") for n, df in split.items()}
        arrived = {n: df.filter(F.col("_at") == step).drop("_at") for n, df in split.items()}
        report = {r.table_name: r for r in refresh_star_schema(store, raw, arrived, as_of).collect()}
        assert step == 0 or report["shipments_fact"].rows_changed > 0
        assert all(r.rows_after == store.read(n, STAR_SPECS[n].schema).count() for n, r in report.items())
    _assert_full_build(store, whole, dt.datetime(2025, 7, 1))
    before = store.folders()
    again = refresh_star_schema(store, whole, whole, dt.datetime(2025, 7, 1)).collect()
    assert all(r.rows_added == r.rows_changed == 0 for r in again) and store.folders() == before


def test_only_changed_months_are_written(spark, tmp_dir, monkeypatch):
    orders = [(10, 1, 1, ts("2025-03-01 09:00:00"), "POS", "cash", 0.0), (11, 2, None, ts("2025-05-28 00:00:00"), "Online", "card", 0.0)]
    raw = raw_set(spark, order_headers=orders)
    store = TableSet(spark, f"{tmp_dir}/star")
    refresh_star_schema(store, raw, raw, dt.datetime(2025, 5, 29))
    first = store.folders()
    new = spark.createDataFrame([(102, 11, 1, 3)], INPUT_SPECS["order_items"].schema)
    later = raw | {"order_items": raw["order_items"].union(new)}

    # A refresh that stops before it publishes leaves readers on the tables before.
    monkeypatch.setattr(TableSet, "publish", lambda *_, **__: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        refresh_star_schema(store, later, {"order_items": new})
    assert store.folders() == first
    monkeypatch.undo()

    report = {r.table_name: tuple(r[1:]) for r in refresh_star_schema(store, later, {"order_items": new}).collect()}
    assert report["sales_fact"] == (2, 1, 0, 3)
    assert report["shipments_fact"] == (1, 0, 1, 1)  # delivered since
    assert report["web_activity_fact"] == (1, 0, 0, 1)
    now = store.folders()
    assert now["sales_fact"]["202503"] == first["sales_fact"]["202503"]
    assert now["sales_fact"]["202505"] != first["sales_fact"]["202505"]
    assert now["inventory_fact"] == first["inventory_fact"] and now["dim_customers"] == first["dim_customers"]
    _assert_full_build(store, later, dt.datetime(2025, 7, 1))


def test_half_written_manifests_are_passed_over(spark, tmp_dir):
    store, rows = TableSet(spark, tmp_dir), spark.range(3)
    assert store.read("a", rows.schema).count() == 0
    store.publish(added={"a": store.write("a", rows)})
    store.publish(added={"a": store.write("a", rows), "b": store.write("b", rows)})
    with open(os.path.join(tmp_dir, "manifests", "00000003.json"), "w") as half:
        half.write('{"a": {')
    assert store.read("a", rows.schema).count() == 6
    store.publish(replaced={"a": store.write("a", rows)})
    assert store.read("a", rows.schema).count() == 3 and store.read("b", rows.schema).count() == 3


def test_an_empty_store_is_filled_without_comparing(spark, tmp_dir, monkeypatch):
    from martlake.sinks import refresh

    stored, materialize = [], refresh.materialize
    monkeypatch.setattr(refresh, "materialize", lambda rows, purpose: stored.append(purpose) or materialize(rows, purpose))
    rows = spark.createDataFrame([(1, "Rao Traders", None, None, None)], STAR_SPECS["dim_stores"].schema)  # made up for the test
    store = TableSet(spark, f"{tmp_dir}/star")
    folders, added, changed = refresh.merge_table(store, "dim_stores", rows)
    assert (added, changed, stored) == (1, 0, ["touched"])
    store.publish(replaced=folders)
    assert refresh.merge_table(store, "dim_stores", rows) == ({}, 0, 0)
