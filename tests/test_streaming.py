"""Streams read split input in file order, stop half-way, resume, and end
with exactly the rows of the matching batch computation."""

from __future__ import annotations

import os
import time

import duckdb
import pyarrow.parquet as pq
import pytest

from martlake.plans import star, web
from martlake.sources.raw import read_table
from martlake.streaming import jobs as streams
from tests.compare import frame_difference


def _split(src: str, dest: str, parts: int, reverse: bool = False) -> list[str]:
    """Writes a table as ``parts`` files; each gets a later modification time than the last."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    names = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (time.time() + i, time.time() + i))
        names.append(path)
    return names


def _stage(src: str, dest: str, parts: int, reverse: bool = False):
    """Split files into a holding folder; returns a function that releases the next k files."""
    hold = dest + "-hold"
    os.makedirs(hold)
    os.makedirs(dest)
    files = _split(src, hold, parts, reverse)

    def release(k: int):
        for path in files[:k]:
            target = os.path.join(dest, os.path.basename(path))
            if not os.path.exists(target):
                os.link(path, target)
                os.utime(target, (os.path.getmtime(path), os.path.getmtime(path)))
    return release


def _expected(src: str, view: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {view} AS SELECT * FROM '{src}'")
    return con


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _run_twice(run, release, parts):
    release(parts // 2)
    run()
    release(parts)
    return run()


def test_web_activity_stream_resumes_without_loss_or_repeats(spark, root, tmp_dir):
    release = _stage(f"{root}/web_logs.parquet", f"{tmp_dir}/in", 6)
    out = _run_twice(lambda: streams.stream_web_activity(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck",
                                                         glob="*.parquet"), release, 6)
    con = _expected(f"{root}/web_logs.parquet", "web_logs", star.WEB_ACTIVITY_FACT_SQL)
    assert frame_difference(out.toPandas(), con.execute(star.WEB_ACTIVITY_FACT_SQL).df()) is None


def test_session_summary_stream_matches_batch(spark, root, tmp_dir):
    release = _stage(f"{root}/web_logs.parquet", f"{tmp_dir}/in", 5)
    out = _run_twice(lambda: streams.stream_session_summary(spark, f"{tmp_dir}/in", f"{tmp_dir}/out",
                                                            f"{tmp_dir}/ck", glob="*.parquet"), release, 5)
    con = _expected(f"{root}/web_logs.parquet", "web_logs", web.SESSION_SUMMARY_SQL)
    assert frame_difference(out.toPandas(), con.execute(web.SESSION_SUMMARY_SQL).df()) is None


def test_hourly_actions_stream_matches_batch(spark, root, tmp_dir):
    release = _stage(f"{root}/web_logs.parquet", f"{tmp_dir}/in", 4)
    out = _run_twice(lambda: streams.stream_hourly_product_actions(spark, f"{tmp_dir}/in", f"{tmp_dir}/out",
                                                                   f"{tmp_dir}/ck", glob="*.parquet"), release, 4)
    con = _expected(f"{root}/web_logs.parquet", "web_logs", streams.HOURLY_PRODUCT_ACTIONS_SQL)
    assert frame_difference(out.toPandas(), con.execute(streams.HOURLY_PRODUCT_ACTIONS_SQL).df()) is None


def test_order_totals_stream_matches_batch(spark, root, tmp_dir):
    release = _stage(f"{root}/order_items.parquet", f"{tmp_dir}/in", 4)
    headers = read_table(spark, root, "order_headers")
    products = read_table(spark, root, "products")
    out = _run_twice(lambda: streams.stream_order_totals(spark, f"{tmp_dir}/in", headers, products,
                                                         f"{tmp_dir}/out", f"{tmp_dir}/ck", glob="*.parquet"),
                     release, 4)
    con = duckdb.connect()
    for n in ["order_items", "order_headers", "products"]:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{root}/{n}.parquet'")
    assert frame_difference(out.toPandas(), con.execute(streams.STREAMED_ORDER_TOTALS_SQL).df()) is None


def test_current_stock_stream_ignores_older_late_snapshots(spark, root, tmp_dir):
    # newest files first, so older snapshots arrive after newer ones
    release = _stage(f"{root}/inventory.parquet", f"{tmp_dir}/in", 4, reverse=True)
    out = _run_twice(lambda: streams.stream_current_stock(spark, f"{tmp_dir}/in", f"{tmp_dir}/out",
                                                          f"{tmp_dir}/ck", glob="*.parquet"), release, 4)
    con = _expected(f"{root}/inventory.parquet", "inventory", star.CURRENT_STOCK_SQL)
    assert frame_difference(out.toPandas(), con.execute(star.CURRENT_STOCK_SQL).df()) is None
