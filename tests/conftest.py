"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from martlake.session import local_session

RAW_TABLES = ["product_catalog", "customers", "stores", "products", "order_headers", "order_items",
              "inventory", "shipments", "web_logs"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app="martlake-tests")
    yield session


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="martlake-test-")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for n in RAW_TABLES:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{root}/{n}.parquet'")
    return con
