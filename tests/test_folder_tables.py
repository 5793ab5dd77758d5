"""Streams read a table that is a folder of part files like one that is a single file."""

from __future__ import annotations

import os

import pytest

from martlake import jobs
from martlake.schemas import INPUT_SPECS
from tests.compare import frame_difference

STREAMS = [jobs.stream_web_activity, jobs.stream_hourly_product_actions, jobs.stream_order_totals,
           jobs.stream_session_summary, jobs.stream_current_stock]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    single = os.path.join(data_dir, "sf0.001")
    parts = str(tmp_path_factory.mktemp("parts"))
    for name in INPUT_SPECS:
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    return single, parts


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_same_rows_from_a_folder(spark, folders, job):
    single, parts = (job(spark, f).toPandas() for f in folders)
    assert len(single)
    assert frame_difference(parts, single) is None
