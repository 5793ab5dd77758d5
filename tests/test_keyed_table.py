"""The keyed table keeps the latest value per key across batches, replays and snapshots."""

from __future__ import annotations

from martlake.sinks import versioned
from martlake.streaming.keyed_table import KeyedTable


def test_latest_value_per_key_with_snapshots_and_replays(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/t", ["k"], compact_every=2)
    batches = [
        [(1, "a0"), (2, "b0")],
        [(1, "a1")],
        [(3, "c2")],            # a snapshot holding batches 0-1 exists before this one
        [(2, "b3"), (3, "c3")],
        [(4, "d4")],
    ]
    for i, rows in enumerate(batches):
        table.upsert_batch(spark.createDataFrame(rows, "k long, v string"), i)
    table.upsert_batch(spark.createDataFrame(batches[3], "k long, v string"), 3)  # a replayed batch
    assert versioned.committed_versions(spark, f"{tmp_dir}/t/snapshots") == [1, 3]
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a1"), (2, "b3"), (3, "c3"), (4, "d4")]
    assert sorted(tuple(r) for r in table.read(upto=2).collect()) == [(1, "a1"), (2, "b0"), (3, "c2")]
