"""A table keyed by some columns, kept current by streaming micro-batches.

Streaming aggregations in update mode emit, for every key touched by a
micro-batch, the key's complete new value. Each attempt at a micro-batch
writes its rows to a new folder ``batches/batch_id=N/attempt=<time>-<id>`` and
then a marker; a batch replayed after a failure simply adds a later attempt,
and readers take the latest marked attempt of every batch, so each batch
counts exactly once and nothing is ever deleted. Reading takes, per key, the
row of the highest batch: the latest value.

So that reads do not scan an ever longer history, every ``compact_every``
batches the current values are written as a snapshot ``snapshots/v=N`` (N the
last batch it includes) with a marker written last. A read then takes the
newest marked snapshot plus only the batches after it. Older folders are left
for the storage's retention policy to expire.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sinks import versioned


class KeyedTable:
    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], compact_every: int = 50):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    @property
    def _batches(self) -> str:
        return f"{self.folder}/batches"

    @property
    def _snapshots(self) -> str:
        return f"{self.folder}/snapshots"

    def upsert_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` target: writes this attempt's rows, then its marker."""
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._batches}/batch_id={batch_id}/attempt={attempt}"
        batch.write.mode("errorifexists").parquet(path)
        versioned.write_marker(self.spark, path)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def _attempt_paths(self, after: int | None, upto: int | None) -> list[str]:
        """The latest marked attempt of every batch in (after, upto]."""
        paths = []
        for name in versioned.list_children(self.spark, self._batches):
            m = re.fullmatch(r"batch_id=(\d+)", name)
            if not m:
                continue
            n = int(m.group(1))
            if (after is not None and n <= after) or (upto is not None and n > upto):
                continue
            folder = f"{self._batches}/{name}"
            marked = sorted(a for a in versioned.list_children(self.spark, folder)
                            if versioned.exists(self.spark, f"{folder}/{a}/{versioned.MARKER}"))
            if marked:
                paths.append(f"{folder}/{marked[-1]}")
        return paths

    def read(self, upto: int | None = None) -> DataFrame:
        """Latest value per key. The max over (batch_id, row) combines map-side."""
        versions = versioned.committed_versions(self.spark, self._snapshots)
        snap = max((v for v in versions if upto is None or v <= upto), default=None)
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(versioned.version_path(self._snapshots, snap))
                         .withColumn("batch_id", F.lit(snap)))
        paths = self._attempt_paths(snap, upto)
        if paths:
            history = (self.spark.read.option("basePath", self._batches).parquet(*paths).drop("attempt"))
            parts.append(history)
        if not parts:
            raise FileNotFoundError(f"{self.folder} holds no batches")
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, batch_id: int) -> None:
        """Writes the current values up to ``batch_id`` as a marked snapshot (once)."""
        path = versioned.version_path(self._snapshots, batch_id)
        if versioned.exists(self.spark, f"{path}/{versioned.MARKER}"):
            return
        if versioned.exists(self.spark, path):
            return  # an earlier attempt stopped half-way; the next compaction covers these batches
        self.read(upto=batch_id).write.mode("errorifexists").parquet(path)
        versioned.write_marker(self.spark, path)
