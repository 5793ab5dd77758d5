"""Streaming sources: a table's Parquet files, read in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.schemas import INPUT_SPECS
from martlake.sinks.versioned import is_folder

# A micro-batch takes new files up to this size, and at least one.
BATCH_BYTES = 4 << 30


def table_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A raw table's files as a stream with the declared schema.

    The table is ``<table>.parquet`` in ``folder``: one file, or a folder of part
    files to which more may be added. ``glob`` picks files of ``folder`` itself
    instead. Each micro-batch takes new files up to ``batch_bytes``, oldest first.
    """
    stream = spark.readStream.schema(INPUT_SPECS[table].schema).option("maxBytesPerTrigger", batch_bytes)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if glob is None and is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", glob or f"{table}.parquet").parquet(folder)


def run_until_caught_up(writer) -> None:
    """Starts a stream writer, processes everything available, then stops.

    Progress lives in the writer's checkpoint, so a later run resumes where
    this one stopped.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
