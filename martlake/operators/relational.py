"""Relational building blocks: dense ids, lateral fan-out and parent sampling.

Dense ids never use an unpartitioned window (which moves every row to one
task). Rows are range-partitioned on the ordering key, each partition numbers
its rows locally, and only the per-partition totals - one row per partition -
are summed into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.draws import row_hash
from martlake.session import materialize

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_ids(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_number",
              start: int = 1, partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = start, start+1, ... in the order of ``order_by``, without gaps.

    ``order_by`` must order the rows totally (include a unique key as the last
    column) for the ids to be reproducible. The ranged and numbered rows are
    written to the shared folder before the offsets are added, so a lost
    executor cannot renumber them.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = _partitions(df, partitions)
    tagged = materialize(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))),
                         "dense-ids")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long")) \
        .drop("_part", "_pos", "_offset")


def prefix_sums(df: DataFrame, order_by: Sequence[str], counts: dict[str, Column],
                partitions: int | None = None) -> DataFrame:
    """Adds, for each of ``counts``, its sum over all rows before this one in the order of ``order_by``.

    Numbers the children of parents that know how many they have: a child's id is its parent's sum plus its own place,
    and only the parents are sorted. ``order_by`` must order the rows totally.
    """
    tagged = materialize(df.withColumns(counts).repartitionByRange(_partitions(df, partitions), *order_by)
                         .withColumn("_part", F.spark_partition_id()), "prefix-sums")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy("_part").agg(*[F.sum(c).alias(c) for c in counts]) \
        .select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in counts])
    within = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    return tagged.join(F.broadcast(totals), "_part") \
        .withColumns({c: (F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_{c}")).cast("long") for c in counts}) \
        .drop("_part", *[f"_{c}" for c in counts])


def fan_out(df: DataFrame, count_col: str, pos_col: str = "pos") -> DataFrame:
    """Lateral expansion: a row with count n becomes n rows with ``pos_col`` 0..n-1.

    Rows with a count below 1 yield nothing (``sequence`` would count down).
    """
    return (df.filter(F.col(count_col) > 0)
            .withColumn(pos_col, F.explode(F.sequence(F.lit(0), (F.col(count_col) - 1).cast("int")))))


def number_parents(parent: DataFrame, key: str, ordinal: str = "_ordinal") -> tuple[DataFrame, int]:
    """Distinct non-NULL parent keys numbered 1..P in key order, and P."""
    keys = parent.select(key).filter(F.col(key).isNotNull()).distinct()
    n = keys.count()
    return dense_ids(keys, [key], ordinal), n


def sample_parent(child: DataFrame, parents: DataFrame, parent_key: str, n_parents: int,
                  seed: int, tag: str, child_keys: Sequence[str], out_col: str | None = None,
                  ordinal: str = "_ordinal") -> DataFrame:
    """Gives each child row one parent, uniformly and with replacement.

    ``parents`` must be numbered 1..n_parents in ``ordinal`` (see
    ``number_parents``). The child draws an ordinal from its own keys and joins
    on it; the join lets adaptive execution broadcast a small parent table.
    """
    out_col = out_col or parent_key
    h = row_hash(seed, tag, *child_keys)
    drawn = child.withColumn("_draw", (F.pmod(h, F.lit(n_parents)) + 1).cast("long"))
    picked = parents.select(F.col(ordinal).alias("_draw"), F.col(parent_key).alias(out_col))
    return drawn.join(broadcast_if_small(picked, n_parents), "_draw").drop("_draw")


# A parent side with at most this many rows is broadcast when sampled from.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when its (already counted) size is at most ``max_rows``.

    Joining many rows to a few keys by shuffling would send each key's rows to
    one task; a checked broadcast avoids that. A larger side has enough
    distinct keys to spread evenly, so it is left to a shuffle join.
    """
    return F.broadcast(df) if n_rows <= max_rows else df
