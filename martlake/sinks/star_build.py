"""Full rebuild of the star schema into catalog tables.

Facts are dropped before dimensions and dimensions are written before facts.
Each table is written once; its row count and key violations are then read
from the stored Parquet (only the key columns are scanned). Facts are laid
out by month and their indexed keys (see ``martlake.sinks.layout``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.schemas import DIMENSIONS, FACT_LAYOUT, FACTS, STAR_SPECS
from martlake.plans.star import Star
from martlake.sinks.catalog import conform_types, create_database, drop_star_schema
from martlake.sinks.layout import clustered


def flag_key_violations(df: DataFrame, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The star table with ``_bad``: its key is NULL or repeated, or a non-NULL
    foreign key has no parent. Orphans are reported, never dropped; the joins
    keep one row per input row because their right sides are distinct."""
    spec = STAR_SPECS[name]
    pk = spec.primary_key
    dup = (df.groupBy(pk).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .select(pk, F.lit(True).alias("_dup")))
    flagged = df.join(dup, pk, "left")
    conds = [F.col(pk).isNull(), F.col("_dup").isNotNull()]
    for i, fk in enumerate(spec.foreign_keys):
        parent = (tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
                  .withColumn(f"_p{i}", F.lit(True)))
        flagged = flagged.join(parent, fk.column, "left")
        conds.append(F.col(fk.column).isNotNull() & F.col(f"_p{i}").isNull())
    bad = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])
    return flagged.withColumn("_bad", bad)


def build_star_schema(spark: SparkSession, star: Star, database: str, location: str) -> DataFrame:
    """Rebuilds all eight star tables in ``database`` and reports rows and key violations."""
    create_database(spark, database, location)
    drop_star_schema(spark, database)
    for name in DIMENSIONS:
        conform_types(star.table(name), STAR_SPECS[name]).write.mode("overwrite").saveAsTable(f"{database}.{name}")
    for name in FACTS:
        date_col, keys = FACT_LAYOUT[name]
        fact = clustered(conform_types(star.table(name), STAR_SPECS[name]), date_col, keys)
        fact.write.mode("overwrite").partitionBy("month_id").saveAsTable(f"{database}.{name}")
    stored = {n: spark.table(f"{database}.{n}") for n in DIMENSIONS + FACTS}
    rows = []
    for name in DIMENSIONS + FACTS:
        flagged = flag_key_violations(stored[name], name, stored)
        rows.append(flagged.agg(F.count(F.lit(1)).alias("rows_written"),
                                F.count_if("_bad").cast("long").alias("key_violations"))
                    .select(F.lit(name).alias("table_name"), "rows_written", "key_violations"))
    return reduce(lambda a, b: a.unionByName(b), rows)
