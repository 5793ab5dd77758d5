"""Turns raw documents into a training mix, one written stage after the other.

Toxic documents go; of each class of repeated lines one stays; of each group of
near-duplicate documents one stays; documents that hold benchmark items go; and
the rest is mixed to the sources' weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.decontamination import drop_leaks
from martlake.llm.line_dedup import drop_repeated_lines
from martlake.llm.mixing import mix_to_weights
from martlake.llm.simhash import drop_near_duplicates
from martlake.llm.text import table
from martlake.llm.toxicity import score_toxicity, train_toxicity
from martlake.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a model trained on the folder's labels predicts to be toxic."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"), model) \
        .filter("predicted = 0").select("_row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first line of each class of equal and similar lines of the corpus."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by SimHash: four-word runs, at most four differing bits."""
    return drop_near_duplicates(docs, words=4, distance=4)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold an item of the folder's benchmark."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the training mix takes, with the words it takes of each (``taken``, repeats counted)."""
    return mix_to_weights(docs).filter("taken > 0")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
