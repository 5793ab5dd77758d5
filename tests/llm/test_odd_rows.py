"""Every corpus operator and pipeline stage takes odd tables: NULLs, empty and long texts, repeated rows, no rows, clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from martlake.llm import ( mixing
                          )

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, doc string, line int"
LONG = "word and other words of it " * 4000
# Made-up texts: the same row twice, equal texts, a row without an id, and texts without words.
ROWS = [(i, t, None, s, None, "x", "y", "z", 1) for i, t, s in [
    (1, "one two three four five", "a"), (1, "one two three four five", "a"), (2, "one two three four five", None),
    (3, None, "a"), (4, "", "b"), (5, " \n\t ", None), (6, LONG, "b"), (7, LONG, "b"), (None, "no id here at all", "a"),
    (None, None, None), (8, "you idiot", "a"), (9, "you \U0001f600 漢字かな交じり文", "c")]]

VOCABULARY = [bytes([b]) for b in range(256)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage(spark, tmp_path, name, stage):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    spark.createDataFrame([(8, 0, 1), (1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a passage of the benchmark"), (2, None)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    made = stage(spark, docs, str(tmp_path))
    assert made.count() > 0
    assert name == "mixing" or made.columns == docs.columns
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
