"""Byte-level BPE against the tiktoken library, with texts made up to be awkward."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from martlake.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdeéñ漢字😀 1'!\n\t ́\x00", k=rng.randrange(60))) for _ in range(300)]
    return texts + [None, "", " ", "   \n  x", "I'll don't 'S", "a" * 30000, " " * 3000 + "b", "<|endoftext|>", "the the the"] * 2


@pytest.mark.parametrize("chunk", [200, 1 << 23])
def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, monkeypatch, chunk):
    monkeypatch.setattr(byte_pairs, "CHUNK", chunk)
    texts, library = _texts(), _library(ranks)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert bytes(found[i].bytes) == (text or "").encode()


def test_other_columns_come_through(spark, ranks):
    rows = [(1, "a b", "r", 5, "w"), (1, "a b", "r", 5, "w"), (None, "a", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, `a chunk` int, ids string")
    coded = byte_pairs.encode_texts(docs, ranks)
    assert coded.columns == ["doc_id", "row", "a chunk", "ids"]
    assert sorted((r.doc_id or 0, r.row or "", r["a chunk"] or 0, len(r.ids)) for r in coded.collect()) == \
        [(0, "", 0, 0), (0, "", 0, 1), (1, "r", 5, 2), (1, "r", 5, 2)]
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_decoding_odd_ids(spark, ranks):
    rows = spark.createDataFrame([(1, [0, 999999]), (2, None), (3, [None, 0]), (4, [])], "doc_id long, ids array<int>")
    found = dict(byte_pairs.decode_ids(rows, ranks).select("doc_id", F.hex("bytes")).collect())
    assert found == {1: None, 2: None, 3: None, 4: ""}
