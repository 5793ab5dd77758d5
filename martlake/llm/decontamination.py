"""Finds benchmark items in training documents, also when they were edited or paraphrased.

Each word n-gram of the items is a seed: a document that holds one is aligned with
the item around it by Smith-Waterman, unless too few of the item's words are near
for any alignment to reach the threshold. The score is the share of the best
possible alignment, so copies with changed, missing or added words still score
high, while common phrases alone do not.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.text import table

NGRAM = 3
MATCH, MISMATCH, GAP = 2, -1, -1
THRESHOLD = 0.5
# Items are sent to the tasks in blocks of so many characters; each block takes a pass over the documents.
BLOCK_CHARS = 16 << 20

_BITS = 21  # of a word's number within an n-gram's
_SIGNS = re.compile(r"[\W_]+")
_MAX_SEEN = 300_000


class ItemIndex:
    """The words and n-grams of a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.items = {}
        for item, text in items:
            words = [w for w in (_SIGNS.sub("", w) for w in text.lower().split()) if w]
            if words:
                self.items[item] = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
        self.holders: dict[int, set[int]] = defaultdict(set)
        for item, words in self.items.items():
            for gram in self.grams(words, min(NGRAM, len(words)))[0].tolist():
                self.holders[gram].add(item)
        self.seeds = np.array(sorted(self.holders), dtype=np.int64)
        self.seen: dict[str, int] = {}

    @staticmethod
    def grams(numbers: np.ndarray, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams whose words all occur in items, as numbers, and their places."""
        at = np.arange(len(numbers) - n + 1)
        for k in range(n):
            at = at[numbers[at + k] > 0]
        found = np.zeros(len(at), dtype=np.int64)
        for k in range(n):
            found = (found << _BITS) | numbers[at + k]
        return found, at

    def words(self, text: str | None) -> np.ndarray:
        """A document's words that are more than signs, as numbers; 0 for words that no item has."""
        seen, found = self.seen, []
        if len(seen) > _MAX_SEEN:
            seen.clear()
        for raw in (text or "").lower().split():
            number = seen.get(raw)
            if number is None:
                word = _SIGNS.sub("", raw)
                number = seen[raw] = self.numbers.get(word, 0) if word else -1
            found.append(number)
        numbers = np.array(found, dtype=np.int64)
        return numbers[numbers >= 0]

    def hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The seeds in a document and their places."""
        lengths = sorted({min(NGRAM, len(w)) for w in self.items.values()})
        found, at = map(np.concatenate, zip(*(self.grams(numbers, n) for n in lengths)))
        place = np.minimum(np.searchsorted(self.seeds, found), len(self.seeds) - 1)
        real = self.seeds[place] == found
        return found[real], at[real]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman: the best local alignment's share of the item's full score, and the place after its last word."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # gaps within the row
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / (MATCH * len(item)), end


def _matches(index: ItemIndex, text: str | None, threshold: float) -> Iterator[tuple[int, float, int]]:
    """(item, score, place after the last aligned word) for each item that the text holds."""
    numbers = index.words(text)
    places = defaultdict(list)
    for gram, at in zip(*(x.tolist() for x in index.hits(numbers))):
        for item in index.holders[gram]:
            places[item].append(at)
    for item, found in places.items():
        words, best = index.items[item], (0.0, 0)
        found.sort()
        start = 0
        for i in range(1, len(found) + 1):  # seeds further apart than the item is long are aligned on their own
            if i == len(found) or found[i] - found[i - 1] > len(words):
                low = max(found[start] - len(words), 0)
                passage, start = numbers[low:found[i - 1] + 2 * len(words)], i
                if np.isin(words, passage).mean() >= threshold:  # no alignment scores more than this share
                    score, end = align(words, passage)
                    best = max(best, (score, low + end))
        if best[0] >= threshold:
            yield item, *best


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document of ``docs`` (doc_id, text) and a benchmark item (item_id, text) that it holds.

    Returns (doc_id, item_id, score, end_word): ``score`` is 1 for a copy, and
    ``end_word`` counts the document's words up to the end of the passage.
    Items without words match nothing, as do NULL and empty texts. Rows that
    repeat a document or an item are found as often as they occur, items once
    per item_id. Case and signs are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.filter("item_id is not null and text is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    result = spark.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = ItemIndex([(r.item_id, r.text) for r in own])
        if not index.items:
            continue

        def match(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for part in batches:
                found = [(doc, *m) for doc, text in zip(part["doc_id"], part["text"])
                         for m in _matches(index, text, threshold)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "score", "end_word"])

        result = result.union(docs.select("doc_id", "text")
                              .mapInPandas(match, "doc_id long, item_id long, score double, end_word long"))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an id are kept or dropped by their text."""
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), "text", F.xxhash64("doc_id", "text").alias("_key"))
    leaks = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark, threshold)
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select("_row.*")


def find_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the score of their alignment."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
