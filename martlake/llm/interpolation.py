"""Scores texts with a word bigram model smoothed by deleted interpolation.

A word's probability mixes its share after the previous word, its share of all
words, and an even share for every word and one unknown. The mixture weights
depend on how often the previous word was seen, and are learned by expectation-
maximisation on counts from which the predicted occurrence is deleted.

Texts are counted in chunks. Each chunk asks for the corpus counts of its n-grams;
n-grams that occur in no other chunk need no answer, as the chunk can count them
itself. So counts are exact, grow with the corpus, and no task holds all of them.
The counts at every token are stored, and both learning and scoring read them there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.text import id_share, lower_words, table
from martlake.session import materialize

CHUNK_CHARS = 3_000_000
TOKENS_AT_ONCE = 500_000  # of the stored counts that a task computes with; a longer text is taken whole
EM_ROUNDS = 60
_BINS = 4  # probabilities are binned to a quarter of a power of two for learning the weights
_MAX_SEEN = 250_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(2)  # stands for the end of a text, and for what comes before its first word


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word) & ~1 | 4
        return code


class Chunk:
    """The n-grams of some texts. Words have even codes, pairs odd ones."""

    def __init__(self, texts: list[str | None], trains: np.ndarray, hashes: _Hashes):
        if len(hashes) > _MAX_SEEN:
            hashes.clear()
        codes = []
        for text in texts:
            codes.append(np.array([*map(hashes.__getitem__, lower_words(text)), _END], dtype=np.uint64))
        self.sizes = np.array([len(c) for c in codes])
        words = np.concatenate(codes)
        self.trains = np.repeat(trains, self.sizes)
        before = np.roll(words, 1)  # the word before the first is the last text's end
        pairs = (before * _MIX ^ (words + (before >> np.uint64(31)))) * _MIX | np.uint64(1)
        self.words, self.word_at = np.unique(words, return_inverse=True)
        self.pairs, self.pair_at = np.unique(pairs, return_inverse=True)

    def own(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each distinct word and pair occurs in the training texts."""
        return (np.bincount(self.word_at[self.trains], minlength=len(self.words)),
                np.bincount(self.pair_at[self.trains], minlength=len(self.pairs)))

    def counts(self, grams: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts at every token: of the word, and of the pair with the word before."""
        order = np.argsort(grams)
        grams, totals, found = grams[order], totals[order], []
        for names, own in zip((self.words, self.pairs), self.own()):
            if len(grams):
                at = np.minimum(np.searchsorted(grams, names), len(grams) - 1)
                own = np.where(grams[at] == names, totals[at], own)
            found.append(own)
        return found[0][self.word_at], found[1][self.pair_at]


def _buckets(contexts: np.ndarray) -> np.ndarray:
    return np.log2(contexts + 1).astype(np.int64)


def _shares(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(before, 1), word / max(tokens, 1)


def learn_weights(bins: pd.DataFrame, vocabulary: int) -> np.ndarray:
    """Mixture weights (pair, word, even share) for each context bucket.

    ``bins`` has (bucket, pair, word, n): binned log2 shares, where a share of 0
    is the value 1, and the number of tokens.
    """
    weights = np.full((64, 3), 1 / 3)
    weights[:, 0] = np.where(np.arange(64) > 0, 1 / 3, 0)
    share = lambda x: np.where(x > 0, 0.0, 2.0 ** (x / _BINS))
    parts = np.stack([share(bins["pair"].to_numpy()), share(bins["word"].to_numpy()), np.full(len(bins), 1 / (vocabulary + 1))], 1)
    bucket, n = bins["bucket"].to_numpy(), bins["n"].to_numpy()
    for _ in range(EM_ROUNDS):
        claims = weights[bucket] * parts
        claims *= (n / claims.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, claims[:, k], 64) for k in range(3)], 1).astype(float)
        sums += [0.0, 0.5, 0.5]  # no weight of a general share becomes 0
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _stored(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts at a time with their stored counts: of each word, of the word before it and of the pair."""
    for batch in batches:
        for _, part in batch.groupby(batch["words"].map(len).cumsum() // TOKENS_AT_ONCE):
            word, pair = (np.concatenate(part[c].tolist()).astype(np.int64) for c in ("words", "pairs"))
            yield part, word, np.roll(word, 1), pair  # all texts end alike, and each first word follows such an end


def _chunks(rows: DataFrame) -> Callable[[pd.Series], np.ndarray]:
    """Gives ids the number of their chunk. Chunks are ranges of ids with about ``CHUNK_CHARS`` characters each."""
    size = F.coalesce(F.length("text"), F.lit(0))
    chunks = int((rows.agg(F.sum(size)).first()[0] or 0) // CHUNK_CHARS) + 1
    # An id counts once for each thousandth of a chunk that its text fills; what is left of that counts by chance.
    times = F.floor(size / (CHUNK_CHARS / 1000) + F.pmod(F.xxhash64("doc_id"), F.lit(1000)) / 1000).cast("int")
    weighted = rows.select("doc_id", times.alias("times")).filter("times > 0") \
        .select("doc_id", F.explode(F.sequence(F.lit(1), "times")))
    cuts = weighted.approxQuantile("doc_id", [i / chunks for i in range(1, chunks)], 0.1 / chunks) if chunks > 1 else []
    return lambda ids: np.searchsorted(cuts, ids.fillna(0).to_numpy(dtype="float64")).astype(np.int32)


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` (doc_id, text, ...) under a model of those where ``trains`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).
    ``base_score`` is that of single words with one added to each count. NULL and
    empty texts consist of an end alone. Every row is scored, also repeated ones
    and those without an id; a NULL ``trains`` counts as false.
    """
    rows = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    chunk_of = _chunks(rows)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            for chunk, part in batch.groupby(chunk_of(batch["doc_id"])):
                made = Chunk(part["text"].tolist(), part["trains"].to_numpy(dtype=bool), hashes)
                for grams, own in zip((made.words, made.pairs), made.own()):
                    yield pd.DataFrame({"gram": grams.view(np.int64), "chunk": np.int32(chunk), "n": own.astype(np.int32)})

    gram = Window.partitionBy("gram")
    asked = rows.mapInPandas(ask, "gram long, chunk int, n int") \
        .withColumn("total", F.sum("n").over(gram)).withColumn("place", F.row_number().over(gram.orderBy("chunk")))
    # The first row of each word also serves to count the vocabulary and all tokens.
    names = (F.col("gram") % 2 == 0) & (F.col("place") == 1) & (F.col("total") > 0)
    answers = materialize(asked.withColumn("names", names).filter("names or total != n").drop("place", "n"), "ngram-counts")
    known = answers.filter("names").agg(F.count(F.lit(1)), F.sum("total")).first()
    vocabulary, tokens = known[0], known[1] or 0

    number = "int" if tokens < 2 ** 31 else "long"

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(right):
            return pd.DataFrame(columns=["doc_id", "trains", "words", "pairs"])
        made = Chunk(right["text"].tolist(), right["trains"].to_numpy(dtype=bool), _Hashes())
        ends = np.cumsum(made.sizes)[:-1]
        word, pair = made.counts(left["gram"].to_numpy().view(np.uint64), left["total"].to_numpy())
        return pd.DataFrame({"doc_id": right["doc_id"], "trains": right["trains"],
                             "words": np.split(word, ends), "pairs": np.split(pair, ends)})

    placed = rows.withColumn("chunk", F.pandas_udf(lambda ids: pd.Series(chunk_of(ids)), "int")("doc_id"))
    counted = materialize(answers.drop("names").groupBy("chunk").cogroup(placed.groupBy("chunk")).applyInPandas(
        count, f"doc_id long, trains boolean, words array<{number}>, pairs array<{number}>"), "token-counts")

    def bin_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, *counts in _stored(batches):
            word, before, pair = (x - 1 for x in counts)  # without the occurrence itself
            with np.errstate(divide="ignore"):
                binned = [np.where(x > 0, np.round(np.log2(x) * _BINS), 1) for x in _shares(word, before, pair, tokens - 1)]
            yield pd.DataFrame({"bucket": _buckets(before), "pair": binned[0], "word": binned[1]}, dtype="int64") \
                .groupby(["bucket", "pair", "word"]).size().reset_index(name="n")

    bins = counted.filter("trains").select("words", "pairs") \
        .mapInPandas(bin_shares, "bucket long, pair long, word long, n long") \
        .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()  # bounded by the number of bins
    weights = learn_weights(bins, vocabulary)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, word, before, pair in _stored(batches):
            after, alone = _shares(word, before, pair, tokens)
            mix = weights[_buckets(before)]
            chance = mix[:, 0] * after + mix[:, 1] * alone + mix[:, 2] / (vocabulary + 1)
            sizes = part["words"].map(len).to_numpy()
            total = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": sizes, "n_known": total((word > 0).astype(np.int64)),
                                "base_score": total(np.log10((word + 1) / (tokens + vocabulary + 1))), "score": total(np.log10(chance))})

    return counted.select("doc_id", "words", "pairs") \
        .mapInPandas(score, "doc_id long, n_tokens long, n_known long, base_score double, score double") \
        .withColumn("train_tokens", F.lit(tokens).cast("long"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one seventh of them (``held_out``)."""
    held_out = id_share(F.col("doc_id"), 7) == 2
    return score_texts(table(spark, folder, "documents"), ~held_out) \
        .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
