"""Scores texts for toxicity with gradient-boosted trees over a few dense features.

The features are counts that survive long texts: how dense insults are, how
close they stand to the reader ("you"), how many are disguised (``1d1ot``,
``i.d.i.o.t``), and how much of the text is capitals and punctuation. The
lexicon of insults starts from a short list and is extended by word starts that
mark toxic labelled texts, which covers inflections and other languages.
Isotonic regression turns the trees' scores into shares of toxic texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.text import id_share, table
from martlake.session import materialize

INSULTS = ["bastard", "bitch", "clown", "disgusting", "dumb", "freak", "garbage", "idiot", "imbecile", "jerk", "loser",
           "moron", "pathetic", "pig", "scum", "shut up", "stupid", "trash", "ugly", "useless", "vermin", "worthless"]
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "tu", "toi", "te", "ti",
                 "vous", "votre", "usted", "ustedes"]

# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

# The model is fitted on at most so many labelled texts, chosen by a hash of their ids; scoring has no bound.
MAX_LABELLED = 20_000
# Lengths of the word starts that the lexicon may learn, and how far above chance (in standard deviations) they must be.
STARTS, SURPRISE = (4, 5, 6), 7.0
NEAR = 3  # words between an insult and a second person that count as close
FEATURES = ["insults", "insult_share", "insults_near_reader", "disguised_share", "reader_share", "capitals_share",
            "exclamations", "questions", "signs", "words"]

_INSULT, _DISGUISED, _READER, _CAPITALS = 1, 2, 4, 8
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[\W_]+")
_MAX_SEEN = 300_000


class _Words(dict):
    """What each word is, as bits; worked out when a word is first seen."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon, self.reader = lexicon, frozenset(SECOND_PERSON)

    def _insult(self, word: str) -> bool:
        return word in self.lexicon or any(word[:n] in self.lexicon for n in STARTS if len(word) > n)

    def __missing__(self, raw: str) -> int:
        word = _EDGES.sub("", raw)
        low = word.lower()
        kind = _CAPITALS if len(word) > 2 and word.isupper() else 0
        kind |= _READER if low in self.reader else 0
        if self._insult(low):
            kind |= _INSULT
        elif not low.isalpha() and self._insult(_INNER.sub("", raw.lower().translate(DISGUISES))):
            kind |= _INSULT | _DISGUISED
        if len(self) > _MAX_SEEN:
            self.clear()
        self[raw] = kind
        return kind


def text_features(text: str | None, words: _Words) -> list[float]:
    """The values of ``FEATURES`` for a text; all 0 for a NULL, empty or blank one."""
    found = (text or "").split()
    if not found:
        return [0.0] * len(FEATURES)
    kinds, n = np.fromiter((words[w] for w in found), dtype=np.int8, count=len(found)), len(found)
    insult, reader = (kinds & _INSULT) > 0, np.flatnonzero(kinds & _READER)
    at = np.flatnonzero(insult)
    close = np.searchsorted(reader, at + NEAR, "right") > np.searchsorted(reader, at - NEAR)
    count = lambda sign: text.count(sign) / n
    return [float(np.log1p(len(at))), len(at) / n, float(np.log1p(close.sum())), float(((kinds & _DISGUISED) > 0).mean()),
            len(reader) / n, float(((kinds & _CAPITALS) > 0).mean()), count("!"), count("?"),
            sum(map(count, "#$%&*@")), float(np.log1p(n))]


def _with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _Words(lexicon)
        for texts in batches:
            yield pd.Series([text_features(t, words) for t in texts])

    return docs.withColumn("_features", array_to_vector(features("text")))


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """The listed insults and the word starts that are far more frequent in toxic texts of (text, toxic) than by chance."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            texts, toxic = Counter(), Counter()
            for text, label in zip(part["text"], part["toxic"]):
                words = {_EDGES.sub("", w) for w in set((text or "").lower().split())}
                starts = {w[:n] for w in words if w.isalpha() for n in STARTS if len(w) >= n}
                texts.update(starts)
                toxic.update(starts if label else ())
            yield pd.DataFrame({"start": pd.Series(list(texts), dtype="object"), "texts": list(texts.values()), "toxic": [toxic[s] for s in texts]})

    share = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.5
    found = labelled.mapInPandas(count, "start string, texts long, toxic long").groupBy("start") \
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")) \
        .filter((F.col("toxic") * 2 > F.col("texts")) & (F.col("toxic") - F.col("texts") * share >
                                                         SURPRISE * F.sqrt(F.col("texts") * share * (1 - share)))) \
        .select("start").collect()  # from a bounded number of texts
    return frozenset(INSULTS) | {r.start for r in found}


@dataclass
class ToxicityModel:
    """A fitted model; where the labels have one class only, ``trees`` is None and every text has the score ``share``."""

    lexicon: frozenset[str]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fits a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    A document labelled twice counts as toxic if either label says so. NULL labels are ignored.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-labelled")
    lexicon = learn_lexicon(sample)
    rows = materialize(_with_features(sample, lexicon).select(
        F.col("toxic").cast("double").alias("label"), "_features",
        # A quarter calibrates what the trees have learned from the rest.
        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("calibrates")), "toxicity-features")
    counts = {(r["calibrates"], r["label"]): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    toxic, total = sum(n for (_, y), n in counts.items() if y), sum(counts.values())
    if len({y for c, y in counts if not c}) < 2:
        return ToxicityModel(lexicon, (toxic + 0.5) / (total + 1))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=5) \
        .fit(rows.filter("not calibrates").coalesce(4))
    held = rows.filter("calibrates") if len({y for c, y in counts if c}) == 2 else rows
    calibration = IsotonicRegression(featuresCol="_score", labelCol="label").fit(_tree_score(trees, held))
    return ToxicityModel(lexicon, toxic / total, trees, calibration)


def _tree_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability").transform(rows) \
        .withColumn("_score", vector_to_array("_probability")[1]).drop("_probability")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), which replace input columns of these names."""
    docs = docs.drop("score", "predicted").select(F.struct("*").alias("_row"), "text")
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(model.share))
    else:
        scored = model.calibration.setPredictionCol("_calibrated") \
            .transform(_tree_score(model.trees, _with_features(docs, model.lexicon))) \
            .withColumn("score", F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)))
    return scored.select("_row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of one fifth of them (``held_out``)."""
    docs, held_out = table(spark, folder, "documents"), id_share(F.col("doc_id"), 5) == 0
    model = train_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "score", "predicted")
