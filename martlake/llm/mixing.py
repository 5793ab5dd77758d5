"""Mixes sources to target weights by fitting each source's word budget exactly.

A source's budget first takes whole passes over the source. What is left is a
subset-sum problem over the source's documents. It is solved on counts of
documents per exact length: an even share of every length, then a bounded
knapsack over the words still missing, fewer than the longest document has.
Which documents of a length are taken, and which lengths round up, follows from
the seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from martlake.llm.text import table, word_count


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: float) -> list[float]:
    """Splits ``share`` times all words by weight; no source gets over ``max_repeats`` times its words.

    What a source cannot take is shared again among the others by weight.
    """
    caps = [s * max_repeats for s in sizes]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), min(share * sum(sizes), float(sum(caps)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= caps[i]}
        for i in full or free:
            targets[i] = float(caps[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def even_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator) -> np.ndarray:
    """The same share of the documents of every length, together at most ``budget`` words and near to it.

    What rounding leaves of one length is carried to the next longer one, from a random start, so that lengths with a
    single document give their share as well.
    """
    total = int((lengths * counts).sum())
    if not total:
        return counts * 0
    order = np.argsort(lengths)
    upto = np.floor(np.cumsum(counts[order]) * (budget / total) + rng.random()).astype(np.int64)
    take = np.empty_like(counts)
    take[order] = np.minimum(np.diff(upto, prepend=0), counts[order])
    over = int((lengths * take).sum()) - budget
    while over > 0:  # by less than the longest document: the shortest that makes up for it is left out
        taken = np.flatnonzero(take)
        enough = taken[lengths[taken] >= over]
        out = enough[lengths[enough].argmin()] if len(enough) else taken[lengths[taken].argmax()]
        take[out] -= 1
        over -= int(lengths[out])
    return take


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 17) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words.

    To ``even_counts`` come the documents that bring the sum nearest to the budget, lengths being tried in a random
    order. ``lengths`` are distinct and positive, and the budget is at most all words.
    """
    rng = np.random.default_rng(seed)
    take = even_counts(lengths, counts, budget, rng)
    left = budget - int((lengths * take).sum())
    if left <= 0:
        return take
    reached = np.zeros(2 * left, dtype=bool)  # a sum of twice the rest or more is no nearer than none
    reached[0] = True
    last = np.full(len(reached), -1)  # the length that completed each sum
    for i in rng.permutation(len(lengths)):
        length, now = int(lengths[i]), reached.copy()
        if length >= len(reached):
            continue
        for _ in range(int(counts[i] - take[i])):
            new = np.zeros_like(reached)
            new[length:] = now[:-length]
            new &= ~reached
            if not new.any():
                break
            last[new] = i
            reached |= new
            now = new
        if reached[left]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        take[last[at]] += 1
        at -= int(lengths[last[at]])
    return take


def mix_to_weights(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                   seed: int = 17) -> DataFrame:
    """Adds to ``docs`` (doc_id, source, text, ...) how many words of each document the mix takes.

    Sources are sorted, NULL last, and take ``weights`` in turn, repeating. New
    columns, which replace input columns of the same name: ``size`` (words of
    the text), ``source_size``, ``target`` (the source's budget in words) and
    ``taken`` (words taken, repeats counted; a multiple of ``size``).

    Every row is kept. A NULL or empty text has size 0 and is taken 0 times.
    Rows that repeat both id and text are taken alike, so each length with such
    rows may pass its count by their number. An empty table gives an empty
    result.

    One row per source reaches the driver. A source's lengths are fitted in one
    task: their number is at most the word count of its longest document.
    """
    spark = docs.sparkSession
    # The source as a key that is never NULL, so that all joins can name their columns.
    added = ["size", "source_size", "target", "taken"]
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in added]).alias("_row"), word_count(F.col("text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("_draw"))
    slim = rows.select("_source", "size", "_draw")
    lengths = slim.groupBy("_source", "size").agg(F.count(F.lit(1)).alias("docs")).persist()
    sources = sorted(lengths.groupBy("_source").agg(F.sum(F.col("size") * F.col("docs")).alias("words")).collect(),
                     key=lambda r: (not r["_source"], r["_source"]))
    sizes = [r.words for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, max_repeats)
    budgets = spark.createDataFrame([(r["_source"], r.words, t) for r, t in zip(sources, targets)],
                                    "_source string, source_size long, target double")

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size")  # so that the seed decides alone
        words, target = int(part.source_size.iloc[0]), float(part.target.iloc[0])
        passes = int(target // words) if words else 0
        real = (part["size"] > 0).to_numpy()
        extra = np.zeros(len(part), dtype=np.int64)
        extra[real] = fit_counts(part["size"].to_numpy()[real], part["docs"].to_numpy()[real],
                                 round(target - passes * words), seed)
        return part.assign(extra=extra, passes=passes)

    plan = lengths.join(F.broadcast(budgets), "_source").groupBy("_source") \
        .applyInPandas(fit, "_source string, size long, docs long, source_size long, target double, extra long, "
                            "passes long").persist()

    # The draw of the last document taken of each length: first its bin among the square root of their number,
    # from counts, then its rank within that bin. No task sorts all documents of a length.
    partial = plan.filter("extra > 0 and extra < docs").select("_source", "size", "docs", "extra")
    binned = slim.join(partial, ["_source", "size"]) \
        .withColumn("bin", F.floor(F.col("_draw") / F.lit(2.0 ** 63) * F.ceil(F.sqrt("docs"))))
    length = Window.partitionBy("_source", "size")
    bins = binned.groupBy("_source", "size", "bin").agg(F.count(F.lit(1)).alias("n"), F.first("extra").alias("extra")) \
        .withColumn("upto", F.sum("n").over(length.orderBy("bin"))) \
        .filter("upto >= extra and upto - n < extra") \
        .select("_source", "size", "bin", (F.col("extra") - F.col("upto") + F.col("n")).alias("nth"))
    last = binned.join(bins, ["_source", "size", "bin"]) \
        .withColumn("rank", F.row_number().over(length.orderBy("_draw"))).filter("rank = nth") \
        .select("_source", "size", F.col("_draw").alias("_last"))
    chosen = plan.join(last, ["_source", "size"], "left").select(
        "_source", "size", "source_size", "target", F.col("passes").alias("_passes"),
        F.when(F.col("extra") == F.col("docs"), F.lit(2 ** 63 - 1)).otherwise(F.coalesce("_last", F.lit(-1)))
        .alias("_last"))
    taken = (F.col("_passes") + (F.col("_draw") <= F.col("_last")).cast("long")) * F.col("size")
    return rows.join(chosen, ["_source", "size"]).withColumn("taken", taken).select("_row.*", *added)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document: 150% of all words, sources weighted 3, 1, 2 in turn."""
    return mix_to_weights(table(spark, folder, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken")
