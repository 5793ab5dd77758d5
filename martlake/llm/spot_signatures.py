"""Fingerprints of documents by SpotSigs: the content words that follow common words.

Every common word is an anchor; the next few content words after it form a
signature. Edits change only the signatures around them, and layout, case and
signs change none. A fingerprint is the set of a text's signatures. Sets whose
sizes differ too much cannot be similar, so documents are compared within
partitions by set size, and only where they share one of their rarest signatures.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.components import connected_components
from martlake.session import materialize

ANCHORS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine im ist mit und von zu
au de des du en est et la le les pour que sur un une
con de del el en la las los para por que un una y
""".split())
CHAIN = 3  # content words in a signature
# One in so many other words is an anchor as well, chosen by hash, for texts in which common words are rare.
OTHER_ANCHORS = 16
# Documents compared in one task; larger groups are cut into blocks, and each pair of blocks is compared.
BLOCK = 1 << 11

_SIGNS = re.compile(r"[\W_]+")
_MAX_SEEN = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    """A word's hash, with the lowest bit set for anchors; 0 for common words and lone signs, which only anchor."""

    def __missing__(self, raw: str) -> int:
        word = _SIGNS.sub("", raw)
        code = 0
        if word and word not in ANCHORS:
            number = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) | 2
            code = number | 1 if (number >> 32) % OTHER_ANCHORS == 0 else number & ~1
        if len(self) > _MAX_SEEN:
            self.clear()
        self[raw] = code
        return code


WORDS = _Words()


def signatures(text: str | None) -> np.ndarray:
    """The text's distinct signatures in ascending order, 32 bits each; none for texts without content words.

    The text's start is an anchor too, with shorter chains besides, so that texts of a few words can be compared.
    """
    found = (text or "").lower().split()
    codes = np.fromiter((WORDS[w] for w in found), dtype=np.uint64, count=len(found))
    content = codes[codes > 0]
    if not len(content):
        return np.empty(0, dtype=np.uint32)
    before = np.cumsum(codes > 0)  # content words up to each place, which is where the chain after it starts
    starts = np.unique(np.append(before[(codes == 0) | (codes & np.uint64(1) > 0)], 0))
    starts = starts[starts < len(content)]
    padded = np.append(content, np.zeros(CHAIN, dtype=np.uint64))
    chain, first = np.zeros(len(starts), dtype=np.uint64), np.zeros(CHAIN, dtype=np.uint64)
    for k in range(CHAIN):
        chain = (chain ^ padded[starts + k]) * _MIX
        chain ^= chain >> np.uint64(29)
        first[k] = chain[0]
    return np.unique((np.append(chain, first) >> np.uint64(32)).astype(np.uint32))


def encode(found: np.ndarray) -> str:
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 1 for two empty ones, and 0 if their sizes rule out ``least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    common = small + large - len(np.union1d(a, b))
    return common / (small + large - common)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Adds ``fingerprint`` to ``docs`` (text, ...), replacing a column of that name.

    It is the base64 form of the signatures; empty for NULL, empty and blank
    texts and those of common words and signs alone. Equal texts have equal ones.
    """
    @F.pandas_udf("string")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(signatures(t)) for t in texts], dtype="object")

    return docs.withColumn("fingerprint", made("text"))


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups ``docs`` (doc_id, text, ...) whose fingerprints have at least this Jaccard similarity.

    Returns (doc_id, class_id): the smallest id that links lead to. Documents
    without signatures are in one class. Rows that repeat an id keep one row
    each; rows without an id have the class of the documents with their
    fingerprint, or NULL.
    """
    made = materialize(fingerprints(docs.select("doc_id", "text")).drop("text"), "spot-fingerprints")
    sets = materialize(made.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).filter("id is not null"), "spot-sets")
    rows = sets.filter("fingerprint != ''")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [decode(f) for f in part["fingerprint"]]
            yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), [len(f) for f in found]),
                                "size": np.repeat([len(f) for f in found], [len(f) for f in found]),
                                "signature": np.concatenate([*found, []]).astype("int64")})

    # Two sets this similar share one of the rarest size - ceil(threshold * size) + 1 signatures of each.
    spots = rows.mapInPandas(spread, "id long, size long, signature long")
    counts = spots.groupBy("signature").agg(F.count(F.lit(1)).alias("docs"))
    by_rarity = F.sort_array(F.collect_list(F.struct("docs", "signature")))
    rare = spots.join(counts, "signature").groupBy("id", "size").agg(by_rarity.alias("by_rarity")) \
        .withColumn("signature", F.explode(F.slice("by_rarity", 1, (F.col("size") - F.ceil(F.col("size") * threshold) + 1)
                                                   .cast("int")))) \
        .select("id", "signature.signature", "signature.docs", F.floor(F.log("size") / -math.log(threshold)).alias("part")) \
        .filter("docs > 1")
    # Each set meets those of its own partition by size and of the next one.
    blocks = F.ceil(F.col("docs") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    keyed = rare.withColumn("part", F.explode(F.array("part", F.col("part") + 1))).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .select("id", "signature", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        ids, found = part["id"].tolist(), [decode(f) for f in part["fingerprint"]]
        root, links = list(range(len(ids))), []
        for i in range(len(ids)):
            for j in range(i):
                if root[i] != root[j] and likeness(found[i], found[j], threshold) >= threshold:
                    links.append((ids[i], ids[j]))
                    old, new = root[i], root[j]
                    root = [new if r == old else r for r in root]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    groups = ["signature", "part", "low", "high"]
    shared = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    links = keyed.join(shared, groups).join(rows, "id").groupBy(*groups).applyInPandas(link, "a long, b long")
    classes = connected_components(links)
    named = sets.join(classes, sets["id"] == classes["node"], "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("class_id"))
    return made.join(named, "fingerprint", "left").select("doc_id", "class_id")
