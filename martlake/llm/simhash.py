"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint has 64 bits; two documents are linked when at most ``distance``
of them differ. The bits are cut into ``distance + 1`` segments on a ring. If
two fingerprints are that close, some segment starts a chain in which the first
k segments differ in at most k * distance / (distance + 1) bits together, for
every k. So the first segment is equal, which gives groups to compare in, and
each further segment prunes pairs before the whole distance is counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.components import connected_components
from martlake.llm.text import lower_words, table
from martlake.session import materialize

# Fingerprints compared in one task. Larger groups are cut into blocks, and each pair of blocks is compared.
BLOCK = 1 << 15
# Fingerprints that a group has on average, for fewer and larger tasks.
GROUP = 1 << 12


def fingerprint(text: str | None, words: int) -> int:
    """SimHash over all runs of ``words`` words: a bit is set if it is in over half of their XXH64 hashes.

    A text with fewer words is one run; a text without words has fingerprint 0.
    """
    found = lower_words(text)
    if not found:
        return 0
    joined, n = b" ".join(found), max(len(found) - words + 1, 1)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(words, len(found)) - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def _segments(distance: int) -> list[tuple[int, int]]:
    """Start (from the highest bit) and width of each segment."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _forest(prints: np.ndarray, segment: int, distance: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints that are equal in ``segment``: enough links to connect all that are linked."""
    parts = _segments(distance)
    start, parts = np.uint64(parts[segment][0]), parts[segment:] + parts[:segment]
    turned = (prints << start) | (prints >> (np.uint64(64) - start)) if start else prints
    order = np.argsort(turned)
    turned, widths = turned[order], np.cumsum([w for _, w in parts])
    masks = [np.uint64((1 << 64) - (1 << (64 - int(w)))) for w in widths]
    first, root, links = turned & masks[0], np.arange(len(prints)), []

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    at, step = np.arange(len(prints)), 0
    while True:  # compares each fingerprint with the one ``step`` places on
        step += 1
        at = at[at + step < len(prints)]
        at = at[first[at] == first[at + step]]
        if not len(at):
            return links
        pairs = at[root[at] != root[at + step]]
        differ = turned[pairs] ^ turned[pairs + step]
        for k, mask in enumerate(masks, 1):
            near = np.bitwise_count(differ & mask) <= k * distance // (distance + 1)
            pairs, differ = pairs[near], differ[near]
        for i in pairs.tolist():
            a, b = top(i), top(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(order[i]), int(order[i + step])))
        if len(pairs):
            while (root != root[root]).any():
                root = root[root]


def linked_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (print, id) at most ``distance`` bits apart.

    They connect what all such pairs would connect, without listing every pair.
    """
    bits = max(0, min(64 // (distance + 1), (prints.count() // GROUP).bit_length()))
    starts = F.array(*[F.struct(F.lit(i).alias("segment"), (F.shiftrightunsigned(
        F.shiftleft("print", s), 64 - bits) if bits else F.lit(0).cast("long")).alias("value"))
        for i, (s, _) in enumerate(_segments(distance))])
    members = prints.select("print", "id", F.inline(starts))
    sizes = members.groupBy("segment", "value").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pairs = members.join(sizes, ["segment", "value"]).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("print", "id", "segment", "value", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"))

    def link(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        ids = part["id"].to_numpy()
        found = _forest(part["print"].to_numpy().view(np.uint64), int(key[0]), distance)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return pairs.groupBy("segment", "value", "low", "high").applyInPandas(link, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text, ...): (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. NULL and empty texts have fingerprint 0, which is linked like
    any other. Rows that repeat an id keep one row each. A row without an id is
    a copy of the documents with its fingerprint; where there are none, its
    component is NULL.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    made = materialize(docs.select("doc_id", prints("text").alias("print")), "fingerprints")
    firsts = made.groupBy("print").agg(F.min("doc_id").alias("id"))
    groups = connected_components(linked_prints(firsts.filter("id is not null"), distance))
    named = firsts.join(groups, firsts["id"] == groups["node"], "left") \
        .select("print", F.coalesce("component", "id").alias("component_id"))
    return made.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                                            "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word runs, at most four differing bits."""
    return simhash_groups(table(spark, folder, "documents"), words=4, distance=4)


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay, as nothing tells them apart from each other.
    """
    groups = simhash_groups(docs, words, distance)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)
