"""Counts a text's tokens by greedy longest match, in time linear in its length.

The vocabulary is a trie. Where a node has no way on for the next byte, its
failure link leads to the node that holds the rest after the longest pieces are
taken off, and a stored number tells how many pieces that were. So a word's
count comes from one walk over its bytes; no piece is ever built or looked up.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.text import table

# A word carries the blank before it; other blanks form segments of their own.
_SEGMENTS = re.compile(rb" ?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+?(?= ?[^\x20\x09-\x0D]|$)")
_MAX_SEEN = 300_000


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """The automaton of a vocabulary."""

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node
        ends, edges = set(), [[]]
        for piece in pieces:
            node = 0
            for byte in piece:
                new = self.child.get(node << 8 | byte)
                if new is None:
                    new = self.child[node << 8 | byte] = len(edges)
                    edges.append([])
                    edges[node].append((byte, new))
                node = new
            ends.add(node)
        self.fail, self.popped = [-1] * len(edges), [0] * len(edges)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, new in edges[node]:
                queue.append(new)
                if new in ends:
                    self.fail[new], self.popped[new] = 0, 1
                    continue
                at, popped = self.fail[node], self.popped[node]
                while at >= 0 and at << 8 | byte not in self.child:
                    popped, at = popped + self.popped[at], self.fail[at]
                if at >= 0:
                    self.fail[new], self.popped[new] = self.child[at << 8 | byte], popped

    def count(self, segment: bytes) -> int:
        """Pieces of a segment; 1, an unknown token, if the vocabulary cannot spell it."""
        child, fail, popped = self.child, self.fail, self.popped
        node = count = 0
        for byte in segment:
            while (new := child.get(node << 8 | byte)) is None:
                if fail[node] < 0:
                    return 1
                count, node = count + popped[node], fail[node]
            node = new
        while node:
            if fail[node] < 0:
                return 1
            count, node = count + popped[node], fail[node]
        return count


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Adds ``n_tokens`` to ``docs`` (text, ...), replacing a column of that name; 0 for NULL and empty texts.

    The automaton is sent to every task; its size is the vocabulary's.
    """
    match = LongestMatch(vocabulary).count

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = {}
        for texts in batches:
            counts = []
            for text in texts:
                total = 0
                for segment in _SEGMENTS.findall(text.encode("utf-8", "surrogatepass")) if text else ():
                    n = seen.get(segment)
                    if n is None:
                        if len(seen) > _MAX_SEEN:
                            seen.clear()
                        n = match(segment)
                        if len(segment) < 64:
                            seen[segment] = n
                    total += n
                counts.append(total)
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn("n_tokens", count("text"))


def count_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; ``vocabulary`` is a rank file, by default one in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text"), read_vocabulary(path)) \
        .select("doc_id", "n_tokens")
