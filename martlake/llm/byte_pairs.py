"""Byte-level BPE encoding and decoding, with each distinct word of the corpus encoded once.

Texts are cut into words (pre-tokens). A word's place in its text is kept by
numbering the words of a chunk of texts, so a text is a list of numbers. The
distinct words of all chunks then meet in a shuffle by word, where each is
encoded once, and their ids return to the chunk, where every text is put
together again in order. Decoding looks every id up in the table of tokens.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martlake.llm.text import table

# The pattern that cuts texts into words, each encoded separately; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk; a longer text is a chunk of its own.
CHUNK = 1 << 23
# Slices of the words' hash range. A chunk sends its words to a slice in one row; a task holds a slice's distinct words.
SLICES = 1 << 12


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word: again and again the neighbours whose union has the lowest rank are joined, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    end, stop = list(range(1, len(word) + 1)), len(word)  # the part that starts at i ends at end[i]
    before = list(range(-1, stop - 1))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(stop - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, to = heapq.heappop(heap)
        middle = end[left]
        if middle <= left or middle >= stop or end[middle] != to:
            continue  # one of the two parts has been joined to another since
        end[left], end[middle] = to, 0
        if to < stop:
            before[to] = left
            if (rank := ranks.get(word[left:end[to]])) is not None:
                heapq.heappush(heap, (rank, left, end[to]))
        if left and (rank := ranks.get(word[before[left]:to])) is not None:
            heapq.heappush(heap, (rank, before[left], to))
    ids, at = [], 0
    while at < stop:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def _pack(numbers: np.ndarray | list[int]) -> bytes:
    """Numbers below 2^32 as compressed bytes; bytes of the same weight lie together, where they compress best."""
    return zlib.compress(np.asarray(numbers, dtype="<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _number_words(pattern: str):
    """Turns batches of (row, text) into one row per text with its word numbers, and word lists for each chunk."""
    def split(chunk: int, rows: list[pa.Array], texts: list[list[int]], seen: dict[str, int]) -> Iterator[pa.RecordBatch]:
        count = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=len(seen))
        order = np.argsort(-count, kind="stable")  # common words get small numbers, which compress well
        rank, words, slices = np.empty_like(order), list(seen), {}
        rank[order] = np.arange(len(order))
        for place, at in enumerate(order.tolist()):
            listed = slices.setdefault(zlib.crc32(words[at].encode()) % SLICES, ([], []))
            listed[0].append(words[at])
            listed[1].append(place)
        row = pa.concat_arrays(rows)
        for columns in ((row, pa.array([_pack(rank[t]) for t in texts], pa.binary()), pa.nulls(len(row), pa.int32()),
                         pa.nulls(len(row), pa.binary())),
                        (pa.nulls(len(slices), row.type), pa.array([_pack(places) for _, places in slices.values()], pa.binary()),
                         pa.array(list(slices), pa.int32()),
                         pa.array([zlib.compress(json.dumps(w, ensure_ascii=False).encode(), 1) for w, _ in slices.values()],
                                  pa.binary()))):
            yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(columns[0]), pa.int64()), *columns],
                                             ["chunk", "row", "numbers", "slice", "words"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        find, chunk = regex.compile(pattern).findall, TaskContext.get().partitionId() << 32
        seen, rows, texts, size = {}, [], [], 0
        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                texts.append(np.array([seen.setdefault(w, len(seen)) for w in find(text)], np.int64))
                size += len(text)
                if size >= CHUNK:
                    yield from split(chunk, [*rows, batch.column(0).slice(start, i + 1 - start)], texts, seen)
                    seen, rows, texts, size, chunk, start = {}, [], [], 0, chunk + 1, i + 1
            rows.append(batch.column(0).slice(start))
        if texts:
            yield from split(chunk, rows, texts, seen)

    return number


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` (text and at least one more column) with ``ids``, an array of token ids, in place of ``text``.

    NULL and empty texts have no ids. Every row is kept, repeated ones too, and
    all other columns come through; an input column named ``ids`` is replaced.
    The ranks must hold every single byte. They are sent to every task; their
    size is the vocabulary's. ``docs`` must give the same rows each time it is
    read, as stored tables do.
    """
    others = [c for c in docs.columns if c not in ("text", "ids")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"))
    row = rows.schema["row"]
    numbered = rows.mapInArrow(_number_words(pattern), StructType([
        *StructType.fromDDL("chunk long"), StructField("row", row.dataType),
        *StructType.fromDDL("numbers binary, slice int, words binary")])).persist()
    numbered.count()  # both branches below read it, and would each compute it if they started together

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, now = {}, None
        for part in batches:
            lengths, ids = [], []
            for number, packed in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                if number != now:  # rows are sorted by slice
                    known, now = {}, number
                words = json.loads(zlib.decompress(packed))
                for word in words:
                    if word not in known:
                        known[word] = encode_word(word.encode(), ranks)
                lengths.append(_pack([len(known[w]) for w in words]))
                ids.append(_pack([i for w in words for i in known[w]]))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(lengths, pa.binary()),
                                              pa.array(ids, pa.binary())], ["chunk", "numbers", "lengths", "ids"])

    coded = numbered.filter("slice is not null").select("chunk", "numbers", "slice", "words") \
        .repartition("slice").sortWithinPartitions("slice") \
        .mapInArrow(encode, "chunk long, numbers binary, lengths binary, ids binary")

    def assemble(texts: pa.Table, lists: pa.Table) -> pa.Table:
        number, lengths, flat = (np.concatenate([np.zeros(0, np.int64), *map(_unpack, lists.column(c).to_pylist())])
                                 for c in ("numbers", "lengths", "ids"))
        start, length, flat = np.empty_like(lengths), np.empty_like(lengths), flat.astype(np.int32)
        start[number], length[number] = np.cumsum(lengths) - lengths, lengths
        ids = []
        for packed in texts.column("numbers").to_pylist():
            words = _unpack(packed)
            sizes = length[words]
            ends = np.cumsum(sizes)
            ids.append(flat[np.repeat(start[words] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)])
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.table({"row": texts.column("row"), "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))})

    made = StructType([row, *StructType.fromDDL("ids array<int>")])
    texts = numbered.filter("slice is null").select("chunk", "row", "numbers")
    return texts.groupBy("chunk").cogroup(coded.groupBy("chunk")).applyInArrow(assemble, made) \
        .select(*[F.col("row").getField(c).alias(c) for c in others], "ids")


def decode_ids(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``bytes``, what the token ids in ``ids`` stand for, to ``coded``; an input column of that name is replaced.

    NULL, NULL within the ids and ids without a token give NULL. The bytes need
    not be valid UTF-8, as ids may end within a character. Each task joins the
    ids with the table of tokens, which has a row per token of the vocabulary.
    """
    tokens = {rank: token for token, rank in ranks.items()}

    @F.pandas_udf("binary")
    def decode(texts: pd.Series) -> pd.Series:
        made = []
        for ids in texts:
            try:
                made.append(None if ids is None else b"".join([tokens[i] for i in ids.tolist()]))
            except KeyError:
                made.append(None)
        return pd.Series(made, dtype=object)

    return coded.withColumn("bytes", decode("ids"))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and what they decode to, as counts and digests.

    ``tokenizers`` is the folder of the rank file, by default the one that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode_ids(encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))
