"""What the operators share: reading tables, and words as runs of non-blank characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed
# and carriage return; ``bytes.split()`` splits UTF-8 text in the same places.
WORD = r"[^\x20\x09-\x0D]+"

# Lower-cases A-Z in UTF-8 bytes and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes with A-Z in lower case; none for NULL."""
    return text.encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split() if text else []


def id_share(doc_id: Column, parts: int) -> Column:
    """A stable number from 0 to parts - 1 for each document, from its id's CRC-32."""
    return F.crc32(doc_id.cast("string")) % parts
