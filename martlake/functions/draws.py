"""Seeded, partition-independent random draws as column expressions.

``rand(seed)`` depends on how rows are split into partitions, so generated
tables would change with the cluster. Every draw here is instead a pure
function of (seed, tag, row keys): a 64-bit xxhash folded to 52 bits. Each
column gets its own tag so draws stay independent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlake.functions.keys import add_seconds, ntz_literal

HASH_BITS = 52
HASH_SPACE = 1 << HASH_BITS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(seed: int, tag: str, *keys) -> Column:
    """Uniform integer in [0, 2**52) from the seed, a tag and the row's keys."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(tag), *[_col(k) for k in keys]),
                  F.lit(HASH_SPACE))


def draw_int(h: Column, lo, hi) -> Column:
    """Integer in [lo, hi], both ends included; bounds may be columns."""
    lo_c, hi_c = F.lit(lo) if not isinstance(lo, Column) else lo, \
        F.lit(hi) if not isinstance(hi, Column) else hi
    return (lo_c + F.pmod(h, hi_c - lo_c + F.lit(1))).cast("long")


def draw_bool(h: Column, p: float) -> Column:
    """True with probability p."""
    return h < F.lit(int(p * HASH_SPACE))


def draw_choice(h: Column, values: Sequence[str]) -> Column:
    """One element of a fixed list, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def draw_money(h: Column, lo, hi) -> Column:
    """Amount in whole cents within [lo, hi] as DECIMAL(10,2); bounds may be columns, also with fractions of a cent."""
    cents_of = lambda x: (F.lit(x) if not isinstance(x, Column) else x).cast("decimal(20,6)") * 100
    cents = draw_int(h, F.ceil(cents_of(lo)).cast("long"), F.floor(cents_of(hi)).cast("long"))
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def draw_date(h: Column, start: dt.date, end: dt.date) -> Column:
    """Date in [start, end], both included."""
    days = (end - start).days
    return F.date_add(F.lit(start), draw_int(h, 0, days).cast("int"))


def draw_timestamp(h: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Timestamp without time zone in [start, end], whole seconds."""
    seconds = int((end - start).total_seconds())
    return add_seconds(ntz_literal(start), draw_int(h, 0, seconds))
