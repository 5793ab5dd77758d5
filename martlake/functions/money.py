"""Money: amounts arrive as doubles and are stored as DECIMAL(10,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlake.config import MONEY_LIMIT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fits_money(c: Column | str) -> Column:
    """True when the value, rounded half up to cents, fits DECIMAL(10,2)."""
    return F.abs(F.round(_col(c), 2)) < F.lit(MONEY_LIMIT)


def to_money(c: Column | str) -> Column:
    """Round half up to cents as DECIMAL(10,2); NULL when NULL or out of range.

    The range test comes first, so an oversized value never reaches the ANSI
    cast, which would fail the whole job.
    """
    c = _col(c)
    return F.when(fits_money(c), F.round(c, 2).cast("decimal(10,2)"))


def money_or_null(c: Column | str) -> Column:
    """Narrow a decimal result to DECIMAL(10,2), NULL when it does not fit."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(MONEY_LIMIT), c.cast("decimal(10,2)"))


def money_sum(c: Column | str) -> Column:
    """Sum of money as DECIMAL(18,2), 0.00 when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("decimal(18,2)")
