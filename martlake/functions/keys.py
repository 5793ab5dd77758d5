"""Date keys of the star schema: ``yyyyMMdd`` integers (2025-03-07 -> 20250307)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column | str) -> Column:
    """The yyyyMMdd key of a date or timestamp; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_id_of(key: Column | str) -> Column:
    """The yyyyMM month of a yyyyMMdd key, used as the storage partition of facts."""
    key = F.col(key) if isinstance(key, str) else key
    return F.floor(key / 100).cast("int")


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal without time zone.

    Built from text, so the session's time zone cannot shift it (a Python
    datetime literal is read in the session time zone before the cast).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# Wall-clock arithmetic on timestamps without time zone. Spark resolves some
# timestamp functions through the session time zone, which moves wall-clock
# times that do not exist there (a daylight-saving gap); these helpers work on
# the calendar fields alone, so every session computes the same values.

_EPOCH_DAY = dt.date(1970, 1, 1)
DAY_MICROS = 86_400_000_000.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    c = _c(c)
    days = F.datediff(F.to_date(c), F.lit(_EPOCH_DAY)).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def _fraction(c: Column) -> Column:
    """Seconds within the minute, fraction included."""
    return F.extract(F.lit("SECOND"), c)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    c = _c(c)
    return epoch_seconds(c) * 1_000_000 + ((_fraction(c) - F.second(c)) * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    minutes = F.floor(micros / 60_000_000)
    day = F.date_add(F.lit(_EPOCH_DAY), F.floor(minutes / 1440).cast("int"))
    minute = F.pmod(minutes, F.lit(1440)).cast("int")
    second = (F.pmod(micros, F.lit(60_000_000)).cast("decimal(10,0)") / 1_000_000).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(minute / 60).cast("int"), minute % 60, second)


def add_seconds(c: Column | str, seconds: Column) -> Column:
    """Wall-clock timestamp plus a number of seconds (sub-second part kept)."""
    c = _c(c)
    total = epoch_seconds(c) + seconds.cast("long")
    days = F.floor(total / 86400)
    rest = total - days * 86400
    day = F.date_add(F.lit(_EPOCH_DAY), days.cast("int"))
    secs = (rest % 60).cast("decimal(8,6)") + (_fraction(c) - F.second(c)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(rest / 3600).cast("int"),
                                F.floor(rest % 3600 / 60).cast("int"), secs)


def add_days(c: Column | str, days: Column) -> Column:
    """Wall-clock timestamp plus whole days: same time of day, later date."""
    c = _c(c)
    day = F.date_add(F.to_date(c), days.cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.hour(c), F.minute(c), _fraction(c))


def hour_start(c: Column | str) -> Column:
    """The wall-clock timestamp truncated to its hour."""
    c = _c(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
