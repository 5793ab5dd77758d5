"""Replaces personal numbers and dates by pseudonyms of the same format, with SQL functions alone.

A value is first validated: a card number by its check digit, a date by the
calendar, an address by its ranges. Valid values of a format are numbered, and a
keyed Feistel network permutes the numbers. So a pseudonym is valid too, equal
values stay equal in all documents, different ones stay different, and the key
can undo it. E-mail names, which have no such numbering, are respelled by a keyed
hash of the address, letter for letter and digit for digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.text import table

ROUNDS = 10

_EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_DOT_DATE = r"\d{2}\.\d{2}\.\d{4}"
_SLASH_DATE = r"\d{2}/\d{2}/\d{4}"
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
_SOCIAL = r"\d{3}-\d{2}-\d{4}"
_PHONE = r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
_ABROAD = r"\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5}"
_CARD = r"\d(?:[ -]?\d){12,18}"
_NUMBERS = "|".join([_ISO_DATE, _DOT_DATE, _SLASH_DATE, _ADDRESS, _SOCIAL, _PHONE, _ABROAD, _CARD])
PERSONAL = rf"{_EMAIL}|(?<![\d.+-])(?:{_NUMBERS})(?!\d|[.-]\d)"

_CYCLE_START, _CYCLE = "1800-01-01", 146_097  # the calendar repeats after 400 years of so many days
_LATE_TURNS = 80  # three days in five are later than the 12th, so a date needs more turns once in 10^32


def _feistel(key: str, kind: str, high: Column, low: Column, highs: Column, lows: Column, back: bool = False) -> Column:
    """Permutes the pairs (high, low) with high < highs and low < lows: each round shifts one half by a keyed hash of the other."""
    def turn(pair: Column, i: Column) -> Column:
        shift = lambda other, size: (-1 if back else 1) * F.conv(F.substring(F.sha2(F.concat_ws(
            "|", F.lit(key), F.lit(kind), i, other), 256), 1, 12), 16, 10).cast("long") % size
        first = F.pmod(pair["high"] + shift(pair["low"], highs), highs)
        second = F.pmod(pair["low"] + shift(pair["high"], lows), lows)
        even = i % 2 == 0
        return F.struct(F.when(even, first).otherwise(pair["high"]).alias("high"),
                        F.when(even, pair["low"]).otherwise(second).alias("low"))

    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(rounds, F.struct(high.cast("long").alias("high"), low.cast("long").alias("low")), turn)


def _digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refill(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits``, one by one."""
    return F.array_join(F.zip_with(F.split(text, r"\d"), F.split(digits, ""), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _permute_digits(key: str, kind: str, digits: Column, back: bool) -> Column:
    """A permutation of all strings of as many digits, 2 to 18."""
    length = F.length(digits)
    left = F.floor(length / 2).cast("int")
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = _feistel(key, kind, F.substring(digits, F.lit(1), left).cast("long"),
                    F.substring(digits, left + 1, length).cast("long"), size(left), size(length - left), back)
    return F.concat(_padded(pair["high"], left), _padded(pair["low"], length - left))


def _check_digit(digits: Column) -> Column:
    """The digit that completes a card number."""
    value = lambda d, i: F.when(i % 2 == 0, F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)) \
        .otherwise(d.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one match of ``PERSONAL``, or the value itself if it isn't valid.

    ``back`` gives the value of a pseudonym; e-mail names cannot be restored.
    """
    digits = _digits_of(value)

    start = F.lit(_CYCLE_START).cast("date")
    on = lambda day: F.date_add(start, day.cast("int"))

    def other_day(day: Column) -> Column:
        pair = _feistel(key, "date", F.floor(day / 5411), day % 5411, F.lit(_CYCLE // 5411), F.lit(5411), back)
        return pair["high"] * 5411 + pair["low"]

    def date(form: str, late: bool = False) -> Column:
        day = F.datediff(F.try_to_date(value, form), start).cast("long")
        new = other_day(day)
        if late:  # permuted again until the day is late as well: so these dates are permuted among themselves
            new = F.aggregate(F.sequence(F.lit(1), F.lit(_LATE_TURNS)), new,
                              lambda d, _: F.when(F.dayofmonth(on(d)) > 12, d).otherwise(other_day(d)))
        return F.when(day.between(0, _CYCLE - 1), F.date_format(on(new), form)).otherwise(value)

    # The month comes first wherever it can; a first number over 12 can only be a day.
    slashed = F.when(F.substring(value, 1, 2).cast("int") > 12, date("dd/MM/yyyy", late=True)).otherwise(date("MM/dd/yyyy"))

    part = lambda i: F.split(value, r"\.")[i].cast("int")
    pair = _feistel(key, "address", part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), back)
    address = F.when(F.greatest(*[part(i) for i in range(4)]) < 256, F.concat_ws(
        ".", F.floor(pair["high"] / 256), pair["high"] % 256, F.floor(pair["low"] / 256), pair["low"] % 256)).otherwise(value)

    area, rest = F.substring(digits, 1, 3).cast("int"), F.substring(digits, 4, 6).cast("int")
    group, serial = F.floor(rest / 10_000), rest % 10_000
    area_number = F.when(area > 666, area - 2).otherwise(area - 1)  # 666 is never given out, nor are 000 and 900 on
    pair = _feistel(key, "social", area_number, (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), back)
    new_area = F.when(pair["high"] >= 665, pair["high"] + 2).otherwise(pair["high"] + 1)
    social = F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), F.concat_ws(
        "-", _padded(new_area, 3), _padded(F.floor(pair["low"] / 9999) + 1, 2), _padded(pair["low"] % 9999 + 1, 4))).otherwise(value)

    # Ten digits, of which the first and fourth are 2 or more; a country code 1 before them stays.
    local = F.right(digits, F.lit(10))
    pair = _feistel(key, "phone", F.substring(local, 1, 3).cast("int") - 200, F.substring(local, 4, 7).cast("int") - 2_000_000,
                    F.lit(800), F.lit(8_000_000), back)
    phone = _refill(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), (pair["high"] + 200).cast("string"),
                                    (pair["low"] + 2_000_000).cast("string")))
    # Elsewhere the first two digits may be the country's and stay.
    abroad = F.when(F.length(digits).between(8, 15), _refill(value, F.concat(F.substring(digits, 1, 2), _permute_digits(
        key, "abroad", F.substring(digits, F.lit(3), F.length(digits)), back)))).otherwise(value)

    # A card's first digit names its kind and stays; the last follows from the others.
    body = F.concat(F.substring(digits, 1, 1), _permute_digits(
        key, "card", F.substring(digits, F.lit(2), F.length(digits) - 2), back))
    real = F.right(digits, F.lit(1)) == _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1))
    card = F.when(real, _refill(value, F.concat(body, _check_digit(body)))).otherwise(value)

    # Each letter and digit moves by a number that depends on the address and its place.
    name, at = F.lower(F.substring_index(value, "@", 1)), F.concat(F.lit("@"), F.substring_index(value, "@", -1))
    spelled = lambda c, i: F.when(c.rlike("[a-z]"), F.char(97 + _keyed(key, value, i, 26))) \
        .when(c.rlike("[0-9]"), F.char(48 + _keyed(key, value, i, 10))).otherwise(c)
    email = F.concat(F.array_join(F.transform(F.split(name, ""), spelled), ""), at)

    full = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return F.when(value.contains("@"), email).when(full(_ISO_DATE), date("yyyy-MM-dd")).when(full(_DOT_DATE), date("dd.MM.yyyy")) \
        .when(full(_SLASH_DATE), slashed).when(full(_ADDRESS), address).when(full(_SOCIAL), social) \
        .when(full(_PHONE), phone).when(full(_ABROAD), abroad).otherwise(card)


def _keyed(key: str, value: Column, i: Column, size: int) -> Column:
    return (F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value), i), 256), 1, 12), 16, 10).cast("long") % size) \
        .cast("int")


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (text, ...) with personal values in ``text`` replaced, and their number as ``n_replaced``.

    Columns other than these two are unchanged. NULL stays NULL with 0 values;
    texts without valid values are unchanged. Anyone with the key can link and
    restore values, so it must be kept apart from the documents.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    named = docs.select(F.struct(*columns).alias("_row"), "text").withColumn("_found", F.when(
        F.col("text").rlike(r"\d|@"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))))
    some = F.coalesce(F.size("_found"), F.lit(0)) > 0
    renamed = named.withColumn("_new", F.when(some, F.transform("_found", lambda v: pseudonym(v, key))))
    between = F.split("text", PERSONAL, -1)
    text = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    made = F.when(some, text).otherwise(F.col("text")).alias("text")
    return renamed.select(*[made if c == "text" else F.col("_row")[c].alias(c) for c in columns],
                          F.when(some, changed).otherwise(0).alias("n_replaced"))


def pseudonymize_documents(spark: SparkSession, folder: str, key: str = "change-me") -> DataFrame:
    """Every document with its personal values replaced under ``key``."""
    return pseudonymize(table(spark, folder, "documents"), key)
