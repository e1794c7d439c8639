"""Column expressions for nested movie documents: lists, ratings, display formats, ids."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: Column | str, sep: str = ", ") -> Column:
    """Splits a joined list on the exact separator; null stays null and ``''`` gives ``['']``."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    return F.split(_col(c), pattern, -1)


def first_token(c: Column | str, sep: str) -> Column:
    """The text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(_col(c), sep, 1)


def contains_value(array: Column | str, value) -> Column:
    """Two-valued ``array_contains``: false (never null) for a null array."""
    return F.coalesce(F.array_contains(_col(array), value), F.lit(False))


def is_numeric_text(c: Column | str) -> Column:
    """True when the whole text is a decimal number such as ``7.5`` or ``1828``; never null."""
    return F.coalesce(_col(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False))


def numeric_value(c: Column | str) -> Column:
    """The number a numeric text holds, as double; null otherwise."""
    return F.when(is_numeric_text(c), _col(c).try_cast("double"))


def rating_band(rating_100: Column | str) -> Column:
    """``success`` from 80, ``info`` from 60, else ``danger``."""
    r = _col(rating_100)
    return F.when(r >= 80, F.lit("success")).when(r >= 60, F.lit("info")).otherwise(F.lit("danger"))


def runtime_parts(minutes: Column | str) -> tuple[Column, Column]:
    """Whole hours and remaining minutes of a runtime (null for null)."""
    m = _col(minutes)
    return ((m / F.lit(60)).cast("int"), (m % F.lit(60)).cast("int"))


def thousands(c: Column | str) -> Column:
    """A whole-number text with ``,`` between groups of three digits (``1828`` gives ``1,828``); else null."""
    text = _col(c)
    return F.when(F.coalesce(text.rlike(r"^[0-9]+$"), F.lit(False)), F.format_number(text.cast("decimal(38,0)"), 0))


def comment_date_text(ts: Column | str) -> Column:
    """A comment date as shown on movie pages, such as ``Monday, 01/07/19``."""
    return F.date_format(_col(ts).cast("date"), "EEEE, MM/dd/yy")


_EPOCH = datetime.datetime(1970, 1, 1)


def epoch_seconds_text(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, with six fractional digits."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))
    return (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,6)").cast("string")


def comment_id(movie_id: Column | str, name: Column | str, date: Column | str) -> Column:
    """The application's comment id: ``<movie id>-<name>-<epoch seconds>``; null if a part is null."""
    return F.concat(_col(movie_id), F.lit("-"), _col(name), F.lit("-"), epoch_seconds_text(date))


def epoch_offset(unit: str, amount: Column) -> Column:
    """A zone-less timestamp ``amount`` units after 1970-01-01 00:00:00."""
    return F.timestamp_add(unit, amount, F.lit(_EPOCH).cast("timestamp_ntz"))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode letters or digits, lowercased; an empty array for null text."""
    runs = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(runs, lambda t: F.lower(t))
