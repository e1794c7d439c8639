"""Column expressions for the news feeds.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them throws under ANSI mode.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed names used by the event and mention tables.
ENGLISH_FEED = "eng"
TRANSLATED_FEED = "translation"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_language(info: Column | str) -> Column:
    """Article language from translation info such as ``srclc:fra;eng:mt-fra 3.2``.

    The second ``:``-separated field, cut before its first ``;``; case and
    spaces are kept.  Null when the text is null or has no ``:``.
    """
    c = _col(info)
    second = F.substring_index(F.substring_index(c, ":", 2), ":", -1)
    return F.when(F.instr(c, ":") > 0, F.substring_index(second, ";", 1))


def article_language(feed: Column | str, info: Column | str) -> Column:
    """``'eng'`` for the English feed, else the source language of the translation info."""
    return F.when(_col(feed) == F.lit(ENGLISH_FEED), F.lit(ENGLISH_FEED)).otherwise(
        source_language(info)
    )


def to_number(c: Column | str, dtype: str) -> Column:
    """Text to a number of ``dtype``; null when the text does not parse."""
    return _col(c).try_cast(dtype)


def to_flag(c: Column | str) -> Column:
    """True only for the text ``'1'``; never null."""
    return _col(c).eqNullSafe(F.lit("1"))


def compact_date(c: Column | str) -> Column:
    """A 14-digit ``yyyyMMddHHmmss`` text (24-hour clock) to a date; null if it does not parse."""
    text = _col(c)
    ts = F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss"))
    return F.when(F.length(text) == 14, ts.cast("date"))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """A date from its parts, or null when the parts name no real day (30 February)."""
    y, m, d = _col(year), _col(month), _col(day)
    text = F.concat_ws(
        "-",
        F.lpad(y.cast("string"), 4, "0"),
        F.lpad(m.cast("string"), 2, "0"),
        F.lpad(d.cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def month_key(year: Column | str, month: Column | str) -> Column:
    """yyyyMM as an integer."""
    return _col(year) * 100 + _col(month)


def base_name(url: Column | str) -> Column:
    """The last ``/``-separated segment of a URL or path."""
    return F.substring_index(_col(url), "/", -1)


def since(date_col: Column | str, year: int) -> Column:
    """``date_col`` falls in ``year`` or later.

    Compares the date itself (not ``year(date)``) so Parquet statistics and
    pushed filters can skip data.
    """
    return _col(date_col) >= F.lit(datetime.date(year, 1, 1))
