"""Typing raw tab-separated feed lines into event and mention rows.

Lines are split with Spark's own ``split`` rather than the CSV reader: the
CSV reader turns an empty field into null, whereas an empty *inner* field
here is the empty text ``''`` (a missing actor) and only empty fields at the
end of a line count as missing.  Every conversion is a ``try_`` expression,
so a bad value yields null and the line is rejected only when a required
field is null.  Everything runs as built-in expressions in code-generated
stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.news import base_name, compact_date, to_flag, to_number

# Field names of the 61-field event export, in file order, with their types.
_ACTOR_FIELDS = [
    ("Code", "string"),
    ("Name", "string"),
    ("CountryCode", "string"),
    ("KnownGroupCode", "string"),
    ("EthnicCode", "string"),
    ("Religion1Code", "string"),
    ("Religion2Code", "string"),
    ("Type1Code", "string"),
    ("Type2Code", "string"),
    ("Type3Code", "string"),
]
_GEO_FIELDS = [
    ("Type", "string"),
    ("FullName", "string"),
    ("CountryCode", "string"),
    ("ADM1Code", "string"),
    ("ADM2Code", "string"),
    ("Lat", "double"),
    ("Long", "double"),
    ("FeatureID", "string"),
]
EVENT_FIELDS: list[tuple[str, str]] = (
    [("EventId", "bigint"), ("Day", "int"), ("MonthYear", "int"), ("Year", "int"), ("FractionDate", "double")]
    + [(f"Actor1{n}", t) for n, t in _ACTOR_FIELDS]
    + [(f"Actor2{n}", t) for n, t in _ACTOR_FIELDS]
    + [
        ("IsRootEvent", "flag"),
        ("EventCode", "string"),
        ("EventBaseCode", "string"),
        ("EventRootCode", "string"),
        ("QuadClass", "int"),
        ("GoldsteinScale", "double"),
        ("NumMentions", "int"),
        ("NumSources", "int"),
        ("NumArticles", "int"),
        ("AvgTone", "double"),
    ]
    + [(f"Actor1Geo_{n}", t) for n, t in _GEO_FIELDS]
    + [(f"Actor2Geo_{n}", t) for n, t in _GEO_FIELDS]
    + [(f"ActionGeo_{n}", t) for n, t in _GEO_FIELDS]
    + [("DATEADDED", "date14"), ("SOURCEURL", "string")]
)
# Event fields that must parse for a line to be accepted.
EVENT_REQUIRED = ["EventId", "Day", "MonthYear", "Year"]

# Field names of the mention export: 14 fields, and 2 more on the translated feed.
MENTION_FIELDS: list[tuple[str, str]] = [
    ("GlobalEventID", "bigint"),
    ("EventTimeDate", "date14"),
    ("MentionTimeDate", "date14"),
    ("MentionType", "int"),
    ("MentionSourceName", "string"),
    ("MentionIdentifier", "string"),
    ("SentenceID", "int"),
    ("Actor1CharOffset", "int"),
    ("Actor2CharOffset", "int"),
    ("ActionCharOffset", "int"),
    ("InRawText", "flag"),
    ("Confidence", "int"),
    ("MentionDocLen", "int"),
    ("MentionDocTone", "double"),
    ("MentionDocTranslationInfo", "string"),
    ("Extras", "string"),
]
# English mention lines need all 14 fields but the tone; translated lines need the id and both dates.
ENGLISH_MENTION_OPTIONAL = ["MentionDocTone"]
TRANSLATED_MENTION_REQUIRED = ["GlobalEventID", "EventTimeDate", "MentionTimeDate"]


def split_fields(line: Column) -> Column:
    """Tab-separated fields; empty fields at the end of the line are dropped (they count as missing)."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


def _typed(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "flag":
        return to_flag(raw)
    if kind == "date14":
        return compact_date(raw)
    return to_number(raw, kind)


def feed_of(name: Column) -> Column:
    return F.when(F.instr(name, ".translation.") > 0, F.lit("translation")).otherwise(F.lit("eng"))


def batch_month_of(name: Column) -> Column:
    return F.substring(name, 1, 6).try_cast("int")


def parse_events(lines: DataFrame) -> DataFrame:
    """Types event export lines (either feed) into the 61 event columns plus ``feed`` and ``batch_month``.

    ``lines`` has ``path``, ``entry``, ``line_number`` and ``line``.  Adds
    ``accepted``: false when one of the first four fields is missing or does
    not parse.  Other bad numbers and dates become null; inner empty text
    stays ``''``; ``FractionDate`` may be null.
    """
    fields = split_fields(F.col("line"))
    name = base_name("path")
    typed = [_typed(F.get(F.col("_f"), i), kind).alias(n) for i, (n, kind) in enumerate(EVENT_FIELDS)]
    out = lines.withColumn("_f", fields).select(
        "path", "entry", "line_number", "line", *typed, feed_of(name).alias("feed"), batch_month_of(name).alias("batch_month")
    )
    ok = F.lit(True)
    for n in EVENT_REQUIRED:
        ok = ok & F.col(n).isNotNull()
    return out.withColumn("accepted", ok & F.col("batch_month").isNotNull())


def parse_mentions(lines: DataFrame) -> DataFrame:
    """Types mention export lines of both feeds into the 16 mention columns plus ``feed`` and ``batch_month``.

    English lines (14 fields): every field but the tone must be present and
    parse, else ``accepted`` is false; translation info and extras are null.
    Translated lines (16 fields): the id and both dates must parse; other bad
    numbers become null and missing text is null.
    """
    fields = split_fields(F.col("line"))
    name = base_name("path")
    feed = feed_of(name)
    translated = feed == F.lit("translation")
    typed = []
    for i, (n, kind) in enumerate(MENTION_FIELDS):
        raw = F.get(F.col("_f"), i)
        value = _typed(raw, kind)
        if n in ("MentionDocTranslationInfo", "Extras"):
            value = F.when(translated, value)
        typed.append(value.alias(n))
    out = lines.withColumn("_f", fields).select(
        "path", "entry", "line_number", "line", "_f", *typed, feed.alias("feed"), batch_month_of(name).alias("batch_month")
    )
    english_ok = F.lit(True)
    for i, (n, kind) in enumerate(MENTION_FIELDS[:14]):
        if n in ENGLISH_MENTION_OPTIONAL:
            continue
        # A missing flag reads as false, so the text itself must be there.
        english_ok = english_ok & (F.get("_f", F.lit(i)) if kind == "flag" else F.col(n)).isNotNull()
    translated_ok = F.lit(True)
    for n in TRANSLATED_MENTION_REQUIRED:
        translated_ok = translated_ok & F.col(n).isNotNull()
    ok = F.when(F.col("feed") == F.lit("translation"), translated_ok).otherwise(english_ok)
    return out.withColumn("accepted", ok & F.col("batch_month").isNotNull()).drop("_f")


EVENT_OUTPUT = [n for n, _ in EVENT_FIELDS] + ["feed", "batch_month"]
MENTION_OUTPUT = [n for n, _ in MENTION_FIELDS] + ["feed", "batch_month"]
QUARANTINE_COLUMNS = ["path", "entry", "line_number", "line"]
