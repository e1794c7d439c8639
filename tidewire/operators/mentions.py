"""Mentions and events: alignment, filtering and the enrichment join.

The event table holds both feeds (``feed`` column) and the mention table
holds both feeds too, so the unions of the original monthly directories are
already done by the storage layout; reading a table reads every feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.news import article_language, since
from tidewire.operators.skew import salted_join

# The 13 columns both mention feeds are aligned to.
MENTION_COLUMNS = [
    "EventId",
    "EventTimeDate",
    "MentionType",
    "MentionTimeDate",
    "MentionSourceName",
    "MentionDocTone",
    "MentionDocTranslationInfo",
    "daymonthmention",
    "monthmention",
    "yearmention",
    "daymonthevent",
    "monthevent",
    "yearevent",
]

# The 30 event columns the questions use, besides EventId.
EVENT_COLUMNS = [
    "Day",
    "MonthYear",
    "Year",
    "EventCode",
    "QuadClass",
    "GoldsteinScale",
    "NumMentions",
    "NumSources",
    "AvgTone",
    "DATEADDED",
    "SOURCEURL",
    "Actor1Code",
    "Actor1Name",
    "Actor1CountryCode",
    "Actor2Code",
    "Actor2Name",
    "Actor2CountryCode",
    "Actor1Geo_Type",
    "Actor1Geo_CountryCode",
    "Actor1Geo_Lat",
    "Actor1Geo_Long",
    "Actor2Geo_Type",
    "Actor2Geo_CountryCode",
    "Actor2Geo_Lat",
    "Actor2Geo_Long",
    "ActionGeo_Type",
    "ActionGeo_CountryCode",
    "ActionGeo_Lat",
    "ActionGeo_Long",
    "ActionGeo_FeatureID",
]

# Default first year of the analysis window.
FIRST_YEAR = 2018


def normalize_mentions(mentions: DataFrame) -> DataFrame:
    """Aligns both mention feeds to the 13 common columns.

    ``EventId`` is the mention's ``GlobalEventID``; ``MentionDocTranslationInfo``
    becomes the article language; day, month and year of both dates are added.
    """
    return mentions.select(
        F.col("GlobalEventID").alias("EventId"),
        "EventTimeDate",
        "MentionType",
        "MentionTimeDate",
        "MentionSourceName",
        "MentionDocTone",
        article_language("feed", "MentionDocTranslationInfo").alias("MentionDocTranslationInfo"),
        F.dayofmonth("MentionTimeDate").alias("daymonthmention"),
        F.month("MentionTimeDate").alias("monthmention"),
        F.year("MentionTimeDate").alias("yearmention"),
        F.dayofmonth("EventTimeDate").alias("daymonthevent"),
        F.month("EventTimeDate").alias("monthevent"),
        F.year("EventTimeDate").alias("yearevent"),
    )


def mentions_since(mentions: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    """Normalized mentions of events dated in ``year`` or later (filter pushed to the scan)."""
    return normalize_mentions(mentions.where(since("EventTimeDate", year)))


def project_events(events: DataFrame) -> DataFrame:
    """Keeps ``EventId`` and the 30 analysis columns."""
    return events.select("EventId", *EVENT_COLUMNS)


def events_since(events: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    """Projected events of ``year`` or later, both feeds, repeats kept."""
    return project_events(events.where(F.col("Year") >= year))


def enrich_mentions(
    mentions: DataFrame, events: DataFrame, year: int = FIRST_YEAR, hot_rows: int = 1_000_000, salts: int = 64
) -> DataFrame:
    """Every mention row with its event's columns attached (left join on the event id).

    A mention matching k event rows (an id in both feeds, or loaded twice)
    gives k rows; an unmatched mention keeps null event columns.  This is the
    full-width table; the questions use :func:`weighted_enrichment`, which
    carries the same information in far fewer rows.  Events with more than
    ``hot_rows`` mentions are split over ``salts`` tasks
    (:func:`tidewire.operators.skew.salted_join`).
    """
    return salted_join(
        mentions_since(mentions, year), events_since(events, year), "EventId", "left", hot_rows, salts
    ).select(*MENTION_COLUMNS, *EVENT_COLUMNS)


# Mention-side keys the five questions group or join by.
SUMMARY_KEYS = ["EventId", "yearmention", "monthmention", "daymonthevent", "MentionDocTranslationInfo"]


def mention_summary(mentions: DataFrame, year: int = FIRST_YEAR, keys: list[str] | None = None) -> DataFrame:
    """Mentions collapsed to one row per (event, mention month, event day, language), or per ``keys``.

    ``n`` counts the mention rows folded into each row.  The aggregation runs
    partially on the map side, so an event cited by a large share of all
    mentions shrinks to a handful of rows before anything is shuffled.
    """
    return (
        mentions_since(mentions, year)
        .groupBy(*(keys or SUMMARY_KEYS))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def weighted_enrichment(
    mentions: DataFrame,
    events: DataFrame,
    year: int = FIRST_YEAR,
    columns: list[str] | None = None,
    keys: list[str] | None = None,
) -> DataFrame:
    """The enriched rows in weighted form: :func:`mention_summary` left-joined to the events.

    Each output row stands for ``n`` identical rows of :func:`enrich_mentions`
    restricted to the summary keys and the chosen event ``columns``.  Sums,
    counts and averages over enriched rows are sums weighted by ``n``; distinct
    values are the same.  The join input is bounded by distinct keys, not by
    mention volume, which removes the hot-event skew from the join.  A question
    that needs nothing of a mention but its event passes ``keys=["EventId"]``;
    the summary is then dealt out as the join needs it and moves once.
    """
    cols = EVENT_COLUMNS if columns is None else columns
    ev = events.where(F.col("Year") >= year).select("EventId", *cols)
    return mention_summary(mentions, year, keys).join(ev, "EventId", "left")


def event_days(mentions: DataFrame, events: DataFrame, year: int = FIRST_YEAR, columns: list[str] | None = None) -> DataFrame:
    """Each distinct (EventId, daymonthevent) of the mentions with its event's ``columns``.

    An event's days (31 at most) are gathered by event id, so that mentions are
    dealt out once, as the join needs them.
    """
    days = mentions_since(mentions, year).groupBy("EventId").agg(F.collect_set("daymonthevent").alias("days"))
    ev = events.where(F.col("Year") >= year).select("EventId", *(EVENT_COLUMNS if columns is None else columns))
    return days.join(ev, "EventId", "left").withColumn("daymonthevent", F.explode("days")).drop("days")


def where_tone(df: DataFrame, sign: int, column: str = "AvgTone") -> DataFrame:
    """Rows with strictly positive (``sign > 0``) or strictly negative tone; zero and null are neither."""
    return df.where(F.col(column) > 0 if sign > 0 else F.col(column) < 0)
