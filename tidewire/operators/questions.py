"""The five news questions, computed from weighted enriched rows.

Each function takes the output of
:func:`tidewire.operators.mentions.weighted_enrichment` (one row per distinct
mention-side key and matching event row, with weight ``n``) and returns
exactly what the same question returns over the full-width enriched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.mentions import FIRST_YEAR, mentions_since

LANGUAGE = "MentionDocTranslationInfo"
LOCATION = "ActionGeo_CountryCode"

VOLUME_KEYS = ["yearmention", "monthmention", "daymonthevent", LOCATION, LANGUAGE]
INDEX_COLUMNS = ["EventId", "Actor1Name", "Actor2Name", "EventCode", "QuadClass", "daymonthevent", "SOURCEURL"]
TONE_KEYS = [LOCATION, LANGUAGE, "Actor1Code", "monthmention"]
RELATION_KEYS = ["Actor1Geo_CountryCode", "Actor2Geo_CountryCode", "MonthYear"]

# Columns each question needs from the event table.
VOLUME_EVENT_COLUMNS = [LOCATION, "NumMentions"]
INDEX_EVENT_COLUMNS = ["Actor1Name", "Actor2Name", "EventCode", "QuadClass", "SOURCEURL"]
TONE_EVENT_COLUMNS = [LOCATION, "Actor1Code", "AvgTone"]
DIVISIVENESS_EVENT_COLUMNS = [LOCATION, "GoldsteinScale"]
RELATION_EVENT_COLUMNS = ["Actor1Geo_CountryCode", "Actor2Geo_CountryCode", "MonthYear", "GoldsteinScale"]
QUESTION_EVENT_COLUMNS = sorted(
    set(
        VOLUME_EVENT_COLUMNS
        + INDEX_EVENT_COLUMNS
        + TONE_EVENT_COLUMNS
        + DIVISIVENESS_EVENT_COLUMNS
        + RELATION_EVENT_COLUMNS
    )
)


def article_volume(weighted: DataFrame) -> DataFrame:
    """Q1 as the original job defines it.

    ``nb_articles`` sums the event's ``NumMentions`` once per enriched row, by
    mention year and month, *event* day of month, action location and
    language.  Null keys form their own groups; impossible day-month pairs
    stay.  (This is not an article count; :func:`mention_counts` is.)
    """
    return weighted.groupBy(*VOLUME_KEYS).agg(
        F.sum(F.col("NumMentions").cast("bigint") * F.col("n")).alias("nb_articles")
    )


def actor_event_index(weighted: DataFrame) -> DataFrame:
    """Q2: distinct (event, both actor names, code, class, event day, source URL).

    An unmatched mention contributes a row whose event columns are null.
    """
    return weighted.select(*INDEX_COLUMNS).distinct()


def actor_tone_counts(weighted: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Q3: negative and positive enriched rows per actor, location, language and mention month.

    Uses the event's ``AvgTone``; zero and null tone count in neither column.
    Rows with any null key are left out (``''`` and ``'null'`` are ordinary
    values).  By default a group needs both a negative and a positive row, as
    in the original inner join of two aggregates; ``keep_one_sided`` keeps
    groups with rows of only one sign, with 0 for the other.
    """
    keyed = weighted.where(
        F.col("Actor1Code").isNotNull()
        & F.col(LOCATION).isNotNull()
        & F.col(LANGUAGE).isNotNull()
        & F.col("monthmention").isNotNull()
    )
    counts = keyed.groupBy(*TONE_KEYS).agg(
        F.coalesce(F.sum(F.when(F.col("AvgTone") < 0, F.col("n"))), F.lit(0)).alias("nb_articles_negatifs"),
        F.coalesce(F.sum(F.when(F.col("AvgTone") > 0, F.col("n"))), F.lit(0)).alias("nb_articles_positifs"),
    )
    neg, pos = F.col("nb_articles_negatifs") > 0, F.col("nb_articles_positifs") > 0
    return counts.where((neg | pos) if keep_one_sided else (neg & pos))


def divisiveness(weighted: DataFrame, by: str = LOCATION) -> DataFrame:
    """Q4: per location, the sum over its mentioned events of their average Goldstein score.

    The per-event average runs over the enriched rows of (event, location);
    every event row of an event is joined to the same mention rows, so the
    average over enriched rows equals the plain average over those rows here
    too.  Null and ``'null'`` locations are left out; ``''`` stays.  The
    lowest total marks the most divisive place.
    """
    located = weighted.where(F.col(by).isNotNull() & (F.col(by) != F.lit("null")))
    per_event = located.groupBy("EventId", by).agg(F.avg("GoldsteinScale").alias("avgGoldstein"))
    return per_event.groupBy(by).agg(F.sum("avgGoldstein").alias("totalGoldstein"))


def relation_scores(weighted: DataFrame) -> DataFrame:
    """Q5: mean Goldstein score of enriched rows per (actor-1 location, actor-2 location, month).

    Each mention row weighs once, so an event mentioned often weighs more;
    direction matters; rows with a null key (unmatched mentions included)
    are dropped.
    """
    g, n = F.col("GoldsteinScale"), F.col("n")
    return (
        weighted.where(
            F.col("Actor1Geo_CountryCode").isNotNull()
            & F.col("Actor2Geo_CountryCode").isNotNull()
            & F.col("MonthYear").isNotNull()
        )
        .groupBy(*RELATION_KEYS)
        .agg(F.try_divide(F.sum(g * n), F.sum(F.when(g.isNotNull(), n))).alias("avgGoldsteinScale"))
    )


def event_locations(events: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    """One row per event id: its smallest non-null action location (null if none)."""
    return (
        events.where(F.col("Year") >= year)
        .groupBy("EventId")
        .agg(F.min(LOCATION).alias(LOCATION))
    )


def mention_counts(mentions: DataFrame, events: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    """Q1 as posed: mentions and distinct events per mention date, location and language.

    Each mention counts once, located by its event's smallest non-null action
    location.  Mentions are first collapsed per (event, date, language); as the
    location is a function of the event, each collapsed row is one distinct
    event of its group, so the distinct count is a plain count.
    """
    per_event = (
        mentions_since(mentions, year)
        .groupBy("EventId", F.col("MentionTimeDate").alias("mention_date"), LANGUAGE)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    located = per_event.join(event_locations(events, year), "EventId", "left")
    return located.groupBy("mention_date", LOCATION, LANGUAGE).agg(
        F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_events")
    )


def approx_daily_events(
    mentions: DataFrame, events: DataFrame, year: int = FIRST_YEAR, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct events per mention date, location and language (HyperLogLog++).

    Same groups as :func:`mention_counts`.  Mentions are first reduced to
    distinct (event, date, language) on the map side, so an event cited by a
    large share of all mentions reaches the location join as a few rows; the
    sketches are then built per task and merged, so no group's event ids are
    gathered in one place.  ``rsd`` is the sketch's relative standard deviation.
    """
    m = (
        mentions_since(mentions, year)
        .select("EventId", F.col("MentionTimeDate").alias("mention_date"), LANGUAGE)
        .distinct()
    )
    located = m.join(event_locations(events, year), "EventId", "left")
    return located.groupBy("mention_date", LOCATION, LANGUAGE).agg(
        F.approx_count_distinct("EventId", rsd).cast("double").alias("approx_events")
    )
