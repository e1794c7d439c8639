"""What the stored feeds hold: growth by load month, faults, and how events were told."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.news import article_language, since
from tidewire.operators.mentions import FIRST_YEAR


def load_log(mentions: DataFrame, events: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    """What stood in the store after each load month, when months are loaded in order.

    A mention is matched from the month on in which both it and its event were
    there, so one pass over the whole tables tells the state after every load.
    ``nb_articles`` is the total of the article volume question at that time.
    """
    told = mentions.groupBy(F.col("GlobalEventID").alias("EventId"), "batch_month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(since("EventTimeDate", year)).alias("n_recent")
    )
    known = events.groupBy("EventId").agg(F.min("batch_month").alias("first_month"))
    counted = events.where(F.col("Year") >= year).groupBy("EventId", F.col("batch_month").alias("event_month")).agg(
        F.sum(F.col("NumMentions").cast("bigint")).alias("articles")
    )
    none = F.lit(None).cast("bigint")

    def figures(rows: DataFrame, month: str, **values) -> DataFrame:
        names = ("stored_events", "stored_mentions", "matched_mentions", "nb_articles")
        return rows.select(F.expr(month).alias("batch_month"), *[values.get(n, none).alias(n) for n in names])

    parts = [
        figures(events.groupBy("batch_month").count(), "batch_month", stored_events=F.col("count")),
        figures(told, "batch_month", stored_mentions=F.col("n")),
        figures(told.join(known, "EventId"), "greatest(batch_month, first_month)", matched_mentions=F.col("n")),
        figures(
            told.where("n_recent > 0").join(counted, "EventId"),
            "greatest(batch_month, event_month)",
            nb_articles=F.col("n_recent") * F.col("articles"),
        ),
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    sums = every.groupBy("batch_month").agg(*[F.sum(c).alias(c) for c in every.columns[1:]])
    so_far = Window.orderBy("batch_month").rowsBetween(Window.unboundedPreceding, 0)  # one row per load month
    totals = {c: F.sum(c).over(so_far) for c in every.columns[1:]}
    return sums.select("batch_month", *[(t if c == "nb_articles" else F.coalesce(t, F.lit(0))).alias(c) for c, t in totals.items()])


def stories(mentions: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    """Per event mentioned: first and last mention, rows, distinct sources and languages, and mean tone."""
    language = article_language("feed", "MentionDocTranslationInfo")
    told = mentions.where(since("EventTimeDate", year)).select(
        F.col("GlobalEventID").alias("EventId"), "MentionTimeDate", "MentionSourceName", "MentionDocTone", language.alias("language")
    )
    # One row per source and language first, so a much-told event doesn't meet in one task.
    keys = ["EventId", "MentionSourceName", "language"]
    parts = told.groupBy(*keys).agg(
        F.min("MentionTimeDate").alias("first"),
        F.max("MentionTimeDate").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum("MentionDocTone").alias("tone"),
        F.count("MentionDocTone").alias("n_tone"),
    )
    return parts.groupBy("EventId").agg(
        F.min("first").alias("first_mention"),
        F.max("last").alias("last_mention"),
        F.sum("n").alias("n_mentions"),
        F.count_distinct("MentionSourceName").alias("n_sources"),
        F.count_distinct("language").alias("n_languages"),
        F.try_divide(F.sum("tone"), F.sum("n_tone")).alias("avg_tone"),
    )


def audit(mentions: DataFrame, events: DataFrame) -> DataFrame:
    """Per feed and load month: event rows, those whose id stands in other rows too, mention rows, repeats and orphans."""
    keys = ["feed", "batch_month"]
    names = ("event_rows", "shared_events", "mention_rows", "repeated_mentions", "orphan_mentions")
    listed = events.groupBy("EventId", *keys).agg(F.count(F.lit(1)).alias("n"))
    anywhere = listed.groupBy("EventId").agg(F.sum("n").alias("all"))
    told = mentions.groupBy(F.col("GlobalEventID").alias("EventId"), *keys).agg(F.count(F.lit(1)).alias("n"))

    def figures(rows: DataFrame, **values) -> DataFrame:
        return rows.select(*keys, *[values.get(n, F.lit(0)).cast("bigint").alias(n) for n in names])

    parts = [
        figures(
            listed.join(anywhere, "EventId"), event_rows=F.col("n"), shared_events=F.when(F.col("all") > 1, F.col("n")).otherwise(0)
        ),
        figures(told, mention_rows=F.col("n"), repeated_mentions=F.col("n")),
        figures(mentions.distinct().groupBy(*keys).count(), repeated_mentions=-F.col("count")),
        figures(told.join(anywhere, "EventId", "left_anti"), orphan_mentions=F.col("n")),
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return every.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])
