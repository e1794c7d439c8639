"""Reports and lookups over the question results: charts, dashboard data, maps.

Lookups (countries, event codes) are joined after aggregation, so a code
listed twice can never inflate a total.  Their joins carry no hint: Spark knows
the size of both sides and picks the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewire.functions.news import date_from_parts
from tidewire.sources.tables import publish_table

LANGUAGE = "MentionDocTranslationInfo"
LOCATION = "ActionGeo_CountryCode"


def most_frequent(df: DataFrame, column: str, exclude: list[str], rank: int = 1) -> DataFrame:
    """The ``rank`` most frequent non-null values of ``column``, ties broken by value."""
    counted = (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*exclude) if exclude else F.col(column).isNotNull())
        .groupBy(column)
        .count()
    )
    return counted.orderBy(F.desc("count"), F.asc(column)).limit(rank).select(column)


def daily_series(volume: DataFrame, countries: DataFrame, language: str, location: str | None) -> DataFrame:
    """Q1 rows of one language and location as a dated series with the country name.

    Rows whose year, month and event day name no real date are dropped.  A
    location listed twice in ``countries`` gives two rows per date; an unlisted
    one gives none.  ``'null'`` never qualifies as a location or language.
    """
    if location is None or "null" in (location, language):
        location_match = F.lit(False)
    else:
        location_match = F.col(LOCATION) == location
    rows = volume.where((F.col(LANGUAGE) == language) & location_match).select(
        date_from_parts("yearmention", "monthmention", "daymonthevent").alias("date"),
        F.col(LOCATION).alias("FIPS"),
        "nb_articles",
    )
    names = countries.select("FIPS", "SHORT_NAME")
    return rows.where(F.col("date").isNotNull()).join(names, "FIPS").select("date", "SHORT_NAME", "nb_articles")


def events_for_actor(index: DataFrame, codes: DataFrame, actor: str | None) -> DataFrame:
    """Index rows naming ``actor`` (exact text) in either position, with the event description.

    Codes join as text, so ``'010'`` and ``'10'`` differ; unlisted codes drop out.
    """
    if actor is None:
        hit = F.lit(False)
    else:
        hit = (F.col("Actor1Name") == actor) | (F.col("Actor2Name") == actor)
    lookup = codes.select(F.col("CAMEOEVENTCODE").alias("EventCode"), "EVENTDESCRIPTION")
    return index.where(hit).join(lookup, "EventCode").select(
        "EventId", "Actor1Name", "Actor2Name", "EventCode", "QuadClass", "daymonthevent", "SOURCEURL", "EVENTDESCRIPTION"
    )


def dashboard_rows(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Q3 rows the charts use: a real actor, a known language and a listed location.

    Drops ``''`` and ``'null'`` actors, ``'null'`` languages and locations,
    and locations not listed in ``countries`` (a semi join, so a code listed
    twice still counts once).
    """
    listed = countries.select(F.col("FIPS").alias(LOCATION))
    return counts.where(
        ~F.col("Actor1Code").isin("", "null") & (F.col(LANGUAGE) != "null") & (F.col(LOCATION) != "null")
    ).join(listed, LOCATION, "left_semi")


def _polarity_totals(rows: DataFrame) -> DataFrame:
    """Per actor, the positive and negative sums as two rows (polarity, Actor1Code, total)."""
    per_actor = rows.groupBy("Actor1Code").agg(
        F.sum("nb_articles_positifs").alias("positive"), F.sum("nb_articles_negatifs").alias("negative")
    )
    return per_actor.select(
        "Actor1Code",
        F.expr("stack(2, 'positive', positive, 'negative', negative) as (polarity, total)"),
    )


def _ranked(totals: DataFrame) -> DataFrame:
    order = Window.partitionBy("polarity").orderBy(F.desc("total"), F.asc("Actor1Code"))
    return totals.withColumn("rank", F.row_number().over(order))


def top_actors(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors with the largest positive and negative totals, ranked 1..k per polarity.

    A per-polarity ``row_number`` filtered to ``k`` is planned as a group
    limit, so each task keeps only its own top ``k`` before the shuffle.
    """
    ranked = _ranked(_polarity_totals(rows)).where(F.col("rank") <= k)
    return ranked.select("polarity", F.col("rank").cast("int").alias("rank"), "Actor1Code", F.col("total").cast("bigint"))


def rank_windows(rows: DataFrame, positive: tuple[int, int], negative: tuple[int, int]) -> DataFrame:
    """Actors at ranks ``positive[0]..positive[1]`` by positive total and ``negative[0]..negative[1]`` by negative."""
    ranked = _ranked(_polarity_totals(rows))
    keep = ((F.col("polarity") == "positive") & F.col("rank").between(*positive)) | (
        (F.col("polarity") == "negative") & F.col("rank").between(*negative)
    )
    return ranked.where(keep).select(
        "polarity", F.col("rank").cast("int").alias("rank"), "Actor1Code", F.col("total").cast("bigint")
    )


def busiest_slice(rows: DataFrame) -> tuple[int, str, str]:
    """The (month, language, location) with the most rows, ties by the keys; one row reaches the driver."""
    top = (
        rows.groupBy("monthmention", LANGUAGE, LOCATION)
        .count()
        .orderBy(F.desc("count"), "monthmention", LANGUAGE, LOCATION)
        .limit(1)
        .collect()
    )
    if not top:
        return (0, "", "")
    return (top[0][0], top[0][1], top[0][2])


def actor_trend(rows: DataFrame, actor: str | None) -> DataFrame:
    """Monthly positive and negative totals of one actor, each under its own name."""
    hit = F.lit(False) if actor is None else F.col("Actor1Code") == actor
    return rows.where(hit).groupBy("monthmention").agg(
        F.sum("nb_articles_positifs").cast("bigint").alias("nb_positive"),
        F.sum("nb_articles_negatifs").cast("bigint").alias("nb_negative"),
    )


EXPORT_SCHEMA = StructType(
    [
        StructField("nneg", LongType()),
        StructField("npos", LongType()),
        StructField("FIPS", StringType()),
        StructField("acteur", StringType()),
        StructField("langue", StringType()),
        StructField("mois", IntegerType()),
        StructField("SHORT_NAME", StringType()),
        StructField("tot_art", LongType()),
    ]
)


def dashboard_export(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Q3 rows in the dashboard's shape, with country names.

    Keeps real actors and non-``'null'`` languages and locations, joins every
    country row with the location's code (a code listed twice gives two rows)
    and adds ``tot_art``, the total of negative and positive rows.
    """
    names = countries.select(F.col("FIPS"), "SHORT_NAME")
    kept = counts.where(
        ~F.col("Actor1Code").isin("", "null") & (F.col(LANGUAGE) != "null") & (F.col(LOCATION) != "null")
    )
    joined = kept.join(names, kept[LOCATION] == names["FIPS"])
    return joined.select(
        F.col("nb_articles_negatifs").cast("bigint").alias("nneg"),
        F.col("nb_articles_positifs").cast("bigint").alias("npos"),
        F.col("FIPS"),
        F.col("Actor1Code").alias("acteur"),
        F.col(LANGUAGE).alias("langue"),
        F.col("monthmention").cast("int").alias("mois"),
        F.col("SHORT_NAME"),
        (F.col("nb_articles_negatifs") + F.col("nb_articles_positifs")).cast("bigint").alias("tot_art"),
    )


# CSV options that keep text exactly: no trimming, empty text quoted, null written as \N.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_and_read_csv(df: DataFrame, target: str, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Writes ``df`` as headed CSV under ``target`` and reads it back with ``schema``'s names and types.

    The written header is skipped on reading and replaced by ``schema``.
    """
    path = publish_table(df, target, fmt="csv", options=_CSV_OPTIONS)
    return read_export_csv(df.sparkSession, path, schema)


def read_export_csv(spark, path: str, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Reads an exported CSV, skipping its header and applying ``schema``."""
    read_options = dict(_CSV_OPTIONS)
    read_options["emptyValue"] = ""
    return spark.read.options(**read_options).option("enforceSchema", "true").schema(schema).csv(path)


def filter_values(export: DataFrame) -> DataFrame:
    """Distinct non-null selector values: fields ``mois``, ``langue``, ``FIPS`` and ``acteur``."""
    pairs = export.select(
        F.expr(
            "stack(4, 'mois', cast(mois as string), 'langue', langue, 'FIPS', FIPS, 'acteur', acteur) as (field, value)"
        )
    )
    return pairs.where(F.col("value").isNotNull()).distinct()


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, N)`` distinct rows chosen pseudo-randomly by ``seed`` (same seed, same rows).

    Rows are ordered by a seeded hash of all their columns and the first
    ``n`` kept; each task keeps only its own best ``n`` (a top-k, not a sort
    of the whole table).
    """
    cols = df.columns
    distinct = df.distinct()
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return distinct.orderBy(key, *cols).limit(n)


# Map colours from the most divisive bin to the least.
MAP_COLORS = ("#b62020", "#cb2424", "#fe2e2e", "#fe5757", "#fe8181")


def divisiveness_map(totals: DataFrame, countries: DataFrame, bins: int = 5) -> DataFrame:
    """Q4 totals in ``bins`` equal-width bins between the global minimum and maximum, with names.

    ``bin = floor(bins * (t - lo) / (hi - lo))`` capped at ``bins - 1``, so the
    maximum is in the last bin; 0 for all when ``hi = lo``; null for a null
    total.  Bins use all rows, before the name lookup.  The two extremes are
    aggregated first and passed on as literals.
    """
    lo, hi = totals.agg(F.min("totalGoldstein"), F.max("totalGoldstein")).first()
    t = F.col("totalGoldstein")
    if lo is None or hi is None:
        binned = F.lit(None).cast("int")
    elif hi == lo:
        binned = F.when(t.isNotNull(), F.lit(0))
    else:
        scaled = F.floor(F.lit(float(bins)) * (t - F.lit(lo)) / F.lit(hi - lo))
        binned = F.when(t.isNotNull(), F.least(scaled, F.lit(bins - 1))).cast("int")
    names = countries.select(F.col("FIPS").alias(LOCATION), "SHORT_NAME")
    return totals.withColumn("bin", binned).join(names, LOCATION).select(LOCATION, "SHORT_NAME", "totalGoldstein", "bin")


def relation_series(scores: DataFrame, a: str | None, b: str | None, year: int) -> DataFrame:
    """Twelve rows, months 1-12 of ``year``: the a→b and b→a scores side by side (null when absent)."""
    spark = scores.sparkSession
    lo, hi = year * 100 + 1, year * 100 + 12  # yyyyMM keys of the year's first and last month
    a1, a2 = F.col("Actor1Geo_CountryCode"), F.col("Actor2Geo_CountryCode")
    if a is None or b is None:
        pair = F.lit(False)
        ab = ba = F.lit(False)
    else:
        ab = (a1 == a) & (a2 == b)
        ba = (a1 == b) & (a2 == a)
        pair = ab | ba
    picked = scores.where(pair & F.col("MonthYear").between(lo, hi)).groupBy("MonthYear").agg(
        F.max(F.when(ab, F.col("avgGoldsteinScale"))).alias("score_ab"),
        F.max(F.when(ba, F.col("avgGoldsteinScale"))).alias("score_ba"),
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (
        months.join(F.broadcast(picked.withColumn("month", (F.col("MonthYear") - year * 100).cast("int"))), "month", "left")
        .select("month", "score_ab", "score_ba")
    )


def bucket_counts(weighted: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows per hash bucket of ``key`` (``pmod(xxhash64(key), buckets)``), weighted by ``n``."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    return weighted.groupBy(bucket.alias("bucket")).agg(F.sum("n").cast("bigint").alias("rows"))


def relation_for_month(scores: DataFrame, a: str, b: str, month_key: int) -> DataFrame:
    """Both directions of a location pair in one month (yyyyMM): the a-to-b and b-to-a rows, if present."""
    a1, a2 = F.col("Actor1Geo_CountryCode"), F.col("Actor2Geo_CountryCode")
    pair = ((a1 == a) & (a2 == b)) | ((a1 == b) & (a2 == a))
    return scores.where(pair & (F.col("MonthYear") == month_key))


def country_profiles(
    countries: DataFrame, volume: DataFrame, tone: DataFrame, totals: DataFrame, relations: DataFrame
) -> DataFrame:
    """Per country: article volume, most positive and most negative actor, divisiveness and worst relation.

    The four inputs are published question tables.  The worst relation is the
    lowest monthly score towards another listed country.
    """
    names = countries.select("FIPS", "SHORT_NAME").distinct()
    codes = countries.select("FIPS").distinct()
    articles = volume.groupBy(F.col(LOCATION).alias("FIPS")).agg(F.sum("nb_articles").alias("nb_articles"))
    actors = (
        tone.where(~F.col("Actor1Code").isin("", "null") & F.coalesce(F.col(LANGUAGE) != "null", F.lit(True)))
        .groupBy(F.col(LOCATION).alias("FIPS"), "Actor1Code")
        .agg(F.sum("nb_articles_positifs").alias("positive"), F.sum("nb_articles_negatifs").alias("negative"))
        .groupBy("FIPS")
        .agg(*[
            F.min(F.struct((-F.col(sign)).alias("n"), "Actor1Code"))["Actor1Code"].alias(f"top_{sign}_actor")
            for sign in ("positive", "negative")
        ])
    )
    partner = codes.withColumnRenamed("FIPS", "Actor2Geo_CountryCode")
    lowest = (
        relations.where(F.col("avgGoldsteinScale").isNotNull() & (F.col("Actor1Geo_CountryCode") != F.col("Actor2Geo_CountryCode")))
        .join(partner, "Actor2Geo_CountryCode")
        .groupBy(F.col("Actor1Geo_CountryCode").alias("FIPS"))
        .agg(F.min(F.struct("avgGoldsteinScale", "Actor2Geo_CountryCode")).alias("lowest"))
    )
    divisive = totals.select(F.col(LOCATION).alias("FIPS"), "totalGoldstein")
    joined = names
    for part in (articles, divisive, actors, lowest):
        joined = joined.join(part, "FIPS", "left")
    return joined.select(
        "FIPS",
        "SHORT_NAME",
        "nb_articles",
        "totalGoldstein",
        "top_positive_actor",
        "top_negative_actor",
        F.col("lowest.avgGoldsteinScale").alias("lowest_relation"),
        F.col("lowest.Actor2Geo_CountryCode").alias("lowest_partner"),
    )
