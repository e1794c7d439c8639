"""News jobs: the five questions, their lookups and reports, and the serving store.

Every job takes the folder holding the input tables (``news_mentions``,
``news_events``, ``event_codes``, ``countries``, ...) and, where it stores
something, a ``store`` folder (by default a per-input folder under the
cluster's shared checkpoint folder, see :func:`tidewire.session.store_root`).
Jobs that publish a result return the published rows read back, so callers
never recompute the question.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.operators import questions as Q
from tidewire.operators import reports as R
from tidewire.operators import network, trends
from tidewire.operators.mentions import FIRST_YEAR, enrich_mentions, event_days, weighted_enrichment
from tidewire.operators.mentions import normalize_mentions as align_mentions
from tidewire.session import input_table, store_root
from tidewire.operators.feeds import audit, load_log, stories
from tidewire.sources.lookups import country_outlines, read_lookup, read_outlines
from tidewire.sources.months import append_batch, in_months, is_stored, read_batches, read_months, store_months, stored_months
from tidewire.sources.tables import (
    content_tag,
    is_published,
    publish_table,
    publish_tables,
    published_tag,
    read_bucketed,
    read_published,
    write_bucketed,
    write_clustered,
)

QUESTION_NAMES = [
    "q1_article_volume",
    "q2_actor_event_index",
    "q3_actor_tone_counts",
    "q4_divisiveness",
    "q5_relation_scores",
]


def _store(spark: SparkSession, data_dir: str, store: str | None, area: str = "questions") -> str:
    """``store``, or by default a store for one kind of job, so no other kind changes what it finds there."""
    return store or f"{store_root(spark, data_dir)}/{area}"


FEED_TABLES = ("news_mentions", "news_events")
FEEDS = ("eng", "translation")
EVENTS_BY_ID = "events_by_id"
MONTHS_AT_ONCE = 4


def feed_table(spark: SparkSession, data_dir: str, name: str, store: str | None = None) -> DataFrame:
    """An input table of ``data_dir``, with what was loaded into ``store``.

    A month loaded there (:func:`load_month_to_store` and the archive jobs)
    stands in place of the input table's; archives that arrived as a stream are
    added.
    """
    rows = input_table(spark, data_dir, name)
    if not store:
        return rows
    root = f"{store}/feeds/{name}"
    if not is_stored(spark, root):
        return rows
    return rows.where(~in_months(stored_months(spark, root))).unionByName(read_months(spark, root, rows.schema))


def news_tables(spark: SparkSession, data_dir: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The mention and event tables (:func:`feed_table`), the events by id where ``store`` has them so and current."""
    mentions, target = feed_table(spark, data_dir, "news_mentions", store), f"{store}/{EVENTS_BY_ID}"
    if store and published_tag(spark, target) == _input_tag(spark, data_dir, store, ["news_events"]):
        return mentions, read_bucketed(spark, target)
    return mentions, feed_table(spark, data_dir, "news_events", store)


def _input_tag(spark: SparkSession, data_dir: str, store: str, tables: Sequence[str] = FEED_TABLES) -> str:
    """Changes when those of the ``tables`` do that :func:`feed_table` reads."""
    stored = [f"{store}/feeds/{name}" for name in tables]
    return content_tag(spark, [*(f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables), *stored])


def _publish(spark: SparkSession, data_dir: str, store: str | None, name: str, rows: Callable[..., DataFrame]) -> DataFrame:
    """Computes a question and publishes it as ``results/<name>``."""
    root = _store(spark, data_dir, store)
    tag = _input_tag(spark, data_dir, root)
    return spark.read.parquet(publish_table(rows(spark, data_dir, store=root), f"{root}/results/{name}", tag=tag))


def _published(spark: SparkSession, data_dir: str, store: str | None, name: str, rows: Callable[..., DataFrame]) -> DataFrame:
    """A question's published result; it is computed only if there is none or its input has changed since."""
    root = _store(spark, data_dir, store)
    target = f"{root}/results/{name}"
    if published_tag(spark, target) == _input_tag(spark, data_dir, root):
        return read_published(spark, target)
    return _publish(spark, data_dir, store, name, rows)


# --- the five questions ------------------------------------------------------------


def article_volume_rows(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR, store: str | None = None
) -> DataFrame:
    m, e = news_tables(spark, data_dir, store)
    return Q.article_volume(weighted_enrichment(m, e, year, Q.VOLUME_EVENT_COLUMNS))


def actor_event_index_rows(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR, store: str | None = None
) -> DataFrame:
    m, e = news_tables(spark, data_dir, store)
    return Q.actor_event_index(event_days(m, e, year, Q.INDEX_EVENT_COLUMNS))


def actor_tone_count_rows(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR, keep_one_sided: bool = False, store: str | None = None
) -> DataFrame:
    m, e = news_tables(spark, data_dir, store)
    return Q.actor_tone_counts(weighted_enrichment(m, e, year, Q.TONE_EVENT_COLUMNS), keep_one_sided)


def divisiveness_rows(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR, store: str | None = None
) -> DataFrame:
    m, e = news_tables(spark, data_dir, store)
    return Q.divisiveness(weighted_enrichment(m, e, year, Q.DIVISIVENESS_EVENT_COLUMNS, ["EventId"]))


def relation_score_rows(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR, store: str | None = None
) -> DataFrame:
    m, e = news_tables(spark, data_dir, store)
    return Q.relation_scores(weighted_enrichment(m, e, year, Q.RELATION_EVENT_COLUMNS, ["EventId"]))


def q1_article_volume(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Q1 (original definition), published as ``results/q1_article_volume``."""
    return _publish(spark, data_dir, store, "q1_article_volume", article_volume_rows)


def q2_actor_event_index(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Q2 event index, published as ``results/q2_actor_event_index``."""
    return _publish(spark, data_dir, store, "q2_actor_event_index", actor_event_index_rows)


def q3_actor_tone_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Q3 tone counts (both signs required), published as ``results/q3_actor_tone_counts``."""
    return _publish(spark, data_dir, store, "q3_actor_tone_counts", actor_tone_count_rows)


def q3_actor_tone_counts_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 tone counts keeping groups with rows of only one sign."""
    return actor_tone_count_rows(spark, data_dir, keep_one_sided=True)


def q4_divisiveness(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Q4 totals per location, published as ``results/q4_divisiveness``."""
    return _publish(spark, data_dir, store, "q4_divisiveness", divisiveness_rows)


def q5_relation_scores(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Q5 directed monthly relation scores, published as ``results/q5_relation_scores``."""
    return _publish(spark, data_dir, store, "q5_relation_scores", relation_score_rows)


def q1_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 as posed: mentions and distinct events per mention date, location and language."""
    m, e = news_tables(spark, data_dir)
    return Q.mention_counts(m, e)


def approx_daily_events(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct events per mention date, location and language."""
    m, e = news_tables(spark, data_dir)
    return Q.approx_daily_events(m, e, rsd=rsd)


def questions_from(weighted: DataFrame) -> dict[str, DataFrame]:
    """The five questions over one weighted enrichment."""
    return {
        "q1_article_volume": Q.article_volume(weighted),
        "q2_actor_event_index": Q.actor_event_index(weighted),
        "q3_actor_tone_counts": Q.actor_tone_counts(weighted),
        "q4_divisiveness": Q.divisiveness(weighted),
        "q5_relation_scores": Q.relation_scores(weighted),
    }


def publish_questions(
    mentions: DataFrame, events: DataFrame, store: str, year: int = FIRST_YEAR, tag: str | None = None
) -> DataFrame:
    """Computes the five questions over the same enriched rows and publishes each.

    The weighted enrichment is stored once (``enriched_weighted``) and all five
    read it, so the mention table is scanned and joined once.  Returns
    ``(name, rows)`` per published table.
    """
    spark = mentions.sparkSession
    weighted = weighted_enrichment(mentions, events, year, Q.QUESTION_EVENT_COLUMNS)
    shared = spark.read.parquet(publish_table(weighted, f"{store}/enriched_weighted"))
    paths = publish_tables({f"{store}/results/{name}": df for name, df in questions_from(shared).items()}, tag=tag)
    counts = [(name, spark.read.parquet(paths[f"{store}/results/{name}"]).count()) for name in QUESTION_NAMES]
    return spark.createDataFrame(counts, "name string, rows bigint")


def publish_all_questions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Runs the five questions in one job and publishes all five result tables."""
    return publish_stored(spark, data_dir, _store(spark, data_dir, store))


def publish_stored(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Publishes the five questions over the input tables and all months loaded into ``store``."""
    m, e = news_tables(spark, data_dir, store)
    return publish_questions(m, e, store, tag=_input_tag(spark, data_dir, store))


def enrich_mentions_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores the full-width enriched mention rows as ``enriched_mentions``, replacing earlier ones, and returns them."""
    root = _store(spark, data_dir, store)
    m, e = news_tables(spark, data_dir, root)
    return spark.read.parquet(publish_table(enrich_mentions(m, e), f"{root}/enriched_mentions"))


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-width enriched rows, computed (not stored)."""
    m, e = news_tables(spark, data_dir)
    return enrich_mentions(m, e)


def normalize_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both mention feeds aligned to the 13 common columns."""
    return align_mentions(input_table(spark, data_dir, "news_mentions"))


# --- lookups and reports -----------------------------------------------------------


def busiest_value(df: DataFrame, column: str, exclude: list[str] | None = None, rank: int = 1) -> str | None:
    """The ``rank``-th most frequent non-null value of ``column`` (ties by value), or None.

    Used to pick default parameters for lookups; only one value reaches the driver.
    """
    rows = R.most_frequent(df, column, exclude or [], rank).collect()
    return rows[-1][0] if len(rows) >= rank else None


def q1_daily_series(
    spark: SparkSession, data_dir: str, language: str = "eng", location: str | None = None, store: str | None = None
) -> DataFrame:
    """Daily Q1 volume for one language and one location, with the country name.

    ``location`` defaults to the most frequent action location of the events.
    """
    _, events = news_tables(spark, data_dir)
    if location is None:
        location = busiest_value(events, "ActionGeo_CountryCode", exclude=["", "null"])
    countries = lookup(spark, data_dir, store, "countries")
    return R.daily_series(_published(spark, data_dir, store, "q1_article_volume", article_volume_rows), countries, language, location)


def q2_events_for_actor(
    spark: SparkSession, data_dir: str, actor: str | None = None, store: str | None = None
) -> DataFrame:
    """Indexed events naming ``actor`` in either position, with the event code's description.

    ``actor`` defaults to the most frequent non-empty ``Actor1Name``.
    """
    _, events = news_tables(spark, data_dir)
    if actor is None:
        actor = busiest_value(events, "Actor1Name", exclude=[""])
    codes = lookup(spark, data_dir, store, "events")
    index = _published(spark, data_dir, store, "q2_actor_event_index", actor_event_index_rows)
    return R.events_for_actor(index, codes, actor)


def q3_top_actors(
    spark: SparkSession, data_dir: str, language: str = "eng", month: int = 1, k: int = 10, store: str | None = None
) -> DataFrame:
    """The ``k`` actors with most positive and most negative rows for one language and month."""
    countries = lookup(spark, data_dir, store, "countries")
    rows = R.dashboard_rows(_published(spark, data_dir, store, "q3_actor_tone_counts", actor_tone_count_rows), countries)
    return R.top_actors(rows.where((F.col(Q.LANGUAGE) == language) & (F.col("monthmention") == month)), k)


def q3_dashboard_ranks(
    spark: SparkSession,
    data_dir: str,
    month: int | None = None,
    language: str | None = None,
    location: str | None = None,
    positive: tuple[int, int] = (2, 8),
    negative: tuple[int, int] = (2, 5),
    store: str | None = None,
) -> DataFrame:
    """Dashboard bars for one month, language and location, skipping the leader by default.

    Unset parameters default to the (month, language, location) slice with
    the most dashboard rows.
    """
    countries = lookup(spark, data_dir, store, "countries")
    rows = R.dashboard_rows(_published(spark, data_dir, store, "q3_actor_tone_counts", actor_tone_count_rows), countries)
    if month is None or language is None or location is None:
        month, language, location = R.busiest_slice(rows)
    sliced = rows.where(
        (F.col("monthmention") == month) & (F.col(Q.LANGUAGE) == language) & (F.col(Q.LOCATION) == location)
    )
    return R.rank_windows(sliced, positive, negative)


def q3_actor_trend(
    spark: SparkSession, data_dir: str, actor: str | None = None, store: str | None = None
) -> DataFrame:
    """Monthly positive and negative totals for one actor (defaults to the actor with most Q3 rows)."""
    countries = lookup(spark, data_dir, store, "countries")
    counts = _published(spark, data_dir, store, "q3_actor_tone_counts", actor_tone_count_rows)
    if actor is None:
        actor = busiest_value(counts, "Actor1Code", exclude=["", "null"])
    return R.actor_trend(R.dashboard_rows(counts, countries), actor)


def q3_dashboard_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Writes Q3 counts with country names as a headed CSV file and returns it read back."""
    countries = lookup(spark, data_dir, store, "countries")
    export = R.dashboard_export(_published(spark, data_dir, store, "q3_actor_tone_counts", actor_tone_count_rows), countries)
    return R.write_and_read_csv(export, f"{_store(spark, data_dir, store)}/exports/q3_dashboard")


def dashboard_filter_values(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The selector choices of the dashboard, from the exported Q3 rows."""
    return R.filter_values(q3_dashboard_export(spark, data_dir, store))


def dashboard_sample_rows(spark: SparkSession, data_dir: str, seed: int = 7, n: int = 5, store: str | None = None) -> DataFrame:
    """``n`` rows of the exported Q3 table, chosen at random by ``seed``."""
    return R.sample_rows(q3_dashboard_export(spark, data_dir, store), n, seed)


def q4_divisiveness_map(spark: SparkSession, data_dir: str, bins: int = 5, store: str | None = None) -> DataFrame:
    """Q4 totals in ``bins`` equal-width bins between the global extremes, with country names."""
    countries = lookup(spark, data_dir, store, "countries")
    totals = _published(spark, data_dir, store, "q4_divisiveness", divisiveness_rows)
    return R.divisiveness_map(totals, countries, bins)


def q5_relation_series(
    spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None, year: int = 2018, store: str | None = None
) -> DataFrame:
    """Twelve monthly relation scores between ``a`` and ``b`` in ``year``, both directions.

    ``a`` and ``b`` default to the two most frequent non-empty actor-1 locations.
    """
    _, events = news_tables(spark, data_dir)
    if a is None:
        a = busiest_value(events, "Actor1Geo_CountryCode", exclude=[""])
    if b is None:
        b = busiest_value(events, "Actor1Geo_CountryCode", exclude=[""], rank=2)
    return R.relation_series(_published(spark, data_dir, store, "q5_relation_scores", relation_score_rows), a, b, year)


def actor_index_layout(spark: SparkSession, data_dir: str, files: int = 4, store: str | None = None) -> DataFrame:
    """Stores the Q2 index in ``files`` files by event id, sorted by actor names, and returns it.

    Each event id lands in exactly one file; within a file rows are ordered
    by ``Actor1Name`` then ``Actor2Name``, and Parquet keeps per-row-group
    ranges and Bloom filters on both names so actor lookups skip data.
    """
    target = f"{_store(spark, data_dir, store)}/layouts/actor_index"
    root = _store(spark, data_dir, store)
    path = write_clustered(
        _published(spark, data_dir, root, "q2_actor_event_index", actor_event_index_rows),
        target,
        hash_by="EventId",
        sort_by=["Actor1Name", "Actor2Name"],
        files=files,
        bloom_columns=["Actor1Name", "Actor2Name"],
        tag=_input_tag(spark, data_dir, root),
    )
    return spark.read.parquet(path)


def lookup_actor(spark: SparkSession, layout: str, actor: str) -> DataFrame:
    """Reads the indexed events naming ``actor`` from a stored actor index layout."""
    index = read_published(spark, layout)
    return index.where((F.col("Actor1Name") == actor) | (F.col("Actor2Name") == actor))


def events_for_actor_indexed(
    spark: SparkSession, data_dir: str, actor: str | None = None, files: int = 4, store: str | None = None
) -> DataFrame:
    """Q2 actor lookup served from the stored actor index layout.

    Writes the layout (event ids spread over ``files`` files, rows sorted by
    actor names, with per-row-group ranges and Bloom filters on both names)
    unless it stands and its input is unchanged, then reads it with the actor predicate pushed into the scan, so files and
    row groups that cannot hold the actor are skipped.  Returns the same rows
    as :func:`q2_events_for_actor`.
    """
    _, events = news_tables(spark, data_dir)
    if actor is None:
        actor = busiest_value(events, "Actor1Name", exclude=[""])
    root = _store(spark, data_dir, store)
    if published_tag(spark, f"{root}/layouts/actor_index") != _input_tag(spark, data_dir, root):
        actor_index_layout(spark, data_dir, files, root)
    index = lookup_actor(spark, f"{root}/layouts/actor_index", actor)
    return R.events_for_actor(index, lookup(spark, data_dir, store, "events"), actor)


def bucket_distribution(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """Enriched mention rows per hash bucket of the event id."""
    m, e = news_tables(spark, data_dir)
    return R.bucket_counts(weighted_enrichment(m, e, columns=[], keys=["EventId"]), "EventId", buckets)


def country_outline_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's first outer outline ring as longitude and latitude arrays, by location code."""
    return country_outlines(input_table(spark, data_dir, "country_outlines"), input_table(spark, data_dir, "countries"))


# The loaded lookups, the tables they stand in place of, and the columns for code and label there.
LOOKUPS = {
    "events": ("event_codes", "CAMEOEVENTCODE", "EVENTDESCRIPTION"),
    "countries": ("countries", "FIPS", "SHORT_NAME"),
}


def load_lookup_files(spark: SparkSession, data_dir: str, event_codes: str, countries: str, store: str | None = None) -> DataFrame:
    """Loads the event-code (tabs) and country (semicolons) files as the lookup tables that the reports join.

    Each replaces the previous one.  Returns every code with its label.
    """
    root = _store(spark, data_dir, store)
    files = {
        "events": read_lookup(spark, event_codes, {"CAMEOEVENTCODE": "code", "EVENTDESCRIPTION": "label"}),
        "countries": read_lookup(spark, countries, {"FIPS": "code", "SHORT_NAME": "label"}, sep=";"),
    }
    paths = publish_tables({f"{root}/lookups/{name}": rows for name, rows in files.items()})
    loaded = [spark.read.parquet(paths[f"{root}/lookups/{name}"]).select(F.lit(name).alias("lookup"), "code", "label") for name in files]
    return loaded[0].unionByName(loaded[1])


def lookup(spark: SparkSession, data_dir: str, store: str | None, name: str) -> DataFrame:
    """The lookup ``name`` as loaded from its file, or the input table if none was loaded."""
    table, code, label = LOOKUPS[name]
    target = f"{_store(spark, data_dir, store)}/lookups/{name}"
    if is_published(spark, target):
        return read_published(spark, target).select(F.col("code").alias(code), F.col("label").alias(label))
    return input_table(spark, data_dir, table).select(code, label)


def divisiveness_world_map(spark: SparkSession, data_dir: str, outlines: str, store: str | None = None) -> DataFrame:
    """The world map of Q4: each country's outline from the GeoJSON file ``outlines``, coloured by how much it divides."""
    rings = read_outlines(spark, outlines).select(F.col("name").alias("SHORT_NAME"), "x", "y")
    shaded = q4_divisiveness_map(spark, data_dir, len(R.MAP_COLORS), store).where("totalGoldstein IS NOT NULL")
    color = F.element_at(F.array(*map(F.lit, R.MAP_COLORS)), F.col("bin") + 1)
    return shaded.join(rings, "SHORT_NAME").select(
        F.col("ActionGeo_CountryCode").alias("FIPS"), "SHORT_NAME", "totalGoldstein", "bin", color.alias("color"), "x", "y"
    )


def relation_drivers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The kind of event that weighed most against each relation of Q5, described in words."""
    m, e = news_tables(spark, data_dir, _store(spark, data_dir, store))
    codes = lookup(spark, data_dir, store, "events").toDF("code", "label")
    return trends.relation_drivers(weighted_enrichment(m, e, columns=trends.DRIVER_EVENT_COLUMNS, keys=["EventId"]), codes)


def store_events_by_id(spark: SparkSession, data_dir: str, buckets: int | None = None, store: str | None = None) -> DataFrame:
    """Stores the events spread by id, so that the joins of the questions leave them in place; returns the table.

    ``buckets`` defaults to the session's shuffle partitions.  A table whose input
    hasn't changed is used again.
    """
    root = _store(spark, data_dir, store)
    target, tag = f"{root}/{EVENTS_BY_ID}", _input_tag(spark, data_dir, root, ["news_events"])
    if published_tag(spark, target) == tag:
        return read_bucketed(spark, target)
    events = feed_table(spark, data_dir, "news_events", root)
    return write_bucketed(events, target, "EventId", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), tag)


def coverage_surges(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Which countries are suddenly in the news: each day's articles beside the four weeks before."""
    events = store_events_by_id(spark, data_dir, store=store)
    return trends.coverage_surges(feed_table(spark, data_dir, "news_mentions", _store(spark, data_dir, store)), events)


def actor_influence(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Actors by their place in the network of world events: those count for more on which actors that matter act."""
    return network.actor_influence(feed_table(spark, data_dir, "news_events", _store(spark, data_dir, store)))


# --- stored months -----------------------------------------------------------------


def load_month_to_store(spark: SparkSession, data_dir: str, month: int = 201806, store: str | None = None) -> DataFrame:
    """Copies one load month of events and mentions, both feeds, into the store that the questions read.

    Loading the same month again replaces it, leaving one copy.  Returns the
    rows copied per (table, feed); a month without rows returns none.
    """
    root = _store(spark, data_dir, store, "month_loads")
    counts = []
    for table in FEED_TABLES:
        rows = input_table(spark, data_dir, table).where(F.col("batch_month") == month)
        store_months(rows, f"{root}/feeds/{table}", [(feed, month) for feed in FEEDS])
        stored = read_months(spark, f"{root}/feeds/{table}", rows.schema).where(F.col("batch_month") == month)
        counts.append(stored.groupBy(F.lit(table).alias("table"), "feed").agg(F.count(F.lit(1)).alias("rows")))
    return counts[0].unionByName(counts[1])


def backfill_months(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Loads every month into the store, publishes the questions, and tells what stood there after each month.

    A month's load depends on no other, so all are written in one pass over the
    input; the log gives the figures that loading one after another leads to.
    """
    root = _store(spark, data_dir, store, "backfill")
    for table in FEED_TABLES:
        store_months(input_table(spark, data_dir, table), f"{root}/feeds/{table}")
    publish_stored(spark, data_dir, root)
    return load_log(*news_tables(spark, data_dir, root))


def append_enriched_month(mentions: DataFrame, events: DataFrame, month: int, serving: str) -> None:
    """Adds the mentions of one load month, joined to the events of that month, to the table ``serving``."""
    loaded = [rows.where(F.col("batch_month") == month) for rows in (mentions, events)]
    append_batch(enrich_mentions(*loaded), serving, month, key="batch_month")


def append_enriched_months(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Adds every load month's enriched mentions to the serving table, month by month, and returns the table.

    A mention whose event was loaded in another month keeps null event columns.
    No month depends on another, so a few are added side by side.
    """
    mentions, events = news_tables(spark, data_dir)
    serving = f"{_store(spark, data_dir, store, 'enriched_months')}/enriched_by_month"
    months = [row["batch_month"] for row in mentions.select("batch_month").distinct().orderBy("batch_month").collect()]
    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        list(pool.map(lambda month: append_enriched_month(mentions, events, month, serving), months))
    columns = enrich_mentions(mentions.limit(0), events.limit(0)).schema
    return read_batches(spark, serving, T.StructType([T.StructField("batch_month", T.IntegerType()), *columns]), key="batch_month")


def country_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One profile per country from the published volume, tone, divisiveness and relation tables."""
    return R.country_profiles(
        lookup(spark, data_dir, store, "countries"),
        _published(spark, data_dir, store, "q1_article_volume", article_volume_rows),
        _published(spark, data_dir, store, "q3_actor_tone_counts", actor_tone_count_rows),
        _published(spark, data_dir, store, "q4_divisiveness", divisiveness_rows),
        _published(spark, data_dir, store, "q5_relation_scores", relation_score_rows),
    )


def event_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long, how widely and in what tone each event was told."""
    return stories(input_table(spark, data_dir, "news_mentions"))


def audit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would distort the questions, per feed and load month."""
    return audit(*news_tables(spark, data_dir))
