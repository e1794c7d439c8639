"""Ingestion jobs: raw ZIP archives to typed event and mention rows in the stored feeds.

Accepted rows are stored by feed and load month under ``<store>/feeds/<table>``
(:mod:`tidewire.sources.months`); loading a month again replaces that month only.
Rejected lines go, with their archive path, entry and line number, to
``<store>/quarantine/<table>``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.parse import (
    EVENT_OUTPUT,
    MENTION_OUTPUT,
    QUARANTINE_COLUMNS,
    batch_month_of,
    feed_of,
    parse_events,
    parse_mentions,
)
from tidewire.session import input_table, store_root
from tidewire.sources.archives import archive_lines as unpack_lines
from tidewire.sources.archives import archive_lines_from_files, read_archives
from tidewire.sources.months import Month, in_months, read_months, store_months, stored_months

# Archive kinds by file-name suffix.
EVENT_SUFFIXES = (".export.CSV.zip",)
MENTION_SUFFIXES = (".mentions.CSV.zip",)


def _store(spark: SparkSession, data_dir: str, store: str | None, area: str) -> str:
    """``store``, or by default a store for one job, so its result depends on its input alone."""
    return store or f"{store_root(spark, data_dir)}/{area}"


def feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive listing of ``data_dir`` (binary-file rows: path, modificationTime, length, content)."""
    return input_table(spark, data_dir, "feed_archives")


def archives_of_kind(archives: DataFrame, kind: str, month: int | None = None) -> DataFrame:
    """Archives of ``kind`` ('events' or 'mentions'), optionally only those stamped in ``month`` (yyyyMM)."""
    suffixes = EVENT_SUFFIXES if kind == "events" else MENTION_SUFFIXES
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("path").endswith(s)
    if month is not None:
        # The scan can test the whole path only, so it is given a test that every such path passes.
        name = F.substring_index(F.col("path"), "/", -1)
        cond = cond & F.col("path").contains(str(month)) & name.startswith(str(month))
    return archives.where(cond)


def data_lines(archives: DataFrame) -> DataFrame:
    """Lines of all entries but checksum (``.md5``) entries."""
    return unpack_lines(archives).where(~F.col("entry").endswith(".md5"))


def covered_months(archives: DataFrame) -> set[Month]:
    """The feeds and load months of an archive listing."""
    name = F.substring_index(F.col("path"), "/", -1)
    found = archives.select(feed_of(name).alias("feed"), batch_month_of(name).alias("batch_month")).where("batch_month IS NOT NULL")
    return {(r["feed"], r["batch_month"]) for r in found.distinct().collect()}


def parse(lines: DataFrame, kind: str) -> DataFrame:
    """Archive lines of one kind with typed fields and ``accepted``."""
    return parse_events(lines) if kind == "events" else parse_mentions(lines)


def table_of(kind: str) -> str:
    return "news_events" if kind == "events" else "news_mentions"


def stored_rows(parsed: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """What is stored of parsed lines: the accepted rows with their ``archive``, and the lines to look at.

    Those are the rejected lines, and accepted ones with bytes that are not UTF-8.
    """
    output = EVENT_OUTPUT if kind == "events" else MENTION_OUTPUT
    unclear = F.col("line").contains("\ufffd")  # what bytes that are not UTF-8 became
    good = parsed.where("accepted").select(F.col("path").alias("archive"), *output)
    return good, parsed.where(~F.col("accepted") | unclear).select(*QUARANTINE_COLUMNS, "accepted", "feed", "batch_month")


def ingest(
    archives: DataFrame, kind: str, store: str, lines: DataFrame | None = None, covers: set[Month] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parses archives of one kind and stores accepted rows and quarantined lines.

    ``archives`` lists what is loaded, with contents unless their unpacked
    ``lines`` are given.  The load replaces every feed and month in ``covers``, by
    default those that an archive stands for, also where no line of it is accepted
    or rejected.  Returns (accepted rows of this load, quarantined lines of this
    load), both read back from storage.  The parsed lines are persisted while both
    are written, so each archive is unpacked once.
    """
    if lines is None:
        lines = data_lines(archives)
    else:
        lines = lines.where(~F.col("entry").endswith(".md5"))
    covers = covered_months(archives) if covers is None else covers
    parsed = parse(lines, kind).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = []
        for part, rows in zip(("feeds", "quarantine"), stored_rows(parsed, kind)):
            root = f"{store}/{part}/{table_of(kind)}"
            store_months(rows, root, covers)
            loaded.append(read_months(lines.sparkSession, root, rows.schema).where(in_months(covers)))
    finally:
        parsed.unpersist()
    return loaded[0].drop("archive"), loaded[1]


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every entry of every archive in ``feed_archives``, with its location."""
    return unpack_lines(feed_archives(spark, data_dir))


def ingest_mention_archives(spark: SparkSession, data_dir: str, month: int | None = None, store: str | None = None) -> DataFrame:
    """Typed mention rows from the raw mention archives (both feeds), stored by feed and load month."""
    archives = archives_of_kind(feed_archives(spark, data_dir), "mentions", month)
    accepted, _ = ingest(archives, "mentions", _store(spark, data_dir, store, "mention_archives"))
    return accepted


def ingest_event_archives(spark: SparkSession, data_dir: str, month: int | None = None, store: str | None = None) -> DataFrame:
    """Typed event rows from the raw event archives (both feeds), stored by feed and load month."""
    archives = archives_of_kind(feed_archives(spark, data_dir), "events", month)
    accepted, _ = ingest(archives, "events", _store(spark, data_dir, store, "event_archives"))
    return accepted


def ingest_archive_files(spark: SparkSession, pattern: str, kind: str, store: str) -> DataFrame:
    """Ingests the archives of ``kind`` matching the file glob ``pattern``, each opened on an executor.

    For archives too large to travel as rows; stored and quarantined as the
    other ingestion jobs.  Returns the accepted rows of this load.
    """
    suffixes = EVENT_SUFFIXES if kind == "events" else MENTION_SUFFIXES
    lines = archive_lines_from_files(spark, pattern)
    name = F.substring_index(F.col("path"), "/", -1)
    chosen = F.lit(False)
    for suffix in suffixes:
        chosen = chosen | name.endswith(suffix)
    listing = read_archives(spark, pattern).select("path").where(chosen)
    accepted, _ = ingest(listing, kind, store, lines.where(chosen))
    return accepted


def monthly_refresh(spark: SparkSession, data_dir: str, month: int = 201901, store: str | None = None) -> DataFrame:
    """Ingests one month of raw archives, adds it to the feeds and republishes the five questions.

    The questions cover the input tables and every month refreshed so far; a
    refreshed month stands in place of the input tables' rows for it.  Returns
    ``(name, rows)`` per published question.
    """
    from tidewire.plans.news import FEEDS, publish_stored

    root = _store(spark, data_dir, store, "monthly_refresh")
    archives = feed_archives(spark, data_dir)
    for kind in ("events", "mentions"):
        ingest(archives_of_kind(archives, kind, month), kind, root, covers={(feed, month) for feed in FEEDS})
    return publish_stored(spark, data_dir, root)


def reload_monthly_bundles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replaces past months of the stored feeds with what monthly bundles hold, and tells what is stored then.

    A bundle is one archive with all files of a month and feed; bundles of the
    same month add up.  Returns for each table, feed and month its rows, distinct
    event ids, rejected lines and whether it was reloaded.
    """
    root = _store(spark, data_dir, store, "monthly_bundles")
    bundles = input_table(spark, data_dir, "monthly_bundles")
    reports = []
    for kind, event_id in (("events", "EventId"), ("mentions", "GlobalEventID")):
        table, chosen = table_of(kind), archives_of_kind(bundles, kind)
        covers, rows = covered_months(chosen), input_table(spark, data_dir, table_of(kind))
        store_months(rows.where(~in_months(covers)), f"{root}/feeds/{table}")
        _, quarantined = ingest(chosen, kind, root, covers=covers)
        stored = read_months(spark, f"{root}/feeds/{table}", f"{event_id} bigint, feed string, batch_month int")
        counts = stored.groupBy("feed", "batch_month").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(event_id).alias("event_ids"))
        rejected = quarantined.groupBy("feed", "batch_month").agg(F.count_if(~F.col("accepted")).alias("rejected"))
        months = spark.createDataFrame(sorted(stored_months(spark, f"{root}/feeds/{table}")), "feed string, batch_month int")
        report = months.join(counts, ["feed", "batch_month"], "left").join(rejected, ["feed", "batch_month"], "left")
        reports.append(report.withColumn("reloaded", in_months(covers)).fillna(0).select(F.lit(table).alias("table"), "*"))
    return reports[0].unionByName(reports[1])
