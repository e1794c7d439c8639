"""Keeping Q1 and Q3 current while mentions arrive.

Mentions are read as a file stream; events are a static table complete
before the stream starts.  They are stored by id once, so that no micro-batch
moves them again.  Each micro-batch is handled like a small batch
job: its mentions are collapsed per (event, month, day, language) on the map
side, joined to the events and aggregated to partial results, which are then
merged by key into the stored running totals.  An event cited by a large
share of a batch's mentions therefore never gathers in one task.

The running totals are a published table whose commit records the last
micro-batch merged, so a batch replayed after a restart is skipped and no
mention is counted twice; stream progress itself lives in the checkpoint
folder.  No watermark is set: a mention is never dropped for arriving late,
however old its dates, and the totals are bounded by the number of result
groups, not by the number of mentions.  After each batch the result table is
republished from the totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import questions as Q
from tidewire.operators.mentions import FIRST_YEAR, weighted_enrichment
from tidewire.plans.news import store_events_by_id
from tidewire.session import store_root
from tidewire.sources.tables import FILES_PER_BATCH, is_published, published_tag, publish_table, read_published, stream_path


def mention_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The mention table at ``path`` read as a stream of new files."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, path))


def _batch_of(tag: str | None) -> int:
    return -1 if tag is None else int(tag.split("=", 1)[1])


def run_merging_stream(
    spark: SparkSession,
    stream: DataFrame,
    target: str,
    partial: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    empty_schema: str,
) -> DataFrame:
    """Runs ``stream`` until drained, merging each micro-batch's ``partial`` result into stored totals.

    ``merge`` re-aggregates the union of the previous totals and a batch's
    partial result; ``finish`` turns the totals into the published result.
    Returns the final result table.
    """
    totals_path, result_path = f"{target}/totals", f"{target}/result"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        done = _batch_of(published_tag(spark, totals_path)) if is_published(spark, totals_path) else -1
        tag = f"batch={batch_id}"
        if batch_id > done:
            fresh = partial(batch)
            combined = fresh if done < 0 else read_published(spark, totals_path).unionByName(fresh)
            publish_table(merge(combined), totals_path, tag=tag)
        if _batch_of(published_tag(spark, result_path) if is_published(spark, result_path) else None) < batch_id:
            publish_table(finish(read_published(spark, totals_path)), result_path, tag=tag)

    query = (
        stream.writeStream.option("checkpointLocation", f"{target}/checkpoint")
        .foreachBatch(merge_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if is_published(spark, result_path):
        return read_published(spark, result_path)
    return spark.createDataFrame([], empty_schema)


def stream_article_volume(
    spark: SparkSession, data_dir: str, store: str | None = None, year: int = FIRST_YEAR, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Q1 article volume kept current over a stream of mentions; returns the final result table."""
    root = store or store_root(spark, data_dir)
    events = store_events_by_id(spark, data_dir, store=f"{root}/streams")
    stream = mention_stream(spark, f"{data_dir}/news_mentions.parquet", files_per_batch)

    def partial(batch: DataFrame) -> DataFrame:
        return Q.article_volume(weighted_enrichment(batch, events, year, Q.VOLUME_EVENT_COLUMNS))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*Q.VOLUME_KEYS).agg(F.sum("nb_articles").alias("nb_articles"))

    return run_merging_stream(
        spark,
        stream,
        f"{root}/streams/article_volume_totals",
        partial,
        merge,
        lambda totals: totals,
        "yearmention int, monthmention int, daymonthevent int, ActionGeo_CountryCode string, "
        "MentionDocTranslationInfo string, nb_articles bigint",
    )


def stream_actor_tone_counts(
    spark: SparkSession, data_dir: str, store: str | None = None, year: int = FIRST_YEAR, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Q3 tone counts kept current over a stream of mentions; returns the final result table.

    The totals keep every group with a signed row; the rule that a group
    needs both a negative and a positive row is applied when publishing.
    """
    root = store or store_root(spark, data_dir)
    events = store_events_by_id(spark, data_dir, store=f"{root}/streams")
    stream = mention_stream(spark, f"{data_dir}/news_mentions.parquet", files_per_batch)

    def partial(batch: DataFrame) -> DataFrame:
        return Q.actor_tone_counts(weighted_enrichment(batch, events, year, Q.TONE_EVENT_COLUMNS), keep_one_sided=True)

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*Q.TONE_KEYS).agg(
            F.sum("nb_articles_negatifs").alias("nb_articles_negatifs"),
            F.sum("nb_articles_positifs").alias("nb_articles_positifs"),
        )

    both = (F.col("nb_articles_negatifs") > 0) & (F.col("nb_articles_positifs") > 0)
    return run_merging_stream(
        spark,
        stream,
        f"{root}/streams/actor_tone_totals",
        partial,
        merge,
        lambda totals: totals.where(both),
        "ActionGeo_CountryCode string, MentionDocTranslationInfo string, Actor1Code string, monthmention int, "
        "nb_articles_negatifs bigint, nb_articles_positifs bigint",
    )
