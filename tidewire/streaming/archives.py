"""Ingesting raw archives as they arrive, into the stored months of the batch jobs.

The archive listing is read as a file stream.  Each micro-batch of archives is
unpacked and parsed by the batch rules and stored as a load of its own within the
months that its archives belong to.  A replay stands in place of that load, and
archives that another load brought are left out, so each archive is read once,
whichever job meets it first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.news import base_name
from tidewire.operators.parse import feed_of
from tidewire.plans.ingest import archives_of_kind, covered_months, data_lines, parse, stored_rows, table_of
from tidewire.session import checked_broadcast, store_root
from tidewire.sources.months import Month, append_batch, in_months, read_batches, read_months, store_months
from tidewire.sources.tables import FILES_PER_BATCH, stream_path

STATUS_SCHEMA = "path string, kind string, feed string, rows_loaded bigint, rows_rejected bigint"


def held_archives(spark: SparkSession, store: str, table: str, months: set[Month], load: str) -> DataFrame:
    """Paths of the archives that other loads than ``load`` stored for ``months``: a few thousand a month."""
    found = []
    for part, column in (("feeds", "archive"), ("quarantine", "path")):
        rows = read_months(spark, f"{store}/{part}/{table}", f"{column} string, feed string, batch_month int, load string")
        found.append(rows.where(in_months(months) & (F.col("load") != load)).select(F.col(column).alias("path")).distinct())
    return found[0].union(found[1]).where("path IS NOT NULL").distinct()


def ingest_batch(archives: DataFrame, store: str, root: str, batch_id: int) -> None:
    """Parses one batch of archives of both kinds and stores its rows, its quarantine and a status for each archive."""
    spark, load = archives.sparkSession, f"stream-{batch_id}"
    statuses, persisted = [], []
    for kind in ("events", "mentions"):
        chosen, table = archives_of_kind(archives, kind), table_of(kind)
        months = covered_months(chosen)
        parsed = parse(data_lines(chosen), kind).persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(parsed)
        fresh = parsed.join(checked_broadcast(held_archives(spark, store, table, months, load)), "path", "left_anti")
        for part, rows in zip(("feeds", "quarantine"), stored_rows(fresh, kind)):
            store_months(rows, f"{store}/{part}/{table}", months, load)
        counts = parsed.groupBy("path").agg(
            F.count_if(F.col("accepted")).alias("rows_loaded"), F.count_if(~F.col("accepted")).alias("rows_rejected")
        )
        status = chosen.select("path", F.lit(kind).alias("kind"), feed_of(base_name("path")).alias("feed"))
        statuses.append(status.join(counts, "path", "left").fillna(0, ["rows_loaded", "rows_rejected"]))
    append_batch(statuses[0].unionByName(statuses[1]), f"{root}/status", batch_id)
    for parsed in persisted:
        parsed.unpersist()


def stream_ingest_archives(spark: SparkSession, data_dir: str, store: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingests the archive listing as a stream; returns one status row per archive processed.

    With the ``store`` of the batch jobs, rows stand in the same tables as theirs.
    """
    store = store or f"{store_root(spark, data_dir)}/streamed_archives"
    root = f"{store}/streams/archives"
    path = f"{data_dir}/feed_archives.parquet"
    schema = spark.read.parquet(path).schema
    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(spark, path))
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, batch_id: ingest_batch(df, store, root, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_batches(spark, f"{root}/status", STATUS_SCHEMA)
