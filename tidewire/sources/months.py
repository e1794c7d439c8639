"""Tables that grow month by month or batch by batch; a later load stands in place of an earlier one.

A feed table is partitioned by ``feed``, ``batch_month`` (the month a row was
loaded in) and ``load`` (what loaded it), within the write that stored it::

    news_mentions/write=…/feed=eng/batch_month=201901/load=month/part-….parquet

Nothing stored is changed or removed.  A write counts once Spark has marked it as
successful, so a reader sees all of it or nothing, and of each month the newest
load is read, so a rerun leaves one copy to read.  Archives that arrive as a stream
stand in the same months, each micro-batch as a load of its own, until the month is
loaded as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.sources.tables import new_stamp

MONTH_KEYS = ["feed", "batch_month"]
WHOLE_MONTH = "month"

Month = tuple[str, int]


def _paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match ``pattern``, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def _current(spark: SparkSession, root: str) -> dict[Month, dict[str, str]]:
    """For each feed and month the loads that stand, with their folders, empty ones included."""
    whole = {marker.rsplit("/", 2)[1] for marker in _paths(spark, f"{root}/write=*/_SUCCESS")}
    standing: dict[Month, dict[str, str]] = {}
    for folder in _paths(spark, f"{root}/write=*/feed=*/batch_month=*/load=*"):  # in the order of their writes
        write, *parts = folder.rsplit("/", 4)[1:]
        if write not in whole:
            continue
        feed, month, load = (part.split("=", 1)[1] for part in parts)
        loads = standing.setdefault((feed, int(month)), {})
        if load == WHOLE_MONTH:
            loads.clear()
        loads[load] = folder
    return standing


def is_stored(spark: SparkSession, root: str) -> bool:
    """Whether anything was stored in the table at ``root``."""
    return bool(_current(spark, root))


def stored_months(spark: SparkSession, root: str) -> set[Month]:
    """The feeds and months that were loaded as a whole, also those without a row."""
    return {month for month, loads in _current(spark, root).items() if WHOLE_MONTH in loads}


def in_months(months: Iterable[Month]) -> Column:
    """Whether a row belongs to one of ``months``."""
    by_feed: dict[str, list[int]] = {}
    for feed, month in sorted(months):
        by_feed.setdefault(feed, []).append(month)
    chosen = F.lit(False)
    for feed, numbers in by_feed.items():
        chosen = chosen | ((F.col("feed") == feed) & F.col("batch_month").isin(numbers))
    return F.coalesce(chosen, F.lit(False))


def store_months(rows: DataFrame, root: str, covers: Iterable[Month] = (), load: str = WHOLE_MONTH) -> None:
    """Stores ``rows`` in the table at ``root``; they stand in place of earlier loads of their feeds and months.

    ``covers`` names months that ``rows`` stands for even where it has no row of
    them; those become empty.  With another ``load`` than a whole month only what
    the same load stored before is replaced, and the rest of the month stays.
    """
    spark, target, covers = rows.sparkSession, f"{root}/write={new_stamp()}", set(covers)
    if load != WHOLE_MONTH:
        standing = _current(spark, root)
        covers = {month for month in covers if load in standing.get(month, {})}
    if covers:
        covers -= {(r["feed"], r["batch_month"]) for r in rows.select(*MONTH_KEYS).distinct().collect()}
    nothing = spark.createDataFrame([], rows.drop(*MONTH_KEYS).schema)
    for feed, month in sorted(covers):
        nothing.write.parquet(f"{target}/feed={feed}/batch_month={month}/load={load}")
    # Rebalancing gives each month files of a useful size, however many tasks hold rows of it.
    shaped = rows.withColumn("load", F.lit(load)).hint("rebalance", *MONTH_KEYS)
    shaped.write.mode("append").partitionBy(*MONTH_KEYS, "load").parquet(target)  # marks the write as successful, the last step


def _read(spark: SparkSession, root: str, folders: list[str], wanted: T.StructType, keys: dict[str, T.DataType]) -> DataFrame:
    """The rows in ``folders`` of the table at ``root``, whose partitions are named by ``keys``."""
    if not folders:
        return spark.createDataFrame([], wanted)
    fields = [field for field in wanted if field.name not in keys] + [T.StructField(name, kind) for name, kind in keys.items()]
    return spark.read.schema(T.StructType(fields)).option("basePath", root).parquet(*folders).select(*wanted.names)


def read_months(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``root`` with the columns of ``schema``, which may name ``load``.

    Filters on feed and month decide which partitions are read.  A column that a
    load didn't have is null there, and a table that was never written is empty.
    """
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    folders = [folder for loads in _current(spark, root).values() for folder in loads.values()]
    return _read(spark, root, folders, wanted, {"feed": T.StringType(), "batch_month": T.IntegerType(), "load": T.StringType()})


def append_batch(rows: DataFrame, root: str, batch: int, key: str = "batch") -> None:
    """Adds a batch to the table at ``root`` as its partition ``key`` = ``batch``.

    Of a batch that is added again the newest copy is read, so a rerun after a stop changes nothing.
    """
    rows.write.parquet(f"{root}/{key}={batch}/write={new_stamp()}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str, key: str = "batch") -> DataFrame:
    """All batches of a table written by :func:`append_batch`, with ``key`` if ``schema`` names it."""
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    written = [marker.rsplit("/", 1)[0] for marker in _paths(spark, f"{root}/{key}=*/write=*/_SUCCESS")]
    newest = {folder.rsplit("/", 1)[0]: folder for folder in written}
    return _read(spark, root, list(newest.values()), wanted, {key: T.IntegerType()})
