"""Applying comment changes continuously as they arrive.

``comment_changes`` is read as a file stream, and each micro-batch adds what it
changes, no more:

- ``log``: its changes;
- ``folds``: the comments it touches, folded from the starting snapshot over their
  whole logged history, so changes take effect in order of ``changed_at`` and
  ``change_id`` whatever order they arrive in;
- ``movies``: the movies whose comments changed by that.

The last batch that has a comment or movie tells how it stands, and all others stand
as in the starting snapshot (:func:`comment_table`, :func:`movie_snapshot`).  A
replayed batch is read once, so no change is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.operators import comments as C
from tidewire.session import store_root
from tidewire.sources.months import append_batch, read_batches
from tidewire.sources.tables import FILES_PER_BATCH, stream_path

_BATCH = T.StructField("batch", T.IntegerType())


def _last_of_each(rows: DataFrame) -> DataFrame:
    """Of each ``_id`` the rows of the last batch that has it."""
    last = rows.groupBy("_id").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["_id", "batch"], "left_semi").drop("batch")


def _folds(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/folds", T.StructType([*C.FOLDED_SCHEMA, _BATCH]))


def _standing(folds: DataFrame, comments: DataFrame) -> DataFrame:
    """How comments stand: the last fold of those with changes, and the others of ``comments``."""
    others = C.current_comments(comments.join(folds.select("_id").distinct(), "_id", "left_anti"))
    others = others.withColumn("date", F.col("date").cast("timestamp_ntz")).withColumn("present", F.lit(True))
    return _last_of_each(folds).unionByName(others, allowMissingColumns=True)


def comment_table(spark: SparkSession, root: str, comments: DataFrame) -> DataFrame:
    """The comment table after all batches under ``root``, with ``comments`` as the starting snapshot."""
    return _standing(_folds(spark, root), comments).where("present").select(*C.COMMENT_FIELDS)


def movie_snapshot(spark: SparkSession, root: str, movies: DataFrame) -> DataFrame:
    """The movies after all batches under ``root``, with ``movies`` as the starting snapshot."""
    changed = read_batches(spark, f"{root}/movies", T.StructType([*movies.schema, _BATCH]))
    return movies.join(changed.select("_id").distinct(), "_id", "left_anti").unionByName(_last_of_each(changed))


def apply_stream_batch(batch: DataFrame, batch_id: int, movies: DataFrame, comments: DataFrame, root: str, schema: T.StructType) -> None:
    """Logs one micro-batch of changes, folds the comments it touches and adds the movies that this changes."""
    spark = batch.sparkSession
    append_batch(batch, f"{root}/log", batch_id)
    touched = batch.select("comment_id").distinct()
    history = read_batches(spark, f"{root}/log", schema).join(touched, "comment_id", "left_semi")
    touched = touched.withColumnRenamed("comment_id", "_id")
    append_batch(C.fold_changes(movies, comments.join(touched, "_id", "left_semi"), history), f"{root}/folds", batch_id)

    folds = _folds(spark, root)
    # Late changes can undo what an earlier fold of the same comment did to a movie, so those movies count, too.
    changed = folds.join(touched, "_id", "left_semi").where("delta <> 0").select("movie_id").distinct()
    standing = _standing(folds, comments.join(changed, "movie_id", "left_semi")).join(changed, "movie_id", "left_semi")
    affected = movies.join(changed.withColumnRenamed("movie_id", "_id"), "_id", "left_semi")
    append_batch(C.outcome_of(standing, affected).movies, f"{root}/movies", batch_id)


def stream_comment_changes(spark: SparkSession, data_dir: str, store: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Applies a stream of comment changes to the starting snapshot; returns the final movie rows."""
    root = f"{store or store_root(spark, data_dir)}/streams/comment_changes"
    changes_path = f"{data_dir}/comment_changes.parquet"
    schema = spark.read.parquet(changes_path).schema
    movies = spark.read.parquet(f"{data_dir}/movies.parquet")
    comments = spark.read.parquet(f"{data_dir}/movie_comments.parquet")

    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(spark, changes_path))
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda batch, batch_id: apply_stream_batch(batch, batch_id, movies, comments, root, schema))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return movie_snapshot(spark, root, movies).select("_id", "num_comments", "comments")
