"""Joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task.  For the few keys with
more than ``hot_rows`` rows on the large side, the large side's rows are
spread over ``salts`` buckets by a deterministic hash of the row, and the
small side's rows of those keys are copied once per bucket; all other keys
join as usual (bucket 0).  The result is exactly the plain join's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import checked_broadcast

# Largest number of hot keys broadcast to the large side's tasks.
MAX_HOT_KEYS = 1_000_000


def hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows (counted with map-side partial aggregation)."""
    return df.groupBy(key).count().where(F.col("count") > hot_rows).select(key, F.lit(True).alias("_hot"))


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot_rows: int = 1_000_000,
    salts: int = 64,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """``large.join(small, key, how)`` with the hot keys of ``large`` split over ``salts`` tasks.

    ``how`` is ``inner`` or ``left`` (rows of ``large`` are never dropped or
    repeated by the salting).  ``spread_by`` names the columns hashed to pick
    a row's bucket (default: all columns of ``large``), so a rerun of a task
    places every row in the same bucket.  At most ``MAX_HOT_KEYS`` keys can
    have more than ``hot_rows`` rows per ``MAX_HOT_KEYS * hot_rows`` rows, and
    their list is broadcast only after that bound is checked.  Eager: the
    hot keys are computed when this is called.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports inner and left joins")
    # The hot-key list is small; it is materialized once in the shared checkpoint folder so the large
    # side is scanned once for it, then checked for size and broadcast.
    hot = checked_broadcast(hot_keys(large, key, hot_rows).checkpoint(eager=True), MAX_HOT_KEYS)
    cols = spread_by or large.columns
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)).cast("int")
    left = large.join(hot, key, "left").withColumn("_salt", F.when(F.col("_hot"), bucket).otherwise(F.lit(0))).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    right = small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return left.join(right, [key, "_salt"], how).drop("_salt")
