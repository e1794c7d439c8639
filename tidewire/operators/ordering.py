"""Numbering rows of a total order without gathering them in one task.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row to a single task.  Here the rows are range-partitioned on the order and
sorted within each partition, and the sorted result is checkpointed to the
shared folder so its partitions are stable.  One count per partition (a few
numbers, one per partition) gives each partition's starting offset, and each
row's position is its offset plus its place within its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Adds ``position`` (1-based, bigint) in the total order ``order``.

    Ties must be broken by a unique column so the order is total.
    ``partitions`` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    stable = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = sorted((r["_part"], r["count"]) for r in stable.groupBy("_part").count().collect())
    offsets, running = {}, 0
    for part, count in sizes:
        offsets[part] = running
        running += count
    offset = F.element_at(
        F.create_map(*[x for part, start in offsets.items() for x in (F.lit(part), F.lit(start))]), F.col("_part")
    ) if offsets else F.lit(0)
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return stable.withColumn("position", (F.coalesce(offset, F.lit(0)) + within).cast("bigint")).drop("_part")
