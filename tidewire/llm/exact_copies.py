"""Exact duplicates of documents by sorting their content.

Texts without their white space are range-partitioned by sampled splitters and
sorted on disk, so equal ones stand next to each other and each is compared in
full with its neighbour only.  The order goes on with the choice of the row that
stays, so a text that a large share of all documents has is cut into several
partitions like any other range.  The runs at partition borders (two a
partition at most) are then brought together by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.session import input_table

WHITE_SPACE = " \t\n\v\f\r"

_RUNS = (
    "doc_id bigint, text_sha256 string, run bigint, at_border boolean, first boolean, "
    "keep_id bigint, keep_chars bigint, group_size bigint"
)


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a sorted partition, with what its run of equal texts holds here."""
    names = [part.split()[0] for part in _RUNS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
    current, chars, ids, run = None, 0, [], 0
    columns: list[list] = [[] for _ in names]

    def close(at_border: bool) -> None:
        n = len(ids)
        digest = hashlib.sha256(current).hexdigest()
        first = [True] + [False] * (n - 1)
        for column, values in zip(
            columns, (ids, [digest] * n, [run] * n, [at_border] * n, first, ids[:1] * n, [chars] * n, [n] * n)
        ):
            column.extend(values)

    def batch() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        for column in columns:
            column.clear()
        return made

    for rows in batches:
        for doc_id, body, n_chars in zip(*(c.to_pylist() for c in rows.columns)):
            if body != current:
                if current is not None:
                    close(at_border=run == 0)
                    run += 1
                current, chars, ids = body, n_chars, []
            ids.append(doc_id)
        if len(columns[0]) >= 10_000:
            yield batch()
    if current is not None:
        close(at_border=True)
        yield batch()


def exact_copies(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the group of equal texts it belongs to.

    Texts are equal when they are the same without white space.  Of a group the
    row with the longest original text stays, then the one with the smallest
    doc_id (null last); of rows that are the same in both, one.  A null text is
    an empty one; other columns are ignored.  Returns doc_id, keep_id,
    group_size, kept and text_sha256 (of the text without white space).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    body = docs.select(
        F.col("doc_id").cast("bigint"), without_white_space(text).cast("binary").alias("body"), F.char_length(text).alias("n_chars")
    )
    # Splitters are sampled from short keys, so what the sample weighs doesn't depend on how long texts are.
    keyed = body.withColumns({"head": F.expr("substring(body, 1, 24)"), "hash": F.xxhash64("body")})
    preferred = [F.col("n_chars").desc(), F.col("doc_id").asc_nulls_last()]
    ordered = keyed.repartitionByRange("head", "hash", *preferred).sortWithinPartitions("head", "hash", "body", *preferred)
    runs = stored(
        ordered.select("doc_id", "body", F.col("n_chars").cast("bigint")).mapInArrow(_runs, _RUNS).withColumn("part", F.spark_partition_id()),
        "runs",
    )

    same = Window.partitionBy("text_sha256")
    best = same.orderBy(F.col("keep_chars").desc(), F.col("keep_id").asc_nulls_last(), "part")
    border = runs.where("at_border AND first").select(
        "part",
        "run",
        F.first("keep_id").over(best).alias("whole_keep_id"),
        F.sum("group_size").over(same).alias("whole_size"),
        (F.row_number().over(best) == 1).alias("best"),
    )
    # At most two rows for each partition.
    whole = runs.join(F.broadcast(border), ["part", "run"], "left")
    return whole.select(
        "doc_id",
        F.when(F.col("at_border"), F.col("whole_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce("best", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_copies(input_table(spark, tables, "documents"))
