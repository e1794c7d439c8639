"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables), works on
all documents that the stage before it kept, and returns a DataFrame; all but the
last return the columns of ``documents``.  :func:`run` writes the result of each
stage to the shared folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.decontamination import without_leaks
from tidewire.llm.near_copies import without_near_copies
from tidewire.llm.packing import pack, read_ranks, token_pieces
from tidewire.llm.quality import without_poor_documents
from tidewire.llm.repeated_lines import without_repeated_lines
from tidewire.llm.storage import stored
from tidewire.session import input_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return without_poor_documents(docs, input_table(spark, tables, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Removes passages that an earlier document has."""
    cut = without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        changed = F.col("removed_lines") > 0
        cut = cut.withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return without_leaks(docs, input_table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenises the documents and gives each piece its place in a training sequence."""
    return pack(token_pieces(docs, read_ranks()))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed training pieces of the documents in ``tables``."""
    docs = input_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
