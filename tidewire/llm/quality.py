"""A quality classifier: gradient-boosted trees over statistics of a document.

Statistics are computed once for every document by the tasks that read it.
The trees are grown level by level from histograms of gradients over binned
statistics, on a bounded sample of the labelled rows.  All trees are full, so a
tree is two arrays and a batch of documents is scored by stepping through all
trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.session import input_table

SAMPLE_ROWS = 30_000
THRESHOLD = 0.3
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2

# Byte classes whose shares are statistics of a text.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "blank": b" \t",
    "line_end": b"\n\r",
    "sentence_end": b".?;:",
    "comma": b",",
    "exclamation": b"!",
    "bar": b"|",
    "bracket": b"()[]{}<>",
    "sign": b"#$%&*+=/\\^~_@",
    "quote": b"\"'`-",
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_OF = np.full(256, len(BYTE_CLASSES))
for _number, _members in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF[list(_members)] = _number


def statistics(text: bytes) -> np.ndarray:
    """Statistics of a whole UTF-8 text: length, byte class shares, word lengths and repetition."""
    classes = np.bincount(_CLASS_OF, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(BYTE_CLASSES) + 1)
    words, lines = text.split(), text.split(b"\n")
    n, n_words = max(len(text), 1), max(len(words), 1)
    more = [
        np.log1p(len(text)),
        len(b"".join(words)) / n_words,
        len(set(words)) / n_words,
        len(set(lines)) / len(lines),
        n_words / len(lines),
    ]
    return np.concatenate([classes / n, more]).astype(np.float32)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the statistics of each row of ``docs``; a null text is an empty one."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            rows = [statistics(texts[i].as_py() or b"") for i in range(len(texts))]
            columns = [*batch.columns[:2], pa.array(rows, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "statistics"])

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").cast("binary")
    )
    return texts.mapInArrow(measured, "doc_id bigint, text_hash bigint, statistics array<float>")


@dataclass
class Trees:
    """Full binary trees: the test of node i leads to node 2i+1 (at most the limit) or 2i+2."""

    base: float
    columns: np.ndarray  # tree, inner node
    limits: np.ndarray  # tree, inner node
    leaves: np.ndarray  # tree, leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        tree, row = np.arange(len(self.columns)), np.arange(len(x))[:, None]
        if len(tree):
            node = np.zeros((len(x), len(tree)), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, self.columns[tree, node]] > self.limits[tree, node])
            total += self.leaves[tree, node - self.columns.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Trees fitted to statistics ``x`` and labels ``y`` (0 or 1).

    With no rows every score is one half; with one label only, no tree is grown.
    """
    n, inner = len(y), 2**DEPTH - 1
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    columns, limits, leaves = [], [], []
    if n and 0 < y.sum() < n:
        width = x.shape[1]
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32).T
        binned = np.stack([np.searchsorted(edges[j], x[:, j], "left") for j in range(width)], axis=1)
        cell = binned + np.arange(width) * BINS
        total = np.full(n, base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            gradient, weight = y - p, p * (1 - p)
            node, column, limit = np.zeros(n, np.int64), np.zeros(inner, np.int64), np.zeros(inner, np.float32)
            for level in range(DEPTH):
                first, size = 2**level - 1, 2**level
                at = ((node - first)[:, None] * (width * BINS) + cell).ravel()
                sums = [
                    np.bincount(at, np.repeat(v, width), size * width * BINS).reshape(size, width, BINS).cumsum(axis=2)
                    for v in (gradient, weight)
                ]
                (g, w), (all_g, all_w) = (s[:, :, :-1] for s in sums), (s[:, :, -1:] for s in sums)
                gain = g**2 / (w + 1) + (all_g - g) ** 2 / (all_w - w + 1)
                gain[np.minimum(w, all_w - w) < 1] = -1
                best = gain.reshape(size, -1).argmax(axis=1)
                column[first : first + size], cut = np.divmod(best, BINS - 1)
                limit[first : first + size] = edges[column[first : first + size], cut]
                node = 2 * node + 1 + (x[np.arange(n), column[node]] > limit[node])
            leaf = node - inner
            value = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
            total += value[leaf]
            columns.append(column), limits.append(limit), leaves.append(value)
    shape = (len(columns), -1) if columns else (0, inner)
    return Trees(base, np.array(columns, np.int64).reshape(shape), np.array(limits).reshape(shape), np.array(leaves))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score, predicted and text_hash for each row of ``docs`` (doc_id, text).

    Learns from ``labels`` (doc_id, quality 0 or 1) of documents that aren't
    held out: ``sample_rows`` of them at most, picked by a hash of the id.  Rows
    with a null id or label are not learned from.  Null texts are scored as
    empty ones, and ``text_hash`` tells rows with the same or no id apart.
    Eager: statistics are stored and the trees fitted when called.
    """
    measured = stored(document_statistics(docs), "statistics")
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = measured.where(~held_out()).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = sample.select("statistics", "quality").toPandas()
    trees = fit(np.array(rows["statistics"].tolist(), np.float32), rows["quality"].to_numpy(np.float64))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array(values.tolist(), np.float32)))

    scored = measured.select("doc_id", held_out().alias("held_out"), score("statistics").alias("score"), "text_hash")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, "text_hash")


def without_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts; all columns are kept as they are."""
    scores = quality_scores(docs, labels).where("predicted = 0")
    rejected = scores.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct()
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(rejected, same, "left_anti")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document."""
    return quality_scores(input_table(spark, tables, "documents"), input_table(spark, tables, "labels")).drop("text_hash")
