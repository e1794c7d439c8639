"""Removal of passages that appeared before, found by windows of three lines.

Every three consecutive lines are hashed, the first place of each hash in the
corpus is kept, and lines covered by the other places are removed.  A long line
counts as several: it is cut at sentence ends, and where none comes for long, at
words chosen by their hash among their neighbours.  So the lines of a passage are
the same soon after its beginning, whatever stands before it in its paragraph.
Text without blanks is cut between characters in the same way.  A line with hardly
a letter, such as a closing bracket, belongs to the line before it, so that source
code doesn't lose what all code has.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.session import input_table

WINDOW = 3
# A line of more words than the first is cut at a sentence end, one of more than the second anywhere.
SENTENCE_WORDS, MOST_WORDS = 7, 17
# A cut has the smallest hash among so many words, or characters, on each side.
WORD_REACH, CHARACTER_REACH = 5, 10
# Longer strings without a blank count by characters.
LONGEST_WORD = 40

# The blanks before a line, its words (the last may end a sentence) and its line end.
_STOPS, _CLOSING = ".?!\u2026\u3002\uff0e\uff1f\uff01", "\"')\\]}\u00bb\u201c\u201d\u2019\u300d\u300f\uff09"
_LINE = re.compile(
    rf"[ \n]*+(?:[^ \n]++ ++){{0,{SENTENCE_WORDS}}}"
    rf"(?:[^ \n]++(?<![{_STOPS}])(?<![{_STOPS}][{_CLOSING}])(?<![{_STOPS}][{_CLOSING}][{_CLOSING}]) ++)*"
    r"[^ \n]++ *+(?:[ \n]*+\Z|\n*+)"
)
_WORD = re.compile(r"[ \n]*+[^ \n]++[ \n]*+")
# Three letters or digits: a line without them, such as a closing bracket, belongs to the line before it.
_SPEAKING = re.compile(r"(?:[^\W_][\W_]*+){3}")


def _cut(line: str) -> list[str]:
    """The parts of a long line, cut by content."""
    units = _WORD.findall(line)
    reach, most = WORD_REACH, MOST_WORDS
    if max(map(len, units)) > LONGEST_WORD:
        units = [part for word in units for part in (word if len(word) > LONGEST_WORD else [word])]
        reach, most = CHARACTER_REACH, 2 * MOST_WORDS
        hashed = ["".join(units[i : i + 3]) for i in range(len(units))]
    else:
        hashed = units
    if len(units) <= most:
        return [line]
    hashes = [zlib.crc32(unit.strip().encode("utf-8", "surrogatepass")) for unit in hashed]
    parts, start = [], 0
    for i in range(reach, len(units) - reach):
        smallest = hashes[i] == min(hashes[i - reach : i + reach + 1]) and hashes[i] not in hashes[i - reach : i]
        if smallest or i - start >= most:
            parts.append("".join(units[start:i]))
            start = i
    return [*parts, "".join(units[start:])]


def lines(text: str) -> list[str]:
    """The lines of ``text``; joined, they are the text again unless it is blank."""
    found: list[str] = []
    for line in _LINE.findall(text):
        if found and not _SPEAKING.search(line):
            found[-1] += line
        elif line.count(" ") >= MOST_WORDS or len(line) > 2 * MOST_WORDS and max(map(len, line.split(" "))) > LONGEST_WORD:
            found += _cut(line)
        else:
            found.append(line)
    return found


def window_hashes(text: str) -> list[int]:
    """The hash of each window of consecutive lines, blanks around a line aside."""
    stripped = [line.strip() for line in lines(text)]
    windows = zip(*(stripped[i:] for i in range(WINDOW)))
    return [xxhash.xxh3_64_intdigest("\n".join(w)) - (1 << 63) for w in windows]


def without_windows(text: str, places: np.ndarray) -> str:
    """``text`` without the lines that the windows at ``places`` cover."""
    split = lines(text)
    kept = np.ones(len(split), bool)
    for i in range(WINDOW):
        kept[places + i] = False
    return "".join(line for line, keep in zip(split, kept) if keep)


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, place, hash) for each window of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                found = [window_hashes(text) for text in rows.column(2).to_pylist()]
                sizes = np.array([len(x) for x in found])
                owner = pa.array(np.repeat(np.arange(len(found)), sizes))
                places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                columns = [rows.column(0).take(owner), rows.column(1).take(owner), pa.array(places, pa.int32())]
                hashes = pa.array([h for x in found for h in x], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, hashes], ["doc_id", "text_hash", "place", "hash"])

    rows = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(hashed, "doc_id bigint, text_hash bigint, place int, hash bigint")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the passages that appeared before.

    Of the places of a passage the one in the smallest doc_id (null last) stays.
    A document that repeats another keeps its row, with what is left of its
    text.  Rows with the same doc_id and text are one document and treated
    alike; null, empty and blank texts and those of fewer than three lines stay
    as they are.  ``removed_lines`` is added, replacing any column of that name.
    """
    docs = docs.drop("removed_lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "place")
    windows = stored(_windows(docs), "windows")
    counted = windows.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored, so that the join deals out its sides anew and a very common window can be split.
    repeated = stored(counted.where("n > 1"), "repeated")
    later = windows.join(repeated, "hash").where(~place.eqNullSafe(F.col("first")))
    removed = later.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).agg(
        F.collect_set("place").alias("_places")
    )

    @F.pandas_udf("text string, removed_lines int")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, places):
            if found is None:
                rows.append((None, 0))
            else:
                at = np.asarray(found, np.int64)
                covered = np.unique(np.concatenate([at + i for i in range(WINDOW)]))
                rows.append((without_windows(text, at), len(covered)))
        return pd.DataFrame(rows, columns=["text", "removed_lines"])

    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    joined = docs.join(removed, same, "left")
    joined = joined.withColumn("_cut", cut(F.when(F.col("_places").isNotNull(), F.col("text")), "_places"))
    text = F.coalesce("_cut.text", "text").alias("text")
    return joined.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns], "_cut.removed_lines")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with what is left of its text once repeated passages are gone."""
    return without_repeated_lines(input_table(spark, tables, "documents").select("doc_id", "text"))
