"""Best-fit packing of tokenised documents into fixed-length training sequences.

Sequences are filled by minimum bin slack: for each sequence a subset-sum
dynamic program over the lengths still available, kept as a bitset, finds the
combination that leaves the least room, and that combination is taken out.
Which combination is best depends only on how many pieces there are of each
length, so the plan is made from the length histogram (at most ``capacity``
numbers, whatever the corpus holds): a combination is repeated for as long as
its lengths last.  Every piece then finds its place from its length and its
rank among the pieces of that length, and ranks are counted in parallel.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.storage import stored
from tidewire.session import input_table

CAPACITY = 2048
END_OF_TEXT = 0
RANK_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary's one special token; where it stands in a text, it is that token.
SPECIAL_TOKEN = "<|endoftext|>"

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file: lines of a base64 token and its id.  The id after the last one marks the end of a text."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={SPECIAL_TOKEN: len(table)})


def token_pieces(
    docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_OF_TEXT
) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) into pieces of at most ``capacity`` ids.

    Each document is its ids and then ``end_id``.  Only a longer document is
    cut, into pieces of ``capacity`` ids with the remainder first.  A null text
    is an empty one (a single ``end_id``); rows with equal or null ids are
    documents of their own; other columns are ignored.  Returns doc_id, piece,
    start, length and the ids as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoding(shared.value).encode_to_numpy
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out: list[tuple] = []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = encode(text or "", allowed_special="all").astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    start = 0
                    for piece, stop in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                        out.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                        start = stop
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The combination of ``available`` lengths (length to count) that leaves the least of ``room``.

    Bit ``s`` of ``sums`` tells whether a sum ``s`` can be reached.  Long
    lengths are tried first, so short ones are left for later sequences.
    """
    sums, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(available, reverse=True):
        left, copies = min(available[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            copies = min(copies, left)
            more = (sums | sums << copies * length) & within
            if more != sums:
                steps.append((length, copies, sums))
                sums = more
            left -= copies
            copies *= 2
    taken: dict[int, int] = {}
    total = sums.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + copies
            total -= copies * length
    return taken


def fill_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences: (number of sequences, lengths in each with their copies).

    Each sequence starts from the longest piece left, which is the hardest to
    place, and :func:`fullest` fills the rest.
    """
    left, plan = {k: n for k, n in counts.items() if n > 0}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = fullest({k: n for k, n in left.items() if n > 0}, capacity - longest)
        left[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        times = min(left[k] // n for k, n in combination.items())
        plan.append((times, combination))
        for k, n in combination.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """The plan as arrays: one entry per run of ranks of a length that one combination takes."""
    rows, taken, sequence = [], {}, 0
    for times, combination in plan:
        at = 0
        for length, copies in combination.items():
            first = taken.get(length, 0)
            rows.append((length, first, copies, sequence, at))
            taken[length] = first + times * copies
            at += length * copies
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "copies", "sequence", "at"), table.T))


def _ranked(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Adds each row's rank among the rows of its length in this task."""
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        lengths = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        ordered = lengths[order]
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
        seen += np.bincount(lengths, minlength=capacity + 1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank)], [*batch.schema.names, "_rank"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Gives each row of ``pieces`` a sequence_id and its offset there.

    ``length`` (1 to ``capacity``, never null) is all that is read; every other
    column is passed on, and replaced if it has the name of a result column.
    Offsets of a sequence are gapless from 0.  An empty table gives an empty
    result.  Eager: the pieces are written once to the shared folder, so that
    their ranks hold however often tasks are rerun.
    """
    pieces = pieces.drop("sequence_id", "offset", "_rank", "_part")
    schema = T.StructType([*pieces.schema.fields, T.StructField("_rank", T.LongType())])
    ranked = stored(
        pieces.mapInArrow(lambda batches: _ranked(batches, capacity), schema).withColumn("_part", F.spark_partition_id()),
        "pieces",
    )
    per_part = ranked.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(fill_plan(counts, capacity)))

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = places.value
        wide = np.int64(1) << 48  # ranks stay below this
        at = np.searchsorted(p["length"] * wide + p["first"], length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - p["first"][at]
        copies = p["copies"][at]
        return pd.DataFrame(
            {"sequence_id": p["sequence"][at] + nth // copies, "offset": p["at"][at] + nth % copies * length.to_numpy()}
        )

    placed = ranked.join(offsets, ["_part", "length"]).withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.sequence_id", "_place.offset")


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary's rank file from ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = token_pieces(input_table(spark, tables, "documents"), read_ranks())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
