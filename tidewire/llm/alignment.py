"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut a text's bytes into ranges.  Where both cut at the same
byte, a group of tokens ends: the smallest pieces that both can state.  Groups
are found by pointer jumping over all tokens of a batch of texts at once: each
token points to the token of the other tokenizer that overlaps it and reaches
farthest to the right, and successors are doubled until every token points to
the last one of its group.

Two tokens that end a group together are a link, and the counts of linked id
pairs over the whole corpus tell which ids stand for each other.  The counts
come back to the documents by blocks of links: a block asks for each of its
pairs once, however often they occur.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.packing import byte_pair_encoding, read_ranks
from tidewire.llm.storage import stored
from tidewire.session import input_table

PIECE_FILE = "piece_bpe_32k.model"
BATCH_CHARACTERS = 1_000_000
BLOCK_LINKS = 2_000_000

_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary, block bigint"
_COUNTED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint"


@dataclass
class Tokenizer:
    """Turns texts into ids.  ``tokens`` holds the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


def byte_level_tokenizer(ranks: bytes) -> Tokenizer:
    """Byte pairs from a rank file; a blank is put before each text."""
    encoding = byte_pair_encoding(ranks)
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], tokens)


def piece_tokenizer(model: bytes) -> Tokenizer:
    """Pieces of a SentencePiece model, which puts a blank before each text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def written(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()

    return Tokenizer(lambda texts: processor.encode(texts, num_threads=1), [written(i) for i in range(processor.get_piece_size())])


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the last token of B in its group, for all tokens of A and for all of B.

    ``ends_a`` and ``ends_b`` are the byte offsets where tokens end, ascending,
    with the same last offset.
    """
    n = len(ends_a)
    # The token of the other side that holds a token's last byte reaches farthest of those that overlap it.
    over_a = np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_b)) + n
    successor = np.concatenate([over_a + n, np.where(ends_a[over_b] > ends_b, over_b, own)])
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            return successor[:n] - n, successor[n:] - n
        successor = farther


def pair_kind(n_a: int, n_b: int) -> str:
    """The type that holds a pair of ids as one number, the id of A times ``n_b`` and the id of B."""
    return "<u4" if n_a * n_b <= 1 << 32 else "<i8"


def _runs(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


class Aligner:
    """Aligns batches of texts between two tokenizers."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in x.tokens]) for x in (a, b)]
        self.pair_kind = pair_kind(len(a.tokens), len(b.tokens))
        # What is written for an id that continues its side, that begins B's side, and that begins a group.
        numbers = [str(i) for i in range(max(len(a.tokens), len(b.tokens)))]
        self.written = [mark + n for mark in (",", "|", ";") for n in numbers]
        self.marks = len(numbers)

    def _usable(self, text: str, ids: list[int], tokenizer: Tokenizer) -> bool:
        return b"".join([tokenizer.tokens[i] for i in ids]) == b" " + text.encode()

    def __call__(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """(tokens of A, tokens of B, groups, digest of the groups, links) of each text."""
        none = (0, 0, 0, "", np.empty(0, self.pair_kind))
        results = [none] * len(texts)
        encoded = [(i, a, b) for i, (a, b) in enumerate(zip(self.a.encode(texts), self.b.encode(texts))) if texts[i]]
        encoded = [x for x in encoded if self._usable(texts[x[0]], x[1], self.a) and self._usable(texts[x[0]], x[2], self.b)]
        if not encoded:
            return results
        ids_a, ids_b = (np.concatenate([np.array(x[side], np.int64) for x in encoded]) for side in (1, 2))
        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        last_a, last_b = group_ends(ends_a, ends_b)
        closing = np.flatnonzero(last_b == np.arange(len(ids_b)))
        group_a, group_b = np.searchsorted(closing, last_a), np.searchsorted(closing, last_b)
        links = ids_a[np.searchsorted(ends_a, ends_b[closing])] * len(self.b.tokens) + ids_b[closing]
        links = links.astype(self.pair_kind)

        # Each group is written as its ids of A, then those of B.
        before_b, before_a = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, "right")
        begins_a, begins_b = np.diff(group_a, prepend=-1) > 0, np.diff(group_b, prepend=-1) > 0
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + before_b] = ids_a + 2 * self.marks * begins_a
        order[np.arange(len(ids_b)) + before_a] = ids_b + self.marks * begins_b
        starts_a, starts_b = (_runs(np.array([len(x[side]) for x in encoded])) for side in (1, 2))
        starts = starts_a + starts_b
        groups = np.searchsorted(closing, starts_b)
        for n, (i, a, b) in enumerate(encoded):
            text = "".join([self.written[x] for x in order[starts[n] : starts[n + 1]].tolist()])[1:]
            found = links[groups[n] : groups[n + 1]]
            results[i] = len(a), len(b), len(found), hashlib.sha256(text.encode()).hexdigest(), found
        return results


def aligned(docs: DataFrame, ranks: bytes, model: bytes, block_links: int = BLOCK_LINKS) -> DataFrame:
    """The alignment of each row of ``docs`` (doc_id, text): counts, a digest of the groups, and the links.

    ``links`` holds a number for each (see :func:`pair_kind`).  ``block`` deals the documents of a task into blocks of some
    ``block_links`` links; a longer document is a block of its own.
    """
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(byte_level_tokenizer(files.value[0]), piece_tokenizer(files.value[1]))
        links = 0

        def made(ids: list, texts: list[str]) -> pa.RecordBatch:
            nonlocal links
            rows = []
            for doc_id, (n_a, n_b, n_groups, digest, found) in zip(ids, align(texts)):
                rows.append((doc_id, n_a, n_b, n_groups, digest, found.tobytes(), links // block_links))
                links += len(found)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BATCH_CHARACTERS:
                    yield made(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield made(ids, texts)

    names = [part.split()[0] for part in _ALIGNED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64()]
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    per_task = F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
    return texts.mapInArrow(work, _ALIGNED).withColumn("block", per_task + F.col("block"))


def _distinct_pairs(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """(block, pair, n): how many links of each block hold each pair, counted block by block."""

    def counted(block: int, parts: list[bytes]) -> pa.RecordBatch:
        pairs, n = np.unique(np.frombuffer(b"".join(parts), kind), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)), pa.array(n)], ["block", "pair", "n"])

    current, parts, size = None, [], 0
    for batch in batches:
        for block, links in zip(*(c.to_pylist() for c in batch.columns)):
            if parts and (block != current or size >= 16 * BLOCK_LINKS):
                yield counted(current, parts)
                parts, size = [], 0
            current = block
            parts.append(links)
            size += len(links)
    if parts:
        yield counted(current, parts)


def _with_counts(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each document's links.  A block's counts come before its documents."""
    names = [part.split()[0] for part in _COUNTED.split(", ")]
    current, found, table = None, [], None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for at, stop in _stretches(blocks):
            rows = batch.slice(at, stop - at)
            if blocks[at] != current:
                current, found, table = blocks[at], [], None
            is_doc = rows.column("is_doc").to_numpy(zero_copy_only=False)
            n_counts = int(np.argmax(is_doc)) if is_doc.any() else len(rows)
            if n_counts:
                found.append([rows.column(c).slice(0, n_counts).to_numpy(zero_copy_only=False) for c in ("pair", "count", "best")])
            docs = rows.slice(n_counts)
            if not len(docs):
                continue
            if table is None:
                columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
                order = np.argsort(columns[0])
                table = [columns[0][order].astype(kind), *[c[order] for c in columns[1:]]]
            links = [np.searchsorted(table[0], np.frombuffer(x, kind)) for x in docs.column("links").to_pylist()]
            sums = [[len(x) for x in links], [int((table[1][x] == table[2][x]).sum()) for x in links], [int(table[1][x].sum()) for x in links]]
            kept = [docs.column(c) for c in names[:5]]
            yield pa.RecordBatch.from_arrays([*kept, *[pa.array(s, pa.int64()) for s in sums]], names)


def _stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """Where equal neighbours start and stop."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    bounds = [0, *cuts.tolist(), len(values)] if len(values) else [0]
    return list(zip(bounds[:-1], bounds[1:]))


def token_alignment(
    docs: DataFrame, ranks: bytes, model: bytes, block_links: int = BLOCK_LINKS
) -> tuple[DataFrame, DataFrame]:
    """How documents align, and how often ids are linked.

    First: for each row of ``docs`` (doc_id, text) doc_id, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and links, ``n_best`` (links whose pair is the
    most frequent one of its B id, ties included), ``count_sum`` (the counts of
    its links' pairs added up) and a digest of its groups.  Second: id_a,
    id_b, their count and the best count of id_b.

    A text that is null, empty or not given back byte by byte by both tokenizers
    has no tokens.  Rows with equal or null ids are documents of their own, and
    other columns are ignored.  Eager: alignments are stored when called.
    """
    n_a, n_b = len(byte_level_tokenizer(ranks).tokens), len(piece_tokenizer(model).tokens)
    kind = pair_kind(n_a, n_b)
    rows = stored(aligned(docs, ranks, model, block_links), "aligned")
    linked = rows.where("n_groups > 0").select("block", "links")
    per_block = stored(linked.mapInArrow(lambda batches: _distinct_pairs(batches, kind), "block bigint, pair bigint, n bigint"), "pairs")
    counts = per_block.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("id_b", F.col("pair") % n_b)
    counts = stored(counts, "counts")
    best = counts.groupBy("id_b").agg(F.max("count").alias("best"))
    counts = counts.join(best, "id_b")

    asked = per_block.select("block", "pair").join(counts.drop("id_b"), "pair").withColumn("is_doc", F.lit(False))
    both = asked.unionByName(rows.withColumn("is_doc", F.lit(True)), allowMissingColumns=True)
    dealt = both.repartition("block").sortWithinPartitions("block", "is_doc")
    found = dealt.mapInArrow(lambda batches: _with_counts(batches, kind), _COUNTED)
    return found, counts.select(F.expr(f"pair div {n_b}").alias("id_a"), "id_b", "count", "best")


def read_model(folder: str | None = None) -> bytes:
    """The SentencePiece model from ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the byte-level and the piece tokenizer align in every document."""
    return token_alignment(input_table(spark, tables, "documents"), read_ranks(), read_model())[0]
