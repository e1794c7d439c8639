"""Near-duplicates of documents by SimHash, found by ball hashing.

Two fingerprints that differ in few bits are found by meeting in the middle:
each emits all variants within half the radius, and those that share a variant
are compared.  An odd radius is covered by leaving out one third of the bits in
turn: one third holds at least one of the differing bits, and for the rest half
of the even radius below is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.session import input_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BITS = 64


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are separated by ASCII white space and A-Z counts as a-z.  A bit is
    set if it is set in more than half of the shingles' hashes, repeats
    included.  Fewer words are one shingle; a text without words gives 0.
    """
    split = text.lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = list(accumulate(len(w) + 1 for w in split))
    starts = [0, *ends[:-1]]
    stops = ends[words - 1 :] or ends[-1:]
    ones, n, digest = np.zeros(BITS, np.int64), len(stops), xxhash.xxh64_digest
    for at in range(0, n, 16384):
        hashes = b"".join(
            [digest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + 16384], stops[at : at + 16384])]
        )
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint of each row of ``docs`` (doc_id, text); a null text is an empty one."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            values = pa.array([fingerprint(texts[i].as_py() or b"", words) for i in range(len(texts))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], values], ["doc_id", "text_hash", "fingerprint"])

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").cast("binary")
    )
    return texts.mapInArrow(hashed, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def variants(value: Column, distance: int) -> Column:
    """An array of (part, variant): all of a fingerprint within half of ``distance``."""
    thirds = [range(i * BITS // 3, (i + 1) * BITS // 3) for i in range(3)] if distance % 2 else [range(0)]
    return F.concat(*[_ball(value, part, left_out, distance // 2) for part, left_out in enumerate(thirds)])


def _ball(value: Column, part: int, left_out: range, radius: int) -> Column:
    """The variants of ``value`` within ``radius`` bits, all without the bits ``left_out``."""
    kept = [1 << bit for bit in range(BITS) if bit not in left_out]
    flips = [sum(chosen) for n in range(radius + 1) for chosen in combinations(kept, n)]
    rest = value.bitwiseAND(F.lit(_signed(sum(kept))))
    return F.transform(
        F.lit(np.array([_signed(x) for x in flips], np.int64)),
        lambda flip: F.struct(F.lit(part).cast("byte").alias("part"), rest.bitwiseXOR(flip).alias("variant")),
    )


def _differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links within ``distance`` bits that connect all of ``values`` that any such links connect."""
    rest = values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _differing_bits(rest, one) <= distance
            for other in rest[near]:
                yield int(one), int(other)
            reached.extend(rest[near])
            rest = rest[~near]


def links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between the values of column ``fingerprint`` that connect what differs by ``distance`` bits at most.

    Values that share a variant are compared with each other in the task that
    holds the variant; of the links found there only as many are kept as
    connect the same values, so a large cluster doesn't yield all its pairs.
    """

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[np.ndarray] | None = None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if carried is not None:
                columns = [np.concatenate(x) for x in zip(carried, columns)]
            part, variant, value = columns
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (variant[1:] != variant[:-1])])
            carried = [c[starts[-1] :] for c in columns]  # the last variant may go on in the next batch
            yield found(value[: starts[-1]], starts)
        if carried is not None:
            yield found(carried[2], np.array([0, len(carried[2])]))

    def found(value: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(starts)
        pairs = starts[:-1][sizes == 2]
        a, b = value[pairs], value[pairs + 1]
        near = _differing_bits(a, b) <= distance
        more = [x for at, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]) for x in spanning_links(value[at : at + n], distance)]
        more_a, more_b = np.array(more, np.int64).reshape(-1, 2).T
        ends = np.concatenate([a[near], more_a]), np.concatenate([b[near], more_b])
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])

    emitted = distinct.select("fingerprint", F.inline(variants(F.col("fingerprint"), distance)))
    dealt = emitted.select("part", "variant", "fingerprint").repartition("part", "variant")
    return dealt.sortWithinPartitions("part", "variant").mapInArrow(verified, "a bigint, b bigint").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``pairs`` (a, b): nodes that links connect have the same root.

    Each round every node takes the first of its neighbours in a random order,
    and links are redrawn between what was taken; the number of nodes falls by
    a constant share each round.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    pairs = stored(pairs, "links")
    roots = None
    while not pairs.isEmpty():
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        taken = stored(
            both.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a"))).alias("least")).select(F.col("a").alias("node"), F.col("least.node").alias("root")),
            "roots",
        )
        drawn = pairs.join(taken.toDF("a", "x"), "a").join(taken.toDF("b", "y"), "b").where("x <> y")
        pairs = stored(drawn.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if roots is None:
            roots = taken
        else:
            later = taken.toDF("root", "later")
            roots = stored(roots.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root")), "roots")
    return roots if roots is not None else pairs.toDF("node", "root")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its fingerprint and component.

    Fingerprints are linked when they differ in at most ``distance`` bits, and
    ``component_id`` is the smallest doc_id that links reach (null if all are
    null).  Documents with the same fingerprint are handled as one until the
    end.  Null and empty texts have the fingerprint 0, linked like any other.
    ``kept`` tells the document that stands for its component, and
    ``text_hash`` tells documents with the same or no id apart; rows equal in
    both are one document.  Columns other than doc_id and text are ignored.
    """
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    hashed = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min(document).alias("first")), "distinct")
    rooted = distinct.join(components(links(distinct, distance)).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint")).select("fingerprint", "root", "first")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("standing"))
    return hashed.join(rooted.join(smallest, "root").select("fingerprint", "standing"), "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("standing.doc_id").alias("component_id"),
        "text_hash",
        document.eqNullSafe(F.col("standing")).alias("kept"),
    )


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest doc_id, null last.

    All columns are kept as they are.  Of rows with the same doc_id and text
    any one stays.  Eager: decisions are stored when called.
    """
    found = stored(near_copies(docs, words, distance).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "kept"), "members")
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    standing = docs.join(found.where("NOT kept").drop("kept").distinct(), same, "left_anti")
    counted = found.where("kept").groupBy("_doc_id", "_text_hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(counted.where("n > 1").drop("n"), "repeated")
    if repeated.isEmpty():
        return standing
    once = standing.join(repeated, same, "left_semi").withColumn("_text_hash", F.xxhash64("text"))
    once = once.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
    return standing.join(repeated, same, "left_anti").unionByName(once)


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicates it belongs to."""
    found = near_copies(input_table(spark, tables, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", digits, "component_id", "kept")
