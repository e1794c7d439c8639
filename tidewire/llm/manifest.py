"""A Merkle manifest of documents: one digest for a whole dataset, and proofs that a row belongs to it.

Every row is a leaf.  Leaves of one source, in the order of their ids, are
digested in runs of ``FANOUT``, and the digests again, until one is left; the
digests of all sources give the root in the same way.  The tree is stored
content-addressed, as records from a digest to its children.

A proof is found by descent: a request for a leaf starts at the root, follows
the digits of the leaf's rank from record to record and collects the children
that it doesn't take.  What was collected, in reverse order, is the proof.
Requests below the same node have the same way to it and descend as one row.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.session import input_table

FANOUT = 16
DIGIT_BITS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# What a digest leaves on the way from the root: the children before and after the one taken.
_SEGMENTS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts ``parts``, in lower-case hex digits."""
    return F.sha2(F.concat(*[part.cast("binary") for part in parts]), 256)


def leaf_digest(values: dict[str, Column]) -> Column:
    """The digest of a row: each field as its length in bytes and its value, or ``-`` for null."""
    texts = [values[name].cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


@dataclass(frozen=True)
class Manifest:
    """A stored tree.

    ``leaves``: the columns given and the place: ``tree`` (rank of the source), ``rank`` in it and the ``last`` rank there.
    ``subroots``: source, tree, subroot and the ``level`` it is on (0: the source has one leaf).
    ``records``: digest and its children, each digest once.
    ``levels``: how many levels lie between the root and the subroots.
    """

    leaves: DataFrame
    subroots: DataFrame
    records: DataFrame
    root: str | None
    levels: int


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``rank`` (from 0) of each row within ``group`` by ``order``, nulls first, and the group's ``last`` rank.

    Rows are sorted over all tasks and numbered from counts for each task, so
    one group may hold most rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()),
        "ranked",
    )
    # One row for each group that a task holds.
    held = placed.groupBy("_part", F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last = (F.sum("_n").over(Window.partitionBy("_group")) - 1).alias("last")
    offsets = held.select("_part", "_group", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), last)
    same = (placed["_part"] == offsets["_part"]) & placed[group].eqNullSafe(offsets["_group"])
    ranked = placed.join(offsets, same).withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before"))
    return ranked.select(*rows.columns, "rank", "last")


def _digested(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Digests ``nodes`` (tree, rank, last rank of the tree, digest) up to one node for each tree.

    Returns the last nodes (tree, digest, level), the records of all levels, and the number of levels.
    """
    tops, records, level = None, None, 0
    while True:
        single = nodes.where("last = 0").select("tree", "digest", F.lit(level).alias("level"))
        tops = single if tops is None else tops.unionByName(single)
        nodes = nodes.where("last > 0")
        if nodes.isEmpty():
            return tops, records, level
        run = nodes.groupBy("tree", *[F.shiftright(c, DIGIT_BITS).alias(c) for c in ("rank", "last")])
        children = run.agg(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))).getField("digest").alias("children"))
        parents = stored(children.withColumn("digest", digest(F.array_join("children", ""))), "nodes")
        made = parents.select("digest", "children")
        records = made if records is None else records.unionByName(made)
        nodes, level = parents.drop("children"), level + 1


def build_manifest(rows: DataFrame) -> Manifest:
    """The tree over ``rows`` (source, doc_id, leaf; further columns stay with the leaves).

    Sources are ordered by the bytes of their names, a null source first.  In a
    source leaves are ordered by doc_id, null first, and equal ids by their
    digests.  Without rows there is no root.  Eager: the tree is stored.
    """
    ranked = _ranked(rows, "source", ["doc_id", "leaf"])
    sources = _ranked(ranked.where("rank = 0").select("source").withColumn("_all", F.lit(0)), "_all", ["source"])
    trees = stored(sources.select("source", F.col("rank").alias("tree"), F.col("last").alias("last_tree")), "sources")
    leaves = stored(
        ranked.join(trees.select(F.col("source").alias("_source"), "tree"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "leaves"
    )
    tops, records, _ = _digested(leaves.select("tree", "rank", "last", F.col("leaf").alias("digest")))
    subroots = stored(trees.join(tops.withColumnRenamed("digest", "subroot"), "tree"), "subroots")
    upper_leaves = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.col("last_tree").alias("last"), F.col("subroot").alias("digest"))
    top, upper, levels = _digested(upper_leaves)
    root = top.select("digest").first()
    empty = leaves.select(F.col("leaf").alias("digest"), F.array("leaf").alias("children")).limit(0)
    for found in (records, upper):
        empty = empty if found is None else empty.unionByName(found)
    return Manifest(leaves, subroots, stored(empty.dropDuplicates(["digest"]), "records"), root and root["digest"], levels)


def _segment(children: Column, digit: Column) -> Column:
    """The children left and right of the one that ``digit`` (from 0) takes."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"),
    )


def _descended(states: DataFrame, records: DataFrame, wanted: DataFrame) -> DataFrame:
    """One level down: from nodes (tree, rank, digest, segments) to those of their children that ``wanted`` has."""
    below = states.join(records, "digest").select("tree", "rank", "segments", "children", F.posexplode("children").alias("digit", "child"))
    segments = F.concat(F.array(_segment(F.col("children"), F.col("digit"))), F.col("segments"))
    rank = F.shiftleft("rank", DIGIT_BITS) + F.col("digit")
    return below.select("tree", rank.alias("rank"), F.col("child").alias("digest"), "children", "digit", "segments").join(
        wanted, ["tree", "rank"], "left_semi"
    ).select("tree", "rank", "digest", segments.alias("segments"))


def inclusion_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The proof of each requested leaf: ``requests`` (tree, rank; other columns stay) with ``segments``.

    ``segments`` holds for each level from the leaf to the root the joined
    digests before and after the node on the way.  A request for a place that
    the tree doesn't have gives no row; repeated requests are each answered.
    """
    spark, records = requests.sparkSession, manifest.records
    start = spark.createDataFrame([(0, 0, manifest.root, [])], f"tree int, rank bigint, digest string, segments {_SEGMENTS}")
    asked = requests.select("tree").distinct()
    states = start if manifest.root else start.limit(0)
    for level in reversed(range(manifest.levels)):
        wanted = asked.select(F.lit(0).alias("tree"), F.shiftright("tree", DIGIT_BITS * level).alias("rank")).distinct()
        states = stored(_descended(states, records, wanted), "descent")
    subroots = states.select(F.col("rank").alias("tree"), F.lit(0).cast("bigint").alias("rank"), "digest", "segments").join(
        manifest.subroots.select("tree", "level"), "tree"
    )
    subroots = stored(subroots, "descent")
    # The nodes above the leaves that requests ask for, by level: each level has a sixteenth of the one below.
    highest = subroots.agg(F.max("level")).first()[0] or 0
    wanted = {0: requests.select("tree", "rank")}
    for level in range(1, highest):
        wanted[level] = stored(wanted[level - 1].select("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).distinct(), "wanted")
    states = subroots.where(F.col("level") == highest).drop("level")
    for level in reversed(range(1, highest)):
        reached = _descended(states, records, wanted[level])
        states = stored(reached.unionByName(subroots.where(F.col("level") == level).drop("level")), "descent")
    # The last step takes requests to the run of their leaf, so that only runs are moved, not a proof for each leaf.
    single = subroots.where("level = 0").select("tree", F.lit(0).cast("bigint").alias("_run"), F.lit(None).cast("array<string>").alias("_children"), "segments")
    runs = states.join(records, "digest").select("tree", F.col("rank").alias("_run"), F.col("children").alias("_children"), "segments")
    runs = runs.unionByName(single) if highest else single
    digit = F.col("rank").bitwiseAND(FANOUT - 1).cast("int")
    found = requests.withColumn("_run", F.shiftright("rank", DIGIT_BITS)).join(runs, ["tree", "_run"])
    found = found.where(digit < F.coalesce(F.array_size("_children"), F.lit(1)))
    last = F.when(F.col("_children").isNull(), F.col("segments")).otherwise(
        F.concat(F.array(_segment(F.col("_children"), digit)), F.col("segments"))
    )
    return found.select(*requests.columns, last.alias("segments"))


def folded(leaf: Column, segments: Column) -> Column:
    """The root that ``leaf`` leads to with the proof ``segments``."""
    return F.aggregate(segments, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def document_manifest(spark: SparkSession, tables: str, checked_share: int = 5) -> DataFrame:
    """Each row's proof in the manifest of ``documents``, and whether it still holds after some texts were changed.

    Every document whose id's checksum ``checked_share`` divides stands for a
    row that was tampered with: its text has a-z for A-Z when it is checked.
    """
    docs = input_table(spark, tables, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    lowered = fields | {"text": F.translate("text", ascii_uppercase, ascii_lowercase)}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % checked_share == 0
    rows = docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"), F.when(tampered, leaf_digest(lowered)).alias("changed"))
    manifest = build_manifest(rows)
    found = inclusion_proofs(manifest, manifest.leaves).join(manifest.subroots.select("tree", "subroot"), "tree")
    siblings = F.array_join(F.transform("segments", lambda s: F.concat(s["before"], s["after"])), "")
    root = F.lit(manifest.root)
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        digest(siblings).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("segments")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
