"""Comments embedded in movie records: newest-ten arrays, history, batch changes, reconciliation.

The comment table is the source of truth.  Each movie record carries a
comment counter and an array of its ten newest comments; the jobs here keep
both in step with the comment table, one whole batch of changes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewire.functions.documents import comment_date_text
from tidewire.operators.ordering import number_rows
from tidewire.operators.skew import salted_join

COMMENT_FIELDS = ["_id", "name", "email", "movie_id", "text", "date"]
EMBEDDED = 10


def current_comments(comments: DataFrame) -> DataFrame:
    """One row per distinct comment ``_id`` (rows equal in ``_id`` are copies).

    Aggregated per id, so copies collapse on the map side before the shuffle
    however many there are.
    """
    return comments.groupBy("_id").agg(*[F.first(c).alias(c) for c in COMMENT_FIELDS if c != "_id"]).select(*COMMENT_FIELDS)


def _newest_first() -> list:
    return [F.desc("date"), F.asc("_id")]


def latest_per_parent(comments: DataFrame, n: int = EMBEDDED) -> DataFrame:
    """Per ``movie_id``, the array of its ``n`` newest comments, date descending then ``_id``.

    ``comments`` must hold one row per comment id.  The per-movie
    ``row_number() <= n`` is planned as a group limit, so every task keeps at
    most ``n`` rows per movie before the shuffle, and the gathered arrays hold
    at most ``n`` elements even for the busiest movie.
    """
    order = Window.partitionBy("movie_id").orderBy(*_newest_first())
    top = comments.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n)
    return top.groupBy("movie_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_rank"), F.struct(*COMMENT_FIELDS).alias("c")))),
            lambda x: x["c"],
        ).alias("comments")
    )


def embedded_comments(movies: DataFrame, comments: DataFrame, n: int = EMBEDDED) -> DataFrame:
    """Every movie with the array of its ``n`` newest comments (empty when it has none).

    Comments of movies not in ``movies`` are ignored; the array already stored
    in ``movies`` is not read.
    """
    latest = latest_per_parent(current_comments(comments), n).withColumnRenamed("movie_id", "_id")
    return movies.select("_id").join(latest, "_id", "left").select(
        "_id", F.coalesce(F.col("comments"), F.array().cast(latest.schema["comments"].dataType)).alias("comments")
    )


def comment_history(comments: DataFrame, movie_id: str | None) -> DataFrame:
    """All comments of one movie, newest first, with a 1-based ``position``; copies appear once.

    Positions are assigned by :func:`tidewire.operators.ordering.number_rows`,
    so even the busiest movie's history is sorted and numbered across many
    tasks.
    """
    one = comments.where(F.col("movie_id") == movie_id) if movie_id is not None else comments.where(F.lit(False))
    numbered = number_rows(current_comments(one), _newest_first())
    return numbered.select("position", "_id", "name", "email", "text", "date")


def comment_pages(movies: DataFrame, comments: DataFrame) -> DataFrame:
    """Each known movie's comments with their place on its page (newest first) and the date as display text.

    Places are counted across tasks: comments are sorted by movie and date as a
    whole, and a movie's first position is taken off.
    """
    titled = current_comments(comments).join(movies.select(F.col("_id").alias("movie_id"), "title"), "movie_id")
    order = [F.asc("movie_id"), F.desc("date"), F.asc("_id")]
    numbered = number_rows(titled, order).withColumnRenamed("position", "overall")
    first = numbered.groupBy("movie_id").agg(F.min("overall").alias("first"))
    return numbered.join(first, "movie_id").select(
        "movie_id", "title", (F.col("overall") - F.col("first") + 1).alias("position"), "_id", "name",
        comment_date_text("date").alias("date_text"), "text",
    )


@dataclass
class ChangeResult:
    """The outcome of applying a batch of comment changes.

    ``movies``: the next movie snapshot; ``comments``: the next comment table;
    ``report``: one row per change with its ``outcome`` (``inserted``,
    ``deleted``, ``unknown_movie``, ``already_present``, ``not_found``).
    """

    movies: DataFrame
    comments: DataFrame
    report: DataFrame


# A folded row is either a comment's state (``present`` is set) or what one change did (``change_id`` is set).
_FOLDED = pa.schema(
    [(name, pa.timestamp("us") if name == "date" else pa.string()) for name in COMMENT_FIELDS]
    + [("present", pa.bool_()), ("change_id", pa.int64()), ("outcome", pa.string()), ("delta", pa.int32())]
)
FOLDED_SCHEMA = from_arrow_schema(_FOLDED, prefer_timestamp_ntz=True)


def _outcome(op: str, movie_id: str, known: bool, present: bool, current_movie: str | None) -> tuple[str, int]:
    """What a change does to a comment that is ``present`` or not, and to its movie's counter."""
    if op == "insert":
        if not known:
            return "unknown_movie", 0
        return ("already_present", 0) if present else ("inserted", 1)
    return ("deleted", -1) if present and current_movie == movie_id and movie_id is not None else ("not_found", 0)


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies changes in their order; each comment's current state, if any, comes before them.

    Only the state of one comment is kept, however many changes it has.
    """
    nothing = dict.fromkeys(COMMENT_FIELDS)
    current, present, state = None, False, nothing

    def folded_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=_FOLDED)

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            fields = {f: row[f] for f in COMMENT_FIELDS}
            if row["_id"] != current:
                if present:
                    rows.append({**state, "present": True})
                current, present, state = row["_id"], False, nothing
            if row["op"] is None:
                present, state = True, fields
                continue
            outcome, delta = _outcome(row["op"], row["movie_id"], row["known"], present, state["movie_id"])
            rows.append({"_id": current, "movie_id": row["movie_id"], "change_id": row["change_id"], "outcome": outcome, "delta": delta})
            if delta:
                present, state = delta > 0, fields if delta > 0 else nothing
        if rows:
            yield folded_batch(rows)
    if present:
        yield folded_batch([{**state, "present": True}])


def fold_changes(movies: DataFrame, comments: DataFrame, changes: DataFrame) -> DataFrame:
    """The comments that stand after a batch, and what each change did.

    Changes take effect in the order of ``changed_at``, then ``change_id``, and
    touch their own comment id only.  The ids with changes are sorted with their
    current comments and folded as a stream, in time that grows with the number of
    changes; all other comments pass through.  Changes of a busy movie are spread
    over tasks when they are matched with the known movies.
    """
    current = current_comments(comments).withColumn("date", F.col("date").cast("timestamp_ntz"))
    touched = changes.select(F.col("comment_id").alias("_id")).distinct()
    known = movies.select(F.col("_id").alias("movie_id"), F.lit(True).alias("known")).distinct()
    ops = salted_join(changes, known, "movie_id", spread_by=["change_id"]).select(
        F.col("comment_id").alias("_id"),
        *[c for c in COMMENT_FIELDS if c not in ("_id", "date")],
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.coalesce("known", F.lit(False)).alias("known"),
        "op",
        "changed_at",
        F.col("change_id").cast("bigint").alias("change_id"),
    )
    before = current.join(touched, "_id", "left_semi")
    order = ["_id", F.col("op").isNotNull(), "changed_at", "change_id"]
    dealt = before.unionByName(ops, allowMissingColumns=True).repartition("_id").sortWithinPartitions(*order)
    unchanged = current.join(touched, "_id", "left_anti").withColumn("present", F.lit(True))
    return dealt.mapInArrow(_folded, FOLDED_SCHEMA).unionByName(unchanged, allowMissingColumns=True)


def outcome_of(folded: DataFrame, movies: DataFrame) -> ChangeResult:
    """The next comment table, movie snapshot and change report from :func:`fold_changes` output."""
    report = folded.where("change_id IS NOT NULL").select("change_id", F.col("_id").alias("comment_id"), "outcome", "movie_id", "delta")
    next_comments = folded.where(F.col("present")).select(*COMMENT_FIELDS)
    per_movie = (
        report.where(F.col("delta") != 0)
        .groupBy(F.col("movie_id").alias("_id"))
        .agg(F.sum("delta").alias("delta"))
    )
    changed = per_movie.select(F.col("_id").alias("movie_id"))
    # Each task keeps the newest ten of a movie before any row of it moves, so a busy movie stays small.
    fresh = latest_per_parent(next_comments).join(changed, "movie_id", "left_semi")
    fresh = fresh.select(F.col("movie_id").alias("_id"), F.col("comments").alias("fresh"))
    updated = movies.join(per_movie, "_id", "left").join(fresh, "_id", "left")
    element = movies.schema["comments"].dataType
    is_changed = F.col("delta").isNotNull()
    columns = []
    for c in movies.columns:
        if c == "num_comments":
            value = (
                F.when(is_changed, (F.coalesce(F.col("num_comments"), F.lit(0)) + F.col("delta")).cast("int"))
                .otherwise(F.col("num_comments"))
            )
        elif c == "comments":
            value = F.when(is_changed, F.coalesce(F.col("fresh"), F.array()).cast(element)).otherwise(F.col("comments"))
        else:
            value = F.col(c)
        columns.append(value.alias(c))
    return ChangeResult(updated.select(*columns), next_comments, report)


def apply_changes(movies: DataFrame, comments: DataFrame, changes: DataFrame) -> ChangeResult:
    """Applies comment inserts and deletes in order of ``changed_at``, then ``change_id``.

    An insert is accepted when its movie exists and no current comment has
    its id; a delete removes the current comment with that id and movie, if
    any.  Counters move only for accepted inserts and effective deletes, so a
    replayed batch changes nothing.  A movie with no effective change keeps
    its stored counter and array; others get ``stored (null as 0) + inserts -
    deletes`` and their ten newest comments after the batch.  Lazy: callers
    writing several outputs should store :func:`fold_changes` once and call
    :func:`outcome_of` on the stored rows, as the jobs do.
    """
    return outcome_of(fold_changes(movies, comments, changes), movies)


def reconcile(movies: DataFrame, comments: DataFrame, n: int = EMBEDDED) -> DataFrame:
    """Movies whose stored counter or embedded newest comments disagree with the comment table.

    ``actual_count`` counts distinct comment ids per movie; ``embedded_ok``
    compares the stored array (null read as empty) element by element with
    the newest ``n`` comments.  A null stored counter always disagrees.
    """
    current = current_comments(comments)
    counts = current.groupBy(F.col("movie_id").alias("_id")).agg(F.count(F.lit(1)).alias("actual_count"))
    expected = embedded_comments(movies, comments, n).withColumnRenamed("comments", "expected")
    element = movies.schema["comments"].dataType
    joined = movies.select("_id", "num_comments", "comments").join(counts, "_id", "left").join(expected, "_id", "left")
    stored = F.coalesce(F.col("comments"), F.array().cast(element))
    out = joined.select(
        "_id",
        F.col("num_comments").alias("stored_count"),
        F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint").alias("actual_count"),
        F.coalesce(stored == F.col("expected").cast(element), F.lit(False)).alias("embedded_ok"),
    )
    return out.where(
        ~F.col("stored_count").cast("bigint").eqNullSafe(F.col("actual_count")) | ~F.col("embedded_ok")
    )
