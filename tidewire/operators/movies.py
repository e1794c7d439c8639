"""Movie catalogue operators: predicates on nested fields, paging, search, display data.

Predicates are made two-valued before they are negated or combined, so a
missing field, a null and an empty array behave as the catalogue expects
(a movie without genres is "not a comedy").
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.documents import (
    contains_value,
    first_token,
    numeric_value,
    rating_band,
    runtime_parts,
    split_list,
    thousands,
    word_tokens,
)
from tidewire.operators.ordering import number_rows

# Shown when a movie has no poster.
DEFAULT_POSTER = "https://img.example.net/p/no-poster.png"
NO_RATING = "No rating found."


# --- predicates -------------------------------------------------------------------


def where_range(df: DataFrame, field: str, lo, hi=None) -> DataFrame:
    """``lo <= field`` and, when ``hi`` is given, ``field < hi`` (half-open); null never matches."""
    cond = F.col(field) >= lo
    if hi is not None:
        cond = cond & (F.col(field) < hi)
    return df.where(cond)


def where_in(df: DataFrame, field: str, values: list) -> DataFrame:
    """``field`` equals one of ``values`` exactly; null never matches."""
    return df.where(F.col(field).isin(list(values)))


def where_equal(df: DataFrame, values: dict) -> DataFrame:
    """Equality on one or more fields (names may contain spaces)."""
    cond = F.lit(True)
    for field, value in values.items():
        cond = cond & (F.col(f"`{field}`") == value)
    return df.where(cond)


def where_contains(df: DataFrame, field: str, value) -> DataFrame:
    """Some element of the array ``field`` equals ``value``; a null array never matches."""
    return df.where(contains_value(field, value))


def where_not_contains(df: DataFrame, field: str, value) -> DataFrame:
    """No element of ``field`` equals ``value``; null and empty arrays are included."""
    return df.where(~contains_value(field, value))


def where_not_equal(df: DataFrame, field: str, value) -> DataFrame:
    """``field`` differs from ``value``; a missing or null field passes."""
    return df.where(~F.col(field).eqNullSafe(value))


def where_element(df: DataFrame, field: str, predicate: Callable[[Column], Column]) -> DataFrame:
    """Some single element of the array of records ``field`` meets ``predicate`` (all its conditions at once)."""
    return df.where(F.coalesce(F.exists(F.col(field), predicate), F.lit(False)))


def where_nested_contains(df: DataFrame, field: str, subfield: str, value) -> DataFrame:
    """Some record of the array ``field`` has ``subfield`` equal to ``value``."""
    return where_element(df, field, lambda r: r[subfield] == value)


def where_present(df: DataFrame, field: str, sentinels: list[str] | None = None) -> DataFrame:
    """``field`` is non-null and none of the ``sentinels`` (such as ``'null'``)."""
    cond = F.col(field).isNotNull()
    if sentinels:
        cond = cond & ~F.col(field).isin(*sentinels)
    return df.where(cond)


def lookup_ids(movies: DataFrame, requested: DataFrame, column: str = "id") -> DataFrame:
    """Movies whose ``_id`` equals a well-formed requested id, lowercased; one row per movie.

    A request is well-formed when it is exactly 24 hexadecimal digits.  The
    requested ids are de-duplicated and semi-joined, so a repeated request
    adds no row.
    """
    ids = (
        requested.where(F.col(column).rlike("^[0-9a-fA-F]{24}$"))
        .select(F.lower(F.col(column)).alias("_id"))
        .distinct()
    )
    return movies.join(ids, "_id", "left_semi")


def project(df: DataFrame, fields: list[str], keep_id: bool = True) -> DataFrame:
    """Only the named fields, with ``_id`` first unless ``keep_id`` is false; absent fields are null."""
    present = set(df.columns)
    cols = (["_id"] if keep_id else []) + [f for f in fields if f != "_id"]
    return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in cols])


def sort_rows(df: DataFrame, fields: list[str], descending: list[bool] | None = None, key: str = "_id") -> DataFrame:
    """Sorts by plain or nested fields (nulls first ascending, last descending), ending with the unique ``key``."""
    desc = descending or [False] * len(fields)
    order = [F.col(f).desc() if d else F.col(f).asc() for f, d in zip(fields, desc)]
    if key not in fields:
        order.append(F.col(key).asc())
    return df.orderBy(*order)


# --- aggregates -------------------------------------------------------------------


def distinct_elements(df: DataFrame, field: str, name: str) -> DataFrame:
    """Each distinct non-null element of the array ``field`` (``$unwind`` then distinct)."""
    return df.select(F.explode(field).alias(name)).where(F.col(name).isNotNull()).distinct()


def count_by(df: DataFrame, field: str, name: str = "n") -> DataFrame:
    """Rows per distinct value of ``field`` (null is its own group)."""
    return df.groupBy(field).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sort_by_count(df: DataFrame, field: str) -> DataFrame:
    """Values of ``field`` with their row counts and 1-based rank, most frequent first, ties by value.

    Ranks are numbered across tasks (:func:`tidewire.operators.ordering.number_rows`).
    """
    counted = df.groupBy(field).agg(F.count(F.lit(1)).alias("count"))
    return number_rows(counted, [F.desc("count"), F.asc(field)]).withColumnRenamed("position", "rank")


# --- paging -----------------------------------------------------------------------


def page(df: DataFrame, order: list[Column], page_no: int, size: int) -> DataFrame:
    """Rows at positions ``page_no*size+1 .. (page_no+1)*size`` of ``order``, with ``position``.

    Planned as a top-k with offset: each task keeps only its best
    ``(page_no+1)*size`` rows, so nothing close to the whole table is sorted
    in one place.
    """
    start = page_no * size
    rows = df.orderBy(*order).offset(start).limit(size) if start else df.orderBy(*order).limit(size)
    return rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("bigint"))


def paging_bounds(total: int, page_no: int, size: int) -> dict[str, Column]:
    """``total``, ``first_index``, ``last_index`` and ``has_next`` of one page, as literal columns."""
    first = page_no * size + 1
    last = min((page_no + 1) * size, total)
    return {
        "total": F.lit(total).cast("bigint"),
        "first_index": F.lit(first).cast("bigint"),
        "last_index": F.lit(last).cast("bigint"),
        "has_next": F.lit(last < total),
    }


def browse(movies: DataFrame, genre: str | None = None, page_no: int = 0, size: int = 20) -> DataFrame:
    """One page of the movie list, most reviewed first, with the total and paging bounds.

    Order: ``tomatoes.viewer.numReviews`` descending (null last), then ``_id``.
    """
    matching = movies if genre is None else where_contains(movies, "genres", genre)
    matching = matching.select("_id", "title", "year", F.col("tomatoes.viewer.numReviews").alias("numReviews"))
    total = matching.count()
    order = [F.desc_nulls_last("numReviews"), F.asc("_id")]
    bounds = paging_bounds(total, page_no, size)
    return page(matching, order, page_no, size).select(
        "position", "_id", "title", "year", "numReviews", *[v.alias(k) for k, v in bounds.items()]
    )


# --- search -----------------------------------------------------------------------

SEARCH_FIELDS = {"title": "title", "cast": "cast", "directors": "directors"}


def relevance(movies: DataFrame, query: str, fields: dict[str, str] | None = None, weights: dict[str, float] | None = None) -> DataFrame:
    """Adds ``score`` and ``hits`` for a full-text query over title, cast and directors.

    Tokens are maximal runs of letters or digits, lowercased (accents kept,
    no stemming).  Per field, the share of its tokens equal to a query term,
    times the field's weight (1 by default); fields without tokens add 0.
    ``hits`` counts matching tokens over all fields.
    """
    fields = fields or SEARCH_FIELDS
    weights = weights or {}
    terms = F.array_distinct(word_tokens(F.lit(query)))
    score = F.lit(0.0)
    hits = F.lit(0)
    for name, column in fields.items():
        c = F.col(column)
        text = F.array_join(c, " ") if dict(movies.dtypes).get(column, "").startswith("array") else c
        tokens = word_tokens(text)
        matched = F.size(F.filter(tokens, lambda t: F.array_contains(terms, t)))
        total = F.size(tokens)
        share = F.when(total > 0, matched.cast("double") / total.cast("double")).otherwise(F.lit(0.0))
        score = score + F.lit(float(weights.get(name, 1.0))) * share
        hits = hits + matched
    return movies.withColumn("score", score).withColumn("hits", hits)


def search(movies: DataFrame, query: str, genre: str | None = None, page_no: int = 0, size: int = 20) -> DataFrame:
    """One page of movies matching ``query`` (optionally within ``genre``), best score first, ties by ``_id``."""
    base = movies if genre is None else where_contains(movies, "genres", genre)
    scored = relevance(base.select("_id", "title", "cast", "directors"), query).where(F.col("hits") > 0)
    scored = scored.select("_id", "title", "score")
    total = scored.count()
    rows = page(scored, [F.desc("score"), F.asc("_id")], page_no, size)
    return rows.select("position", "_id", "title", "score", F.lit(total).cast("bigint").alias("total"))


def search_all(movies: DataFrame, query: str, genre: str | None = None) -> DataFrame:
    """All movies matching ``query``, numbered by score (equal to nine digits: by ``_id``), with their total."""
    base = movies if genre is None else where_contains(movies, "genres", genre)
    scored = relevance(base.select("_id", "title", "cast", "directors"), query).where(F.col("hits") > 0)
    scored = scored.select("_id", "title", "score")
    numbered = number_rows(scored, [F.round("score", 9).desc(), F.asc("_id")])
    return numbered.select("position", "_id", "title", "score", F.lit(numbered.count()).cast("bigint").alias("total"))


# --- display ----------------------------------------------------------------------


def rating_rows(movies: DataFrame) -> DataFrame:
    """Each movie's valid ratings on a 0-100 scale with a colour band, one row per source.

    Metacritic: non-null and non-zero, as is.  IMDB: rating and votes both
    numeric texts and non-zero, rating x 10.  Rotten Tomatoes: viewer rating
    and review count non-null and non-zero, rating x 20.
    """
    imdb_rating = numeric_value("imdb.rating")
    imdb_votes = numeric_value("imdb.votes")
    t_rating = F.col("tomatoes.viewer.rating")
    t_reviews = F.col("tomatoes.viewer.numReviews")
    sources = F.array(
        F.when(
            F.col("metacritic").isNotNull() & (F.col("metacritic") != 0),
            F.struct(
                F.lit("Metacritic").alias("source"),
                F.col("metacritic").cast("double").alias("rating_100"),
                F.lit(None).cast("bigint").alias("votes"),
            ),
        ),
        F.when(
            imdb_rating.isNotNull() & (imdb_rating != 0) & imdb_votes.isNotNull() & (imdb_votes != 0),
            F.struct(
                F.lit("IMDB").alias("source"),
                (imdb_rating * 10).alias("rating_100"),
                F.col("imdb.votes").cast("decimal(38,10)").cast("bigint").alias("votes"),
            ),
        ),
        F.when(
            t_rating.isNotNull() & (t_rating != 0) & t_reviews.isNotNull() & (t_reviews != 0),
            F.struct(
                F.lit("Rotten Tomatoes").alias("source"),
                (t_rating * 20).alias("rating_100"),
                t_reviews.cast("bigint").alias("votes"),
            ),
        ),
    )
    rows = movies.select("_id", F.explode(F.filter(sources, lambda s: s.isNotNull())).alias("r"))
    return rows.select("_id", "r.source", "r.rating_100", "r.votes", rating_band("r.rating_100").alias("band"))


def display_rows(movies: DataFrame, default_poster: str = DEFAULT_POSTER) -> DataFrame:
    """Display-ready fields: runtime in hours and minutes, joined cast, rating label, poster, vote count."""
    hours, minutes = runtime_parts("runtime")
    rated = F.col("rated")
    poster = F.col("poster")
    return movies.select(
        "_id",
        hours.alias("runtime_hours"),
        minutes.alias("runtime_minutes"),
        F.array_join("cast", ", ").alias("cast_text"),
        F.when(rated.isNull() | (rated == ""), F.lit(NO_RATING)).otherwise(rated).alias("rated_text"),
        F.when(poster.isNotNull() & (poster != ""), poster).otherwise(F.lit(default_poster)).alias("poster_url"),
        thousands("imdb.votes").alias("votes_text"),
    )


# --- reshaping --------------------------------------------------------------------

RESHAPED_LISTS = {
    "directors": "director",
    "writers": "writer",
    "actors": "cast",
    "genres": "genre",
    "languages": "language",
    "countries": "country",
}


def reshape_movies(raw: DataFrame) -> DataFrame:
    """First-import movies to the catalogue shape.

    Comma-joined list fields become arrays (split on ``', '`` exactly, no
    trimming), ``fullplot`` becomes ``fullPlot``, ``rating`` becomes
    ``rated`` (the raw ``rated`` is not used) and ``lastupdated`` loses its
    fraction of a second.
    """
    return raw.select(
        "_id",
        "title",
        "year",
        "plot",
        F.col("fullplot").alias("fullPlot"),
        F.col("rating").alias("rated"),
        *[split_list(src).alias(dst) for dst, src in RESHAPED_LISTS.items()],
        first_token("lastupdated", ".").alias("lastupdated"),
    )


def preview(df: DataFrame, n: int = 5, skip: int = 0, key: str = "_id") -> DataFrame:
    """Rows ``skip+1 .. skip+n`` in ``key`` order, all columns, with their 1-based ``position`` first."""
    rows = page_slice(df, [F.asc(key)], skip, n)
    return rows.select("position", *df.columns)


def page_slice(df: DataFrame, order: list[Column], skip: int, n: int) -> DataFrame:
    """Rows ``skip+1 .. skip+n`` of ``order`` with ``position`` (a top-k with offset)."""
    rows = df.orderBy(*order).offset(skip).limit(n) if skip else df.orderBy(*order).limit(n)
    return rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint"))
