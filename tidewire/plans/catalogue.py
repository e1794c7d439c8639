"""Movie catalogue jobs: lookups, listings, search, display data, reshaping, comment and user updates.

Inputs are the tables of one folder: ``movies``, ``raw_movies``,
``movie_comments``, ``comment_changes``, ``site_users`` and ``people_json``.
Jobs that write (snapshots, reshaped tables, quarantines) write new versions
under the store and never over a table being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import comments as C
from tidewire.operators import movies as M
from tidewire.operators import people as P
from tidewire.operators.reports import most_frequent
from tidewire.operators.searches import run_searches
from tidewire.functions.documents import comment_id
from tidewire.session import input_table, store_root
from tidewire.sources.tables import is_published, publish_table, publish_tables, read_published


def _store(spark: SparkSession, data_dir: str, store: str | None) -> str:
    return store or store_root(spark, data_dir)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "movies")


def _one(df: DataFrame):
    rows = df.limit(1).collect()
    return rows[0][0] if rows else None


# --- listings and lookups -----------------------------------------------------------


def browse_movies(spark: SparkSession, data_dir: str, genre: str | None = None, page: int = 0, size: int = 20) -> DataFrame:
    """One page of the movie list, optionally within a genre, most reviewed first."""
    return M.browse(_movies(spark, data_dir), genre, page, size)


def search_movies(
    spark: SparkSession, data_dir: str, query: str | None = None, genre: str | None = None, page: int = 0, size: int = 20
) -> DataFrame:
    """Full-text search over title, cast and directors, best match first.

    ``query`` defaults to the most frequent cast name.
    """
    movies = _movies(spark, data_dir)
    if query is None:
        query = _one(most_frequent(movies.select(F.explode("cast").alias("name")), "name", []))
    return M.search(movies, query or "", genre, page, size)


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every saved search finds, with its phrases and excluded words, best match first."""
    return run_searches(input_table(spark, data_dir, "saved_searches"), _movies(spark, data_dir))


def list_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct genre used by any movie."""
    return M.distinct_elements(_movies(spark, data_dir), "genres", "genre")


def get_movies_by_id(spark: SparkSession, data_dir: str, requested: DataFrame) -> DataFrame:
    """Full movie records for a batch of requested ids (column ``id``); malformed ids find nothing."""
    return M.lookup_ids(_movies(spark, data_dir), requested)


def get_users_by_email(spark: SparkSession, data_dir: str, requested: DataFrame) -> DataFrame:
    """User records for a batch of requested emails (column ``email``), compared exactly."""
    return P.users_by_email(input_table(spark, data_dir, "site_users"), requested)


def movies_in_year_range(spark: SparkSession, data_dir: str, lo: int = 1990, hi: int | None = None) -> DataFrame:
    """Movies released in ``lo`` or later and, when given, before ``hi``."""
    return M.where_range(_movies(spark, data_dir), "year", lo, hi).select("_id", "title", "year")


def movies_rated_in(spark: SparkSession, data_dir: str, ratings: list[str] | None = None) -> DataFrame:
    """Movies whose audience rating is one of ``ratings`` (default G and PG)."""
    return M.where_in(_movies(spark, data_dir), "rated", ratings or ["G", "PG"]).select("_id", "title", "rated")


def movies_without_genre(spark: SparkSession, data_dir: str, genre: str = "Comedy") -> DataFrame:
    """Movies not tagged with ``genre``; movies without genres count as not tagged."""
    return M.where_not_contains(_movies(spark, data_dir), "genres", genre).select("_id", "title")


def movies_with_cast_member(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Movies whose cast includes ``name`` (default: the most frequent cast name)."""
    movies = _movies(spark, data_dir)
    if name is None:
        name = _one(most_frequent(movies.select(F.explode("cast").alias("name")), "name", []))
    return M.where_contains(movies, "cast", name).select("_id", "title")


def movies_with_comment(spark: SparkSession, data_dir: str, comment: str | None = None) -> DataFrame:
    """The movie whose embedded comments include ``comment`` (default: the smallest embedded comment id)."""
    movies = _movies(spark, data_dir)
    if comment is None:
        ids = movies.select(F.explode("comments._id").alias("id")).where(F.col("id").isNotNull())
        comment = _one(ids.agg(F.min("id")))
    return M.where_nested_contains(movies, "comments", "_id", comment).select("_id", "title")


def rated_movie_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's valid ratings per source on a 0-100 scale with a colour band."""
    return M.rating_rows(_movies(spark, data_dir))


def movie_display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display-ready fields of every movie."""
    return M.display_rows(_movies(spark, data_dir))


def movie_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-import movies per whole language text."""
    return M.count_by(input_table(spark, data_dir, "raw_movies"), "language")


def count_movies(spark: SparkSession, data_dir: str, genre: str | None = None) -> DataFrame:
    """The number of movies, or of those tagged with ``genre``."""
    movies = _movies(spark, data_dir)
    return M.count_rows(movies if genre is None else M.where_contains(movies, "genres", genre))


def project_movie_fields(
    spark: SparkSession, data_dir: str, fields: list[str] | None = None, keep_id: bool = True
) -> DataFrame:
    """Only the named movie fields (default title and year), with the id unless switched off."""
    return M.project(_movies(spark, data_dir), fields or ["title", "year"], keep_id)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5, skip: int = 0) -> DataFrame:
    """A few first-import movies in ``_id`` order, after skipping ``skip``."""
    return M.preview(input_table(spark, data_dir, "raw_movies"), n, skip)


def reshape_raw_movies(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Reshapes first-import movies and writes them as a new table (``reshaped_movies``)."""
    path = publish_table(M.reshape_movies(input_table(spark, data_dir, "raw_movies")), f"{_store(spark, data_dir, store)}/reshaped_movies")
    return spark.read.parquet(path)


def movie_comment_history(spark: SparkSession, data_dir: str, movie_id: str | None = None) -> DataFrame:
    """All comments of one movie, newest first (default: the movie with most comments)."""
    comments = input_table(spark, data_dir, "movie_comments")
    if movie_id is None:
        movie_id = _one(most_frequent(C.current_comments(comments), "movie_id", []))
    return C.comment_history(comments, movie_id)


def latest_comments_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with the array of its ten newest comments."""
    return C.embedded_comments(_movies(spark, data_dir), input_table(spark, data_dir, "movie_comments"))


def reconcile_comment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose stored counter or embedded comments disagree with the comment table."""
    return C.reconcile(_movies(spark, data_dir), input_table(spark, data_dir, "movie_comments"))


def derive_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application's id of each inserted comment: movie id, name and epoch seconds."""
    changes = input_table(spark, data_dir, "comment_changes").where(F.col("op") == "insert")
    return changes.select(F.col("change_id").cast("bigint"), comment_id("movie_id", "name", "date").alias("derived_id"))


def comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments of every movie, newest first, with their dates as display text."""
    return C.comment_pages(_movies(spark, data_dir), input_table(spark, data_dir, "movie_comments"))


def reshape_then_search(
    spark: SparkSession, data_dir: str, query: str | None = None, genre: str | None = None
) -> DataFrame:
    """Every reshaped first-import movie that matches ``query``, best first (default: the most frequent actor's name)."""
    movies = M.reshape_movies(input_table(spark, data_dir, "raw_movies"))
    if query is None:
        found = most_frequent(movies.select(F.explode("actors").alias("actor")), "actor", [""]).collect()
        query = found[0]["actor"] if found else ""
    return M.search_all(movies.withColumnRenamed("actors", "cast"), query, genre)


# --- comment changes ---------------------------------------------------------------


def apply_batch(movies: DataFrame, comments: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Applies one batch of changes and writes its outputs under ``root``; returns the next movie rows.

    The folded comment state is stored once (``state``); the next comment
    table (``comments``), the change report (``report``) and the next movie
    snapshot (``movies``) are then derived from the stored state, each
    written as a new version.
    """
    spark = movies.sparkSession
    state = spark.read.parquet(publish_table(C.fold_changes(movies, comments, changes), f"{root}/state"))
    result = C.outcome_of(state, movies)
    paths = publish_tables(
        {f"{root}/comments": result.comments, f"{root}/report": result.report, f"{root}/movies": result.movies}
    )
    return spark.read.parquet(paths[f"{root}/movies"])


def _apply(spark: SparkSession, data_dir: str, ops: list[str], store: str | None, label: str) -> DataFrame:
    root = f"{_store(spark, data_dir, store)}/comments/{label}"
    movies = _movies(spark, data_dir)
    comments = input_table(spark, data_dir, "movie_comments")
    changes = input_table(spark, data_dir, "comment_changes").where(F.col("op").isin(*ops))
    return apply_batch(movies, comments, changes, root).select("_id", "num_comments", "comments")


def apply_comment_changes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Applies a batch of comment inserts and deletes; writes the next comment table and movie snapshot.

    Writes ``comments``, ``movies`` and ``report`` (per change: accepted,
    unknown movie, already present, not found) as new versions.
    """
    return _apply(spark, data_dir, ["insert", "delete"], store, "all")


def add_comments(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Applies only the inserts of a batch."""
    return _apply(spark, data_dir, ["insert"], store, "inserts")


def delete_comments(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Applies only the deletes of a batch."""
    return _apply(spark, data_dir, ["delete"], store, "deletes")


# --- users and people ---------------------------------------------------------------


def register_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Decides sign-ups and writes the accepted users as the next users table.

    Emails already held in the stored users table stay with their holder, so
    running the same requests again accepts nothing new.  Duplicates are
    written to ``users/duplicates``.
    """
    root = f"{_store(spark, data_dir, store)}/users"
    requests = input_table(spark, data_dir, "site_users")
    existing = read_published(spark, f"{root}/table") if is_published(spark, f"{root}/table") else None
    decisions = spark.read.parquet(publish_table(P.register_users(requests, existing), f"{root}/decisions"))
    accepted = P.accepted_users(requests, decisions)
    if existing is not None:
        accepted = existing.unionByName(accepted.join(existing.select("_id"), "_id", "left_anti"))
    publish_table(accepted, f"{root}/table")
    publish_table(decisions.where(~F.col("accepted")), f"{root}/duplicates")
    return decisions


def load_people_json(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Loads Extended JSON people lines into typed rows; rejected lines go to quarantine."""
    root = f"{_store(spark, data_dir, store)}/people"
    people, rejected = P.load_people(input_table(spark, data_dir, "people_json"))
    publish_table(rejected, f"{root}/quarantine")
    return spark.read.parquet(publish_table(people, f"{root}/loaded"))


def string_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose birthday is still stored as text."""
    people, _ = P.load_people(input_table(spark, data_dir, "people_json"))
    return people.where(F.col("birthday_kind") == "string").select("_id", "birthday_text")


def clean_birthdays(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Parses text birthdays; writes the cleaned people table (dates only) and the failed texts."""
    root = f"{_store(spark, data_dir, store)}/people"
    people, _ = P.load_people(input_table(spark, data_dir, "people_json"))
    cleaned = spark.read.parquet(publish_table(P.clean_birthdays(people), f"{root}/cleaning"))
    publish_table(
        people.select("_id", "name", "tags").join(cleaned.select("_id", "birthday"), "_id"), f"{root}/cleaned"
    )
    publish_table(cleaned.where(F.col("status") == "failed").select("_id", "birthday_text"), f"{root}/failed")
    return cleaned


# --- arrays of records and trip logs --------------------------------------------------


def survey_element_match(surveys: DataFrame, product: str = "R", min_score: int = 30) -> DataFrame:
    """Surveys with one single result record of ``product`` scoring above ``min_score`` (``$elemMatch``)."""
    hit = M.where_element(surveys, "results", lambda r: (r["product"] == product) & (r["score"] > min_score))
    return hit.select(F.col("order_id").cast("bigint"))


def trip_destinations(trips: DataFrame, station) -> DataFrame:
    """End stations of trips from ``station``, ranked by trip count (ties by station)."""
    from_station = M.where_equal(trips, {"start_station": station})
    ranked = M.sort_by_count(from_station, "end_station")
    return ranked.select(
        F.col("rank").cast("int"), F.col("end_station").cast("bigint"), F.col("count").cast("bigint").alias("trips")
    )


def trip_duration_range(trips: DataFrame, station, lo: int = 5000, hi: int = 10000) -> DataFrame:
    """Trips from ``station`` with ``lo <= tripduration < hi``, showing only bike and duration."""
    from_station = M.where_equal(trips, {"start_station": station})
    return M.where_range(from_station, "tripduration", lo, hi).select(
        F.col("trip_id").cast("bigint"), F.col("bikeid").cast("bigint"), F.col("tripduration").cast("bigint")
    )
