"""Movie catalogue queries checked against direct recomputation over the same rows."""

import re

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck, spark_rows, sql_rows
from tidewire.plans import catalogue


def _movies(data_dir):
    return pq.read_table(f"{data_dir}/movies.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_simple_filters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies = _movies(data_dir)
    got = spark_rows(catalogue.movies_in_year_range(spark, data_dir, 1990, 2000))
    assert got == sorted(((m["_id"], m["title"], m["year"]) for m in movies if m["year"] is not None and 1990 <= m["year"] < 2000), key=repr)
    got = spark_rows(catalogue.movies_in_year_range(spark, data_dir, 1990))
    assert got == sorted(((m["_id"], m["title"], m["year"]) for m in movies if m["year"] is not None and m["year"] >= 1990), key=repr)
    got = spark_rows(catalogue.movies_rated_in(spark, data_dir))
    assert got == sorted(((m["_id"], m["title"], m["rated"]) for m in movies if m["rated"] in ("G", "PG")), key=repr)
    got = spark_rows(catalogue.movies_without_genre(spark, data_dir, "Comedy"))
    assert got == sorted(((m["_id"], m["title"]) for m in movies if "Comedy" not in (m["genres"] or [])), key=repr)
    n = catalogue.count_movies(spark, data_dir, "Drama").collect()[0]["n"]
    assert n == sum(1 for m in movies if "Drama" in (m["genres"] or []))
    assert catalogue.count_movies(spark, data_dir).collect()[0]["n"] == len(movies)
    genres = spark_rows(catalogue.list_genres(spark, data_dir))
    assert genres == sorted({(g,) for m in movies for g in (m["genres"] or []) if g is not None}, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cast_and_embedded_comment_lookups(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies = _movies(data_dir)
    name = next(c for m in movies for c in (m["cast"] or []) if c)
    got = spark_rows(catalogue.movies_with_cast_member(spark, data_dir, name))
    assert got == sorted(((m["_id"], m["title"]) for m in movies if name in (m["cast"] or [])), key=repr)
    cid = next(c["_id"] for m in movies for c in (m["comments"] or []) if c and c["_id"])
    got = spark_rows(catalogue.movies_with_comment(spark, data_dir, cid))
    assert got == sorted(((m["_id"], m["title"]) for m in movies if any(c and c["_id"] == cid for c in (m["comments"] or []))), key=repr)


def test_lookup_by_id_and_email(spark, odd):
    movies = _movies(odd)
    real = sorted(m["_id"] for m in movies)[:3]
    requested = spark.createDataFrame(
        [(real[0],), (real[0],), (real[1].upper(),), ("not-an-id",), (real[2][:-1],), (None,)], "id string"
    )
    got = sorted(r["_id"] for r in catalogue.get_movies_by_id(spark, odd, requested).collect())
    assert got == sorted(real[:2])
    users = pq.read_table(f"{odd}/site_users.parquet").to_pylist()
    email = users[0]["email"]
    requested = spark.createDataFrame([(email,), (email,), (email.upper(),), (" " + email,)], "email string")
    got = sorted(r["_id"] for r in catalogue.get_users_by_email(spark, odd, requested).collect())
    wanted = {email, email.upper(), " " + email}
    assert got == sorted(u["_id"] for u in users if u["email"] in wanted)


def _numeric(t):
    return t is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) is not None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rating_bands(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for m in _movies(data_dir):
        rows = []
        if m["metacritic"] not in (None, 0):
            rows.append(("Metacritic", float(m["metacritic"]), None))
        imdb = m["imdb"] or {}
        r, v = imdb.get("rating"), imdb.get("votes")
        if _numeric(r) and _numeric(v) and float(r) != 0 and float(v) != 0:
            rows.append(("IMDB", float(r) * 10, int(float(v))))
        viewer = (m["tomatoes"] or {}).get("viewer") or {}
        if viewer.get("rating") not in (None, 0) and viewer.get("numReviews") not in (None, 0):
            rows.append(("Rotten Tomatoes", viewer["rating"] * 20, viewer["numReviews"]))
        for source, rating, votes in rows:
            band = "success" if rating >= 80 else "info" if rating >= 60 else "danger"
            expected.append((m["_id"], source, round(rating, 6), votes, band))
    got = spark_rows(catalogue.rated_movie_bands(spark, data_dir))
    assert_same_rows(got, sorted(expected, key=repr))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_display_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = catalogue.movie_display_rows(spark, data_dir)
    default = df.where("poster_url LIKE '%no-poster%'").select("poster_url").limit(1).collect()
    expected = []
    for m in _movies(data_dir):
        rt = m["runtime"]
        votes = (m["imdb"] or {}).get("votes")
        expected.append(
            (
                m["_id"],
                None if rt is None else rt // 60,
                None if rt is None else rt % 60,
                None if m["cast"] is None else ", ".join(c for c in m["cast"] if c is not None),
                m["rated"] if m["rated"] else "No rating found.",
                m["poster"] if m["poster"] else (default[0][0] if default else None),
                f"{int(votes):,}" if votes is not None and re.fullmatch(r"[0-9]+", votes) else None,
            )
        )
    assert_same_rows(spark_rows(df), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_raw_movie_queries(spark, request, folder, store):
    data_dir = request.getfixturevalue(folder)
    raw = pq.read_table(f"{data_dir}/raw_movies.parquet").to_pylist()
    counts = {}
    for r in raw:
        counts[r["language"]] = counts.get(r["language"], 0) + 1
    assert spark_rows(catalogue.movie_language_counts(spark, data_dir)) == sorted(counts.items(), key=repr)
    cols = ["_id", "title", "year", "rated", "director", "writer", "cast", "genre", "language", "country", "plot", "fullplot", "rating", "lastupdated"]
    ordered = sorted(raw, key=lambda r: r["_id"])
    got = [tuple(r) for r in catalogue.preview_rows(spark, data_dir, 3, 2).orderBy("position").collect()]
    assert got == [(i + 3,) + tuple(r[c] for c in cols) for i, r in enumerate(ordered[2:5])]

    def split(v):
        return None if v is None else v.split(", ")

    expected = [
        (
            r["_id"], r["title"], r["year"], r["plot"], r["fullplot"], r["rating"],
            tuple(split(r["director"])) if r["director"] is not None else None,
            tuple(split(r["writer"])) if r["writer"] is not None else None,
            tuple(split(r["cast"])) if r["cast"] is not None else None,
            tuple(split(r["genre"])) if r["genre"] is not None else None,
            tuple(split(r["language"])) if r["language"] is not None else None,
            tuple(split(r["country"])) if r["country"] is not None else None,
            None if r["lastupdated"] is None else r["lastupdated"].split(".")[0],
        )
        for r in raw
    ]
    assert_same_rows(spark_rows(catalogue.reshape_raw_movies(spark, data_dir, store)), sorted(expected, key=repr))


def test_project_fields(spark, odd):
    df = catalogue.project_movie_fields(spark, odd)
    assert df.columns == ["_id", "title", "year"]
    df = catalogue.project_movie_fields(spark, odd, ["title", "nosuchfield"], keep_id=False)
    assert df.columns == ["title", "nosuchfield"] and df.where("nosuchfield IS NOT NULL").count() == 0


def _tokens(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_browse_pages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies = _movies(data_dir)
    genre = next(g for m in movies for g in (m["genres"] or []) if g)
    matching = [m for m in movies if genre in (m["genres"] or [])]

    def reviews(m):
        return ((m["tomatoes"] or {}).get("viewer") or {}).get("numReviews")

    order = sorted(matching, key=lambda m: (reviews(m) is None, -(reviews(m) or 0), m["_id"]))
    size = 3
    pages = []
    page = 0
    while True:
        rows = catalogue.browse_movies(spark, data_dir, genre, page, size).orderBy("position").collect()
        if not rows:
            break
        assert all(r["total"] == len(matching) for r in rows)
        assert rows[0]["first_index"] == page * size + 1 and rows[0]["last_index"] == min((page + 1) * size, len(matching))
        assert rows[0]["has_next"] == (rows[0]["last_index"] < len(matching))
        pages.extend(rows)
        page += 1
    assert [r["_id"] for r in pages] == [m["_id"] for m in order]
    assert [r["position"] for r in pages] == list(range(1, len(order) + 1))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_scores(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies = _movies(data_dir)
    query = next(c for m in movies for c in (m["cast"] or []) if c) + " The"
    terms = set(_tokens(query))
    expected = []
    for m in movies:
        score, hits = 0.0, 0
        for text in (m["title"], " ".join(c for c in (m["cast"] or []) if c), " ".join(d for d in (m["directors"] or []) if d)):
            toks = _tokens(text)
            matched = sum(1 for t in toks if t in terms)
            hits += matched
            score += matched / len(toks) if toks else 0.0
        if hits:
            expected.append((m["_id"], m["title"], score))
    expected.sort(key=lambda r: (-r[2], r[0]))
    got = catalogue.search_movies(spark, data_dir, query, None, 0, 1000).orderBy("position").collect()
    assert [r["_id"] for r in got] == [e[0] for e in expected]
    assert all(abs(r["score"] - e[2]) < 1e-9 for r, e in zip(got, expected))
    assert all(r["total"] == len(expected) for r in got)
    page2 = catalogue.search_movies(spark, data_dir, query, None, 1, 2).orderBy("position").collect()
    assert [r["_id"] for r in page2] == [e[0] for e in expected[2:4]]
