"""Comment updates, embedded newest comments, reconciliation, users and people, against plain Python."""

import datetime

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, spark_rows
from tidewire.operators.comments import apply_changes
from tidewire.plans import catalogue

FIELDS = ["_id", "name", "email", "movie_id", "text", "date"]


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _newest(comments, n=10):
    # Newest first; a comment without a date sorts after all dated ones.
    ordered = sorted(comments, key=lambda c: (c["date"] is None, -(c["date"] or datetime.datetime.min).timestamp() if c["date"] else 0, c["_id"]))
    return [tuple(c[f] for f in FIELDS) for c in ordered[:n]]


def _simulate(movies, comments, changes):
    """The batch semantics, one change at a time."""
    known = {m["_id"] for m in movies}
    current = {}
    for c in comments:
        current.setdefault(c["_id"], c)
    delta, touched = {}, set()
    for ch in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        cid = ch["comment_id"]
        if ch["op"] == "insert":
            if ch["movie_id"] in known and cid not in current:
                current[cid] = {"_id": cid, **{f: ch[f] for f in FIELDS if f != "_id"}}
                delta[ch["movie_id"]] = delta.get(ch["movie_id"], 0) + 1
                touched.add(ch["movie_id"])
        else:
            if cid in current and current[cid]["movie_id"] == ch["movie_id"]:
                del current[cid]
                delta[ch["movie_id"]] = delta.get(ch["movie_id"], 0) - 1
                touched.add(ch["movie_id"])
    out = []
    for m in movies:
        if m["_id"] in touched:
            mine = [c for c in current.values() if c["movie_id"] == m["_id"]]
            out.append((m["_id"], (m["num_comments"] or 0) + delta[m["_id"]], tuple(_newest(mine))))
        else:
            stored = None if m["comments"] is None else tuple(tuple(c[f] for f in FIELDS) for c in m["comments"])
            out.append((m["_id"], m["num_comments"], stored))
    return out, current


def _rows(df):
    out = []
    for r in df.collect():
        comments = None if r["comments"] is None else tuple(tuple(c[f] for f in FIELDS) for c in r["comments"])
        out.append((r["_id"], r["num_comments"], comments))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("ops", [("insert", "delete"), ("insert",), ("delete",)])
def test_apply_changes_matches_sequential_replay(spark, request, folder, ops, store):
    data_dir = request.getfixturevalue(folder)
    movies, comments = _table(data_dir, "movies"), _table(data_dir, "movie_comments")
    changes = [c for c in _table(data_dir, "comment_changes") if c["op"] in ops]
    expected, _ = _simulate(movies, comments, changes)
    job = {
        ("insert", "delete"): catalogue.apply_comment_changes,
        ("insert",): catalogue.add_comments,
        ("delete",): catalogue.delete_comments,
    }[ops]
    assert _rows(job(spark, data_dir, store)) == sorted(expected, key=repr)


def test_replayed_batch_changes_nothing(spark, odd):
    movies = spark.read.parquet(f"{odd}/movies.parquet")
    comments = spark.read.parquet(f"{odd}/movie_comments.parquet")
    changes = spark.read.parquet(f"{odd}/comment_changes.parquet")
    first = apply_changes(movies, comments, changes)
    m1 = spark.createDataFrame(first.movies.collect(), first.movies.schema)
    c1 = spark.createDataFrame(first.comments.collect(), first.comments.schema)
    second = apply_changes(m1, c1, changes)
    assert _rows(second.movies) == _rows(m1)
    assert sorted(map(tuple, second.comments.collect())) == sorted(map(tuple, c1.collect()))
    outcomes = {r["outcome"] for r in first.report.collect()}
    assert outcomes <= {"inserted", "deleted", "unknown_movie", "already_present", "not_found"}


def test_out_of_order_changes_follow_change_time(spark):
    # Movies, commenters and emails below are made up for the test.
    movies = spark.createDataFrame(
        [("m1", 1, None), ("m2", None, None)],
        "_id string, num_comments int, comments array<struct<_id:string,name:string,email:string,movie_id:string,text:string,date:timestamp_ntz>>",
    )
    t = datetime.datetime(2019, 1, 1)
    comments = spark.createDataFrame(
        [("c1", "Ann", "a@x", "m1", "hi", t)],
        "_id string, name string, email string, movie_id string, text string, date timestamp_ntz",
    )
    schema = "change_id bigint, op string, comment_id string, movie_id string, name string, email string, text string, date timestamp_ntz, changed_at timestamp_ntz"
    h = datetime.timedelta(hours=1)
    changes = spark.createDataFrame(
        [
            # Listed out of order on purpose: the delete of c1 happens before its re-insert.
            (3, "insert", "c1", "m1", "Ann", "a@x", "again", t + h, t + 2 * h),
            (2, "delete", "c1", "m1", None, None, None, None, t + h),
            (4, "insert", "c2", "nope", "Bob", "b@x", "x", t, t + 3 * h),
            (5, "delete", "c9", "m1", None, None, None, None, t + 3 * h),
            (6, "insert", "c3", "m2", None, "c@x", "", t, t + 4 * h),
        ],
        schema,
    )
    result = apply_changes(movies, comments, changes)
    rows = {r["_id"]: r for r in result.movies.collect()}
    assert rows["m1"]["num_comments"] == 1 and [c["text"] for c in rows["m1"]["comments"]] == ["again"]
    assert rows["m2"]["num_comments"] == 1 and [c["_id"] for c in rows["m2"]["comments"]] == ["c3"]
    report = {r["change_id"]: r["outcome"] for r in result.report.collect()}
    assert report == {2: "deleted", 3: "inserted", 4: "unknown_movie", 5: "not_found", 6: "inserted"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_comments_and_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies, comments = _table(data_dir, "movies"), _table(data_dir, "movie_comments")
    distinct = {}
    for c in comments:
        distinct.setdefault(c["_id"], c)
    per_movie = {}
    for c in distinct.values():
        per_movie.setdefault(c["movie_id"], []).append(c)
    expected = sorted(((m["_id"], tuple(_newest(per_movie.get(m["_id"], [])))) for m in movies), key=repr)
    got = sorted(((r["_id"], tuple(tuple(c[f] for f in FIELDS) for c in r["comments"])) for r in catalogue.latest_comments_per_movie(spark, data_dir).collect()), key=repr)
    assert got == expected
    busiest = max(per_movie, key=lambda k: (len(per_movie[k]), [-ord(ch) for ch in k]))
    history = catalogue.movie_comment_history(spark, data_dir, busiest).orderBy("position").collect()
    assert [r["_id"] for r in history] == [c[0] for c in _newest(per_movie[busiest], 10**9)]
    assert [r["position"] for r in history] == list(range(1, len(history) + 1))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconcile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies, comments = _table(data_dir, "movies"), _table(data_dir, "movie_comments")
    distinct = {}
    for c in comments:
        distinct.setdefault(c["_id"], c)
    per_movie = {}
    for c in distinct.values():
        per_movie.setdefault(c["movie_id"], []).append(c)
    expected = []
    for m in movies:
        mine = per_movie.get(m["_id"], [])
        stored = [tuple(c[f] for f in FIELDS) for c in (m["comments"] or [])]
        ok = stored == _newest(mine)
        if m["num_comments"] is None or m["num_comments"] != len(mine) or not ok:
            expected.append((m["_id"], m["num_comments"], len(mine), ok))
    got = spark_rows(catalogue.reconcile_comment_counters(spark, data_dir))
    assert got == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_users(spark, request, folder, store):
    data_dir = request.getfixturevalue(folder)
    users = _table(data_dir, "site_users")
    first = {}
    for u in sorted(users, key=lambda u: (u["registered_at"], u["_id"])):
        first.setdefault(u["email"], u["_id"])
    expected = sorted(((u["_id"], u["email"], first[u["email"]] == u["_id"], first[u["email"]]) for u in users), key=repr)
    assert spark_rows(catalogue.register_users(spark, data_dir, store)) == expected
    # The same requests again accept nothing new.
    assert spark_rows(catalogue.register_users(spark, data_dir, store)) == expected
    from tidewire.sources.tables import read_published

    assert read_published(spark, f"{store}/users/table").count() == len(first)


def test_derive_comment_ids(spark, odd):
    changes = [c for c in _table(odd, "comment_changes") if c["op"] == "insert"]
    epoch = datetime.datetime(1970, 1, 1)
    expected = []
    for c in changes:
        if c["name"] is None or c["date"] is None or c["movie_id"] is None:
            derived = None
        else:
            delta = c["date"] - epoch
            micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
            derived = f"{c['movie_id']}-{c['name']}-{micros // 1_000_000}.{micros % 1_000_000:06d}"
        expected.append((c["change_id"], derived))
    assert spark_rows(catalogue.derive_comment_ids(spark, odd)) == sorted(expected, key=repr)


def test_many_changes_to_one_comment(spark):
    n = 100_000
    movies = spark.createDataFrame([("m", 0, [])], "_id string, num_comments int, comments array<struct<_id:string,name:string,email:string,movie_id:string,text:string,date:timestamp_ntz>>")
    comments = spark.createDataFrame([], "_id string, name string, email string, movie_id string, text string, date timestamp_ntz")
    changes = spark.range(n).selectExpr(
        "id AS change_id", "IF(id % 2 = 0, 'insert', 'delete') AS op", "'c' AS comment_id", "'m' AS movie_id", "'n' AS name", "'e' AS email",
        "string(id) AS text", "timestamp_ntz '2019-01-01' AS date", "timestamp_ntz '2019-01-01' AS changed_at",
    )
    result = apply_changes(movies, comments, changes)
    outcomes = {r["outcome"]: r["count"] for r in result.report.groupBy("outcome").count().collect()}
    assert outcomes == {"inserted": n // 2, "deleted": n // 2}
    last = apply_changes(movies, comments, changes.where(f"change_id < {n - 1}"))
    assert [r["text"] for r in last.comments.collect()] == [str(n - 2)]
