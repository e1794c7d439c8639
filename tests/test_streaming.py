"""Streaming jobs end equal to their batch versions, over several micro-batches and restarts."""

import datetime
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import spark_rows
from tidewire.plans import catalogue, ingest, news
from tidewire.sources import months
from tidewire.streaming.archives import stream_ingest_archives
from tidewire.sources.tables import read_published
from tidewire.streaming.comments import apply_stream_batch, comment_table, movie_snapshot, stream_comment_changes
from tidewire.streaming.mentions import stream_actor_tone_counts, stream_article_volume


def _split_copy(spark, src_dir, dst, table, parts, key):
    """Writes ``table`` as ``parts`` files in a shuffled order of rows."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    df.repartition(parts, F.xxhash64(key)).write.parquet(f"{dst}/{table}.parquet")


@pytest.fixture
def split_news(spark, odd, tmp_path):
    d = tmp_path / "data"
    d.mkdir()
    _split_copy(spark, odd, str(d), "news_mentions", 4, "MentionIdentifier")
    shutil.copy(f"{odd}/news_events.parquet", d / "news_events.parquet")
    return str(d)


def test_stream_article_volume_equals_batch(spark, split_news, store):
    expected = spark_rows(news.article_volume_rows(spark, split_news))
    assert spark_rows(stream_article_volume(spark, split_news, store, files_per_batch=1)) == expected
    # A restart finds nothing new and counts nothing twice.
    assert spark_rows(stream_article_volume(spark, split_news, store, files_per_batch=1)) == expected


def test_stream_actor_tone_counts_equals_batch(spark, split_news, store):
    expected = spark_rows(news.actor_tone_count_rows(spark, split_news))
    assert spark_rows(stream_actor_tone_counts(spark, split_news, store, files_per_batch=2)) == expected


def test_stream_resumes_with_new_files(spark, odd, tmp_path, store):
    d = tmp_path / "grow"
    d.mkdir()
    mentions = spark.read.parquet(f"{odd}/news_mentions.parquet")
    first, second = mentions.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{d}/news_mentions.parquet/part=a")
    shutil.copy(f"{odd}/news_events.parquet", d / "news_events.parquet")
    stream_article_volume(spark, str(d), store, files_per_batch=1)
    second.write.parquet(f"{d}/news_mentions.parquet/part=b")
    got = spark_rows(stream_article_volume(spark, str(d), store, files_per_batch=1))
    full = tmp_path / "full"
    full.mkdir()
    shutil.copy(f"{odd}/news_mentions.parquet", full / "news_mentions.parquet")
    shutil.copy(f"{odd}/news_events.parquet", full / "news_events.parquet")
    assert got == spark_rows(news.article_volume_rows(spark, str(full)))


def test_stream_comment_changes_equals_batch(spark, odd, tmp_path, store):
    d = tmp_path / "docs"
    d.mkdir()
    # Changes arrive in an order unrelated to their change times.
    _split_copy(spark, odd, str(d), "comment_changes", 3, "comment_id")
    for t in ("movies", "movie_comments"):
        shutil.copy(f"{odd}/{t}.parquet", d / f"{t}.parquet")
    batch = catalogue.apply_comment_changes(spark, odd, f"{store}/batch")
    streamed = stream_comment_changes(spark, str(d), f"{store}/stream", files_per_batch=1)
    assert spark_rows(streamed) == spark_rows(batch)
    table = comment_table(spark, f"{store}/stream/streams/comment_changes", spark.read.parquet(f"{odd}/movie_comments.parquet"))
    assert spark_rows(table) == spark_rows(read_published(spark, f"{store}/batch/comments/all/comments"))


def test_a_batch_of_comment_changes_adds_only_what_it_changes(spark, tmp_path):
    # Movies, commenters and emails below are made up for the test.
    fields = "name string, email string, movie_id string, text string, date timestamp_ntz"
    movies = spark.createDataFrame(
        [(f"m{i}", 1, None) for i in range(50)], f"_id string, num_comments int, comments array<struct<_id:string,{fields.replace(' ', ':').replace(',:', ',')}>>"
    )
    comments = spark.createDataFrame([(f"c{i}", "Ann", "a@x", f"m{i}", "hi", None) for i in range(50)], f"_id string, {fields}")
    schema = f"change_id bigint, op string, comment_id string, {fields}, changed_at timestamp_ntz"
    root, day = str(tmp_path / "changes"), lambda n: datetime.datetime(2019, 1, n)

    def apply(batch_id, *changes):
        rows = [(n, op, comment, "Bob", "b@x", movie, "new", None, day(n)) for n, op, comment, movie in changes]
        apply_stream_batch(spark.createDataFrame(rows, schema), batch_id, movies, comments, root, T.StructType.fromDDL(schema))
        counts = {r["_id"]: r["num_comments"] for r in movie_snapshot(spark, root, movies).where("num_comments <> 1").collect()}
        return counts, spark.read.parquet(f"{root}/movies/batch={batch_id}").select("_id").distinct().count()

    assert apply(0, (5, "insert", "new", "m1")) == ({"m1": 2}, 1)
    assert apply(0, (5, "insert", "new", "m1")) == ({"m1": 2}, 1)  # a replay
    # An earlier insert that arrives late takes the id for another movie, so the first one gets its stored state back.
    assert apply(1, (3, "insert", "new", "m2"), (4, "delete", "c7", "m7")) == ({"m2": 2, "m7": 0}, 3)
    assert movie_snapshot(spark, root, movies).count() == 50
    assert comment_table(spark, root, comments).count() == 50


def test_stream_ingest_archives(spark, sf001, tmp_path, store):
    d = tmp_path / "arch"
    d.mkdir()
    _split_copy(spark, sf001, str(d), "feed_archives", 2, "path")
    status = {r["path"]: r for r in stream_ingest_archives(spark, str(d), store, files_per_batch=1).collect()}
    lines = ingest.archive_lines(spark, sf001).where(~F.col("entry").endswith(".md5"))
    per_path = {r["path"]: r["count"] for r in lines.groupBy("path").count().collect()}
    assert set(status) == set(r["path"] for r in spark.read.parquet(f"{sf001}/feed_archives.parquet").select("path").collect())
    for path, r in status.items():
        assert r["rows_loaded"] + r["rows_rejected"] == per_path.get(path, 0)
        assert r["kind"] == ("mentions" if ".mentions." in path else "events")
    batch_loaded = ingest.ingest_mention_archives(spark, sf001, store=f"{store}/batch").count()
    assert sum(r["rows_loaded"] for r in status.values() if r["kind"] == "mentions") == batch_loaded
    again = {r["path"]: tuple(r) for r in stream_ingest_archives(spark, str(d), store, files_per_batch=1).collect()}
    assert again == {p: tuple(r) for p, r in status.items()}


def test_stream_comment_changes_late_arrivals(spark, odd, tmp_path, store):
    """Changes of the same comments split over batches in reverse time order still end as the batch job."""
    d = tmp_path / "late"
    d.mkdir()
    changes = spark.read.parquet(f"{odd}/comment_changes.parquet")
    cut = changes.approxQuantile("change_id", [0.5], 0.0)[0]
    changes.where(F.col("change_id") > cut).write.parquet(f"{d}/comment_changes.parquet/part=1")
    for t in ("movies", "movie_comments"):
        shutil.copy(f"{odd}/{t}.parquet", d / f"{t}.parquet")
    stream_comment_changes(spark, str(d), f"{store}/stream", files_per_batch=1)
    changes.where(F.col("change_id") <= cut).write.parquet(f"{d}/comment_changes.parquet/part=2")
    streamed = stream_comment_changes(spark, str(d), f"{store}/stream", files_per_batch=1)
    batch = catalogue.apply_comment_changes(spark, odd, f"{store}/batch")
    assert spark_rows(streamed) == spark_rows(batch)


def test_archives_that_both_jobs_load_stand_once(spark, sf001, tmp_path, store):
    d = tmp_path / "arch"
    d.mkdir()
    _split_copy(spark, sf001, str(d), "feed_archives", 3, "path")
    jobs = {"events": ingest.ingest_event_archives, "mentions": ingest.ingest_mention_archives}
    expected = {kind: spark_rows(job(spark, sf001, store=f"{store}/alone")) for kind, job in jobs.items()}

    def stored(folder):
        schemas = {kind: job(spark, sf001, store=f"{store}/alone").schema for kind, job in jobs.items()}
        return {k: spark_rows(months.read_months(spark, f"{folder}/feeds/{ingest.table_of(k)}", s)) for k, s in schemas.items()}

    stream_ingest_archives(spark, str(d), f"{store}/a", files_per_batch=1)
    assert stored(f"{store}/a") == expected
    ingest.ingest_mention_archives(spark, sf001, store=f"{store}/a")
    assert stored(f"{store}/a") == expected
    ingest.ingest_mention_archives(spark, sf001, store=f"{store}/b")
    stream_ingest_archives(spark, str(d), f"{store}/b", files_per_batch=2)
    assert stored(f"{store}/b") == expected
