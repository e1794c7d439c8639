"""Physical plans: pushed filters, pruned scans, map-side aggregation, group limits, no Python in the hot path."""

import contextlib
import io

import pytest

from tidewire.operators.comments import current_comments, latest_per_parent
from tidewire.plans import catalogue, ingest, news

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


QUESTION_JOBS = [
    news.article_volume_rows,
    news.actor_event_index_rows,
    news.actor_tone_count_rows,
    news.divisiveness_rows,
    news.relation_score_rows,
    news.q1_mention_counts,
]


@pytest.mark.parametrize("job", QUESTION_JOBS, ids=lambda j: j.__name__)
def test_question_plans_prune_and_push(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "GreaterThanOrEqual(EventTimeDate,2018-01-01)" in text
    assert "GreaterThanOrEqual(Year,2018)" in text
    mention_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema") and "GlobalEventID" in line)
    assert "MentionIdentifier" not in mention_schema and "Extras" not in mention_schema
    assert text.count("HashAggregate") >= 2


def test_weighted_join_sees_collapsed_mentions(spark, sf001):
    text = plan(news.article_volume_rows(spark, sf001))
    # The mention side is aggregated (partial and final) before it meets the events.
    head, _, _ = text.partition("Join")
    assert head.count("HashAggregate") >= 2


@pytest.mark.parametrize("job", [news.divisiveness_rows, news.relation_score_rows, news.bucket_distribution], ids=lambda j: j.__name__)
def test_mentions_move_once_before_the_join(spark, sf001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The tree is printed from the result down: below the join, one exchange for each side.
    tree = text.partition("== Initial Plan ==")[2] or text
    below = tree[tree.index("Join") :].partition("\n\n")[0]
    assert below.count("Exchange") == 2


def test_newest_comments_use_group_limit(spark, sf001):
    comments = current_comments(spark.read.parquet(f"{sf001}/movie_comments.parquet"))
    text = plan(latest_per_parent(comments))
    assert "WindowGroupLimit" in text


def test_top_actors_use_group_limit(spark, sf001):
    text = plan(news.q3_top_actors(spark, sf001))
    assert "WindowGroupLimit" in text


def test_archive_month_reaches_the_scan(spark, sf001):
    text = plan(ingest.archives_of_kind(ingest.feed_archives(spark, sf001), "events", 201901))
    assert "StringContains(path,201901)" in text
    assert "StringEndsWith(path,.export.CSV.zip)" in text


def test_lookups_are_broadcast(spark, sf001):
    text = plan(news.q1_daily_series(spark, sf001, "eng", "XX"))
    assert "BroadcastExchange" in text


@pytest.mark.parametrize(
    "job",
    [catalogue.latest_comments_per_movie, catalogue.reconcile_comment_counters, catalogue.rated_movie_bands, catalogue.list_genres],
    ids=lambda j: j.__name__,
)
def test_catalogue_plans_stay_in_the_jvm(spark, sf001, job):
    assert not any(node in plan(job(spark, sf001)) for node in PYTHON_NODES)


def test_search_stays_in_the_jvm(spark, sf001):
    from tidewire.operators.movies import relevance

    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    text = plan(relevance(movies, "the night"))
    assert not any(node in text for node in PYTHON_NODES)
