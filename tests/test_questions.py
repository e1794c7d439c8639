"""The five news questions and the enrichment, checked against SQL in the original jobs' shape."""

import pytest

from conftest import assert_same_rows, duck, spark_rows, sql_rows
from tidewire.plans import load_sql, news

CASES = [
    ("article_volume", news.article_volume_rows),
    ("actor_event_index", news.actor_event_index_rows),
    ("actor_tone_counts", news.actor_tone_count_rows),
    ("actor_tone_counts_one_sided", news.q3_actor_tone_counts_one_sided),
    ("divisiveness", news.divisiveness_rows),
    ("relation_scores", news.relation_score_rows),
    ("mention_counts", news.q1_mention_counts),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0] for c in CASES])
def test_question_matches_sql(spark, request, folder, sql_name, job):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    got = spark_rows(df)
    expected = sql_rows(duck(data_dir), load_sql(sql_name), df.columns)
    assert got, "expected some rows"
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enriched_rows_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = news.enriched_rows(spark, data_dir)
    assert len(df.columns) == 43 and len(set(df.columns)) == 43
    assert_same_rows(spark_rows(df), sql_rows(duck(data_dir), load_sql("enriched_mentions"), df.columns))


def test_published_questions_equal_computed(spark, sf001, store):
    counts = {r["name"]: r["rows"] for r in news.publish_all_questions(spark, sf001, store).collect()}
    assert set(counts) == set(news.QUESTION_NAMES)
    assert counts["q1_article_volume"] == news.article_volume_rows(spark, sf001).count()
    assert counts["q3_actor_tone_counts"] == news.actor_tone_count_rows(spark, sf001).count()
    # Publishing again replaces, never appends.
    again = {r["name"]: r["rows"] for r in news.publish_all_questions(spark, sf001, store).collect()}
    assert again == counts
    assert news.q4_divisiveness(spark, sf001, store).count() == counts["q4_divisiveness"]
