"""Events stored by id, and lookups and outlines read from files."""

import json

from conftest import spark_rows
from tidewire.plans import news
from tidewire.sources.tables import read_bucketed


def exchanged_scans(plan):
    """The tables whose rows move before they are joined: scans below an exchange with no join between."""
    moved, stack = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        stack = [(d, name) for d, name in stack if d < depth]
        name = line.lstrip(" :+-*()0123456789").split(" ")[0]
        stack.append((depth, name))
        if name == "FileScan":
            above = [n for _, n in reversed(stack[:-1])]
            if "Exchange" in above[: next((i for i, n in enumerate(above) if "Join" in n), len(above))]:
                moved.append(line)
    return moved


def test_joins_leave_events_stored_by_id_in_place(spark, sf001, store):
    questions = [news.article_volume_rows, news.actor_event_index_rows, news.actor_tone_count_rows, news.divisiveness_rows, news.relation_score_rows]
    before = [spark_rows(rows(spark, sf001, store=store)) for rows in questions]
    news.store_events_by_id(spark, sf001, store=store)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for rows, expected in zip(questions, before):
            df = rows(spark, sf001, store=store)
            moved = exchanged_scans(df._jdf.queryExecution().executedPlan().toString())
            assert moved and not [scan for scan in moved if "bucketed_" in scan]
            assert spark_rows(df) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_later_session_finds_the_buckets(spark, sf001, store):
    stored = news.store_events_by_id(spark, sf001, buckets=4, store=store)
    rows, files = stored.count(), len(stored.inputFiles())
    spark.sql("SHOW TABLES").where("tableName LIKE 'bucketed_%'").select("tableName").collect()
    for name in [r["tableName"] for r in spark.sql("SHOW TABLES").collect() if r["tableName"].startswith("bucketed_")]:
        spark.sql(f"DROP TABLE {name}")  # the files of an external table stay
    again = read_bucketed(spark, f"{store}/events_by_id")
    assert again.count() == rows and len(again.inputFiles()) == files == 4
    assert "Bucketed: true" in again.groupBy("EventId").count()._jdf.queryExecution().executedPlan().toString()


def test_reports_read_the_loaded_lookups(spark, sf001, store, tmp_path):
    # Made-up descriptions for the test.
    codes = [r["EventCode"] for r in news.q2_events_for_actor(spark, sf001, "POLICE", store).select("EventCode").distinct().collect()]
    (tmp_path / "codes.csv").write_text("CAMEOEVENTCODE\tEVENTDESCRIPTION\n" + "".join(f"{c}\tabout {c}\n" for c in codes if c))
    place = news.divisiveness_rows(spark, sf001).where("ActionGeo_CountryCode <> ''").first()["ActionGeo_CountryCode"]
    (tmp_path / "countries.csv").write_text(f"FIPS;SHORT_NAME\n{place};Gaul\n")
    news.load_lookup_files(spark, sf001, str(tmp_path / "codes.csv"), str(tmp_path / "countries.csv"), store)
    described = news.q2_events_for_actor(spark, sf001, "POLICE", store).select("EventCode", "EVENTDESCRIPTION").distinct().collect()
    assert all(r["EVENTDESCRIPTION"] == f"about {r['EventCode']}" for r in described if r["EventCode"])
    assert {r["SHORT_NAME"] for r in news.q4_divisiveness_map(spark, sf001, store=store).collect()} == {"Gaul"}
