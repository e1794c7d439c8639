"""Column expressions and small operators on rows built in the test."""

import datetime

from pyspark.sql import functions as F

from tidewire.functions.documents import comment_date_text, epoch_seconds_text, split_list, word_tokens
from tidewire.functions.news import article_language, compact_date, date_from_parts, source_language, to_flag
from tidewire.operators.movies import where_element


def test_source_language(spark):
    rows = [("srclc:fra;eng:mt-fra 3.2",), ("fra",), ("",), (None,), ("srclc: POR ; eng:x",), ("srclc:spa",), ("a:b:c",)]
    df = spark.createDataFrame(rows, "info string")
    got = [r[0] for r in df.select(source_language("info")).collect()]
    assert got == ["fra", None, None, None, " POR ", "spa", "b"]
    feeds = spark.createDataFrame([("eng", None), ("translation", "srclc:deu;x")], "feed string, info string")
    assert [r[0] for r in feeds.select(article_language("feed", "info")).collect()] == ["eng", "deu"]


def test_dates_and_flags(spark):
    df = spark.createDataFrame(
        [("20180105183000", "1", 2018, 2, 30), ("2018010518300", "0", 2018, 2, 28), ("x0180105183000", None, 2020, 2, 29)],
        "d string, f string, y int, m int, day int",
    )
    rows = df.select(compact_date("d"), to_flag("f"), date_from_parts("y", "m", "day")).collect()
    assert rows[0][0] == datetime.date(2018, 1, 5) and rows[1][0] is None and rows[2][0] is None
    assert [r[1] for r in rows] == [True, False, False]
    assert [r[2] for r in rows] == [None, datetime.date(2018, 2, 28), datetime.date(2020, 2, 29)]


def test_document_functions(spark):
    df = spark.createDataFrame(
        [("A, B, C", datetime.datetime(2019, 1, 2, 10, 20, 19, 5)), ("", datetime.datetime(1969, 12, 31, 23, 59, 59)), (None, None)],
        "s string, t timestamp_ntz",
    )
    rows = df.select(split_list("s"), epoch_seconds_text("t"), comment_date_text("t")).collect()
    assert rows[0][0] == ["A", "B", "C"] and rows[1][0] == [""] and rows[2][0] is None
    assert rows[0][1] == "1546424419.000005" and rows[1][1] == "-1.000000" and rows[2][1] is None
    assert rows[0][2] == "Wednesday, 01/02/19"
    tokens = spark.createDataFrame([("L'Été, 2019 – ÇA!",)], "t string").select(word_tokens("t")).first()[0]
    assert tokens == ["l", "été", "2019", "ça"]


def test_number_rows_matches_sorted_positions(spark):
    from tidewire.operators.ordering import number_rows

    rows = [(i % 7, f"k{i:03d}") for i in range(200)] + [(None, "z")]
    df = spark.createDataFrame(rows, "v int, k string")
    numbered = number_rows(df, [F.desc("v"), F.asc("k")], partitions=5)
    got = [(r["position"], r["k"]) for r in numbered.collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert sorted(got) == [(i + 1, r[1]) for i, r in enumerate(expected)]


def test_equality_and_presence(spark):
    from tidewire.operators.movies import where_equal, where_present

    # Made-up trip rows for the test; the field name has a space, as in the trip logs.
    trips = spark.createDataFrame([(1, 7, "x"), (1, 8, "null"), (2, 7, None)], "`start station id` int, bikeid int, tag string")
    assert where_equal(trips, {"start station id": 1, "bikeid": 7}).count() == 1
    assert where_present(trips, "tag", ["null"]).count() == 1


def test_salted_join_equals_plain_join(spark):
    from tidewire.operators.skew import salted_join

    # Made-up rows for the test: key 1 is hot, key 3 has no partner, key 2 has two partners.
    large = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 100), (2, 100), (3, 7), (None, 8)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (4, "d")], "k int, w string")
    for how in ("left", "inner"):
        salted = salted_join(large, small, "k", how, hot_rows=10, salts=4)
        plain = large.join(small, "k", how)
        assert sorted(map(tuple, salted.select("k", "v", "w").collect()), key=repr) == sorted(
            map(tuple, plain.select("k", "v", "w").collect()), key=repr
        )


def test_enrichment_with_low_hot_threshold_is_unchanged(spark, odd):
    from tidewire.operators.mentions import enrich_mentions

    m = spark.read.parquet(f"{odd}/news_mentions.parquet")
    e = spark.read.parquet(f"{odd}/news_events.parquet")
    salted = enrich_mentions(m, e, hot_rows=5, salts=8)
    plain = enrich_mentions(m, e, hot_rows=10**12)
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
