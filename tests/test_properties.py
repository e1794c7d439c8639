"""Property test: the five questions on generated mention and event tables equal the fan-out SQL.

The generated rows are made up for the test.  They include a hot event, ids in
both feeds, repeated rows, null and sentinel text keys, null and zero tones.
"""

import datetime

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows, spark_rows, sql_rows
from tidewire.operators import questions as Q
from tidewire.operators.mentions import EVENT_COLUMNS, weighted_enrichment
from tidewire.plans import load_sql

MENTION_SCHEMA = (
    "GlobalEventID bigint, EventTimeDate date, MentionType int, MentionTimeDate date, MentionSourceName string, "
    "MentionDocTone double, MentionDocTranslationInfo string, feed string"
)
TYPES = {
    "Day": "int", "MonthYear": "int", "Year": "int", "QuadClass": "int", "NumMentions": "int", "NumSources": "int",
    "GoldsteinScale": "double", "AvgTone": "double", "DATEADDED": "date",
    "Actor1Geo_Lat": "double", "Actor1Geo_Long": "double", "Actor2Geo_Lat": "double", "Actor2Geo_Long": "double",
    "ActionGeo_Lat": "double", "ActionGeo_Long": "double",
}
EVENT_SCHEMA = "EventId bigint, " + ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in EVENT_COLUMNS)

ids = st.sampled_from([1, 2, 3, 4, 5, 99])
dates = st.dates(datetime.date(2017, 11, 1), datetime.date(2019, 1, 31))
codes = st.sampled_from([None, "", "null", "AB", "CD", "EF"])
infos = st.sampled_from([None, "", "fra", "srclc:fra;eng:x", "srclc:SPA ; eng", "srclc:deu"])

mention = st.tuples(ids, dates, dates, st.sampled_from(["eng", "translation"]), infos, st.sampled_from([None, 0.0, -1.5, 2.0]))
event = st.tuples(
    ids,
    st.sampled_from([2017, 2018, 2019]),
    codes,
    codes,
    codes,
    st.sampled_from([None, 0.0, -2.5, 3.0]),
    st.sampled_from([None, -4.0, 0.0, 1.5, 7.0]),
    st.sampled_from([None, 1, 3, 10]),
    st.sampled_from(["X", "Y", "X "]),
)


def _tables(mentions, events):
    m = [
        (eid, et, 1, mt, "src", tone, info if feed == "translation" else None, feed)
        for eid, et, mt, feed, info, tone in mentions
    ]
    e = []
    for eid, year, loc, a1, a2, tone, gold, nm, name in events:
        r = {c: None for c in EVENT_COLUMNS}
        r.update(
            EventId=eid, Year=year, MonthYear=year * 100 + (eid % 12) + 1, ActionGeo_CountryCode=loc,
            Actor1Geo_CountryCode=a1, Actor2Geo_CountryCode=a2, Actor1Code=a1, AvgTone=tone, GoldsteinScale=gold,
            NumMentions=nm, Actor1Name=name, Actor2Name="Z", EventCode="010", QuadClass=1, SOURCEURL="u",
        )
        e.append(tuple(r[c] for c in ["EventId", *EVENT_COLUMNS]))
    return m, e


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(mention, min_size=1, max_size=40).map(lambda xs: xs + [xs[0]] * 5),
    st.lists(event, min_size=1, max_size=12),
)
def test_questions_equal_fan_out_sql(spark, mentions, events):
    m, e = _tables(mentions, events)
    sm = spark.createDataFrame(m, MENTION_SCHEMA)
    se = spark.createDataFrame(e, EVENT_SCHEMA)
    con = duckdb.connect()
    con.register("news_mentions", sm.toArrow())
    con.register("news_events", se.toArrow())
    weighted = weighted_enrichment(sm, se).cache()
    checks = {
        "article_volume": Q.article_volume(weighted),
        "actor_event_index": Q.actor_event_index(weighted),
        "actor_tone_counts": Q.actor_tone_counts(weighted),
        "actor_tone_counts_one_sided": Q.actor_tone_counts(weighted, keep_one_sided=True),
        "divisiveness": Q.divisiveness(weighted),
        "relation_scores": Q.relation_scores(weighted),
        "mention_counts": Q.mention_counts(sm, se),
    }
    for name, df in checks.items():
        assert_same_rows(spark_rows(df), sql_rows(con, load_sql(name), df.columns))
    weighted.unpersist()
