"""Influence of actors, checked against the exact solution of its equations."""

import numpy as np
import pytest

from tidewire.operators.network import actor_influence, actor_links
from tidewire.plans import news

COLUMNS = "EventId bigint, Actor1Code string, Actor2Code string"


def exact(rows):
    """(actor, events_from, events_on, influence) of (EventId, Actor1Code, Actor2Code) rows, by solving the linear system."""
    links = {r for r in rows if not {r[1], r[2]} & {None, "", "null"} and r[1] != r[2]}
    names = sorted({a for r in links for a in r[1:]})
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    w = np.zeros((n, n))
    for _, a, b in links:
        w[at[a], at[b]] += 1
    sent = w.sum(axis=1)
    moves = np.where(sent[:, None] > 0, w / np.maximum(sent, 1)[:, None], 1 / n)
    influence = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
    return {a: (int(sent[i]), int(w[:, i].sum()), influence[i]) for a, i in at.items()}


def assert_exact(df, rows):
    got, expected = {r["actor"]: tuple(r)[1:] for r in df.collect()}, exact(rows)
    assert df.columns == ["actor", "events_from", "events_on", "influence"]
    assert {a: v[:2] for a, v in got.items()} == {a: v[:2] for a, v in expected.items()}
    for actor, values in got.items():
        assert values[2] == pytest.approx(expected[actor][2], rel=1e-4)
    assert sum(v[2] for v in got.values()) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_influence_solves_its_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = spark.read.parquet(f"{data_dir}/news_events.parquet").select("EventId", "Actor1Code", "Actor2Code")
    assert_exact(news.actor_influence(spark, data_dir), [tuple(r) for r in events.collect()])


@pytest.mark.parametrize(
    "pairs",
    [
        [("A", "B")],  # one end without targets
        [("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")],  # two closed circles
        [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("E", "A"), ("F", "A")],  # a long circle
        [(f"N{i}", "HUB") for i in range(50)] + [("HUB", "N1")],  # everybody acts on one
    ],
)
def test_influence_in_odd_networks(spark, pairs):
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    assert_exact(actor_influence(spark.createDataFrame(rows, COLUMNS)), rows)


def test_repeats_and_missing_actors_are_no_links(spark):
    rows = [(1, "A", "B"), (1, "A", "B"), (1, "A", "C"), (2, "A", "B"), (3, "A", "A"), (4, None, "B"), (5, "", "B"), (6, "A", "null"), (7, "a", "B")]
    links = actor_links(spark.createDataFrame(rows, COLUMNS))
    assert {tuple(r) for r in links.collect()} == {("A", "B", 2), ("A", "C", 1), ("a", "B", 1)}


def test_no_links_no_actors(spark):
    assert actor_influence(spark.createDataFrame([(1, "A", None)], COLUMNS)).collect() == []
