"""Held-out accuracy of the quality classifier and the language filters, and odd rows."""

import random

import numpy as np
import pytest

from tidewire.llm import language, quality

WORDS = {
    "en": "the of and that with from this which river house morning answer between".split(),
    "de": "der die und nicht mit eine über haus morgen antwort zwischen schön".split(),
    "fr": "le la et dans avec une être maison matin réponse entre rivière".split(),
}


def text_of(lang, n):
    return " ".join(random.choices(WORDS[lang], k=n))


def test_quality_on_held_out_documents(spark):
    random.seed(6)
    clean = lambda: text_of("en", random.randint(5, 80)).capitalize() + "."
    spoilt = lambda: "!! ".join(text_of("en", random.randint(5, 80)).upper().split())
    rows = [(i, clean() if i % 3 else spoilt(), "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, "x"), (2000, "", "x"), (5, rows[5][1], "x")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(None, 1), (3, None), (4, 1)], "doc_id bigint, quality int")
    got = quality.quality_scores(docs, labels).collect()
    assert len(got) == 903
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in got)
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert len(unseen) > 100
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in unseen]) > 0.97


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r["score"] for r in quality.quality_scores(docs, none).collect()] == [0.5]
    assert quality.quality_scores(docs.limit(0), none).count() == 0


def test_trees_step_as_their_tests_say():
    rng = np.random.default_rng(7)
    x = rng.random((500, 4)).astype(np.float32)
    trees = quality.fit(x, (x[:, 0] + x[:, 1] > 1).astype(float))
    for row, score in zip(x[:50], trees.score(x[:50])):
        total = trees.base
        for columns, limits, leaves in zip(trees.columns, trees.limits, trees.leaves):
            node = 0
            while node < len(columns):
                node = 2 * node + (2 if row[columns[node]] > limits[node] else 1)
            total += leaves[node - len(columns)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_languages_of_held_out_documents(spark):
    random.seed(8)
    rows = [(i, text_of(lang, random.randint(8, 40)), lang) for i, lang in enumerate(list(WORDS) * 150)]
    odd = [(None, "der die und", None), (1000, None, "en"), (1001, "12 -- !", "en"), (1002, "", "en"), (1003, "der " * 300_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language.languages(docs, language.learn_filters(docs.where(~language.held_out()))).collect()}
    assert [got[i]["lang_pred"] for i in (None, 1000, 1001, 1002, 1003)] == ["de", "und", "und", "und", "de"]
    unseen = [i for i, _, _ in rows if got[i]["held_out"]]
    assert len(unseen) > 60
    assert np.mean([got[i]["lang_pred"] == rows[i][2] for i in unseen]) > 0.97


def test_filters_hold_more_than_64_languages():
    grams = {f"l{i:03}": np.arange(i * 50, i * 50 + 50, dtype=np.uint32) * 65537 for i in range(130)}
    filters = language.LanguageFilters.of(grams)
    assert filters.masks.shape[0] == 3
    first, second = language._slots(grams["l129"])
    assert filters._members(filters.masks[:, first] & filters.masks[:, second], 129).all()


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    filters = language.learn_filters(none)
    assert filters.predict("some text") == ("und", 0.0)
    assert language.languages(none, filters).count() == 0
