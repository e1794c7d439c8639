"""Searches with phrases and excluded words, against plain Python."""

import random
import re

from tidewire.operators.searches import run_searches

# Titles, names and searches are made up for the test.
WORDS = ["red", "river", "the", "old", "man", "sea", "été", "42", "blue"]


def tokens(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


def brute(query, genre, movies):
    """(movie, score) for every movie that the search finds."""
    parts = query.split('"')
    phrases = [tokens(p) for p in parts[1::2]]
    words = [w for part in parts[::2] for w in part.split()]
    excluded = {t for w in words if w.startswith("-") for t in tokens(w)}
    terms = {t for w in words if not w.startswith("-") for t in tokens(w)} | {t for p in phrases for t in p}
    found = []
    for key, title, cast, directors, genres in movies:
        names = [tokens(v) for v in [title, *(cast or []), *(directors or [])]]
        fields = [tokens(title), tokens(" ".join(cast or [])), tokens(" ".join(directors or []))]
        flat = {t for f in fields for t in f}
        stands = all(any(p == n[i : i + len(p)] for n in names for i in range(len(n) - len(p) + 1)) for p in phrases if p)
        if flat & terms and stands and not flat & excluded and (genre is None or genre in (genres or [])):
            found.append((key, sum(sum(t in terms for t in f) / len(f) for f in fields if f)))
    return found


def test_searches_match_a_plain_walk(spark):
    random.seed(9)
    name = lambda: " ".join(random.choices(WORDS, k=random.randint(1, 4))).title()
    some = lambda: random.choice([None, [], [name()], [name(), name(), name()]])
    movies = [(f"m{i:03}", name(), some(), some(), random.choice([None, ["Drama"], ["Drama", "War"]])) for i in range(150)]
    queries = ["red river", '"red river"', "river -sea", '"the old" man -"blue" -42', '"old man', '""', "-red", "  ", 'THE-OLD "é"', '"man the" "red"', "-red-river the", "été"]
    queries += [" ".join(random.choice(['"{} {}"', "-{}", "{}", "{}-{}"]).format(*random.choices(WORDS, k=2)) for _ in range(3)) for _ in range(60)]
    searches = [(i, q, random.choice([None, "War"])) for i, q in enumerate(queries)]
    found = run_searches(
        spark.createDataFrame(searches, "search_id bigint, query string, genre string"),
        spark.createDataFrame(movies, "_id string, title string, cast array<string>, directors array<string>, genres array<string>"),
    ).collect()
    got = sorted((r["search_id"], r["position"], r["_id"], round(r["score"], 6)) for r in found)
    expected = []
    for i, query, genre in searches:
        ranked = sorted(brute(query, genre, movies), key=lambda m: (-round(m[1], 9), m[0]))
        expected += [(i, n, key, round(score, 6)) for n, (key, score) in enumerate(ranked, start=1)]
    assert got == sorted(expected)
