"""Saved searches over the movie catalogue, with phrases and excluded words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.documents import word_tokens
from tidewire.operators.ordering import number_rows

FIELDS = ("title", "cast", "directors")


def parsed_query(query: Column) -> dict[str, Column]:
    """What a search text asks for: ``terms``, ``phrases`` and ``excluded``.

    Text in double quotes is a phrase (an unclosed one runs to the end); other
    words are terms, or exclusions with a ``-`` before them.  A phrase's words are
    terms too.  Phrases come as :func:`spelled` has them, those without words left out.
    """
    segments = F.split(query, '"', -1)
    quoted = F.filter(segments, lambda _, i: i % 2 == 1)
    plain = F.flatten(F.transform(F.filter(segments, lambda _, i: i % 2 == 0), lambda s: F.split(s, r"[\s\p{Z}]+")))
    excluded = F.filter(plain, lambda word: word.startswith("-"))
    wanted = F.concat(F.filter(plain, lambda word: ~word.startswith("-")), quoted)
    return {
        "terms": F.array_distinct(F.flatten(F.transform(wanted, word_tokens))),
        "phrases": F.filter(F.transform(quoted, spelled), lambda phrase: phrase != "  "),
        "excluded": F.array_distinct(F.flatten(F.transform(excluded, word_tokens))),
    }


def spelled(text: Column) -> Column:
    """The tokens of ``text`` with a blank before and after each, so that a phrase is found as a part of it."""
    return F.concat(F.lit(" "), F.array_join(word_tokens(text), " "), F.lit(" "))


def field_tokens(movies: DataFrame) -> DataFrame:
    """(token, _id, share): how much of a movie's title, cast and directors each token makes up, added up."""
    is_list = {name: kind.startswith("array") for name, kind in movies.dtypes}
    fields = [F.array_join(name, " ") if is_list[name] else F.col(name) for name in FIELDS]
    listed = movies.select("_id", F.explode(F.array(*[word_tokens(field) for field in fields])).alias("tokens"))
    each = listed.select("_id", F.explode("tokens").alias("token"), (1 / F.size("tokens")).alias("share"))
    return each.groupBy("token", "_id").agg(F.sum("share").alias("share"))


def run_searches(searches: DataFrame, movies: DataFrame) -> DataFrame:
    """Every movie that each of ``searches`` (search_id, query, genre) finds, numbered by relevance.

    A movie is found if its title, cast or directors hold a term, every phrase
    stands in the title or in one name, no excluded word occurs, and it has the
    genre, if one is given.  The score is, summed over the three fields, the share
    of tokens that are terms; equal scores (to nine digits) are in the order of
    ``_id``.  All searches meet the catalogue in one join by token.
    """
    asked = searches.select("search_id", "genre", *[c.alias(name) for name, c in parsed_query(F.col("query")).items()])
    by_term = asked.select("search_id", F.explode("terms").alias("token"))
    scored = by_term.join(field_tokens(movies), "token").groupBy("search_id", "_id").agg(F.sum("share").alias("score"))

    values = F.concat(F.array("title"), F.coalesce("cast", F.array()), F.coalesce("directors", F.array()))
    catalogue = movies.select("_id", "title", "genres", F.transform(values, spelled).alias("values"))
    conditions = asked.select("search_id", "genre", "phrases", "excluded")
    stands = lambda text: F.exists("values", lambda value: value.contains(text))
    found = (
        scored.join(conditions, "search_id")
        .join(catalogue, "_id")
        .where(F.col("genre").isNull() | F.coalesce(F.array_contains("genres", F.col("genre")), F.lit(False)))
        .where(F.forall("phrases", stands) & ~F.exists("excluded", lambda word: stands(F.concat(F.lit(" "), word, F.lit(" ")))))
        .select("search_id", "_id", "title", "score")
    )
    # A common word finds a large part of the catalogue, so rows are numbered across tasks.
    numbered = number_rows(found, [F.asc("search_id"), F.round("score", 9).desc(), F.asc("_id")])
    first = numbered.groupBy("search_id").agg(F.min("position").alias("first"))
    return numbered.join(first, "search_id").select("search_id", (F.col("position") - F.col("first") + 1).alias("position"), "_id", "title", "score")
