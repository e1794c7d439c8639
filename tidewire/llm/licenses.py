"""License notices in texts, by an exact set-similarity join with known notices.

Tokens are ordered by how many documents of the corpus have them, rarest first.
A block that holds a required share of a notice's tokens must share one of the
notice's rarest ones (prefix filter) and have enough tokens itself (length filter), or it isn't compared.
What then is left after the first shared token must be enough, too (positional filter).  Blocks are overlapping runs of
words, a little longer than the notice, wherever lines end.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.session import input_table

# Phrases that always count, and the labels they stand for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices by which works state their license, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under the creative commons attribution 4 0 international license": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "spdx license identifier apache 2 0": "apache-2.0",
    "spdx license identifier mit": "mit",
    "spdx license identifier bsd 3 clause": "bsd",
    "spdx license identifier gpl 3 0": "gpl-3.0",
    "spdx license identifier mpl 2 0": "mpl-2.0",
}
CONTAINMENT = 0.8
# The words without which a text states another license, or none.
NAMES = {
    "apache-2.0": ["apache", "2"],
    "mit": ["mit"],
    "gpl-3.0": ["gnu", "gpl", "3"],
    "gpl": ["program", "gnu"],
    "lgpl": ["library", "lesser"],
    "isc": ["fee"],
    "bsd": ["bsd"],
    "unlicense": ["unencumbered"],
    "cc-by-nc-4.0": ["nc", "4"],
    "cc-by-4.0": ["attribution", "4"],
    "mpl-2.0": ["mozilla", "mpl", "2"],
}
# So many other words may stand between those of a notice.
SPARE_WORDS = 4

VOCABULARY = sorted({token for notice in NOTICES for token in notice.split()})
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in lower case: ASCII letters and digits and all other characters."""
    return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda word: word != "")


def token_order(docs: DataFrame) -> list[str]:
    """The notices' tokens, those in the fewest documents first."""
    known = F.array_intersect(F.lit(VOCABULARY), words(F.col("text")))
    counts = {r["token"]: r["count"] for r in docs.select(F.explode(known).alias("token")).groupBy("token").count().collect()}
    return sorted(VOCABULARY, key=lambda token: (counts.get(token, 0), token))


def _notices(order: list[str]) -> Column:
    """The notices as an array: label, tokens and prefix in the given order, how many and which tokens a block needs, its length."""
    rows = []
    for notice, label in NOTICES.items():
        tokens = sorted(set(notice.split()), key=order.index)
        needed = math.ceil(CONTAINMENT * len(tokens))
        fields = {"label": label, "tokens": tokens, "prefix": tokens[: len(tokens) - needed + 1], "needed": needed}
        fields["length"] = len(notice.split()) + SPARE_WORDS
        names = [name for name in NAMES.get(label, []) if name in tokens]
        rows.append(F.struct(*[F.lit(value).alias(name) for name, value in fields.items()], F.lit(names).cast("array<string>").alias("names")))
    return F.array(*rows)


def _matches(order: list[str]) -> Column:
    """(label, containment) for each notice that a block of column ``words`` meets, by the closest block."""
    known = F.filter(
        F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("place"))), lambda k: k["word"].isin(VOCABULARY)
    )

    def candidate(notice: Column, block: Column) -> Column:
        first = F.get(F.array_intersect(notice["prefix"], block), F.lit(0))
        left = lambda tokens: F.size(tokens) - F.array_position(tokens, first) + 1
        return (
            (F.size(block) >= notice["needed"])
            & first.isNotNull()
            & (F.least(left(notice["tokens"]), left(block)) >= notice["needed"])
            & (F.size(F.array_except(notice["names"], block)) == 0)
        )

    def closest(notice: Column, known: Column) -> Column:
        """The largest containment of a block; each begins with a token of the notice."""

        def block(own: Column, start: Column, n: Column) -> Column:
            near = F.filter(F.slice(own, n + 1, notice["length"]), lambda k: k["place"] < start["place"] + notice["length"])
            return F.transform(near, lambda k: k["word"])

        def worth_comparing(block: Column) -> Column:
            return (F.size(block) >= notice["needed"]) & F.arrays_overlap(notice["prefix"], block)

        own = F.filter(known, lambda k: F.array_contains(notice["tokens"], k["word"]))
        # An array of one array gives it a name, so that it is computed once.
        blocks = F.flatten(F.transform(F.array(own), lambda own: F.transform(own, lambda start, n: block(own, start, n))))
        blocks = F.transform(F.filter(blocks, worth_comparing), lambda b: F.array_intersect(notice["tokens"], b))
        met = F.filter(blocks, lambda b: candidate(notice, b))
        return F.array_max(F.transform(met, lambda b: F.size(b) / F.size(notice["tokens"])))

    # No block can pass if the whole text doesn't.
    possible = F.filter(_notices(order), lambda notice: candidate(notice, F.array_intersect(notice["tokens"], F.col("words"))))
    compared = F.flatten(
        F.transform(
            F.array(known),
            lambda known: F.transform(
                possible, lambda notice: F.struct(notice["label"].alias("label"), closest(notice, known).alias("containment"))
            ),
        )
    )
    return F.filter(compared, lambda m: m["containment"] >= CONTAINMENT)


def _places(phrase: str) -> Column:
    """The positions in column ``words`` at which ``phrase`` begins."""
    parts = phrase.split()
    last = F.size("words") - len(parts)
    here = lambda i: reduce(and_, [F.get("words", i + n) == part for n, part in enumerate(parts)])
    found = F.filter(F.sequence(F.lit(0), last), here)
    return F.when((last >= 0) & F.array_contains("words", parts[0]), found).otherwise(F.expr("cast(array() as array<int>)"))


def license_notices(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, phrases and notices of each row of ``docs`` (doc_id, text).

    ``phrases`` has (label, place) for each place of a known phrase, counted in
    words from 0; ``notices`` has (label, containment) for each notice of which
    some block holds at least four fifths of the tokens and those that name the license.  A null text is an empty one;
    other columns are ignored.  Eager: token frequencies over all documents are
    counted when called.
    """
    order = token_order(docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words(F.col("text")))
    phrases = F.concat(
        *[
            F.transform(_places(phrase), lambda i: F.struct(F.lit(label).alias("label"), i.alias("place")))
            for phrase, label in PHRASES.items()
        ]
    )
    none = F.expr("cast(array() as array<struct<label: string, containment: double>>)")
    # No block can pass the prefix filter if the whole text doesn't.
    prefixes = F.array_distinct(F.flatten(F.transform(_notices(order), lambda notice: notice["prefix"])))
    notices = F.when(F.arrays_overlap("words", prefixes), _matches(order)).otherwise(none)
    return texts.select("doc_id", F.size("words").alias("n_words"), phrases.alias("phrases"), notices.alias("notices"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The license labels of every document, and where known phrases stand."""
    found = license_notices(input_table(spark, tables, "documents"))
    places = F.transform("phrases", lambda p: p["place"])
    label = lambda x: x["label"]
    base = F.transform("phrases", label)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    closest = F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"),
        F.array_max(places).cast("bigint").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("notices", label))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(closest).alias("score"),
    )
