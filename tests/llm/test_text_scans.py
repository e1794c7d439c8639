"""Secrets, licenses, benchmark passages and chat formatting on small tables."""

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from tidewire.llm import chat, decontamination, licenses, secrets

# Made-up credentials, for these tests only.
RANDOM_KEY = "aZ3kq9XbT7LmP2vR8wYc4dN"
HEX_KEY = "0f3a9c7be21d4856"
ACCESS = "AKIA" + "QWERTYUIOP1234"


def documents(spark, texts):
    rows = [(i, t, 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, known int, words string, hash string")


def test_secrets_match_a_plain_scan(spark):
    texts = [
        f'😀 Password = "abcdefghijkl" and {HEX_KEY}, {ACCESS}.',
        "token: password = abcdefghijklmnop",
        "api_key=short secret:'also/long+enough=1'",
        f"{HEX_KEY}{HEX_KEY} {HEX_KEY[:15]} AKIASHORT",
        f"a key {RANDOM_KEY} in a text",
        "id 123e4567-e89b-12d3-a456-426614174000 and example" + RANDOM_KEY,
        "a" * 30_000 + " " + "ab1" * 5_000,
        None,
        "",
    ]
    assign = re.compile(secrets.ASSIGNMENT[4:], re.IGNORECASE | re.ASCII)
    got = {r["doc_id"]: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 12]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        assert [tuple(s)[:3] for s in got[i]["known"]] == sorted(expected)
    assert [(i, s["value"]) for i, r in sorted(got.items()) for s in r["random"]] == [(4, RANDOM_KEY)]


def test_highest_entropy_is_that_of_the_best_window(spark):
    values = [RANDOM_KEY, "a" * 40, "ab" * 15, "aaaaaaaaaa0123456789abcdefghijzzzzzzzzzzzz", "short"]

    def brute(value):
        windows = [value[i : i + secrets.WINDOW] for i in range(len(value) - secrets.WINDOW + 1)]
        return max([-sum(c / len(w) * math.log2(c / len(w)) for c in Counter(w).values()) for w in windows], default=0)

    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.highest_entropy(F.col("v")).alias("h")).collect()
    assert all(abs(r["h"] - brute(r["v"])) < 1e-9 for r in rows)


def test_random_letters_are_found_and_names_are_not(spark):
    names = ["InternationalizationServiceFactoryBuilder", "/usr/share/doc/python/examples/index", "donaudampfschifffahrtsgesellschaft"]
    texts = [f"x {value} y" for value in ["qWeRtZuKlMnBvCxYaSdFgH", *names]]
    got = secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [len(r["random"]) for r in got] == [1, 0, 0, 0]


def test_long_strings_take_time_by_their_length(spark):
    random.seed(2)
    taken = []
    for n in (2_000, 100_000, 200_000):
        text = "".join(random.choices(secrets.KEY_CHARACTERS[:64], k=n))
        docs = documents(spark, [text])
        begin = time.monotonic()
        assert len(secrets.find_secrets(docs).first()["random"]) == 1
        taken.append(time.monotonic() - begin)
    assert taken[2] < 3 * taken[1] + 1


def test_licenses(spark):
    texts = [
        "Some text.\nLicensed under the Apache License, Version 2.0.\nCC-BY and cc by",
        "ALL RIGHTS RESERVED; the GNU General Public License. All rights\nreserved",
        "Licensed under Apache License 2.0",
        "the mit of the under license version",
        None,
        "",
        "é " * 20_000 + "released under the MIT license",
    ]
    got = [r for r in licenses.license_notices(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [[tuple(p) for p in r["phrases"]] for r in got] == [
        [("cc-by", 10), ("cc-by", 13)], [("gpl", 5), ("reserved", 0), ("reserved", 8)], [], [], [], [], []
    ]
    assert [r["n_words"] for r in got] == [15, 11, 6, 7, 0, 0, 20_005]

    def brute(text):
        found = {}
        every = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for notice, label in licenses.NOTICES.items():
            tokens, length = set(notice.split()), len(notice.split()) + licenses.SPARE_WORDS
            for i in range(len(every)):
                shared = tokens & set(every[i : i + length])
                if len(shared) / len(tokens) >= licenses.CONTAINMENT and tokens & set(licenses.NAMES.get(label, [])) <= shared:
                    found[notice] = max(found.get(notice, (label, 0)), (label, round(len(shared) / len(tokens), 6)))
        return set(found.values())

    assert [{(n["label"], round(n["containment"], 6)) for n in r["notices"]} for r in got] == [brute(t) for t in texts]


def test_licenses_across_lines_and_by_name(spark):
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy",
        "Released under the Apache License",
        "Licensed under CC BY 4.0",
        "released " + "word " * 30 + "under " + "word " * 30 + "the mit license",
        "Released under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software",
        "# SPDX-License-Identifier: Apache-2.0\n",
        "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published",
    ]
    got = licenses.license_notices(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[n["label"] for n in r["notices"]] for r in got] == [["bsd"], ["mpl-2.0"], [], [], [], ["mit"], ["mit"], ["apache-2.0"], ["gpl"]]


ITEM = "if Anna buys 12 apples and 7 pears for 30 km of road how many fruits of the 12 apples does Anna have"


def test_leaks_also_with_exchanged_values(spark):
    benchmark = spark.createDataFrame([(1, ITEM), (2, "one two three four five"), (3, "too short"), (4, None), (5, "")], "item_id bigint, text string")
    changed = ITEM.replace("Anna", "Olga").replace("12", "45").replace("km", "miles")
    texts = [
        f"some words before {ITEM} and after",
        f"other words, {changed}",
        ITEM.replace("the 12", "the 13"),
        ITEM.upper(),
        "one two three four five six; too short",
        "nothing of the kind, but 12 apples and 7 pears",
        None,
        "",
        ITEM,
        ITEM,
    ]
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontamination.leaks(docs, benchmark).collect()}
    assert found.pop((1, 1)) is found.pop((2, 1)) is False
    assert set(found) == {(0, 1), (3, 1), (4, 2), (4, 3), (8, 1), (9, 1)} and all(found.values())
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {5, 6, 7}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def held(spark, item, texts):
    """The places in ``texts`` of those that hold ``item``."""
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    return {r["doc_id"] for r in decontamination.leaks(documents(spark, texts), benchmark).collect()}


def test_leaks_with_other_names_and_line_breaks(spark):
    item = "Tom has 1,200 apples. Tom eats 2.5 of them. How many apples does Tom have?"
    renamed = item.replace("Tom", "Ben")
    texts = [renamed, item.lower(), renamed.replace(" ", "\n"), renamed.replace("1,200", "900").replace("2.5", "3"), "Tom has apples. How many?"]
    assert held(spark, item, texts) == {0, 1, 2, 3}


def test_leaks_whose_new_values_coincide(spark):
    item = "a farmer has 5 cows and 3 goats and sells 5 eggs at the market so how much is left"
    texts = [item.replace("5", "4").replace("3", "4"), item.replace("5 cows", "6 cows").replace("5 eggs", "9 eggs")]
    assert held(spark, item, texts) == {0, 1}


def test_long_excerpts_are_leaks(spark):
    item = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    numbers = [str(i) for i in range(50)]
    texts = [" ".join(item[50:150]), "before " + " ".join(item[:13]) + " after", " ".join(item[:12]), " ".join(numbers)]
    assert held(spark, " ".join(item + numbers), texts) == {0, 1}


def test_tables_of_numbers_are_leaks_only_with_their_values(spark):
    random.seed(4)
    numbers = lambda n: " ".join(str(random.randrange(1000)) for _ in range(n))
    items = [f"sort these values {numbers(20)}" for _ in range(20)]
    benchmark = spark.createDataFrame(list(enumerate([*items, "0 " * 30])), "item_id bigint, text string")
    texts = [numbers(500), f"{numbers(50)} {items[3]} {numbers(50)}", numbers(100_000), "0 " * 50_000, " ".join(items[5].split()[3:])]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(1, 3), (3, 20), (4, 5)}


def test_questions_with_all_names_and_numbers_changed_are_found(spark):
    random.seed(5)
    names, verbs, things = ["Tom", "Ann", "Raj", "Mia", "Leo"], ["buys", "sells", "finds"], ["apples", "books", "coins"]
    benchmark, texts = [], []
    for i in range(60):
        name, other = random.sample(names, 2)
        pattern = (
            f"{{0}} {random.choice(verbs)} {{2}} {random.choice(things)} on {random.choice(['Monday', 'Friday'])} and gives {{3}} of them to {{1}}. "
            f"Then {{1}} {random.choice(verbs)} {{2}} more in town {i}. How many {random.choice(things)} does {{0}} have now?"
        )
        benchmark.append((i, pattern.format(name, other, random.randrange(50), random.randrange(50, 99))))
        texts.append("Some words. " + pattern.format("Olga", "Pedro", random.randrange(50), random.randrange(50, 99)))
    found = decontamination.leaks(documents(spark, texts), spark.createDataFrame(benchmark, "item_id bigint, text string")).collect()
    assert len({r["doc_id"] for r in found if r["doc_id"] == r["item_id"]}) >= 54


def test_conversations_are_read_back(spark):
    # Made-up turns that imitate the marks of chat templates.
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "\\<|end|>\\\\<|turn|>\n"),
        (2, 1, "assistant", "plain"),
        (2, 0, "system", "\\"),
        (3, None, None, None),
        (3, 2, "a\n<|text|>b", ""),
        (3, 2, "a\n<|text|>b", ""),
        (None, 0, "user", "x" * 50_000),
    ]
    conversations = spark.createDataFrame([(*r, "z") for r in rows], "conv_id bigint, turn bigint, role string, text string, turns string")
    got = chat.format_conversations(conversations).withColumn("back", chat.parsed(F.col("formatted"))).collect()
    for r in got:
        source = sorted([(t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"]])
        assert [tuple(t) for t in r["back"]] == [(role, text) for _, _, role, text in source]
        assert "".join(p["text"] for p in r["pieces"]) == r["formatted"]
        assert sum(p["trained"] for p in r["pieces"]) == sum(role == "assistant" for _, _, role, _ in source)
    assert next(r for r in got if r["conv_id"] == 2)["formatted"].count("\\") == 1


def test_empty_tables(spark):
    none = documents(spark, [])
    assert secrets.find_secrets(none).count() == 0
    assert licenses.license_notices(none).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
