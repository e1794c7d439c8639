"""Exact copies, near-duplicates and repeated passages, against brute force on small tables."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from tidewire.llm import exact_copies, near_copies, repeated_lines

SCHEMA = "doc_id bigint, text string, run int, part int, hash int, place int, root int"


def table(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, 2, 3, 4, 5) for i, t in rows], SCHEMA)


ODD = [(1, "a b\tc"), (2, "abc"), (3, "a  b  c"), (4, None), (5, ""), (6, " \n"), (None, "abc"), (7, "x"), (7, "x"), (8, "é" * 5000)]


def test_exact_copies_match_grouping_by_text(spark):
    random.seed(3)
    rows = ODD + [(i, "".join(random.choices("ab \n", k=random.randint(0, 6)))) for i in range(100, 400)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for body, members in groups.items():
        keep = min(members)[2]
        expected += [(d, keep, len(members), hashlib.sha256(body.encode()).hexdigest()) for _, _, d in members]
    got = exact_copies.exact_copies(table(spark, rows)).collect()
    assert sorted(map(repr, [tuple(r[c] for c in ("doc_id", "keep_id", "group_size", "text_sha256")) for r in got])) == sorted(map(repr, expected))
    assert sum(r["kept"] for r in got) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])


def test_a_group_over_several_partitions_is_one(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, concat('t', id), 'same text') AS text")
    got = exact_copies.exact_copies(docs)
    copies = got.where("group_size > 1").collect()
    assert len(copies) == 2000
    assert {(r["keep_id"], r["group_size"]) for r in copies} == {(1, 2000)}
    assert [r["doc_id"] for r in copies if r["kept"]] == [1]


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(spark):
    rows = ODD + [(20, "One two  three\tfour two three four"), (21, "ÀB ÀB ÀB ÀB"), (22, "two words")]
    got = {r["doc_id"]: r["fingerprint"] % 2**64 for r in near_copies.fingerprints(table(spark, rows)).collect()}
    assert got == {doc_id: brute_fingerprint(text or "") for doc_id, text in rows}


@pytest.mark.parametrize("distance", [2, 3])
def test_links_connect_what_brute_force_connects(spark, distance):
    random.seed(distance)
    values = {random.getrandbits(64) for _ in range(40)} | {0, 7, 2**63, 2**64 - 1}
    for _ in range(260):
        value = random.choice(sorted(values))
        for bit in random.sample(range(64), random.randint(1, 4)):
            value ^= 1 << bit
        values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[i + 1 :]:
            if ((a ^ b) % 2**64).bit_count() <= distance:
                parent[root(a)] = root(b)
    links = near_copies.links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance)
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= distance for r in links.collect())
    found = {r["node"]: r["root"] for r in near_copies.components(links).collect()}
    groups = lambda of: {frozenset(v for v in signed if of(v) == r) for r in map(of, signed)}
    assert groups(lambda v: found.get(v, v)) == groups(root)


def test_near_copies_give_the_smallest_id(spark):
    got = near_copies.near_copies(table(spark, ODD)).collect()
    components = {r["doc_id"]: r["component_id"] for r in got}
    assert len(got) == len(ODD)
    assert components[4] == components[5] == components[6] == 4
    assert components[2] == components[None] == 2


def test_one_row_of_each_group_of_near_copies_stays(spark):
    long, other = " ".join(f"w{i}" for i in range(300)), " ".join(f"v{i}" for i in range(300))
    rows = [(3, long), (3, long), (None, long), (9, long), (5, other), (3, other), (9, "own words of it"), (None, None), (None, "")]
    docs = table(spark, rows)
    got = near_copies.without_near_copies(docs)
    assert got.columns == docs.columns
    kept = [(r["doc_id"], r["text"] or "") for r in got.collect()]
    assert sorted(kept, key=repr) == sorted([(3, long), (3, other), (9, "own words of it"), (None, "")], key=repr)


def test_unrelated_functions_keep_their_closing_lines(spark):
    code = "void {0}() {{\n  if (a{0}) {{\n    while (b{0}) {{\n      run{0}();\n    }}\n  }}\n}}\n"
    rows = [(i, code.format(f"Name{i}")) for i in range(4)]
    got = repeated_lines.without_repeated_lines(table(spark, rows)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(rows)


def test_what_is_left_matches_a_plain_walk(spark):
    random.seed(11)
    vocabulary = ["alpha one\n", "beta two\n", "gamma three\n", "}\n", "delta four\n", "\n", "a longer line of words\n"]
    rows = [(i, "".join(random.choices(vocabulary, k=random.randint(0, 12)))) for i in range(120)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        split = repeated_lines.lines(text)
        windows = [tuple(line.strip() for line in split[i : i + 3]) for i in range(len(split) - 2)]
        removed = set()
        for i, window in enumerate(windows):
            if window in seen:
                removed |= {i, i + 1, i + 2}
            seen.add(window)
        expected[doc_id] = "".join(line for i, line in enumerate(split) if i not in removed) if removed else text
    got = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(table(spark, rows)).collect()}
    assert got == expected


PASSAGE = "first line of a passage\nsecond line of it\nthird line of it\nfourth line\n"


def test_a_repeated_passage_stays_once(spark):
    paragraph = " ".join(f"w{i}" for i in range(60))
    rows = [
        (2, "own start\n" + PASSAGE + "own end"),
        (1, PASSAGE + "another end"),
        (3, "second line of it\nthird line of it\nsomething else"),
        (4, f"before\n{paragraph}\nafter"),
        (5, f"other before\n{paragraph}\nother after"),
        (6, None),
        (7, " \n\n"),
        (8, "a\nb"),
        (8, "a\nb"),
        (None, PASSAGE),
    ]
    got = repeated_lines.without_repeated_lines(table(spark, rows))
    assert got.columns == [*table(spark, rows).columns, "removed_lines"]
    texts = [(r["doc_id"], r["text"]) for r in got.collect()]
    expected = dict(rows) | {2: "own start\nown end", 5: "other before\nother after", None: ""}
    assert sorted(texts, key=repr) == sorted([(d, expected[d]) for d, _ in rows], key=repr)


def test_a_passage_within_a_paragraph_is_found():
    passage = " ".join(" ".join(f"s{i}w{j}" for j in range(9)) + "." for i in range(7))
    beginnings = ["", "A word. ", "Five words stand here first. ", "A beginning without an end ", " ".join(["many"] * 40) + ". "]
    windows = [set(repeated_lines.window_hashes(f"{start}{passage} Its own end {n}.")) for n, start in enumerate(beginnings)]
    assert all(len(windows[0] & other) >= 3 for other in windows)


def shared_windows(passage, beginnings):
    """How many windows a text with each beginning shares with the passage alone, at least."""
    alone = set(repeated_lines.window_hashes(passage))
    return min(len(alone & set(repeated_lines.window_hashes(start + passage))) for start in beginnings)


def test_a_passage_without_sentence_ends_is_found():
    words = " ".join(f"item{i * i}" for i in range(80))
    assert shared_windows(words, [" ".join(["other"] * n) + " " for n in range(1, 30)]) > 0
    quoted = " ".join('"' + " ".join(f"s{i}w{j}" for j in range(9)) + '."' for i in range(7))
    assert shared_windows(quoted, ["A word ", "Some five words stand here "]) > 0


def test_a_passage_without_blanks_is_found():
    random.seed(7)
    characters = "".join(chr(random.randint(0x4E00, 0x5E00)) for _ in range(150)) + "\u3002"
    assert shared_windows(characters, [chr(0x6000 + n) * n for n in range(1, 40)]) > 0


def test_lines_make_up_the_text():
    random.seed(5)
    for _ in range(500):
        text = "".join(random.choices("ab.  \n\t", k=random.randint(0, 120)))
        assert "".join(repeated_lines.lines(text)) == text or not text.strip(" \n")


def test_empty_tables(spark):
    none = table(spark, [])
    assert exact_copies.exact_copies(none).count() == 0
    assert near_copies.near_copies(none).count() == 0
    assert near_copies.without_near_copies(none).count() == 0
    assert repeated_lines.without_repeated_lines(none).count() == 0
