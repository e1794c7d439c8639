"""Secrets in texts: known forms, and strings too random to be anything else.

Candidate strings are scanned by a sliding window.  Its counts of characters are
kept from place to place, and its Shannon entropy changes with those of the
character that enters and the one that leaves.
A candidate is reported when a window reaches the limit of the string's
character class, unless an allow-list knows it as harmless.
"""

from __future__ import annotations

import math
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.session import input_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
# A whole run of key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KEY_CHARACTERS = ascii_letters + digits + "+/_=-"

WINDOW = 20
# Character classes, narrowest first, with the bits a character at which a window counts as random.
# Strings without a digit are mostly names and paths; only letters of both cases in a mix count.
ENTROPY_LIMITS = (
    ("[0-9+/_=-]+", math.inf),
    ("[A-Za-z]+", 3.8),
    ("[A-Za-z+/_=-]+", math.inf),
    ("[0-9a-fA-F]+", 3.0),
    ("[A-Za-z0-9]+", 3.7),
    ("[A-Za-z0-9+/_=-]+", 3.8),
)
# A random string of letters has about as many capitals as small letters.
CAPITALS = (0.3, 0.7)

# Identifiers and placeholders that look random but protect nothing.
ALLOWED = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i).*(?:example|sample|dummy|placeholder|changeme|xxxx).*",
    r"(?i).*(?:0123456789|abcdefghij).*",
    r"(?:/?[A-Za-z]+[0-9]{0,4})(?:[/_-][A-Za-z]*[0-9]{0,4})+",
    r"(?:[A-Z]*+[a-z]{3,}+)+[A-Z]*",
)


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 0) -> Column:
    """Spans (start, kind number, end, value) of the matches of ``pattern`` whose value has ``least`` characters."""
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    number = KINDS.index(kind)
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(m["before"])
        end = start + F.coalesce(F.char_length(m["match"]), F.lit(0))  # what follows the last match has none
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), m["value"].alias("value"))
        found = F.when(F.char_length(m["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of ``value`` (0 if it is shorter than one).

    With counts c of a window's characters the entropy is log2(w) - sum(c log2 c) / w.
    The counts are kept from window to window: one character enters, one leaves.
    """
    weight = F.lit([0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)])
    places = F.lit([KEY_CHARACTERS.find(chr(c)) for c in range(128)])
    # Each character's place among the key characters, and that of the one it pushes out of the window.
    entering = F.transform(F.split(value, ""), lambda c: F.get(places, F.ascii(c)))
    leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW), entering)

    def step(state: Column, moved: Column) -> Column:
        enters, leaves = moved["entering"], moved["leaving"]
        more, fewer = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        changed = F.get(weight, more + 1) - F.get(weight, more) - F.when(leaves >= 0, F.get(weight, fewer) - F.get(weight, fewer - 1)).otherwise(0.0)
        total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(changed)
        counts = F.transform(state["counts"], lambda n, at: n + F.when(at == enters, 1).otherwise(0) - F.when(at == leaves, 1).otherwise(0))
        seen = state["seen"] + 1
        least = F.when(seen >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("sum"), least.alias("least"), seen.alias("seen"), counts.alias("counts"))

    all_same = WINDOW * math.log2(WINDOW)
    start = F.struct(
        F.lit(0.0).alias("sum"), F.lit(all_same).alias("least"), F.lit(0).alias("seen"), F.lit([0] * len(KEY_CHARACTERS)).alias("counts")
    )
    moves = F.slice(F.arrays_zip(entering.alias("entering"), leaving.alias("leaving")), F.lit(1), F.char_length(value))
    return F.aggregate(moves, start, step, lambda s: math.log2(WINDOW) - s["least"] / WINDOW)


def is_random(value: Column) -> Column:
    """Whether ``value`` is as random as keys of its character class are, and not on the allow-list."""
    limit = F.lit(math.inf)
    for members, bits in reversed(ENTROPY_LIMITS):
        limit = F.when(F.regexp_like(value, F.lit(f"^{members}$")), bits).otherwise(limit)
    capitals = F.char_length(F.regexp_replace(value, "[^A-Z]", "")) / F.char_length(value)
    named = F.regexp_like(value, F.lit("^[A-Za-z]+$")) & ~capitals.between(*CAPITALS)
    allowed = F.regexp_like(value, F.lit("^(?:" + "|".join(ALLOWED) + ")$"))
    return F.when(named | (limit == math.inf) | allowed, False).otherwise(highest_entropy(value) >= limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, known and random spans of each row of ``docs`` (doc_id, text).

    A span has start, kind (its place in ``KINDS``), end and value; places are
    code points and the end is exclusive.  ``known`` holds the three fixed
    forms, ``random`` what only its entropy gives away.  A null text is an
    empty one; other columns are ignored.
    """
    text = F.col("text")
    known = F.concat(
        _spans(text, ASSIGNMENT, "assign", value_group=2, least=12), _spans(text, ACCESS_KEY, "access", least=18), _spans(text, HEX, "hex")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", F.sort_array(known).alias("known"), _spans(text, CANDIDATE, "entropy").alias("candidates"))
    apart = lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    return found.select("doc_id", "known", F.filter("candidates", lambda c: apart(c) & is_random(c["value"])).alias("random"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kind = lambda s: F.get(F.lit(list(KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all of them are."""
    found = find_secrets(input_table(spark, tables, "documents"))
    of_kind = lambda k: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(k))).cast("bigint").alias(f"n_{k}")
    return found.select(
        "doc_id",
        *[of_kind(k) for k in KINDS[:3]],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("known", "random"))).alias("spans"),
    )
