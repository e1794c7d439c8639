"""Benchmark passages in documents, also where numbers, names or units were changed.

Texts become templates: numbers, capitalised words and units give way to typed
placeholders.  Windows of eight template tokens are hashed and joined, which
tells where a document may follow a benchmark item.  Windows without a word
keep their values, since any table of numbers has the same template.  Where
windows meet, the two texts are compared
word by word: a number may stand for a number, a name for a name and a unit for
a unit, if within a window each value is exchanged for one other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.session import checked_broadcast, input_table

WINDOW = 8
# The share of an item's windows that a document must have.
COVERAGE = 0.5
# As many words in a row show where a text is from, however long the item is.
EXCERPT = 13
# As many benchmark windows (three short columns each) fit into every task.
BROADCAST_WINDOWS = 1_000_000
# As many benchmark items with their words do.
BROADCAST_ITEMS = 100_000

UNITS = (
    "mm cm m km in ft yd mi mile miles mg g kg lb lbs oz ml l mph kmh s sec seconds min minutes h hour hours day days "
    "week weeks month months year years dollar dollars euro euros usd eur cent cents percent degrees"
).split()

# Private-use characters: placeholders, and the mark put before a capitalised word.
_NUMBER, _UNIT, _NAME, _AFTER_NAME = "\ue000", "\ue001", "\ue002", "\ue003"

_CAPITALISED = r"(?<![\p{L}\p{M}\p{N}])(?=\p{Lu}\p{Ll})"
_WITHIN_SENTENCE = r"(?<=[\p{Ll}\p{N},;]\s{1,4})(?=\p{Lu}\p{Ll})"
# Points and commas between digits belong to the number.
_BETWEEN_TOKENS = rf"(?:[^\p{{L}}\p{{M}}\p{{N}}{_NAME}.,]|(?<!\p{{N}})[.,]|[.,](?!\p{{N}}))+"


def tokens(text: Column, marked: str = _CAPITALISED) -> Column:
    """The words and numbers of a text in lower case; a capitalised word begins with a mark."""
    return F.filter(F.split(F.lower(F.regexp_replace(text, marked, _NAME)), _BETWEEN_TOKENS), lambda word: word != "")


def _is_number(token: Column) -> Column:
    return token.between("0", ":")


def _is_marked(token: Column) -> Column:
    return token.between(_NAME, _AFTER_NAME)


def _plain(token: Column) -> Column:
    """A token without its mark."""
    return F.ltrim(token, F.lit(_NAME))


def _is_unit(words: Column, i: Column) -> Column:
    return F.get(words, i).isin(UNITS) & F.coalesce(_is_number(F.get(words, i - 1)), F.lit(False))


def templates(words: Column) -> Column:
    """The hash of each token, or of the placeholder that stands for it."""
    return F.transform(
        words,
        lambda word, i: F.when(_is_number(word), F.xxhash64(F.lit(_NUMBER)))
        .when(_is_marked(word), F.xxhash64(F.lit(_NAME)))
        .when(word.isin(UNITS) & _is_number(F.get(words, i - 1)), F.xxhash64(F.lit(_UNIT)))
        .otherwise(F.xxhash64(word)),
    )


def _is_exact(window: Column) -> Column:
    """Whether a window's hash is that of its values: the last bit tells."""
    return window.bitwiseAND(1) == 1


def _windows(rows: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """keys, place and hash for each window of ``sizes`` tokens of column ``words``.

    A window without a word is hashed with its values, any other one as a template.
    """
    hashed = rows.select(*keys, "words", templates(F.col("words")).alias("hashes"))
    placeholders = [F.xxhash64(F.lit(slot)) for slot in (_NUMBER, _NAME, _UNIT)]

    def of_size(size: int) -> Column:
        def window(i: Column) -> Column:
            at = [F.get("hashes", i + n) for n in range(size)]
            # In most texts the first token or two settle this.
            worded = reduce(or_, [~token.isin(placeholders) for token in at])
            values = F.xxhash64(*[_plain(F.get("words", i + n)) for n in range(size)])
            hashes = F.when(worded, F.shiftleft(F.xxhash64(*at), 1)).otherwise(F.shiftleft(values, 1).bitwiseOR(1))
            return F.struct(i.alias("place"), hashes.alias("hash"))

        last = F.size("hashes") - size
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window))

    none = F.array().cast("array<struct<place:int,hash:bigint>>")
    return hashed.select(*keys, F.inline(F.concat(*[F.coalesce(of_size(size), none) for size in sizes])))


def _items(benchmark: DataFrame) -> DataFrame:
    """item_id, item (the hash of its text), n_tokens, size (of its windows), words and slots of each item.

    ``slots`` tells for each word what may stand in its place: a number, a name,
    a unit or nothing else (null).  A capitalised word is a name if the item has
    it so within a sentence, or if no item has it in lower case.
    """
    texts = benchmark.where("text IS NOT NULL").select(
        "item_id",
        F.xxhash64("text").alias("item"),
        tokens(F.col("text")).alias("words"),
        F.filter(tokens(F.col("text"), _WITHIN_SENTENCE), _is_marked).alias("names"),
    )
    sized = texts.withColumn("n_tokens", F.size("words")).where("n_tokens > 0")
    sized = stored(sized.withColumn("size", F.least("n_tokens", F.lit(WINDOW))), "item-words")
    opening = sized.select("item", F.explode(F.array_distinct(F.filter("words", _is_marked))).alias("word")).distinct()
    ordinary = sized.select(F.explode("words").alias("word")).where(~_is_marked(F.col("word"))).distinct()
    rare = opening.join(ordinary, _plain(opening["word"]) == ordinary["word"], "left_anti")
    rare = rare.groupBy(F.col("item").alias("_item")).agg(F.collect_set("word").alias("rare"))
    named = sized.join(rare, F.col("item") == F.col("_item"), "left")
    names = F.transform(F.concat("names", F.coalesce("rare", F.array().cast("array<string>"))), _plain)
    named = named.withColumn("names", names)
    slots = F.transform(
        "words",
        lambda word, i: F.when(_is_number(word), _NUMBER)
        .when(F.array_contains("names", _plain(word)), _NAME)
        .when(_is_unit(F.col("words"), i), _UNIT),
    )
    return named.select("item_id", "item", "n_tokens", "size", "words", slots.alias("slots"))


def _compared(rows: DataFrame) -> DataFrame:
    """``rows`` with column ``pairs``: for each word of the item, the word in its place and whether it may stand there.

    Needs ``words`` and ``slots`` of the item, and ``there``, the document's words in their places.
    """

    def pair(word: Column, i: Column) -> Column:
        slot, new = F.get("slots", i), F.get("there", i)
        fits = (
            F.when(slot == _NUMBER, _is_number(new))
            .when(slot == _NAME, _is_marked(new))
            .when(slot == _UNIT, _is_unit(F.col("there"), i))
        )
        same = _plain(word) == _plain(new)
        return F.struct(
            _plain(word).alias("old"),
            # Units are not told apart: 'min' and 'm' can stand for several things.
            F.when(slot == _UNIT, _plain(word)).otherwise(_plain(new)).alias("new"),
            F.coalesce(same | fits, F.lit(False)).alias("fits"),
            F.coalesce(same, F.lit(False)).alias("same"),
            slot.isNull().alias("is_word"),
        )

    return rows.withColumn("pairs", F.transform("words", pair))


def _found(size: Column) -> Column:
    """The places in the item of the windows of ``size`` words that the document has.

    Within a window, an old value has one new value; two old ones can have the same.
    A window without a word has all its values as they were.
    """

    def holds(i: Column) -> Column:
        window = F.slice("pairs", i + 1, size)
        exchanges = F.array_distinct(F.transform(window, lambda p: F.struct(p["old"], p["new"])))
        consistent = F.size(exchanges) == F.size(F.array_distinct(F.transform(window, lambda p: p["old"])))
        worded = F.exists(window, lambda p: p["is_word"])
        return F.forall(window, lambda p: p["same"]) | (worded & F.forall(window, lambda p: p["fits"]) & consistent)

    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size("pairs") - size, F.lit(0))), holds)
    return F.when(F.size("pairs") >= size, places).otherwise(F.array().cast("array<int>"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) hold which items of ``benchmark`` (item_id, text).

    Returns doc_id, text_hash (which tells rows with the same or no id apart),
    item_id, coverage (the share of the item's windows found) and verbatim
    (false if numbers, names or units were exchanged).  A document holds an item
    if it has half of its windows or an excerpt of 13 words in a row, most of them no numbers or names.  Null and empty texts hold nothing.  Items of
    fewer than eight tokens must be found whole; a very short one is found
    wherever its words stand, so it is better left out of ``benchmark`` if they are common.  Other columns are ignored.  Eager: the benchmark's windows and
    the places where documents share one are stored when called.
    """
    items = stored(_items(benchmark), "items")
    sizes = [r["size"] for r in items.select("size").distinct().collect()] or [WINDOW]  # five at most
    # Also with the names as they are, for documents in lower case or capitals.
    forms = items.select("item", "n_tokens", "size", F.explode(F.array("words", F.transform("words", _plain))).alias("words"))
    keys = ["item", "n_tokens"]
    parts = [_windows(forms.where(F.col("size") == size), keys, [size]) for size in sizes]
    windows = parts[0]
    for part in parts[1:]:
        windows = windows.unionByName(part)
    windows = stored(windows.select(*keys, "hash", F.col("place").alias("item_place")).distinct(), "item-windows")

    rows = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    own = _windows(rows.select("doc_id", "text_hash", tokens(F.col("text")).alias("words")), ["doc_id", "text_hash"], sizes)
    # Windows with the same shift are one passage.
    passage = F.struct("item", "n_tokens", (F.col("place") - F.col("item_place")).alias("shift"))
    shared = own.join(checked_broadcast(windows, BROADCAST_WINDOWS), "hash")
    # An exact window is the same wherever it stands: its first place tells as much as all.
    several = F.when(~_is_exact(F.col("hash")), F.col("place")).alias("one_of_several")
    shared = shared.groupBy("doc_id", "text_hash", *keys, "item_place", several).agg(F.min("place").alias("place"))
    shared = shared.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    passages = stored(shared.agg(F.collect_set(passage).alias("passages")), "passages")

    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    read = rows.join(passages, same).select("doc_id", "text_hash", "passages", tokens(F.col("text")).alias("doc_words"))
    there = lambda p: F.transform(F.sequence(F.lit(0), p["n_tokens"] - 1), lambda i: F.get("doc_words", i + p["shift"]))
    aligned = read.select("doc_id", "text_hash", F.inline(F.transform("passages", lambda p: F.struct(p["item"].alias("item"), there(p).alias("there")))))
    compared = _compared(aligned.join(checked_broadcast(items, BROADCAST_ITEMS), "item"))
    found = compared.withColumn("places", _found(F.col("size"))).where(F.size("places") > 0)
    unchanged = F.forall("places", lambda i: F.forall(F.slice("pairs", i + 1, F.col("size")), lambda p: p["same"]))
    mostly_words = lambda i: F.size(F.filter(F.slice("pairs", i + 1, EXCERPT), lambda p: p["is_word"])) > EXCERPT // 2
    whole = found.groupBy("doc_id", "text_hash", "item_id", "item", "n_tokens").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"),
        F.min(unchanged).alias("verbatim"),
        F.max(F.exists(_found(F.lit(EXCERPT)), mostly_words)).alias("excerpt"),
    )
    n_windows = F.greatest(F.col("n_tokens") - WINDOW + 1, F.lit(1))
    held = whole.withColumn("coverage", F.col("found") / n_windows).where((F.col("coverage") >= COVERAGE) | F.col("excerpt"))
    return held.groupBy("doc_id", "text_hash", "item_id").agg(F.max("coverage").alias("coverage"), F.max("verbatim").alias("verbatim"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; all columns are kept as they are."""
    held = leaks(docs, benchmark).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(held, same, "left_anti")


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return leaks(input_table(spark, tables, "documents"), input_table(spark, tables, "benchmark")).drop("text_hash")
