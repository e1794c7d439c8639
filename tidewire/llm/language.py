"""Language identification with n-gram filters that answer for all languages at once.

One Bloom filter is kept for each language, bit-sliced: the slot of a hash is a
bitmask of languages, so the masks of an n-gram's slots, combined, name every
language that has it.  A text's n-grams are counted for each language, the
number expected from false positives is taken off, and the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.session import input_table

UNKNOWN = "und"
NGRAM_BYTES = 4
SLOTS_BITS = 20
SAMPLE_PER_LANGUAGE = 2_000
# An n-gram belongs to a language if it is at least this share of the language's n-grams.
LEAST_SHARE = 2e-5
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_AT_ONCE = 1 << 20

# ASCII letters in lower case, bytes of other characters as they are, anything else a blank.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def ngrams(text: bytes) -> np.ndarray:
    """Every run of four bytes of a UTF-8 text that doesn't begin with a blank pair, as integers."""
    b = _FOLDED[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint32)
    if len(b) < NGRAM_BYTES:
        return np.zeros(0, np.uint32)
    grams = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
    return grams[(b[1:-2] != 32) & (b[2:-1] != 32)]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams.astype(np.uint64) * m) >> np.uint64(64 - SLOTS_BITS) for m in _MULTIPLIERS]


@dataclass
class LanguageFilters:
    """A Bloom filter for each language, one bit of a slot's mask each; a row of masks holds 64 languages."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def of(cls, members: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters that hold the given n-grams of each language."""
        masks = np.zeros((len(members) // 64 + 1, 1 << SLOTS_BITS), np.uint64)
        for number, grams in enumerate(members.values()):
            for slots in _slots(grams):
                masks[number // 64, slots] |= np.uint64(1 << number % 64)
        return cls(list(members), masks)

    def __post_init__(self) -> None:
        filled = np.array([self._members(self.masks, i).mean() for i in range(len(self.languages))])
        self.false_positives = filled ** len(_MULTIPLIERS)

    @staticmethod
    def _members(masks: np.ndarray, language: int) -> np.ndarray:
        return masks[language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def shares(self, text: bytes) -> np.ndarray:
        """For each language, the share of a text's n-grams that it has, corrected for false positives."""
        total, hits = 0, np.zeros(len(self.languages))
        for at in range(0, len(text), _AT_ONCE):
            grams = ngrams(text[at : at + _AT_ONCE])
            first, second = _slots(grams)
            found = self.masks[:, first] & self.masks[:, second]
            hits += [np.count_nonzero(self._members(found, i)) for i in range(len(hits))]
            total += len(grams)
        return np.clip((hits / max(total, 1) - self.false_positives) / (1 - self.false_positives), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a text and its part in all languages' shares."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = self.shares(text.encode("utf-8", "replace"))
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / max(shares.sum(), 1e-9))


def learn_filters(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters learned from ``docs`` (doc_id, text, lang): whole texts of about ``per_language`` documents of each language.

    The sample is picked by a hash of the id, as the same share of each
    language's documents wherever they are.  Rows with a null id, text or
    language are left out.  N-grams are counted by Spark; what comes back is a
    list for each language that LEAST_SHARE bounds.
    """
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.of({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < F.element_at(share, F.col("lang")) * (1 << 32))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                grams, counts = np.unique(ngrams(text), return_counts=True)
                arrays = [pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "gram", "n"])

    texts = sample.select("lang", F.col("text").cast("binary"))
    counts = texts.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "ngrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.greatest(F.lit(2), F.col("total") * LEAST_SHARE))
    rows = common.select("lang", "gram").toPandas()
    return LanguageFilters.of({lang: g.to_numpy(np.uint32) for lang, g in sorted(rows.groupby("lang")["gram"])})


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: one in four, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, held_out, lang_pred and score for each row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    predicted = docs.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), predict("text").alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    docs = input_table(spark, tables, "documents")
    return languages(docs, learn_filters(docs.where(~held_out())))
