"""Language identification with bit-sliced Bloom filters of n-grams.

Each slot of the filters holds one bit per language.  Looking up an n-gram
takes the slots of two hashes and their AND, which gives all languages whose
filter holds it at once.  The language that holds most n-grams of a text wins,
after taking off what its filter would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import add_columns
from budgetlens.llm.words import LOWER, byte_set, text_slices

#: Bytes of one n-gram.
GRAM = 4
_SLOT_BITS = 20
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
UNKNOWN = "und"

#: ASCII other than letters becomes a space; bytes of non-ASCII characters stay.
_FOLD = np.where(byte_set((0x61, 0x7A), (0x80, 0xFF))[LOWER], LOWER, 0x20).astype(np.uint8)
_ASCII_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))


def _padded(column: pa.Array) -> pa.Array:
    """Each text between spaces, long enough for one n-gram at least."""
    text = pc.fill_null(column.cast(pa.large_string()), "")
    space, spaces, between = (pa.scalar(x, pa.large_string()) for x in (" ", "   ", ""))
    return pc.binary_join_element_wise(space, text, spaces, between)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram that starts at each byte, and whether it counts: it holds a letter and stays in one text."""
    folded = _FOLD[data].astype(np.uint32)
    grams = np.zeros(len(data), np.uint32)
    for k in range(GRAM):
        grams[:len(data) - k] |= folded[k:] << np.uint32(8 * (GRAM - 1 - k))
    counts = grams != 0x20202020
    for k in range(1, GRAM):
        counts[offsets[1:] - k] = False
    return grams, counts


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams ^ (grams >> np.uint32(15))
    return [(mixed * h) >> np.uint32(32 - _SLOT_BITS) for h in _HASHES]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes, names = langs.indices.to_numpy(), langs.dictionary
        for i, j, data, offsets in text_slices(_padded(batch.column("text"))):
            grams, counts = _grams(data, offsets)
            lang = np.repeat(codes[i:j], np.diff(offsets))[counts].astype(np.uint64)
            keys, n = np.unique((lang << np.uint64(32)) | grams[counts], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array((keys >> np.uint64(32)).astype(np.int64))), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64))],
                ["lang", "gram", "n"])


@dataclass
class LanguageFilters:
    """Learned languages and, for each group of 8 of them, one byte of flags per slot."""

    names: list[str]
    flags: np.ndarray
    chance: np.ndarray
    usual: int

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """N-grams of each text that each language holds, less those claimed by chance."""
        grams, counts = _grams(data, offsets)
        first, second = _slots(grams)
        total = np.add.reduceat(counts, offsets[:-1], dtype=np.int64)
        held = np.empty((len(offsets) - 1, len(self.names)))
        for group, flags in enumerate(self.flags):
            both = np.where(counts, flags[first] & flags[second], 0).astype(np.uint8)
            for k in range(8 * group, min(8 * group + 8, len(self.names))):
                held[:, k] = np.add.reduceat((both >> np.uint8(k % 8)) & 1, offsets[:-1], dtype=np.int64)
        return np.maximum(held - total[:, None] * self.chance, 0) / (1 - self.chance)


def fit_language_filters(docs: DataFrame, texts_per_language: int = 4000, rarest: float = 1e-5, contrast: float = 0.3) -> LanguageFilters:
    """Learn the n-grams of every language from documents with text and lang.

    About ``texts_per_language`` texts of each language are read, chosen by a
    hash.  A language holds an n-gram if it makes up at least ``rarest`` of
    its n-grams, so at most 1 / ``rarest`` per language reach the driver, and
    occurs at least ``contrast`` times as often as in any other language.
    """
    labelled = docs.where("text is not null and lang is not null")
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((0, 1), np.uint8), np.zeros(0), 0)
    rate = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n)))), F.col("lang"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.where(draw < rate).select("lang", F.col("text").cast("string").alias("text"))
    grams = chosen.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= rarest).toPandas()
    common = common[common.share >= contrast * common.groupby("gram").share.transform("max")]
    names = sorted(sizes)
    flags = np.zeros(((len(names) + 7) // 8, 1 << _SLOT_BITS), np.uint8)
    filled = []
    for k, name in enumerate(names):
        for slots in _slots(common.gram[common.lang == name].to_numpy().astype(np.uint32)):
            flags[k // 8, slots] |= np.uint8(1 << k % 8)
        filled.append(((flags[k // 8] >> np.uint8(k % 8)) & 1).mean())
    return LanguageFilters(names, flags, np.array(filled) ** len(_HASHES), names.index(max(sizes, key=lambda x: (sizes[x], x))))


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add lang_pred, the most likely learned language of each whole text, and lang_score.

    The score is the winner's count over the two best languages' counts.  A
    null text or one without letters is 'und' with score 0.  A text that no
    filter knows gets the most frequent language, with score 0; so does a tie
    go to the first name, with score 0.5.  Existing columns of the two names
    are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        filters, names, scores = sent.value, [], []
        column = _padded(batch.column("text"))
        for i, j, data, offsets in text_slices(column):
            letters = np.add.reduceat(_ASCII_LETTER[data], offsets[:-1], dtype=np.int64) > 0
            held = filters.scores(data, offsets) if filters.names else np.zeros((j - i, 0))
            ranked = np.sort(held, axis=1)[:, ::-1]
            for d in range(j - i):
                if not filters.names or not (letters[d] or any(map(str.isalpha, column[i + d].as_py()))):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                elif ranked[d, 0] <= 0:
                    names.append(filters.names[filters.usual])
                    scores.append(0.0)
                else:
                    names.append(filters.names[int(held[d].argmax())])
                    scores.append(float(ranked[d, 0] / ranked[d, :2].sum()))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs.withColumn("text", F.col("text").cast("string")), "lang_pred string, lang_score double", compute)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents with an identified language, learned from the labelled ones; a missing lang is filled in.

    All columns of the documents are kept as they are, also those named
    lang_pred or lang_score.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c in ("lang_pred", "lang_score")}
    found = with_language(docs.withColumnsRenamed(aside), fit_language_filters(docs)).where(F.col("lang_pred") != UNKNOWN)
    found = found.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "lang_score")
    return found.withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)
