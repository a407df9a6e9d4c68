"""Documents that hold verbatim passages of evaluation items, found with suffix arrays.

Each run of texts is a shard with a suffix array of its own over word codes.
Only suffixes that can match are kept in it: those that start with enough
words known to the items.  All item windows are then looked up by binary
search, which gives every place where they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import add_columns
from budgetlens.llm.words import LOWER, byte_set, hash_words, split_words, text_slices

#: What separates words once A-Z are lower case: all ASCII but digits and letters.
NOT_WORD = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

#: Bytes of item text that are looked up in one pass over the documents.
BLOCK_BYTES = 8 << 20


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of texts: its first and last row, word hashes, and each row's first word."""
    for i, j, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, first = split_words(data, offsets, NOT_WORD)
        yield i, j, hash_words(data, starts, ends), first


class ItemWindows:
    """All windows of a block of items, as fixed-length strings of word codes in sorted order."""

    def __init__(self, ids: list[int], texts: list[str], window: int) -> None:
        runs = list(_words(pa.array(texts, pa.string())))
        hashes = np.concatenate([r[2] for r in runs])
        lengths = np.concatenate([np.diff(r[3]) for r in runs])
        self.window, self.vocabulary = window, np.unique(hashes)
        codes = np.r_[np.searchsorted(self.vocabulary, hashes) + 1, np.zeros(window, np.int64)].astype(">u4")
        first = np.r_[0, np.cumsum(lengths)]
        starts, items, sizes = [], [], []
        for item, (a, n) in enumerate(zip(first, lengths)):
            count = 0 if n == 0 else max(1, n - window + 1)
            starts.append(a + np.arange(count))
            items.append(np.full(count, item))
            sizes.append(np.full(count, min(n, window)))
        starts, items, sizes = map(np.concatenate, (starts, items, sizes))
        rows = np.where(np.arange(window) < sizes[:, None], codes[starts[:, None] + np.arange(window)], 0).astype(">u4")
        low = self._strings(rows)
        self.low, at, pattern = np.unique(low, return_index=True, return_inverse=True)
        self.sizes = sizes[at]
        self.high = self._strings(np.where(np.arange(window) < self.sizes[:, None], rows[at], 0xFFFFFFFF).astype(">u4"))
        order = np.argsort(pattern, kind="stable")  # the items of each distinct window
        self.items = np.array(ids, np.int64)[items[order]]
        self.item_from = np.searchsorted(pattern[order], np.arange(len(self.low) + 1))
        self.shortest = int(self.sizes.min()) if len(self.sizes) else 0

    def _strings(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in a run of texts: the first word of each, and the distinct window found there."""
        n, none = len(hashes), np.zeros(0, np.int64)
        if not n or not len(self.low):
            return none, none
        found = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[found] == hashes, found + 1, 0)
        stops = np.flatnonzero(codes == 0)
        ends = np.r_[stops, n][np.searchsorted(stops, np.arange(n))]
        ends = np.minimum(ends, np.repeat(first[1:], np.diff(first)))
        suffixes = np.flatnonzero(ends - np.arange(n) >= self.shortest)
        if not len(suffixes):
            return none, none
        padded = np.r_[codes, np.zeros(self.window, np.int64)]
        reach = np.arange(self.window)
        rows = np.where(reach < (ends - np.arange(n))[suffixes, None], padded[suffixes[:, None] + reach], 0).astype(">u4")
        strings = self._strings(rows)
        order = np.argsort(strings)
        suffixes, strings = suffixes[order], strings[order]
        low, high = np.searchsorted(strings, self.low), np.searchsorted(strings, self.high, "right")
        counts = high - low
        at = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        return suffixes[at], np.repeat(np.arange(len(self.low)), counts)


def _blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[ItemWindows]:
    """The items in blocks of bounded size; one block at a time is in the driver's memory."""
    ids, texts, size = [], [], 0
    for item, text in items.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= block_bytes:
            yield ItemWindows(ids, texts, window)
            ids, texts, size = [], [], 0
    yield ItemWindows(ids or [0], texts or [""], window)


def _match(block):
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        items, counts, hits, found_items = block.value, [], [], []
        earlier = [batch.column(c).to_pylist() for c in ("matched_words", "matched_items")]
        for i, j, hashes, first in _words(batch.column("text")):
            at, window = items.find(hashes, first)
            covered = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + items.sizes[window], -1)
            covered = np.cumsum(covered[:-1]) > 0
            doc = np.searchsorted(first, at, "right") - 1
            counts += np.diff(first).tolist()
            hit = set(doc.tolist())
            for d in range(j - i):
                words, ids = earlier[0][i + d], earlier[1][i + d]
                if d in hit:
                    mask = covered[first[d]:first[d + 1]].copy()
                    for span in words:
                        mask[span["first"]:span["end"]] = True
                    turns = np.flatnonzero(np.diff(np.r_[False, mask, False])).tolist()
                    words = [{"first": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]
                    windows = np.unique(window[doc == d])
                    ids = sorted({*ids, *(x for w in windows for x in items.items[items.item_from[w]:items.item_from[w + 1]].tolist())})
                hits.append(words)
                found_items.append(ids)
        return [pa.array(counts, pa.int64()),
                pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                pa.array(found_items, pa.list_(pa.int64()))]
    return compute


_SPANS, _IDS = "array<struct<first:int,end:int>>", "array<bigint>"


def with_benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to every document where it repeats ``window`` consecutive words of an item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.  An item of fewer words is looked up whole.  Adds word_count,
    matched_words (spans of word positions, end exclusive) and matched_items
    (ascending item_ids); columns of these names are replaced.

    A null text has no words; items with a null text or item_id are skipped.
    The items are broadcast in blocks of ``block_bytes``, one pass for each.
    """
    spark = docs.sparkSession
    found = docs.drop("matched_words", "matched_items").withColumns(
        {"matched_words": F.expr(f"cast(array() as {_SPANS})"), "matched_items": F.expr(f"cast(array() as {_IDS})")})
    for block in _blocks(items, window, block_bytes):
        sent = spark.sparkContext.broadcast(block)
        found = add_columns(found, f"word_count long, matched_words {_SPANS}, matched_items {_IDS}", _match(sent))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no window of any item, with all their own columns."""
    aside = {c: f"_own_{c}" for c in docs.columns if c in ("word_count", "matched_words", "matched_items")}
    found = with_benchmark_matches(docs.withColumnsRenamed(aside), items, window)
    clean = found.where(F.size("matched_items") == 0).drop("word_count", "matched_words", "matched_items")
    return clean.withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)
