"""Removal of long passages that an earlier document already holds.

A window is ``window`` consecutive words.  Every window is represented by the
token k-mer with the smallest hash inside it, so equal windows have the same
representative wherever they occur.  These k-mers are the edges of a sparse
De Bruijn graph.  Where all occurrences of an edge continue alike on both
sides, the path around it does not branch: it is compacted into one record,
and all its windows first occur where the edge does.  Only windows around
branching edges are compared one by one, by their source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import written
from budgetlens.llm.words import WHITE_SPACE, SpanHasher, hash_words, split_words, text_slices

_LAST = (1 << 63) - 1
_EDGES = "edge long, doc long, row long, before long, after long"
_WINDOWS = "edge long, content long, doc long, row long, start int"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


class _Windows:
    """The windows and their representative edges in a run of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int, k: int) -> None:
        self.starts, self.ends, self.first = split_words(data, offsets, WHITE_SPACE)
        n, self.span, self.k, self.window = len(self.starts), window - k, k, window
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.edge = np.zeros(0, np.uint64)
        if n < window:
            return
        self.hasher = SpanHasher(hash_words(data, self.starts, self.ends))
        at = np.arange(n - k + 1)
        self.kmers = self.hasher(at, at + k) | np.uint64(1)
        self.edge = _sliding(self.kmers, self.span + 1, np.minimum)
        self.edge[self.doc[:n - window + 1] != self.doc[window - 1:]] = 0  # not inside one text

    def edges(self) -> tuple[np.ndarray, ...]:
        """Of each chosen k-mer: its text, its hash, and hashes of the words that its windows reach before and after."""
        if not len(self.edge):
            return (np.zeros(0, np.int64),) + (np.zeros(0, np.uint64),) * 3
        padding = np.zeros(self.span, np.uint64)
        chosen = np.flatnonzero(_sliding(np.concatenate([padding, self.edge, padding]), self.span + 1, np.maximum) == self.kmers)
        doc = self.doc[chosen]
        before = self.hasher(np.maximum(self.first[doc], chosen - self.span), chosen + self.k)
        after = self.hasher(chosen, np.minimum(self.first[doc + 1], chosen + self.window))
        return doc, self.kmers[chosen], before, after


def _column(batch: pa.RecordBatch, name: str, i: int, j: int) -> np.ndarray:
    return batch.column(name).slice(i, j - i).to_numpy(zero_copy_only=False)


def _find_edges(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                doc, edge, before, after = _Windows(data, offsets, window, k).edges()
                ids, rows = _column(batch, "doc", i, j), _column(batch, "row", i, j)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (edge.view(np.int64), ids[doc], rows[doc], before.view(np.int64), after.view(np.int64))],
                    ["edge", "doc", "row", "before", "after"])
    return run


def _known(batch: pa.RecordBatch, i: int, j: int, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
    """Of each window: the first document that holds its edge (the last possible id if no other does), and whether the edge branches."""
    first, branches = np.full(len(windows.edge), _LAST), np.zeros(len(windows.edge), bool)
    edges = batch.column("edges").slice(i, j - i)
    flat = edges.flatten()
    if not len(flat) or not len(windows.edge):
        return first, branches
    lengths = edges.value_lengths().fill_null(0).to_numpy()
    place = np.uint64(0x9FB21C651E98DF25)
    keys = flat.field("edge").to_numpy().view(np.uint64) + np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths) * place
    order = np.argsort(keys)
    keys = keys[order]
    doc = windows.doc[:len(windows.edge)]
    turns = np.flatnonzero(np.r_[True, (windows.edge[1:] != windows.edge[:-1]) | (doc[1:] != doc[:-1])])
    wanted = windows.edge[turns] + doc[turns].astype(np.uint64) * place
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = (keys[found] == wanted) & (windows.edge[turns] != 0)
    runs = np.diff(np.r_[turns, len(windows.edge)])
    firsts = flat.field("first").to_numpy()[order][found]
    branching = flat.field("branches").to_numpy(zero_copy_only=False)[order][found]
    return np.repeat(np.where(hit, firsts, _LAST), runs), np.repeat(hit & branching, runs)


def _branching_windows(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                windows = _Windows(data, offsets, window, k)
                at = np.flatnonzero(_known(batch, i, j, windows)[1])
                if not len(at):
                    continue
                doc = windows.doc[at]
                content = windows.hasher(at, at + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (windows.edge[at].view(np.int64), content.view(np.int64), _column(batch, "doc", i, j)[doc],
                                           _column(batch, "row", i, j)[doc], (at - windows.first[doc]).astype(np.int32))],
                    ["edge", "content", "doc", "row", "start"])
    return run


def _remove(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                windows = _Windows(data, offsets, window, k)
                ids, n = _column(batch, "doc", i, j), len(windows.starts)
                first, branches = _known(batch, i, j, windows)
                repeated = np.flatnonzero((first < ids[windows.doc[:len(first)]]) & ~branches)
                seen = batch.column("starts").slice(i, j - i)
                lengths = seen.value_lengths().fill_null(0).to_numpy()
                repeated = np.r_[repeated, seen.flatten().to_numpy() + np.repeat(windows.first[:-1], lengths)]
                covered = np.zeros(n + 1, np.int64)
                np.add.at(covered, repeated, 1)
                np.add.at(covered, repeated + window, -1)
                kept = np.cumsum(covered[:-1]) == 0
                counts = np.r_[0, np.cumsum(kept)][windows.first]
                raw, texts = data.tobytes(), []
                for d in range(j - i):
                    a, b = windows.first[d], windows.first[d + 1]
                    words = raw[offsets[d]:offsets[d + 1]].split()
                    if counts[d + 1] - counts[d] < b - a:
                        words = [words[x] for x in np.flatnonzero(kept[a:b])]
                    texts.append(b" ".join(words))
                total = np.diff(windows.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(total), pa.array(total - np.diff(counts)), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_repeated_spans(docs: DataFrame, window: int = 50, k: int = 16) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller doc_id.

    Words are separated by white space and compared unchanged; windows are
    judged on the input, not on what is left.  Returns doc_id, n_words,
    n_removed and kept (the remaining words joined by one space).

    A null text has no words, a null doc_id counts as the largest, and rows
    with the same doc_id never shorten each other.  ``k`` (less than
    ``window``) only sets how many edges are compared, not the result.
    """
    texts = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"),
    )
    edges = texts.select("text", "doc", "row").mapInArrow(_find_edges(window, k), _EDGES)
    repeated = written(
        edges.groupBy("edge").agg(
            F.min("doc").alias("first"), F.max("doc").alias("last"),
            ((F.min("before") != F.max("before")) | (F.min("after") != F.max("after"))).alias("branches"),
        ).where("first < last").drop("last"),
        "repeated-edges",
    )
    known = written(
        edges.select("edge", "doc", "row").join(repeated, "edge")
        .where("branches or first < doc")
        .groupBy("doc", "row").agg(F.collect_set(F.struct("edge", "first", "branches")).alias("edges")),
        "document-edges",
    )
    windows = written(
        texts.select("text", "doc", "row").join(known.where("exists(edges, e -> e.branches)"), ["doc", "row"])
        .select("text", "doc", "row", "edges").mapInArrow(_branching_windows(window, k), _WINDOWS),
        "branching-windows",
    )
    firsts = written(
        windows.groupBy("edge", "content").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where("first < last").drop("last"),
        "first-windows",
    )
    starts = (
        windows.join(firsts, ["edge", "content"]).where("first < doc")
        .groupBy("doc", "row").agg(F.collect_set("start").alias("starts"))
    )
    found = known.join(starts, ["doc", "row"], "left")
    return (
        texts.join(found, ["doc", "row"], "left").select("doc_id", "text", "doc", "edges", "starts")
        .mapInArrow(_remove(window, k), "doc_id long, n_words long, n_removed long, kept string")
    )
