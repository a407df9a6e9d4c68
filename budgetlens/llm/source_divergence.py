"""How far the wording of each source lies from that of the other sources of its language.

Terms are kept in a term-major index.  A source scatters its terms through the
index into one dense row with a place for every other source, so no pair of
postings ever becomes a row.  Terms that only one of two sources uses are
settled from the smoothed share that an unused term has in the other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.tables import written
from budgetlens.llm.words import LOWER, byte_set, split_words, text_slices

#: Everything in ASCII but letters.
_NO_LETTER = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

#: Bytes of text whose terms are counted together before they leave a task.
_COUNTED_AT_ONCE = 1 << 23

#: Postings (term, source) that one block of the index holds on average.
_BLOCK = 200_000

#: Shares are whole numbers of billionths.
_UNIT_DIGITS = 9


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, for a run of texts at a time."""
    for batch in batches:
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for i, j, data, offsets in text_slices(batch.column("text"), _COUNTED_AT_ONCE):
            data = LOWER[data]
            starts, ends, first = split_words(data, offsets, _NO_LETTER)
            ends_at = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
            letters = data[~_NO_LETTER[data]]
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends_at), pa.py_buffer(letters)).dictionary_encode()
            terms = len(words.dictionary)
            if not terms:
                continue
            doc = np.repeat(np.arange(i, j), np.diff(first))
            own, times = np.unique(doc * terms + words.indices.to_numpy(), return_counts=True)
            cells, at = np.unique(group[own // terms] * terms + own % terms, return_inverse=True)
            groups = cells // terms
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(groups // len(sources.dictionary))), sources.dictionary.take(pa.array(groups % len(sources.dictionary))),
                 words.dictionary.take(pa.array(cells % terms)).cast(pa.string()),
                 pa.array(np.bincount(at, times).astype(np.int64)), pa.array(np.bincount(at))],
                ["lang", "source", "term", "n", "docs"])


def smoothed_share(n: np.ndarray, total: np.ndarray, kinds: int, prior: int) -> np.ndarray:
    """1 + floor(10**9 * (n + prior) / (total + prior * kinds)), exact for up to 10**15 occurrences."""
    rest, whole = n + prior, total + prior * kinds
    share = np.zeros_like(rest)
    for _ in range(_UNIT_DIGITS // 3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def _compare(prior: int, top: int):
    """Compare all sources of one language over one block of its terms."""

    def run(key: tuple, postings: pa.Table, peers: pa.Table) -> pa.Table:
        names = np.array(peers["source"].to_pylist(), object)
        totals, kinds = peers["total"].to_numpy(), peers["kinds"][0].as_py()
        columns: list[list] = [[], [], [], []]

        def emit(source, part: str, item, value) -> None:
            for column, values in zip(columns, np.broadcast_arrays(source, part, item, value)):
                column.append(values)

        if not kinds or not len(postings):
            for g in range(len(names)):
                emit(names[g], "pair", np.delete(names, g), np.int64(0))
        else:
            # the index, by term and then by source
            terms, term = np.unique(np.array(postings["term"].to_pylist(), object), return_inverse=True)
            place = {name: i for i, name in enumerate(names)}
            source = np.array([place[s] for s in postings["source"].to_pylist()])
            n = postings["n"].to_numpy()
            order = np.lexsort((source, term))
            term, source, n = term[order], source[order], n[order]
            index = np.searchsorted(term, np.arange(len(terms) + 1))
            share = smoothed_share(n, totals[source], kinds, prior)
            unused = smoothed_share(np.zeros(len(names), np.int64), totals, kinds, prior)
            everywhere = smoothed_share(np.add.reduceat(n, index[:-1]), np.int64(totals.sum()), kinds, prior)
            for g in range(len(names)):
                mine = np.flatnonzero(source == g)
                own, base = share[mine], np.abs(unused[g] - unused)
                # my terms against sources that do not use them, from sums of my ordered shares
                ranked = np.sort(own)
                sums = np.r_[0, np.cumsum(ranked)]
                below = np.searchsorted(ranked, unused)
                alone = sums[-1] - 2 * sums[below] + (2 * below - len(own)) * unused - len(own) * base
                # my terms scattered through the index to the sources that do
                lengths = np.diff(index)[term[mine]]
                each = np.repeat(np.arange(len(mine)), lengths)
                at = np.arange(len(each)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + index[term[mine]][each]
                peer, a, b = source[at], own[each], share[at]
                both = np.zeros(len(names), np.int64)
                np.add.at(both, peer, np.abs(a - b) - np.abs(a - unused[peer]) - np.abs(unused[g] - b) + base[peer])
                others = np.arange(len(names)) != g
                emit(names[g], "pair", names[others], (len(terms) * base + alone + both)[others])
                emit(names[others], "pair", names[g], alone[others])
                excess = own - everywhere[term[mine]]
                best = np.lexsort((term[mine], -excess))[:top]
                best = best[excess[best] > 0]
                emit(names[g], "term", terms[term[mine][best]], excess[best])
        kind = [pa.string(), pa.string(), pa.string(), pa.int64()]
        found = [pa.array(np.concatenate(c) if c else [], k) for c, k in zip(columns, kind)]
        return pa.Table.from_arrays([pa.array([key[0].as_py()] * len(found[0]), pa.string()), *found], ["lang", "source", "part", "item", "value"])

    return run


def source_divergence(docs: DataFrame, min_docs: int = 30, prior: int = 5, top: int = 50) -> DataFrame:
    """Distance between the wordings of the sources of each language, and the terms that set each source apart.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower
    case.  A language keeps those in at least ``min_docs`` of its documents.
    The share of a kept term is its count plus ``prior`` over the sum of all,
    in whole billionths.  Returns lang, source, part, item, value and rank:

    - part ``pair``: item is another source of the language and value the sum
      of the absolute differences of all shares, largest first;
    - part ``term``: item is a term that is more frequent in the source than
      in the language and value the difference, the ``top`` largest.

    Equal values are ranked by item.  Null languages, sources and texts count
    as empty strings.  Sources without kept terms are compared as well; a
    language without any has distances of 0.  Texts of any length are read
    whole, repeated rows count each time, and other columns are ignored.  An
    empty table gives no rows.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = docs.select(text("lang"), text("source"), text("text"))
    found = rows.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")
    kept = counts.select(
        "lang", "term", "source", "n", F.sum("docs").over(same_term).alias("docs"),
        (F.min("source").over(same_term) == F.col("source")).cast("long").alias("first"))
    postings = written(kept.where(F.col("docs") >= min_docs).drop("docs"), "postings")

    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kinds = postings.groupBy("lang").agg(F.sum("first").alias("kinds"))
    blocks = 1 + postings.count() // _BLOCK
    peers = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kinds", F.lit(0)).alias("kinds"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    blocked = postings.select("lang", "term", "source", "n", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    compared = blocked.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInArrow(
        _compare(prior, top), "lang string, source string, part string, item string, value long")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
