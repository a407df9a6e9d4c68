"""Near-copies of documents by Order MinHash and banded alignment.

A text is the sequence of its word shingles, each labelled with how often it
occurred before.  A sketch draws the few labelled shingles with the smallest
hashes and keeps them in text order, so that it agrees only where the texts
hold the same passages in the same order.  Texts that share a sketch are
aligned.  A large group of variants of one text is not compared pair by pair:
its texts are aligned with the most central one, and only those that differ
from it in the same shingles are compared further.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.components import components
from budgetlens.llm.tables import written
from budgetlens.llm.words import LOWER, WHITE_SPACE, SpanHasher, hash_words, mix, split_words, text_slices

#: Values hashed at once for one long text.
_AT_ONCE = 1 << 21

#: Texts of so many shingles at most also have sketches of two shingles.  One
#: shingle more or less changes most of their longer sketches, or all.
_SHORT = 40

#: Texts of a group that are all compared with each other; larger groups are divided first.
_SMALL_GROUP = 32

#: Sketches, and shingles in each, of what sets a text apart from the central one.  Texts 80 % alike share a third of
#: these shingles or more, unless one of them is much closer to the central text.
_DIFFERENCE_SKETCHES, _DIFFERENCE_LENGTH = 60, 2


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labelled shingles of a run of texts, each text's first one, and two hashes of each text's words.

    A text of fewer than ``size`` words is one shingle.
    """
    data = LOWER[data]
    starts, ends, first = split_words(data, offsets, WHITE_SPACE)
    words = hash_words(data, starts, ends)
    hasher = SpanHasher(words)
    counts = np.diff(first)
    number = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.r_[0, np.cumsum(number)]
    doc = np.repeat(np.arange(len(counts)), number)
    at = np.arange(begin[-1]) - begin[doc] + first[doc]
    shingles = hasher(at, np.minimum(at + size, first[doc + 1]))
    keys = shingles + doc.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]][:len(keys)])
    seen = np.empty(len(keys), np.uint64)
    seen[order] = np.arange(len(keys)) - np.repeat(new, np.diff(np.r_[new, len(keys)]))
    labelled = np.where(seen > 0, mix(shingles ^ mix(seen + np.uint64(1))), shingles)
    return labelled, begin, np.stack([hasher(first[:-1], first[1:]), SpanHasher(mix(words))(first[:-1], first[1:])])


def _sketches(shingles: np.ndarray, draws: np.ndarray, length: int) -> np.ndarray:
    """For each draw, a hash of its ``length`` smallest shingles in text order."""
    length = min(length, len(shingles))
    out = []
    step = max(1, _AT_ONCE // len(shingles))
    for i in range(0, len(draws), step):
        ranked = shingles * draws[i:i + step, None]
        ranked ^= ranked >> np.uint64(32)
        ranked *= np.uint64(0xD6E8FEB86659FD93)
        at = np.argpartition(ranked, length - 1, axis=1)[:, :length] if length < len(shingles) else np.tile(np.arange(length), (len(ranked), 1))
        at.sort(axis=1)
        sketch = draws[i:i + step].copy()
        for column in at.T:
            sketch = mix(sketch ^ shingles[column]) + np.uint64(1)
        out.append(sketch)
    return np.concatenate(out)


def _sketch(size: int, bands: int, length: int):
    draws = mix(np.arange(1, 2 * bands + 1, dtype=np.uint64)) | np.uint64(1)

    def sketches(shingles: np.ndarray) -> np.ndarray:
        own = _sketches(shingles, draws[:bands], length)
        return np.r_[own, _sketches(shingles, draws[bands:], 2)] if len(shingles) <= _SHORT else own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                shingles, begin, contents = _shingles(data, offsets, size)
                rows = [sketches(shingles[a:b]).view(np.int64) if b > a else None for a, b in zip(begin, begin[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(contents[0].view(np.int64)), pa.array(contents[1].view(np.int64)),
                     pa.array(np.diff(begin)), pa.array(rows, pa.list_(pa.int64()))],
                    ["doc_id", "content", "check", "shingles", "sketches"])
    return run


def aligned_share(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """Shingles in the best alignment of two texts, as a share of all their distinct places.

    Both hold labelled shingles, so each value occurs once in either.  Texts
    as similar as asked never drift further apart than the band, and shingles
    outside it are not aligned.
    """
    n, m = len(a), len(b)
    if min(n, m) < similarity * max(n, m) or not n:
        return 0.0
    _, at, other = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = int((n + m) * (1 - similarity) / (1 + similarity)) + 1
    inside = np.abs(at - other) <= band
    other = other[inside][np.argsort(at[inside])]
    if np.all(other[1:] > other[:-1]):
        longest = len(other)
    else:
        tails: list[int] = []
        for x in other.tolist():
            k = bisect_left(tails, x)
            tails[k:k + 1] = [x]
        longest = len(tails)
    return longest / (n + m - longest)


def _align(size: int, similarity: float):
    """Whether two texts are near-copies and, where ``divide`` is set, the shingles that only one of them has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, apart, divide = [], [], batch.column("divide").to_pylist()
            for i, j, data, offsets in text_slices(batch.column("text_a")):
                a, a_from, _ = _shingles(data, offsets, size)
                for k, end, data, offsets in text_slices(batch.column("text_b").slice(i, j - i)):
                    b, b_from, _ = _shingles(data, offsets, size)
                    for d in range(k, end):
                        one, other = a[a_from[d]:a_from[d + 1]], b[b_from[d - k]:b_from[d - k + 1]]
                        near.append(aligned_share(one, other, similarity) >= similarity)
                        apart.append(np.setxor1d(one, other, assume_unique=True).view(np.int64) if divide[i + d] else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(near, pa.bool_()), pa.array(apart, pa.list_(pa.int64()))], ["a", "b", "near", "apart"])
    return run


def _sketch_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketches of what sets text a apart within the group around text b."""
    draws = mix(np.arange(1, _DIFFERENCE_SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        group = mix(batch.column("b").to_numpy().astype(np.uint64))
        ends = np.cumsum(batch.column("own").value_lengths().to_numpy(zero_copy_only=False))
        shingles = batch.column("own").flatten().to_numpy().view(np.uint64)
        sketches = [_sketches(shingles[i:j], draws, _DIFFERENCE_LENGTH) ^ g for i, j, g in zip([0, *ends[:-1]], ends, group)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("a").to_numpy(), _DIFFERENCE_SKETCHES)), pa.array(np.concatenate(sketches or [shingles]).view(np.int64))], ["a", "sketch"])


def near_copies(docs: DataFrame, similarity: float = 0.8, size: int = 5, bands: int = 20, length: int = 5) -> DataFrame:
    """The class of near-copies of every document: columns doc_id and class_id, the smallest doc_id of the class.

    Two texts are linked if an alignment of their shingles of ``size`` words
    (A-Z in lower case, split at white space) covers ``similarity`` of them,
    in the sense of the Jaccard index; classes are connected components.
    Texts of equal words are one text from the start, whatever their number.

    A pair at the threshold shares one of the ``bands`` sketches, or one of as
    many shorter ones if the texts are short, with more than 99.9 %
    probability.  In the texts with a sketch in common, each is
    compared with one of them, drawn anew for every sketch, first with the one
    it shares most sketches with, and then, if still apart, with the others.
    Where such texts are still in several classes, small groups are compared
    pair by pair.  In large ones, each text is aligned with the one that shares
    most sketches with any text.  Two variants of it are near-copies of each
    other only if they are both close to it or differ from it in the same
    shingles, so texts that share a sketch of these differences form the next,
    smaller groups, until none is left.

    Texts without words are copies of nothing.  Rows with a null doc_id have a
    null class.  Rows that repeat a doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(
        texts.mapInArrow(_sketch(size, bands, length), "doc_id long, content long, check long, shingles long, sketches array<long>"), "sketches")
    worded = sketches.where("doc_id is not null and sketches is not null")
    contents = written(worded.groupBy("content", "check").agg(F.min("doc_id").alias("node")), "contents")
    distinct = worded.join(contents.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    shared = distinct.select(F.col("doc_id").alias("a"), F.explode("sketches").alias("sketch")).distinct()
    # XOR with the sketch orders the ids differently in each group
    leaders = written(
        shared.groupBy("sketch").agg(F.min(F.expr("a ^ sketch")).alias("low"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("sketch", F.expr("low ^ sketch").alias("b")),
        "leaders",
    )
    pairs = written(shared.join(leaders, "sketch").where("a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "pairs")

    # only texts with a sketch in common are read from here on
    classes = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("class", F.col("node")), "classes")
    paired = written(texts.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "paired-texts")

    def aligned(pairs: DataFrame) -> DataFrame:
        text_of = lambda c: paired.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
        both = written(pairs.select("a", "b", "divide"), "candidates").join(text_of("a"), "a").join(text_of("b"), "b")
        both = both.select("a", "b", "divide", "text_a", "text_b")
        return written(both.mapInArrow(_align(size, similarity), "a long, b long, near boolean, apart array<long>"), "aligned")

    def linked(pairs: DataFrame) -> DataFrame:
        return aligned(pairs.withColumn("divide", F.lit(False))).where("near")

    def apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
        class_of = lambda c: classes.select(F.col("node").alias(c), F.col("class").alias(f"class_{c}"))
        return pairs.join(class_of("a"), "a").join(class_of("b"), "b").where("class_a != class_b")

    def merged(classes: DataFrame, links: DataFrame) -> DataFrame:
        across = apart(links, classes).select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
        lower = components(across).select(F.col("node").alias("class"), F.col("class").alias("lowest"))
        return written(classes.join(lower, "class", "left").select("node", F.coalesce("lowest", "class").alias("class")), "classes")

    best = pairs.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    classes = merged(classes, linked(best))
    classes = merged(classes, linked(apart(pairs.join(best, ["a", "b"], "left_anti"), classes)))

    def undecided(placed: DataFrame) -> DataFrame:
        """Members (sketch, a) of the groups that hold several classes, with class, group size n and the sum of a text's group sizes."""
        classed = placed.join(classes.withColumnRenamed("node", "a"), "a")
        groups = classed.groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("n"))
        members = written(classed.join(groups.where("low < high").select("sketch", "n"), "sketch"), "open-groups")
        return members.join(members.groupBy("a").agg(F.sum("n").alias("reach")), "a")

    paired_sketches = distinct.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    def distinguished(compared: DataFrame) -> DataFrame:
        """Groups of texts that differ from a central one in the same shingles, leaving out those that most texts around it differ in."""
        divided = compared.where("size(apart) > 0").select("a", "b", "apart")
        sizes = divided.groupBy("b").agg(F.count(F.lit(1)).alias("texts"))
        usual = divided.select("b", F.explode("apart").alias("shingle")).groupBy("b", "shingle").agg(F.count(F.lit(1)).alias("n"))
        usual = written(usual.join(sizes, "b").where("2 * n > texts").groupBy("b").agg(F.collect_list("shingle").alias("usual")), "usual-differences")
        own = divided.join(usual, "b", "left").select("a", "b", F.array_except("apart", F.coalesce("usual", F.array().cast("array<long>"))).alias("own"))
        return own.where("size(own) > 0").mapInArrow(_sketch_differences, "a long, sketch long")

    members = undecided(paired_sketches.select(F.col("doc_id").alias("a"), F.explode("sketches").alias("sketch")).distinct())
    while not members.isEmpty():
        small, large = members.where(F.col("n") <= _SMALL_GROUP), members.where(F.col("n") > _SMALL_GROUP)
        others = small.select("sketch", F.col("a").alias("b"), F.col("class").alias("class_b"))
        within = small.join(others, "sketch").where("a < b and class != class_b").select("a", "b", F.lit(False).alias("divide"))
        # the text that the others were made from shares sketches with most of them
        centres = large.groupBy("sketch").agg(F.max(F.struct("reach", "a")).alias("top"))
        around = written(large.join(centres, "sketch").select("a", "top").distinct(), "central-texts")
        highest = around.groupBy("a").agg(F.max("top").alias("top"))
        against = lambda texts, divide: texts.select("a", F.col("top.a").alias("b"), F.lit(divide).alias("divide")).where("a != b")
        pairs = within.union(against(around, False)).union(against(highest, True))
        compared = aligned(pairs.groupBy("a", "b").agg(F.max("divide").alias("divide")))
        links = compared.where("near")
        if not links.isEmpty():
            classes = merged(classes, links)
        members = undecided(distinguished(compared).distinct())
    found = contents.join(classes, "node", "left").select("content", "check", F.coalesce("class", "node").alias("class"))
    found = written(found, "content-classes")
    return sketches.join(found, ["content", "check"], "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("class_id"))


def drop_near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class of near-copies, the one with the smallest doc_id, with all columns."""
    dropped = near_copies(docs, similarity).where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
