"""A hierarchical Pitman-Yor language model over words.

Every word has a restaurant for the words that follow it, and all these
restaurants share a parent.  The counts and seatings of all restaurants are
Spark tables, so the model grows with the corpus.  Gibbs sampling reseats
every customer in each sweep, and scores use averages over many seatings.

The probability of a word is its share in the parent times what its context
leaves open, and more if the two were seen together.  So the score of a text
is a sum of one number for each of its words and each pair of neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import written
from budgetlens.llm.words import LOWER, WHITE_SPACE, hash_words, mix, split_words, text_slices

#: The token after the last word of every text; the first word follows it as well.
END = np.uint64(0)
#: Tells the keys of pairs from those of words.
_PAIR = 0x2545F4914F6CDD1D


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the end of each text, and the first token of each text (one more entry than texts).

    A-Z count as lower case.
    """
    data = LOWER[data]
    starts, ends, first = split_words(data, offsets, WHITE_SPACE)
    return np.insert(hash_words(data, starts, ends) | np.uint64(1), first[1:], END), first + np.arange(len(first))


def _pair_keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each, and a 64-bit key of the two; ``_pair_key`` is the same in Spark."""
    before = np.r_[END, tokens[:-1]]
    return before, (before << np.uint64(1) | before >> np.uint64(63)) ^ tokens ^ np.uint64(_PAIR)


def _pair_key() -> Column:
    turned = F.shiftleft("context", 1).bitwiseOR(F.shiftrightunsigned("context", 63))
    return turned.bitwiseXOR(F.col("word")).bitwiseXOR(F.lit(_PAIR))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            tokens, _ = _tokens(data, offsets)
            before, keys = _pair_keys(tokens)
            _, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[at].view(np.int64)), pa.array(tokens[at].view(np.int64)), pa.array(n)], ["context", "word", "n"])


#: Up to this many customers of a dish, the number of their tables is drawn from its exact distribution.
_EXACT = 128


@cache
def _log_seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers (row) at t tables (column), by the Stirling recursion."""
    ways = np.full((_EXACT + 1, _EXACT + 1), -np.inf)
    ways[1, 1] = 0
    tables = np.arange(1, _EXACT + 1)
    with np.errstate(divide="ignore"):
        for n in range(1, _EXACT):
            ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], ways[n, 1:] + np.log(np.maximum(n - discount * tables, 0)))
    return ways


def seat_customers(keys: np.ndarray, customers: np.ndarray, opens: np.ndarray, share: np.ndarray, discount: float, seed: int, samples: int) -> np.ndarray:
    """Seat all ``customers`` of each dish anew, ``samples`` times, and return its mean number of tables.

    ``opens`` is what the strength and the tables of all other dishes leave
    open, and ``share`` the dish's probability in the parent.  The number of
    tables is drawn from its distribution given these.  For more than 128
    customers, where this is narrow, its mean is found by a saddle point.
    Draws depend on ``keys`` and ``seed`` only, so a task that runs again
    draws the same.
    """
    tables, ways = np.ones(len(customers)), _log_seatings(discount)
    for low, high in ((1, 4), (4, 16), (16, _EXACT)):
        at = np.flatnonzero((customers > low) & (customers <= high))
        weight = np.cumsum(np.log((opens[at, None] + discount * np.arange(high)) * share[at, None]), axis=1) + ways[customers[at], 1:high + 1]
        below = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        total = 0
        for sample in range(samples):
            drawn = mix(keys[at] + mix(np.array([1 + seed * samples + sample], np.uint64))) / 2.0 ** 64
            total = total + (below < (drawn * below[:, -1])[:, None]).sum(axis=1)
        tables[at] += total / samples
    at = np.flatnonzero(customers > _EXACT)
    few, many = np.full(len(at), 1e-9), np.full(len(at), 700.0)
    for _ in range(50):
        y = (few + many) / 2
        new = -np.expm1(-discount * y)
        tables[at] = 1 + (opens[at] + discount) * share[at] * new / discount / (1 - share[at] * new)
        enough = tables[at] * -np.expm1(-y) * np.exp((1 - discount) * y) * discount / new > customers[at]
        few, many = np.where(enough, few, y), np.where(enough, y, many)
    tables[at] = np.minimum(tables[at], customers[at])
    return tables


def _seating(discount: float, seed: int, samples: int):
    """Turn rows (context, word, n, opens, share) into (context, word, n, tables)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, n, opens, share = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
            keys = mix(context.view(np.uint64)) ^ word.view(np.uint64)
            tables = seat_customers(keys, n, opens, share, discount, seed, samples)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables)], ["context", "word", "n", "tables"])
    return run


def _parent_seating(kinds: int, discount: float, strength: float, seed: int, samples: int):
    """Add the parent's tables to rows (word, n, opened, served); its customers are the tables served elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, served = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 3))
            opens, share = np.full(len(words), strength + discount * (kinds - 1)), np.full(len(words), 1 / (kinds + 1))
            tables = seat_customers(words.view(np.uint64), served.astype(np.int64), opens, share, discount, seed, samples)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], ["word", "n", "opened", "served", "tables"])
    return run


def _most_frequent(counted: DataFrame, limit: int) -> Column:
    """Condition on n that holds for the most frequent rows, ``limit`` at most."""
    # counts in steps of 2 %: a few hundred levels tell from which one on the rows are few enough
    level, room, lowest = F.floor(F.log("n") * 50), limit, None
    for step, rows in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        if (room := room - rows) < 0:
            break
        lowest = step
    return F.lit(False) if lowest is None else level >= lowest


def _with_totals(pairs: DataFrame, totals: DataFrame, frequent: Column, key: str, value: str) -> DataFrame:
    """Add ``value`` of the word in column ``key``.

    Frequent words, a bounded number, are broadcast, so that no hot word is
    shuffled; the pairs of all others are joined by their word.
    """
    known = totals.where(frequent).select(F.col("word").alias(key), value)
    others = totals.where(~frequent).select(F.col("word").alias(key), value)
    rest = pairs.join(F.broadcast(known.select(key)), key, "left_anti").join(others, key)
    return pairs.join(F.broadcast(known), key).unionByName(rest)


def _tables_by_word(pairs: DataFrame) -> DataFrame:
    """Per word: its count n, the tables opened in its own restaurant, and the tables served with it in all others."""
    none = F.lit(0.0)
    return pairs.select(F.explode(F.array(
        F.struct(F.col("context").alias("word"), F.lit(0).cast("long").alias("n"), F.col("tables").alias("opened"), none.alias("served")),
        F.struct("word", "n", none.alias("opened"), F.col("tables").alias("served")),
    )).alias("side")).select("side.*").groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "opened", "served")))


@dataclass
class LanguageModel:
    """What scoring adds up: ``effects`` has a row for every word and every pair of neighbours seen in training.

    Its columns are key, n (training count), is_word and score (log10).  The
    rows for which ``frequent`` holds are broadcast.
    """

    effects: DataFrame
    frequent: Column
    tokens: int
    kinds: int
    unseen: float


def fit_language_model(docs: DataFrame, frequent: int = 1 << 18, sweeps: int = 3, samples: int = 8, discount: float = 0.8, strength: float = 1.0) -> LanguageModel:
    """Learn from every word of every text of ``docs``; null and empty texts count as one end.

    In each of the ``sweeps`` all customers are seated anew, ``samples``
    times, given the tables of the sweep before.  At most ``frequent`` words
    or pairs are broadcast at a time; all others are joined.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    pairs = written(texts.mapInArrow(_count_pairs, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n")), "word-pairs")
    single = pairs.where("n = 1").withColumn("tables", F.lit(1.0))
    seated = pairs.where("n > 1").withColumn("tables", F.lit(1.0))
    # every pair has one table at least; only what repeated pairs have beyond that changes
    least = written(_tables_by_word(pairs.withColumn("tables", F.lit(1.0))), "word-tables")
    often, kinds, words = _most_frequent(least, frequent), least.count(), least
    for sweep in range(sweeps + 1):
        words = written(words.mapInArrow(
            _parent_seating(kinds, discount, strength, 100 + sweep, samples), "word long, n long, opened double, served double, tables double"), "word-shares")
        sums = words.agg(*(F.sum(c).alias(c) for c in ("n", "served", "tables"))).first()
        served, spare = sums.served or 0.0, (strength + discount * (sums.tables or 0.0)) / (kinds + 1)
        share = (F.col("served") - discount * F.col("tables") + spare) / (strength + served)
        totals = words.select("word", "n", (strength + discount * F.col("opened")).alias("open"), share.alias("share"))
        if sweep < sweeps:
            drawn = _with_totals(_with_totals(seated, totals, often, "context", "open"), totals, often, "word", "share")
            drawn = drawn.select("context", "word", "n", (F.col("open") - discount * F.col("tables")).alias("opens"), "share")
            seated = written(drawn.mapInArrow(_seating(discount, sweep, samples), "context long, word long, n long, tables double"), "seated-pairs")
            more = _tables_by_word(seated.where("tables > 1").withColumn("tables", F.col("tables") - 1)).select("word", F.col("opened").alias("o"), F.col("served").alias("s"))
            words = least.join(more, "word", "left").select(
                "word", "n", (F.col("opened") + F.coalesce("o", F.lit(0.0))).alias("opened"), (F.col("served") + F.coalesce("s", F.lit(0.0))).alias("served"))
    unseen = math.log10(spare / (strength + served))
    by_word = totals.select(
        F.col("word").alias("key"), "n", F.lit(True).alias("is_word"),
        (F.log10("share") - unseen + F.log10(F.col("open") / (strength + F.col("n")))).alias("score"))
    together = _with_totals(_with_totals(single.unionByName(seated), totals, often, "context", "open"), totals, often, "word", "share")
    more = F.log10(1 + (F.col("n") - discount * F.col("tables")) / (F.col("open") * F.col("share")))
    effects = written(by_word.unionByName(together.select(_pair_key().alias("key"), "n", F.lit(False).alias("is_word"), more.alias("score"))).withColumn("score", F.col("score").cast("float")), "word-effects")
    return LanguageModel(effects, _most_frequent(effects, frequent), int(sums.n or 0), kinds, unseen)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every whole text, its words and its end.

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score
    (add-one unigram probabilities), score (the model's) and perplexity.  A
    null text is empty: only its end is scored.  Rows that repeat a doc_id
    get their own rows, very long texts are scored whole, other columns are
    not read, and an empty table gives an empty result.  A model of no texts
    gives every word the probability 1.
    """
    top = model.effects.where(model.frequent).toPandas().sort_values("key")
    sent = docs.sparkSession.sparkContext.broadcast((top.key.to_numpy(np.int64), top.n.to_numpy(np.int64) * top.is_word.to_numpy(bool), top.score.to_numpy(float)))
    base, unseen = math.log10(model.tokens + model.kinds + 1), model.unseen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, scores = sent.value
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text")):
                tokens, first = _tokens(data, offsets)
                keys = np.column_stack([tokens, _pair_keys(tokens)[1]]).view(np.int64).ravel()
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                n, score = np.zeros(len(keys), np.int64), np.zeros(len(keys))
                n[hit], score[hit] = counts[at[hit]], scores[at[hit]]
                total = lambda x: np.add.reduceat(x, 2 * first[:-1])
                rare_from = np.r_[0, np.cumsum(~hit)][2 * first]
                size = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), batch.column("row").slice(i, j - i), pa.array(size), pa.array(total((n > 0).astype(np.int64))),
                     pa.array(total(np.log10(n + 1.0)) - base * size), pa.array(total(score) + unseen * size),
                     pa.ListArray.from_arrays(pa.array(rare_from.astype(np.int32)), pa.array(keys[~hit]))],
                    ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    scored = written(texts.mapInArrow(
        run, "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "partly-scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(model.effects.where(~model.frequent), "key").groupBy("row").agg(
        F.count_if("is_word").alias("known"),
        F.sum(F.when(F.col("is_word"), F.log10(F.col("n") + 1.0)).otherwise(0.0)).alias("base"),
        F.sum("score").alias("more"),
    )
    found = scored.drop("rare").join(rare.withColumnRenamed("row", "_row"), F.col("row") == F.col("_row"), "left").na.fill(0, ["known", "base", "more"])
    score = F.col("score") + F.col("more")
    return found.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"),
        (F.col("base_score") + F.col("base")).alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )
