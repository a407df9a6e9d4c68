"""Nearest neighbours by a block matrix join.

Vectors are packed into tiles.  Every tile of queries meets every tile of
candidates once.  Products of 8-bit codes give each distance with a proven
error bound; only pairs that can still be among the nearest are computed from
the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TILE = "dim int, ids binary, vectors binary"
#: Queries of a tile that are compared at once.
_QUERIES = 256
#: Numbers that are subtracted at once where pairs are computed from the original vectors.
_NUMBERS = 1 << 22
#: Vectors in each part of the candidates.
_PART_ROWS = 100_000


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all usable vectors of a batch that have the same length."""
    for batch in batches:
        column = batch.column("vector")
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(lengths) - lengths
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for dim in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == dim)
            vectors = values[starts[rows][:, None] + np.arange(dim)]
            usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            if usable.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dim], pa.int32()), pa.array([ids[rows][usable].astype(np.int64).tobytes()]), pa.array([vectors[usable].tobytes()])],
                    ["dim", "ids", "vectors"])


def _coded(vectors: np.ndarray) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, and the length and rounding error of every coded vector."""
    scale = np.abs(vectors).max() / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    rounded = codes * scale
    return codes, scale, (rounded ** 2).sum(axis=1), np.sqrt(((vectors - rounded) ** 2).sum(axis=1))


def nearest_in_tile(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest candidates of each query, ties to smaller ids: query ids, candidate ids, distances."""
    # products of 8-bit codes are whole numbers, exact in 32-bit floats up to 2**24
    kind = np.float32 if queries.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    b, b_scale, b_length, b_error = _coded(candidates)
    b, out = b.astype(kind).T, []
    for i in range(0, len(ids), _QUERIES):
        part = queries[i:i + _QUERIES]
        a, a_scale, a_length, a_error = _coded(part)
        products = (a.astype(kind) @ b).astype(np.float64) * (a_scale * b_scale)
        distance = np.sqrt(np.maximum(a_length[:, None] + b_length - 2 * products, 0))
        error = a_error[:, None] + b_error + 1e-7 * (1 + distance)
        own = ids[i:i + _QUERIES, None] == others
        worst = np.where(own, np.inf, distance + error)
        limit = np.partition(worst, min(k, worst.shape[1]) - 1, axis=1)[:, min(k, worst.shape[1]) - 1]
        query, other = np.nonzero((distance - error <= limit[:, None]) & ~own)
        exact, run = np.empty(len(query)), max(_NUMBERS // queries.shape[1], 1)
        for j in range(0, len(query), run):  # many equal vectors leave many pairs
            exact[j:j + run] = np.sqrt(((part[query[j:j + run]] - candidates[other[j:j + run]]) ** 2).sum(axis=1))
        order = np.lexsort((others[other], exact, query))
        query, other, exact = query[order], other[order], exact[order]
        first = np.searchsorted(query, query)
        near = np.arange(len(query)) - first < k
        out.append((ids[i + query[near]], others[other[near]], exact[near]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind: np.frombuffer(row[name], kind)
                queries, candidates = (read(x, np.float64).reshape(-1, row["dim"]) for x in ("query_vectors", "vectors"))
                found = nearest_in_tile(read("query_ids", np.int64), queries, read("ids", np.int64), candidates, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, query_blocks: int = 8, parts: int | None = None) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the distance in double
    precision; equal distances go to the smaller vec_id, and a query with
    fewer candidates gets them all.  The result is exact.

    Rows with a null id or embedding, a null or non-finite component or only
    zeros take no part, and vectors are compared with those of equal length.
    Queries are packed into ``query_blocks`` runs of tiles, each sent to all of
    the ``parts`` that hold the candidates: 48, or more for over 4.8 million
    rows.  An empty table gives an empty result; repeated rows of one vec_id
    are one query, and never its own neighbours.
    """
    parts = parts or max(48, -(-vectors.count() // _PART_ROWS))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("_query"))
    rows = rows.where("id is not null and vector is not null")
    candidates = rows.select("id", "vector").mapInArrow(_tiles, _TILE).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    queries = rows.where("_query").select("id", "vector").repartition(query_blocks).mapInArrow(_tiles, _TILE)
    queries = queries.select(
        "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
    )
    near = candidates.join(queries, ["dim", "part"]).mapInArrow(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
