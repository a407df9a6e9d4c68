"""Short codes for vectors: each part of a vector becomes the index of the nearest entry of a learned codebook.

The codebooks are learned by k-means in whole numbers.  Every part remembers
its closest entries with a lower bound for the distance to each, and one outer
bound for all other entries.  When the entries move, the bounds shrink by as
much, and only parts whose bounds no longer prove the old choice are measured
again: first against the remembered entries, then, if the outer bound fails
too, against the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from budgetlens.llm.tables import written

#: Vectors measured at once.
_ROWS = 2048

#: Fewest and most entries that a part remembers.
_FEWEST, _MOST = 3, 12

#: Share of the parts whose remembered entries should settle the next turn.
_SETTLED = 0.95

_STATE = "vector array<int>, near array<int>, lower array<int>, used array<int>, error long"


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number vectors from all entries, exact below 2**52 a product."""
    products = (vectors.astype(np.float64) @ entries.T.astype(np.float64)).astype(np.int64)
    return (vectors ** 2).sum(axis=1)[:, None] + (entries ** 2).sum(axis=1) - 2 * products


def _closest(squares: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest entries in order (ties to the lower index), their squared distances, and that of the next one."""
    entries = squares.shape[1]
    ranked = squares * entries + np.arange(entries)
    if keep < entries:
        ranked = np.partition(ranked, keep, axis=1)[:, :keep + 1]
    ranked.sort(axis=1)
    outer = ranked[:, keep] // entries if keep < entries else np.full(len(ranked), np.iinfo(np.int32).max, np.int64) ** 2
    return ranked[:, :keep] % entries, ranked[:, :keep] // entries, outer


def _root(squares: np.ndarray) -> np.ndarray:
    """Whole numbers that are never above the square root."""
    return np.floor(np.sqrt(squares.astype(np.float64)) * (1 - 1e-12)).astype(np.int64)


class Bounds:
    """What the parts at one position remember: ``near`` holds their entry first, ``lower`` the outer bound first."""

    def __init__(self, near: np.ndarray, lower: np.ndarray) -> None:
        self.near, self.lower = near, lower

    @classmethod
    def measured(cls, vectors: np.ndarray, entries: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray]:
        near, squares, outer = _closest(distances(vectors, entries), keep)
        return cls(near, np.c_[_root(outer), _root(squares[:, 1:])]), squares[:, 0]

    def renewed(self, vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray, np.ndarray]:
        """Bounds and squared distances after the entries have moved, and how many remembered entries were in doubt."""
        near, lower = self.near.copy(), self.lower - np.c_[np.full(len(self.near), moved.max()), moved[self.near[:, 1:]]]
        lower = np.maximum(lower, 0)
        best = ((vectors - entries[near[:, 0]]) ** 2).sum(axis=1)
        doubt = lower ** 2 <= best[:, None]
        used = doubt.sum(axis=1)
        again = np.flatnonzero(used)
        if len(again):
            own = near[again]
            squares = ((vectors[again, None] - entries[own]) ** 2).sum(axis=2)
            order = np.argsort(squares * len(entries) + own, axis=1)
            own, squares = np.take_along_axis(own, order, 1), np.take_along_axis(squares, order, 1)
            near[again], best[again], lower[again, 1:] = own, squares[:, 0], _root(squares[:, 1:])
        lost = again[lower[again, 0] ** 2 <= best[again]]
        near, lower = near[:, :keep], self._narrowed(lower, keep)
        if len(lost):
            used[lost] = self.near.shape[1]
            fresh, best[lost] = Bounds.measured(vectors[lost], entries, keep)
            near[lost], lower[lost] = fresh.near, fresh.lower
        return Bounds(near, lower), best, used

    @staticmethod
    def _narrowed(lower: np.ndarray, keep: int) -> np.ndarray:
        """Bounds of fewer entries: the outer bound then covers the dropped ones."""
        outer = np.minimum(lower[:, 0], lower[:, keep:].min(axis=1, initial=np.iinfo(np.int64).max))
        return np.c_[outer, lower[:, 1:keep]]


def _list(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.astype(np.int32).ravel()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(np.int64)


def _assign(books: np.ndarray, moved: np.ndarray | None, kept: int, keep: int):
    """Give each part of each vector its nearest entry; ``books`` is (parts, entries, width)."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, _ROWS) for whole in batches for i in range(0, whole.num_rows, _ROWS)):
            vectors = _matrix(batch.column("vector"), parts * width)
            near, lower, used, error = [], [], [], np.zeros(len(vectors), np.int64)
            if moved is not None:
                old_near, old_lower = (_matrix(batch.column(c), parts * kept).reshape(-1, parts, kept) for c in ("near", "lower"))
            for p in range(parts):
                own = vectors[:, p * width:(p + 1) * width]
                if moved is None:
                    bounds, best = Bounds.measured(own, books[p], keep)
                    doubt = np.full(len(own), keep)
                else:
                    bounds, best, doubt = Bounds(old_near[:, p], old_lower[:, p]).renewed(own, books[p], moved[p], keep)
                near.append(bounds.near), lower.append(bounds.lower), used.append(doubt)
                error += best
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), _list(np.hstack(near)), _list(np.hstack(lower)), _list(np.stack(used, 1)), pa.array(error)],
                ["vec_id", "label", "vector", "near", "lower", "used", "error"])

    return run


def _sums(parts: int, entries: int, width: int, keep: int):
    """Per task, the count and component sums of every entry's parts, and how many remembered entries were in doubt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        depths = np.zeros(_MOST + 1, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), parts * width).reshape(-1, width)
            chosen = _matrix(batch.column("near"), parts * keep)[:, ::keep] + np.arange(parts) * entries
            np.add.at(totals, chosen.ravel(), np.c_[np.ones(len(vectors), np.int64), vectors])
            depths += np.bincount(batch.column("used").flatten().to_numpy(), minlength=_MOST + 1)
        used = np.flatnonzero(totals[:, 0])
        rows = np.r_[np.c_[used, totals[used]], np.c_[-1 - np.arange(_MOST + 1), depths, np.zeros((_MOST + 1, width), np.int64)]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T.copy()], ["entry", "n", *(f"s{i}" for i in range(width))])

    return run


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, turns: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array (parts, entries, components of a part).

    Components are multiplied by ``scale`` and rounded down.  The codebook of
    each part starts as that part of the vectors with the smallest vec_id.  In
    each of ``turns`` turns, every part goes to its nearest entry (ties to the
    lower index), and every entry moves to the mean of its parts, rounded
    down; entries without parts stay.  All of this is exact.

    Returns vec_id, label, codes (an index for each part) and error, the
    summed squared distances.  Null vectors and those with null or non-finite
    components are left out, as are those of another length than the vector
    with the smallest vec_id, and those whose scaled components are too large
    to be squared exactly (16,384 and more for parts of 16 components).  Rows
    that repeat a vec_id are coded each.  An empty table gives no rows and
    codebooks without entries.  A length that is no multiple of ``parts`` is
    an error.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.where((F.size("vector") > 0) & finite)
    first = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    if not first:
        return rows.select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].vector)
    width = length // parts
    if width * parts != length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    limit = int((2 ** 52 / width) ** 0.5)
    usable = lambda v: len(v) == length and all(abs(x) * scale < limit for x in v)
    first = [r.vector for r in first if usable(r.vector)]
    rows = rows.where((F.size("vector") == length) & F.forall("vector", lambda x: F.abs(x) * scale < limit))
    if len(first) < entries:  # unusable vectors were among them
        first = [r.vector for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    books = np.floor(np.array(first) * scale).astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    entries = books.shape[1]

    state = rows.select("vec_id", "label", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector"))
    schema = StructType([*state.schema.fields[:2], *StructType.fromDDL(_STATE).fields])
    moved, kept, keep = None, 0, min(_MOST, entries)
    for turn in range(turns + 1):
        state = written(state.mapInArrow(_assign(books, moved, kept, keep), schema), "vector-codes")
        if turn == turns:
            break
        columns = ["n", *(f"s{i}" for i in range(width))]
        partial = state.select("vector", "near", "used").mapInArrow(
            _sums(parts, entries, width, keep), ", ".join(f"{c} long" for c in ["entry", *columns]))
        # at most one row for each entry, and a few for the depths
        sums = np.array(partial.groupBy("entry").agg(*(F.sum(c).alias(c) for c in columns)).collect(), np.int64)
        found, depths = sums[sums[:, 0] >= 0], sums[sums[:, 0] < 0]
        new = books.reshape(-1, width).copy()
        new[found[:, 0]] = found[:, 2:] // found[:, 1:2]
        new = new.reshape(books.shape)
        moved = np.ceil(np.sqrt(((new - books) ** 2).sum(axis=2).astype(np.float64)) * (1 + 1e-12)).astype(np.int64)
        books, kept = new, keep
        if turn:
            depths = depths[np.argsort(-depths[:, 0])][:, 1]
            settled = int(np.searchsorted(np.cumsum(depths), _SETTLED * depths.sum()))
            keep = min(kept, max(_FEWEST, settled + 1))
    codes = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("near", p * keep))
    return state.select("vec_id", "label", codes.alias("codes"), "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """Checksum of all components by part, entry and position, written as decimals with commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
