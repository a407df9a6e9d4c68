"""Near-copies of vectors by lattice hashing.

Each table projects a vector at random to a few blocks of eight numbers and
decodes every block to the nearest point of the E8 lattice.  A vector lives in
the cell of its points and also visits cells next to it, so close vectors meet
in at least one table.  Vectors that meet are compared, and so are all vectors
of a component in the end, which makes the number of links exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.components import components
from budgetlens.llm.tables import written
from budgetlens.llm.words import mix

#: Vectors hashed at once.
_ROWS = 2048

#: Vectors on one side of a comparison; larger groups are dealt into tiles.
_TILE = 2048

#: Vectors of one side that are compared with the other side at once.
_STRIP = 256

#: Width of a cell against the distance of two vectors at the threshold.
_WIDTH = 10.0

#: Neighbouring lattice points visited in each block.
_VISITS = 2

#: Measured for these two values over random pairs at the threshold: how often
#: both have the same point in a block, and how often one has or visits the other's.
_SAME, _NEXT = 0.60, 0.95

#: How often two unrelated vectors have the same point in a block.
_CHANCE = 0.005

#: Pairs at the threshold that may meet in no table.
_MISSED = 1e-5


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice."""
    whole = [[s if k == i else t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array([*whole, *halves], float)


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row of eight numbers."""

    def even(x: np.ndarray) -> np.ndarray:
        """Nearest whole numbers with an even sum: if it is odd, the worst rounded one goes the other way."""
        near = np.rint(x)
        rest = x - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        near[odd, worst] += np.where(rest[odd, worst] < 0, -1, 1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def _cells(blocks: int, tables: int, distance: float):
    """Cells of unit vectors: for each table the own one first, then those visited."""
    around = lattice_neighbours()
    weights = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)

    def key(points: np.ndarray) -> np.ndarray:
        return mix(((points * 2).astype(np.int64).astype(np.uint64) * weights).sum(axis=-1, dtype=np.uint64))

    def cells(unit: np.ndarray, seed: np.ndarray) -> np.ndarray:
        draws = np.random.default_rng(unit.shape[1]).normal(size=(unit.shape[1], tables * blocks * 8))
        rows = (unit @ draws / (distance * _WIDTH)).reshape(-1, 8)
        own = lattice_points(rows)
        toward = (rows - own) @ around.T
        visits = np.argpartition(-toward, _VISITS - 1, axis=1)[:, :_VISITS]
        keys = np.c_[key(own), key(own[:, None] + around[visits])].reshape(len(unit), tables, blocks, 1 + _VISITS)
        keys = mix(keys + np.arange(1, blocks + 1, dtype=np.uint64)[:, None])
        home = keys[..., 0].sum(axis=2, dtype=np.uint64) + mix(np.arange(1, tables + 1, dtype=np.uint64))
        moved = home[..., None, None] + keys[..., 1:] - keys[..., :1]
        return mix(np.concatenate([home[..., None], moved.reshape(len(unit), tables, -1)], axis=2).reshape(len(unit), -1) ^ mix(seed)[:, None])

    return cells


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same length, and their vectors scaled to length 1."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors = values[starts[rows][:, None] + np.arange(length)]
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small numbers would be lost
        yield rows, vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _hash(blocks: int, tables: int, distance: float):
    cells_of = _cells(blocks, tables, distance)
    width = tables * (1 + blocks * _VISITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, _ROWS) for whole in batches for i in range(0, whole.num_rows, _ROWS)):
            cells = np.empty((batch.num_rows, width), np.uint64)
            seed = batch.column("group").to_numpy().astype(np.uint64)
            for rows, unit in _vectors(batch.column("vector")):
                cells[rows] = cells_of(unit, seed[rows] + np.uint64(unit.shape[1]))
            listed = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * width, pa.array(cells.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), listed], ["node", "cells"])

    return run


def _lowest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids of the rows and columns of a matrix of links, the smallest id that links lead to."""
    far = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(near, left[:, None], far).min(axis=0))
        new_left = np.minimum(left, np.where(near, new_right, far).min(axis=1))
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            return left, right
        left, right = new_left, new_right


def _linked(similarity: float):
    """For each vector with a link in its tile: the smallest id that links of the tile lead to, and the copies linked directly."""

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            column = batch.column("members")
            members, ends = column.flatten(), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            for first, end in zip([0, *ends[:-1]], ends):
                tile = members.slice(first, end - first)
                nodes, copies, side = (tile.field(c).to_numpy() for c in ("node", "copies", "side"))
                for rows, unit in _vectors(tile.field("vector")):
                    yield nodes[rows], copies[rows], side[rows], unit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, copies, side, unit in tiles(batches):
            # a tile within one part has side 0 only; one between two parts has both
            across = side.any()
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == across)
            near = np.empty((len(left), len(right)), bool)
            for i in range(0, len(left), _STRIP):
                near[i:i + _STRIP] = unit[left[i:i + _STRIP]] @ unit[right].T >= similarity
            near &= nodes[left, None] != nodes[right]
            if near.any():
                lowest = _lowest(near, nodes[left], nodes[right])
                found = [(nodes[left], lowest[0], near @ copies[right])]
                if across:
                    found.append((nodes[right], lowest[1], copies[left] @ near))
                linked = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c[linked[2] > 0]) for c in linked], ["a", "b", "links"])

    return run


def _compared(grouped: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """Compare all vectors of each group (columns group, n, node); groups of any size are dealt into tiles."""
    tiles = F.ceil(F.col("n") / _TILE)
    part = F.pmod(F.xxhash64("node"), tiles)
    dealt = grouped.select("group", "node", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other"))
    member = F.struct("node", "copies", (F.col("part") > F.col("other")).cast("int").alias("side"), "vector")
    tiled = dealt.join(vectors.select("node", "copies", "vector"), "node").groupBy("group", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    return tiled.agg(F.collect_list(member).alias("members")).select("members").mapInArrow(_linked(similarity), "a long, b long, links long")


def vector_copies(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Links between vectors of the same label whose cosine is ``similarity`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, its own included) and kept, which is
    true for one vector of each component.  Every link is verified in double
    precision.  A pair at the threshold that no other vector connects is missed
    with a probability of about one in 100,000, a closer one more rarely.

    Equal vectors of a label are compared once, whatever their number.  Null
    and zero vectors, those with null or non-finite components and those
    without label are linked with nothing, nor are vectors of different
    lengths.  Rows that repeat a vec_id each appear in the result, but only
    one of them is compared.  A row with a null vec_id has a null component.  An empty
    table gives no rows.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usable = usable.select("vec_id", "vector", F.xxhash64("label").alias("group"), F.xxhash64("label", "vector").alias("content"),
                           F.xxhash64(F.lit(1), "vector", "label").alias("check"))
    ids = usable.groupBy("vec_id").agg(F.min("content").alias("content"))
    contents = written(
        usable.select("vec_id", "content", "check").join(ids, ["vec_id", "content"]).distinct()
        .groupBy("content", "check").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "contents")
    distinct = written(
        usable.join(contents.withColumnRenamed("node", "vec_id"), ["vec_id", "content", "check"])
        .select(F.col("vec_id").alias("node"), "copies", "group", "vector").dropDuplicates(["node"]), "distinct-vectors")

    # more blocks keep unrelated vectors apart in larger tables, and more tables make up for the pairs that they part
    blocks = max(1, math.ceil(math.log(max(distinct.count(), 2)) / -math.log(_CHANCE)))
    meet = _SAME ** blocks + blocks * _SAME ** (blocks - 1) * (_NEXT - _SAME)
    tables = math.ceil(math.log(_MISSED) / math.log(1 - meet))
    hashed = written(distinct.select("node", "group", "vector").mapInArrow(
        _hash(blocks, tables, math.sqrt(2 - 2 * similarity)), "node long, cells array<long>"), "cells")
    placed = hashed.select("node", F.posexplode("cells").alias("place", "group"))
    at_home = (F.col("place") % (1 + blocks * _VISITS) == 0).cast("int")
    shared = placed.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(at_home).alias("homes")).where("n > 1 and homes > 0")
    found = _compared(placed.select("group", "node").join(shared.select("group", "n"), "group"), distinct, similarity)
    classes = written(components(found.select("a", "b").where("a != b").distinct()), "components")

    sizes = classes.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    members = classes.join(sizes, "class").select(F.col("class").alias("group"), "n", "node")
    links = _compared(members, distinct, similarity).groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    result = written(
        contents.join(classes, "node", "left").join(links, "node", "left")
        .select("content", F.coalesce("class", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "linked-vectors")
    by_id = ids.join(result, "content").select("vec_id", "class", "links")
    return rows.select("vec_id").join(by_id, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("class", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("class", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))
