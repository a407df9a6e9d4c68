"""Proportional stratified interleaving: shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which random keys and fractional ranks are cut; each part is sorted on its own.
PARTS = 1 << 14


def _positions(df: DataFrame, group: list[str], part: str, order: list[Column], name: str) -> DataFrame:
    """Add the position (from 0) of every row within its group, in the order of ``part`` and then ``order``.

    Rows are sorted inside (group, part) only; the parts before are counted,
    so that no task ever holds a whole group.
    """
    counts = df.groupBy(*group, part).agg(F.count(F.lit(1)).alias("_in_part"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    counts = counts.select(
        *group, part,
        F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in_part").over(whole).alias("_rows"),
    )
    inside = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order))
    return (
        df.withColumn("_inside", inside)
        .join(counts, [*group, part])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_inside", "_before")
    )


def stratified_shards(docs: DataFrame, shards: int = 8, seed: int = 17, parts: int = PARTS) -> DataFrame:
    """Assign every document to one of ``shards`` shards of the same mixture of sources.

    The rows of each source are shuffled by a seeded hash and ranked.  A row's
    fractional rank, (rank + offset) / rows of the source, spreads every source
    evenly over 0 to 1.  The offset is a seeded hash of the source between 0
    and 1, so that sources of few rows do not all meet in the middle.  All rows are sorted by it and cut into equal runs, so
    shard sizes differ by one row at most and each source has its share of
    every shard, give or take one row per cut and source.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 1), text_crc32,
    law ('rows': row counts are what is balanced), shard, slot (gapless from 0
    in each shard) and grown_shard (null: another shard count moves rows).
    A null source is a source of its own, a null text has 0 bytes, and rows
    that repeat each take a slot.  Texts are measured where they are read and
    never shuffled.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"),
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    rows = rows.withColumn("_part", F.pmod("_draw", F.lit(parts)))
    ties = [F.col("doc_id"), F.col("size"), F.col("text_crc32")]
    ranked = _positions(rows, ["_source"], "_part", [F.col("_draw"), *ties], "_rank")
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / float(1 << 20)
    ranked = ranked.withColumn("_fraction", (F.col("_rank") + offset) / F.col("_rows")).drop("_part", "_rows")
    ranked = ranked.withColumn("_part", F.floor(F.col("_fraction") * parts)).withColumn("_all", F.lit(0))
    placed = _positions(ranked, ["_all"], "_part", [F.col("_fraction"), F.col("_source"), *ties], "_position")
    shard = F.expr(f"(_position * {shards}) div _rows")
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (F.col("_position") - first).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
