"""Input tables, intermediate tables in the cluster's shared folder, and columns computed in tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from budgetlens.session import fresh_subdir
from budgetlens.sources.tables import read_table

#: Rows handed on at once, so that results much larger than their texts stay small in memory.
ROWS = 1024


def open_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table, and let Python workers find this package where it is not installed but on the same path."""
    root, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return read_table(spark, base_dir, name)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder that all executors share, and read it back.

    What follows no longer depends on the executors that computed it, and the
    optimiser knows its true size.
    """
    path = fresh_subdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(df: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append the columns of the DDL string ``columns``, which ``compute`` derives from each Arrow batch.

    Columns of ``df`` with the same names are replaced; ``compute`` still sees them.
    """
    new = StructType.fromDDL(columns)
    kept = [f for f in df.schema.fields if f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            old = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*old, *compute(batch)], [*(f.name for f in kept), *new.names])

    return df.mapInArrow(run, StructType([*kept, *new.fields]))
