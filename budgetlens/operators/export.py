"""Serialise any report as JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _finite(c: Column, dtype: T.DataType) -> Column:
    """Replace NaN and infinities by null, recursing into arrays and structs."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c) | (F.abs(c) == float("inf")), None).otherwise(c)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _finite(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.struct(*[_finite(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return c


def report_json(report: DataFrame) -> DataFrame:
    """One ``json`` column per report row.

    Every column appears under its own name; nulls are explicit, timestamps
    are ISO-8601 text in UTC, numbers stay numbers with
    NaN and infinities written as null, arrays and structs nest.
    """
    fields = [_finite(F.col(f.name), f.dataType).alias(f.name) for f in report.schema.fields]
    options = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return report.select(F.to_json(F.struct(*fields), options).alias("json"))


def export_json(report: DataFrame, out_dir: str) -> DataFrame:
    """Write a report as JSON lines into ``out_dir`` and return the written records."""
    records = report_json(report)
    records.write.mode("errorifexists").text(out_dir)
    return report.sparkSession.read.text(out_dir).withColumnRenamed("value", "json")
