"""Numbers and representative labels of every service from one scan.

A service's representative value of a column is its value in the earliest row
by timestamp, ties going to the smallest value.  Taken next to the numbers, it
would put a string into the aggregation buffer, and Spark would then sort all
rows.  Here the labels go into the grouping key of a first, hash-based step,
which folds each input partition to a row for each service and combination of
labels.  It carries sums, counts and maxima, so a second step over those few
rows can combine them per service and pick the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE, TS, num


def _value(c: str | Column) -> Column:
    """A named column skips NaN; a given expression is taken as it is."""
    return num(c) if isinstance(c, str) else c


def with_labels(
    df: DataFrame,
    labels: dict[str, str],
    means: dict[str, str | Column] | None = None,
    sums: dict[str, str | Column] | None = None,
    maxima: dict[str, str | Column] | None = None,
    greatest: dict[str, str] | None = None,
    within: dict[str, Column] | None = None,
    out: str = "service_name",
) -> DataFrame:
    """One row per service; all arguments map output columns to input columns.

    ``labels`` are representative values, ``greatest`` the largest text.
    ``within`` limits the rows that the label of the same name is taken from;
    a service without such rows has a null label.
    """
    means, sums, maxima, greatest, within = (x or {} for x in (means, sums, maxima, greatest, within))
    keys = list(dict.fromkeys([*labels.values(), *greatest.values()]))
    first = {name: F.min(F.when(within[name], F.col(TS)) if name in within else TS) for name in labels}
    folded = df.groupBy(F.col(SERVICE).alias("_service"), *keys).agg(
        *(at.alias(f"_first_{name}") for name, at in first.items()),
        *(F.sum(_value(c)).alias(f"_sum_{name}") for name, c in {**means, **sums}.items()),
        *(F.count(_value(c)).alias(f"_count_{name}") for name, c in means.items()),
        *(F.max(_value(c)).alias(f"_max_{name}") for name, c in maxima.items()),
    )

    def label(name: str) -> Column:
        at = F.col(f"_first_{name}")
        return F.min_by(labels[name], F.when(at.isNotNull(), F.struct(at, labels[name])))

    return folded.groupBy(F.col("_service").alias(out)).agg(
        *(F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name) for name in means),
        *(F.sum(f"_sum_{name}").alias(name) for name in sums),
        *(F.max(f"_max_{name}").alias(name) for name in maxima),
        *(F.max(c).alias(name) for name, c in greatest.items()),
        *(label(name).alias(name) for name in labels),
    )
