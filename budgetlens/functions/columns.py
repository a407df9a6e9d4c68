"""Column builders shared by the reports.

Every helper returns a ``Column`` made of built-in functions, so the reports
stay inside whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVICE = "transaction_name"
TS = "timestamp"

HEALTHY = "HEALTHY"
UNHEALTHY = "UNHEALTHY"
# Severity colours carried by the <dim>_severity columns.
GREEN = "#07AE86"
RED = "#FD346E"

# The five health dimensions, each with a <dim>_health and a <dim>_severity column.
DIMENSIONS = ["eb", "response", "timeliness", "aspirational_eb", "aspirational_response"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: str | Column) -> Column:
    """The value with NaN turned into null, so NaN counts as a missing value.

    Spark orders NaN above every number and averages it into NaN; the reports
    treat it as missing instead.
    """
    return F.nanvl(col(c), F.lit(None).cast("double"))


def mean(c: str | Column) -> Column:
    """Unweighted mean skipping missing values; null when there are none."""
    return F.avg(num(c))


def total(c: str | Column) -> Column:
    """Sum skipping missing values."""
    return F.sum(num(c))


def to_long(c: str | Column) -> Column:
    """Truncate toward zero to a long; null, NaN and infinities give null."""
    x = col(c)
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(x).try_cast("long")


def burn_rate(error_rate: str = "error_rate", target: str = "short_target_slo") -> Column:
    """Aggregate burn rate: mean error rate over the largest target, times 100.

    Null when the largest target is 0 (never set) or there is no error rate.
    """
    return F.try_divide(mean(error_rate), F.max(num(target))) * F.lit(100.0)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def percent_change(recent: Column, baseline: Column) -> Column:
    """(recent - baseline) / baseline x 100; for a zero baseline 100 if recent > 0, else 0."""
    return (
        F.when(recent.isNull() | baseline.isNull(), None)
        .when(baseline == 0, F.when(recent > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
        .otherwise((recent - baseline) / baseline * F.lit(100.0))
    )


def fixed(c: Column, digits: int) -> Column:
    """Text of ``c`` with ``digits`` decimals, rounded half away from zero; 'nan' if missing."""
    pattern = f"%.{digits}f"
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("nan"))
        .otherwise(F.format_string(pattern, F.round(c, digits)))
    )


def reasons(*pairs: tuple[Column, Column]) -> Column:
    """Ordered array of the messages whose condition holds.

    ``pairs`` are (condition, message) in output order; a null condition
    counts as false.
    """
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), msg) for cond, msg in pairs]),
        lambda x: x.isNotNull(),
    )
