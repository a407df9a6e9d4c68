"""Traffic windows, history profiles, period comparisons and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import (
    SERVICE,
    TS,
    mean,
    num,
    percent_change,
    to_long,
    total,
    zero_if_null,
)
from budgetlens.operators.ordered import exact_percentiles
from budgetlens.operators.labelled import with_labels
from budgetlens.sources.tables import days, in_utc, in_window, resolve_as_of, trailing, window_start

QUANTILES = [0.5, 0.95, 0.99]


def _trailing_days(metrics: DataFrame, n_days: int, as_of, service: str | None) -> DataFrame:
    df = metrics.where(trailing(metrics, days(n_days), as_of))
    if service is not None:
        df = df.where(F.col(SERVICE) == F.lit(service))
    return df


def volume_series(metrics: DataFrame, window_days: int = 7, service: str | None = None,
                  as_of=None) -> DataFrame:
    """Hourly traffic, errors, error rate and latency over the trailing days, oldest first."""
    df = _trailing_days(metrics, window_days, as_of, service)
    return df.select(
        F.col(SERVICE).alias("service_name"),
        F.col(TS),
        F.coalesce(to_long(num("total_count")), F.lit(0).cast("long")).alias("total_requests"),
        F.coalesce(to_long(num("error_count")), F.lit(0).cast("long")).alias("errors"),
        zero_if_null(num("error_rate")).alias("error_rate"),
        zero_if_null(num("avg_response_time")).alias("response_time"),
    ).orderBy("service_name", TS)


def volume_summary(metrics: DataFrame, window_days: int = 7, service: str | None = None,
                   as_of=None) -> DataFrame:
    """Per-service totals and unweighted means over the trailing days."""
    df = _trailing_days(metrics, window_days, as_of, service)
    return df.groupBy(F.col(SERVICE).alias("service_name")).agg(
        to_long(total("total_count")).alias("total_volume"),
        to_long(total("error_count")).alias("total_errors"),
        zero_if_null(mean("error_rate")).alias("avg_error_rate"),
        zero_if_null(mean("avg_response_time")).alias("avg_response_time"),
    )


def _history_aggregates() -> list[Column]:
    """Per-service count, time span, moments and extremes of the history profile."""
    return [
        F.count(F.lit(1)).alias("data_points"),
        F.min(TS).alias("first_time"),
        F.max(TS).alias("last_time"),
        mean("error_rate").alias("er_mean"),
        F.stddev_samp(num("error_rate")).alias("er_std"),
        F.min(num("error_rate")).alias("er_min"),
        F.max(num("error_rate")).alias("er_max"),
        mean("avg_response_time").alias("rt_mean"),
        F.stddev_samp(num("avg_response_time")).alias("rt_std"),
        F.min(num("avg_response_time")).alias("rt_min"),
        F.max(num("avg_response_time")).alias("rt_max"),
        to_long(total("total_count")).alias("total_requests"),
        mean("total_count").alias("avg_requests_per_period"),
        to_long(F.max(num("total_count"))).alias("peak_requests"),
        to_long(F.min(num("total_count"))).alias("min_requests"),
    ]


def _history_base(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(F.col(SERVICE).alias("service_name")).agg(*_history_aggregates())


HISTORY_COLUMNS = [
    "service_name", "data_points", "first_time", "last_time",
    "er_mean", "er_std", "er_min", "er_max", "er_p50", "er_p95", "er_p99",
    "rt_mean", "rt_std", "rt_min", "rt_max", "rt_p50", "rt_p95", "rt_p99",
    "total_requests", "avg_requests_per_period", "peak_requests", "min_requests",
]


def historical_stats(metrics: DataFrame) -> DataFrame:
    """Per-service history profile with exact, linearly interpolated percentiles.

    Moments and extremes come from one grouped aggregate.  The percentiles
    come from ``ordered.exact_percentiles``, which ranks values across many
    tasks, so even a service holding a third of the table is never gathered
    in one place.
    """
    base = _history_base(metrics)
    pcts = exact_percentiles(
        metrics, SERVICE,
        {"er": num("error_rate"), "rt": num("avg_response_time")},
        {"p50": 0.5, "p95": 0.95, "p99": 0.99},
    )
    out = base.join(pcts.withColumnRenamed(SERVICE, "service_name"), "service_name", "left")
    return out.select(*HISTORY_COLUMNS)


def historical_stats_approx(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The history profile with approximate percentiles in one grouped aggregate.

    Each percentile is one of the service's own values whose rank is within
    about n / ``accuracy`` of the exact rank; the per-service sketch has a
    fixed size, so very long histories need no more memory.  Sketches and
    moments come out of the same aggregate, in one scan.
    """
    pct = F.array(*[F.lit(q) for q in QUANTILES])
    out = metrics.groupBy(F.col(SERVICE).alias("service_name")).agg(
        *_history_aggregates(),
        F.percentile_approx(num("error_rate"), pct, accuracy).alias("_er"),
        F.percentile_approx(num("avg_response_time"), pct, accuracy).alias("_rt"),
    )
    for prefix in ("er", "rt"):
        for i, q in enumerate(("p50", "p95", "p99")):
            out = out.withColumn(f"{prefix}_{q}", F.col(f"_{prefix}")[i])
    return out.select(*HISTORY_COLUMNS)


def hourly_patterns(metrics: DataFrame) -> DataFrame:
    """Per-service profile by UTC hour of day; hours without rows are absent."""
    return metrics.groupBy(
        F.col(SERVICE).alias("service_name"), F.hour(in_utc(F.col(TS))).cast("int").alias("hour")
    ).agg(
        mean("error_rate").alias("avg_error_rate"),
        mean("avg_response_time").alias("avg_response_time"),
        total("total_count").alias("total_count"),
    )


def compare_services(metrics: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Side-by-side indicators for each saved watchlist entry.

    Keeps list order and repeats; entries naming no service give no row.
    Only services named in some list are aggregated (a semi-join against the
    distinct names, which adaptive execution broadcasts when it is small).
    """
    names = watchlists.select(F.col("transaction_name").alias(SERVICE)).distinct()
    wanted = metrics.join(names, SERVICE, "left_semi")
    stats = with_labels(
        wanted, {"error_rate_target": "short_target_slo", "response_time_target": "response_slo"},
        means={"avg_error_rate": "error_rate", "avg_response_time": "avg_response_time"},
        sums={"_requests": "total_count", "_errors": "error_count"}, out=SERVICE,
    ).withColumns({"total_requests": to_long("_requests"), "total_errors": to_long("_errors")})
    return (
        watchlists.join(stats, on=watchlists["transaction_name"] == stats[SERVICE], how="inner")
        .select(
            "watchlist_id",
            "position",
            stats[SERVICE].alias("service_name"),
            "avg_error_rate",
            "avg_response_time",
            "total_requests",
            "total_errors",
            "error_rate_target",
            "response_time_target",
        )
        .orderBy("watchlist_id", "position")
    )


# (output prefix, fact column) of the compared metrics; percentile changes
# default to 0.0 when a side has no values, the others stay null.
_DEGRADATION_METRICS = [
    ("error_rate", "error_rate", False),
    ("response_time", "avg_response_time", False),
    ("response_time_p95", "percentile_95", True),
    ("response_time_p99", "percentile_99", True),
]


def degrading_services(metrics: DataFrame, window_days: int = 7, threshold_percent: float = 20.0,
                       as_of=None) -> DataFrame:
    """Services whose recent means rose beyond a threshold against the preceding period.

    Recent is [as_of - N days, as_of]; baseline is [as_of - 2N days,
    as_of - N days).  Both periods come out of one scan and one grouped
    aggregate with conditional means; a service needs rows in both.
    """
    start = window_start(metrics, days(2 * window_days), as_of)
    end = None if as_of is None else resolve_as_of(metrics, as_of)
    df = metrics.where(in_window(metrics, start, end))
    recent = F.col(TS) >= start + days(window_days)

    aggs: list[Column] = [
        F.count_if(recent).alias("_n_recent"),
        F.count_if(~recent).alias("_n_base"),
        to_long(F.sum(F.when(recent, num("total_count")))).alias("total_requests_recent"),
        to_long(F.sum(F.when(recent, num("error_count")))).alias("total_errors_recent"),
    ]
    for name, c, _ in _DEGRADATION_METRICS:
        aggs.append(F.avg(F.when(recent, num(c))).alias(f"{name}_recent"))
        aggs.append(F.avg(F.when(~recent, num(c))).alias(f"{name}_baseline"))
    agg = df.groupBy(F.col(SERVICE).alias("service_name")).agg(*aggs)
    agg = agg.where((F.col("_n_recent") > 0) & (F.col("_n_base") > 0))

    out_cols: list[Column] = [F.col("service_name")]
    changes: list[Column] = []
    for name, _, zero_default in _DEGRADATION_METRICS:
        change = percent_change(F.col(f"{name}_recent"), F.col(f"{name}_baseline"))
        if zero_default:
            change = F.coalesce(change, F.lit(0.0))
        agg = agg.withColumn(f"{name}_change_percent", change)
        changes.append(F.col(f"{name}_change_percent"))
        out_cols += [F.col(f"{name}_recent"), F.col(f"{name}_baseline"),
                     F.col(f"{name}_change_percent")]
    largest = F.greatest(*changes)
    severity = (
        F.when(largest > 100, F.lit("critical")).when(largest > 50, F.lit("warning"))
        .otherwise(F.lit("minor"))
    )
    any_rise = F.lit(False)
    for c in changes:
        any_rise = any_rise | F.coalesce(c > F.lit(threshold_percent), F.lit(False))
    return (
        agg.where(any_rise)
        .withColumn("_largest", largest)
        .orderBy(F.desc_nulls_last("_largest"), F.asc("service_name"))
        .select(*out_cols, "total_requests_recent", "total_errors_recent", severity.alias("severity"))
    )


#: Parts into which each service's rows are dealt where per-service values are joined to them.
_SALTS = 16


def anomalies(metrics: DataFrame, threshold_std: float = 2.0) -> DataFrame:
    """Hours whose error rate or latency is more than ``threshold_std`` deviations from the mean.

    Mean and sample deviation are per service over all history (the row
    itself included).  They come from a grouped aggregate joined back to the
    rows.  Rows are dealt into ``_SALTS`` parts by their time and every part
    gets a copy of the service's statistics, so a service with most of the
    rows is joined by several tasks.
    """
    stats = metrics.groupBy(SERVICE).agg(
        mean("error_rate").alias("_er_mean"),
        F.stddev_samp(num("error_rate")).alias("_er_std"),
        mean("avg_response_time").alias("_rt_mean"),
        F.stddev_samp(num("avg_response_time")).alias("_rt_std"),
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    rows = metrics.select(SERVICE, TS, num("error_rate").alias("error_rate"),
                          num("avg_response_time").alias("response_time"),
                          F.pmod(F.hash(TS), F.lit(_SALTS)).alias("_salt"))

    def z(value: str, m: str, s: str) -> Column:
        v = F.col(value)
        return (
            F.when(v.isNull(), None)
            .when(F.col(s).isNull() | (F.col(s) == 0), F.lit(0.0))
            .otherwise(F.abs(v - F.col(m)) / F.col(s))
        )

    scored = rows.join(stats, [SERVICE, "_salt"]).select(
        F.col(SERVICE).alias("service_name"),
        TS,
        "error_rate",
        z("error_rate", "_er_mean", "_er_std").alias("error_rate_zscore"),
        "response_time",
        z("response_time", "_rt_mean", "_rt_std").alias("response_time_zscore"),
    )
    er_hit = F.coalesce(F.col("error_rate_zscore") > threshold_std, F.lit(False))
    rt_hit = F.coalesce(F.col("response_time_zscore") > threshold_std, F.lit(False))
    kinds = F.filter(
        F.array(F.when(er_hit, F.lit("error_rate")), F.when(rt_hit, F.lit("response_time"))),
        lambda x: x.isNotNull(),
    )
    return (
        scored.where(er_hit | rt_hit)
        .select(
            "service_name", TS, kinds.alias("anomaly_type"), "error_rate", "error_rate_zscore",
            "response_time", "response_time_zscore",
        )
        .orderBy("service_name", TS)
    )
