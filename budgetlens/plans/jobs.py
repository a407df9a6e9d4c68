"""Ready-to-run jobs: each reads the tables from a folder and returns one report.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``, and uses each report's default parameters.  Jobs that
write (publishing, strict loading, exporting, streaming) put their output in
a new folder under the shared ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetlens.operators import breaches, error_codes, export, forecast, health, incidents, ingest, merge, risk, rollup, slo, table_reports, trends
from budgetlens.plans.digest import fleet_digest as _fleet_digest
from budgetlens.session import fresh_subdir
from budgetlens.sources.messages import load_messages as _load_messages
from budgetlens.sources.store import read_metrics_table, replace_months
from budgetlens.sources.tables import MONTH, read_metrics, read_table
from budgetlens.streaming.burn import burn_status, start_burn_stream
from budgetlens.streaming.ingest import dump_source, start_ingest_stream
from budgetlens.streaming.publish import run_publish_stream

# Example caller SQL for the ad hoc job: hours, mean error rate and mean
# burn (no x 100) per service, using the service_name copy of the name.
ADHOC_EXAMPLE_SQL = """
SELECT service_name,
       count(*) AS hours,
       avg(error_rate) AS avg_error_rate,
       try_divide(avg(error_rate), max(short_target_slo)) AS burn_rate
FROM transaction_metrics
GROUP BY service_name
"""


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_metrics(spark, base_dir)


# Scans and profiles
def service_logs(spark, base_dir):
    return table_reports.service_logs(_metrics(spark, base_dir))


def adhoc_sql(spark, base_dir):
    return table_reports.adhoc_sql(_metrics(spark, base_dir), ADHOC_EXAMPLE_SQL)


def top_error_to_target_ratio(spark, base_dir):
    return table_reports.top_error_to_target_ratio(_metrics(spark, base_dir))


def high_budget_consumers(spark, base_dir):
    return table_reports.high_budget_consumers(_metrics(spark, base_dir))


def list_services(spark, base_dir):
    return table_reports.list_services(_metrics(spark, base_dir))


def time_range(spark, base_dir):
    return table_reports.time_range(_metrics(spark, base_dir))


def quality_profile(spark, base_dir):
    return table_reports.quality_profile(_metrics(spark, base_dir))


def records_per_service(spark, base_dir):
    return table_reports.records_per_service(_metrics(spark, base_dir))


def duplicate_points(spark, base_dir):
    return table_reports.duplicate_points(_metrics(spark, base_dir))


def late_points(spark, base_dir):
    return table_reports.late_points(_metrics(spark, base_dir))


def latest_points(spark, base_dir):
    return table_reports.latest_points(_metrics(spark, base_dir))


# Objectives, budgets and burn
def current_sli(spark, base_dir):
    return slo.current_sli(_metrics(spark, base_dir))


def slo_violations(spark, base_dir):
    return slo.slo_violations(_metrics(spark, base_dir))


def error_budget(spark, base_dir):
    return slo.error_budget(_metrics(spark, base_dir))


def burn_rate_window(spark, base_dir):
    return slo.burn_rate_window(_metrics(spark, base_dir))


def health_overview(spark, base_dir):
    return slo.health_overview(_metrics(spark, base_dir))


def service_summary(spark, base_dir):
    return slo.service_summary(_metrics(spark, base_dir))


def product_rollup(spark, base_dir):
    return slo.product_rollup(_metrics(spark, base_dir))


# Health labels and rankings
def aspirational_gap(spark, base_dir):
    return health.aspirational_gap(_metrics(spark, base_dir))


def timeliness_issues(spark, base_dir):
    return health.timeliness_issues(_metrics(spark, base_dir))


def breach_vs_error(spark, base_dir):
    return health.breach_vs_error(_metrics(spark, base_dir))


def budget_exhausted(spark, base_dir):
    return health.budget_exhausted(_metrics(spark, base_dir))


def composite_health(spark, base_dir):
    return health.composite_health(_metrics(spark, base_dir))


def severity_heatmap(spark, base_dir):
    return health.severity_heatmap(_metrics(spark, base_dir))


def governance_status(spark, base_dir):
    return health.governance_status(_metrics(spark, base_dir))


def top_by_burn_rate(spark, base_dir):
    return health.top_by_burn_rate(_metrics(spark, base_dir))


def top_by_volume(spark, base_dir):
    return health.top_by_volume(_metrics(spark, base_dir))


def slowest_services(spark, base_dir):
    return health.slowest_services(_metrics(spark, base_dir))


def error_prone_services(spark, base_dir):
    return health.error_prone_services(_metrics(spark, base_dir))


def status_bands(spark, base_dir):
    return health.status_bands(_metrics(spark, base_dir))


# Trends and time series
def volume_series(spark, base_dir):
    return trends.volume_series(_metrics(spark, base_dir))


def volume_summary(spark, base_dir):
    return trends.volume_summary(_metrics(spark, base_dir))


def historical_stats(spark, base_dir):
    return trends.historical_stats(_metrics(spark, base_dir))


def historical_stats_approx(spark, base_dir):
    return trends.historical_stats_approx(_metrics(spark, base_dir))


def hourly_patterns(spark, base_dir):
    return trends.hourly_patterns(_metrics(spark, base_dir))


def compare_services(spark, base_dir):
    return trends.compare_services(_metrics(spark, base_dir), read_table(spark, base_dir, "service_watchlists"))


def degrading_services(spark, base_dir):
    return trends.degrading_services(_metrics(spark, base_dir))


def anomalies(spark, base_dir):
    return trends.anomalies(_metrics(spark, base_dir))


def linear_trend(spark, base_dir):
    return risk.linear_trend(_metrics(spark, base_dir))


def risk_scores(spark, base_dir):
    return risk.risk_scores(_metrics(spark, base_dir))


def predict_issues(spark, base_dir):
    return risk.predict_issues(_metrics(spark, base_dir))


def fleet_digest(spark, base_dir):
    return _fleet_digest(_metrics(spark, base_dir))


# Error logs
def top_errors(spark, base_dir):
    return error_codes.top_errors(read_table(spark, base_dir, "error_logs"))


def error_code_distribution(spark, base_dir):
    return error_codes.error_code_distribution(read_table(spark, base_dir, "error_logs"))


def error_details(spark, base_dir):
    return error_codes.error_details(read_table(spark, base_dir, "error_logs"))


def error_signatures(spark, base_dir):
    return error_codes.error_signatures(read_table(spark, base_dir, "error_logs"))


def budget_forecast(spark, base_dir):
    return forecast.budget_forecast(_metrics(spark, base_dir))


def breach_forecast(spark, base_dir):
    """Train and save the breach model, and forecast the table's last seven days; returns the forecast.

    Its error goes to a folder beside it, next to that of a constant forecast.
    """
    cases_dir, out_dir = fresh_subdir(spark, "daily-cases"), fresh_subdir(spark, "breach-forecast")
    breaches.daily_cases(_metrics(spark, base_dir)).write.parquet(cases_dir)
    cases = spark.read.parquet(cases_dir)
    breaches.breach_forecast(cases, fresh_subdir(spark, "breach-model")).write.parquet(out_dir)
    forecast = spark.read.parquet(out_dir)
    breaches.forecast_error(forecast, cases).write.parquet(fresh_subdir(spark, "breach-forecast-error"))
    return forecast


def incident_report(spark, base_dir):
    return incidents.incident_report(_metrics(spark, base_dir), read_table(spark, base_dir, "error_logs"))


def daily_rollup(spark, base_dir):
    """Write the daily table to a new folder; returns it."""
    out_dir = fresh_subdir(spark, "daily")
    rollup.daily_rollup(_metrics(spark, base_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# Ingest and export
def merge_messages(spark, base_dir):
    """Copy the metrics table to a new folder of replaceable months and update it from the topic dump; returns the changed hours."""
    table_dir = fresh_subdir(spark, "metrics-table")
    replace_months(_metrics(spark, base_dir), table_dir)
    return merge.merge_messages(read_table(spark, base_dir, "metric_messages"), table_dir).select(
        *merge.HOUR_KEY, "action", "rows_replaced", "published_at", "total_count", "error_count", "error_rate", "avg_response_time")


def publish_responses(spark, base_dir):
    """Split and publish every landed response to a new message folder; returns the messages.

    The number of messages sent per response goes to a folder beside them.
    """
    out_dir = fresh_subdir(spark, "messages")
    sent = ingest.publish_responses(read_table(spark, base_dir, "api_responses"), out_dir=out_dir)
    sent.write.parquet(fresh_subdir(spark, "messages-sent"))
    return ingest.read_published(spark, out_dir)


def stream_publish(spark, base_dir):
    """Publish the landed responses with the checkpointed stream; returns the messages."""
    out_dir = fresh_subdir(spark, "stream-messages")
    landing = f"{base_dir.rstrip('/')}/{{api_responses}}.parquet"
    run_publish_stream(spark, landing, out_dir,
                       fresh_subdir(spark, "stream-checkpoint"))
    return ingest.read_published(spark, out_dir)


def stream_ingest(spark, base_dir):
    """Load the topic dump with the checkpointed stream into a new table folder; returns the table."""
    table_dir = fresh_subdir(spark, "stream-table")
    landing = f"{base_dir.rstrip('/')}/{{metric_messages}}.parquet"
    query = start_ingest_stream(dump_source(spark, landing), table_dir, fresh_subdir(spark, "ingest-checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_metrics_table(spark, table_dir).drop(MONTH)


def stream_burn_status(spark, base_dir):
    """Follow the topic dump with the checkpointed burn-rate stream; returns the status of every transaction."""
    out_dir = fresh_subdir(spark, "burn-status")
    landing = f"{base_dir.rstrip('/')}/{{metric_messages}}.parquet"
    query = start_burn_stream(dump_source(spark, landing), out_dir, fresh_subdir(spark, "burn-checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return burn_status(spark, out_dir)


def load_messages(spark, base_dir):
    return _load_messages(read_table(spark, base_dir, "metric_messages"))


def ingest_stats(spark, base_dir):
    return ingest.ingest_stats(read_table(spark, base_dir, "metric_messages"))


def ingest_with_rejects(spark, base_dir):
    """Strict load of the topic dump into a new table folder; returns the rejects.

    The number of rejects per reason goes to a folder beside them.
    """
    rejects = ingest.ingest_with_rejects(
        read_table(spark, base_dir, "metric_messages"),
        table_dir=fresh_subdir(spark, "metrics-table"),
        quarantine_dir=fresh_subdir(spark, "quarantine"),
    )
    ingest.reject_counts(rejects).write.parquet(fresh_subdir(spark, "reject-counts"))
    return rejects


def load_responses(spark, base_dir):
    """Load the landed responses into new folders for messages, metrics and quarantine; returns the account of each response."""
    return ingest.load_responses(
        read_table(spark, base_dir, "api_responses"), message_dir=fresh_subdir(spark, "messages"),
        table_dir=fresh_subdir(spark, "metrics-table"), quarantine_dir=fresh_subdir(spark, "quarantine"))


def export_report_json(spark, base_dir):
    """current_sli as JSON lines in a new folder; returns the written records."""
    return export.export_json(slo.current_sli(_metrics(spark, base_dir)), fresh_subdir(spark, "export"))
