"""Service-reliability analytics on Spark.

Loads hourly per-service metrics (nested JSON series, in batch or as a
stream) into a month-partitioned fact table and answers service-level
objective questions over it: compliance, error budgets, burn rates, health
labels, rankings, period-over-period degradation, trend-based risk and
anomalies.  Every report is a function from DataFrames to a DataFrame that
covers all services in one distributed plan.
"""
