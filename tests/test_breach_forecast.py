"""The learned breach forecast beats a constant one and rests on history alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from budgetlens.operators.breaches import breach_forecast, daily_cases, forecast_error
from budgetlens.sources.tables import read_metrics
from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_constant_share(spark, scratch, scale):
    cases = daily_cases(read_metrics(spark, data_dir(scale)))
    forecast = breach_forecast(cases, f"{scratch}/model")
    error = forecast_error(forecast, cases).first()
    assert error.cases == cases.where("period = 0").count() > 100
    assert error.forecast_error < 0.75 * error.constant_error
    assert LogisticRegressionModel.load(f"{scratch}/model").numFeatures == 4


def test_the_last_days_do_not_influence_the_forecast(spark, scratch):
    metrics = read_metrics(spark, data_dir("sf0.01"))
    last_days = F.col("timestamp") >= metrics.select(F.date_trunc("day", F.max("timestamp")) - F.expr("interval 6 days")).scalar()
    turned = metrics.withColumn("eb_breached", F.col("eb_breached") != last_days).withColumn("error_rate", F.when(last_days, 77.0).otherwise(F.col("error_rate")))
    chances = [{(r.service_name, r.day): r.probability for r in breach_forecast(daily_cases(m), f"{scratch}/{i}").collect()} for i, m in enumerate([metrics, turned])]
    assert chances[0].keys() == chances[1].keys() and chances[0] == pytest.approx(chances[1], abs=1e-12)
