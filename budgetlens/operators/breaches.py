"""Forecast how likely each service is to breach its error budget on a day, with a model learned from history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE
from budgetlens.operators.rollup import utc_day

#: Days that are forecast, and the length of the periods that history is cut into.
DAYS = 7

FEATURES = ["usual", "recent", "last_hours", "unknown"]


def daily_cases(metrics: DataFrame) -> DataFrame:
    """One row per service and UTC date: breached if any of its hours was; rows without a usable time are left out.

    ``period`` counts back from the latest date: 0 for the last seven days, 1 for the seven before, and so on.
    """
    cases = metrics.select(F.col(SERVICE).alias("service_name"), utc_day().alias("day"), "eb_breached").where("day != date'1970-01-01'")
    cases = cases.groupBy("service_name", "day").agg(
        F.max("eb_breached").alias("breached"), F.count_if("eb_breached").alias("breached_hours"), F.count(F.lit(1)).alias("hours"))
    last = cases.select(F.max("day")).scalar()
    return cases.withColumn("period", F.floor(F.datediff(last, "day") / DAYS).cast("int"))


def _log_odds(hits: Column, of: Column) -> Column:
    """Log odds of a share, drawn towards even odds where little is known."""
    return F.log((hits + 0.5) / (of - hits + 0.5))


def period_features(cases: DataFrame) -> DataFrame:
    """What was known of each service before each of its periods, with the outcomes of the period.

    Features: log odds of a breached day over all earlier periods and over the
    last four, log odds of a breached hour in those four, and whether the
    service was unknown.  A service has one row per period, so its window
    stays small however many rows it has.
    """
    periods = cases.groupBy("service_name", "period").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("breached").alias("breached_days"),
        F.sum("breached_hours").alias("breached_hours"), F.sum("hours").alias("hours"))
    forward = Window.partitionBy("service_name").orderBy(F.desc("period"))
    all_before, four_before = forward.rangeBetween(Window.unboundedPreceding, -1), forward.rangeBetween(-4, -1)
    before = lambda c, span: F.coalesce(F.sum(c).over(span), F.lit(0))
    return periods.select(
        "service_name", "period", "days", "breached_days",
        _log_odds(before("breached_days", all_before), before("days", all_before)).alias("usual"),
        _log_odds(before("breached_days", four_before), before("days", four_before)).alias("recent"),
        _log_odds(before("breached_hours", four_before), before("hours", four_before)).alias("last_hours"),
        (before("days", all_before) == 0).cast("double").alias("unknown"),
    )


def _with_vector(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)


def train_breach_model(features: DataFrame) -> LogisticRegressionModel:
    """Learn from every period of the history, each with only what was known before it.

    A period enters as two weighted rows, its breached and its other days.
    """
    outcomes = F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("breached_days").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("days") - F.col("breached_days")).cast("double").alias("weight"))))
    examples = _with_vector(features).select("features", outcomes).where("weight > 0")
    return LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(examples)


def breach_forecast(cases: DataFrame, model_dir: str) -> DataFrame:
    """The chance of a breach for every service and date of the table's last seven days.

    ``cases`` are the table's ``daily_cases``, best written to a folder first:
    training reads them several times.  Returns service_name, day, breached (what happened) and probability.  The
    model is trained on the days before and saved to ``model_dir``, from where
    ``LogisticRegressionModel.load`` reads it for later forecasts.  Nothing
    measured in the last seven days has an influence on any probability.
    Without any earlier day there is nothing to learn, and all chances are even.
    """
    features = period_features(cases)
    tested = cases.where("period = 0").select("service_name", "day", "breached")
    history = features.where("period > 0")
    if history.isEmpty():
        return tested.withColumn("probability", F.lit(0.5))
    model = train_breach_model(history)
    model.write().save(model_dir)
    chances = model.transform(_with_vector(features.where("period = 0"))).select(
        "service_name", vector_to_array("probability")[1].alias("probability"))
    return tested.join(chances, "service_name")


def forecast_error(forecast: DataFrame, cases: DataFrame) -> DataFrame:
    """Mean squared error of a forecast beside that of always forecasting the history's share of breached days."""
    share = cases.where("period > 0").select(F.avg(F.col("breached").cast("int"))).scalar()
    happened = F.col("breached").cast("int")
    return forecast.select(happened.alias("happened"), "probability", share.alias("share")).agg(
        F.count(F.lit(1)).alias("cases"), F.avg((F.col("probability") - F.col("happened")) ** 2).alias("forecast_error"),
        F.avg((F.col("share") - F.col("happened")) ** 2).alias("constant_error"))
