"""Predict which plates will be reported again."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.times import to_day
from platewatch.operators.lookups import filter_before
from platewatch.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepeatRisk:
    """Risk predictions per plate, with their ROC AUC in `ordered_pairs`."""

    predictions: DataFrame
    ordered_pairs: float | None


def predict_repeats(
    reports: DataFrame, cutoff: date, horizon_days: int = 90
) -> RepeatRisk:
    """Predict the probability that each plate known at `cutoff` is reported within `horizon_days`.

    The model is trained on the same task one horizon earlier, so its labels are known by the
    cutoff. Later reports are used only to populate `reported_again` and evaluate the predictions.
    """
    horizon = timedelta(days=horizon_days)
    plate_examples = materialize(
        filter_before(reports, F.lit(cutoff + horizon))
        .groupBy("license_plate", to_day("report_date").alias("day"))
        .count()
        .groupBy("license_plate")
        .agg(
            _build_example(cutoff - horizon, horizon_days).alias("earlier"),
            _build_example(cutoff, horizon_days).alias("current"),
        )
    )
    train_df, current_df = (
        plate_examples.select("license_plate", f"{period}.*").where(
            F.col("past_reports") > 0
        )
        for period in ("earlier", "current")
    )
    predictions = current_df.withColumn("risk", _fit_risk_model(train_df)).drop(
        "history"
    )
    auc = None
    if 0 < _repeat_rate(predictions) < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        auc = evaluator.evaluate(predictions.select("risk", _label()))
    log.info("share of rightly ordered plate pairs: %s", auc)
    return RepeatRisk(predictions, auc)


def _build_example(cutoff: date, horizon_days: int) -> Column:
    """Aggregate a plate's daily counts into features before `cutoff` and a label for the horizon."""
    age = F.datediff(F.lit(cutoff), "day")
    past_age = F.when(age > 0, age)
    past_reports = F.sum(F.when(age > 0, F.col("count")))
    active_days = F.count(past_age)
    recently_active_days = [F.count_if(past_age <= days) for days in (30, 90, 365)]
    days_since_last = F.min(past_age)
    days_spanned = F.max(past_age) - F.min(past_age)
    features = [
        past_reports,
        active_days,
        *recently_active_days,
        days_since_last,
        days_spanned,
    ]
    return F.struct(
        past_reports.alias("past_reports"),
        F.bool_or((age <= 0) & (age > -horizon_days)).alias("reported_again"),
        F.array(*map(F.log1p, features)).alias("history"),
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Return a fitted logistic regression as an expression, or a constant if all labels match."""
    base_rate = _repeat_rate(train_df)
    if not 0 < base_rate < 1:
        return F.lit(base_rate)
    examples = train_df.select(array_to_vector("history").alias("features"), _label())
    # With so few features, the IRLS solver needs far fewer passes than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
        examples
    )
    terms = (
        F.col("history")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _label() -> Column:
    return F.col("reported_again").cast("double").alias("label")


def _repeat_rate(examples: DataFrame) -> float:
    return examples.agg(F.avg(_label())).first()[0] or 0.0
