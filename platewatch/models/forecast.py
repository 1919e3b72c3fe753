"""Daily report count forecasts per region."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import grand_total
from platewatch.operators.trends import compute_daily_counts
from platewatch.scratch import materialize

log = logging.getLogger(__name__)

_LEVEL_WEEKS = 8
_SEASONALITY_WEEKS = 52

# Daily counts are capped at this multiple of the region's mean over its active days.
_SPIKE_FACTOR = 4


@dataclass(frozen=True)
class Forecast:
    """Predicted and actual counts, with the sum of squared errors for the model and baseline."""

    predictions: DataFrame
    squared_error: float
    baseline_squared_error: float


def forecast_regions(
    reports: DataFrame, first_day: date, days: int = 28, min_reports: int = 10
) -> Forecast:
    """Forecast `days` days from `first_day` using only earlier reports, and evaluate the result.

    Each prediction is the product of three factors estimated from the daily counts:

    * the national level: the median of the last eight weekly totals, which is robust to spikes;
    * the weekday's share of the last year's reports, with spikes capped;
    * the region's share of the same capped counts.

    The baseline is each region's daily mean over the last 365 days.
    """
    daily_counts = materialize(compute_daily_counts(reports))
    age = F.col("age")
    history = daily_counts.withColumn(
        "age", F.datediff(F.lit(first_day), "report_day")
    ).where(age > 0)
    last_year = _with_capped_counts(history.where(age <= 7 * _SEASONALITY_WEEKS))
    region_weights = last_year.groupBy("region_code").agg(
        F.sum("trimmed").alias("weight")
    )
    regions = (
        history.groupBy("region_code")
        .agg(
            F.sum("report_count").alias("reports"),
            (_sum_if(age <= 365, "report_count") / 365).alias("baseline"),
        )
        .where(F.col("reports") >= min_reports)
        .join(region_weights, "region_code", "left")
    )

    forecast_dates = F.sequence(
        F.lit(first_day), F.date_add(F.lit(first_day), days - 1)
    )
    national_forecast = F.get(
        _national_weekday_forecast(last_year), F.weekday("report_day")
    )
    predicted_count = (
        national_forecast * F.col("weight") / grand_total(region_weights, "weight")
    )
    predictions = materialize(
        regions.withColumn("report_day", F.explode(forecast_dates))
        .join(daily_counts, ["region_code", "report_day"], "left")
        .select(
            "region_code",
            "report_day",
            F.zeroifnull("report_count").alias("actual_reports"),
            F.zeroifnull(predicted_count).alias("predicted_reports"),
            "baseline",
        )
    )
    errors = predictions.agg(
        _sum_squared_errors("predicted_reports"), _sum_squared_errors("baseline")
    ).first()
    log.info("squared forecast error: %.1f, baseline: %.1f", *errors)
    return Forecast(predictions.drop("baseline"), *errors)


def _with_capped_counts(daily_counts: DataFrame) -> DataFrame:
    region_mean = F.avg("report_count").over(Window.partitionBy("region_code"))
    return daily_counts.withColumn(
        "trimmed", F.least("report_count", F.ceil(region_mean * _SPIKE_FACTOR))
    )


def _national_weekday_forecast(daily_counts: DataFrame) -> Column:
    """Return the expected report counts across all regions as an array from Monday to Sunday."""
    weeks_ago = F.ceil(F.col("age") / 7)
    weekday = F.weekday("report_day")
    weekly_totals = [
        _sum_if(weeks_ago == week, "report_count")
        for week in range(1, _LEVEL_WEEKS + 1)
    ]
    middle_totals = F.slice(F.sort_array(F.array(*weekly_totals)), _LEVEL_WEEKS // 2, 2)
    level = (middle_totals[0] + middle_totals[1]) / 2
    weekday_shares = [
        _sum_if(weekday == day, "trimmed") / F.sum("trimmed") for day in range(7)
    ]
    return daily_counts.agg(
        F.array(*(level * share for share in weekday_shares))
    ).scalar()


def _sum_if(condition: Column, count_col: str) -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def _sum_squared_errors(prediction_col: str) -> Column:
    return F.zeroifnull(F.sum((F.col(prediction_col) - F.col("actual_reports")) ** 2))
