"""Queries backed by sketches and machine learning models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from platewatch.models import forecast, repeat_risk, rhythms, themes, topics
from platewatch.operators import sketches
from platewatch.plans.summaries import append_daily_sketches
from platewatch.scratch import new_scratch_path
from platewatch.sources.store import Store
from platewatch.sources.tables import read_table, spread


def approx_region_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of plates and authors per region."""
    return sketches.estimate_region_plates(read_table(spark, data_dir, "reports"))


def approx_rolling_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plates over a trailing 30-day window from stored daily sketches."""
    store = Store(spark, new_scratch_path(spark, "sketches"))
    sketch_df = append_daily_sketches(
        read_table(spark, data_dir, "reports"), store, "all-reports"
    )
    return sketches.estimate_rolling_plates(sketch_df)


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (plates with at least 0.1% of reports) without counting every plate."""
    return sketches.estimate_frequent_plates(read_table(spark, data_dir, "reports"))


def approx_comment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile comment lengths by region, as outliers skew the mean."""
    return sketches.estimate_comment_length_percentiles(
        read_table(spark, data_dir, "reports")
    )


def classify_report_topics(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2023, 10, 1)
) -> DataFrame:
    """Classify the behaviour in each report using a model trained on hand-labelled reports."""
    reports = spread(read_table(spark, data_dir, "reports"), "id")
    labels = read_table(spark, data_dir, "report_labels")
    return topics.classify_topics(reports, labels, test_from).predictions


def forecast_region_reports(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast each region's daily report counts four weeks ahead, alongside the actual counts."""
    return forecast.forecast_regions(
        read_table(spark, data_dir, "reports"), first_day
    ).predictions


def predict_repeat_plates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 31)
) -> DataFrame:
    """Predict each plate's risk of another report within 90 days, alongside the actual outcome."""
    return repeat_risk.predict_repeats(
        read_table(spark, data_dir, "reports"), cutoff
    ).predictions


def cluster_regions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into four clusters by their hourly distribution of reports."""
    return rhythms.cluster_regions_by_hour(read_table(spark, data_dir, "reports"))


def discover_comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised topic model to comments and return each region's theme distribution."""
    reports = spread(read_table(spark, data_dir, "reports"), "id")
    return themes.region_theme_mix(themes.discover_themes(reports))
