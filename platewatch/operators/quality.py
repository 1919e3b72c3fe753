"""Data quality checks, statistics drift detection, load lag and deduplication."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import percentage
from platewatch.functions.plates import UNKNOWN_REGION
from platewatch.functions.times import to_day, seconds_between, timestamp_ntz_literal
from platewatch.operators.regions import count_reports_by_region
from platewatch.schemas import REPORT_KEY_COLUMNS
from platewatch.scratch import materialize

OLDEST_PLAUSIBLE_YEAR = 2020

# The median lag is first narrowed down to a histogram bucket of 2 ** 16 seconds.
_LAG_BAND_BITS = 16


def run_quality_checks(
    reports: DataFrame,
    as_of: datetime | None = None,
    oldest_year: int = OLDEST_PLAUSIBLE_YEAR,
) -> DataFrame:
    """Run five data quality checks in one scan, returning `check_type` and `count` for each."""
    check_labels = {
        "null_plates": "Null license plates",
        "null_regions": "Null region codes",
        "future_dates": "Future dates",
        "old_dates": f"Very old dates (before {oldest_year})",
        "unknown_regions": "Unknown region codes",
    }
    counts = reports.agg(
        *_build_quality_check_aggs(as_of, oldest_year)
    ).withColumnsRenamed(check_labels)
    return counts.unpivot([], None, "check_type", "count")


def run_staged_quality_checks(
    staged: DataFrame,
    as_of: datetime | None = None,
    oldest_year: int = OLDEST_PLAUSIBLE_YEAR,
) -> DataFrame:
    """Run the quality checks and count duplicates in unvalidated staged rows, per day received."""
    return staged.groupBy(to_day("received_at").alias("received_day")).agg(
        F.count("*").alias("delivered"),
        (F.count("*") - F.count_distinct("staged_id")).alias("repeated"),
        *_build_quality_check_aggs(as_of, oldest_year),
    )


def detect_regional_statistics_drift(
    statistics: DataFrame, reports: DataFrame
) -> DataFrame:
    """Reconcile stored and actual region counts as `missing`, `orphan`, `current` or `stale`."""
    stored_counts = statistics.select(
        "region_code",
        F.col("report_count").alias("stored_count"),
        F.lit(True).alias("listed"),
    )
    actual_count = F.zeroifnull("report_count")
    difference = actual_count - F.zeroifnull("stored_count")
    status = (
        F.when(F.col("listed").isNull(), "missing")
        .when(actual_count == 0, "orphan")
        .when(difference == 0, "current")
        .otherwise("stale")
    )
    return stored_counts.join(
        count_reports_by_region(reports), "region_code", "full"
    ).select(
        "region_code",
        "stored_count",
        actual_count.alias("actual_count"),
        difference.alias("difference"),
        status.alias("status"),
    )


def compute_load_lag(reports: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Compute ingestion lag statistics per load day, including the exact median.

    One backfill day can hold most of the table, so a day's rows are never sorted. A histogram of
    lags identifies the bucket containing the median, and only that bucket is counted per second.
    """
    lag = F.col("lag")
    bucket = F.col("band")
    count = F.col("count")
    lags = (
        reports.where(F.col("created_at").isNotNull())
        .withColumn("lag", seconds_between(F.col("report_date"), F.col("created_at")))
        .select(to_day("created_at").alias("load_day"), lag)
        .withColumn("band", F.when(lag >= 0, F.shiftright(lag, _LAG_BAND_BITS)))
    )
    histogram = lags.groupBy("load_day", bucket).agg(
        F.count("*").alias("loaded"),
        F.count(bucket).alias("count"),
        F.count_if(lag > late_seconds).alias("late"),
        F.max(F.when(lag >= 0, lag)).alias("longest"),
    )

    day_window = Window.partitionBy("load_day")
    median_rank = F.shiftright(F.sum(count).over(day_window) + 1, 1)
    preceding_count = F.sum(count).over(day_window.orderBy(bucket)) - count
    is_median_bucket = F.col("place").between(1, count)
    daily_stats = materialize(
        histogram.withColumn("place", median_rank - preceding_count)
        .groupBy("load_day")
        .agg(
            F.sum("loaded").alias("loaded"),
            F.sum(F.col("loaded") - count).alias("future_dated"),
            F.sum("late").alias("late"),
            F.max("longest").alias("max_lag_seconds"),
            F.max(F.when(is_median_bucket, F.struct(bucket, "place"))).alias("median"),
        )
    )
    medians = (
        # Safe to broadcast: one row per calendar day, regardless of report count.
        lags.join(
            F.broadcast(daily_stats.select("load_day", "median.*")),
            ["load_day", "band"],
        )
        .groupBy("load_day", "place", lag)
        .count()
        .withColumn(
            "reached", F.sum(count).over(day_window.orderBy(lag)) >= F.col("place")
        )
        .groupBy("load_day")
        .agg(F.min(F.when(F.col("reached"), lag)).alias("median_lag_seconds"))
    )
    return daily_stats.join(medians, "load_day", "left").select(
        "load_day",
        "loaded",
        "future_dated",
        "late",
        "median_lag_seconds",
        "max_lag_seconds",
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the first-loaded row of each report, with all its columns and its number of `copies`.

    Uses an aggregation instead of a ranking window, so duplicates are combined before the shuffle.
    """
    reports = reports.drop("copies")
    value_columns = reports.drop("id", *REPORT_KEY_COLUMNS).columns
    first_row = F.min(F.struct("id", *value_columns)).alias("first_row")
    deduplicated = reports.groupBy(*REPORT_KEY_COLUMNS).agg(
        first_row, F.count("*").alias("copies")
    )
    return deduplicated.select("*", "first_row.*").select(*reports.columns, "copies")


def compute_duplicate_impact(reports: DataFrame) -> DataFrame:
    """Return each region's report count and rank before and after deduplication."""
    total_count = F.col("report_count")
    distinct_count = F.col("distinct_reports")
    region_counts = (
        reports.groupBy("region_code", *REPORT_KEY_COLUMNS)
        .count()
        .groupBy("region_code")
        .agg(
            F.sum("count").alias("report_count"), F.count("*").alias("distinct_reports")
        )
    )
    # Unpartitioned windows are safe here: one row per region, with at most 18,278 possible codes.
    return region_counts.withColumns(
        {
            "duplicate_pct": percentage(total_count - distinct_count, total_count),
            "rank_before": F.rank().over(Window.orderBy(total_count.desc())),
            "rank_after": F.rank().over(Window.orderBy(distinct_count.desc())),
        }
    )


def _build_quality_check_aggs(as_of: datetime | None, oldest_year: int) -> list[Column]:
    report_date = F.col("report_date")
    return [
        F.count_if(F.col("license_plate").isNull()).alias("null_plates"),
        F.count_if(F.col("region_code").isNull()).alias("null_regions"),
        F.count_if(report_date > timestamp_ntz_literal(as_of)).alias("future_dates"),
        F.count_if(
            report_date < timestamp_ntz_literal(datetime(oldest_year, 1, 1))
        ).alias("old_dates"),
        F.count_if(F.col("region_code") == UNKNOWN_REGION).alias("unknown_regions"),
    ]
