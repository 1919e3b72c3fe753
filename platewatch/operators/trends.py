"""Time-series aggregations of reports.

Window functions run on daily or monthly counts, not raw reports, so their partition sizes don't
grow with report volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import (
    grand_total,
    percentage,
    ratio,
    to_wide_decimal,
)
from platewatch.functions.times import (
    to_day,
    month_index,
    month_start,
    timestamp_ntz_literal,
)
from platewatch.operators.lookups import filter_since

HOURS_PER_WEEK = 7 * 24


def compute_monthly_counts(reports: DataFrame) -> DataFrame:
    """Count reports per calendar month and region."""
    month = month_start("report_date").alias("report_month")
    return reports.groupBy(month, "region_code").agg(F.count("*").alias("report_count"))


def compute_daily_counts(reports: DataFrame) -> DataFrame:
    """Count reports per region and calendar day."""
    day = to_day("report_date").alias("report_day")
    return reports.groupBy("region_code", day).agg(F.count("*").alias("report_count"))


def compute_monthly_region_trend(
    reports: DataFrame,
    as_of: datetime | None = None,
    months: int = 12,
    min_reports: int = 10,
) -> DataFrame:
    """Return recent counts per month and region, excluding those below `min_reports`.

    The lookback period starts at midnight, `months` months before `as_of`.
    """
    recent_reports = filter_since(
        reports, F.add_months(to_day(timestamp_ntz_literal(as_of)), -months)
    )
    month = F.col("report_month").cast("timestamp_ntz").alias("month_period")
    return (
        compute_monthly_counts(recent_reports)
        .where(F.col("report_count") >= min_reports)
        .select(month, "region_code", "report_count")
        .orderBy(F.desc("month_period"), F.desc("report_count"), "region_code")
    )


def compute_daily_activity(
    reports: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Count reports, distinct regions and distinct plates per day.

    The lookback period starts at midnight, `days` days before `as_of`.
    """
    return (
        filter_since(reports, F.date_sub(to_day(timestamp_ntz_literal(as_of)), days))
        .groupBy(to_day("report_date").alias("report_day"))
        .agg(
            F.count("*").alias("daily_reports"),
            F.count_distinct("region_code").alias("regions_active"),
            F.count_distinct("license_plate").alias("unique_plates"),
        )
        .orderBy(F.desc("report_day"))
    )


def compute_hourly_distribution(reports: DataFrame) -> DataFrame:
    """Return the report count and share by hour of day, omitting hours with no reports."""
    hour = F.hour("report_date").alias("hour_of_day")
    hourly_counts = reports.groupBy(hour).agg(F.count("*").alias("report_count"))
    share = percentage("report_count", grand_total(hourly_counts, "report_count"))
    return hourly_counts.withColumn("percentage", share).orderBy("hour_of_day")


def compute_time_slot_counts(
    reports: DataFrame, slot: Column, num_slots: int, min_reports: int
) -> DataFrame:
    """Return the `total` and per-slot `counts` for regions with at least `min_reports` reports.

    `counts` is a zero-filled array covering slots 0 to `num_slots` - 1.
    """
    slot_counts = reports.groupBy("region_code", slot.alias("slot")).count()
    region_counts = slot_counts.groupBy("region_code").agg(
        F.sum("count").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("by_slot"),
    )
    dense_counts = F.transform(
        F.sequence(F.lit(0), F.lit(num_slots - 1)),
        lambda slot_index: F.coalesce(
            F.try_element_at("by_slot", slot_index), F.lit(0)
        ),
    )
    eligible_regions = region_counts.where(F.col("total") >= min_reports)
    return eligible_regions.select("region_code", "total", dense_counts.alias("counts"))


def build_weekday_hour_grid(reports: DataFrame, min_reports: int = 10) -> DataFrame:
    """Build a dense 7 x 24 grid of report counts (Monday = 1) per region meeting `min_reports`."""
    hour_of_week = F.weekday(to_day("report_date")) * 24 + F.hour("report_date")
    cells = compute_time_slot_counts(
        reports, hour_of_week, HOURS_PER_WEEK, min_reports
    ).select(
        "region_code", "total", F.posexplode("counts").alias("cell", "report_count")
    )
    return cells.select(
        "region_code",
        (F.floor(F.col("cell") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("cell") % 24).alias("hour_of_day"),
        "report_count",
        percentage("report_count", "total").alias("percentage"),
    )


def compute_region_month_change(reports: DataFrame) -> DataFrame:
    """Return each region's monthly count and rank, with its prior-month and prior-year counts."""
    month_window = Window.partitionBy("region_code").orderBy(
        month_index("report_month")
    )

    def get_lagged_count(lag_months: int) -> Column:
        return F.zeroifnull(
            F.sum("report_count").over(
                month_window.rangeBetween(-lag_months, -lag_months)
            )
        )

    rank = F.rank().over(
        Window.partitionBy("report_month").orderBy(F.desc("report_count"))
    )
    return (
        compute_monthly_counts(reports)
        .select(
            "region_code",
            "report_month",
            "report_count",
            get_lagged_count(1).alias("previous_count"),
            get_lagged_count(12).alias("year_ago_count"),
        )
        .withColumn("growth_ratio", ratio("report_count", "previous_count"))
        .withColumn("month_rank", rank)
    )


def detect_region_spike_days(
    reports: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_reports: int = 5,
) -> DataFrame:
    """Find days when a region's count is over `z_threshold` standard deviations above its mean.

    The baseline covers the preceding `baseline_days`, counting days without reports as 0. Both
    sides of the comparison are multiplied by `baseline_days` and squared to keep them integral.
    """
    count = F.col("report_count")
    baseline_sum = F.col("total")
    day_window = Window.partitionBy("region_code").orderBy(F.unix_date("report_day"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    rolling_sums = compute_daily_counts(reports).withColumns(
        {
            "total": F.zeroifnull(F.sum(count).over(baseline_window)),
            "squares": F.zeroifnull(
                F.sum(to_wide_decimal(count) * count).over(baseline_window)
            ),
        }
    )
    scaled_deviation = to_wide_decimal(count * baseline_days - baseline_sum)
    scaled_variance = (
        F.col("squares") * baseline_days - to_wide_decimal(baseline_sum) * baseline_sum
    )
    is_spike = (
        (count >= min_reports)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    )
    return rolling_sums.where(is_spike).select(
        "region_code",
        "report_day",
        count,
        (baseline_sum / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
    )
