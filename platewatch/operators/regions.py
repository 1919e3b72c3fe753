"""Report metrics and rankings by region.

The rankings are built on `compute_region_totals`. Spark prunes unused aggregates, so
`region_share(compute_region_totals(reports))` scans a single column. A job that needs
several rankings can compute the totals once and reuse them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import (
    grand_total,
    top_by_count,
    percentage,
    ratio,
    sum_over_regions,
    to_wide_decimal,
)
from platewatch.operators.skew import lookup_join

# Severity labels keyed by exclusive lower bound on report count, followed by the fallback label.
BEHAVIOR_LEVELS = {
    1000: "EXTREME BAD BEHAVIOR",
    500: "HIGH BAD BEHAVIOR",
    200: "MEDIUM BAD BEHAVIOR",
    50: "LOW BAD BEHAVIOR",
}
LOWEST_BEHAVIOR_LEVEL = "SPORADIC BAD BEHAVIOR"

# A comment longer than this counts as detailed.
DETAILED_COMMENT_LENGTH = 50


def compute_region_totals(reports: DataFrame) -> DataFrame:
    """Aggregate reports to one row per region with all metrics used by the rankings."""
    comment_length = F.length("comment_text")
    return reports.groupBy("region_code").agg(
        F.count("*").alias("report_count"),
        F.count_distinct("license_plate").alias("unique_plates"),
        F.min("report_date").alias("first_report"),
        F.max("report_date").alias("last_report"),
        F.count(comment_length).alias("comments"),
        F.sum(comment_length).alias("comment_chars"),
        F.count_if(comment_length > DETAILED_COMMENT_LENGTH).alias("detailed_reports"),
    )


def count_reports_by_region(reports: DataFrame) -> DataFrame:
    """Count reports per region."""
    return compute_region_totals(reports).select("region_code", "report_count")


def region_share(totals: DataFrame) -> DataFrame:
    """Return each region's report count and percentage of the total, in descending order."""
    share = percentage("report_count", grand_total(totals, "report_count"))
    shares = totals.select(
        "region_code", "report_count", share.alias("percentage_of_total")
    )
    return _sort_by_report_count_desc(shares)


def compute_region_extended_stats(totals: DataFrame, min_reports: int = 5) -> DataFrame:
    """Compute distinct plates, reports per plate, date range and report share per region.

    Regions below `min_reports` are filtered out before shares are calculated.
    """
    eligible_regions = totals.where(F.col("report_count") >= min_reports)
    stats = eligible_regions.select(
        "region_code",
        "report_count",
        "unique_plates",
        ratio("report_count", "unique_plates").alias("avg_reports_per_plate"),
        percentage("report_count", sum_over_regions("report_count")).alias(
            "percentage_of_total"
        ),
        "first_report",
        "last_report",
    )
    return _sort_by_report_count_desc(stats)


def get_top_regions(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` regions by report count, with their overall share and severity label."""
    level_cases = [
        F.when(F.col("report_count") > threshold, label)
        for threshold, label in BEHAVIOR_LEVELS.items()
    ]
    level = F.coalesce(*level_cases, F.lit(LOWEST_BEHAVIOR_LEVEL))
    return region_share(totals).limit(k).withColumn("behavior_level", level)


def find_regions_above_average(totals: DataFrame) -> DataFrame:
    """Return regions with an above-average report count and their ratio to the average."""
    national_totals = totals.agg(
        F.struct(F.sum("report_count").alias("reports"), F.count("*").alias("regions"))
    ).scalar()
    total_reports = F.col("nation.reports")
    region_count = F.col("nation.regions")
    scaled_count = to_wide_decimal("report_count") * region_count
    return (
        totals.withColumn("nation", national_totals)
        .where(scaled_count > total_reports)
        .select(
            "region_code",
            "report_count",
            (total_reports / region_count).alias("average_count"),
            ratio(scaled_count, total_reports).alias("bad_behavior_coefficient"),
        )
        .orderBy(F.desc("bad_behavior_coefficient"), "region_code")
    )


def compute_region_profile(totals: DataFrame, min_reports: int = 10) -> DataFrame:
    """Summarize vehicles, comment length and reporting period for regions meeting `min_reports`."""
    reporting_period = F.col("last_report") - F.col("first_report")
    return _sort_by_report_count_desc(
        totals.where(F.col("report_count") >= min_reports)
    ).select(
        "region_code",
        F.col("report_count").alias("total_reports"),
        F.col("unique_plates").alias("unique_vehicles"),
        ratio("comment_chars", "comments", places=1).alias("avg_comment_length"),
        "detailed_reports",
        "first_report",
        F.col("last_report").alias("latest_report"),
        F.extract(F.lit("day"), reporting_period).alias("reporting_period_days"),
    )


def compute_region_density(totals: DataFrame, directory: DataFrame) -> DataFrame:
    """Rank every region in the directory by reports per 10,000 registered vehicles."""
    density = F.col("reports_per_10000")
    # An unpartitioned window is safe: one row per 2- or 3-letter uppercase code, 18,252 at most.
    rank = F.rank().over(Window.orderBy(density.desc_nulls_last()))
    return (
        directory.select("region_code", "district", "registered_vehicles")
        .join(totals.select("region_code", "report_count"), "region_code", "left")
        .fillna({"report_count": 0})
        .withColumn(
            "reports_per_10000",
            ratio(to_wide_decimal("report_count") * 10000, "registered_vehicles"),
        )
        .withColumn("density_rank", F.when(density.isNotNull(), rank))
    )


def compute_province_rollup(reports: DataFrame, directory: DataFrame) -> DataFrame:
    """Roll up report count, distinct plates and share at region, province and country level."""
    provinces = directory.select("region_code", "province")
    plate_counts = lookup_join(
        _count_reports_by_plate(reports), provinces, "region_code", "left"
    )
    plate_counts = plate_counts.fillna({"province": "Unknown"})
    level = (
        F.when(F.grouping("province") == 1, "country")
        .when(F.grouping("region_code") == 1, "province")
        .otherwise("region")
    )
    rollup = plate_counts.rollup("province", "region_code").agg(
        level.alias("level"),
        F.sum("reports").alias("report_count"),
        F.count_distinct("license_plate").alias("unique_plates"),
    )
    return rollup.fillna("*", ["province", "region_code"]).select(
        "level",
        "province",
        "region_code",
        "report_count",
        "unique_plates",
        percentage("report_count", reports.agg(F.count("*")).scalar()).alias(
            "percentage_of_total"
        ),
    )


def find_unlisted_region_codes(reports: DataFrame, directory: DataFrame) -> DataFrame:
    """Return region codes missing from the directory, each with its most reported plate."""
    unmatched_reports = lookup_join(
        reports, directory.select("region_code"), "region_code", "left_anti"
    )
    return (
        _count_reports_by_plate(unmatched_reports)
        .groupBy("region_code")
        .agg(
            F.sum("reports").alias("report_count"),
            F.count("*").alias("unique_plates"),
            top_by_count("license_plate", "reports").alias("top_plate"),
        )
    )


def compute_region_concentration(
    reports: DataFrame, min_reports: int = 10
) -> DataFrame:
    """Compute each region's top-plate share and Gini coefficient of reports per plate.

    The coefficient is derived from a histogram of per-plate report counts. A region with n reports
    has at most sqrt(2n) distinct counts, which avoids sorting plates or comparing them pairwise.
    """
    reports_per_plate = F.col("reports")
    num_plates = F.col("plates")
    plate_counts = _count_reports_by_plate(reports)
    histogram = plate_counts.groupBy("region_code", reports_per_plate).agg(
        F.count("*").alias("plates")
    )
    region_window = Window.partitionBy("region_code")
    cumulative_plates = F.sum(num_plates).over(region_window.orderBy(reports_per_plate))
    plates_below = cumulative_plates - num_plates
    plates_above = F.sum(num_plates).over(region_window) - cumulative_plates
    total_reports = F.sum(reports_per_plate * num_plates)
    return (
        histogram.withColumn(
            "differences",
            to_wide_decimal(reports_per_plate * num_plates)
            * (plates_below - plates_above),
        )
        .groupBy("region_code")
        .agg(
            total_reports.alias("report_count"),
            F.sum(num_plates).alias("unique_plates"),
            F.sum(F.when(reports_per_plate > 1, num_plates).otherwise(0)).alias(
                "repeat_plates"
            ),
            percentage(F.max(reports_per_plate), total_reports).alias("top_plate_pct"),
            ratio(
                F.sum("differences"),
                to_wide_decimal(total_reports) * F.sum(num_plates),
                places=4,
            ).alias("gini"),
        )
        .where(F.col("report_count") >= min_reports)
    )


def _count_reports_by_plate(reports: DataFrame) -> DataFrame:
    return reports.groupBy("region_code", "license_plate").agg(
        F.count("*").alias("reports")
    )


def _sort_by_report_count_desc(regions: DataFrame) -> DataFrame:
    return regions.orderBy(F.desc("report_count"), "region_code")
