"""Repeat offender rankings and monthly cohort retention for plates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import percentage
from platewatch.functions.times import to_day, month_index, month_start
from platewatch.operators.regions import count_reports_by_region

_PLATE_REGION_KEY = ["license_plate", "region_code"]


def repeat_plates(reports: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` most reported plate-region pairs among those reported more than once.

    Distinct days are counted only for the top `k` pairs, which avoids a full-table shuffle.
    """
    sort_order = [F.desc("report_count"), F.desc("last_report"), *_PLATE_REGION_KEY]
    top_pairs = _repeated_pairs(reports).orderBy(*sort_order).limit(k)
    return (
        reports.join(F.broadcast(top_pairs), _PLATE_REGION_KEY, "left_semi")
        .groupBy(_PLATE_REGION_KEY)
        .agg(
            F.count("*").alias("report_count"),
            F.min("report_date").alias("first_report"),
            F.max("report_date").alias("last_report"),
            F.count_distinct(to_day("report_date")).alias("days_reported"),
        )
        .orderBy(*sort_order)
    )


def top_plates_per_region(reports: DataFrame, k: int = 3) -> DataFrame:
    """Return each region's `k` most reported plates among those reported more than once.

    Spark keeps only each task's top `k` rows per region before the shuffle, so large regions
    don't skew the ranking window.
    """
    rank_window = Window.partitionBy("region_code").orderBy(
        F.desc("report_count"), F.desc("last_report"), "license_plate"
    )
    region_totals = count_reports_by_region(reports).withColumnRenamed(
        "report_count", "region_reports"
    )
    return (
        _repeated_pairs(reports)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .join(region_totals, "region_code")
        .select(
            "region_code",
            "place",
            "license_plate",
            "report_count",
            "last_report",
            percentage("report_count", "region_reports").alias("percentage_of_region"),
        )
    )


def plate_cohorts(reports: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of plates first reported in the same month."""
    # The collected set is bounded: one entry per calendar month, regardless of report count.
    plate_months = reports.groupBy("license_plate").agg(
        F.collect_set(month_start("report_date")).alias("months")
    )
    months_later = (month_index("month") - month_index("cohort_month")).alias(
        "months_later"
    )
    # Every plate is active in its first month, so a cohort's maximum count is its size.
    cohort_size = F.max("active_plates").over(Window.partitionBy("cohort_month"))
    return (
        plate_months.withColumn("cohort_month", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy("cohort_month", months_later)
        .agg(F.count("*").alias("active_plates"))
        .withColumn("cohort_plates", cohort_size)
        .withColumn("percentage", percentage("active_plates", "cohort_plates"))
    )


def _repeated_pairs(reports: DataFrame) -> DataFrame:
    pairs = reports.groupBy(_PLATE_REGION_KEY).agg(
        F.count("*").alias("report_count"), F.max("report_date").alias("last_report")
    )
    return pairs.where(F.col("report_count") > 1)
