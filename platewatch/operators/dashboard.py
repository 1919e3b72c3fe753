"""Current and historical dashboard metrics for the report table."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import top_by_count
from platewatch.functions.times import to_day, timestamp_ntz_literal
from platewatch.operators.lookups import filter_before


def dashboard(reports: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return five rows of `metric`, `value` and `period`; omit the top region for empty input."""
    is_recent = F.col("report_date") >= timestamp_ntz_literal(as_of) - F.lit(
        timedelta(hours=24)
    )
    region_counts = reports.groupBy("region_code").agg(
        F.count("*").alias("reports"), F.count_if(is_recent).alias("recent")
    )
    totals = region_counts.agg(
        F.zeroifnull(F.sum("reports")).alias("total"),
        F.count("*").alias("regions"),
        F.zeroifnull(F.sum("recent")).alias("recent"),
        top_by_count("region_code", "reports").alias("top_region"),
        F.format_string("%d reports", F.max("reports")).alias("top_reports"),
    )
    plate_count = reports.agg(F.count_distinct("license_plate")).scalar()
    all_time = F.lit("All time")
    metrics = F.array(
        _metric_struct("Total Reports", "total", all_time),
        _metric_struct("Unique License Plates", "plates", all_time),
        _metric_struct("Active Regions", "regions", all_time),
        _metric_struct("Reports Last 24h", "recent", F.lit("Last 24 hours")),
        _metric_struct("Most Active Region", "top_region", F.col("top_reports")),
    )
    return (
        totals.withColumn("plates", plate_count)
        .select(F.inline(metrics))
        .dropna(subset="value")
    )


def dashboard_history(reports: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return an end-of-day snapshot of the metrics for each day in an inclusive range.

    Reports are aggregated once by region and day, and each plate is counted on the day it first
    appeared. Only those aggregates are expanded across the date range.
    """
    start_date = F.lit(first_day)
    end_date = F.lit(last_day)
    day = F.col("report_day")
    reports_to_date = filter_before(reports, F.date_add(end_date, 1)).withColumn(
        "report_day", F.greatest(to_day("report_date"), start_date)
    )

    region_window = Window.partitionBy("region_code").orderBy(day)
    region_counts = (
        reports_to_date.groupBy("region_code", day)
        .agg(
            F.count("*").alias("added"),
            F.count_if(to_day("report_date") == day).alias("posted"),
        )
        .withColumn("so_far", F.sum("added").over(region_window))
        .withColumn(
            "valid_until",
            F.coalesce(F.date_sub(F.lead(day).over(region_window), 1), end_date),
        )
    )
    new_plate_counts = (
        reports_to_date.groupBy("license_plate")
        .agg(F.min(day).alias("report_day"))
        .groupBy(day)
        .agg(F.count("*").alias("new_plates"), end_date.alias("valid_until"))
    )
    date_range = reports.sparkSession.range(1).select(
        start_date.alias("report_day"), end_date.alias("valid_until")
    )
    intervals = region_counts.unionByName(
        new_plate_counts, allowMissingColumns=True
    ).unionByName(date_range, allowMissingColumns=True)
    return (
        intervals.withColumnRenamed("report_day", "valid_from")
        .withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.datediff("valid_until", "valid_from"))),
        )
        .groupBy(F.date_add("valid_from", "age").alias("report_day"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("posted"))).alias("daily_reports"),
            F.sum("so_far").alias("total_reports"),
            F.sum("new_plates").alias("unique_plates"),
            F.count("region_code").alias("active_regions"),
            top_by_count("region_code", "so_far").alias("top_region"),
            F.max("so_far").alias("top_region_reports"),
        )
        .fillna(0)
    )


def _metric_struct(name: str, value_col: str, period: Column) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        F.col(value_col).cast("string").alias("value"),
        period.alias("period"),
    )
