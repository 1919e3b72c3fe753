"""Data quality checks for stored and staged reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import quality
from platewatch.queries.common import (
    AS_OF,
    AS_OF_SQL,
    sql_percentage,
    sql_seconds_between,
)
from platewatch.sources.tables import read_table

_QUALITY_CHECK_AGGS = f"""
    count(*) - count(license_plate) AS null_plates, count(*) - count(region_code) AS null_regions,
    count(*) FILTER (report_date > {AS_OF_SQL}) AS future_dates,
    count(*) FILTER (year(report_date) < 2020) AS old_dates,
    count(*) FILTER (region_code = 'UNK') AS unknown_regions
"""


def quality_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows in the report table that fail each of the five data quality checks."""
    return quality.run_quality_checks(read_table(spark, data_dir, "reports"), as_of)


QUALITY_CHECKS_SQL = f"""
SELECT unnest(['Null license plates', 'Null region codes', 'Future dates',
               'Very old dates (before 2020)', 'Unknown region codes']) AS check_type,
       unnest([null_plates, null_regions, future_dates, old_dates, unknown_regions]) AS count
FROM (SELECT {_QUALITY_CHECK_AGGS} FROM reports)
"""


def staged_quality_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the data quality checks on each day's staged reports before they are loaded."""
    return quality.run_staged_quality_checks(
        read_table(spark, data_dir, "staged_reports"), as_of
    )


STAGED_QUALITY_CHECKS_SQL = f"""
SELECT received_at::DATE AS received_day, count(*) AS delivered,
       count(*) - count(DISTINCT staged_id) AS repeated, {_QUALITY_CHECK_AGGS}
FROM staged_reports GROUP BY 1
"""


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates from reloads affect each region's report count and rank."""
    return quality.compute_duplicate_impact(read_table(spark, data_dir, "reports"))


DUPLICATE_IMPACT_SQL = f"""
SELECT region_code, count(*) AS report_count,
       count(DISTINCT (license_plate, report_date, author_name, comment_text)) AS distinct_reports,
       {sql_percentage("report_count - distinct_reports", "report_count")} AS duplicate_pct,
       rank() OVER (ORDER BY report_count DESC)::INTEGER AS rank_before,
       rank() OVER (ORDER BY distinct_reports DESC)::INTEGER AS rank_after
FROM reports GROUP BY 1
"""


def regional_statistics_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored counts per region against the report table."""
    statistics = read_table(spark, data_dir, "regional_statistics")
    return quality.detect_regional_statistics_drift(
        statistics, read_table(spark, data_dir, "reports")
    )


REGIONAL_STATISTICS_DRIFT_SQL = """
SELECT coalesce(s.region_code, r.region_code) AS region_code, s.report_count AS stored_count,
       coalesce(r.n, 0) AS actual_count, actual_count - coalesce(stored_count, 0) AS difference,
       CASE WHEN s.region_code IS NULL THEN 'missing' WHEN r.n IS NULL THEN 'orphan'
            WHEN difference = 0 THEN 'current' ELSE 'stale' END AS status
FROM regional_statistics s
FULL JOIN (SELECT region_code, count(*) AS n FROM reports GROUP BY 1) r
    ON s.region_code = r.region_code
"""


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data freshness per load day as the lag between posting and loading a report."""
    return quality.compute_load_lag(read_table(spark, data_dir, "reports"))


LOAD_LAG_SQL = f"""
WITH lags AS (
    SELECT created_at::DATE AS load_day, {sql_seconds_between("report_date", "created_at")} AS seconds
    FROM reports WHERE created_at IS NOT NULL
)
SELECT load_day, count(*) AS loaded, count(*) FILTER (seconds < 0) AS future_dated,
       count(*) FILTER (seconds > 86400) AS late,
       quantile_disc(seconds, 0.5) FILTER (seconds >= 0) AS median_lag_seconds,
       max(seconds) FILTER (seconds >= 0) AS max_lag_seconds
FROM lags GROUP BY 1
"""
