"""Queries for report trends and dashboard metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import dashboard as headlines
from platewatch.operators import trends
from platewatch.queries.common import AS_OF, AS_OF_SQL, sql_percentage, sql_ratio
from platewatch.sources.tables import read_table


def monthly_region_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count reports by month and region over the last 12 months, keeping counts of at least 10."""
    return trends.compute_monthly_region_trend(
        read_table(spark, data_dir, "reports"), as_of
    )


MONTHLY_REGION_TREND_SQL = f"""
WITH recent AS (FROM reports WHERE report_date >= {AS_OF_SQL}::DATE - INTERVAL 1 YEAR)
SELECT date_trunc('month', report_date)::TIMESTAMP AS month_period, region_code,
       count(*) AS report_count
FROM recent GROUP BY 1, 2 HAVING report_count >= 10 ORDER BY 1 DESC, 3 DESC, 2
"""


def daily_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count reports, active regions and distinct plates per day over the last 30 days."""
    return trends.compute_daily_activity(read_table(spark, data_dir, "reports"), as_of)


DAILY_ACTIVITY_SQL = f"""
SELECT report_date::DATE AS report_day, count(*) AS daily_reports,
       count(DISTINCT region_code) AS regions_active, count(DISTINCT license_plate) AS unique_plates
FROM reports GROUP BY 1 HAVING report_day >= {AS_OF_SQL}::DATE - 30 ORDER BY 1 DESC
"""


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of reports by hour of day."""
    return trends.compute_hourly_distribution(read_table(spark, data_dir, "reports"))


HOURLY_DISTRIBUTION_SQL = f"""
SELECT hour(report_date)::INTEGER AS hour_of_day, count(*) AS report_count,
       {sql_percentage("count(*)", "SELECT count(*) FROM reports")} AS percentage
FROM reports GROUP BY 1 ORDER BY 1
"""


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's distribution of reports by day of week and hour."""
    return trends.build_weekday_hour_grid(read_table(spark, data_dir, "reports"))


WEEKDAY_HOUR_GRID_SQL = f"""
WITH grid AS (
    SELECT region_code, count(*) AS total, unnest(range(168)) AS cell
    FROM reports GROUP BY 1 HAVING count(*) >= 10
), counted AS (
    SELECT region_code, (isodow(report_date) - 1) * 24 + hour(report_date) AS cell, count(*) AS n
    FROM reports GROUP BY 1, 2
)
SELECT region_code, (cell // 24 + 1)::INTEGER AS day_of_week, (cell % 24)::INTEGER AS hour_of_day,
       coalesce(n, 0) AS report_count, {sql_percentage("report_count", "total")} AS percentage
FROM grid LEFT JOIN counted USING (region_code, cell)
"""


def region_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly rank, with month-over-month and year-over-year comparisons."""
    return trends.compute_region_month_change(read_table(spark, data_dir, "reports"))


REGION_MONTH_CHANGE_SQL = f"""
WITH months AS (
    SELECT region_code, date_trunc('month', report_date)::DATE AS report_month, count(*) AS n
    FROM reports GROUP BY 1, 2
)
SELECT m.region_code, m.report_month, m.n AS report_count, coalesce(p.n, 0) AS previous_count,
       coalesce(y.n, 0) AS year_ago_count, {sql_ratio("m.n", "p.n")} AS growth_ratio,
       rank() OVER (PARTITION BY m.report_month ORDER BY m.n DESC)::INTEGER AS month_rank
FROM months m
LEFT JOIN months p
    ON p.region_code = m.region_code AND p.report_month = m.report_month - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.region_code = m.region_code AND y.report_month = m.report_month - INTERVAL 1 YEAR
"""


def region_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a region's report count spiked above its preceding 28-day baseline."""
    return trends.detect_region_spike_days(read_table(spark, data_dir, "reports"))


REGION_SPIKE_DAYS_SQL = """
WITH days AS (
    SELECT region_code, report_date::DATE AS report_day, count(*) AS n FROM reports GROUP BY 1, 2
), summed AS (
    SELECT d.region_code, d.report_day, d.n, coalesce(sum(b.n), 0) AS total,
           28 * coalesce(sum(b.n * b.n), 0) - total * total AS spread
    FROM days d LEFT JOIN days b
        ON b.region_code = d.region_code AND d.report_day - b.report_day BETWEEN 1 AND 28
    GROUP BY 1, 2, 3
)
SELECT region_code, report_day, n AS report_count, total / 28 AS baseline_mean,
       sqrt(spread) / 28 AS baseline_stddev
FROM summed WHERE n >= 5 AND 28 * n > total AND (28 * n - total) * (28 * n - total) > 9 * spread
"""


def dashboard(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the five dashboard metrics for the report table."""
    return headlines.dashboard(read_table(spark, data_dir, "reports"), as_of)


DASHBOARD_SQL = f"""
SELECT unnest(['Total Reports', 'Unique License Plates', 'Active Regions', 'Reports Last 24h'])
           AS metric,
       unnest([count(*), count(DISTINCT license_plate), count(DISTINCT region_code),
               count(*) FILTER (report_date >= {AS_OF_SQL} - INTERVAL 1 DAY)])::VARCHAR AS value,
       unnest(['All time', 'All time', 'All time', 'Last 24 hours']) AS period
FROM reports
UNION ALL (
    SELECT 'Most Active Region', region_code, count(*) || ' reports'
    FROM reports GROUP BY region_code ORDER BY count(*) DESC, region_code LIMIT 1
)
"""


def dashboard_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute end-of-day dashboard snapshots for the `as_of` date and the preceding 365 days."""
    reports = read_table(spark, data_dir, "reports")
    end_date = as_of.date()
    return headlines.dashboard_history(
        reports, end_date - timedelta(days=365), end_date
    )


DASHBOARD_HISTORY_SQL = f"""
WITH known AS (
    SELECT report_day, id, license_plate, region_code, report_date
    FROM (SELECT {AS_OF_SQL}::DATE - unnest(range(366))::INTEGER AS report_day)
    LEFT JOIN reports ON report_date::DATE <= report_day
), leaders AS (
    SELECT report_day, region_code AS top_region, count(id) AS top_region_reports
    FROM known GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY report_day ORDER BY count(id) DESC, region_code) = 1
)
SELECT report_day, count(*) FILTER (report_date::DATE = report_day) AS daily_reports,
       count(id) AS total_reports, count(DISTINCT license_plate) AS unique_plates,
       count(DISTINCT region_code) AS active_regions, top_region, top_region_reports
FROM known JOIN leaders USING (report_day) GROUP BY ALL
"""
