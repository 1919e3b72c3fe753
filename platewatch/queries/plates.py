"""Queries for report lookups and plate activity over time."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.operators import bursts, history, plates
from platewatch.operators.lookups import run_lookups
from platewatch.queries.common import sql_percentage, sql_seconds_between
from platewatch.schemas import REPORT_COLUMNS
from platewatch.sources.tables import read_reports, read_table, get_table_path

# Default filter values for the lookups.
PLATE = "QA 707XQJ"
REGION = "QA"
SINCE = datetime(2023, 11, 1)
UNTIL = datetime(2023, 12, 1)


def scan_reports(
    spark: SparkSession,
    data_dir: str,
    plate: str | None = PLATE,
    region: str | None = REGION,
    since: datetime | None = SINCE,
    until: datetime | None = UNTIL,
) -> DataFrame:
    """Look up reports by plate, region, date range and all three combined; union the results."""
    reports = read_reports(spark, get_table_path(data_dir, "reports"))
    results = (
        matches.select(F.lit(name).alias("lookup"), *REPORT_COLUMNS)
        for name, matches in run_lookups(reports, plate, region, since, until).items()
    )
    return reduce(DataFrame.unionByName, results)


SCAN_REPORTS_SQL = """
WITH of_plate AS (FROM reports WHERE license_plate = 'QA 707XQJ'),
     of_region AS (FROM reports WHERE region_code = 'QA'),
     of_period AS (FROM reports WHERE strftime(report_date, '%Y-%m') = '2023-11')
SELECT 'plate' AS lookup, * FROM of_plate
UNION ALL SELECT 'region', * FROM of_region
UNION ALL SELECT 'period', * FROM of_period
UNION ALL SELECT 'combined', *
FROM (FROM of_plate INTERSECT FROM of_region INTERSECT FROM of_period)
"""


def repeat_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repeatedly reported plates, with their date range and days reported."""
    return plates.repeat_plates(read_table(spark, data_dir, "reports"))


REPEAT_PLATES_SQL = """
SELECT license_plate, region_code, count(*) AS report_count, min(report_date) AS first_report,
       max(report_date) AS last_report, count(DISTINCT report_date::DATE) AS days_reported
FROM reports GROUP BY 1, 2 HAVING report_count > 1 ORDER BY 3 DESC, 5 DESC, 1, 2 LIMIT 50
"""


def top_plates_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three repeatedly reported plates in each region."""
    return plates.top_plates_per_region(read_table(spark, data_dir, "reports"))


TOP_PLATES_PER_REGION_SQL = f"""
SELECT region_code,
       row_number() OVER (
           PARTITION BY region_code ORDER BY count(*) DESC, max(report_date) DESC, license_plate
       )::INTEGER AS place,
       license_plate, count(*) AS report_count, max(report_date) AS last_report,
       {sql_percentage("count(*)", "sum(count(*)) OVER (PARTITION BY region_code)")}
           AS percentage_of_region
FROM reports GROUP BY region_code, license_plate QUALIFY place <= 3 AND count(*) > 1
"""


def plate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each plate's reports, with time since the previous one and a rolling 30-day count."""
    return history.plate_history(read_table(spark, data_dir, "reports"))


PLATE_HISTORY_SQL = f"""
SELECT id, license_plate, report_date, row_number() OVER in_order AS report_no,
       {sql_seconds_between("lag(report_date) OVER in_order", "report_date")} AS seconds_since_previous,
       count(*) OVER (
           PARTITION BY license_plate ORDER BY report_date
           RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW
       ) AS reports_in_30_days
FROM reports WINDOW in_order AS (PARTITION BY license_plate ORDER BY report_date, id)
"""


def plate_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plate's reports into bursts to separate one incident from repeat offences."""
    return bursts.plate_bursts(read_table(spark, data_dir, "reports"))


PLATE_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, report_date > lag(report_date) OVER plate + INTERVAL 24 HOURS AS opens
    FROM reports WINDOW plate AS (PARTITION BY license_plate ORDER BY report_date)
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY license_plate ORDER BY report_date) AS burst
    FROM gaps
)
SELECT license_plate, min(report_date) AS burst_start, max(report_date) AS burst_end,
       count(*) AS report_count, count(DISTINCT author_name) AS authors
FROM numbered GROUP BY license_plate, burst HAVING count(*) > 1
"""


def plate_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly repeat-report rates for cohorts of plates, grouped by first report month."""
    return plates.plate_cohorts(read_table(spark, data_dir, "reports"))


PLATE_COHORTS_SQL = f"""
WITH members AS (
    SELECT license_plate, date_trunc('month', min(report_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_plates
    FROM reports GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, report_date::DATE)::INTEGER AS months_later,
       count(DISTINCT license_plate) AS active_plates, cohort_plates,
       {sql_percentage("active_plates", "cohort_plates")} AS percentage
FROM reports JOIN members USING (license_plate) GROUP BY 1, 2, 4
"""
