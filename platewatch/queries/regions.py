"""Queries for region rankings and profiles."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import regions
from platewatch.queries.common import sql_percentage, sql_ratio
from platewatch.sources.tables import read_table


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's report count and share of all reports (the primary analysis)."""
    return regions.region_share(_load_region_totals(spark, data_dir))


REGION_SHARE_SQL = f"""
SELECT region_code, count(*) AS report_count,
       {sql_percentage("count(*)", "SELECT count(*) FROM reports")} AS percentage_of_total
FROM reports GROUP BY 1 ORDER BY 2 DESC, 1
"""


def region_extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plate count, reports per plate, share and date range for regions with 5+ reports."""
    return regions.compute_region_extended_stats(_load_region_totals(spark, data_dir))


REGION_EXTENDED_STATS_SQL = f"""
WITH kept AS (FROM reports QUALIFY count(*) OVER (PARTITION BY region_code) >= 5)
SELECT region_code, count(*) AS report_count, count(DISTINCT license_plate) AS unique_plates,
       {sql_ratio("report_count", "unique_plates")} AS avg_reports_per_plate,
       {sql_percentage("report_count", "SELECT count(*) FROM kept")} AS percentage_of_total,
       min(report_date) AS first_report, max(report_date) AS last_report
FROM kept GROUP BY 1 ORDER BY 2 DESC, 1
"""


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 regions by report count, with their share and a severity label."""
    return regions.get_top_regions(_load_region_totals(spark, data_dir))


TOP_REGIONS_SQL = f"""
WITH levels(above, word) AS (
    VALUES (0, 'SPORADIC'), (50, 'LOW'), (200, 'MEDIUM'), (500, 'HIGH'), (1000, 'EXTREME')
)
SELECT *, (SELECT arg_max(word, above) FROM levels WHERE report_count > above) || ' BAD BEHAVIOR'
          AS behavior_level
FROM ({REGION_SHARE_SQL}) ORDER BY 2 DESC, 1 LIMIT 20
"""


def regions_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions with above-average report counts, with their ratio to the average."""
    return regions.find_regions_above_average(_load_region_totals(spark, data_dir))


REGIONS_ABOVE_AVERAGE_SQL = f"""
WITH counted AS (
    SELECT region_code, count(*) AS report_count, sum(count(*)) OVER () AS total,
           count(*) OVER () AS regions
    FROM reports GROUP BY 1
)
SELECT region_code, report_count, total / regions AS average_count,
       {sql_ratio("report_count * regions", "total")} AS bad_behavior_coefficient
FROM counted WHERE report_count * regions > total ORDER BY 4 DESC, 1
"""


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle count, comment length and reporting period for regions with 10+ reports."""
    return regions.compute_region_profile(_load_region_totals(spark, data_dir))


REGION_PROFILE_SQL = f"""
WITH kept AS (
    SELECT *, length(comment_text) AS chars FROM reports
    QUALIFY count(*) OVER (PARTITION BY region_code) >= 10
)
SELECT region_code, count(*) AS total_reports, count(DISTINCT license_plate) AS unique_vehicles,
       {sql_ratio("sum(chars)", "count(chars)", 1)} AS avg_comment_length,
       count(*) FILTER (chars > 50) AS detailed_reports,
       min(report_date) AS first_report, max(report_date) AS latest_report,
       date_sub('day', first_report, latest_report)::INTEGER AS reporting_period_days
FROM kept GROUP BY 1 ORDER BY 2 DESC, 1
"""


def region_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by reports per 10,000 registered vehicles to normalize for region size."""
    directory = read_table(spark, data_dir, "region_directory")
    return regions.compute_region_density(
        _load_region_totals(spark, data_dir), directory
    )


REGION_DENSITY_SQL = f"""
WITH counted AS (
    SELECT region_code, district, registered_vehicles, count(id) AS report_count,
           {sql_ratio("10000 * count(id)", "greatest(registered_vehicles, 0)")} AS reports_per_10000
    FROM region_directory LEFT JOIN reports USING (region_code) GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN reports_per_10000 IS NOT NULL
               THEN rank() OVER (ORDER BY reports_per_10000 DESC NULLS LAST)::INTEGER
          END AS density_rank
FROM counted
"""


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report and distinct plate counts at the region, province and country levels."""
    directory = read_table(spark, data_dir, "region_directory")
    return regions.compute_province_rollup(
        read_table(spark, data_dir, "reports"), directory
    )


PROVINCE_ROLLUP_SQL = f"""
WITH placed AS (
    SELECT coalesce(province, 'Unknown') AS province, region_code, license_plate
    FROM reports LEFT JOIN region_directory USING (region_code)
), levels AS (
    SELECT 'region' AS level, * FROM placed
    UNION ALL SELECT 'province', province, '*', license_plate FROM placed
    UNION ALL SELECT 'country', '*', '*', license_plate FROM placed
)
SELECT level, province, region_code, count(*) AS report_count,
       count(DISTINCT license_plate) AS unique_plates,
       {sql_percentage("count(*)", "SELECT count(*) FROM reports")} AS percentage_of_total
FROM levels GROUP BY 1, 2, 3
"""


def unlisted_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region codes in the reports that are missing from the region directory."""
    directory = read_table(spark, data_dir, "region_directory")
    return regions.find_unlisted_region_codes(
        read_table(spark, data_dir, "reports"), directory
    )


UNLISTED_REGION_CODES_SQL = """
WITH plates AS (
    SELECT region_code, license_plate, count(*) AS n
    FROM reports ANTI JOIN region_directory USING (region_code) GROUP BY 1, 2
)
SELECT region_code, sum(n)::BIGINT AS report_count, count(*) AS unique_plates,
       first(license_plate ORDER BY n DESC, license_plate) AS top_plate
FROM plates GROUP BY 1
"""


def region_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each region's report concentration using top-plate share and the Gini coefficient."""
    return regions.compute_region_concentration(read_table(spark, data_dir, "reports"))


REGION_CONCENTRATION_SQL = f"""
WITH plates AS (
    SELECT region_code, count(*) AS n,
           row_number() OVER (PARTITION BY region_code ORDER BY count(*)) AS place,
           count(*) OVER (PARTITION BY region_code) AS places
    FROM reports GROUP BY region_code, license_plate
)
SELECT region_code, sum(n)::BIGINT AS report_count, count(*) AS unique_plates,
       count(*) FILTER (n > 1) AS repeat_plates,
       {sql_percentage("max(n)", "sum(n)")} AS top_plate_pct,
       {sql_ratio("sum((2 * place - places - 1) * n)", "count(*) * sum(n)", 4)} AS gini
FROM plates GROUP BY 1 HAVING sum(n) >= 10
"""


def _load_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.compute_region_totals(read_table(spark, data_dir, "reports"))
