"""Table maintenance and publishing jobs. Each writes to its own scratch store and reads it back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.times import timestamp_ntz_literal
from platewatch.plans import maintenance, summaries
from platewatch.plans.analysis_suite import publish_analyses
from platewatch.queries import authors, plates, quality, regions, trends
from platewatch.queries.common import (
    AS_OF,
    AS_OF_SQL,
    REJECT_REASON_EXPR,
    copy_reports_to_store,
    sql_region,
    sql_vehicle,
)
from platewatch.schemas import REPORT_COLUMNS
from platewatch.scratch import new_scratch_path
from platewatch.sources.report_store import ReportStore
from platewatch.sources.store import Store
from platewatch.sources.tables import read_table


def analysis_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the 12 standard analyses together and return the row count of each stored result."""
    reports = read_table(spark, data_dir, "reports")
    return publish_analyses(reports, new_scratch_path(spark, "analyses"), as_of)


ANALYSIS_ROW_COUNTS_SQL = f"""
SELECT 'region_share' AS analysis, 1 AS run_order, count(*) AS row_count
FROM ({regions.REGION_SHARE_SQL})
UNION ALL SELECT 'region_extended_stats', 2, count(*) FROM ({regions.REGION_EXTENDED_STATS_SQL})
UNION ALL SELECT 'top_regions', 3, count(*) FROM ({regions.TOP_REGIONS_SQL})
UNION ALL SELECT 'monthly_region_trend', 4, count(*) FROM ({trends.MONTHLY_REGION_TREND_SQL})
UNION ALL SELECT 'regions_above_average', 5, count(*) FROM ({regions.REGIONS_ABOVE_AVERAGE_SQL})
UNION ALL SELECT 'daily_activity', 6, count(*) FROM ({trends.DAILY_ACTIVITY_SQL})
UNION ALL SELECT 'repeat_plates', 7, count(*) FROM ({plates.REPEAT_PLATES_SQL})
UNION ALL SELECT 'hourly_distribution', 8, count(*) FROM ({trends.HOURLY_DISTRIBUTION_SQL})
UNION ALL SELECT 'region_profile', 9, count(*) FROM ({regions.REGION_PROFILE_SQL})
UNION ALL SELECT 'author_types', 10, count(*) FROM ({authors.AUTHOR_TYPES_SQL})
UNION ALL SELECT 'dashboard', 11, count(*) FROM ({trends.DASHBOARD_SQL})
UNION ALL SELECT 'quality_checks', 12, count(*) FROM ({quality.QUALITY_CHECKS_SQL})
"""


def rebuild_regional_statistics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the summary table of counts per region with a full refresh from the reports."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    reports = read_table(spark, data_dir, "reports")
    return summaries.rebuild_regional_statistics(reports, store, as_of)


REBUILT_REGIONAL_STATISTICS_SQL = f"""
SELECT region_code, count(*) AS report_count, {AS_OF_SQL} AS last_updated FROM reports GROUP BY 1
"""


def upsert_regional_statistics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert a staged batch into the region counts, submitting it twice to exercise idempotency."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    store.replace(
        "regional_statistics", read_table(spark, data_dir, "regional_statistics")
    )
    staged = read_table(spark, data_dir, "staged_reports")
    summaries.upsert_regional_statistics(staged, store, "delivery", as_of)
    return summaries.upsert_regional_statistics(staged, store, "delivery", as_of)


UPSERTED_REGIONAL_STATISTICS_SQL = f"""
WITH delivered AS (
    SELECT region_code, count(*) AS n FROM staged_reports WHERE {REJECT_REASON_EXPR} IS NULL GROUP BY 1
)
SELECT region_code, n + coalesce(report_count, 0) AS report_count, {AS_OF_SQL} AS last_updated
FROM delivered LEFT JOIN regional_statistics USING (region_code)
UNION ALL FROM regional_statistics ANTI JOIN delivered USING (region_code)
"""


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, new_from: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Merge new loads into monthly region counts, submitting them twice to exercise idempotency."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    reports = read_table(spark, data_dir, "reports")
    is_historical = F.coalesce(
        F.col("created_at") < timestamp_ntz_literal(new_from), F.lit(False)
    )
    summaries.rebuild_monthly_counts(reports.where(is_historical), store)
    summaries.merge_monthly_counts(reports.where(~is_historical), store, "new-loads")
    return summaries.merge_monthly_counts(
        reports.where(~is_historical), store, "new-loads"
    )


MONTHLY_COUNTS_SQL = """
SELECT date_trunc('month', report_date)::DATE AS report_month, region_code,
       count(*) AS report_count, count(*) - count(*) FILTER (year(created_at) < 2024) AS added
FROM reports GROUP BY 1, 2
"""


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report table, removing the extra rows created by reloaded pages."""
    store = ReportStore(spark, new_scratch_path(spark, "reports"))
    return maintenance.write_deduplicated(read_table(spark, data_dir, "reports"), store)


DEDUPLICATED_REPORTS_SQL = """
SELECT *, count(*) OVER report AS copies FROM reports
WINDOW report AS (PARTITION BY license_plate, report_date, author_name, comment_text)
QUALIFY id = min(id) OVER report
"""


def repair_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair region codes that don't match the plate; return those rows with old and new codes."""
    return maintenance.repair_region_codes(copy_reports_to_store(spark, data_dir))


REPAIRED_REGION_CODES_SQL = f"""
WITH checked AS (
    SELECT id, license_plate, region_code AS old_region_code,
           {sql_region("license_plate")} AS region_code
    FROM reports
)
FROM checked WHERE region_code <> old_region_code
"""


def erase_reports(
    spark: SparkSession,
    data_dir: str,
    vehicles: tuple[str, ...] = ("QA707XQJ", "XE31QQV"),
    authors: tuple[str, ...] = ("vexilo_patrol",),
) -> DataFrame:
    """Apply a takedown request for the given vehicles and authors; return the remaining reports."""
    store = copy_reports_to_store(spark, data_dir)
    maintenance.erase_reports(store, vehicles, authors)
    return store.reports().select(*REPORT_COLUMNS)


REMAINING_REPORTS_SQL = f"""
FROM reports WHERE {sql_vehicle("license_plate")} NOT IN ('QA707XQJ', 'XE31QQV')
               AND author_name IS DISTINCT FROM 'vexilo_patrol'
"""


def partition_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the report table by month for faster date lookups and summarize each partition."""
    store = ReportStore(spark, new_scratch_path(spark, "reports"))
    partitioned_df = maintenance.write_partitioned_by_month(
        read_table(spark, data_dir, "reports"), store
    )
    return maintenance.summarize_month_partitions(partitioned_df)


MONTH_PARTITION_SUMMARY_SQL = """
SELECT date_trunc('month', report_date)::DATE AS report_month, count(*) AS report_count,
       min(report_date) AS first_report, max(report_date) AS last_report,
       coalesce(sum(length(comment_text)), 0)::BIGINT AS comment_chars
FROM reports GROUP BY 1
"""
