"""Queries for author activity, comment analysis and abuse detection."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import authors, comments, graphs
from platewatch.queries.common import (
    NAMED_AUTHOR_PREDICATE,
    sql_percentage,
    sql_ratio,
    sql_normalize_whitespace,
)
from platewatch.sources.tables import read_table, spread


def author_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anonymous and named author types by report count, share and comment length."""
    return authors.author_types(read_table(spark, data_dir, "reports"))


AUTHOR_TYPES_SQL = f"""
WITH typed AS (
    SELECT length(comment_text) AS chars, CASE
        WHEN author_name IN ('Anonymous', 'Anonim') THEN 'Anonymous'
        WHEN length(author_name) <= 3 THEN 'Short Name/Initials'
        WHEN regexp_full_match(author_name, '[A-Z][a-z]+ [A-Z][a-z]+') THEN 'Full Name'
        ELSE 'Other' END AS author_type
    FROM reports WHERE author_name IS NOT NULL
)
SELECT author_type, count(*) AS report_count,
       {sql_percentage("count(*)", "SELECT count(*) FROM typed")} AS percentage,
       {sql_ratio("sum(chars)", "count(chars)", 1)} AS avg_comment_length
FROM typed GROUP BY 1 ORDER BY 2 DESC, 1
"""


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each named author's report count, plates, top region and longest daily streak."""
    return authors.author_activity(read_table(spark, data_dir, "reports"))


AUTHOR_ACTIVITY_SQL = f"""
WITH named AS (
    SELECT *, report_date::DATE AS day,
           day - dense_rank() OVER (PARTITION BY author_name ORDER BY day)::INTEGER AS streak,
           count(*) OVER (PARTITION BY author_name, region_code) AS in_region
    FROM reports WHERE {NAMED_AUTHOR_PREDICATE}
), measured AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY author_name, streak) AS streak_days FROM named
)
SELECT author_name, count(*) AS report_count, count(DISTINCT license_plate) AS unique_plates,
       count(DISTINCT day) AS active_days, max(streak_days) AS longest_streak_days,
       min(report_date) AS first_report, max(report_date) AS last_report,
       first(region_code ORDER BY in_region DESC, region_code) AS main_region
FROM measured GROUP BY 1
"""


def author_plate_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates for which one author submitted most of the reports, across several days."""
    return authors.author_plate_targeting(read_table(spark, data_dir, "reports"))


AUTHOR_PLATE_TARGETING_SQL = f"""
WITH pairs AS (
    SELECT license_plate, author_name, count(*) AS author_reports,
           count(DISTINCT report_date::DATE) AS days_reported,
           (sum(count(*)) OVER (PARTITION BY license_plate))::BIGINT AS plate_reports
    FROM reports GROUP BY 1, 2
)
SELECT *, {sql_percentage("author_reports", "plate_reports")} AS percentage
FROM pairs WHERE {NAMED_AUTHOR_PREDICATE} AND days_reported >= 3 AND 2 * author_reports > plate_reports
"""


def reporting_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find densely connected authors and plates that may indicate coordinated reporting."""
    return graphs.reporting_rings(read_table(spark, data_dir, "reports"))


def copied_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments duplicated across multiple plates, a sign of spam that inflates rankings."""
    return comments.copied_comments(read_table(spark, data_dir, "reports"))


COPIED_COMMENTS_SQL = f"""
SELECT lower({sql_normalize_whitespace("comment_text")}) AS normalised_comment, count(*) AS report_count,
       count(DISTINCT license_plate) AS unique_plates, count(DISTINCT author_name) AS authors,
       min(report_date) AS first_report, max(report_date) AS last_report
FROM reports GROUP BY 1 HAVING length(normalised_comment) >= 30 AND unique_plates >= 3
"""


def region_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive words in each region's comments."""
    return comments.region_top_words(
        spread(read_table(spark, data_dir, "reports"), "id")
    )


REGION_TOP_WORDS_SQL = r"""
WITH uses AS (
    SELECT DISTINCT id, region_code,
           unnest(regexp_extract_all(lower(comment_text), '[\p{L}\p{M}]{3,}')) AS word
    FROM reports
), counted AS (
    SELECT region_code, word, count(*) AS region_reports,
           (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_reports
    FROM uses GROUP BY 1, 2
)
SELECT region_code,
       row_number() OVER (
           PARTITION BY region_code
           ORDER BY region_reports / all_reports DESC, region_reports DESC, word
       )::INTEGER AS place,
       word, region_reports, all_reports
FROM counted WHERE region_reports >= 5 QUALIFY place <= 5
"""
