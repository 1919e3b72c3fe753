"""Queries for cleaning scraped records and validating staged reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.operators import cleaning
from platewatch.queries.common import (
    REJECT_REASON_EXPR,
    sql_region,
    sql_normalize_whitespace,
    sql_strip,
)
from platewatch.sources.tables import read_table


def with_region_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region code from each scraped record's plate prefix."""
    raw = read_table(spark, data_dir, "raw_comments")
    return cleaning.with_region_code(raw.select("record_id", "license_plate"))


REGION_CODES_SQL = f"""
SELECT record_id, license_plate, {sql_region("license_plate")} AS region_code FROM raw_comments
"""


def with_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped record's date using the eight supported formats."""
    raw = read_table(spark, data_dir, "raw_comments")
    return cleaning.with_report_date(raw.select("record_id", "date_text"))


REPORT_DATES_SQL = rf"""
WITH tidied AS (
    SELECT *, {sql_normalize_whitespace("date_text")} AS tidy,
           if(contains(tidy, ' '), tidy, tidy || ' 0:0:0') AS timed
    FROM raw_comments
), parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(timed, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:[0-5]?\d')
            THEN try_strptime(timed, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(timed, '\d\d?\D\d\d?\D\d{{4}} \d\d?:\d\d?:[0-5]?\d')
            THEN try_strptime(
                timed, ['%d.%m.%Y %H:%M:%S', '%d-%m-%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S'])
        END AS moment
    FROM tidied
)
SELECT record_id, date_text,
       CASE WHEN year(moment) > 0 AND NOT contains(timed, ' 24:') THEN moment END AS report_date
FROM parsed
"""


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable dates by format pattern and failure reason, with unknown formats first."""
    return cleaning.unreadable_dates(read_table(spark, data_dir, "raw_comments"))


UNREADABLE_DATES_SQL = rf"""
WITH shaped AS (
    SELECT date_text, regexp_replace(
        regexp_replace({sql_normalize_whitespace("date_text")}, '\pL+', 'a', 'g'), '\d', '9', 'g') AS shape
    FROM ({REPORT_DATES_SQL}) WHERE date_text IS NOT NULL AND report_date IS NULL
)
SELECT CASE WHEN shape = '' THEN 'blank'
            WHEN regexp_full_match(
                shape, '(9999-99?-99?|99?(\.99?\.|-99?-|/99?/)9999)( 99?:99?:99?)?')
                THEN 'impossible_value'
            ELSE 'unknown_format' END AS reason,
       shape, count(*) AS records, min(date_text) AS example
FROM shaped GROUP BY 1, 2 ORDER BY 1 DESC, 3 DESC, 2
"""


def with_author_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each scraped body into author and comment, returning one row per split mode."""
    modes = F.explode(F.lit(list(cleaning.SPLIT_MODES))).alias("mode")
    bodies = read_table(spark, data_dir, "raw_comments").select(
        "record_id", modes, "body"
    )
    return cleaning.with_author_comment(bodies, F.col("mode")).drop("body")


AUTHORS_AND_COMMENTS_SQL = f"""
WITH split AS (
    SELECT record_id, string_split({sql_strip("body")}, ' ') AS parts,
           string_split({sql_normalize_whitespace("body")}, ' ') AS words
    FROM raw_comments
)
SELECT record_id, 'space' AS mode, left(parts[1], 255) AS author_name,
       left(if(len(parts) = 1, parts[1], array_to_string(parts[2:], ' ')), 1000) AS comment_text
FROM split
UNION ALL
SELECT record_id, 'words', left(if(words[1] = '', 'Anonymous', words[1]), 255),
       left(if(len(words) = 1, '', array_to_string(words[2:], ' ')), 1000)
FROM split
"""


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged reports and return accepted rows, then rejected rows with their reasons."""
    staged = read_table(spark, data_dir, "staged_reports").drop("received_at")
    accepted, rejected = cleaning.validate_reports(staged)
    return accepted.unionByName(rejected, allowMissingColumns=True)


VALIDATED_REPORTS_SQL = f"""
SELECT * EXCLUDE (received_at), {REJECT_REASON_EXPR} AS reject_reason FROM staged_reports
"""
