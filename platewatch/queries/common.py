"""Shared query helpers: the as-of timestamp, a scratch copy of the reports, and SQL fragments."""

from datetime import datetime

from pyspark.sql import SparkSession

from platewatch.scratch import new_scratch_path
from platewatch.sources.report_store import ReportStore
from platewatch.sources.tables import read_table

AS_OF = datetime(2024, 1, 29, 12)

AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NAMED_AUTHOR_PREDICATE = "author_name NOT IN ('', 'Anonymous', 'Anonim')"
REJECT_REASON_EXPR = """CASE
    WHEN license_plate IS NULL THEN 'null_license_plate'
    WHEN region_code IS NULL THEN 'null_region_code'
    WHEN report_date IS NULL THEN 'null_report_date'
    WHEN length(license_plate) > 20 THEN 'long_license_plate'
    WHEN length(region_code) > 10 THEN 'long_region_code'
    WHEN length(author_name) > 255 THEN 'long_author_name'
    WHEN contains(concat(license_plate, region_code, comment_text, author_name), chr(0))
        THEN 'nul_character'
END"""


def copy_reports_to_store(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> ReportStore:
    """Copy the dataset's reports to a new scratch store, for jobs that modify the table."""
    store = ReportStore(spark, new_scratch_path(spark, "reports"))
    store.rewrite(read_table(spark, data_dir, "reports"), by_month)
    return store


def sql_ratio(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Build SQL for a ratio rounded half up to `decimals` places with exact integer arithmetic."""
    num = f"({numerator})::HUGEINT"
    denom = f"({denominator})::HUGEINT"
    factor = 10**decimals
    return f"(({2 * factor} * {num} + {denom}) // nullif(2 * {denom}, 0))::DOUBLE / {factor}"


def sql_percentage(part: str, total: str) -> str:
    """Build SQL for `part` as a percentage of `total`, rounded to two decimal places."""
    return sql_ratio(f"100 * ({part})", total)


def sql_strip(text: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def sql_normalize_whitespace(text: str) -> str:
    """Build SQL that trims the text and collapses consecutive whitespace to a single space."""
    return f"regexp_replace({sql_strip(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def sql_region(plate: str) -> str:
    """Build SQL for the plate's region code. DuckDB's `upper` doesn't convert ß to SS."""
    prefix = f"regexp_extract(upper(replace({sql_strip(plate)}, 'ß', 'SS')), '^[A-Z]{{1,3}}')"
    return f"CASE WHEN {prefix} = '' THEN 'UNK' ELSE {prefix} END"


def sql_vehicle(plate: str) -> str:
    """Build SQL that normalizes a plate to uppercase ASCII letters and digits."""
    return f"upper(regexp_replace({plate}, '[^A-Za-z0-9]', '', 'g'))"


def sql_seconds_between(start: str, end: str) -> str:
    """Build SQL for the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"
