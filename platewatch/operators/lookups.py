"""Filter the report table by plate, region and time, with predicate pushdown."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.times import month_start, timestamp_ntz_literal


def find_reports(
    reports: DataFrame,
    plate: str | None = None,
    region: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the reports matching all given filters. `since` is inclusive, `until` exclusive."""
    if plate is not None:
        reports = reports.where(F.col("license_plate") == plate)
    if region is not None:
        reports = reports.where(F.col("region_code") == region)
    if since is not None:
        reports = filter_since(reports, timestamp_ntz_literal(since))
    if until is not None:
        reports = filter_before(reports, timestamp_ntz_literal(until))
    return reports


def run_lookups(
    reports: DataFrame,
    plate: str | None,
    region: str | None,
    since: datetime | None,
    until: datetime | None,
) -> dict[str, DataFrame]:
    """Return the reports filtered by plate, region, period and all three, keyed by lookup name."""
    return {
        "plate": find_reports(reports, plate=plate),
        "region": find_reports(reports, region=region),
        "period": find_reports(reports, since=since, until=until),
        "combined": find_reports(reports, plate, region, since, until),
    }


def filter_since(reports: DataFrame, start: Column) -> DataFrame:
    """Return the reports at or after `start`, pruning earlier month partitions if present."""
    if "report_month" in reports.columns:
        reports = reports.where(F.col("report_month") >= month_start(start))
    return reports.where(F.col("report_date") >= start.cast("timestamp_ntz"))


def filter_before(reports: DataFrame, end: Column) -> DataFrame:
    """Return the reports before `end`, pruning later month partitions if present."""
    end = end.cast("timestamp_ntz")
    if "report_month" in reports.columns:
        reports = reports.where(F.col("report_month").cast("timestamp_ntz") < end)
    return reports.where(F.col("report_date") < end)
