"""Report table maintenance: deduplication, region code repair, erasure and monthly partitioning."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch import schemas
from platewatch.functions.plates import extract_region_code, vehicle_of
from platewatch.operators.quality import deduplicate_reports
from platewatch.scratch import materialize
from platewatch.sources.report_store import ReportStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Counts of erased rows and the obsolete folders that may still contain them."""

    reports: int
    quarantined: int
    obsolete_folders: list[str]


def write_deduplicated(reports: DataFrame, store: ReportStore) -> DataFrame:
    """Overwrite the report table with deduplicated reports and return the stored table."""
    store.rewrite(deduplicate_reports(reports))
    return store.reports().select(*schemas.REPORT_COLUMNS, "copies")


def repair_region_codes(store: ReportStore) -> DataFrame:
    """Recompute each stored report's region code from its plate and return the changed rows.

    The table is rewritten only if at least one code is incorrect.
    """
    original_reports = store.reports()
    expected_code = extract_region_code(F.col("license_plate"))
    mismatches = original_reports.where(
        ~F.col("region_code").eqNullSafe(expected_code)
    ).select("id", F.col("region_code").alias("old_region_code"))
    mismatches = materialize(mismatches)
    if not mismatches.isEmpty():
        store.rewrite(original_reports.withColumn("region_code", expected_code))
    repaired = store.reports().join(mismatches, "id")
    return repaired.select("id", "license_plate", "old_region_code", "region_code")


def erase_reports(
    store: ReportStore, vehicles: Sequence[str] = (), authors: Sequence[str] = ()
) -> ErasureResult:
    """Delete rows matching any given vehicle or author from the report and quarantine tables.

    Vehicles are normalized plates (uppercase ASCII letters and digits); authors must match exactly.
    A table is rewritten only if it has matching rows, after which none of its current files contain
    them. Older file versions stay on disk until the caller deletes the returned `obsolete_folders`.
    """
    should_erase = vehicle_of(F.col("license_plate")).isin(list(vehicles))
    should_erase = F.coalesce(
        should_erase | F.col("author_name").isin(list(authors)), F.lit(False)
    )
    reports = store.reports()
    quarantine = store.quarantine()
    if erased_report_count := reports.where(should_erase).count():
        store.rewrite(reports.where(~should_erase))
    if erased_quarantine_count := quarantine.where(should_erase).count():
        store.replace("quarantine", quarantine.where(~should_erase))
    log.info(
        "%s: erased %d reports and %d quarantined rows",
        store.path,
        erased_report_count,
        erased_quarantine_count,
    )
    obsolete_folders = store.obsolete_folders("reports") + store.obsolete_folders(
        "quarantine"
    )
    return ErasureResult(erased_report_count, erased_quarantine_count, obsolete_folders)


def write_partitioned_by_month(reports: DataFrame, store: ReportStore) -> DataFrame:
    """Overwrite the report table, partitioned by month, and return the stored table.

    When passed the store's own reports, this also compacts small files left by incremental loads.
    """
    store.rewrite(reports, by_month=True)
    return store.reports()


def summarize_month_partitions(partitioned_reports: DataFrame) -> DataFrame:
    """Return per-partition statistics for a table written by `write_partitioned_by_month`."""
    return partitioned_reports.groupBy("report_month").agg(
        F.count("*").alias("report_count"),
        F.min("report_date").alias("first_report"),
        F.max("report_date").alias("last_report"),
        F.zeroifnull(F.sum(F.length("comment_text"))).alias("comment_chars"),
    )
