"""Summary tables maintained by full rebuilds or incremental updates.

Each job returns the stored table. Incremental updates are idempotent per caller-supplied batch ID,
so a batch can safely be retried after a crash.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.times import timestamp_ntz_literal
from platewatch.operators.cleaning import validate_reports
from platewatch.operators.regions import count_reports_by_region
from platewatch.operators.sketches import DAILY_SKETCHES_SCHEMA, build_daily_sketches
from platewatch.operators.trends import compute_monthly_counts
from platewatch.schemas import REGIONAL_STATISTICS_SCHEMA
from platewatch.sources.store import Store

MONTHLY_COUNTS_SCHEMA = (
    "report_month date, region_code string, report_count bigint, added bigint"
)


def read_regional_statistics(store: Store) -> DataFrame:
    """Read the stored report counts per region."""
    return store.read("regional_statistics", REGIONAL_STATISTICS_SCHEMA)


def rebuild_regional_statistics(
    reports: DataFrame, store: Store, as_of: datetime | None = None
) -> DataFrame:
    """Recompute the counts per region from all reports and overwrite the stored table."""
    counts = count_reports_by_region(reports).withColumn(
        "last_updated", timestamp_ntz_literal(as_of)
    )
    store.replace("regional_statistics", counts)
    return read_regional_statistics(store)


def upsert_regional_statistics(
    staged: DataFrame, store: Store, batch_id: str, as_of: datetime | None = None
) -> DataFrame:
    """Add a staged batch's valid rows to the counts per region, leaving other regions unchanged."""
    commit_label = f"regional_statistics-{batch_id}"
    if not store.find(commit_label):
        accepted, _ = validate_reports(staged)
        batch_counts = count_reports_by_region(accepted).withColumnRenamed(
            "report_count", "added"
        )
        added_count = F.col("added")
        existing_count = F.col("report_count")
        last_updated = F.when(added_count.isNull(), F.col("last_updated")).otherwise(
            timestamp_ntz_literal(as_of)
        )
        merged = read_regional_statistics(store).join(
            batch_counts, "region_code", "full"
        )
        merged = merged.select(
            "region_code",
            F.coalesce(
                F.zeroifnull(existing_count) + added_count, existing_count
            ).alias("report_count"),
            last_updated.alias("last_updated"),
        )
        store.replace("regional_statistics", merged, commit_label)
    return read_regional_statistics(store)


def read_monthly_counts(store: Store) -> DataFrame:
    """Read the stored counts per month and region; `added` is the increment from the last merge."""
    return store.read("monthly_counts", MONTHLY_COUNTS_SCHEMA)


def rebuild_monthly_counts(reports: DataFrame, store: Store) -> DataFrame:
    """Recompute the counts per month and region from all reports and overwrite the stored table."""
    counts = compute_monthly_counts(reports).withColumn("added", F.lit(0).cast("long"))
    store.replace("monthly_counts", counts)
    return read_monthly_counts(store)


def merge_monthly_counts(
    new_reports: DataFrame, store: Store, batch_id: str
) -> DataFrame:
    """Merge new reports into the monthly counts, including late-arriving data for any month."""
    commit_label = f"monthly_counts-{batch_id}"
    if not store.find(commit_label):
        existing_counts = read_monthly_counts(store).withColumn("added", F.lit(0))
        batch_counts = compute_monthly_counts(new_reports).withColumn(
            "added", F.col("report_count")
        )
        merged = (
            existing_counts.unionByName(batch_counts)
            .groupBy("report_month", "region_code")
            .agg(
                F.sum("report_count").alias("report_count"),
                F.sum("added").alias("added"),
            )
        )
        store.replace("monthly_counts", merged, commit_label)
    return read_monthly_counts(store)


def append_daily_sketches(
    new_reports: DataFrame, store: Store, batch_id: str
) -> DataFrame:
    """Append one sketch per day of new reports. Same-day sketches are merged at query time."""
    commit_label = f"daily_sketches-{batch_id}"
    if not store.find(commit_label):
        store.append("daily_sketches", build_daily_sketches(new_reports), commit_label)
    return store.read("daily_sketches", DAILY_SKETCHES_SCHEMA)
