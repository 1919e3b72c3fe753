"""Streaming queries that incrementally maintain count tables.

The tables have one row per region, day or hour, so overwriting them every micro-batch is cheap.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.functions.times import to_day
from platewatch.plans.summaries import read_regional_statistics
from platewatch.sources.store import Store
from platewatch.streaming.batches import StreamSettings, commit_batches, sightings

_DAILY_ACTIVITY_SCHEMA = """
    report_day date, daily_reports bigint, regions_active bigint, unique_plates bigint
"""
_TRAILING_COUNTS_SCHEMA = "window_end timestamp_ntz, report_count bigint"


def start_regional_statistics(
    reports: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that maintains the report count and latest load time per region.

    The stored table is the only state, so the query can also resume from a rebuilt table.
    """
    increments = reports.select(
        "region_code",
        F.lit(1).alias("report_count"),
        F.col("created_at").alias("last_updated"),
    )

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        merged = _merge_aggregates(
            read_regional_statistics(store), batch_df, greatest="last_updated"
        )
        store.replace("regional_statistics", merged, label)

    return commit_batches(increments, store, settings, commit_batch)


def start_daily_activity(
    reports: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that maintains daily report counts and exact distinct region and plate counts.

    The state tracks the regions and plates seen on each day, so a micro-batch adds only new values
    and never recomputes a day.
    """
    # Explode each report into three rows, one per daily metric: report count, region and plate.
    values = F.array(F.lit(None), F.col("region_code"), F.col("license_plate"))
    is_report, is_region, is_plate = (
        F.col("fact") == position for position in range(3)
    )
    exploded = reports.select(
        to_day("report_date").alias("report_day"),
        F.posexplode(values).alias("fact", "value"),
    )
    is_new = F.col("is_new") & F.col("value").isNotNull()
    updates = sightings(
        exploded, exploded.columns, F.count("*").alias("running_total")
    ).select(
        "report_day",
        F.when(is_report, F.col("running_total")).alias("daily_reports"),
        (is_region & is_new).cast("long").alias("regions_active"),
        (is_plate & is_new).cast("long").alias("unique_plates"),
    )

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        merged = _merge_aggregates(
            read_daily_activity(store), batch_df, greatest="daily_reports"
        )
        store.replace("daily_activity", merged, label)

    return commit_batches(updates, store, settings, commit_batch)


def read_daily_activity(store: Store) -> DataFrame:
    """Read the table maintained by `start_daily_activity`."""
    return store.read("daily_activity", _DAILY_ACTIVITY_SCHEMA)


def start_trailing_counts(
    reports: DataFrame, store: Store, settings: StreamSettings, hours: int = 24
) -> StreamingQuery:
    """Start a query that maintains report counts over trailing `hours` windows, sliding hourly.

    Each micro-batch is pre-aggregated by hour, so only hourly counts are exploded into windows.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        midnight = to_day("report_date").cast("timestamp_ntz").alias("midnight")
        hourly_counts = batch_df.groupBy(
            midnight, F.hour("report_date").alias("hour")
        ).count()
        end_hours = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours))
        window_end = F.col("midnight") + F.lit(timedelta(hours=1)) * F.col("end_hour")
        increments = hourly_counts.withColumn("end_hour", end_hours).select(
            window_end.alias("window_end"), F.col("count").alias("report_count")
        )
        store.replace(
            "trailing_counts",
            _merge_aggregates(read_trailing_counts(store), increments),
            label,
        )

    return commit_batches(reports.select("report_date"), store, settings, commit_batch)


def read_trailing_counts(store: Store) -> DataFrame:
    """Read the table maintained by `start_trailing_counts`."""
    return store.read("trailing_counts", _TRAILING_COUNTS_SCHEMA)


def _merge_aggregates(
    existing: DataFrame, updates: DataFrame, greatest: str | None = None
) -> DataFrame:
    """Merge aggregates keyed by the first column: take the max of `greatest` and sum the rest."""
    key_column, *value_columns = existing.columns
    aggregations = (
        (F.max if name == greatest else F.sum)(name).alias(name)
        for name in value_columns
    )
    return existing.unionByName(updates).groupBy(key_column).agg(*aggregations)
