"""Streaming queries that append reports to a store and compact the resulting small commits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.plans.ingest import load_pages
from platewatch.schemas import REPORT_KEY_COLUMNS, REPORT_VALUE_COLUMNS
from platewatch.sources.report_store import ReportStore
from platewatch.sources.store import Store
from platewatch.sources.tables import spread
from platewatch.streaming.batches import (
    StreamSettings,
    append_batches,
    commit_batches,
    sightings,
)

_DISTINCT_REPORTS_SCHEMA = """
    license_plate string, report_date timestamp_ntz, author_name string, comment_text string
"""


def start_page_load(
    pages: DataFrame,
    store: ReportStore,
    settings: StreamSettings,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Start a stateless query that ingests incoming pages with the same logic as the batch load."""

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        load_pages(spread(batch_df, "fetch_id"), store, as_of, label)
        store.merge_small_commits()

    return commit_batches(pages, store, settings, commit_batch)


def start_delivery_load(
    staged_reports: DataFrame,
    store: ReportStore,
    settings: StreamSettings,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Start a query that deduplicates staged reports by `staged_id` and loads or quarantines them."""
    aggregations = (F.first(name).alias(name) for name in REPORT_VALUE_COLUMNS)
    deduplicated = (
        sightings(staged_reports, ["staged_id"], *aggregations)
        .where("is_new")
        .drop("is_new")
    )

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        store.load(batch_df, as_of, label)
        store.merge_small_commits()

    return commit_batches(deduplicated, store, settings, commit_batch)


def start_deduplication(
    reports: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that deduplicates reports, storing only the first occurrence of each."""
    deduplicated = sightings(reports, REPORT_KEY_COLUMNS).where("is_new").drop("is_new")
    return append_batches(deduplicated, store, settings, "distinct_reports")


def read_distinct_reports(store: Store) -> DataFrame:
    """Read the deduplicated reports written by `start_deduplication`."""
    return store.read("distinct_reports", _DISTINCT_REPORTS_SCHEMA)
