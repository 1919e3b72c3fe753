"""Track crawl progress as pages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.functions.measures import percentage
from platewatch.operators.crawls import page_ranges
from platewatch.operators.skew import fits_broadcast
from platewatch.sources.store import Store
from platewatch.streaming.batches import StreamSettings, append_batches
from platewatch.streaming.state import (
    combine_in_tasks,
    fold_by_key,
    from_micros,
    merge_spans,
    to_micros,
)

_PROGRESS_SCHEMA = """
    crawl_id bigint, processed_pages bigint, failed_fetches bigint, next_page bigint,
    progress_pct double, last_fetch timestamp_ntz, version int
"""

# Salt buckets for each crawl's fetches, used when the crawl table is too large to broadcast.
_NUM_SALT_BUCKETS = 32


def start_crawl_progress(
    pages: DataFrame, crawl_runs: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that maintains each crawl's progress and the page to resume from.

    A crawl's state holds its counters and contiguous spans of processed pages, which merge as gaps
    are filled. Each micro-batch appends one row per updated crawl without reading earlier output.
    """
    page = F.col("page_num")
    start = F.col("start_page")
    end = F.col("end_page")
    fetches = pages.select(
        "crawl_id",
        page,
        F.isnotnull("html").cast("long").alias("succeeded"),
        F.isnull("html").cast("long").alias("failed"),
        to_micros(F.col("fetched_at")).alias("time"),
    )
    ranges = page_ranges(crawl_runs)
    aggregations = {"succeeded": "sum", "failed": "sum", "time": "max"}
    in_range_fetches = _join_page_ranges(fetches, ranges).where(
        page.between(start, end)
    )
    counters = fold_by_key(
        combine_in_tasks(in_range_fetches, [*ranges.columns, "page_num"], aggregations),
        ranges.columns,
        state_schema="firsts array<long>, lasts array<long>, failed long, time long, version int",
        output_schema="processed long, first long, last long, failed long, time long, version int",
        step=_update_crawl_state,
    )

    is_start_processed = (F.col("processed") > 0) & (F.col("first") == start)
    next_page = F.when(is_start_processed, F.col("last") + 1).otherwise(start)
    progress = counters.select(
        "crawl_id",
        F.col("processed").alias("processed_pages"),
        F.col("failed").alias("failed_fetches"),
        F.when(next_page <= end, next_page).alias("next_page"),
        percentage("processed", end - start + 1).alias("progress_pct"),
        from_micros(F.col("time")).alias("last_fetch"),
        "version",
    )
    return append_batches(progress, store, settings, "crawl_progress")


def read_crawl_progress(store: Store) -> DataFrame:
    """Return the latest progress record for each crawl tracked by `start_crawl_progress`."""
    progress = store.read("crawl_progress", _PROGRESS_SCHEMA)
    latest_record = F.max_by(F.struct(*progress.columns), "version").alias("row")
    return (
        progress.groupBy("crawl_id").agg(latest_record).select("row.*").drop("version")
    )


def _join_page_ranges(fetches: DataFrame, ranges: DataFrame) -> DataFrame:
    if fits_broadcast(ranges):
        return fetches.join(F.broadcast(ranges), "crawl_id")
    salted_fetches = fetches.withColumn(
        "salt", F.pmod(F.hash("page_num", "time"), _NUM_SALT_BUCKETS)
    )
    replicated_ranges = ranges.withColumn(
        "salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
    )
    return salted_fetches.join(replicated_ranges, ["crawl_id", "salt"])


def _update_crawl_state(
    known: tuple | None, attempts: list[list]
) -> tuple[tuple, list[tuple]]:
    """Return the updated state and an output row with the counters and first processed span."""
    starts, ends, failed_count, last_fetch_time, version = known or (
        [],
        [],
        0,
        attempts[0][-1],
        0,
    )
    pages, successes, failures, fetch_times = zip(*attempts)
    new_spans = [
        (page, page, 0) for page, succeeded in zip(pages, successes) if succeeded
    ]
    spans = merge_spans(
        [(*span, 0) for span in zip(starts, ends)] + new_spans, max_gap=1
    )
    starts, ends = [span[0] for span in spans], [span[1] for span in spans]

    counters = (
        failed_count + sum(failures),
        max(last_fetch_time, *fetch_times),
        version + 1,
    )
    processed_count = sum(ends) - sum(starts) + len(spans)
    first_span = spans[0][:2] if spans else (0, 0)
    return (starts, ends, *counters), [(processed_count, *first_span, *counters)]
