"""Crawl tracking: expected pages, fetch results and remaining work.

Pages are reduced to counts or records before any shuffle, so raw HTML is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.measures import percentage, ratio, to_wide_decimal
from platewatch.functions.times import seconds_between
from platewatch.operators.cleaning import with_region_code, with_reject_reason
from platewatch.operators.extraction import extract_comments
from platewatch.operators.skew import (
    find_skewed_keys,
    salted_join,
    with_running_aggregates,
)
from platewatch.schemas import FIRST_PAGE, LAST_PAGE, REPORT_KEY_COLUMNS
from platewatch.scratch import materialize

# Long page ranges are processed in blocks of this many pages.
PAGES_PER_BLOCK = 4096


def page_manifest(runs: DataFrame) -> DataFrame:
    """Return one row per page that a crawl is expected to fetch, with its URL."""
    block_start = F.col("block_start")
    end_page = F.col("end_page")
    page = F.col("page_num")
    block_starts = F.sequence("start_page", end_page, F.lit(PAGES_PER_BLOCK))
    block_pages = F.sequence(
        block_start,
        block_start + F.least(end_page - block_start, F.lit(PAGES_PER_BLOCK - 1)),
    )
    suffix = F.when(page == FIRST_PAGE, "").otherwise(
        F.concat(F.lit("?p="), page.cast("string"))
    )
    # An explicit count stops AQE from coalescing the partitions, which are tiny until exploded.
    num_partitions = runs.sparkSession.sparkContext.defaultParallelism
    return (
        _with_default_end_page(runs)
        .where(F.col("start_page") <= end_page)
        .withColumn("block_start", F.explode(block_starts))
        .repartition(num_partitions, "crawl_id", "block_start")
        .withColumn("page_num", F.explode(block_pages))
        .select("crawl_id", "page_num", F.concat("feed_url", suffix).alias("url"))
    )


def requested_fetches(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the fetches within their crawl's page range, with a success flag and HTML length."""
    fetches = pages.select(
        "fetch_id",
        "crawl_id",
        "page_num",
        "url",
        F.col("html").isNotNull().alias("fetched"),
        F.length("html").cast("long").alias("html_chars"),
    )
    skewed_keys = find_skewed_keys(pages, "crawl_id")
    return _filter_to_crawl_range(fetches, runs, skewed_keys).select(fetches.columns)


def page_attempts(pages: DataFrame) -> DataFrame:
    """Aggregate fetches per crawl and page: any success, failure count and last fetch time."""
    failed = F.col("html").isNull()
    return pages.groupBy("crawl_id", "page_num").agg(
        F.bool_or(~failed).alias("processed"),
        F.count_if(failed).alias("failed_fetches"),
        F.max("fetched_at").alias("last_fetch"),
    )


def page_audit(pages: DataFrame, runs: DataFrame, exempt_pages: int = 5) -> DataFrame:
    """Return each expected page's failed fetches, strategy and records found, saved and rejected.

    `no_data` flags a processed page with no saved records, unless it is among the feed's first
    `exempt_pages` pages.
    """
    audit = (
        page_manifest(runs)
        .drop("url")
        .join(_page_outcomes(pages), ["crawl_id", "page_num"], "left")
        .fillna(
            {
                "failed_fetches": 0,
                "processed": False,
                "found": 0,
                "saved": 0,
                "rejected": 0,
            }
        )
    )
    no_data = (
        F.col("processed") & (F.col("saved") == 0) & (F.col("page_num") > exempt_pages)
    )
    return audit.withColumn("no_data", no_data)


def ingest_summary(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize pages processed, records saved, errors and progress for each crawl.

    Errors are failed fetches plus rejected records. Progress is reported as a percentage of both
    the crawl's page range and the whole feed.
    """
    outcomes = _filter_to_crawl_range(
        _page_outcomes(pages), runs, find_skewed_keys(pages, "crawl_id")
    )
    totals = outcomes.groupBy("crawl_id").agg(
        F.count_if("processed").alias("processed_pages"),
        F.sum("saved").alias("total_records"),
        F.sum(F.col("failed_fetches") + F.col("rejected")).alias("error_count"),
    )
    return (
        _with_default_end_page(runs)
        .select("crawl_id", _expected_pages().alias("expected_pages"))
        .join(totals, "crawl_id", "left")
        .fillna(0)
        .withColumn("progress_pct", percentage("processed_pages", "expected_pages"))
        .withColumn("feed_pct", percentage("processed_pages", F.lit(LAST_PAGE)))
    )


def refetch_ranges(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each crawl's maximal contiguous ranges of expected pages with no successful fetch.

    Gaps are derived from the attempted pages, so even a huge unattempted range costs one row.
    """
    page = F.col("page_num")
    processed = F.col("processed")
    attempts = _filter_to_crawl_range(
        page_attempts(pages), runs, find_skewed_keys(pages, "crawl_id")
    )
    # A sentinel success just past the end of each range closes its last gap.
    sentinels = page_ranges(runs).withColumns(
        {"page_num": F.col("end_page") + 1, "processed": F.lit(True)}
    )
    page_statuses = attempts.select(sentinels.columns).unionByName(sentinels)
    page_statuses = with_running_aggregates(
        materialize(page_statuses.withColumn("block", F.floor(page / PAGES_PER_BLOCK))),
        key="crawl_id",
        block="block",
        order=["page_num"],
        maxima={"last_success": F.when(processed, page)},
    )
    gap_start = F.coalesce(F.col("last_success") + 1, "start_page").alias("first_page")
    gaps = page_statuses.groupBy("crawl_id", "end_page", gap_start).agg(
        (F.max(page) - 1).alias("last_page"),
        F.count_if(~processed).alias("failed_pages"),
    )
    first_page = F.col("first_page")
    last_page = F.col("last_page")
    return gaps.where(first_page <= last_page).select(
        "crawl_id",
        first_page,
        last_page,
        (last_page - first_page + 1).alias("page_count"),
        "failed_pages",
        (last_page == F.col("end_page")).alias("reaches_end"),
    )


def crawl_progress(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the progress and restart page of each crawl with an attempt in its page range.

    `attempts` holds rows from `page_attempts` and may contain several rows per page.
    """
    page = F.col("page_num")
    processed = F.col("processed")
    in_range_attempts = _filter_to_crawl_range(
        attempts, runs, find_skewed_keys(attempts, "crawl_id")
    )
    # The first unprocessed page is either the start page or directly follows an attempted page.
    candidate = F.explode(F.array_distinct(F.array("start_page", page, page + 1)))
    is_attempted_page = F.col("candidate") == page
    per_page = (
        in_range_attempts.withColumn("candidate", candidate)
        .groupBy("crawl_id", "start_page", "end_page", "candidate")
        .agg(
            F.bool_or(is_attempted_page & processed).alias("processed"),
            F.sum(F.when(is_attempted_page, F.col("failed_fetches"))).alias(
                "failed_fetches"
            ),
            F.max("last_fetch").alias("last_fetch"),
        )
    )
    is_pending = ~processed & (F.col("candidate") <= F.col("end_page"))
    progress = per_page.groupBy("crawl_id", "start_page", "end_page").agg(
        F.count_if(processed).alias("processed_pages"),
        F.sum("failed_fetches").alias("failed_fetches"),
        F.min(F.when(is_pending, F.col("candidate"))).alias("next_page"),
        percentage(F.count_if(processed), _expected_pages()).alias("progress_pct"),
        F.max("last_fetch").alias("last_fetch"),
    )
    return progress.drop("start_page", "end_page")


def crawl_pace(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each crawl's elapsed time (start to last fetch), seconds per page and ETA.

    The ETA assumes that unprocessed pages take as long as the processed ones did. The rate is
    undefined for a crawl with no processed pages.
    """
    processed_pages = F.col("processed_pages")
    elapsed = F.col("elapsed_seconds")
    duration = seconds_between(F.col("started_at"), F.col("last_fetch"))
    progress = crawl_progress(page_attempts(pages), runs)
    return (
        _with_default_end_page(runs)
        .join(progress, "crawl_id", "left")
        .fillna({"processed_pages": 0})
        .select(
            "crawl_id",
            processed_pages,
            (_expected_pages() - processed_pages).alias("remaining_pages"),
            F.greatest(duration, F.lit(0)).alias("elapsed_seconds"),
        )
        .withColumn("seconds_per_page", ratio(elapsed, processed_pages))
        .withColumn(
            "eta_seconds",
            ratio(
                to_wide_decimal("remaining_pages") * elapsed, processed_pages, places=0
            ),
        )
    )


def crawl_novelty(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each crawl's total records, distinct records and records not seen in earlier crawls."""
    record_counts = materialize(
        extract_comments(pages).groupBy("crawl_id", *REPORT_KEY_COLUMNS).count()
    )
    totals = record_counts.groupBy("crawl_id").agg(
        F.sum("count").alias("records"), F.count("*").alias("distinct_records")
    )
    start_times = runs.select("crawl_id", "started_at")
    new_record_counts = (
        salted_join(
            record_counts,
            start_times,
            "crawl_id",
            find_skewed_keys(record_counts, "crawl_id"),
        )
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(F.min(F.struct("started_at", "crawl_id"))["crawl_id"].alias("crawl_id"))
        .groupBy("crawl_id")
        .agg(F.count("*").alias("new_records"))
    )
    return (
        runs.select("crawl_id")
        .join(totals, "crawl_id", "left")
        .join(new_record_counts, "crawl_id", "left")
        .fillna(0)
    )


def page_ranges(runs: DataFrame) -> DataFrame:
    """Return each crawl's start and end page."""
    return _with_default_end_page(runs).select("crawl_id", "start_page", "end_page")


def _with_default_end_page(runs: DataFrame) -> DataFrame:
    return runs.withColumn("end_page", F.coalesce("end_page", F.lit(LAST_PAGE)))


def _expected_pages() -> Column:
    return F.greatest(F.col("end_page") - F.col("start_page") + 1, F.lit(0))


def _filter_to_crawl_range(
    df: DataFrame, runs: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    """Join each row to its crawl's page range and keep the rows within that range."""
    joined = salted_join(df, page_ranges(runs), "crawl_id", skewed_keys)
    return joined.where(
        F.col("page_num").between(F.col("start_page"), F.col("end_page"))
    )


def _page_outcomes(pages: DataFrame) -> DataFrame:
    records = with_reject_reason(
        with_region_code(extract_comments(pages, keep_empty=True))
    )
    found_count = F.count("pos")
    saved_count = F.count_if(F.col("reject_reason").isNull())
    return records.groupBy("crawl_id", "page_num").agg(
        F.count_if(~F.col("fetched")).alias("failed_fetches"),
        F.bool_or("fetched").alias("processed"),
        F.min("strategy").alias("strategy"),
        found_count.alias("found"),
        saved_count.alias("saved"),
        (found_count - saved_count).alias("rejected"),
    )
