"""Queries for crawl manifests, fetch results and progress."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import crawls
from platewatch.queries.common import sql_ratio, sql_seconds_between
from platewatch.sources.tables import read_table, spread


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page that each crawl is expected to fetch, with its URL."""
    return crawls.page_manifest(read_table(spark, data_dir, "crawl_runs"))


PAGE_MANIFEST_SQL = """
WITH expected AS (
    SELECT *, unnest(generate_series(start_page, coalesce(end_page, 85519))) AS page_num
    FROM crawl_runs
)
SELECT crawl_id, page_num, feed_url || if(page_num = 1, '', '?p=' || page_num) AS url FROM expected
"""


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches within each crawl's page range, flagging those that failed."""
    return crawls.requested_fetches(*_read_pages_and_runs(spark, data_dir))


REQUESTED_FETCHES_SQL = """
SELECT fetch_id, crawl_id, page_num, url, html IS NOT NULL AS fetched, length(html) AS html_chars
FROM feed_pages JOIN crawl_runs USING (crawl_id)
WHERE page_num BETWEEN start_page AND coalesce(end_page, 85519)
"""


def refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges to retry after failed fetches and interrupted crawls."""
    return crawls.refetch_ranges(*_read_pages_and_runs(spark, data_dir))


REFETCH_RANGES_SQL = f"""
WITH missing AS (
    SELECT crawl_id, page_num, count(fetch_id) > 0 AS tried,
           page_num - row_number() OVER (PARTITION BY crawl_id ORDER BY page_num) AS gap
    FROM ({PAGE_MANIFEST_SQL}) LEFT JOIN feed_pages USING (crawl_id, page_num)
    GROUP BY 1, 2 HAVING count(html) = 0
)
SELECT crawl_id, min(page_num) AS first_page, max(page_num) AS last_page, count(*) AS page_count,
       count(*) FILTER (tried) AS failed_pages,
       last_page = coalesce(end_page, 85519) AS reaches_end
FROM missing JOIN crawl_runs USING (crawl_id) GROUP BY crawl_id, end_page, gap
"""


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every expected page: fetch status, strategy, and saved and rejected record counts."""
    pages, runs = _read_pages_and_runs(spark, data_dir)
    return crawls.page_audit(spread(pages, "fetch_id"), runs)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crawl: pages processed, records saved, errors and progress."""
    pages, runs = _read_pages_and_runs(spark, data_dir)
    return crawls.ingest_summary(spread(pages, "fetch_id"), runs)


def crawl_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crawl's elapsed time, seconds per page and estimated time remaining."""
    return crawls.crawl_pace(*_read_pages_and_runs(spark, data_dir))


CRAWL_PACE_SQL = f"""
WITH counted AS (
    SELECT crawl_id, count(DISTINCT page_num) FILTER (html IS NOT NULL) AS processed_pages,
           count(DISTINCT page_num) - processed_pages AS remaining_pages,
           greatest({sql_seconds_between("started_at", "max(fetched_at)")}, 0) AS elapsed_seconds
    FROM crawl_runs LEFT JOIN ({PAGE_MANIFEST_SQL}) USING (crawl_id)
    LEFT JOIN feed_pages USING (crawl_id, page_num)
    GROUP BY crawl_id, started_at
)
SELECT *, {sql_ratio("elapsed_seconds", "processed_pages")} AS seconds_per_page,
       {sql_ratio("remaining_pages * elapsed_seconds", "processed_pages", 0)} AS eta_seconds
FROM counted
"""


def crawl_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each crawl was new, since feed pagination shifts and crawls overlap."""
    pages, runs = _read_pages_and_runs(spark, data_dir)
    return crawls.crawl_novelty(spread(pages, "fetch_id"), runs)


def _read_pages_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_pages"), read_table(
        spark, data_dir, "crawl_runs"
    )
