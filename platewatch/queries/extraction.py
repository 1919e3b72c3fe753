"""Queries that extract text and records from downloaded pages."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import extraction
from platewatch.schemas import REPORT_KEY_COLUMNS
from platewatch.sources.tables import read_table, spread


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each downloaded page to plain text."""
    return extraction.page_text(_read_feed_pages(spark, data_dir)).select(
        "fetch_id", "text"
    )


def extract_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records formatted as plate, dot delimiter, timestamp and body (first strategy)."""
    return _select_record_columns(
        extraction.extract_delimited(_read_feed_pages(spark, data_dir))
    )


def extract_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each plate with the first timestamp that closely follows it (second strategy)."""
    return _select_record_columns(
        extraction.extract_nearby(_read_feed_pages(spark, data_dir))
    )


def extract_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from div, p and span elements with a plate and timestamp (third strategy)."""
    return _select_record_columns(
        extraction.extract_elements(_read_feed_pages(spark, data_dir))
    )


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's records using the first strategy that finds any."""
    comments = extraction.extract_comments(_read_feed_pages(spark, data_dir))
    return _select_record_columns(comments, "crawl_id", "page_num", "strategy")


def recover_empty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fallback extraction on pages where the standard strategies find no records."""
    return _select_record_columns(
        extraction.recover_empty_pages(_read_feed_pages(spark, data_dir)), "method"
    )


def strategy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three strategies by day to detect layout changes and discarded records."""
    return extraction.strategy_yield(_read_feed_pages(spark, data_dir))


def _read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feed_pages"), "fetch_id")


def _select_record_columns(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.select("fetch_id", "pos", *extra_columns, *REPORT_KEY_COLUMNS)
