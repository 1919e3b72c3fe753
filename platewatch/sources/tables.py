"""Read the input tables with their declared schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch import schemas
from platewatch.operators.lookups import find_reports
from platewatch.schemas import FIRST_PAGE, LAST_PAGE
from platewatch.sources.page_files import read_page_files

TABLE_SCHEMAS = {
    "reports": schemas.REPORTS_SCHEMA,
    "feed_pages": schemas.FEED_PAGES_SCHEMA,
    "crawl_runs": schemas.CRAWL_RUNS_SCHEMA,
    "raw_comments": schemas.RAW_COMMENTS_SCHEMA,
    "staged_reports": schemas.STAGED_REPORTS_SCHEMA,
    "report_labels": schemas.REPORT_LABELS_SCHEMA,
    "regional_statistics": schemas.REGIONAL_STATISTICS_SCHEMA,
    "region_directory": schemas.REGION_DIRECTORY_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory within a dataset directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_pages(
    spark: SparkSession,
    path: str,
    start_page: int = FIRST_PAGE,
    end_page: int = LAST_PAGE,
    source_format: str = "parquet",
) -> DataFrame:
    """Read an inclusive range of downloaded pages from a `parquet` table or `html` files.

    A null `html` value indicates a failed fetch.
    """
    if source_format == "html":
        return read_page_files(spark, path, start_page, end_page)
    pages = (
        spark.read.format(source_format).schema(schemas.FEED_PAGES_SCHEMA).load(path)
    )
    return pages.where(F.col("page_num").between(start_page, end_page))


def read_reports(
    spark: SparkSession,
    path: str,
    plate: str | None = None,
    region: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read stored reports filtered by `find_reports`, pruning month partitions where possible."""
    reports = spark.read.schema(schemas.REPORTS_SCHEMA).parquet(path)
    return find_reports(reports, plate, region, since, until)


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row processing.

    Inputs with more partitions than half the core count are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, unique_key)
