"""Helpers for reading corpus tables from a dataset directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources import folders
from platewatch.sources.tables import get_table_path

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality", "toxic"],
    "pages": ["page_id", "url", "html"],
    "benchmark": ["item_id", "text"],
}

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, selecting whichever of its known columns are present."""
    df = spark.read.parquet(get_table_path(data_dir, table_name))
    return df.select([column for column in COLUMNS[table_name] if column in df.columns])


def read_and_repartition(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for expensive processing, repartitioning it if too small to use all cores."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        folders.size(spark, get_table_path(data_dir, table_name))
        < parallelism * _SPLIT_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
