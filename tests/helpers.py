"""Helpers for building test DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platewatch import schemas
from platewatch.sources.tables import TABLE_SCHEMAS, get_table_path

NOON = datetime(2024, 1, 29, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def report(
    plate="QA 1", region="QA", time=NOON, comment="text", author="someone", loaded=NOON
):
    """Build a report row without the ID column."""
    return plate, region, time, comment, author, loaded


def make_reports_df(spark: SparkSession, reports: Iterable[tuple]) -> DataFrame:
    return make_df(
        spark,
        schemas.REPORTS_SCHEMA,
        [(report_id, *row) for report_id, row in enumerate(reports, start=1)],
    )


def make_pages_df(
    spark: SparkSession, pages: Iterable[str | None], first_id: int = 1
) -> DataFrame:
    """Build feed pages for crawl 1, with fetch IDs and page numbers counting up from `first_id`."""
    rows = [
        (n, 1, n, "url", NOON, html) for n, html in enumerate(pages, start=first_id)
    ]
    return make_df(spark, schemas.FEED_PAGES_SCHEMA, rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    collection_type = list if ordered else Counter
    assert collection_type(collect_rows(df)) == collection_type(cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
