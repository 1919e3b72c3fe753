"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewatch.operators import sketches
from platewatch.plans.summaries import append_daily_sketches
from platewatch.queries import estimates
from platewatch.sources.store import Store
from tests.helpers import NOON, report, make_reports_df, collect_rows, fetch_sql_rows


def assert_estimates_close(result_df, exact_rows):
    """Assert the first two columns match exactly and the rest differ by at most 5% or 2."""
    actual_rows = sorted(collect_rows(result_df))
    expected_rows = sorted(exact_rows)
    assert [row[:2] for row in actual_rows] == [row[:2] for row in expected_rows]
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_frequent_plate_estimates(result_df, exact_counts):
    total = exact_counts.total()
    estimated_counts = {
        plate: estimate
        for plate, estimate, size in collect_rows(result_df)
        if size == total
    }
    assert {
        plate for plate, count in exact_counts.items() if count >= 0.001 * total
    } <= estimated_counts.keys()
    for plate, estimate in estimated_counts.items():
        assert exact_counts[plate] >= 0.0005 * total
        assert abs(estimate - exact_counts[plate]) <= 0.0005 * total


def test_distinct_plates_and_authors(spark, data_dir):
    exact_sql = """
        SELECT region_code, count(*), count(DISTINCT license_plate), count(DISTINCT author_name)
        FROM reports GROUP BY 1"""
    assert_estimates_close(
        estimates.approx_region_plates(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    reports_df = make_reports_df(spark, [report(plate="", author=None)])
    assert collect_rows(sketches.estimate_region_plates(reports_df)) == [
        ("QA", 1, 1, 0)
    ]


def test_rolling_plates(spark, data_dir):
    exact_sql = """
        SELECT day, count(*), count(DISTINCT license_plate)
        FROM (SELECT DISTINCT report_date::DATE AS day FROM reports)
        JOIN reports ON report_date::DATE BETWEEN day - 29 AND day GROUP BY 1"""
    assert_estimates_close(
        estimates.approx_rolling_plates(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_sketches_merge_across_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch in ("AB", "BC", "AB"):
        sketches_df = append_daily_sketches(
            make_reports_df(spark, map(report, batch)), store, batch
        )
    assert collect_rows(sketches.estimate_rolling_plates(sketches_df)) == [
        (NOON.date(), 4, 3)
    ]


def test_frequent_plates(spark, data_dir):
    exact_counts = Counter(
        plate
        for plate, in fetch_sql_rows(data_dir, "SELECT license_plate FROM reports")
    )
    assert_frequent_plate_estimates(
        estimates.approx_frequent_plates(spark, data_dir), exact_counts
    )


def test_frequent_plates_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    plate_col = (
        F.when(id_col % 1000 == 0, "on the limit")
        .when(id_col % 2100 == 1, "too rare")
        .otherwise(id_col.cast("string"))
    )
    reports_df = spark.range(600_000).select(plate_col.alias("license_plate"))
    exact_counts = Counter(plate for plate, in collect_rows(reports_df))
    assert_frequent_plate_estimates(
        sketches.estimate_frequent_plates(reports_df), exact_counts
    )


def test_comment_length_percentiles(spark, data_dir):
    exact_sql = """
        SELECT region_code, list_sort(list(length(comment_text)))
        FROM reports WHERE comment_text IS NOT NULL GROUP BY 1"""
    lengths_by_region = dict(fetch_sql_rows(data_dir, exact_sql))
    rows = collect_rows(estimates.approx_comment_lengths(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        code: len(lengths_by_region[code]) for code in lengths_by_region
    }
    for region, count, *percentiles in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                estimate in lengths_by_region[region][max(min_rank, 1) - 1 : max_rank]
            )
