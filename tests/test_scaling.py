"""Query plan properties that determine whether the jobs scale to large, skewed tables."""

import re
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from platewatch import schemas
from platewatch.operators import crawls, extraction, skew
from platewatch.operators.authors import author_activity
from platewatch.queries import authors, plates, quality, regions, vehicles
from platewatch.sources.tables import read_table
from tests.helpers import (
    NOON,
    collect_multiset,
    make_df,
    make_pages_df,
    get_physical_plan,
    report,
    make_reports_df,
    collect_rows,
)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a 4,000-row DataFrame in which half of the rows have key 0."""
    return spark.range(4000).withColumn("key", F.col("id") * (F.col("id") % 2))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, split_keys, skewed, how):
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew.salted_join(
        skewed, lookup_df, "key", skew.find_skewed_keys(skewed, "key"), how
    )
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("limit", "salted"), [(100, False), (99, True)])
def test_lookup_join_salts_only_above_broadcast_limit(
    spark, split_keys, skewed, monkeypatch, limit, salted
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    joined_df = skew.lookup_join(skewed, spark.range(100).toDF("key"), "key")
    assert ("_piece" in get_physical_plan(joined_df)) == salted
    assert joined_df.count() == 2050


def test_salted_join_distributes_hot_key_across_partitions(
    split_keys, no_broadcasts, skewed
):
    skewed_keys = skew.find_skewed_keys(skewed, "key")
    joined_df = skew.salted_join(
        skewed, skewed.groupBy("key").count(), "key", skewed_keys
    )
    assert (
        max(collect_multiset(joined_df.select(F.spark_partition_id())).values())
        < 4000 / 5
    )


def test_running_aggregates_carry_across_blocks(spark):
    values = [3, None, 9, 1, None, None, 4, 12, 2]
    df = make_df(spark, "n int, value int", enumerate(values)).selectExpr(
        "*", "1 key", "n div 2 b"
    )
    value_col = F.col("value")
    result_df = skew.with_running_aggregates(
        df, "key", "b", ["n"], {"total": value_col}, {"top": value_col}
    )
    filled_values = [value or 0 for value in values[:-1]]
    expected = [
        (None, None),
        *zip(accumulate(filled_values), accumulate(filled_values, max)),
    ]
    assert collect_rows(result_df.orderBy("n"), "total", "top") == expected


def test_refetch_ranges_finds_gaps_without_enumerating_pages(spark):
    runs_df = make_df(spark, schemas.CRAWL_RUNS_SCHEMA, [(1, "url", 1, 10**15, NOON)])
    gaps_df = crawls.refetch_ranges(make_pages_df(spark, [None, "", None]), runs_df)
    assert collect_multiset(gaps_df) == Counter(
        [(1, 1, 1, 1, 1, False), (1, 3, 10**15, 10**15 - 2, 1, True)]
    )


@pytest.mark.parametrize(
    "extractor",
    [
        extraction.page_text,
        extraction.extract_delimited,
        extraction.extract_nearby,
        extraction.extract_elements,
        extraction.extract_comments,
        extraction.recover_empty_pages,
    ],
)
def test_extraction_has_one_python_eval_and_no_shuffle(spark, sample_dir, extractor):
    plan = get_physical_plan(extractor(read_table(spark, sample_dir, "feed_pages")))
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


def test_region_share_reads_one_column_once(spark, sample_dir):
    shares_df = regions.region_share(spark, sample_dir)
    shares_df.collect()
    plan = get_physical_plan(shares_df)
    assert "ReusedExchange" in plan
    assert plan.count("ReadSchema") == plan.count(
        "ReadSchema: struct<region_code:string>"
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BuildRight"), (0, "SortMergeJoin")]
)
def test_typo_search_never_broadcasts_all_vehicles(
    spark, sample_dir, monkeypatch, limit, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    assert join in get_physical_plan(vehicles.plate_typo_candidates(spark, sample_dir))


@pytest.mark.parametrize("query", [quality.quality_checks, authors.author_activity])
def test_all_metrics_share_one_scan(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_lookup_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(plates.scan_reports(spark, sample_dir))
    assert "EqualTo(license_plate" in plan and "EqualTo(region_code" in plan


@pytest.mark.parametrize(
    "query", [plates.top_plates_per_region, authors.region_top_words]
)
def test_regional_ranking_uses_partial_window_group_limit(spark, sample_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(query(spark, sample_dir))
    )


def test_copied_comments_are_normalised_once_and_never_joined(spark, sample_dir):
    plan = get_physical_plan(authors.copied_comments(spark, sample_dir))
    assert (
        "Join" not in plan
        and plan.count("FileScan") == plan.count("regexp_replace") == 1
    )


def test_extract_delimited_evaluates_regex_once(spark, sample_dir):
    plan = get_physical_plan(
        extraction.extract_delimited(read_table(spark, sample_dir, "feed_pages"))
    )
    assert plan.count("regexp_extract_all") == 1


def test_unskewed_author_activity_has_one_shuffle_and_no_expand(spark, sample_dir):
    plan = get_physical_plan(authors.author_activity(spark, sample_dir))
    assert "Expand" not in plan and plan.count("Exchange") == 1
    assert "Aggregate" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize("rows_per_key", [1, 3, 100])
def test_author_activity_is_independent_of_skew_threshold(spark, rows_per_key):
    session = spark.newSession()
    days = [NOON + timedelta(days=n) for n in (0, 2, 3, 3, 4, 9)]
    session.conf.set(skew.ROWS_PER_KEY_CONF, str(rows_per_key))
    rows = [
        report(*row, author="busy") for row in zip("ABABCa", ["é", "Z", "a"] * 2, days)
    ]
    rows += [
        report(None, None, None, author=name)
        for name in ("blank", "some", "some", "Anonim")
    ]
    rows += [report(author="some")]
    assert sorted(collect_rows(author_activity(make_reports_df(session, rows)))) == [
        ("blank", 1, 0, 0, 0, None, None, None),
        ("busy", 6, 4, 5, 3, days[0], days[-1], "Z"),
        ("some", 3, 1, 1, 1, NOON, NOON, "QA"),
    ]
