"""Tests for repeated runs of the jobs that rewrite, summarise and publish tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from platewatch.operators.lookups import find_reports
from platewatch.plans import maintenance, summaries
from platewatch.plans.analysis_suite import publish_analyses
from platewatch.sources.report_store import ReportStore
from tests.helpers import (
    NOON,
    collect_multiset,
    get_physical_plan,
    report,
    make_reports_df,
    collect_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, str(tmp_path / "store"))


def test_store_can_be_deduplicated_in_place(spark, store):
    rows = [report(author=None), report(author=None, region="XE"), report(author="")]
    store.rewrite(make_reports_df(spark, rows))
    first_run_df = maintenance.write_deduplicated(store.reports(), store)
    assert sorted(collect_rows(first_run_df, "id", "region_code", "copies")) == [
        (1, "QA", 2),
        (3, "QA", 1),
    ]
    second_run_df = maintenance.write_deduplicated(store.reports(), store)
    assert collect_multiset(second_run_df.drop("copies")) == collect_multiset(
        first_run_df.drop("copies")
    )


def test_deduplication_preserves_lineage_and_ids_are_not_reused(spark, store):
    duplicates_df = make_reports_df(spark, [report(), report()]).withColumn(
        "fetch_id", F.col("id") + 70
    )
    store.load(duplicates_df.coalesce(1))
    (max_id,) = max(collect_rows(store.reports(), "id"))
    for _ in range(2):
        maintenance.write_deduplicated(store.reports(), store)
    assert collect_rows(store.reports(), "fetch_id", "load_no") == [(71, 1)]
    store.load(make_reports_df(spark, [report(plate="XE 2")]).coalesce(1))
    assert collect_rows(find_reports(store.reports(), plate="XE 2"), "id") == [
        (max_id + 1,)
    ]


def test_erasure_matches_all_plate_variants_and_is_idempotent(spark, store):
    # The author names are synthetic test data.
    retained_rows = [
        report("XE 2", comment="QA 1"),
        report("XE 2", author=None),
        report("QA 11"),
    ]
    erased_rows = [
        report("qa-1"),
        report("XE 2", author="Troll"),
        report("QA 1", comment="\0"),
    ]
    store.load(
        make_reports_df(
            spark, [*retained_rows, report("XE 2", author="troll"), *erased_rows]
        ).coalesce(1)
    )
    rows_before = sorted(collect_rows(store.reports()))
    assert maintenance.erase_reports(store) == maintenance.ErasureResult(0, 0, [])

    erasure = maintenance.erase_reports(store, ["QA1"], ["Troll"])
    assert (erasure.reports, erasure.quarantined, len(erasure.obsolete_folders)) == (
        2,
        1,
        2,
    )
    assert (
        sorted(collect_rows(store.reports())) == rows_before[:4]
        and store.quarantine().isEmpty()
    )
    assert spark.read.parquet(*store.reports().inputFiles()).count() == 4

    commits = list(store.history())
    assert maintenance.erase_reports(store, ["QA1"], ["Troll"]).reports == 0
    assert list(store.history()) == commits
    store.load(make_reports_df(spark, [report()]).coalesce(1))
    assert max(collect_rows(store.reports(), "id")) > rows_before[-1][:1]


def test_date_lookups_prune_month_partitions_after_append(spark, store):
    timestamps = [datetime(2023, month, 1) for month in (10, 11, 12)]
    monthly_rows = [report(time=timestamp) for timestamp in timestamps]
    for rows in monthly_rows, [report(plate=None)], monthly_rows[1:2]:
        store.load(make_reports_df(spark, rows), by_month=True)
    november_df = find_reports(
        store.reports(), "QA 1", since=timestamps[1], until=timestamps[2]
    )
    assert collect_rows(november_df, "report_month") == [(date(2023, 11, 1),)] * 2
    plan = get_physical_plan(november_df)
    assert (
        "PartitionFilters: []" not in plan
        and "PartitionFilters: [isnotnull(report_m" in plan
    )
    assert collect_rows(store.quarantine(), "reject_reason") == [
        ("null_license_plate",)
    ]
    assert len(collect_multiset(store.reports(), "id")) == 4


def test_repair_updates_only_incorrect_region_codes_and_is_idempotent(spark, store):
    store.load(
        make_reports_df(spark, [report(), report(region="qa"), report(plate="x" * 21)])
    )
    rows_before = collect_multiset(store.reports().drop("region_code"))
    assert [
        row[1:] for row in collect_rows(maintenance.repair_region_codes(store))
    ] == [("QA 1", "qa", "QA")]
    assert collect_multiset(store.reports().drop("region_code")) == rows_before
    assert store.quarantine().count() == 1
    assert maintenance.repair_region_codes(store).isEmpty()
    assert len(list(store.history())) == 2


def test_date_lookups_prune_month_partitions_after_rewrite(spark, store):
    timestamps = [datetime(2023, month, 1) for month in (10, 11, 12)]
    reports_df = make_reports_df(
        spark, [report(time=timestamp) for timestamp in timestamps]
    )
    maintenance.write_partitioned_by_month(reports_df, store)
    partitioned_df = maintenance.write_partitioned_by_month(reports_df, store)
    assert collect_multiset(partitioned_df, *reports_df.columns) == collect_multiset(
        reports_df
    )
    november_df = find_reports(
        partitioned_df, since=datetime(2023, 11, 1), until=datetime(2023, 12, 1)
    )
    assert collect_rows(november_df, "report_month") == [(date(2023, 11, 1),)]
    assert "PartitionFilters: [isnotnull(report_month" in get_physical_plan(november_df)


def test_month_partitioned_store_supports_loads_and_repairs(spark, store):
    store.load(
        make_reports_df(spark, [report(region="qa"), report(time=datetime(1970, 1, 1))])
    )
    maintenance.write_partitioned_by_month(store.reports(), store)
    store.load(make_reports_df(spark, [report()]))
    assert find_reports(store.reports(), since=NOON).count() == 2
    maintenance.repair_region_codes(store)
    recent_df = find_reports(store.reports(), since=NOON)
    assert collect_multiset(recent_df, "region_code") == {("QA",): 2}
    assert "PartitionFilters: [isnotnull(report_month" in get_physical_plan(recent_df)
    assert store.reports().select("id").distinct().count() == 3


def test_rebuild_drops_regions_without_reports(spark, store):
    summaries.rebuild_regional_statistics(
        make_reports_df(spark, [report(region="XE")]), store
    )
    stats_df = summaries.rebuild_regional_statistics(
        make_reports_df(spark, [report()]), store, NOON
    )
    assert collect_rows(stats_df) == [("QA", 1, NOON)]


def test_upsert_skips_replayed_batch_after_newer_batch(spark, store):
    batch_df = make_reports_df(spark, [report(), report(), report(plate=None)])
    for batch_id in ("monday", "tuesday", "monday"):
        stats_df = summaries.upsert_regional_statistics(batch_df, store, batch_id, NOON)
    assert collect_rows(stats_df) == [("QA", 4, NOON)]


def test_one_batch_can_update_multiple_tables(spark, store):
    batch_df = make_reports_df(spark, [report()])
    assert summaries.upsert_regional_statistics(batch_df, store, "monday").count() == 1
    assert summaries.merge_monthly_counts(batch_df, store, "monday").count() == 1
    assert summaries.append_daily_sketches(batch_df, store, "monday").count() == 1


def test_republishing_replaces_all_results(spark, store):
    publish_analyses(
        make_reports_df(spark, [report(region="XE")] * 12), store.path, NOON
    )
    row_counts_df = publish_analyses(
        make_reports_df(spark, [report()]), store.path, NOON
    )
    assert [count for *_, count in collect_rows(row_counts_df)] == [
        1,
        0,
        1,
        0,
        0,
        1,
        0,
        1,
        0,
        1,
        5,
        5,
    ]
    assert collect_rows(store.read("region_share")) == [("QA", 1, 100.0)]
