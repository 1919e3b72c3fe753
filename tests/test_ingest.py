"""Tests for page and delivery ingestion. The pages and their defects are synthetic."""

import pytest
from pyspark import TaskContext
from platewatch.schemas import REPORT_COLUMNS
from platewatch.sources.report_store import ReportStore
from tests import brute_force
from tests.helpers import (
    collect_multiset,
    report,
    make_reports_df,
    collect_rows,
    read_table_rows,
)

TIMESTAMP = "2024-03-05 07:08:09"
VALID_PAGE = f"QA 1 · {TIMESTAMP} Jan fine\n"
PARTLY_VALID_PAGE = f"QA 2{'X' * 20} · {TIMESTAMP} Jan long\nXE 3 · {TIMESTAMP} Jan nul\0\nJO 4 · {TIMESTAMP} Jan fine\n"


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, str(tmp_path / "store"))


def get_accepted_records(data_dir):
    """Return valid (page, pos, plate, region, time, comment, author) records in the feed's page range."""
    pages = [
        page
        for page in read_table_rows(data_dir, "feed_pages")
        if 1 <= page["page_num"] <= 85519
    ]
    return [
        (page, *record)
        for page in pages
        for record in brute_force.extract_valid_records(page["html"])
    ]


def assert_unique_ids(reports):
    ids = collect_rows(reports, "id")
    assert len(set(ids) - {(None,)}) == len(ids)


def test_task_retries_write_each_row_exactly_once(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    reports = make_reports_df(
        spark, [report(plate=f"QA {n}") for n in range(100)]
    ).repartition(4)
    assert (
        store.load(reports.mapInArrow(fail_first_attempt, reports.schema)).saved == 100
    )
    assert collect_multiset(store.reports(), "license_plate") == collect_multiset(
        reports, "license_plate"
    )
    assert_unique_ids(store.reports())
