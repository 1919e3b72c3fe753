"""Tests for crawl metrics against a page-by-page reference implementation."""

from collections import Counter, defaultdict
from fractions import Fraction

from platewatch.queries import crawls
from tests import brute_force
from tests.helpers import collect_multiset, read_table_rows


def compute_expected_audit(data_dir) -> dict[int, list[tuple]]:
    fetches = defaultdict(list)
    for page in read_table_rows(data_dir, "feed_pages"):
        fetches[page["crawl_id"], page["page_num"]].append(page["html"])
    audit = {}
    for run in read_table_rows(data_dir, "crawl_runs"):
        audit[run["crawl_id"]] = rows = []
        end_page = 85519 if run["end_page"] is None else run["end_page"]
        for page_num in range(run["start_page"], end_page + 1):
            pages = fetches[run["crawl_id"], page_num]
            results = [brute_force.extract_comments(html) for html in pages]
            strategy = min(
                (strategy for strategy, extracted in results if extracted), default=None
            )
            extracted = sum(len(records) for _, records in results)
            saved = sum(len(brute_force.extract_valid_records(html)) for html in pages)
            failed = pages.count(None)
            processed = failed < len(pages)
            no_data = processed and not saved and page_num > 5
            rejected = extracted - saved
            rows.append(
                (
                    page_num,
                    failed,
                    processed,
                    strategy,
                    extracted,
                    saved,
                    rejected,
                    no_data,
                )
            )
    return audit


def percent(count: int, total: int) -> float | None:
    return int(Fraction(10000 * count, total) + Fraction(1, 2)) / 100 if total else None


def test_page_audit(spark, data_dir):
    audit = compute_expected_audit(data_dir)
    expected = Counter(
        (crawl_id, *row) for crawl_id, rows in audit.items() for row in rows
    )
    assert collect_multiset(crawls.page_audit(spark, data_dir)) == expected


def test_ingest_summary(spark, data_dir):
    expected = Counter()
    for crawl_id, rows in compute_expected_audit(data_dir).items():
        failed, processed, saved, rejected = (
            sum(row[i] for row in rows) for i in (1, 2, 5, 6)
        )
        percentages = percent(processed, len(rows)), percent(processed, 85519)
        expected[
            crawl_id, len(rows), processed, saved, failed + rejected, *percentages
        ] += 1
    assert collect_multiset(crawls.ingest_summary(spark, data_dir)) == expected


def test_crawl_novelty(spark, data_dir):
    records = defaultdict(list)
    for page in read_table_rows(data_dir, "feed_pages"):
        records[page["crawl_id"]] += brute_force.extract_comments(page["html"])[1]
    runs = read_table_rows(data_dir, "crawl_runs")
    expected, seen = Counter(), set()
    for _, crawl_id in sorted((run["started_at"], run["crawl_id"]) for run in runs):
        distinct = set(records[crawl_id])
        expected[
            crawl_id, len(records[crawl_id]), len(distinct), len(distinct - seen)
        ] += 1
        seen |= distinct
    assert collect_multiset(crawls.crawl_novelty(spark, data_dir)) == expected
