"""Tests for record extraction from pages. All plates, names and comments are synthetic."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from platewatch.operators import extraction
from platewatch.queries import extraction as queries
from tests import brute_force
from tests.helpers import collect_multiset, make_pages_df, collect_rows, read_table_rows

T = "2024-03-05 07:08:09"
U = "2023-03-26 02:30:00"
IMPOSSIBLE = "2024-02-30 07:08:09"


def run_extractor(spark, extractor, pages, *extra_cols):
    """Map each page to its (plate, author, comment, *extra_cols) records, ordered by position."""
    records_df = extractor(make_pages_df(spark, pages, first_id=0)).orderBy("pos")
    records_by_page = {page: [] for page in pages}
    columns = ("fetch_id", "license_plate", "author_name", "comment_text", *extra_cols)
    for fetch_id, *record in collect_rows(records_df, *columns):
        records_by_page[list(pages)[fetch_id]].append(tuple(record))
    return records_by_page


def test_delimited_records(spark):
    cases = {
        f"WA 1234 · {T} Jan blocked  the lane": [
            ("WA 1234", "Jan", "blocked  the lane")
        ],
        f"WA 1234 • {T} Jan": [("WA 1234", "Jan", "Jan")],
        f"WA 1 · {T}\nKR 2 · {U} Ola x": [("WA 1", "KR", f"2 · {U} Ola x")],
        f"WA 1 · {T} ": [("WA 1", "", "")],
        f"WA 1A234 · {T} Jan x": [("A234", "Jan", "x")],
        f"ABCDE123 · {T} Jan x": [("BCDE123", "Jan", "x")],
        f"WA 123456 · {T} Jan x": [],
        f"WA 1 · {IMPOSSIBLE} Jan x": [],
        f"WA 1 · {T} {'😡' * 300} {'a😡' * 60000}": [("WA 1", "😡" * 255, "a😡" * 500)],
    }
    assert run_extractor(spark, extraction.extract_delimited, cases) == cases


def test_nearby_records(spark):
    cases = {
        f"KR 55 seen {T} Ola  bad  parking": [("KR 55", "Ola", "bad parking")],
        f"KR 55 and WA 7 {T} Ola x": [("KR 55", "Ola", "x"), ("WA 7", "Ola", "x")],
        f"KR 55 {T} Ola": [("KR 55", "Ola", "")],
        f"KR 55 {T}\nOla x": [("KR 55", "Anonymous", "")],
        f"KR 55{'😡' * 181}{T} Ola x": [("KR 55", "Ola", "x")],
        f"KR 55{'.' * 182}{T} Ola x": [],
        f"KR 55 {IMPOSSIBLE} a {T} b": [],
        f"PL {T} Ola x": [],
        f"KR 55 {T} Ola {'😡' * 600}": [("KR 55", "Ola", "😡" * 495)],
    }
    assert run_extractor(spark, extraction.extract_nearby, cases) == cases


def test_element_records(spark):
    element = f"<p>{T} Ola saw KR 55</p>"
    record = ("KR 55", "Ola", "saw KR 55")
    cases = {
        element: [record],
        f"<div>{element}</div>": [record, record],
        f"<p><b>KR 55</b> {T} Ola</p>": [],
        "<p>KR 55</p>" * 49 + "<p>no plate</p>" + element: [record],
        "<p>KR 55</p>" * 50 + element: [],
    }
    assert run_extractor(spark, extraction.extract_elements, cases) == cases


def test_extract_elements_accepts_custom_source_column(spark):
    texts = extraction.page_text(
        make_pages_df(spark, [f"&lt;p&gt;{T} Ola saw KR 55&lt;/p&gt;"])
    )
    assert collect_rows(
        extraction.extract_elements(texts, "text"), "license_plate"
    ) == [("KR 55",)]


def test_uses_first_strategy_with_valid_timestamp(spark):
    cases = {
        f"WA 1 · {T} Jan x\nKR 55 seen {U} Ola y": [("WA 1", "Jan", "x", 1)],
        f"WA 1 · {IMPOSSIBLE} Jan x\nKR 55 seen {U} Ola y": [("KR 55", "Ola", "y", 2)],
        f"WA 123456 · {T} Jan x": [("WA 12345", "Jan", "x", 2)],
        f"&lt;p&gt;{T} Ola saw KR 55&lt;/p&gt;": [("KR 55", "Ola", "saw KR 55", 3)],
        f"<p>{T} Ola saw KR 55</p>": [],
        None: [],
    }
    assert run_extractor(spark, extraction.extract_comments, cases, "strategy") == cases


def test_element_strategy_can_parse_raw_html(spark):
    pages = make_pages_df(spark, [f"<p>{U} Ola saw KR 55</p>"])
    records = extraction.extract_comments(pages, element_source="html")
    assert collect_rows(records, "strategy", "report_date") == [
        (3, datetime(2023, 3, 26, 2, 30))
    ]
    with pytest.raises(ValueError, match="element_source"):
        extraction.extract_comments(pages, element_source="xml")


def test_extraction_tolerates_invalid_utf8(spark):
    malformed_html = F.concat(F.unhex(F.lit("FF")).cast("string"), "html")
    pages = make_pages_df(spark, [f" WA 1 · {T} Jan x"]).withColumn(
        "html", malformed_html
    )
    assert collect_rows(extraction.extract_comments(pages), "license_plate") == [
        ("WA 1",)
    ]


def test_page_text_matches_brute_force(spark, data_dir):
    expected = {
        page["fetch_id"]: page["html"] and brute_force.parse_html(page["html"]).text()
        for page in read_table_rows(data_dir, "feed_pages")
    }
    assert collect_multiset(queries.page_text(spark, data_dir)) == Counter(
        expected.items()
    )


def _expected_delimited_records(page):
    return brute_force.extract_with_all_strategies(page["html"])[0]


def _expected_proximity_records(page):
    return brute_force.extract_with_all_strategies(page["html"])[1]


def _expected_element_records(page):
    return brute_force.elements(page["html"])


def _expected_comment_records(page):
    strategy, records = brute_force.extract_comments(page["html"])
    return [
        (page["crawl_id"], page["page_num"], strategy, *record) for record in records
    ]


def _expected_recovered_records(page):
    if _expected_comment_records(page):
        return []
    text = brute_force.parse_html(page["html"]).text()
    return [("elements", *record) for record in _expected_element_records(page)] or [
        ("other_dates", *record)
        for record in brute_force.extract_delimited(
            text, brute_force.ANY_TIMESTAMP_PATTERN
        )
    ]


@pytest.mark.parametrize(
    ("query", "records_of"),
    [
        (queries.extract_delimited, _expected_delimited_records),
        (queries.extract_nearby, _expected_proximity_records),
        (queries.extract_elements, _expected_element_records),
        (queries.extract_comments, _expected_comment_records),
        (queries.recover_empty_pages, _expected_recovered_records),
    ],
)
def test_records_match_brute_force(spark, data_dir, query, records_of):
    expected = Counter(
        (page["fetch_id"], pos, *record)
        for page in read_table_rows(data_dir, "feed_pages")
        if page["html"]
        for pos, record in enumerate(records_of(page))
    )
    assert expected
    assert collect_multiset(query(spark, data_dir)) == expected


def test_strategy_yield_matches_brute_force(spark, data_dir):
    metrics_by_key = defaultdict(list)
    for page in read_table_rows(data_dir, "feed_pages"):
        if page["html"] is not None:
            selected_strategy = brute_force.extract_comments(page["html"])[0]
            for strategy, records in enumerate(
                brute_force.extract_with_all_strategies(page["html"]), start=1
            ):
                is_selected = strategy == selected_strategy
                metrics = (
                    1,
                    bool(records),
                    len(records),
                    is_selected,
                    is_selected * len(records),
                )
                metrics_by_key[page["fetched_at"].date(), strategy].append(metrics)
    expected = Counter(
        (*key, *map(sum, zip(*rows))) for key, rows in metrics_by_key.items()
    )
    assert collect_multiset(queries.strategy_yield(spark, data_dir)) == expected
