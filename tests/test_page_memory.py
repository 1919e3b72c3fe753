"""Tests for worker memory usage during page parsing. The pages are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platewatch import schemas
from platewatch.functions import markup
from platewatch.operators import extraction
from platewatch.streaming.loads import start_page_load
from tests.helpers import NOON, make_arrow_table

LARGE_PAGE = f"<p>QA 1 · 2024-01-01 00:00:00 Jan text</p><!--{'x' * (1 << 18)}-->"
NUM_PAGES = 48


@pytest.fixture
def session(spark, monkeypatch):
    """Return a new session where one task parses all pages and fails on Arrow batches over 5 MB."""

    @F.arrow_udf("string")
    def check_batch_size(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 5 << 20:
            raise MemoryError(f"{pages.nbytes} bytes of pages at once")
        return pages

    def parse_page(html, with_elements):
        return markup.parse_page(check_batch_size(html), with_elements)

    monkeypatch.setattr(extraction, "parse_page", parse_page)
    for module in ("plans.ingest", "streaming.loads"):
        monkeypatch.setattr(f"platewatch.{module}.spread", lambda pages, _: pages)
    return spark.newSession()


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("pages")
    rows = [(n, 1, n, "url", NOON, LARGE_PAGE) for n in range(1, NUM_PAGES + 1)]
    pq.write_table(
        make_arrow_table(schemas.FEED_PAGES_SCHEMA, rows), source_dir / "pages.parquet"
    )
    return str(source_dir)


def test_large_batch_is_split_into_smaller_batches():
    pages = [f"{LARGE_PAGE}{n}" for n in range(9)]
    batches = list(
        markup._parse_in_batches(pa.array([*pages, None]), with_elements=False)
    )
    assert [len(batch) for batch in batches] == [4, 4, 2]
    assert [text for batch in batches for text, *_ in batch] == [
        *map(markup.read_text, pages),
        None,
    ]


def test_extract_elements_limits_batch_size(session, source):
    assert (
        extraction.extract_elements(session.read.parquet(source)).count() == NUM_PAGES
    )


def test_extract_comments_limits_batch_size(session, source):
    assert (
        extraction.extract_comments(session.read.parquet(source)).count() == NUM_PAGES
    )
