"""Extract records from HTML pages.

Every extractor takes rows with an `html` column and returns one row per record: the page's other
columns, `pos` (zero-based within the page), `license_plate`, `report_date`, `author_name` and
`comment_text`. Extractors don't shuffle, and all of them support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.markup import parse_page
from platewatch.functions.records import (
    ANY_TIME,
    delimited_records,
    element_records,
    nearby_records,
)
from platewatch.functions.times import to_day
from platewatch.operators.cleaning import with_author_comment
from platewatch.session import limit_arrow_batch_size

DELIMITED, NEARBY, ELEMENTS = 1, 2, 3

_ELEMENT_SOURCES = {"text": "_page.escaped_elements", "html": "_page.elements"}
_TEMP_COLUMNS = (
    "html",
    "_page",
    "_delimited",
    "_nearby",
    "_elements",
    "_record",
    "_body",
)


def page_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with `text`: the page with markup stripped and entities decoded."""
    return (
        _with_parsed_page(pages)
        .withColumn("text", F.col("_page.text"))
        .drop(*_TEMP_COLUMNS)
    )


def extract_delimited(pages: DataFrame) -> DataFrame:
    """Extract records formatted as `plate · time author comment` from the page text."""
    return _explode_records(
        _with_parsed_page(pages), delimited_records(F.col("_page.text")), "space"
    )


def extract_nearby(pages: DataFrame) -> DataFrame:
    """Extract a record for each plate in the page text that is closely followed by a timestamp."""
    return _explode_records(
        _with_parsed_page(pages), nearby_records(F.col("_page.text")), "words"
    )


def extract_elements(pages: DataFrame, markup_col: str = "html") -> DataFrame:
    """Extract a record from each div, p or span whose only text has a plate and a timestamp."""
    parsed = _with_parsed_page(
        pages.withColumn("html", F.col(markup_col)), with_elements=True
    )
    return _explode_records(parsed, element_records(F.col("_page.elements")), "words")


def extract_comments(
    pages: DataFrame, element_source: str = "text", keep_empty: bool = False
) -> DataFrame:
    """Extract each page's records with the first matching strategy, adding its ID as `strategy`.

    The fallback order is delimited, nearby, elements. By default the last one parses the page text
    as markup, so it only finds escaped markup; pass `element_source="html"` to parse the raw HTML.

    With `keep_empty`, a page without records yields one row with a null `pos`, and the `fetched`
    column distinguishes failed fetches from empty pages.
    """
    if element_source not in _ELEMENT_SOURCES:
        raise ValueError(
            f"element_source must be 'text' or 'html', not {element_source!r}"
        )
    if keep_empty:
        pages = pages.withColumn("fetched", F.col("html").isNotNull())
    strategy = F.col("strategy")
    records = (
        F.when(strategy == DELIMITED, F.col("_delimited"))
        .when(strategy == NEARBY, F.col("_nearby"))
        .otherwise(F.col("_elements"))
    )
    mode = F.when(strategy == DELIMITED, "space").otherwise("words")
    parsed = _with_parsed_page(pages, with_elements=element_source == "html")
    return _explode_records(
        _apply_fallback_strategies(parsed, element_source), records, mode, keep_empty
    )


def recover_empty_pages(pages: DataFrame) -> DataFrame:
    """Recover records from pages where `extract_comments` finds none, with the `method` used.

    `elements` searches the raw HTML. As a fallback, `other_dates` looks for delimited records
    with a timestamp in any supported format.
    """
    is_empty = F.col("strategy").isNull()
    uses_elements = F.col("method") == "elements"
    pages_with_method = (
        _apply_fallback_strategies(_with_parsed_page(pages, with_elements=True), "text")
        .withColumn(
            "_elements", F.when(is_empty, element_records(F.col("_page.elements")))
        )
        .withColumn(
            "method",
            F.when(_has_records("_elements"), "elements").otherwise("other_dates"),
        )
    )
    records = F.when(uses_elements, F.col("_elements")).when(
        is_empty, delimited_records(F.col("_page.text"), ANY_TIME)
    )
    mode = F.when(uses_elements, "words").otherwise("space")
    return _explode_records(pages_with_method, records, mode).drop("strategy")


def strategy_yield(pages: DataFrame) -> DataFrame:
    """Count records found on all pages and records kept after fallback, by fetch day and strategy.

    A drop in `fetches_matched` indicates a layout change, and the gap between `records_found` and
    `records_kept` shows what the fallback order discards.
    """
    text = F.col("_page.text")
    strategies = (
        delimited_records(text),
        nearby_records(text),
        element_records(F.col("_page.escaped_elements")),
    )
    per_page = _with_parsed_page(pages.where(F.col("html").isNotNull())).select(
        to_day("fetched_at").alias("fetch_day"),
        F.array(*map(F.size, strategies)).alias("counts"),
    )
    per_strategy = per_page.select(
        "*", F.posexplode_outer("counts").alias("earlier", "found")
    )
    found_count = F.col("found")
    has_earlier_match = F.exists(
        F.slice("counts", 1, F.col("earlier")), lambda count: count > 0
    )
    kept_count = F.when(has_earlier_match, 0).otherwise(found_count)
    return per_strategy.groupBy(
        "fetch_day", (F.col("earlier") + 1).alias("strategy")
    ).agg(
        F.count("*").alias("fetches"),
        F.count_if(found_count > 0).alias("fetches_matched"),
        F.sum(found_count).alias("records_found"),
        F.count_if(kept_count > 0).alias("fetches_won"),
        F.sum(kept_count).alias("records_kept"),
    )


def _with_parsed_page(pages: DataFrame, with_elements: bool = False) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("_page", parse_page(F.col("html"), with_elements))


def _has_records(records_col: str) -> Column:
    return F.array_size(records_col) > 0


def _apply_fallback_strategies(parsed: DataFrame, element_source: str) -> DataFrame:
    """Run each strategy only on the pages where the earlier ones found nothing."""
    text = F.col("_page.text")
    elements = F.col(_ELEMENT_SOURCES[element_source])
    strategy = (
        F.when(_has_records("_delimited"), DELIMITED)
        .when(_has_records("_nearby"), NEARBY)
        .when(_has_records("_elements"), ELEMENTS)
    )
    return (
        parsed.withColumn("_delimited", delimited_records(text))
        .withColumn(
            "_nearby", F.when(~_has_records("_delimited"), nearby_records(text))
        )
        .withColumn(
            "_elements", F.when(~_has_records("_nearby"), element_records(elements))
        )
        .withColumn("strategy", strategy)
    )


def _explode_records(
    pages: DataFrame, records: Column, mode: str | Column, keep_empty: bool = False
) -> DataFrame:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select("*", explode(records).alias("pos", "_record")).withColumns(
        {
            "license_plate": F.col("_record.license_plate"),
            "report_date": F.col("_record.report_date"),
            "_body": F.col("_record.body"),
        }
    )
    return with_author_comment(exploded, mode, "_body").drop(*_TEMP_COLUMNS)
