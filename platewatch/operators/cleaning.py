"""Parse scraped strings into report columns and validate them against the table constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.authors import ANONYMOUS
from platewatch.functions.plates import extract_region_code
from platewatch.functions.text import normalise_whitespace, strip
from platewatch.functions.times import matches_time_format, parse_time
from platewatch.schemas import MAX_LENGTHS, REQUIRED_COLUMNS

SPLIT_MODES = ("space", "words")
MAX_COMMENT_LENGTH = 1000


def with_region_code(df: DataFrame, plate_col: str = "license_plate") -> DataFrame:
    """Add `region_code`, extracted from the plate's leading letters."""
    return df.withColumn("region_code", extract_region_code(F.col(plate_col)))


def with_report_date(df: DataFrame, text_col: str = "date_text") -> DataFrame:
    """Add `report_date`, parsed from a column of mixed date formats; null if parsing fails."""
    return df.withColumn("report_date", parse_time(F.col(text_col)))


def unreadable_dates(raw_df: DataFrame) -> DataFrame:
    """Count unparseable date strings by `reason` and `shape`, with the minimum as an example.

    A shape masks each digit as `9` and each word as `a`. The reason `unknown_format` sorts first,
    so a new format in the feed appears at the top with a high count. It is followed by
    `impossible_value`, for dates such as 30 February in a supported format, and `blank`.
    """
    date_text = F.col("date_text")
    shape = F.regexp_replace(
        F.regexp_replace(normalise_whitespace(date_text), r"\p{L}+", "a"), r"\d", "9"
    )
    reason = (
        F.when(strip(date_text) == "", "blank")
        .when(matches_time_format(date_text), "impossible_value")
        .otherwise("unknown_format")
    )
    return (
        raw_df.where(date_text.isNotNull() & parse_time(date_text).isNull())
        .groupBy(reason.alias("reason"), shape.alias("shape"))
        .agg(F.count("*").alias("records"), F.min(date_text).alias("example"))
        .orderBy(F.desc("reason"), F.desc("records"), "shape")
    )


def with_author_comment(
    df: DataFrame, mode: str | Column = "words", body_col: str = "body"
) -> DataFrame:
    """Split the body into `author_name` (first word) and `comment_text`, truncating long values.

    * `space` splits at the first plain space and keeps the rest verbatim. A body without a
      space is used as both the author and the comment.
    * `words` splits on any whitespace and rejoins the rest with single spaces. A blank body
      becomes an empty comment by an anonymous author.

    Pass a column as `mode` to select the mode per row.
    """
    if isinstance(mode, str) and mode not in SPLIT_MODES:
        raise ValueError(f"mode must be one of {SPLIT_MODES}, not {mode!r}")
    is_verbatim = F.lit(mode) == "space"
    body = F.col(body_col)
    clean_body = F.col("_tidy_body")
    first_space = F.instr(clean_body, " ")
    author = F.when(~is_verbatim & (clean_body == ""), ANONYMOUS).otherwise(
        F.substring_index(clean_body, " ", 1)
    )
    comment = F.when(~is_verbatim & (first_space == 0), "").otherwise(
        F.substr(clean_body, first_space + 1)
    )
    return (
        df.withColumn(
            "_tidy_body",
            F.when(is_verbatim, strip(body)).otherwise(normalise_whitespace(body)),
        )
        .withColumn("author_name", F.substring(author, 1, MAX_LENGTHS["author_name"]))
        .withColumn("comment_text", F.substring(comment, 1, MAX_COMMENT_LENGTH))
        .drop("_tidy_body")
    )


def clean_raw_comments(raw_df: DataFrame) -> DataFrame:
    """Derive all report columns from scraped `license_plate`, `date_text` and `body` strings."""
    return with_author_comment(with_report_date(with_region_code(raw_df)))


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add `reject_reason`: the first report table constraint the row violates, or null if valid."""
    combined_text = F.concat_ws(
        "", "license_plate", "region_code", "comment_text", "author_name"
    )
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"null_{name}") for name in REQUIRED_COLUMNS),
        *(
            F.when(F.length(name) > limit, f"long_{name}")
            for name, limit in MAX_LENGTHS.items()
        ),
        F.when(combined_text.contains("\0"), "nul_character"),
    )
    return df.withColumn("reject_reason", reason)


def validate_reports(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows with their `reject_reason`."""
    checked_df = with_reject_reason(df)
    is_valid = F.col("reject_reason").isNull()
    return checked_df.where(is_valid).drop("reject_reason"), checked_df.where(~is_valid)
