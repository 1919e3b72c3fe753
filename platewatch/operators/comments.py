"""Text analysis of report comments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import to_wide_decimal
from platewatch.functions.text import normalise_whitespace, words


def copied_comments(
    reports: DataFrame, min_length: int = 30, min_plates: int = 3
) -> DataFrame:
    """Find long comments duplicated across several plates, ignoring case and spacing.

    Each comment is normalised once and exploded into a plate row and an author row. Duplicates are
    combined map-side, and shuffling by plate and author spreads a hot comment across tasks.
    """
    text = F.col("normalised_comment")
    is_plate = F.col("fact") == 0
    # Safe pre-filter: a normalised comment never has more code points than the original has bytes.
    candidates = reports.where(F.octet_length("comment_text") >= min_length).select(
        F.lower(normalise_whitespace(F.col("comment_text"))).alias(
            "normalised_comment"
        ),
        F.array("license_plate", "author_name").alias("values"),
        "report_date",
    )
    return (
        candidates.select("*", F.posexplode("values").alias("fact", "value"))
        .groupBy(text, "fact", "value")
        .agg(
            F.count("*").alias("reports"),
            F.min("report_date").alias("first_report"),
            F.max("report_date").alias("last_report"),
        )
        .groupBy(text)
        .agg(
            F.sum(F.when(is_plate, F.col("reports"))).alias("report_count"),
            F.count(F.when(is_plate, F.col("value"))).alias("unique_plates"),
            F.count(F.when(~is_plate, F.col("value"))).alias("authors"),
            F.min("first_report").alias("first_report"),
            F.max("last_report").alias("last_report"),
        )
        # `when` blocks pushdown of the length predicate, which would normalise the text twice.
        .where(
            F.when(F.col("unique_plates") >= min_plates, F.length(text)) >= min_length
        )
    )


def region_top_words(reports: DataFrame, k: int = 5, min_reports: int = 5) -> DataFrame:
    """Return each region's top `k` words, ranked by its share of the reports containing them."""
    region_count = F.col("region_reports")
    total_count = F.col("all_reports")
    word_counts = (
        reports.withColumn(
            "word", F.explode(F.array_distinct(words(F.col("comment_text"))))
        )
        .groupBy("region_code", "word")
        .agg(F.count("*").alias("region_reports"))
        .withColumn("all_reports", F.sum(region_count).over(Window.partitionBy("word")))
    )
    # Ranking shares of up to 10 ** 13 reports exactly takes 26 decimals, beyond double precision.
    scaled_count = to_wide_decimal(region_count) * 10**13
    high_digits = F.call_function("div", scaled_count, total_count)
    low_digits = F.call_function(
        "div", to_wide_decimal(scaled_count % total_count) * 10**13, total_count
    )
    rank_window = Window.partitionBy("region_code").orderBy(
        high_digits.desc(), low_digits.desc(), region_count.desc(), "word"
    )
    return (
        word_counts.where(region_count >= min_reports)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select("region_code", "place", "word", region_count, total_count)
    )
