"""Approximate aggregations using fixed-size, mergeable sketches when exact ones are too costly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.times import to_day

DAILY_SKETCHES_SCHEMA = "report_day date, reports bigint, plates binary"

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8% and takes at most 16 KB.
_HLL_LG_CONFIG_K = 14

# Pre-aggregate partial sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 1000


def estimate_region_plates(reports: DataFrame) -> DataFrame:
    """Return the report count and approximate distinct plate and author counts per region."""
    return reports.groupBy("region_code").agg(
        F.count("*").alias("report_count"),
        F.hll_sketch_estimate(_build_hll_sketch("license_plate")).alias(
            "approx_plates"
        ),
        F.hll_sketch_estimate(_build_hll_sketch("author_name")).alias("approx_authors"),
    )


def build_daily_sketches(reports: DataFrame) -> DataFrame:
    """Return the report count and a HyperLogLog sketch of plates for each day."""
    return reports.groupBy(to_day("report_date").alias("report_day")).agg(
        F.count("*").alias("reports"),
        _build_hll_sketch("license_plate").alias("plates"),
    )


def estimate_rolling_plates(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Return report counts and approximate distinct plates over a trailing window of `days` days.

    The result has one row for each day that has a sketch.
    """
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("report_day", "age").alias("report_day"))
        .agg(
            F.sum("reports").alias("period_reports"),
            F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("approx_plates"),
            F.bool_or(F.col("age") == 0).alias("has_reports"),
        )
        .where("has_reports")
        .drop("has_reports")
    )


def estimate_frequent_plates(reports: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all plates with at least `share` of reports, and none below `share` / 2.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count. With
    16 / `share` counters, a threshold of 0.75 * `share` therefore satisfies both bounds.
    """
    num_counters = F.lit(math.ceil(16 / share))
    top_k = F.lit(math.ceil(2 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("license_plate"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_plates = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        reports.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("reports"))
        # Without a grouping key, empty partitions would emit sketches that Spark can't merge.
        .groupBy(F.lit("all"))
        .agg(top_plates.alias("top"), F.sum("reports").alias("total_reports"))
        .select(
            F.inline("top").alias("license_plate", "approx_reports"), "total_reports"
        )
        .where(F.col("approx_reports") >= F.col("total_reports") * (0.75 * share))
    )


def estimate_comment_length_percentiles(
    reports: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 comment length by region (relative rank error 1 / `accuracy`)."""
    quantiles = F.percentile_approx(
        F.length("comment_text"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        reports.where(F.col("comment_text").isNotNull())
        .groupBy("region_code")
        .agg(
            F.count("*").alias("comments"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def _build_hll_sketch(col_name: str) -> Column:
    # Hash values first: the sketch ignores empty strings, but they must be counted here.
    hashed_value = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
    return F.hll_sketch_agg(hashed_value, _HLL_LG_CONFIG_K)
