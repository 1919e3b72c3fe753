"""Vehicle-level analysis of plate spelling variants, typos and mentions in comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.measures import top_by_count
from platewatch.functions.plates import extract_plates, vehicle_of
from platewatch.operators.skew import find_skewed_keys, fits_broadcast, salted_join
from platewatch.scratch import materialize


def with_vehicle(rows: DataFrame) -> DataFrame:
    """Add the normalized plate as `vehicle`, dropping plates with no ASCII letter or digit."""
    plate = F.col("license_plate")
    return rows.where(plate.rlike(r"\p{Alnum}")).withColumn(
        "vehicle", vehicle_of(plate)
    )


def count_reports_by_vehicle(reports: DataFrame) -> DataFrame:
    """Count reports per vehicle across all spellings of its plate."""
    return (
        with_vehicle(reports).groupBy("vehicle").agg(F.count("*").alias("report_count"))
    )


def find_vehicle_spellings(reports: DataFrame) -> DataFrame:
    """Return vehicles with multiple plate spellings, each with its most frequent spelling."""
    return (
        with_vehicle(reports.groupBy("license_plate").count())
        .groupBy("vehicle")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("report_count"),
            top_by_count("license_plate", "count").alias("main_spelling"),
            F.max("count").alias("main_count"),
        )
        .where(F.col("spellings") > 1)
    )


def find_plate_typo_candidates(reports: DataFrame, factor: int = 5) -> DataFrame:
    """Match each vehicle to the most reported vehicle at edit distance 1.

    A match must have at least `factor` times as many reports. Each frequent vehicle is expanded
    into typo patterns: one character deleted, or a `?` wildcard for a substitution or insertion.
    Only the most reported vehicle per pattern can be the best match, so each vehicle joins to at
    most one candidate per pattern without missing any matches.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2")
    vehicle_counts = materialize(count_reports_by_vehicle(reports))
    vehicle, edit_pos = F.col("vehicle"), F.col("cut")
    edit_positions = vehicle_counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(vehicle)))
    )

    def apply_edit(replacement: str, replace_length: int) -> Column:
        return F.overlay(vehicle, F.lit(replacement), edit_pos + 1, replace_length)

    typo_patterns = F.array(apply_edit("", 1), apply_edit("?", 1), apply_edit("?", 0))
    top_candidates = materialize(
        edit_positions.where(F.col("report_count") >= factor)
        .withColumn("pattern", F.explode(typo_patterns))
        .groupBy("pattern")
        .agg(
            top_by_count("vehicle", "report_count").alias("likely_vehicle"),
            F.max("report_count").alias("likely_count"),
        )
    )
    # Without a hint, Spark would broadcast the other side based on its pre-explode size estimate.
    top_candidates = top_candidates.hint(
        "broadcast" if fits_broadcast(top_candidates) else "merge"
    )
    join_pattern = F.when(edit_pos < F.length(vehicle), apply_edit("?", 1)).otherwise(
        vehicle
    )
    return (
        edit_positions.withColumn("pattern", join_pattern)
        .join(top_candidates, "pattern")
        .where(F.col("likely_count") >= F.col("report_count") * factor)
        .groupBy("vehicle", "report_count")
        .agg(
            top_by_count("likely_vehicle", "likely_count").alias("likely_vehicle"),
            F.max("likely_count").alias("likely_count"),
        )
    )


def build_mention_edges(reports: DataFrame) -> DataFrame:
    """Build edges from each reported vehicle to the other vehicles mentioned in its comments.

    Each edge has a mention count and the date of the first mention.
    """
    mentioned_vehicles = F.array_distinct(
        F.transform(extract_plates(F.col("comment_text")), vehicle_of)
    )
    return (
        with_vehicle(
            reports.withColumn("mentioned_vehicle", F.explode(mentioned_vehicles))
        )
        .where(F.col("vehicle") != F.col("mentioned_vehicle"))
        .groupBy("vehicle", "mentioned_vehicle")
        .agg(
            F.count("*").alias("mentions"), F.min("report_date").alias("first_mention")
        )
    )


def compute_plate_mentions(reports: DataFrame) -> DataFrame:
    """Enrich the edges from `build_mention_edges` with the mentioned vehicle's report count."""
    join_key = "mentioned_vehicle"
    edges = materialize(build_mention_edges(reports))
    vehicle_counts = count_reports_by_vehicle(reports).toDF(
        join_key, "mentioned_reports"
    )
    joined = salted_join(
        edges, vehicle_counts, join_key, find_skewed_keys(edges, join_key), "left"
    )
    return joined.select(*edges.columns, "mentioned_reports").fillna(
        {"mentioned_reports": 0}
    )
