"""Statistics on report authors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.authors import author_type, is_named
from platewatch.functions.measures import top_by_count, percentage, ratio
from platewatch.functions.times import to_day
from platewatch.operators.skew import split_by_skew


def author_types(reports: DataFrame) -> DataFrame:
    """Return report count, share and mean comment length per author type, skipping null authors."""
    author = F.col("author_name")
    comment_length = F.length("comment_text")
    type_stats = (
        reports.where(author.isNotNull())
        .groupBy(author_type(author).alias("author_type"))
        .agg(
            F.count("*").alias("report_count"),
            ratio(F.sum(comment_length), F.count(comment_length), places=1).alias(
                "avg_comment_length"
            ),
        )
    )
    # The unpartitioned window is safe: there are four author types, so at most four rows.
    share = percentage("report_count", F.sum("report_count").over(Window.partitionBy()))
    return type_stats.select(
        "author_type", "report_count", share.alias("percentage"), "avg_comment_length"
    ).orderBy(F.desc("report_count"), "author_type")


def author_activity(reports: DataFrame) -> DataFrame:
    """Summarise reports, plates, active days, longest streak and main region per named author."""
    named_reports = reports.where(is_named(F.col("author_name")))
    df = named_reports.select(
        "author_name", "license_plate", "region_code", "report_date"
    )
    return split_by_skew(
        df, "author_name", _activity_for_regular_authors, _activity_for_skewed_authors
    )


def author_plate_targeting(reports: DataFrame, min_days: int = 3) -> DataFrame:
    """Find plates where one named author wrote over half the reports, on `min_days` or more days."""
    pair_counts = reports.groupBy("license_plate", "author_name").agg(
        F.count("*").alias("author_reports"),
        F.count_distinct(to_day("report_date")).alias("days_reported"),
    )
    is_candidate = is_named(F.col("author_name")) & (F.col("days_reported") >= min_days)
    # A majority author must have the highest count, so taking the max avoids a join to plate totals.
    top_author = F.max(
        F.when(is_candidate, F.struct("author_reports", "author_name", "days_reported"))
    )
    plate_stats = pair_counts.groupBy("license_plate").agg(
        top_author.alias("keenest"), F.sum("author_reports").alias("plate_reports")
    )
    return plate_stats.where(
        F.col("keenest.author_reports") * 2 > F.col("plate_reports")
    ).select(
        "license_plate",
        "keenest.author_name",
        "keenest.author_reports",
        "keenest.days_reported",
        "plate_reports",
        percentage("keenest.author_reports", "plate_reports").alias("percentage"),
    )


def _activity_for_regular_authors(reports: DataFrame) -> DataFrame:
    """Aggregate non-skewed authors after the shuffle, as map-side aggregation would save little."""
    author_stats = (
        reports.repartition("author_name")
        .groupBy("author_name")
        .agg(
            F.count("*").alias("report_count"),
            F.collect_set("license_plate").alias("plates"),
            F.collect_set(F.unix_date(to_day("report_date"))).alias("days"),
            F.collect_list("region_code").alias("regions"),
            F.min("report_date").alias("first_report"),
            F.max("report_date").alias("last_report"),
        )
    )
    # Gaps and islands: the day minus its index is constant across consecutive days.
    streak_ids = F.transform(F.sort_array("days"), lambda day, index: day - index)
    return author_stats.withColumns(
        {"streaks": streak_ids, "regions": F.sort_array("regions")}
    ).select(
        "author_name",
        "report_count",
        F.size("plates").cast("long").alias("unique_plates"),
        F.size("days").cast("long").alias("active_days"),
        _longest_run("streaks", "int")["length"]
        .cast("long")
        .alias("longest_streak_days"),
        "first_report",
        "last_report",
        _longest_run("regions", "string")["value"].alias("main_region"),
    )


def _longest_run(array_col: str, value_type: str) -> Column:
    """Return the `value` and `length` of an array's longest run of equal values (first on ties)."""

    def update_state(acc: Column, value: Column) -> Column:
        run_length = F.when(value == acc["last"], acc["run"] + 1).otherwise(1)
        best_value = F.when(run_length > acc["length"], value).otherwise(acc["value"])
        return make_state(
            value, run_length, best_value, F.greatest(run_length, acc["length"])
        )

    def make_state(*fields: Column) -> Column:
        names = ("last", "run", "value", "length")
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

    null_value = F.lit(None).cast(value_type)
    zero = F.lit(0)
    return F.aggregate(
        array_col, make_state(null_value, zero, null_value, zero), update_state
    )


def _activity_for_skewed_authors(reports: DataFrame) -> DataFrame:
    """Aggregate skewed authors using three grouping sets, combined map-side before the shuffle.

    Once an author's plates are rolled up into one row, the author's row count is bounded by the
    number of calendar days and region codes.
    """
    day = F.col("day")
    report_date = F.col("report_date")
    grouping_sets = [
        ["author_name", dimension]
        for dimension in ("day", "region_code", "license_plate")
    ]
    total_reports = F.sum("reports").alias("reports")
    first_report = F.min("first_report").alias("first_report")
    last_report = F.max("last_report").alias("last_report")
    partial_aggs = (
        reports.withColumns(
            {
                "day": to_day(report_date),
                "first_report": report_date,
                "last_report": report_date,
            }
        )
        .groupingSets(
            grouping_sets, "author_name", "day", "region_code", "license_plate"
        )
        .agg(F.count("*").alias("reports"), first_report, last_report)
        .groupBy("author_name", day, "region_code")
        .agg(
            total_reports,
            F.count("license_plate").alias("plates"),
            first_report,
            last_report,
        )
    )
    # Gaps and islands: the day minus its row number is constant across consecutive days.
    day_number = F.row_number().over(Window.partitionBy("author_name").orderBy(day))
    region_count = F.when(F.col("region_code").isNotNull(), F.col("reports"))
    return (
        partial_aggs.withColumn("streak", F.unix_date(day) - day_number)
        .groupBy("author_name", "streak", "region_code")
        .agg(
            total_reports,
            F.sum("plates").alias("plates"),
            F.count(day).alias("days"),
            first_report,
            last_report,
        )
        .withColumn("in_region", region_count)
        .groupBy("author_name")
        .agg(
            F.call_function("div", F.sum("reports"), F.lit(len(grouping_sets))).alias(
                "report_count"
            ),
            F.sum("plates").alias("unique_plates"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak_days"),
            first_report,
            last_report,
            top_by_count("region_code", "in_region").alias("main_region"),
        )
    )
