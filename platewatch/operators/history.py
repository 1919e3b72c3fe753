"""Compute per-report history metrics for each license plate."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.times import seconds_between
from platewatch.operators.skew import split_by_skew, with_running_aggregates
from platewatch.scratch import materialize

# The 30-day window is inclusive, so a report expires one microsecond after that boundary.
_EXPIRY = timedelta(days=30, microseconds=1)


def plate_history(reports: DataFrame) -> DataFrame:
    """Return each report's sequence number, seconds since the previous report and 30-day count.

    Metrics are computed per plate. Regular plates use window functions directly. Skewed plates,
    which have too many reports for one task, are range-partitioned by timestamp and id, so even
    large numbers of duplicates with the same timestamp are spread across partitions.
    """
    rows = reports.select("id", "license_plate", "report_date")
    history = split_by_skew(
        rows, "license_plate", _history_for_regular_plates, _history_for_skewed_plates
    )
    return history.select(
        *rows.columns,
        "report_no",
        seconds_between(F.col("previous"), F.col("report_date")).alias(
            "seconds_since_previous"
        ),
        "reports_in_30_days",
    )


def _history_for_regular_plates(rows: DataFrame) -> DataFrame:
    plate_window = Window.partitionBy("license_plate")
    ordered_window = plate_window.orderBy("report_date", "id")
    # Subtracting two cumulative counts is linear; Spark would recompute a sliding frame per row.
    cumulative_count = F.count("*").over(plate_window.orderBy("report_date"))
    expired_count = F.expr(
        "count(*) OVER (PARTITION BY license_plate ORDER BY report_date RANGE BETWEEN"
        f" UNBOUNDED PRECEDING AND INTERVAL '{_EXPIRY.total_seconds():f}' SECOND PRECEDING)"
    )
    return rows.withColumns(
        {
            "report_no": F.row_number().over(ordered_window).cast("long"),
            "previous": F.lag("report_date").over(ordered_window),
            "reports_in_30_days": cumulative_count - expired_count,
        }
    )


def _history_for_skewed_plates(rows: DataFrame) -> DataFrame:
    """Union reports with 30-day count deltas and compute running aggregates in time order."""
    report_date = F.col("report_date")
    count = F.col("count")
    is_report = F.col("id").isNotNull()
    arrival = F.struct(report_date.alias("report_date"), count.alias("change"))
    expiry = F.struct(
        (report_date + F.lit(_EXPIRY)).alias("report_date"), (-count).alias("change")
    )
    counts_by_timestamp = rows.groupBy("license_plate", report_date).count()
    deltas = counts_by_timestamp.select(
        "license_plate", F.inline(F.array(arrival, expiry))
    )

    # Delta rows have a null id, so they sort before reports with the same timestamp.
    order_cols = ["report_date", "id"]
    timeline = materialize(
        rows.unionByName(deltas, allowMissingColumns=True)
        .repartitionByRange("license_plate", *order_cols)
        .withColumn("block", F.spark_partition_id())
    )
    aggregated = with_running_aggregates(
        timeline,
        key="license_plate",
        block="block",
        order=order_cols,
        sums={
            "earlier_reports": is_report.cast("long"),
            "reports_in_30_days": F.col("change"),
        },
        maxima={"previous": F.when(is_report, report_date)},
    )
    return aggregated.where(is_report).withColumn(
        "report_no", F.col("earlier_reports") + 1
    )
