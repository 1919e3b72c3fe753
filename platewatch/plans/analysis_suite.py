"""Build and publish the twelve standard analyses of the report table."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.operators import authors, dashboard, plates, quality, regions, trends
from platewatch.scratch import materialize
from platewatch.sources.store import Store

_PARALLEL_WRITES = 4


def build_standard_analyses(
    reports: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Return the analyses keyed by name, in run order. Five share a single scan of the reports."""
    totals = materialize(regions.compute_region_totals(reports))
    return {
        "region_share": regions.region_share(totals),
        "region_extended_stats": regions.compute_region_extended_stats(totals),
        "top_regions": regions.get_top_regions(totals),
        "monthly_region_trend": trends.compute_monthly_region_trend(reports, as_of),
        "regions_above_average": regions.find_regions_above_average(totals),
        "daily_activity": trends.compute_daily_activity(reports, as_of),
        "repeat_plates": plates.repeat_plates(reports),
        "hourly_distribution": trends.compute_hourly_distribution(reports),
        "region_profile": regions.compute_region_profile(totals),
        "author_types": authors.author_types(reports),
        "dashboard": dashboard.dashboard(reports, as_of),
        "quality_checks": quality.run_quality_checks(reports, as_of),
    }


def publish_analyses(
    reports: DataFrame, output_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Atomically replace all results in the store at `output_path` and return their row counts.

    Writes run concurrently so that one job's small final stages don't leave the cluster idle.
    """
    spark = reports.sparkSession
    store = Store(spark, output_path)
    analyses = build_standard_analyses(reports, as_of or datetime.now())
    with store.commit("replace") as commit, ThreadPoolExecutor(
        _PARALLEL_WRITES
    ) as pool:
        futures = []
        for name, df in analyses.items():
            write_parquet = inheritable_thread_target(spark)(df.write.parquet)
            futures.append(pool.submit(write_parquet, commit.table_folder(name)))
        for future in futures:
            future.result()

    row_counts = [
        store.read(name, df.schema.toDDL()).agg(
            F.lit(name).alias("analysis"),
            F.lit(run_order).alias("run_order"),
            F.count("*").alias("row_count"),
        )
        for run_order, (name, df) in enumerate(analyses.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, row_counts)
