"""Storage for the report table, the quarantine table and the fetch log."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch import schemas
from platewatch.functions.times import month_start, timestamp_ntz_literal
from platewatch.operators.cleaning import with_reject_reason
from platewatch.sources.store import Commit, Store

log = logging.getLogger(__name__)

LOG_ENTRY_COLUMN = "is_log_entry"

# Lineage columns. Each loader populates the ones that apply to it and leaves the rest null.
_LINEAGE_SCHEMA = """
    load_no int, fetch_id bigint, crawl_id bigint, page_num bigint, pos int, record_id bigint,
    staged_id bigint, copies bigint
"""
_REPORTS_SCHEMA = f"{schemas.REPORTS_SCHEMA}, {_LINEAGE_SCHEMA}"
_QUARANTINE_SCHEMA = (
    f"{_REPORTS_SCHEMA}, reject_reason string, date_text string, body string"
)
_FETCHES_SCHEMA = """
    load_no int, fetch_id bigint, crawl_id bigint, page_num bigint, fetched boolean, strategy int
"""
_SCHEMAS = {
    "reports": _REPORTS_SCHEMA,
    "quarantine": _QUARANTINE_SCHEMA,
    "fetches": _FETCHES_SCHEMA,
}


@dataclass(frozen=True)
class LoadSummary:
    """Row and fetch counts for a load."""

    load_no: int
    saved: int
    rejected: int
    processed_pages: int
    failed_fetches: int

    @property
    def errors(self) -> int:
        return self.rejected + self.failed_fetches

    def __add__(self, other: "LoadSummary") -> "LoadSummary":
        return LoadSummary(
            other.load_no,
            self.saved + other.saved,
            self.rejected + other.rejected,
            self.processed_pages + other.processed_pages,
            self.failed_fetches + other.failed_fetches,
        )


class ReportStore(Store):
    """A store that commits each load's reports, rejected rows and progress atomically."""

    def reports(self) -> DataFrame:
        """Return the report table, with lineage columns and `report_month` appended."""
        return self.read("reports", _REPORTS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, with their `reject_reason`."""
        return self.read("quarantine", _QUARANTINE_SCHEMA).drop("id")

    def fetches(self) -> DataFrame:
        """Return one row per fetch processed by a page load, including those with no records."""
        return self.read("fetches", _FETCHES_SCHEMA)

    def accepted_and_rejected(self) -> DataFrame:
        """Union the report and quarantine tables; `reject_reason` is null for accepted rows."""
        return self.reports().unionByName(self.quarantine(), allowMissingColumns=True)

    def load(
        self,
        df: DataFrame,
        as_of: datetime | None = None,
        label: str | None = None,
        by_month: bool = False,
    ) -> LoadSummary:
        """Append valid rows to the report table and quarantine the rest.

        Accepted rows get `as_of` as `created_at` and non-consecutive ids above all previous ones.
        Rows are not deduplicated, but the load is skipped if its label is already committed.
        Rows flagged by `LOG_ENTRY_COLUMN` are not reports and are written to the fetch log.

        A single write routes every row to its table, so the input is computed once. It is shuffled
        only when `by_month` is set; see `rewrite` for that layout.
        """
        if not (label and self.find(label)):
            with self.commit("append", label, by_month) as commit:
                routed, is_report = _with_target_table(df), F.col("table") == "reports"
                if by_month:
                    month = F.when(is_report, month_start("report_date"))
                    routed = _rebalance_and_sort(
                        routed.withColumn("report_month", month), "table"
                    )
                new_id = (
                    F.lit((self.highest_id() or 0) + 1)
                    + F.monotonically_increasing_id()
                )
                with_metadata = routed.withColumns(
                    {
                        "id": F.when(is_report, new_id),
                        "created_at": timestamp_ntz_literal(as_of),
                        "load_no": F.lit(commit.number),
                    }
                )
                partition_columns = ["table", "report_month"] if by_month else ["table"]
                with_metadata.write.partitionBy(partition_columns).parquet(
                    commit.folder
                )
            label = commit.label
        summary = self._summarise(self.find(label))
        log.info("%s: %s, %d errors", self.path, summary, summary.errors)
        return summary

    def adopt(self, reports: DataFrame) -> LoadSummary:
        """Append processed reports as is, partitioned by month. Ids must exceed `highest_id`."""
        with self.commit("append", nested=True) as commit:
            _write_reports(reports.withColumn("load_no", F.lit(commit.number)), commit)
        return self._summarise(self.find(commit.label))

    def rewrite(self, reports: DataFrame, by_month: bool | None = None) -> None:
        """Overwrite the report table, defaulting to the layout of its oldest active commit.

        Partitioning by month enables partition pruning on dates. Each file is then sorted by region
        and plate, so filters on those skip row groups. Ids of deleted rows are never reused.
        """
        if by_month is None:
            by_month = any(
                oldest.nested for oldest in self.current_commits("reports")[-1:]
            )
        with self.commit("replace", nested=by_month) as commit:
            _write_reports(reports, commit)
            if (max_id := self.highest_id()) is not None:
                high_water_mark = self.spark.range(max_id, max_id + 1, numPartitions=1)
                high_water_mark.write.parquet(commit.table_folder("highest_id"))

    def merge_small_commits(self) -> None:
        """Compact each table's small commits as needed, partitioning compacted reports by month."""
        for table, schema in _SCHEMAS.items():
            self.merge_commits(table, schema)

    def highest_id(self) -> int | None:
        """Return the highest id ever stored in the report table, or None if there is none."""
        # Ids increase across commits, and each rewrite records their high-water mark.
        max_ids = [self._latest_maximum(table) for table in ("reports", "highest_id")]
        return max((max_id for max_id in max_ids if max_id is not None), default=None)

    def _latest_maximum(self, table: str) -> int | None:
        for commit in self.current_commits(table):
            ids = self.spark.read.schema("id bigint").parquet(
                commit.table_folder(table)
            )
            if (max_id := ids.agg(F.max("id")).first()[0]) is not None:
                return max_id
        return None

    def _merge(self, table: str, rows: DataFrame, since: int) -> None:
        if table != "reports":
            return super()._merge(table, rows, since)
        with self.commit(f"merge{since}", nested=True) as commit:
            _write_reports(rows, commit)

    def _shaped(self, table: str, df: DataFrame) -> DataFrame:
        df = super()._shaped(table, df)
        if table == "reports":
            return _with_month(df)
        return df.drop("report_month") if table in _SCHEMAS else df

    def _summarise(self, commit: Commit) -> LoadSummary:
        table, fetched = F.col("table"), F.col("fetched")
        written = self.spark.read.schema("fetched boolean, table string").parquet(
            commit.folder
        )
        counts = written.agg(
            F.count_if(table == "reports").alias("saved"),
            F.count_if(table == "quarantine").alias("rejected"),
            F.count_if((table == "fetches") & fetched).alias("processed_pages"),
            F.count_if((table == "fetches") & ~fetched).alias("failed_fetches"),
        )
        return LoadSummary(commit.number, **counts.first().asDict())


def _with_month(reports: DataFrame) -> DataFrame:
    if "report_month" in reports.columns:
        return reports
    return reports.withColumn("report_month", month_start("report_date"))


def _rebalance_and_sort(df: DataFrame, *outer_partition_columns: str) -> DataFrame:
    """Rebalance by month and sort within partitions. Rebalancing splits skewed months."""
    sort_columns = [
        *outer_partition_columns,
        "report_month",
        "region_code",
        "license_plate",
    ]
    return df.hint("rebalance", "report_month").sortWithinPartitions(sort_columns)


def _write_reports(reports: DataFrame, commit: Commit) -> None:
    writer = reports.drop("report_month").write
    if commit.nested:
        writer = _rebalance_and_sort(_with_month(reports)).write.partitionBy(
            "report_month"
        )
    writer.parquet(commit.table_folder("reports"))


def _with_target_table(df: DataFrame) -> DataFrame:
    is_log_entry = (
        F.col(LOG_ENTRY_COLUMN) if LOG_ENTRY_COLUMN in df.columns else F.lit(False)
    )
    is_valid = F.col("reject_reason").isNull()
    table = (
        F.when(is_log_entry, "fetches")
        .when(is_valid, "reports")
        .otherwise("quarantine")
    )
    return with_reject_reason(df).withColumn("table", table).drop(LOG_ENTRY_COLUMN)
