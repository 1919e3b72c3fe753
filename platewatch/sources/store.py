"""Parquet tables with atomic commits.

A plain Parquet append can fail partway, and an overwrite destroys the table it is reading. Jobs
therefore write to a hidden staging directory and rename it into place on success:

    store/commit=00000001-append-monday/table=reports/part-*.parquet
                                       /table=quarantine/part-*.parquet

A table consists of its latest replace commit and all subsequent appends. A commit in mode `merge7`
supersedes the table's commits from number 7 onward. Commit labels let a restarted job detect that
its batch is already committed. This module never deletes data.

A store supports one writer at a time and requires a file system with atomic directory renames.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources import folders

# Number of active commits at which a table's most recent commits are compacted.
MAX_PIECES = 32

_LABEL_PATTERN = r"[\w.-]+"
_MODE_PATTERN = r"append|replace|merge\d+"
_COMMIT_PATH_RE = re.compile(
    rf"(.*/commit=(\d+)-({_MODE_PATTERN})(\.nested)?-({_LABEL_PATTERN}))(?:/table=\w+)?"
)


@dataclass(frozen=True)
class Commit:
    """An atomic change to a store, numbered from 1. If `nested`, its tables are partitioned."""

    number: int
    mode: str
    label: str
    folder: str
    nested: bool = False

    @property
    def since(self) -> int:
        """The first commit number in the range that this commit covers."""
        return int(
            {"append": self.number, "replace": 0}.get(
                self.mode, self.mode[len("merge") :]
            )
        )

    def table_folder(self, table: str) -> str:
        return f"{self.folder}/table={table}"


class Store:
    """A directory of tables updated through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def history(self, table: str | None = None) -> Iterator[Commit]:
        """Return commits newest first, optionally filtered by table, using a single listing."""
        return self._matching(f"*/table={table}" if table else "*")

    def find(self, label: str) -> Commit | None:
        """Return the commit with the given label, or None if it does not exist."""
        return next(
            (
                commit
                for commit in self._matching(f"*-{label}")
                if commit.label == label
            ),
            None,
        )

    def current_commits(self, table: str) -> list[Commit]:
        """Return the table's active (not superseded) commits, newest first."""
        active_commits = []
        for commit in self.history(table):
            if not active_commits or commit.number < active_commits[-1].since:
                active_commits.append(commit)
        return active_commits

    def obsolete_folders(self, table: str) -> list[str]:
        """Return the table's superseded directories, which can be deleted."""
        active_commits = self.current_commits(table)
        return [
            commit.table_folder(table)
            for commit in self.history(table)
            if commit not in active_commits
        ]

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the table's current snapshot. With a schema, a missing table reads as empty."""
        return self._rows(table, schema, self.current_commits(table))

    def append(self, table: str, rows: DataFrame, label: str | None = None) -> None:
        """Append rows to a table."""
        with self.commit("append", label) as commit:
            rows.write.parquet(commit.table_folder(table))

    def replace(self, table: str, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite a table. The new rows may be derived from its current contents."""
        with self.commit("replace", label) as commit:
            rows.write.parquet(commit.table_folder(table))

    def merge_commits(self, table: str, schema: str) -> None:
        """Compact the table's most recent commits once it has `MAX_PIECES` active commits.

        Compaction covers at least two commits and extends to the oldest one that is no larger than
        all newer ones combined. This leaves large, old commits untouched and limits write
        amplification: a row is rewritten only when its commit roughly doubles in size.
        """
        commits = self.current_commits(table)
        if len(commits) < MAX_PIECES:
            return
        sizes = [
            folders.size(self.spark, commit.table_folder(table)) for commit in commits
        ]
        last_index = max(
            i for i, size in enumerate(sizes) if i < 2 or size <= sum(sizes[:i])
        )
        self._merge(
            table,
            self._rows(table, schema, commits[: last_index + 1]),
            commits[last_index].since,
        )

    @contextmanager
    def commit(
        self, mode: str, label: str | None = None, nested: bool = False
    ) -> Iterator[Commit]:
        """Yield a staged commit to write tables into, and publish it if the block succeeds."""
        label = label or uuid.uuid4().hex
        if not re.fullmatch(_MODE_PATTERN, mode):
            raise ValueError(
                f"mode must be 'append', 'replace' or a merge, not {mode!r}"
            )
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.find(label):
            raise ValueError(f"{self.path} already has a commit labelled {label!r}")
        number = self._last_number() + 1
        staged = Commit(
            number, mode, label, f"{self.path}/_unfinished/{uuid.uuid4().hex}", nested
        )
        yield staged
        if self._last_number() >= number:
            raise RuntimeError(f"another writer changed {self.path}; run the job again")
        name = f"{number:08}-{mode}{'.nested' if nested else ''}-{label}"
        folders.rename(self.spark, staged.folder, f"{self.path}/commit={name}")

    def _merge(self, table: str, rows: DataFrame, since: int) -> None:
        with self.commit(f"merge{since}") as commit:
            rows.hint("rebalance").write.parquet(commit.table_folder(table))

    def _matching(self, pattern: str) -> Iterator[Commit]:
        for path in folders.find(self.spark, f"{self.path}/commit={pattern}"):
            folder, number, mode, nested, label = _COMMIT_PATH_RE.fullmatch(
                path
            ).groups()
            yield Commit(int(number), mode, label, folder, bool(nested))

    def _last_number(self) -> int:
        return next((commit.number for commit in self.history()), 0)

    def _rows(
        self, table: str, schema: str | None, commits: Iterable[Commit]
    ) -> DataFrame:
        """Read a table from the given commits. Spark needs a separate read per partition layout."""
        paths_by_layout = defaultdict(list)
        for commit in commits:
            paths_by_layout[commit.nested, commit.mode == "replace"].append(
                commit.table_folder(table)
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if paths_by_layout:
            reader = reader.option("basePath", self.path)
        dfs = (reader.parquet(*paths) for paths in paths_by_layout.values() or [()])
        return reduce(DataFrame.unionByName, (self._shaped(table, df) for df in dfs))

    def _shaped(self, table: str, df: DataFrame) -> DataFrame:
        """Normalize a DataFrame read from one partition layout to the table's common schema."""
        return df.drop("commit", "table")
