"""Tests for store commits and the shared scratch folder for intermediate results."""

from types import SimpleNamespace

import pytest

from platewatch.scratch import drops_intermediates, materialize, new_scratch_path
from platewatch.sources import folders
from platewatch.sources.store import Store
from tests.helpers import collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def ids(store, table="numbers"):
    return sorted(row_id for row_id, in collect_rows(store.read(table, "id bigint")))


def test_read_returns_latest_replace_and_subsequent_appends(spark, store):
    assert ids(store) == []
    store.append("numbers", spark.range(2))
    store.append("others", spark.range(7, 8))
    store.replace("numbers", store.read("numbers").where("id > 0"))
    store.append("numbers", spark.range(5, 6))
    assert (ids(store), ids(store, "others")) == ([1, 5], [7])
    store.replace("numbers", spark.range(0))
    assert ids(store) == []


def test_history_is_newest_first_and_labels_match_exactly(spark, store):
    labels = [f"day-{i}" for i in range(11)]
    for label in labels:
        store.append("numbers", spark.range(0), label)
    assert [commit.label for commit in store.history()] == labels[::-1]
    assert (store.find("day-1").number, store.find("1")) == (2, None)


def test_read_lists_store_once_regardless_of_commit_count(spark, store, monkeypatch):
    for i in range(6):
        store.append("numbers" if i % 2 else "others", spark.range(i, i + 1))
    calls, original_resolve = [], folders._resolve
    monkeypatch.setattr(
        folders, "_resolve", lambda *args: calls.append(args) or original_resolve(*args)
    )
    assert ids(store) == [1, 3, 5] and len(calls) == 1


def test_compaction_merges_small_commits_and_skips_large_commit(
    spark, store, monkeypatch
):
    monkeypatch.setattr("platewatch.sources.store.MAX_PIECES", 3)
    store.append("numbers", spark.range(50_000), "bulk")
    for i in range(50_000, 50_005):
        store.append("numbers", spark.range(i, i + 1), f"small-{i}")
        store.merge_commits("numbers", "id bigint")
    assert [commit.mode for commit in store.current_commits("numbers")] == [
        "merge2",
        "append",
    ]
    assert ids(store) == list(range(50_005))
    assert store.find("small-50001").table_folder("numbers") in store.obsolete_folders(
        "numbers"
    )


def test_interrupted_commit_is_not_visible_and_can_be_retried(spark, store):
    with pytest.raises(KeyboardInterrupt), store.commit("append", "monday") as commit:
        spark.range(3).write.parquet(commit.table_folder("numbers"))
        raise KeyboardInterrupt
    assert (ids(store), store.find("monday")) == ([], None)
    store.append("numbers", spark.range(3), "monday")
    assert (ids(store), store.find("monday").number) == ([0, 1, 2], 1)


def test_commit_detects_concurrent_writer(spark, store):
    with pytest.raises(RuntimeError, match="another writer"), store.commit(
        "append"
    ) as commit:
        spark.range(3).write.parquet(commit.table_folder("numbers"))
        store.append("numbers", spark.range(1))
    assert ids(store) == [0]


@pytest.mark.parametrize("label", ["monday", "../elsewhere", "a b"])
def test_rejects_duplicate_and_unsafe_labels(spark, store, label):
    store.append("numbers", spark.range(1), "monday")
    with pytest.raises(ValueError, match="label"):
        store.append("numbers", spark.range(1), label)


def test_job_removes_only_its_own_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    scratch_files = []

    @drops_intermediates
    def increment_ids(df, iterations):
        intermediate_df = materialize(df.selectExpr("id + 1 AS id"))
        result_df = (
            increment_ids(intermediate_df, iterations - 1)
            if iterations > 1
            else intermediate_df
        )
        scratch_files.extend(intermediate_df.inputFiles() + result_df.inputFiles())
        return result_df

    assert sorted(collect_rows(increment_ids(input_df, 2).union(input_df))) == [
        (0,),
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]
    assert scratch_files and not any(
        folders.find(spark, file) for file in scratch_files
    )


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_use_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "rows")
    second_path = new_scratch_path(session, "rows")
    assert first_path.startswith("hdfs:///shared/rows-") and first_path != second_path


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_path = new_scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "rows"
    )
    assert scratch_path.startswith(f"{checkpoint_dirs[-1]}/rows-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "rows")
