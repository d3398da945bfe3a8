"""Tests for job crashes, task failures, corrupt files and concurrent writers. All failures are simulated."""

import shutil
import subprocess
import sys
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from keyfold import BatchRefused, ConcurrentWrite, DamagedStore, KeyedTable
from keyfold.plans.batches import run_table_lifecycle
from keyfold.plans.recovery import rebuild_index
from keyfold.plans.retention import erase, count_remaining_rows
from keyfold.sources import files
from tests.support import (
    make_df,
    local_path,
    parquet_files,
    reopen_table,
    rows,
    settings,
    read_table_state,
    stopping_before_commit,
)


@pytest.fixture
def filled(table, items):
    table.upsert(items((1, "a"), (2, "b")), 1, "20240101")
    return table


def test_upsert_interrupted_before_index_commit_is_invisible_and_retryable(
    filled, items
):
    batch_df = items((2, "b2"), (3, "c"))
    with stopping_before_commit(filled.index_store):
        filled.upsert(batch_df, 2, "20240102")
    assert read_table_state(filled) == [(1, "a"), (2, "b")]
    with pytest.raises(BatchRefused, match="does not exceed 2"):
        reopen_table(filled).upsert(batch_df, 2, "20240102")
    reopen_table(filled).upsert(batch_df, folder="20240102")
    assert read_table_state(filled) == [(1, "a"), (2, "b2"), (3, "c")]


def test_uncommitted_history_files_are_ignored_when_timestamp_is_reused(filled, items):
    with stopping_before_commit(filled.history_store):
        filled.upsert(items((2, "b2")), 2, "20240102")
    reopen_table(filled).upsert(items((2, "b2")), 2, "20240102")
    assert read_table_state(filled) == [(1, "a"), (2, "b2")]


def test_interrupted_compaction_leaves_table_unchanged_and_retry_removes_orphan_files(
    filled, ids
):
    filled.delete(ids(2))
    with stopping_before_commit(filled.history_store):
        filled.compact()
    assert (read_table_state(filled), reopen_table(filled).history().count()) == (
        [(1, "a")],
        2,
    )
    reopen_table(filled).compact()
    assert (
        read_table_state(filled),
        len(parquet_files(filled.history_store.path)),
    ) == ([(1, "a")], 1)


def test_interrupted_load_creates_no_table_and_is_retryable(spark, filled):
    target_table = KeyedTable(spark, filled.root, "copy", "id")
    with stopping_before_commit(target_table.history_store):
        target_table.load(filled.history(), filled.index())
    target_table = KeyedTable(spark, filled.root, "copy", "id")
    assert not target_table.exists
    assert read_table_state(target_table.load(filled.history(), filled.index())) == [
        (1, "a"),
        (2, "b"),
    ]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    @udf("string")
    def fail_on_first_attempt(row_id):
        if row_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost task")
        return str(row_id)

    table.upsert(
        spark.range(1000, numPartitions=2).withColumn(
            "name", fail_on_first_attempt("id")
        )
    )
    assert read_table_state(table) == [(row_id, str(row_id)) for row_id in range(1000)]


def test_missing_index_raises_until_rebuilt(filled, items):
    shutil.rmtree(local_path(filled.index_store.path))
    table = reopen_table(filled)
    files_before = parquet_files(filled.root)
    with pytest.raises(DamagedStore):
        table.snapshot()
    with pytest.raises(DamagedStore):
        table.upsert(items((3, "c")))
    assert parquet_files(filled.root) == files_before
    rebuild_index(table)
    assert read_table_state(filled) == [(1, "a"), (2, "b")]


def test_table_with_missing_history_commits_is_not_reinitialized(filled, items):
    shutil.rmtree(local_path(filled.history_store.path) / "_commits")
    with pytest.raises(DamagedStore):
        KeyedTable(filled.spark, filled.root, filled.name, "id").upsert(items((3, "c")))


def test_missing_index_file_is_not_treated_as_deleted_keys(filled, items):
    parquet_files(filled.index_store.path).pop().unlink()
    with pytest.raises(DamagedStore):
        reopen_table(filled).upsert(items((3, "c")))


def test_corrupt_commit_raises_until_index_is_rebuilt(filled):
    commit_file = max(local_path(filled.index_store.path).glob("_commits/*.json"))
    commit_file.write_text("{")
    with pytest.raises(DamagedStore):
        reopen_table(filled).snapshot()
    rebuild_index(reopen_table(filled))
    assert read_table_state(filled) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("store", ["index_store", "history_store"])
def test_corrupt_file_raises_even_with_ignore_corrupt_files_enabled(
    spark, filled, store
):
    file = parquet_files(getattr(filled, store).path).pop()
    file.write_bytes(bytes(file.stat().st_size))
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}), pytest.raises(
        Py4JJavaError
    ):
        read_table_state(filled)


def test_stale_writer_cannot_commit(filled, items, ids):
    stale_table = reopen_table(filled)
    filled.upsert(items((3, "c")))
    with pytest.raises(ConcurrentWrite):
        stale_table.delete(ids(1))
    assert read_table_state(filled) == [(1, "a"), (2, "b"), (3, "c")]


def test_stale_compaction_does_not_drop_newly_committed_rows(filled, items):
    staged_entries = filled.stage(items((3, "c")))
    stale_table = reopen_table(filled)
    filled.commit(staged_entries)
    with pytest.raises(ConcurrentWrite):
        stale_table.compact()
    assert read_table_state(filled) == [(1, "a"), (2, "b"), (3, "c")]


def test_upsert_cannot_commit_after_compaction_removes_staged_rows(filled, items):
    staged_entries = filled.stage(items((1, "a2")))
    reopen_table(filled).compact()
    with pytest.raises(ConcurrentWrite):
        filled.commit(staged_entries)
    assert read_table_state(filled) == [(1, "a"), (2, "b")]


def test_obsolete_files_from_previous_run_are_reported_but_not_deleted(
    filled, ids, monkeypatch
):
    filled.delete(ids(2))
    files_before = parquet_files(filled.root)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    obsolete_paths = [local_path(path) for path in filled.compact()]
    assert files_before < parquet_files(filled.root)

    for directory in filter(lambda path: path.is_dir(), obsolete_paths):
        shutil.rmtree(directory)
    assert (
        rows(reopen_table(filled).history(), "id", "name")
        == read_table_state(filled)
        == [(1, "a")]
    )
    assert len(parquet_files(filled.history_store.path)) == 1


def test_directory_with_unmanaged_files_is_not_treated_as_new_table(spark, tmp_path):
    (tmp_path / "DATA/items/20240101").mkdir(parents=True)
    with pytest.raises(DamagedStore, match="migrate"):
        KeyedTable(spark, str(tmp_path), "items", "id")


def test_jobs_report_undeleted_paths_written_by_another_process(
    spark, tmp_path, items, ids
):
    items((1, "a"), (2, "b")).write.parquet(str(tmp_path / "batch"))
    command = [
        "-m",
        "keyfold",
        "--conf",
        "spark.master=local[1]",
        "upsert",
        tmp_path,
        "items",
        tmp_path / "batch",
    ]
    subprocess.run(
        [sys.executable, *command, "--keys", "id"],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    table = KeyedTable(spark, str(tmp_path), "items")

    erasure_result = erase(table, ids(1))
    assert (read_table_state(table), rows(count_remaining_rows(table, ids(1)))) == (
        [(2, "b")],
        [(1, 2)],
    )
    empty_batches_df = make_df(
        spark,
        "batch_id bigint, batch_mode string, event_timestamp bigint, partition_date_folder string",
    )
    lifecycle_result = run_table_lifecycle(
        table,
        empty_batches_df,
        {"delete": ids().withColumn("batch_id", lit(0))},
        "erased_items",
    )
    assert set(erasure_result.paths_left) <= set(lifecycle_result.paths_left)

    for path in map(local_path, lifecycle_result.paths_left):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert (
        read_table_state(table),
        rows(count_remaining_rows(table, ids(1))),
        table.reclaim(),
    ) == ([(2, "b")], [], [])


def test_stale_writer_detects_conflict_after_next_commit_is_reclaimed(
    filled, ids, monkeypatch
):
    stale_table = reopen_table(filled)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    for row_id in (7, 8):
        filled.delete(ids(row_id))
    filled.reclaim()
    with pytest.raises(ConcurrentWrite):
        stale_table.delete(ids(1))
