"""Test the write behavior and idempotency of multi-step jobs."""

import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, upper

from keyfold import BatchRefused, KeyedTable, KeyfoldError
from keyfold.functions.columns import TIMESTAMP_COL
from keyfold.plans import batch_log
from keyfold.plans.backfill import backfill, upsert_valid_rows
from keyfold.plans.batch_log import BatchLog
from keyfold.plans.batches import apply_batches, maintain_index
from keyfold.plans.downstream import pull_new_rows, refresh_summary
from keyfold.plans.merges import delete_cascading, patch, sync, update_matching
from keyfold.plans.recovery import (
    rebuild_index,
    repair_index,
    restore_version,
    roll_back,
)
from keyfold.plans.retention import archive, erase, merge_small_files
from keyfold.sources.dataset import Dataset
from keyfold.sources.history import History
from keyfold.workforce.tables import attach_stored_table
from tests.support import (
    SimulatedCrash,
    make_df,
    local_path,
    parquet_files,
    reopen_table,
    rows,
    read_table_state,
    stopping_before_commit,
)


@pytest.fixture
def schedule(spark):
    """Return a factory that builds a schedule from (mode, timestamp) pairs, with batch IDs starting at 1."""
    schema = "batch_id bigint, batch_mode string, event_timestamp bigint, partition_date_folder string"
    return lambda *batches: make_df(
        spark,
        schema,
        *((id, *batch, "20240101") for id, batch in enumerate(batches, 1)),
    )


@pytest.fixture
def feed(spark):
    return lambda *records: make_df(
        spark, "batch_id bigint, id bigint, name string", *records
    )


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "dataset"))


def test_apply_batches_reports_every_outcome_and_continues_after_rejections(
    table, schedule, feed
):
    feed_df = feed(
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 3, "x"),
        (2, 3, "y"),
        (3, 4, "late"),
        (5, 5, "x"),
        (6, 1, None),
    )
    schedule_df = schedule(
        ("UPDATE", 10),
        ("update", 20),
        ("update", 10),
        ("update", 30),
        ("refresh", 40),
        ("Delete", 1),
    )
    outcomes = apply_batches(table, schedule_df, {"update": feed_df, "delete": feed_df})
    expected_verdicts = [
        "accepted",
        "duplicate_key",
        "stale_stamp",
        "empty",
        "skipped",
        "accepted",
    ]
    assert [outcome.verdict for outcome in outcomes] == expected_verdicts
    assert outcomes[1].message.startswith("Duplicates in Primary Key")
    assert (read_table_state(table), table.history().count()) == ([(2, "b")], 2)


def test_apply_batches_resumes_after_mid_batch_crash_without_reapplying(
    table, schedule, feed
):
    feed_df = feed(
        (1, 1, "a"), (1, 2, "b"), (2, 1, None), (3, 9, "raw"), (4, 1, "back")
    )
    feeds = dict.fromkeys(["update", "delete", "append"], feed_df)
    batches = [("update", 10), ("delete", 20), ("append", 30), ("update", 40)]
    apply_batches(table, schedule(*batches[:3]), feeds)
    with stopping_before_commit(table.index_store):
        apply_batches(table, schedule(*batches), feeds)
    for last_verdict in ("accepted", "seen_before"):
        outcomes = apply_batches(reopen_table(table), schedule(*batches), feeds)
        assert [outcome.verdict for outcome in outcomes] == ["seen_before"] * 3 + [
            last_verdict
        ]
    assert (read_table_state(table), reopen_table(table).history().count()) == (
        [(1, "back"), (2, "b")],
        4,
    )


def test_rerun_marks_only_applied_batches_as_seen_and_rejects_earlier_unapplied_batches(
    table, schedule, feed, monkeypatch
):
    monkeypatch.setattr(batch_log, "_RECENT_LINES", 2)
    feed_df = feed((1, 1, "a"), (2, 1, None), (3, None, "x"), (4, 2, "b"), (5, 2, None))
    schedule_df = schedule(
        ("update", 10), ("delete", 20), ("update", 30), ("update", 40), ("delete", 50)
    )
    apply_batches(table, schedule_df, {"update": feed_df})
    outcomes = apply_batches(
        reopen_table(table), schedule_df, {"update": feed_df, "delete": feed_df}
    )
    expected_verdicts = [
        "seen_before",
        "passed_over",
        "null_key",
        "seen_before",
        "accepted",
    ]
    assert ([outcome.verdict for outcome in outcomes], read_table_state(table)) == (
        expected_verdicts,
        [(1, "a")],
    )
    log_rows = rows(BatchLog(reopen_table(table)).read(), "batch_id", "verdict")
    assert log_rows == [
        (id, verdict.replace("seen_before", "accepted"))
        for id, verdict in enumerate(expected_verdicts, 1)
    ]


def test_batches_are_not_reapplied_after_lost_index_is_rebuilt(table, schedule, feed):
    feeds = dict.fromkeys(
        ["update", "delete"],
        feed((1, 1, "a"), (2, 1, None), (3, 1, "back"), (4, 2, "b")),
    )
    schedule_df = schedule(
        ("update", 10), ("delete", 20), ("update", 30), ("update", 40)
    )
    apply_batches(table, schedule_df, feeds)
    shutil.rmtree(local_path(table.index_store.path))
    rebuild_index(reopen_table(table))
    assert {
        outcome.verdict
        for outcome in apply_batches(reopen_table(table), schedule_df, feeds)
    } == {"seen_before"}
    assert read_table_state(table) == [(1, "back"), (2, "b")]


def test_batch_is_not_reapplied_after_crash_before_logging(table, schedule, feed):
    def simulate_crash(*_):
        raise SimulatedCrash

    schedule_df = schedule(("append", 10))
    feeds = {"append": feed((1, 1, "raw"))}
    with pytest.MonkeyPatch.context() as mp, pytest.raises(SimulatedCrash):
        mp.setattr(BatchLog, "add", simulate_crash)
        apply_batches(table, schedule_df, feeds)
    [outcome] = apply_batches(reopen_table(table), schedule_df, feeds)
    assert (outcome.verdict, reopen_table(table).history().count()) == (
        "seen_before",
        1,
    )


def test_backfill_does_not_overwrite_existing_versions(table, items, schedule, feed):
    table.upsert(items((1, "orig")), 10, "20240101")
    first_version = table.version
    table.upsert(items((1, "new")), 20, "20240101")
    backfill(table, schedule(("update", 10)), feed((1, 1, "late"), (1, 2, "late")))
    assert rows(table.history(), "id", "name") == [(1, "new"), (1, "orig"), (2, "late")]
    assert (read_table_state(table, first_version), read_table_state(table)) == (
        [(1, "orig")],
        [(1, "new"), (2, "late")],
    )


def test_maintain_index_treats_missing_index_as_empty(dataset, schedule, feed):
    feed_df = feed((1, 1, ""), (1, 2, ""), (2, 1, ""), (3, 1, ""), (3, 2, ""))
    schedule_df = schedule(("update", 20), ("delete", 0), ("update", 10))
    maintain_index(dataset, ["id"], schedule_df, {"update": feed_df, "delete": feed_df})
    assert rows(dataset.read(), "id", TIMESTAMP_COL) == [(1, 10), (2, 20)]


def test_backfill_is_idempotent_after_crash_or_completion(table, items, schedule, feed):
    table.upsert(items((1, "stored"), (2, "stored")), 15, "20240101")
    table.compact()
    schedule_df = schedule(("update", 20), ("update", 10), ("update", 20))
    feed_df = feed((1, 1, "first"), (2, 2, "late"), (2, 3, "late"), (3, 1, "tied"))
    with stopping_before_commit(table.index_store):
        backfill(table, schedule_df, feed_df)
    assert read_table_state(table) == [(1, "stored"), (2, "stored")]
    for _ in range(2):
        backfill(reopen_table(table), schedule_df, feed_df)
        assert read_table_state(table) == [(1, "first"), (2, "stored"), (3, "late")]
    assert reopen_table(table).history().count() == 5


def test_upsert_valid_rows_quarantines_invalid_rows_with_reason(
    spark, table, dataset, schedule
):
    schema = "serial int, batch_id bigint, id bigint, name string"
    feed_df = make_df(
        spark, schema, (1, 1, 1, "old"), (2, 1, None, "x"), (3, 1, 1, "new")
    )
    upsert_valid_rows(table, schedule(("update", 1)), feed_df, dataset, "serial")
    assert rows(dataset.read(), "serial", "reason") == [
        (1, "duplicate_key"),
        (2, "null_key"),
    ]
    assert read_table_state(table) == [(1, "new")]


def test_patch_preserves_omitted_columns(spark, table):
    table.upsert(
        make_df(
            spark, "id bigint, name string, tags map<string,int>", (1, "a", [("k", 1)])
        )
    )
    patches_df = make_df(
        spark,
        "id bigint, name string, serial int",
        (1, "b", 1),
        (1, None, 2),
        (2, "c", 3),
        (None, "x", 4),
    )
    patch(table, patches_df, order=["serial"])
    assert rows(table.snapshot(), "id", "name", "tags") == [
        (1, "b", {"k": 1}),
        (2, "c", None),
    ]


def test_sync_writes_only_changes_and_is_idempotent(table, items):
    table.upsert(items((1, "same"), (2, None), (3, "gone")))
    extract_df = items((1, "same"), (2, ""), (4, "new"))
    assert rows(sync(table, extract_df)) == [
        (1, "unchanged"),
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]
    assert rows(sync(table, extract_df).select("sync_action").distinct()) == [
        ("unchanged",)
    ]
    assert (read_table_state(table), table.history().count()) == (rows(extract_df), 5)
    with pytest.raises(BatchRefused):
        sync(table, items((1, "a"), (1, "b")))


def test_conditional_update_writes_only_matching_rows_once(table, items):
    table.upsert(items((1, "a"), (2, "b")))
    for _ in range(2):
        update_matching(table, col("name") == "a", {"name": upper("name")})
    assert (read_table_state(table), table.history().count()) == (
        [(1, "A"), (2, "b")],
        3,
    )
    with pytest.raises(ValueError, match="key column"):
        update_matching(table, lit(True), {"ID": lit(0)})


def test_update_preserves_column_type(spark, table):
    table.upsert(make_df(spark, "id bigint, pay decimal(6,2)", (1, Decimal("10.01"))))
    update_matching(table, lit(True), {"pay": col("pay") * Decimal("1.1")})
    assert rows(table.snapshot(), "pay") == [(Decimal("11.01"),)]


def test_interrupted_cascading_delete_leaves_no_orphans(spark, table, items, ids):
    table.upsert(items((1, "a"), (2, "b")))
    child_table = KeyedTable(spark, table.root, "parts", "id, name")
    child_table.upsert(items((1, "x"), (1, "y"), (2, "x")))
    with stopping_before_commit(table.index_store):
        delete_cascading(table, [child_table], ids(1))
    assert (read_table_state(table), read_table_state(child_table)) == (
        [(1, "a"), (2, "b")],
        [(2, "x")],
    )
    delete_cascading(table, [child_table], ids(1))
    assert (read_table_state(table), read_table_state(child_table)) == (
        [(2, "b")],
        [(2, "x")],
    )


def test_rollback_preserves_deletes_and_restore_reverts_them(table, items, ids):
    table.upsert(items((1, "a"), (2, "b")), 1)
    first_version = table.version
    table.upsert(items((1, "a2"), (3, "c")), 2)
    table.delete(ids(2))
    roll_back(table, 1)
    assert read_table_state(table) == [(1, "a")]
    restore_version(table, first_version)
    assert read_table_state(table) == [(1, "a"), (2, "b")]


def test_repair_index_is_idempotent(spark, odd_dir):
    table = attach_stored_table(spark, odd_dir, "timecard")
    assert rows(repair_index(table).select("outcome").distinct()) == [
        ("kept",),
        ("removed",),
        ("repointed",),
    ]
    assert rows(repair_index(table).select("outcome").distinct()) == [("kept",)]


def test_erase_removes_key_from_all_files(table, items, ids, at_either_size):
    table.upsert(items((1, "a"), (2, "b")), 1, "20240101")
    table.upsert(items((3, "c")), 2, "20240102")
    table.append(items((1, "x"), (None, "y")), "20240103")
    unaffected_files = set(table.history(["20240102"]).inputFiles())

    erasure = erase(table, ids(1, 1, None, 77))
    assert (rows(erasure.removed), erasure.paths_left) == ([(1, 2, 1)], [])
    stored_ids = {
        id
        for file in parquet_files(table.root)
        for id in pq.ParquetFile(file).read()["id"].to_pylist()
    }
    assert stored_ids == {2, 3, None}
    assert set(table.history(["20240102"]).inputFiles()) == unaffected_files


def test_erase_raises_for_data_attached_in_place(spark, odd_dir):
    with pytest.raises(KeyfoldError, match="in place"):
        erase(
            attach_stored_table(spark, odd_dir, "employee"),
            make_df(spark, "emp_id bigint", (1,)),
        )


def test_archive_commits_before_deleting_keys_and_retries_without_duplicates(
    spark, table, items
):
    table.upsert(items((1, "old"), (2, "new")))
    archive_store = History(spark, f"{table.root}/ARCHIVE")
    with stopping_before_commit(table.index_store):
        archive(table, col("name") == "old", archive_store)
    assert (rows(archive_store.read(), "id"), len(read_table_state(table))) == (
        [(1,)],
        2,
    )
    archive(table, col("name") == "old", archive_store)
    assert (rows(archive_store.read(), "id"), rows(table.history(), "id")) == (
        [(1,)],
        [(2,)],
    )


def test_merge_small_files_preserves_all_rows_and_versions(table, items):
    table.upsert(items((1, "a"), (2, "b")), 1, "20240101")
    first_version = table.version
    table.upsert(items((1, "a2")), 2, "20240101")
    table.upsert(items((3, "c")), 3, "20240102")
    rows_before = rows(table.history())
    single_batch_files = table.history(["20240102"]).inputFiles()

    merge_small_files(table.history_store)
    assert rows(table.history()) == rows_before
    assert (
        len(table.history(["20240101"]).inputFiles()),
        table.history(["20240102"]).inputFiles(),
    ) == (1, single_batch_files)
    assert read_table_state(table, first_version) == [(1, "a"), (2, "b")]
    assert not table.history_store.fragmented_folders(2**30)


def test_incremental_pull_advances_bookmark_only_past_committed_rows(
    table, items, dataset
):
    table.upsert(items((1, "a"), (2, "b")), 10)
    table.upsert(items((2, "b2")), 20)
    with stopping_before_commit(dataset):
        pull_new_rows(table, dataset, first_bookmark=10)
    assert rows(pull_new_rows(table, dataset, first_bookmark=10), "id", "name") == [
        (2, "b2")
    ]
    assert rows(pull_new_rows(table, dataset, first_bookmark=10)) == []
    assert dataset.mark("bookmark") == 20


def test_summary_refreshes_incrementally_and_recomputes_after_missed_compaction(
    table, items, ids, dataset
):
    def refresh_and_collect():
        return rows(refresh_summary(table, dataset, groups=["name"], sums=["id"]))

    table.upsert(items((1, "a"), (2, "a"), (4, "b")))
    assert refresh_and_collect() == [("a", 2, 3), ("b", 1, 4)]
    table.upsert(items((4, None), (8, "a")))
    with pytest.MonkeyPatch.context() as mp:
        mp.setattr(
            table, "live", lambda: pytest.fail("the whole table was counted again")
        )
        assert (
            refresh_and_collect()
            == refresh_and_collect()
            == [(None, 1, 4), ("a", 3, 11)]
        )
    table.delete(ids(1))
    table.compact()
    assert refresh_and_collect() == [(None, 1, 4), ("a", 2, 10)]
