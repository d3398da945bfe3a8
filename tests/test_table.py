"""Tests for KeyedTable upsert, delete, append, read and compaction semantics."""

import time
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from keyfold import BatchRefused, KeyedTable, KeyfoldError, MissingTable
from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL
from keyfold.functions.dates import timestamp_to_partition
from tests.support import (
    executed_plan,
    make_df,
    parquet_files,
    reopen_table,
    rows,
    read_table_state,
)

MONDAY = "20240101"
TUESDAY = "20240102"
WEDNESDAY = "20240103"


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    """Build a shared table with same-day updates, cross-day updates and a delete. Tests must not modify it."""
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("week")), "items", "id")
    batches = {
        (999, MONDAY): [(1, "a"), (2, "b"), (3, "c"), (4, "d")],
        (1000, MONDAY): [(2, "b2"), (5, "e")],
        (1001, TUESDAY): [(3, None), (6, "f")],
    }
    for version, records in batches.items():
        table.upsert(make_df(spark, "id bigint, name string", *records), *version)
    table.delete(make_df(spark, "id bigint", (4,), (4,), (None,), (77,)))
    return table


def test_latest_upsert_replaces_entire_row_across_partitions(week):
    assert week.snapshot().columns == ["id", "name", PARTITION_COL]
    assert rows(week.snapshot()) == [
        (1, "a", MONDAY),
        (2, "b2", MONDAY),
        (3, None, TUESDAY),
        (5, "e", MONDAY),
        (6, "f", TUESDAY),
    ]


def test_history_retains_superseded_and_deleted_rows_with_batch_timestamp(week):
    assert rows(week.history().groupBy(TIMESTAMP_COL, PARTITION_COL).count()) == [
        (999, MONDAY, 4),
        (1000, MONDAY, 2),
        (1001, TUESDAY, 2),
    ]


def test_index_has_one_typed_entry_per_key(week):
    assert week.index().dtypes == [
        ("id", "bigint"),
        (TIMESTAMP_COL, "bigint"),
        (PARTITION_COL, "string"),
    ]
    assert rows(week.index(), "id", TIMESTAMP_COL) == [
        (1, 999),
        (2, 1000),
        (3, 1001),
        (5, 1000),
        (6, 1001),
    ]


def test_published_view_supports_sql_on_key_column(spark, week):
    week.publish("current_items")
    assert rows(spark.sql("SELECT max(ID), count(*) FROM current_items")) == [(6, 5)]


def test_earlier_version_includes_deleted_keys(week):
    assert (4, "d") in read_table_state(week, week.version - 1)


def test_changes_returns_net_difference_between_versions(week):
    assert rows(week.changes(since=week.version - 2), "id", "change_type", "name") == [
        (3, "update_after", None),
        (3, "update_before", "c"),
        (4, "delete", "d"),
        (6, "insert", "f"),
    ]


def test_get_reads_only_partitions_containing_requested_keys(week, ids):
    result_df = week.get(ids(3, 3, 4, 6, None, 77))
    assert rows(result_df, "id", "name") == [(3, None), (6, "f")]
    assert not [file for file in result_df.inputFiles() if f"={MONDAY}" in file]


def test_incremental_read_skips_older_batch_files(week):
    recent_df = week.history(after=1000)
    assert rows(recent_df, "id") == [(3,), (6,)]
    assert set(recent_df.inputFiles()) == set(week.history([TUESDAY]).inputFiles())


@pytest.mark.parametrize(
    ("ddl", "batch", "stamp", "verdict", "message"),
    [
        (
            "id bigint, name string",
            [(7, "x"), (7, "y"), (8, "z")],
            2000,
            "duplicate_key",
            "Duplicates in Primary Key",
        ),
        (
            "id bigint, name string",
            [(7, "x"), (7, "x")],
            2000,
            "duplicate_key",
            "Duplicates in Primary Key",
        ),
        (
            "id bigint, name string",
            [(None, "x"), (8, "z")],
            2000,
            "null_key",
            "Nulls in Primary Key",
        ),
        (
            "id bigint, name string",
            [(7, "x")],
            1001,
            "stale_stamp",
            "does not exceed 1001",
        ),
        (
            "id bigint, name string",
            [(7, "x")],
            5,
            "stale_stamp",
            "does not exceed 1001",
        ),
        (
            "id bigint, Event_Timestamp bigint",
            [(7, 1)],
            2000,
            "reserved_column",
            "event_timestamp",
        ),
        (
            "id bigint, partition_date_folder string",
            [(7, "x")],
            2000,
            "reserved_column",
            "partition_date_folder",
        ),
        ("name string", [("x",)], 2000, "missing_key", "id"),
        ("id string, name string", [("7", "x")], 2000, "schema_drift", "string"),
        ("id bigint", [(7,)], 2000, "schema_drift", "name"),
        (
            "id bigint, name string, more int",
            [(7, "x", 1)],
            2000,
            "schema_drift",
            "more",
        ),
    ],
)
def test_invalid_batch_is_rejected_before_any_write(
    spark, week, ddl, batch, stamp, verdict, message
):
    files = parquet_files(week.root)
    version = week.version
    with pytest.raises(BatchRefused, match=message) as exc_info:
        week.upsert(make_df(spark, ddl, *batch), stamp, WEDNESDAY)
    assert exc_info.value.verdict == verdict
    assert (parquet_files(week.root), reopen_table(week).version) == (files, version)


def test_delete_rejects_mismatched_key_type(spark, week):
    with pytest.raises(BatchRefused, match="string"):
        week.delete(make_df(spark, "id string", ("1",)))


def test_compact_rejects_string_as_partition_list(week):
    with pytest.raises(TypeError, match="as a list"):
        week.compact(MONDAY)


def test_opening_table_with_different_primary_key_raises(spark, week):
    with pytest.raises(KeyfoldError, match="keyed by"):
        KeyedTable(spark, week.root, week.name, "name")


def test_reading_table_before_first_batch_raises(table):
    with pytest.raises(MissingTable):
        table.snapshot()


def test_empty_first_batch_creates_readable_table(table, items):
    assert table.upsert(items()) == 0
    assert read_table_state(table) == []


def test_timestamp_and_partition_default_to_current_time(table, items):
    start_ms = time.time_ns() // 1_000_000
    table.upsert(items((1, "a")))
    [(timestamp, partition)] = rows(table.index(), TIMESTAMP_COL, PARTITION_COL)
    assert start_ms <= timestamp <= time.time() * 1000
    assert partition == timestamp_to_partition(timestamp)


def test_upsert_accepts_view_with_any_column_order_and_case(spark, table, items):
    table.upsert(items((1, "a")))
    make_df(spark, "NAME string, Id bigint", ("b", 1)).createOrReplaceTempView(
        "next_batch"
    )
    table.upsert("next_batch")
    assert read_table_state(table) == [(1, "b")]


def test_upsert_reinserts_deleted_key(table, items, ids, at_either_size):
    table.upsert(items((1, "a"), (2, "b")))
    files = parquet_files(table.history_store.path)
    table.delete(ids(1, 2))
    assert parquet_files(table.history_store.path) == files
    table.upsert(items((1, "back")))
    assert read_table_state(table) == [(1, "back")]


def test_appended_rows_skip_validation_and_are_excluded_from_snapshot(table, items):
    table.upsert(items((1, "a")), 1, MONDAY)
    version = table.version
    table.append(items((1, "x"), (1, "x"), (None, "y")), TUESDAY)
    assert rows(table.history([TUESDAY]), "id", TIMESTAMP_COL) == [
        (None, None),
        (1, None),
        (1, None),
    ]
    assert (read_table_state(table), table.version) == ([(1, "a")], version)


def test_composite_key_matches_exactly_and_preserves_types(
    spark, tmp_path, at_either_size
):
    ddl = "note string, `shift.code` string, `work day` date, amount decimal(30,0)"
    day = date(2024, 1, 1)
    amount = Decimal(10**25)
    table = KeyedTable(spark, str(tmp_path), "cards", " AMOUNT , work day,shift.code")
    initial_rows = [
        ("old", "D1", day, amount),
        ("old", "d1", day, amount),
        ("old", "D1 ", day, amount),
        ("old", "D1", day, amount + 1),
    ]
    table.upsert(make_df(spark, ddl, *initial_rows), 1, MONDAY)
    table.upsert(make_df(spark, ddl, ("new", "D1", day, amount)), 2, TUESDAY)
    table.delete(make_df(spark, ddl, initial_rows[1]))
    table.compact()
    assert rows(table.snapshot().drop(PARTITION_COL)) == sorted(
        [("new", "D1", day, amount), *initial_rows[2:]]
    )
    assert table.index().dtypes[:3] == [
        ("amount", "decimal(30,0)"),
        ("work day", "date"),
        ("shift.code", "string"),
    ]


def test_storage_and_compaction_preserve_values_of_all_types(spark, table):
    ddl = "id int, tags map<string,int>, parts array<struct<a:string>>, data binary, at timestamp, ratio double"
    timestamp = datetime(2024, 3, 10, 7, 30, tzinfo=UTC)
    edge_case_row = (1, [("k", None)], [{"a": None}, None], b"\0", timestamp, -0.0)
    empty_row = (2, [], [], b"", None, None)
    batch_df = make_df(spark, ddl, edge_case_row, empty_row)
    table.upsert(batch_df, 1, MONDAY)
    table.upsert(batch_df, 2, MONDAY)
    table.compact()
    assert rows(table.snapshot().drop(PARTITION_COL)) == rows(batch_df)


def test_added_columns_are_null_in_existing_rows_without_rewriting_files(
    spark, table, items
):
    table.upsert(items((1, "a")))
    files = parquet_files(table.root)
    table.add_columns("floor int")
    assert parquet_files(table.root) == files
    table.upsert(make_df(spark, "id bigint, name string, floor int", (2, "b", 3)))
    assert rows(reopen_table(table).snapshot().drop(PARTITION_COL)) == [
        (1, "a", None),
        (2, "b", 3),
    ]
    with pytest.raises(BatchRefused, match="twice"):
        table.add_columns("NAME string")


def test_compaction_keeps_live_rows_and_rewrites_only_stale_partitions(table, items):
    table.upsert(items((1, "a"), (2, "b")), 1, MONDAY)
    table.upsert(items((2, "b2")), 2, TUESDAY)
    table.upsert(items((2, "b3")), 3, WEDNESDAY)
    table.append(items((9, "x")), MONDAY)
    files_before = parquet_files(table.history_store.path)
    version = table.version

    assert table.compact() == []
    files_after = parquet_files(table.history_store.path)
    assert rows(table.history()) == [(1, "a", 1, MONDAY), (2, "b3", 3, WEDNESDAY)]
    assert {file.parent.name for file in files_before & files_after} == {
        f"{PARTITION_COL}={WEDNESDAY}"
    }
    assert {file.parent.name for file in files_after - files_before} == {
        f"{PARTITION_COL}={MONDAY}"
    }
    assert table.version == version

    table.compact()
    assert parquet_files(table.history_store.path) == files_after


@pytest.mark.parametrize("change", ["append", "stage", "delete"])
def test_compacted_partition_skips_join_until_modified(table, items, change):
    table.upsert(items((1, "a")), 1, MONDAY)
    table.upsert(items((2, "b"), (3, "c")), 2, TUESDAY)
    table.compact()
    assert "Join" not in executed_plan(reopen_table(table).snapshot())

    if change == "delete":
        table.delete(items((3, "c")))
    else:
        getattr(table, change)(items((2, "not live")), folder=TUESDAY)
    assert (
        read_table_state(table)
        == [(1, "a"), (2, "b"), (3, "c")][: 2 if change == "delete" else 3]
    )
    unjoined_plan, _, joined_plan = executed_plan(table.snapshot()).partition("Join")
    assert (unjoined_plan.count("FileScan"), joined_plan.count("FileScan")) == (1, 2)


def test_compaction_can_be_limited_by_partition_or_stale_ratio(table, items):
    table.upsert(items((1, "a"), (2, "b"), (3, "c"), (4, "d")), 1, MONDAY)
    table.upsert(items((4, "d2")), 2, TUESDAY)
    table.upsert(items((4, "d3")), 3, TUESDAY)
    table.compact(["19990101"])
    assert table.history().count() == 6
    table.compact(min_stale_share=0.3)
    assert rows(table.history().filter("id = 4"), "name") == [("d",), ("d3",)]
    table.compact([MONDAY])
    assert rows(table.history().filter("id = 4"), "name") == [("d3",)]


def test_empty_compacted_table_stays_readable_and_retains_last_timestamp(
    table, items, ids
):
    table.upsert(items((1, "a")), 10, MONDAY)
    version_before_delete = table.version
    table.delete(ids(1))
    table.compact()
    assert (read_table_state(table), parquet_files(table.history_store.path)) == (
        [],
        set(),
    )
    with pytest.raises(BatchRefused, match="does not exceed 10"):
        reopen_table(table).upsert(items((1, "late")), 9, MONDAY)
    with pytest.raises(MissingTable):
        table.snapshot(version_before_delete)


def test_compacted_files_are_sorted_by_key(spark, table):
    batch_df = spark.range(500).select((col("id") * 7919 % 500).alias("id"))
    table.upsert(batch_df, 1, MONDAY)
    table.upsert(batch_df, 2, MONDAY)
    table.compact()
    [file] = parquet_files(table.history_store.path)
    assert pq.ParquetFile(file).read()["id"].to_pylist() == list(range(500))


def test_attached_table_does_not_modify_source_files(spark, tmp_path, week, items, ids):
    history_path = str(tmp_path / "outside/history")
    index_path = str(tmp_path / "outside/index")
    week.history().write.partitionBy(PARTITION_COL).parquet(history_path)
    week.index().write.parquet(index_path)
    source_files = parquet_files(tmp_path / "outside")

    table = KeyedTable(spark, str(tmp_path / "root"), "items", "id").attach(
        history_path, index_path
    )
    with pytest.raises(BatchRefused, match="does not exceed 1001"):
        table.upsert(items((1, "late")), 1001)
    table.upsert(items((1, "a2")), 1002, WEDNESDAY)
    table.delete(ids(5))
    table.compact()
    assert (
        rows(table.history(), "id", "name")
        == read_table_state(table)
        == [(1, "a2"), (2, "b2"), (3, None), (6, "f")]
    )
    assert parquet_files(tmp_path / "outside") == source_files


def test_all_entry_points_reject_index_with_duplicate_keys(spark, tmp_path, week):
    history_path = str(tmp_path / "history")
    index_path = str(tmp_path / "index")
    all_versions_df = week.history().drop("name")
    week.history().write.parquet(history_path)
    all_versions_df.write.parquet(index_path)
    table = KeyedTable(spark, str(tmp_path / "root"), "items", "id")
    version = week.version
    for entry_point in (
        lambda: table.load(week.history(), all_versions_df),
        lambda: table.attach(history_path, index_path),
        lambda: week.commit(all_versions_df),
        lambda: week.import_index(week.index().union(week.index())),
    ):
        with pytest.raises(BatchRefused, match="Duplicates in Primary Key"):
            entry_point()
    assert not (tmp_path / "root").exists() and reopen_table(week).version == version


def test_writes_expire_versions_beyond_retention_limit(table, items):
    table.upsert(items((1, "a")))
    table.keep_versions(2)
    for name in "bcd":
        table = reopen_table(table)
        table.upsert(items((1, name)))
    assert (
        table.versions()
        == table.index_store.versions()
        == [table.version - 1, table.version]
    )
    assert (read_table_state(table, table.version - 1), table.history().count()) == (
        [(1, "c")],
        4,
    )
    assert table.index_store.unused_paths(keep=2) == []
