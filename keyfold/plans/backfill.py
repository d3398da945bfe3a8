"""Merge multiple update batches into a table at once, resolving conflicts by timestamp instead of arrival order."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number, when

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_not_null,
    quoted_col,
    columns,
    index_entry_columns,
)
from keyfold.operators.checks import check_keys
from keyfold.operators.folders import repartition_for_write, count_rows_by_partition
from keyfold.operators.index import (
    index_entries,
    filter_newer_entries,
    get_latest_entries,
)
from keyfold.operators.skew import lookup
from keyfold.operators.snapshot import get_live_entries
from keyfold.plans.schedule import (
    BatchOutcome,
    try_apply_batch,
    filter_by_mode,
    is_accepted,
    read_schedule,
    stamp_feed,
)
from keyfold.sources.dataset import Dataset
from keyfold.sources.scratch import materialize
from keyfold.table import KeyedTable


def backfill(
    table: KeyedTable, schedule: DataFrame, feed: DataFrame
) -> list[BatchOutcome]:
    """Apply all pending update batches with one write to the history and one to the index.

    Batches with null or duplicate keys are rejected; late batches are accepted. The latest timestamp wins for each
    key. Ties go to the existing index entry, then to the batch that arrived first.
    """
    checks = {"update": lambda batch: check_keys(batch.counts)}
    outcomes = [
        try_apply_batch(batch, checks)
        for batch in read_schedule(schedule, {"update": feed}, table.keys)
    ]
    accepted = is_accepted(outcomes, "update")
    updates = schedule.filter(accepted)
    rows = stamp_feed(feed.filter(accepted), updates)
    _merge_batches(table, updates, rows, tie_order=asc("batch_id"))
    return outcomes


def upsert_valid_rows(
    table: KeyedTable,
    schedule: DataFrame,
    feed: DataFrame,
    quarantine: Dataset,
    serial: str,
) -> None:
    """Upsert the valid rows of update batches that would otherwise fail key validation.

    Rows with a null key column are quarantined with a ``reason``, as are duplicates within a batch other than the row
    with the highest ``serial``. Among the remaining rows, the latest timestamp wins for each key, and ties go to the
    batch that arrived last.
    """
    updates = filter_by_mode(schedule, "update")
    rows = stamp_feed(feed, updates)
    batch_key = ["batch_id", *table.keys]
    # Duplicate keys are usually rare, so once their count is known the wide rows can be flagged without a shuffle.
    duplicate_keys = materialize(
        rows.filter(all_not_null(table.keys))
        .groupBy(columns(batch_key))
        .agg(F.max(quoted_col(serial)).alias("_kept"), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
    )
    reason = when(~all_not_null(table.keys), "null_key").when(
        quoted_col(serial) < col("_kept"), "duplicate_key"
    )
    flagged = lookup(rows, duplicate_keys, batch_key)
    quarantine.replace(
        flagged.filter(reason.isNotNull()).select(
            *columns(feed.columns), reason.alias("reason")
        )
    )
    valid_rows = flagged.filter(reason.isNull()).select(
        columns(name for name in rows.columns if name != serial)
    )
    _merge_batches(table, updates, valid_rows, tie_order=desc("batch_id"))


def _merge_batches(
    table: KeyedTable, schedule: DataFrame, batch_rows: DataFrame, tie_order: Column
) -> None:
    """Write timestamped rows from batches with unique keys, and index the latest version of each key.

    Superseded rows are kept as earlier versions. Rows that lose a timestamp tie are dropped, because an index entry
    could not distinguish them from the winner. A row already stored with the same key, timestamp and partition takes
    precedence, so nothing is removed from the history and a retry reuses the rows written by an interrupted run.
    """
    table.create_if_missing(
        table.conform(batch_rows.drop("batch_id", TIMESTAMP_COL, PARTITION_COL)).schema
    )
    timestamps = [
        row[TIMESTAMP_COL] for row in schedule.select(TIMESTAMP_COL).collect()
    ]
    if not timestamps:
        return
    rows = _drop_conflicting_versions(table, batch_rows, timestamps, tie_order)
    stored_entries = _get_stored_entries(
        table, index_entries(rows, table.keys), timestamps
    )
    new_rows = lookup(
        rows, stored_entries, index_entry_columns(table.keys), "left_anti"
    )
    written = table.history_store.append(
        repartition_for_write(new_rows, count_rows_by_partition(batch_rows)),
        max(timestamps),
    )
    candidate_entries = get_latest_entries(
        index_entries(written, table.keys).unionByName(stored_entries), table.keys
    )
    table.commit(
        materialize(filter_newer_entries(table.index(), candidate_entries, table.keys))
    )


def _drop_conflicting_versions(
    table: KeyedTable, rows: DataFrame, timestamps: list[int], tie_order: Column
) -> DataFrame:
    """Deduplicate by key and timestamp, keeping the first row in ``tie_order``, and drop versions already indexed."""
    version_cols = [*table.keys, TIMESTAMP_COL]
    if tied_timestamps := [
        timestamp
        for timestamp, batch_count in Counter(timestamps).items()
        if batch_count > 1
    ]:
        # Keys are unique within a batch, so each window holds at most one row per batch with that timestamp.
        row_num = row_number().over(
            Window.partitionBy(columns(version_cols)).orderBy(tie_order)
        )
        deduped = (
            rows.filter(col(TIMESTAMP_COL).isin(tied_timestamps))
            .withColumn("_place", row_num)
            .filter("_place = 1")
            .drop("_place")
        )
        rows = rows.filter(~col(TIMESTAMP_COL).isin(tied_timestamps)).unionByName(
            deduped
        )
    return rows.join(
        table.index().filter(col(TIMESTAMP_COL).isin(timestamps)),
        version_cols,
        "left_anti",
    )


def _get_stored_entries(
    table: KeyedTable, entries: DataFrame, timestamps: list[int]
) -> DataFrame:
    """Return the entries that already have a history row, from an earlier version or an interrupted run."""
    last_timestamp = table.history_store.last_stamp()
    past_timestamps = [
        ts for ts in timestamps if last_timestamp is not None and ts <= last_timestamp
    ]
    if not past_timestamps:
        return entries.limit(0)
    matching_history = table.history(after=min(past_timestamps) - 1).filter(
        col(TIMESTAMP_COL).isin(past_timestamps)
    )
    return materialize(get_live_entries(matching_history, entries, table.keys))
