"""Table recovery and rollback. Each job commits a new index without removing any history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from keyfold.errors import DamagedStore
from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_not_null,
    quoted_col,
    columns,
    index_entry_columns,
    comparable_row,
)
from keyfold.functions.dates import is_date_partition
from keyfold.operators.index import index_entries, get_latest_entries
from keyfold.operators.skew import lookup
from keyfold.operators.snapshot import aggregate_live, live_rows
from keyfold.sources.scratch import materialize
from keyfold.table import KeyedTable


def rebuild_index(table: KeyedTable) -> None:
    """Rebuild a missing or unreadable index from each key's latest version in a valid date partition.

    The history does not track deletes or failed commits, so deleted keys reappear unless compaction removed them.
    Job checkpoint markers are preserved as long as the last commit is readable.
    """
    entries = get_latest_entries(
        table.history().filter(is_date_partition(col(PARTITION_COL))), table.keys
    )
    try:
        table.index_store.replace(entries)
    except DamagedStore:
        table.index_store.start_over(entries)


def restore_version(table: KeyedTable, version: int) -> None:
    """Undo all upserts and deletes since ``version`` by recommitting that version's index."""
    table.index_store.replace(table.index(version))


def roll_back(table: KeyedTable, target_timestamp: int) -> None:
    """Undo all upserts after ``target_timestamp``. Keys first written later are removed; deleted keys stay deleted."""
    index = table.index()
    at_or_before_target = col(TIMESTAMP_COL) <= target_timestamp
    target_entries = get_latest_entries(
        table.history().filter(at_or_before_target), table.keys
    )
    reverted_entries = target_entries.join(
        index.filter(~at_or_before_target), table.keys, "left_semi"
    )
    table.index_store.replace(
        index.filter(at_or_before_target).unionByName(reverted_entries)
    )


def repair_index(table: KeyedTable) -> DataFrame:
    """Repoint each index entry with no history row to its key's previous version, or remove it if there is none.

    Returns every previously indexed key with its ``outcome`` (``kept``, ``repointed`` or ``removed``) and new entry.
    """
    keys = table.keys
    history_entries = index_entries(table.history(), keys)
    unmatched_entries = (
        table.index()
        .filter(all_not_null(keys))
        .join(history_entries.distinct(), index_entry_columns(keys), "left_anti")
    )
    dangling_entries = materialize(
        unmatched_entries.select(
            *columns(keys), col(TIMESTAMP_COL).alias("_lost_stamp")
        )
    )
    candidates = lookup(history_entries, dangling_entries, keys, how="inner")
    repointed_entries = materialize(
        get_latest_entries(
            candidates.filter(col(TIMESTAMP_COL) <= col("_lost_stamp")), keys
        )
    )
    table.commit(repointed_entries, deleted=dangling_entries)

    outcome = (
        when(col("_lost_stamp").isNull(), "kept")
        .when(col(TIMESTAMP_COL).isNull(), "removed")
        .otherwise("repointed")
    )
    remaining_entries = (
        table.index().filter(all_not_null(keys)).join(dangling_entries, keys, "left")
    )
    report = remaining_entries.unionByName(
        dangling_entries.join(repointed_entries, keys, "left_anti"),
        allowMissingColumns=True,
    )
    return report.select(
        *columns(keys), outcome.alias("outcome"), TIMESTAMP_COL, PARTITION_COL
    )


def restore_keys(table: KeyedTable, requested_keys: DataFrame) -> DataFrame:
    """Reindex the latest stored version of each requested key missing from the index and return the restored rows."""
    keys = table.keys
    missing_keys = (
        requested_keys.select(columns(keys))
        .distinct()
        .join(table.index(), keys, "left_anti")
    )
    restored_entries = materialize(
        get_latest_entries(table.history(), keys).join(missing_keys, keys, "left_semi")
    )
    table.commit(restored_entries)
    return live_rows(
        table.history(), table.index().join(restored_entries, keys, "left_semi"), keys
    )


def deduplicate_live_rows(
    table: KeyedTable, timestamp: int | None = None, folder: str | None = None
) -> None:
    """Deduplicate live rows by upserting a single row for each key that has more than one.

    On conflict, keep the row with the fewest nulls, breaking ties by the greatest values in column order.
    """
    keys = table.keys
    column_names = table.schema.names
    duplicate_keys = aggregate_live(table.history(), table.index(), keys).filter(
        col("live_rows") > 1
    )
    non_null_count = sum(
        quoted_col(name).isNotNull().cast("int") for name in column_names
    )
    most_complete_row = max_by(
        struct(*columns(column_names)),
        struct(non_null_count, comparable_row(table.schema, column_names)),
    )
    deduplicated_rows = (
        table.fetch(index_entries(duplicate_keys, keys))
        .groupBy(columns(keys))
        .agg(most_complete_row.alias("_row"))
    )
    table.commit(table.stage(deduplicated_rows.select("_row.*"), timestamp, folder))
