"""Jobs that rewrite a table's history to purge rows, compact files or copy a subset elsewhere."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from keyfold.errors import KeyfoldError
from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, columns, total
from keyfold.operators.folders import (
    repartition_for_write,
    count_rows_by_partition,
    retained_rows,
)
from keyfold.operators.index import index_entries
from keyfold.operators.screening import among
from keyfold.operators.sketches import in_key_sample
from keyfold.operators.skew import fits_broadcast, lookup
from keyfold.operators.snapshot import aggregate_live, live_rows
from keyfold.sources.history import History
from keyfold.sources.scratch import materialize
from keyfold.table import KeyedTable


class ErasureResult(NamedTuple):
    """``removed`` holds the counts of deleted ``rows`` and ``entries`` for each value that had a match.

    ``paths_left`` lists obsolete files from earlier runs. They are invisible to readers, but the erasure is only
    physically complete once the table's owner has deleted them.
    """

    removed: DataFrame
    paths_left: list[str]


def compact_since(table: KeyedTable, cutoff: int) -> list[str]:
    """Compact like ``KeyedTable.compact``, but retain the rows needed to read the table as of ``cutoff`` or later."""
    history = table.history()
    table.keep_only(
        repartition_for_write(
            retained_rows(history, table.index(), table.keys, cutoff),
            count_rows_by_partition(history),
        )
    )
    return table.reclaim()


def merge_small_files(history: History, min_file_size: int = 16 * 2**20) -> list[str]:
    """Rewrite partitions fragmented into small files by many small batches. All rows are kept, live or not.

    Returns the obsolete paths from earlier runs, like ``KeyedTable.compact``.
    """
    if partitions := history.fragmented_folders(min_file_size):
        rows = history.read(partitions)
        history.replace(
            repartition_for_write(rows, count_rows_by_partition(rows)), partitions
        )
    return history.reclaim()


def count_remaining_rows(table: KeyedTable, key_values: DataFrame) -> DataFrame:
    """Return a ``rows_left`` count for each given key column value still present in any history or index file.

    Includes files that are invisible to readers: obsolete files, older index versions, and completed output from
    interrupted jobs.
    """
    key_cols = key_values.columns
    stores = (table.history_store, table.index_store)
    stored_keys = reduce(
        DataFrame.union,
        (store.stored_rows().select(columns(key_cols)) for store in stores),
    )
    return (
        among(stored_keys, key_values.distinct(), key_cols)
        .groupBy(columns(key_cols))
        .agg(count("*").alias("rows_left"))
    )


def erase(table: KeyedTable, key_values: DataFrame) -> ErasureResult:
    """Physically delete every row and index entry, live or not, matching the given values of one or more key columns.

    The index is updated first, so an interrupted run leaves no matching rows readable. Only affected partitions are
    rewritten. Companion datasets, such as a quarantine, are not searched.
    """
    if table.history_store.attached:
        raise KeyfoldError(
            f"Table {table.name} reads rows in place from {table.history_store.attached}; load a copy"
        )
    key_cols = key_values.columns
    match_counts = materialize(_count_matching_records(table, key_values))
    totals = [total(name).alias(name) for name in ("rows", "entries")]
    removed = materialize(match_counts.groupBy(columns(key_cols)).agg(*totals))

    def exclude_erased(rows: DataFrame) -> DataFrame:
        return lookup(rows, removed, key_cols, how="left_anti")

    table.index_store.replace(index_entries(exclude_erased(table.index()), table.keys))
    if partitions := set(count_rows_by_partition(match_counts.filter(col("rows") > 0))):
        affected = table.history(partitions)
        retained = exclude_erased(affected)
        # If the values fit in a broadcast, rows stream through and stay in their partitions without a shuffle.
        table.keep_only(
            (
                retained
                if fits_broadcast(removed)
                else repartition_for_write(retained, count_rows_by_partition(affected))
            ),
            partitions,
        )
    return ErasureResult(removed, table.reclaim())


def archive(table: KeyedTable, condition: Column, target: History) -> list[str]:
    """Move keys with a live row matching a condition to the ``target`` history, then compact the table.

    The archive is fully written before any key is deleted, and a rerun doesn't archive the same version twice.
    """
    keys = table.keys
    target.create_if_missing(table.schema, keys)
    to_archive = materialize(
        aggregate_live(table.history().filter(condition), table.index(), keys)
    )
    partition_stats = (
        to_archive.groupBy(PARTITION_COL)
        .agg(F.sum("live_rows"), F.max(TIMESTAMP_COL))
        .collect()
    )
    if row_counts := {
        partition: row_count for partition, row_count, _ in partition_stats
    }:
        archived = (
            target.read(row_counts).select(columns([*keys, TIMESTAMP_COL])).distinct()
        )
        rows = live_rows(
            table.history(row_counts),
            to_archive.join(archived, [*keys, TIMESTAMP_COL], "left_anti"),
            keys,
        )
        target.append(
            repartition_for_write(rows, row_counts),
            max(last_timestamp for _, _, last_timestamp in partition_stats),
        )
        table.delete(to_archive)
    return table.compact()


def copy_sample(
    table: KeyedTable, target: KeyedTable, fraction: float, seed: int = 0
) -> KeyedTable:
    """Create ``target`` from a deterministic sample of keys, including each key's full history and index entry."""
    is_sampled = in_key_sample(table.keys, fraction, seed)
    return target.load(
        table.history().filter(is_sampled), table.index().filter(is_sampled)
    )


def _count_matching_records(table: KeyedTable, key_values: DataFrame) -> DataFrame:
    """Count the history ``rows`` per partition, and the index ``entries``, that match each given key column value."""
    key_cols = key_values.columns
    stored_keys = table.history().select(*columns(key_cols), PARTITION_COL)
    stored_keys = stored_keys.unionByName(
        table.index().select(columns(key_cols)), allowMissingColumns=True
    )
    grouped_matches = among(stored_keys, key_values.distinct(), key_cols).groupBy(
        *columns(key_cols), PARTITION_COL
    )
    return grouped_matches.agg(
        count(PARTITION_COL).alias("rows"),
        count_if(col(PARTITION_COL).isNull()).alias("entries"),
    )
