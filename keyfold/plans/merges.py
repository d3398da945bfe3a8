"""Merge operations that compute changes from a table's current state and write them as upserts and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, max_by, struct, when

from keyfold.functions.columns import (
    all_not_null,
    quoted_col,
    columns,
    index_entry_columns,
    comparable_row,
    row_digest,
)
from keyfold.operators.checks import KeyCounts, check_keys, count_keys
from keyfold.operators.skew import lookup
from keyfold.operators.snapshot import aggregate_live, get_live_entries
from keyfold.sources.scratch import materialize
from keyfold.table import KeyedTable


def patch(
    table: KeyedTable,
    patches: DataFrame,
    order: Sequence[str],
    timestamp: int | None = None,
    folder: str | None = None,
) -> None:
    """Apply partial updates, keeping the existing value for any null or missing column.

    If a key has multiple patches, each column takes its last non-null value, ordered by the ``order`` columns.
    Patches with a null in any key column are ignored, and patches for new keys are inserted.
    """
    keys = table.keys
    value_cols = [name for name in table.schema.names if name not in keys]
    patch_cols = {name.lower() for name in patches.columns}
    sort_key = struct(*columns(order))

    def get_last_non_null(name: str) -> Column:
        if name.lower() not in patch_cols:
            return lit(None).cast(table.schema[name].dataType)
        return max_by(quoted_col(name), when(quoted_col(name).isNotNull(), sort_key))

    merged_patches = materialize(
        patches.filter(all_not_null(keys))
        .groupBy(columns(keys))
        .agg(*(get_last_non_null(name).alias(name) for name in value_cols))
    )
    current_rows = (
        table.get(merged_patches)
        .groupBy(columns(keys))
        .agg(
            max_by(
                struct(*columns(value_cols)), comparable_row(table.schema, value_cols)
            ).alias("_old")
        )
    )
    coalesced_cols = [
        coalesce(quoted_col(name), col("_old")[name]).alias(name) for name in value_cols
    ]
    table.commit(
        table.stage(
            merged_patches.join(current_rows, keys, "left").select(
                *columns(keys), *coalesced_cols
            ),
            timestamp,
            folder,
        )
    )


def sync(
    table: KeyedTable,
    extract: DataFrame | str,
    timestamp: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Synchronize the table with a full source extract in a single commit, writing only changed rows.

    Returns every key from either side with its ``sync_action``: ``insert``, ``update``, ``delete`` or ``unchanged``.
    Rows are compared by SHA-256 digest to avoid shuffling full-width stored rows.
    """
    extract = table.conform(extract)
    check_keys(KeyCounts(*count_keys(extract, table.keys).first()))
    table.create_if_missing(extract.schema)
    keys = table.keys
    digest = row_digest(table.schema.names)
    history_digests = table.history().select(
        *columns(index_entry_columns(keys)), digest.alias("_digest")
    )
    live_digests = aggregate_live(
        history_digests, table.index(), keys, first("_digest").alias("_stored")
    )
    action = (
        when(col("_stored").isNull(), "insert")
        .when(col("_wanted").isNull(), "delete")
        .when((col("live_rows") == 1) & (col("_stored") == col("_wanted")), "unchanged")
        .otherwise("update")
    )
    joined_digests = live_digests.join(
        extract.select(*columns(keys), digest.alias("_wanted")), keys, "full"
    )
    actions = materialize(
        joined_digests.select(*columns(keys), action.alias("sync_action"))
    )
    upserts = extract.join(
        actions.filter(col("sync_action").isin("insert", "update")), keys, "left_semi"
    )
    table.commit(
        table.stage(upserts, timestamp, folder),
        deleted=table.index().join(extract, keys, "left_anti"),
    )
    return actions


def update_matching(
    table: KeyedTable,
    condition: Column,
    assignments: Mapping[str, Column],
    timestamp: int | None = None,
    folder: str | None = None,
) -> None:
    """Update the live rows that match ``condition``, preserving column types.

    Keys with conflicting live rows are left unchanged.
    """
    keys = table.keys
    column_names = table.schema.names
    updatable_cols = {name.lower() for name in column_names if name not in keys}
    if invalid_cols := [
        name for name in assignments if name.lower() not in updatable_cols
    ]:
        raise ValueError(
            f"A key column or an unknown column cannot be updated: {invalid_cols}"
        )
    row_value = comparable_row(table.schema, column_names)
    consistent_row = when(
        F.min(row_value) == F.max(row_value), first(struct(*columns(column_names)))
    )
    # Find matches on a narrow projection; if there are few, the full rows are then fetched without a shuffle.
    matched_entries = get_live_entries(
        table.history().filter(condition), table.index(), keys
    )
    rows_by_key = (
        table.fetch(matched_entries)
        .groupBy(columns(keys))
        .agg(consistent_row.alias("_row"))
    )
    rows_to_update = rows_by_key.filter(col("_row").isNotNull()).select("_row.*")
    table.commit(
        table.stage(
            rows_to_update.withColumns(dict(assignments)).to(table.schema),
            timestamp,
            folder,
        )
    )


def delete_matching(table: KeyedTable, condition: Column) -> None:
    """Delete every key that has a live row matching ``condition``."""
    table.delete(
        get_live_entries(table.history().filter(condition), table.index(), table.keys)
    )


def delete_cascading(
    parent: KeyedTable, children: Sequence[KeyedTable], keys: DataFrame
) -> None:
    """Delete keys from the parent table and cascade to child tables whose keys include the parent key.

    Child rows are deleted first, so an interrupted job leaves no orphaned rows and is safe to rerun.
    """
    keys_to_delete = materialize(keys.select(columns(parent.keys)).distinct())
    for child in children:
        child.delete(lookup(child.index(), keys_to_delete, parent.keys, how="inner"))
    parent.delete(keys_to_delete)
