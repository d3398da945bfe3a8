"""Build and update a key index: one entry per key, holding the timestamp and partition of its live version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, col, inline, lit, struct, when

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_not_null,
    columns,
    index_entry_columns,
)


def add_version_columns(
    df: DataFrame, timestamp: int | None, partition: str
) -> DataFrame:
    """Add the same timestamp and date partition to every row of a batch."""
    return df.withColumns(
        {TIMESTAMP_COL: lit(timestamp).cast("bigint"), PARTITION_COL: lit(partition)}
    )


def index_entries(versioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the index entry columns (key, timestamp and partition) from versioned rows."""
    return versioned_df.select(columns(index_entry_columns(keys)))


def remove_keys(index: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the keys in ``deletes`` from the index. Null, unknown and duplicate keys are safe to pass."""
    return index.join(deletes.select(columns(keys)).distinct(), list(keys), "left_anti")


def upsert_entries(
    index: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``entries``, which must be unique per key, into the index.

    If Spark estimates that the entries are small enough to broadcast, the index is not shuffled.
    """
    return index.join(entries, list(keys), "left_anti").unionByName(entries)


def filter_newer_entries(
    index: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``updates`` (one per key) whose key is not indexed or has a strictly older timestamp in the index."""
    stored = index.select(*columns(keys), col(TIMESTAMP_COL).alias("_stored_stamp"))
    is_newer = col("_stored_stamp").isNull() | (
        col(TIMESTAMP_COL) > col("_stored_stamp")
    )
    return (
        updates.join(stored, list(keys), "left").filter(is_newer).drop("_stored_stamp")
    )


def replay_on_index(
    index: DataFrame, updates: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply any number of batches to the index in a single pass, as if they ran in ``batch_id`` order.

    ``updates`` has one entry per key and batch, which replaces an existing entry only if its timestamp is strictly
    greater. A key in ``deletes`` has all its entries removed up to and including that batch.
    """
    last_deletes = deletes.groupBy(columns(keys)).agg(
        F.max("batch_id").alias("_deleted_by")
    )
    # Stored entries have a null batch_id, which sorts first, so ties go to them and then to the earliest batch.
    latest_entry = F.min(
        struct(_inverted_timestamp(), "batch_id", TIMESTAMP_COL, PARTITION_COL)
    )
    return (
        index.unionByName(updates, allowMissingColumns=True)
        .filter(all_not_null(keys))
        .join(last_deletes, list(keys), "left")
        .filter(col("_deleted_by").isNull() | (col("batch_id") > col("_deleted_by")))
        .groupBy(columns(keys))
        .agg(
            latest_entry[TIMESTAMP_COL].alias(TIMESTAMP_COL),
            latest_entry[PARTITION_COL].alias(PARTITION_COL),
        )
    )


def diff_indexes(
    old_index: DataFrame, new_index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the entries present in only one of the two indexes, each with its ``change_type``."""

    def select_versions(index: DataFrame, name: str) -> DataFrame:
        return index.filter(all_not_null(keys)).select(
            *columns(keys), struct(TIMESTAMP_COL, PARTITION_COL).alias(name)
        )

    def build_change_record(version: Column, change_type: Column) -> Column:
        return struct(
            version[TIMESTAMP_COL].alias(TIMESTAMP_COL),
            version[PARTITION_COL].alias(PARTITION_COL),
            change_type.alias("change_type"),
        )

    old, new = col("_old"), col("_new")
    preimage = build_change_record(
        old, when(new.isNull(), "delete").otherwise("update_before")
    )
    postimage = build_change_record(
        new, when(old.isNull(), "insert").otherwise("update_after")
    )
    return (
        select_versions(old_index, "_old")
        .join(select_versions(new_index, "_new"), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(*columns(keys), inline(array(preimage, postimage)))
        .filter(col(TIMESTAMP_COL).isNotNull())
    )


def get_latest_entries(
    history: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest entry for each key, plus any extra ``aggregates``. Ties go to the earliest partition."""
    latest_entry = F.min(struct(_inverted_timestamp(), PARTITION_COL))
    return (
        history.filter(all_not_null([*keys, TIMESTAMP_COL]))
        .groupBy(columns(keys))
        .agg(
            F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL),
            latest_entry[PARTITION_COL].alias(PARTITION_COL),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def get_latest_per_partition(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an end-of-day index: an entry for every row with the latest timestamp for its key and date partition.

    All ties are kept. Aggregating and joining back, unlike ranking in a window, lets Spark split a hot key.
    """
    entries = index_entries(history, keys).filter(all_not_null([*keys, TIMESTAMP_COL]))
    latest = entries.groupBy(columns([*keys, PARTITION_COL])).agg(
        F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL)
    )
    return entries.join(latest, index_entry_columns(keys), "left_semi")


def _inverted_timestamp() -> Column:
    """Invert the timestamp's bits to reverse its sort order, so one ``min`` can pick the latest and break ties."""
    return bitwise_not(TIMESTAMP_COL).alias("_age")
