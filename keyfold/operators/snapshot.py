"""Read table snapshots. A history row is live if an index entry matches its key, timestamp and partition.

The join key includes all three parts of an entry, so the versions of a hot key are spread across many tasks, and
Spark's skew handling splits the history side further if a single version has a very large number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_not_null,
    quoted_col,
    columns,
    index_entry_columns,
    max_aggregates,
)
from keyfold.operators.screening import without
from keyfold.operators.skew import fits_broadcast


def live_rows(history: DataFrame, index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the history rows referenced by the index, including duplicates, with all their columns."""
    return history.join(index, index_entry_columns(keys), "left_semi").select(
        columns(history.columns)
    )


def get_live_entries(
    history: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the index entries that reference at least one history row."""
    return live_rows(
        history.select(columns(index_entry_columns(keys))).distinct(), index, keys
    )


def get_stale_versions(
    history: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each (key, timestamp, partition) in the history but not in the index, with its ``stale_rows`` count.

    No data columns are read.
    """
    versions = history.groupBy(columns(index_entry_columns(keys))).agg(
        count("*").alias("stale_rows")
    )
    return versions.join(index, index_entry_columns(keys), "left_anti")


def exclude_stale_versions(
    history: DataFrame, stale_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the live rows by anti-joining the result of ``get_stale_versions``.

    If there are few stale versions, almost no rows are shuffled.
    """
    return without(
        history.filter(all_not_null(index_entry_columns(keys))),
        stale_versions,
        index_entry_columns(keys),
    )


def flag_live(history: DataFrame, index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``is_live`` flag to every history row, indicating whether the index references it."""
    entries = index.select(
        *columns(index_entry_columns(keys)), lit(True).alias("is_live")
    )
    flagged = history.join(entries, index_entry_columns(keys), "left")
    return flagged.select(
        *columns(history.columns), col("is_live").isNotNull().alias("is_live")
    )


def aggregate_live(
    history: DataFrame, index: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per live key with its index entry, its ``live_rows`` count and ``aggregates`` over those rows.

    Aggregating per version before the join combines duplicates on the map side, and the join reuses that shuffle.
    """
    versions = history.groupBy(columns(index_entry_columns(keys))).agg(
        count("*").alias("live_rows"), *aggregates
    )
    return live_rows(versions, index, keys)


def get_current_values(
    history: DataFrame, index: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per live key, taking each column's maximum non-null value if the key has multiple live rows."""
    return aggregate_live(history, index, keys, *max_aggregates(values)).select(
        columns([*keys, *values])
    )


def get_timestamps_as_of(
    history: DataFrame, keys: Sequence[str], as_of: int
) -> DataFrame:
    """Return each key's latest timestamp at or before ``as_of``."""
    history_as_of = history.filter(all_not_null(keys) & (col(TIMESTAMP_COL) <= as_of))
    return history_as_of.groupBy(columns(keys)).agg(
        F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL)
    )


def get_rows_as_of(history: DataFrame, keys: Sequence[str], as_of: int) -> DataFrame:
    """Return the deduplicated rows of each key's latest version at or before ``as_of``.

    Deletes have no timestamp, so they are not reflected in the result.
    """
    history_as_of = history.filter(col(TIMESTAMP_COL) <= as_of).drop(PARTITION_COL)
    latest = history_as_of.join(
        get_timestamps_as_of(history, keys, as_of), [*keys, TIMESTAMP_COL], "left_semi"
    )
    # Deduplicate on a struct to force a new shuffle; a plain distinct would pin the join's partitioning and its skew.
    return (
        latest.select(struct(*columns(history_as_of.columns)).alias("row"))
        .distinct()
        .select("row.*")
    )


def look_up_keys(
    keys_df: DataFrame,
    history: DataFrame,
    index: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Enrich ``keys_df``, which has one row per key, with each key's state in the table.

    ``key_state`` is ``live``, ``dangling`` (an index entry without its row), ``history_only`` (rows without an index
    entry) or ``unknown``. It is followed by the index entry, the live ``values`` and the ``history_rows`` count.
    """
    if fits_broadcast(keys_df):
        history = history.join(keys_df, list(keys), "left_semi")
    by_version = history.groupBy(columns(index_entry_columns(keys)))
    versions = by_version.agg(count("*").alias("history_rows"), *max_aggregates(values))
    history_summary = (
        flag_live(versions, index, keys)
        .groupBy(columns(keys))
        .agg(
            F.sum("history_rows").alias("history_rows"),
            F.max("is_live").alias("is_live"),
            *(
                F.max(when(col("is_live"), quoted_col(name))).alias(name)
                for name in values
            ),
        )
    )
    key_state = (
        when(col("is_live"), "live")
        .when(col(TIMESTAMP_COL).isNotNull(), "dangling")
        .when(col("history_rows").isNotNull(), "history_only")
        .otherwise("unknown")
    )
    enriched = keys_df.join(history_summary, list(keys), "left").join(
        index, list(keys), "left"
    )
    return enriched.select(
        *columns(keys_df.columns),
        key_state.alias("key_state"),
        *columns([TIMESTAMP_COL, PARTITION_COL, *values]),
        coalesce("history_rows", lit(0)).alias("history_rows"),
    )
