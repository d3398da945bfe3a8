"""Deduplicate and aggregate a row-level change log (CDC) of updates and deletes for use in a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    floor,
    lag,
    lit,
    lower,
    max_by,
    struct,
)

from keyfold.functions.columns import (
    PARTITION_COL,
    all_of,
    all_not_null,
    quoted_col,
    columns,
)
from keyfold.functions.dates import (
    date_partition,
    epoch_seconds,
    hour_start,
    millis_between,
)
from keyfold.operators.skew import has_hot_key, lookup

HOURLY_COUNTS = ("changes", "upserts", "deletes", "unusable", "late_changes")


@dataclass(frozen=True)
class ChangeLogSpec:
    """Column mapping for a change log. Timestamps are timezone-naive; rows sharing an ``id`` are exact duplicates."""

    keys: Sequence[str]
    id: str = "change_id"
    mode: str = "change_mode"
    changed_at: str = "changed_at"
    received_at: str = "received_at"

    def has_mode(self, *modes: str) -> Column:
        """Return whether a change has a non-null key and event time, and a lowercased mode that is in ``modes``."""
        return all_not_null([*self.keys, self.changed_at, self.mode]) & lower(
            quoted_col(self.mode)
        ).isin(*modes)

    def usable(self, changes: DataFrame) -> DataFrame:
        """Return the valid updates and deletes that can be applied to a table."""
        return changes.filter(self.has_mode("update", "delete"))

    def position(self) -> Column:
        """Return the sort key for changes: event time, then ID as a tiebreaker, regardless of arrival time."""
        return struct(*columns([self.changed_at, self.id]))

    def delay_millis(self) -> Column:
        """Return the milliseconds from event time to arrival time, which can be negative due to clock skew."""
        return millis_between(quoted_col(self.changed_at), quoted_col(self.received_at))


def get_latest_changes(
    changes: DataFrame,
    spec: ChangeLogSpec,
    per: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest change by key and ``per``. Map-side aggregation reduces a hot key to one row per task."""
    group_cols = [*spec.keys, *per]
    payload = struct(
        *columns(name for name in changes.columns if name not in group_cols)
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest = changes.groupBy(columns(group_cols)).agg(
        max_by(payload, spec.position()).alias("_last"), *extra_aggs
    )
    return latest.select(*columns(group_cols), "_last.*", *aggregates)


def collapse_daily_changes(
    changes: DataFrame, spec: ChangeLogSpec, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change per key and day, with its date partition, ``batch_mode`` and ``changes_folded`` count.

    Deduplication and aggregation share one shuffle by key and day. Skewed groups that are too large for one task are
    instead deduplicated across the cluster and partially aggregated in each task before the final merge.
    """
    group_cols = [*spec.keys, "_day"]
    payload_cols = [spec.id, spec.mode, spec.changed_at, *value_cols]
    valid_changes = spec.usable(changes).select(columns([*spec.keys, *payload_cols]))
    with_day = valid_changes.withColumn(
        "_day", quoted_col(spec.changed_at).cast("date")
    )
    is_hot = has_hot_key(with_day.select(columns(group_cols)))
    # Duplicates are adjacent in this order. The aggregation reuses the sort, whereas distinct() would add hash tables.
    dedup_window = Window.partitionBy(columns(group_cols)).orderBy(
        columns(payload_cols)
    )
    is_duplicate = all_of(
        col.eqNullSafe(lag(col).over(dedup_window)) for col in columns(payload_cols)
    )
    flagged = with_day.filter(~is_hot).withColumn("_is_copy", is_duplicate)
    regular_latest, hot_latest = (
        get_latest_changes(deduplicated, spec, ["_day"], changes_folded=count("*"))
        for deduplicated in (
            flagged.filter(~F.col("_is_copy")).drop("_is_copy"),
            with_day.filter(is_hot).distinct(),
        )
    )
    return regular_latest.unionByName(hot_latest).select(
        *columns(spec.keys),
        date_partition(F.col("_day")).alias(PARTITION_COL),
        lower(quoted_col(spec.mode)).alias("batch_mode"),
        *columns([spec.id, *value_cols, "changes_folded"]),
    )


def hourly_count_contributions(
    changes: DataFrame, spec: ChangeLogSpec, late_threshold: timedelta
) -> DataFrame:
    """Return the ID, ``hour_start`` and a 0/1 contribution to each hourly count for every change with an event time.

    ``changes`` is split into ``upserts``, ``deletes`` and ``unusable``; a change in any category can also be late.
    """
    conditions = [
        lit(True),
        spec.has_mode("update"),
        spec.has_mode("delete"),
        ~spec.has_mode("update", "delete"),
        (
            quoted_col(spec.received_at)
            > quoted_col(spec.changed_at) + lit(late_threshold)
        ).eqNullSafe(True),
    ]
    return changes.filter(quoted_col(spec.changed_at).isNotNull()).select(
        quoted_col(spec.id),
        hour_start(quoted_col(spec.changed_at)).alias("hour_start"),
        *(
            condition.cast("int").alias(name)
            for name, condition in zip(HOURLY_COUNTS, conditions, strict=True)
        ),
    )


def sum_by_hour(contributions: DataFrame) -> DataFrame:
    """Sum the output of ``hourly_count_contributions``, or partial sums of it, by hour."""
    return contributions.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in HOURLY_COUNTS)
    )


def changes_to_bursts(changes: DataFrame, spec: ChangeLogSpec) -> DataFrame:
    """Convert each change to a single-change burst for use with ``merge_bursts``."""
    return changes.select(
        *columns(spec.keys),
        quoted_col(spec.changed_at).alias("burst_start"),
        quoted_col(spec.changed_at).alias("burst_end"),
        lit(1).cast("bigint").alias("changes"),
        quoted_col(spec.id).alias("last_change_id"),
    )


def find_mergeable_bursts(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return the existing bursts within ``gap`` of the time range spanned by the same key's ``incoming`` bursts."""
    bounds = incoming.groupBy(columns(keys)).agg(
        (F.min("burst_start") - lit(gap)).alias("_from"),
        (F.max("burst_end") + lit(gap)).alias("_to"),
    )
    overlaps_bounds = (F.col("burst_end") >= F.col("_from")) & (
        F.col("burst_start") <= F.col("_to")
    )
    return (
        lookup(existing, bounds, keys, "inner")
        .filter(overlaps_bounds)
        .drop("_from", "_to")
    )


def merge_bursts(bursts: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's bursts that overlap or are at most ``gap`` apart (sessionization).

    Bursts starting in the same time bucket of width ``gap`` always merge, so they are pre-aggregated. The window then
    processes at most one row per key and bucket, regardless of how many changes a hot key has.
    """
    if gap < timedelta(seconds=1):
        raise ValueError("The gap between bursts must be at least a second")
    merge_aggs = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("changes").alias("changes"),
        F.max(struct("burst_end", "last_change_id"))["last_change_id"].alias(
            "last_change_id"
        ),
    ]
    time_bucket = floor(epoch_seconds(F.col("burst_start")) / int(gap.total_seconds()))
    key_window = Window.partitionBy(columns(keys)).orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy(*columns(keys), time_bucket.alias("_stretch"))
        .agg(*merge_aggs)
        .withColumn("_after_pause", F.col("burst_start") > max_previous_end + lit(gap))
        .withColumn("_burst", count_if("_after_pause").over(key_window))
        .groupBy(*columns(keys), "_burst")
        .agg(*merge_aggs)
        .drop("_burst")
    )
