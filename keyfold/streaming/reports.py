"""Streaming reports whose results don't depend on arrival order, late data, redelivery or restarts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_not_null,
    quoted_col,
    columns,
)
from keyfold.functions.dates import date_partition
from keyfold.operators.change_log import (
    ChangeLogSpec,
    find_mergeable_bursts,
    merge_bursts,
    hourly_count_contributions,
    changes_to_bursts,
    sum_by_hour,
)
from keyfold.operators.folders import repartition_for_write, count_rows_by_partition
from keyfold.operators.screening import without
from keyfold.sources.dataset import Dataset
from keyfold.sources.history import History
from keyfold.sources.scratch import materialized
from keyfold.streaming.deciding import REPLACED, for_each_latest_change
from keyfold.streaming.landing import LandingSink
from keyfold.streaming.tables import upsert_aggregate


def alert_repeated_keys(
    feed: DataFrame, keys: Sequence[str], sequence_col: str, alerts: Dataset
) -> DataStreamWriter:
    """Report duplicate keys within each batch of a feed, with their row count and min and max sequence number."""
    group_cols = ["batch_id", *keys]
    counts_df = (
        feed.filter(all_not_null(keys))
        .groupBy(columns(group_cols))
        .agg(
            count("*").alias("row_count"),
            F.min(quoted_col(sequence_col)).alias(f"first_{sequence_col}"),
            F.max(quoted_col(sequence_col)).alias(f"last_{sequence_col}"),
        )
    )
    return upsert_aggregate(counts_df.filter(col("row_count") > 1), group_cols, alerts)


def maintain_live_key_counts(
    changes: DataFrame,
    log: ChangeLogSpec,
    group_cols: Sequence[str],
    state: Dataset,
    totals: Dataset,
) -> DataStreamWriter:
    """Maintain the ``live_keys`` count and ``last_changed_at`` for each group in a change log.

    Each micro-batch increments its keys' new groups and decrements their old ones. A maximum cannot be retracted, so
    if a group loses its latest key without gaining a newer one, its timestamp is recomputed from ``state``.
    """
    # Wrap the group columns in a struct so that null behaves like any other group value, including in joins.
    group_key = struct(*columns(group_cols)).alias("group")
    changed_at = quoted_col(log.changed_at)

    def to_count_deltas(df: DataFrame, delta: int, time_alias: str) -> DataFrame:
        return df.filter(log.has_mode("update")).select(
            group_key, lit(delta).alias("live_keys"), changed_at.alias(time_alias)
        )

    def update_totals(latest_df: DataFrame, **marks: Any) -> None:
        combined_df = totals.read().select(
            group_key, "live_keys", col("last_changed_at").alias("stored")
        )
        for deltas_df in (
            to_count_deltas(latest_df, 1, "gained"),
            to_count_deltas(latest_df.select(f"{REPLACED}.*"), -1, "lost"),
        ):
            combined_df = combined_df.unionByName(deltas_df, allowMissingColumns=True)
        max_stored, max_added, max_removed = map(F.max, ("stored", "gained", "lost"))
        is_max_known = ~max_removed.eqNullSafe(max_stored) | (
            greatest(max_stored, max_added) == max_added
        )
        aggregated_df = combined_df.groupBy("group").agg(
            F.sum("live_keys").alias("live_keys"),
            when(is_max_known, greatest(max_stored, max_added)).alias("latest"),
        )
        with materialized(
            aggregated_df.filter(col("live_keys") > 0), totals.spark
        ) as updated_df:
            if not updated_df.filter(col("latest").isNull()).isEmpty():
                with_state_df = updated_df.unionByName(
                    to_count_deltas(state.read(), 0, "latest")
                )
                updated_df = with_state_df.groupBy("group").agg(
                    F.sum("live_keys"), F.max("latest")
                )
            totals.replace(
                updated_df.select("group.*", *columns(updated_df.columns[1:])).toDF(
                    *totals.schema.names
                ),
                **marks,
            )

    projected_df = changes.select(
        columns([*log.keys, log.id, log.mode, log.changed_at, *group_cols])
    )
    agg_exprs = [
        count("*").alias("live_keys"),
        F.max(changed_at).alias("last_changed_at"),
    ]
    totals.create_if_missing(
        projected_df.groupBy(columns(group_cols)).agg(*agg_exprs).schema
    )
    state.create_if_missing(projected_df.schema)
    return for_each_latest_change(projected_df, log, state, update_totals, totals)


def count_by_hour(
    changes: DataFrame,
    log: ChangeLogSpec,
    late_after: timedelta,
    seen: History,
    counts: Dataset,
) -> DataStreamWriter:
    """Maintain totals of ``hourly_count_contributions``, counting each change once in its own hour, however late."""

    def update_counts(new_df: DataFrame, **marks: Any) -> None:
        counts.replace(
            sum_by_hour(new_df.select(counts.schema.names).unionByName(counts.read())),
            **marks,
        )

    contributions_df = hourly_count_contributions(changes, log, late_after)
    counts.create_if_missing(sum_by_hour(contributions_df).schema)
    return LandingSink(contributions_df, log.id, "hour_start", seen).feeding(
        counts, update_counts
    )


def track_bursts(
    changes: DataFrame,
    log: ChangeLogSpec,
    gap: timedelta,
    seen: History,
    bursts: History,
) -> DataStreamWriter:
    """Sessionize a change log into bursts: runs of consecutive changes to a key that are at most ``gap`` apart.

    Bursts are partitioned by end date. Each micro-batch reads only the partitions its changes could affect, and
    rewrites only those in which a burst changed. A late-arriving change may merge two bursts.
    """
    burst_key = [*log.keys, "burst_start"]
    version_cols = {
        TIMESTAMP_COL: lit(None).cast("bigint"),
        PARTITION_COL: date_partition(col("burst_end")),
    }

    def update_bursts(new_changes_df: DataFrame, **marks: Any) -> None:
        new_bursts_df = changes_to_bursts(new_changes_df, log)
        first_day = new_bursts_df.agg(
            date_partition(F.min("burst_start") - lit(gap))
        ).first()[0]
        if first_day is None:
            bursts.set_marks(**marks)
            return
        recent_df = bursts.read(
            [day for day in bursts.folders if int(day) >= int(first_day)]
        )
        with (
            materialized(
                find_mergeable_bursts(recent_df, new_bursts_df, log.keys, gap),
                bursts.spark,
            ) as mergeable_df,
            materialized(
                merge_bursts(
                    new_bursts_df.unionByName(mergeable_df.drop(*version_cols)),
                    log.keys,
                    gap,
                ),
                bursts.spark,
            ) as merged_df,
        ):
            versioned_df = merged_df.withColumns(version_cols)
            affected_days = set(
                count_rows_by_partition(versioned_df.unionByName(mergeable_df))
            )
            bursts.replace(
                repartition_for_write(
                    without(
                        bursts.read(affected_days), mergeable_df, burst_key
                    ).unionByName(versioned_df)
                ),
                affected_days,
                **marks,
            )

    projected_df = log.usable(changes).select(
        columns([log.id, *log.keys, log.changed_at])
    )
    bursts.create_if_missing(changes_to_bursts(projected_df, log).schema, burst_key)
    return LandingSink(projected_df, log.id, log.changed_at, seen).feeding(
        bursts, update_bursts
    )
