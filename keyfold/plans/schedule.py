"""Schedules of pending batches and their outcomes.

A *schedule* has one row per batch: its ``batch_id``, which increases in arrival order, its case-insensitive
``batch_mode``, and the timestamp and partition to assign to it. A *feed* holds the rows of many batches, each tagged
with its ``batch_id``. Only the schedule and a few counts per batch are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from keyfold.errors import BatchRefused
from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, columns
from keyfold.operators.checks import KeyCounts, count_keys
from keyfold.operators.skew import lookup

log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """A scheduled batch, with its lowercase mode and key counts."""

    batch_id: int
    mode: str
    stamp: int
    folder: str
    counts: KeyCounts


class BatchOutcome(NamedTuple):
    """A batch's result: ``accepted``, ``seen_before`` (already applied), ``empty``, ``skipped`` or a rejection code."""

    batch: Batch
    verdict: str
    message: str = ""


def filter_by_mode(schedule: DataFrame, mode: str) -> DataFrame:
    """Return the scheduled batches with the given mode."""
    return schedule.filter(lower("batch_mode") == mode)


def stamp_feed(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Filter a feed to the scheduled batches and add each batch's timestamp and partition."""
    return lookup(
        feed,
        schedule.select("batch_id", TIMESTAMP_COL, PARTITION_COL),
        ["batch_id"],
        how="inner",
    )


def read_schedule(
    schedule: DataFrame,
    feeds: Mapping[str, DataFrame],
    keys: Sequence[str],
    known_counts: Mapping[int, KeyCounts] = {},
) -> list[Batch]:
    """Return batches in arrival order. One job counts keys in each mode's feed for those not in ``known_counts``."""
    scheduled = sorted(
        schedule.select(
            "batch_id", "batch_mode", TIMESTAMP_COL, PARTITION_COL
        ).collect()
    )
    uncounted = [row for row in scheduled if row.batch_id not in known_counts]
    pending_feeds = [
        feed.filter(
            col("batch_id").isin(
                [row.batch_id for row in uncounted if row.batch_mode.lower() == mode]
            )
        )
        for mode, feed in feeds.items()
    ]
    all_keys = reduce(
        DataFrame.unionByName,
        (rows.select("batch_id", *columns(keys)) for rows in pending_feeds),
    )
    counts = {
        row.batch_id: KeyCounts(*row[1:])
        for row in count_keys(all_keys, keys, per=["batch_id"]).collect()
    }
    return [
        Batch(
            batch_id,
            mode.lower(),
            timestamp,
            partition,
            known_counts.get(batch_id) or counts.get(batch_id, KeyCounts()),
        )
        for batch_id, mode, timestamp, partition in scheduled
    ]


def try_apply_batch(
    batch: Batch, handlers: Mapping[str, Callable[[Batch], None]]
) -> BatchOutcome:
    """Run the handler for a batch's mode, if one exists and the batch has rows. Rejections are logged, not raised."""
    if batch.mode not in handlers:
        return BatchOutcome(batch, "skipped")
    if not batch.counts.row_count:
        return BatchOutcome(batch, "empty")
    try:
        handlers[batch.mode](batch)
    except BatchRefused as exc:
        log.warning("Batch %s was refused: %s", batch.batch_id, exc)
        return BatchOutcome(batch, exc.verdict, str(exc))
    return BatchOutcome(batch, "accepted")


def is_accepted(outcomes: Sequence[BatchOutcome], mode: str) -> Column:
    """Return a predicate matching the schedule or feed rows of accepted batches with the given mode."""
    batches = [outcome.batch for outcome in outcomes if outcome.verdict == "accepted"]
    return col("batch_id").isin(
        [batch.batch_id for batch in batches if batch.mode == mode]
    )
