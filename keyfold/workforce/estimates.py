"""Approximate statistics for table sizing and tuning, and sampling for test data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyfold.functions.columns import all_not_null, parse_key_columns
from keyfold.operators.sketches import (
    estimate_folder_keys,
    estimate_hot_keys,
    estimate_quantiles,
)
from keyfold.operators.snapshot import flag_live
from keyfold.plans.downstream import build_key_filter, probe_key_filter
from keyfold.plans.retention import copy_sample
from keyfold.workforce.tables import (
    BADGE_LOG,
    KEYS,
    attach_stored_table,
    new_dataset,
    new_table,
    read,
)


def approx_keys_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-partition and cumulative distinct timecard key counts, to size the index as it grows."""
    return estimate_folder_keys(
        read(spark, data_dir, "timecard_history"), parse_key_columns(KEYS["timecard"])
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay percentiles for badge changes, to tune how long a batch waits for late data."""
    changes = read(spark, data_dir, "badge_changes").filter(
        col("changed_at").isNotNull()
    )
    delays = changes.withColumns(
        {
            "change_date": col("changed_at").cast("date"),
            "delay_ms": BADGE_LOG.delay_millis(),
        }
    )
    return estimate_quantiles(
        delays,
        "change_date",
        "delay_ms",
        {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99},
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Detect hot keys in the badge change log that could skew an upsert."""
    return estimate_hot_keys(
        read(spark, data_dir, "badge_changes"), "badge_code", min_share
    )


def approx_key_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming timecard keys as definitely new or possible updates, using a persisted filter of index keys."""
    keys = parse_key_columns(KEYS["timecard"])
    key_filter = new_dataset(spark, "key-filter")
    build_key_filter(read(spark, data_dir, "timecard_index"), keys, key_filter)
    incoming_keys = (
        read(spark, data_dir, "timecard_feed")
        .select(keys)
        .filter(all_not_null(keys))
        .distinct()
    )
    return probe_key_filter(incoming_keys, key_filter)


def sample_table_by_key(
    spark: SparkSession, data_dir: str, chance: float = 0.1
) -> DataFrame:
    """Sample the employee table by key into a consistent test copy and return its history with an ``is_live`` flag."""
    sample = copy_sample(
        attach_stored_table(spark, data_dir, "employee"),
        new_table(spark, "employee"),
        chance,
    )
    return flag_live(sample.history(), sample.index(), sample.keys)
