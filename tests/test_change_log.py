"""Tests for collapsing a change log by day: edge cases, shuffle volume and key skew."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when

from keyfold.operators.change_log import ChangeLogSpec, collapse_daily_changes
from tests.support import (
    make_df,
    measure_max_task_shuffle_rows,
    rows,
    settings,
    measure_shuffle_write,
)

LOG = ChangeLogSpec(keys=["key"])
CHANGES_SCHEMA = "change_id bigint, key string, change_mode string, changed_at timestamp_ntz, level int"
NOON = datetime(2024, 3, 1, 12)
EVENING = datetime(2024, 3, 1, 23, 59, 59)
NEXT_DAY = datetime(2024, 3, 2)
NUM_ROWS = 20_000


def make_changes(spark, key_expr, num_rows=NUM_ROWS):
    # Compute the IDs so that, as with stored data, Spark cannot exploit the range's known partitioning.
    return spark.range(num_rows, numPartitions=4).select(
        (col("id") + 100).alias("change_id"),
        key_expr.cast("string").alias("key"),
        lit("update").alias("change_mode"),
        lit(str(NOON)).cast("timestamp_ntz").alias("changed_at"),
        lit(1).alias("level"),
    )


@pytest.mark.parametrize(
    "other_keys",
    [pytest.param(0, id="as_hot_keys"), pytest.param(2000, id="as_ordinary_keys")],
)
def test_drops_duplicate_and_invalid_changes(spark, other_keys):
    edge_cases = [
        (1, "a", "update", NOON, None),
        (2, "a", "Update", EVENING, 2),
        (3, "a", "DELETE", EVENING, None),
        (4, "a", "update", NEXT_DAY, 4),
        (5, "A", "update", NOON, 5),
        (5, "A", "update", NOON, None),
        (None, "A", "update", NOON, None),
        (6, "A", "update", EVENING, 6),
        (7, None, "update", NOON, 7),
        (8, "a", None, EVENING, 8),
        (9, "a", "merge", EVENING, 9),
        (10, "a", "update", None, 10),
    ]
    changes_df = make_df(spark, CHANGES_SCHEMA, *edge_cases, *edge_cases).union(
        make_changes(spark, col("id"), other_keys)
    )
    assert rows(
        collapse_daily_changes(changes_df, LOG, ["level"]).filter("change_id < 100")
    ) == [
        ("A", "20240301", "update", 6, 6, 4),
        ("a", "20240301", "delete", 3, None, 3),
        ("a", "20240302", "update", 4, 4, 1),
    ]


def test_empty_log_returns_no_rows(spark):
    assert (
        rows(collapse_daily_changes(make_df(spark, CHANGES_SCHEMA), LOG, ["level"]))
        == []
    )


def test_unskewed_changes_are_shuffled_once(spark):
    changes_df = make_changes(spark, col("id") % (NUM_ROWS // 2))
    assert (
        measure_shuffle_write(
            spark, lambda: collapse_daily_changes(changes_df, LOG, ["level"]).collect()
        ).rows
        < 1.1 * NUM_ROWS
    )


def test_hot_key_daily_changes_are_distributed_across_tasks(spark):
    changes_df = make_changes(spark, when(col("id") % 2 == 0, -1).otherwise(col("id")))
    collapsed_df = collapse_daily_changes(changes_df, LOG, ["level"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert measure_max_task_shuffle_rows(spark, collapsed_df.collect) < NUM_ROWS / 6
    assert rows(collapsed_df.filter("key = '-1'"), "change_id", "changes_folded") == [
        (NUM_ROWS + 98, NUM_ROWS // 2)
    ]
