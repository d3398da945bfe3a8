"""Tests for daily as-of joins: edge cases, shuffle volume and key skew."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, when

from keyfold.functions.columns import TIMESTAMP_COL
from keyfold.functions.dates import MILLIS_PER_DAY as DAY
from keyfold.operators.versions import join_as_of_day
from tests.support import (
    LARGE_TABLE_SETTINGS,
    make_df,
    measure_max_task_shuffle_rows,
    rows,
    settings,
    measure_shuffle_write,
)

HISTORY_SCHEMA = f"key bigint, {TIMESTAMP_COL} bigint, grade int, salary int"
NUM_ROWS = 20_000


def run_as_of_join(timecards_df, history_df):
    return join_as_of_day(timecards_df, history_df, ["key"], "day", ["grade", "salary"])


def make_timecards(spark, key_expr, num_rows=NUM_ROWS):
    day = date_from_unix_date((col("id") % 101).cast("int"))
    return spark.range(100, 100 + num_rows, numPartitions=4).select(
        key_expr.alias("key"), day.alias("day")
    )


def make_history(spark, key_expr):
    return spark.range(100, 100 + NUM_ROWS, numPartitions=4).select(
        key_expr.alias("key"),
        (col("id") * 400_000).alias(TIMESTAMP_COL),
        lit(1).alias("grade"),
        col("id").alias("salary"),
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
@pytest.mark.parametrize(
    "other_keys",
    [pytest.param(0, id="as_hot_keys"), pytest.param(2000, id="as_ordinary_keys")],
)
def test_preserves_all_rows_and_joins_latest_version_as_of_end_of_day(
    spark, other_keys, key_type
):
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        (1, DAY, 9, 90),
        (1, 2 * DAY - 1, 2, None),
        (1, 2 * DAY - 1, 1, 20),
        (1, 2 * DAY, None, 30),
        (1, 2 * DAY, None, 30),
        (1, None, 7, 70),
        (None, 0, 8, 80),
        (3, -1, None, None),
    )
    expected = [
        (None, date(1970, 1, 2), None, None, None),
        (1, None, None, None, None),
        (1, date(1970, 1, 1), None, None, None),
        (1, date(1970, 1, 2), 2 * DAY - 1, 2, 20),
        (1, date(1970, 1, 2), 2 * DAY - 1, 2, 20),
        (1, date(1970, 1, 3), 2 * DAY, None, 30),
        (1, date(2024, 1, 1), 2 * DAY, None, 30),
        (2, date(1970, 1, 2), None, None, None),
        (3, date(1969, 12, 31), -1, None, None),
    ]
    timecards_df = make_df(
        spark, f"key {key_type}, day date", *(row[:2] for row in expected)
    )
    result_df = run_as_of_join(
        timecards_df.union(make_timecards(spark, col("id").cast(key_type), other_keys)),
        history_df,
    )
    assert result_df.dtypes[:2] == timecards_df.dtypes
    assert rows(result_df.filter("key IS NULL OR key < 100")) == expected


def test_handles_empty_input_on_either_side(spark):
    assert (
        rows(
            run_as_of_join(
                make_timecards(spark, col("id"), 0), make_history(spark, col("id"))
            )
        )
        == []
    )
    assert (
        rows(
            run_as_of_join(
                make_timecards(spark, col("id"), 500), make_df(spark, HISTORY_SCHEMA)
            ),
            "version_stamp",
        )
        == [(None,)] * 500
    )


def test_unskewed_join_shuffles_timecards_once_and_history_twice(spark):
    timecards_df = make_timecards(spark, col("id") % 5000)
    history_df = make_history(spark, col("id") % 5000)
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            measure_shuffle_write(
                spark, lambda: run_as_of_join(timecards_df, history_df).collect()
            ).rows
            < 3.1 * NUM_ROWS
        )


@pytest.mark.parametrize("hot_side", ["cards", "history"])
def test_hot_key_is_distributed_across_tasks(spark, hot_side):
    key_exprs = {"cards": col("id"), "history": col("id")}
    key_exprs[hot_side] = when(col("id") % 2 == 0, 100).otherwise(col("id"))
    result_df = run_as_of_join(
        make_timecards(spark, key_exprs["cards"]),
        make_history(spark, key_exprs["history"]),
    )
    with settings(
        spark,
        {
            **LARGE_TABLE_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert measure_max_task_shuffle_rows(spark, result_df.collect) < NUM_ROWS / 3
