"""Tests for key column parsing, date helpers and row digests."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from keyfold import KeyfoldError
from keyfold.functions.columns import parse_key_columns, row_digest
from keyfold.functions.dates import (
    date_partition,
    epoch_seconds,
    timestamp_to_partition,
    hour_start,
    is_date_partition,
)
from keyfold.sources.scratch import scratch_path
from tests.support import make_df, rows


@pytest.mark.parametrize("keys", ["", "id,", "id, ID", []])
def test_rejects_empty_or_duplicate_key_columns(keys):
    with pytest.raises(ValueError, match="A key needs"):
        parse_key_columns(keys)


def test_timestamp_maps_to_utc_date_partition():
    assert [
        timestamp_to_partition(timestamp) for timestamp in (-1, 0, 1711929599999)
    ] == ["19691231", "19700101", "20240331"]


def test_date_partition_requires_exactly_eight_ascii_digits(spark):
    names = [
        "20240101",
        "2024010",
        "202401011",
        "20240101\n",
        "20240101_1",
        "２0240101",
        "",
    ]
    assert rows(
        make_df(spark, "name string", *zip(names)).filter(
            is_date_partition(col("name"))
        )
    ) == [("20240101",)]


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 3, 10, 2, 30, 5, 999_999), datetime(1969, 12, 31, 23, 59, 59, 500)],
)
def test_timestamp_ntz_helpers_ignore_dst_and_round_down(spark, moment):
    timestamp_col = col("at")
    result_df = make_df(spark, "at timestamp_ntz", (moment,)).select(
        date_partition(timestamp_col),
        hour_start(timestamp_col),
        epoch_seconds(timestamp_col),
    )
    expected_hour = moment.replace(minute=0, second=0, microsecond=0)
    assert rows(result_df) == [
        (
            f"{moment:%Y%m%d}",
            expected_hour,
            (moment - datetime(1970, 1, 1)).total_seconds() // 1,
        )
    ]


def test_row_digest_distinguishes_null_positions(spark):
    strings = [None, "", "null", "a"]
    arrays = [None, [], [None], [""], ["a"], [None, "a"], ["a", None]]
    records = [
        (first, second, items)
        for first in strings
        for second in strings
        for items in arrays
    ]
    df = make_df(
        spark, "first string, second string, items array<string>", *records, *records
    )
    assert df.select(row_digest(df.columns)).distinct().count() == len(records)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(KeyfoldError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "step")
