"""Tests that approximate results match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from keyfold.operators.sketches import estimate_hot_keys
from keyfold.workforce import estimates, sql
from tests.support import query_warehouse_rows, assert_same_as_sql, rows


def test_distinct_key_counts_per_partition_are_within_five_percent(spark, any_dir):
    query = f"""
        SELECT partition_date_folder, list(to_json(row({sql.TIMECARD_KEY}))::VARCHAR)
        FROM timecard_history WHERE {sql.HAS_TIMECARD_KEY} GROUP BY 1 ORDER BY 1"""
    expected, cumulative_keys = [], set()
    for partition, keys in query_warehouse_rows(any_dir, query):
        cumulative_keys |= set(keys)
        counts = [
            pytest.approx(len(distinct_keys), rel=0.05, abs=3)
            for distinct_keys in (set(keys), cumulative_keys)
        ]
        expected.append((partition, len(keys), *counts))
    assert rows(estimates.approx_keys_per_folder(spark, any_dir)) == expected


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    query = """
        SELECT changed_at::DATE, list_sort(list(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000)::BIGINT))
        FROM badge_changes WHERE changed_at IS NOT NULL GROUP BY 1"""
    delays_by_day = dict(query_warehouse_rows(any_dir, query))
    actual = rows(estimates.approx_arrival_delay(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(
        (day, len(delays)) for day, delays in delays_by_day.items()
    )
    for day, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in delays_by_day[day]
            assert (
                bisect_left(delays_by_day[day], estimate)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(delays_by_day[day], estimate)
                >= (probability - 0.005) * count - 1
            )


def test_hot_keys_include_all_frequent_badges_and_exclude_rare_badges(spark, any_dir):
    query = "SELECT badge_code, count(*) FROM badge_changes WHERE badge_code IS NOT NULL GROUP BY 1"
    exact_counts = dict(query_warehouse_rows(any_dir, query))
    total = sum(exact_counts.values())
    estimated_counts = dict(rows(estimates.approx_hot_keys(spark, any_dir)))
    assert {
        code for code, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for code, estimate in estimated_counts.items():
        assert exact_counts[code] >= 0.003 * total
        assert abs(estimate - exact_counts[code]) <= math.ceil(0.001 * total)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    key_expr = (
        when(id_col % 200 == 0, -1)
        .when(id_col % 400 == 1, -2)
        .when(id_col >= 200_000, -3)
        .otherwise(id_col)
    )
    hot_keys_df = estimate_hot_keys(
        spark.range(300_000, numPartitions=3).select(key_expr.alias("key")),
        "key",
        min_share=0.005,
    )
    assert rows(hot_keys_df) == [
        (-3, pytest.approx(99_250, abs=150)),
        (-1, pytest.approx(1_500, abs=150)),
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, any_dir):
    query = f"""
        SELECT {sql.TIMECARD_KEY}, event_timestamp IS NOT NULL
        FROM (SELECT DISTINCT {sql.TIMECARD_KEY} FROM timecard_feed WHERE {sql.HAS_TIMECARD_KEY})
        LEFT JOIN timecard_index USING ({sql.TIMECARD_KEY})"""
    is_indexed = {row[:3]: row[3] for row in query_warehouse_rows(any_dir, query)}
    actual = rows(estimates.approx_key_membership(spark, any_dir))
    assert [row[:3] for row in actual] == sorted(is_indexed)
    assert all(row[3] for row in actual if is_indexed[row[:3]])
    false_positive_flags = [row[3] for row in actual if not is_indexed[row[:3]]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_sample_is_deterministic_and_keeps_all_rows_for_about_ten_percent_of_keys(
    spark, any_dir
):
    sampled_ids = [
        emp_id
        for (emp_id,) in rows(
            estimates.sample_table_by_key(spark, any_dir).select("emp_id").distinct()
        )
    ]
    [(num_keys,)] = query_warehouse_rows(
        any_dir, "SELECT count(DISTINCT emp_id) FROM employee_history"
    )
    assert abs(len(sampled_ids) - 0.1 * num_keys) <= 1.5 * math.sqrt(num_keys) + 1
    query = f"""
        SELECT h.*, i.emp_id IS NOT NULL AS is_live
        FROM employee_history h LEFT JOIN employee_index i USING (emp_id, {sql.VERSION_COLUMNS})
        WHERE list_contains({sampled_ids}, h.emp_id)"""
    assert_same_as_sql(estimates.sample_table_by_key(spark, any_dir), any_dir, query)


def test_hot_key_estimation_supports_small_min_share(spark):
    keys_df = spark.range(100_000).select(
        when(col("id") % 500 == 0, -1).otherwise(col("id")).alias("key")
    )
    assert rows(estimate_hot_keys(keys_df, "key", min_share=0.001), "key") == [(-1,)]
