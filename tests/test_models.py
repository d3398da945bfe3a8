"""Test model accuracy on held-out outcomes and model behavior on sparse data."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, log

from keyfold.functions.columns import TIMESTAMP_COL
from keyfold.functions.dates import MILLIS_PER_DAY
from keyfold.models.batch_anomalies import score_batches
from keyfold.models.expected_value import estimate_amounts
from keyfold.models.rewrite_risk import predict_rewrites
from keyfold.models.volume_forecast import forecast_week
from keyfold.workforce import predictions, sql
from keyfold.workforce.predictions import (
    ANOMALY_THRESHOLD,
    FORECAST_START,
    REWRITE_CUTOFF,
)
from keyfold.workforce.tables import LOAD_STAMP, read
from tests.support import query_warehouse_rows, make_df, rows

WEEK = timedelta(weeks=1)


def mean_squared_error(predicted, actual):
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def area_under_roc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels]) / 2 + 0.5)


def test_rewrite_risk_beats_constant_baseline_and_matches_version_count_auc(
    spark, any_dir, sample_dir
):
    query = f"""
        SELECT emp_id, count(*) FILTER (event_timestamp < {REWRITE_CUTOFF}) AS prior_versions,
            bool_or(event_timestamp >= {REWRITE_CUTOFF} AND event_timestamp < {LOAD_STAMP})
        FROM {sql.EMPLOYEE_VERSIONS} GROUP BY 1 HAVING prior_versions > 0 ORDER BY 1"""
    expected = query_warehouse_rows(any_dir, query)
    scored = rows(predictions.rewrite_risk_model(spark, any_dir))
    assert [row[:2] for row in scored] == [row[:2] for row in expected]
    probabilities = [row[2] for row in scored]
    assert all(0 <= probability <= 1 for probability in probabilities)
    if any_dir == sample_dir:
        _, version_counts, labels = zip(*expected, strict=True)
        assert mean_squared_error(probabilities, labels) <= 0.95 * np.var(labels)
        assert (
            area_under_roc(probabilities, labels)
            >= area_under_roc(version_counts, labels) - 0.05
        )


def test_rewrite_risk_ignores_data_after_cutoff(spark, odd_dir):
    history_df = read(spark, odd_dir, "employee_history")
    with_future_data, without_future_data = (
        dict(
            rows(
                predict_rewrites(input_df, ["emp_id"], REWRITE_CUTOFF, LOAD_STAMP).drop(
                    "prior_versions"
                )
            )
        )
        for input_df in (
            history_df,
            history_df.filter(col(TIMESTAMP_COL) < REWRITE_CUTOFF),
        )
    )
    assert with_future_data == pytest.approx(without_future_data)


def test_rewrite_risk_trains_on_full_two_year_history(spark):
    ages = [(1, age) for age in range(430, 730)] + [(key, 729) for key in range(2, 50)]
    history_df = make_df(
        spark,
        f"key bigint, {TIMESTAMP_COL} bigint",
        *((key, -age * MILLIS_PER_DAY) for key, age in ages),
    )
    probabilities = dict(
        rows(
            predict_rewrites(history_df, ["key"], 0, 30 * MILLIS_PER_DAY).drop(
                "prior_versions"
            )
        )
    )
    assert probabilities[1] > 0.9 and probabilities[2] < 0.05


def test_salary_estimates_halve_median_baseline_error(spark, any_dir, sample_dir):
    estimated = rows(predictions.salary_estimate_model(spark, any_dir))
    assert [row[:2] for row in estimated] == query_warehouse_rows(
        any_dir, "SELECT emp_id, salary FROM employee_extract ORDER BY 1"
    )
    assert all(0 < estimate < math.inf for _, _, estimate in estimated)
    if any_dir == sample_dir:
        salaries, estimates = np.array(
            [row[1:] for row in estimated if row[1] and row[1] > 0], float
        ).T
        assert (
            np.median(abs(estimates / salaries - 1))
            <= np.median(abs(np.median(salaries) / salaries - 1)) / 2
        )


def compute_estimates(spark, *records):
    amounts_df = make_df(spark, "id bigint, grade int, amount double", *records)
    return dict(
        rows(
            estimate_amounts(amounts_df, ["id"], "amount", [col("grade")], "estimate"),
            "id",
            "estimate",
        )
    )


def test_outlier_does_not_affect_own_estimate_and_barely_affects_others(spark):
    other_rows = [(id, id % 2 or None, 100.0 * (1 + id % 2)) for id in range(1, 200)]
    baseline, with_outlier = (
        compute_estimates(spark, (0, None, amount), *other_rows)
        for amount in (100.0, 10_000.0)
    )
    assert with_outlier[0] == baseline[0] == pytest.approx(100, rel=0.05)
    assert with_outlier == pytest.approx(baseline, rel=0.05)


def test_estimate_is_null_only_when_no_other_valid_amount_exists(spark):
    estimates = compute_estimates(
        spark,
        (0, 1, 50.0),
        *((id, 2, [None, 0.0, -1.0][id % 3]) for id in range(1, 30)),
    )
    assert estimates == {
        0: None,
        **dict.fromkeys(range(1, 30), pytest.approx(50, rel=0.01)),
    }


def test_volume_forecast_beats_seasonal_naive_baseline(spark, any_dir, sample_dir):
    query = """
        SELECT site_code, date_trunc('hour', changed_at), count(DISTINCT change_id) FROM badge_changes
        WHERE site_code IS NOT NULL AND changed_at IS NOT NULL GROUP BY 1, 2"""
    counts = {row[:2]: row[2] for row in query_warehouse_rows(any_dir, query)}
    start = datetime.combine(FORECAST_START, datetime.min.time())
    sites = sorted({site for site, hour in counts if hour < start})
    site_hours = [
        (site, start + timedelta(hours=hours)) for site in sites for hours in range(168)
    ]

    forecast = rows(predictions.ingest_volume_forecast(spark, any_dir))
    assert [row[:3] for row in forecast] == [
        (*site_hour, counts.get(site_hour, 0)) for site_hour in site_hours
    ]
    assert all(0 <= row[3] < math.inf for row in forecast)
    if any_dir == sample_dir:
        _, _, actual, predicted = zip(*forecast, strict=True)
        last_week_counts = [
            counts.get((site, hour - WEEK), 0) for site, hour in site_hours
        ]
        assert mean_squared_error(predicted, actual) <= 0.9 * mean_squared_error(
            last_week_counts, actual
        )


def test_forecast_excludes_target_week_from_training(spark):
    monday = datetime(2024, 4, 1, 9)
    timestamps = (
        [monday - 2 * WEEK] * 4
        + [monday - WEEK] * 4
        + [monday] * 50
        + [monday + timedelta(days=1)] * 50
    )
    events_df = make_df(
        spark, "id bigint, at timestamp_ntz", *enumerate(timestamps)
    ).withColumn("site", lit("a"))
    forecast_df = forecast_week(events_df, "site", "id", "at", date(2024, 4, 1)).filter(
        "forecast > 0.01"
    )
    assert rows(forecast_df) == [("a", monday, 50, pytest.approx(4))]


def test_forecast_trains_on_full_two_year_history(spark):
    monday = datetime(2024, 4, 1, 9)
    timestamps = [monday - weeks * WEEK for weeks in range(53, 105)]
    events_df = make_df(
        spark, "id bigint, at timestamp_ntz", *enumerate(timestamps)
    ).withColumn("site", lit("a"))
    forecast_df = forecast_week(events_df, "site", "id", "at", date(2024, 4, 1)).filter(
        "forecast > 0.01"
    )
    assert rows(forecast_df) == [("a", monday, 0, pytest.approx(0.5))]


def test_flags_batches_with_a_few_outliers_or_duplicate_keys(spark):
    def make_batch(name, outliers=0, duplicates=0):
        rng = random.Random(name)
        amounts = [
            rng.lognormvariate(11, 0.5) * (100 if id < outliers else 1)
            for id in range(500)
        ]
        return [
            (name, max(id, duplicates), amount) for id, amount in enumerate(amounts)
        ]

    schema = "batch string, id bigint, amount double"
    history_df = make_df(
        spark,
        schema,
        *(row for day in range(20) for row in make_batch(str(day), outliers=day % 2)),
    )
    pending_df = make_df(
        spark,
        schema,
        *make_batch("usual", outliers=1),
        *make_batch("wild", outliers=10),
        *make_batch("repeated", duplicates=10),
    )
    scores_df = score_batches(
        history_df, "batch", pending_df, "batch", {"amount": log("amount")}, keys=["id"]
    )
    flagged = rows(
        scores_df.filter(col("anomaly_score") >= ANOMALY_THRESHOLD), "batch", "feature"
    )
    assert flagged == [
        ("repeated", "repeated_key_share"),
        ("wild", "outlier_share_amount"),
    ]


def test_flags_only_anomalous_batches_and_reports_responsible_feature(spark):
    rng = random.Random(2)

    def make_batch(name, size=60, scale=1, null_share=0.05):
        return [
            (name, None if rng.random() < null_share else scale * rng.gauss(100, 10))
            for _ in range(size)
        ]

    schema = "batch string, amount double"
    history_df = make_df(
        spark,
        schema,
        *(
            row
            for day in range(20)
            for row in make_batch(str(day), rng.randint(50, 70))
        ),
    )
    pending_rows = [
        *make_batch("usual"),
        *make_batch("cents", scale=100),
        *make_batch("blank", null_share=0.8),
        *make_batch("huge", size=900),
    ]
    features = {"amount": col("amount"), "null_share": col("amount").isNull()}
    scores_df = score_batches(
        history_df, "batch", make_df(spark, schema, *pending_rows), "batch", features
    )
    flagged_df = scores_df.filter(col("anomaly_score") >= ANOMALY_THRESHOLD)
    assert rows(flagged_df, "batch", "feature") == [
        ("blank", "null_share"),
        ("cents", "amount"),
        ("huge", "batch_size"),
    ]


def test_scores_every_pending_update_batch_and_flags_empty_batches(spark, any_dir):
    query = f"""
        SELECT batch_id, count(row_id) FROM {sql.pending_batches_sql("employee", "update")}
        LEFT JOIN employee_feed USING (batch_id) GROUP BY 1 ORDER BY 1"""
    results = rows(
        predictions.batch_anomaly_scores(spark, any_dir),
        "batch_id",
        "row_count",
        "is_anomalous",
    )
    assert [row[:2] for row in results] == query_warehouse_rows(any_dir, query)
    assert all(
        is_anomalous is not None and (row_count or is_anomalous)
        for _, row_count, is_anomalous in results
    )
