"""Prediction, forecasting and anomaly detection on workforce data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, log, when, year

from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL
from keyfold.functions.dates import is_date_partition
from keyfold.models.batch_anomalies import score_batches
from keyfold.models.expected_value import estimate_amounts
from keyfold.models.rewrite_risk import predict_rewrites
from keyfold.models.volume_forecast import forecast_week
from keyfold.plans.schedule import filter_by_mode
from keyfold.workforce.tables import (
    LOAD_STAMP,
    has_left,
    read,
    load_schedule,
    get_schema,
)

# 2024-03-01 00:00 UTC, in epoch milliseconds.
REWRITE_CUTOFF = 1709251200000
FORECAST_START = date(2024, 4, 1)
# Batches are flagged at or above this many robust standard deviations.
ANOMALY_THRESHOLD = 5.0


def rewrite_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = REWRITE_CUTOFF,
    until: int = LOAD_STAMP,
) -> DataFrame:
    """Predict the probability that each employee record known at the cutoff is rewritten in the following month."""
    return predict_rewrites(
        read(spark, data_dir, "employee_history"), ["emp_id"], cutoff, until
    )


def salary_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each extract row's salary from job grade, hire year and department, training on the other rows."""
    features = [col("job_grade"), year("hire_date"), col("dept_id")]
    extract = read(spark, data_dir, "employee_extract")
    estimates = estimate_amounts(
        extract, ["emp_id"], "salary", features, "estimated_salary"
    )
    return estimates.select("emp_id", "salary", "estimated_salary")


def ingest_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly badge changes per site from earlier data, and include the actual counts."""
    forecast = forecast_week(
        read(spark, data_dir, "badge_changes"),
        "site_code",
        "change_id",
        "changed_at",
        first_day,
    )
    return forecast.withColumnsRenamed(
        {"actual": "actual_changes", "forecast": "forecast_changes"}
    )


def batch_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each pending employee update batch's anomaly score and top feature. Empty batches are always flagged."""
    update_batches = filter_by_mode(
        load_schedule(spark, data_dir, "employee"), "update"
    ).select("batch_id")
    history = read(spark, data_dir, "employee_history").filter(
        is_date_partition(col(PARTITION_COL))
    )
    feed = read(spark, data_dir, "employee_feed")
    scores = score_batches(
        history, TIMESTAMP_COL, feed, "batch_id", _employee_measures(), keys=["emp_id"]
    )
    is_empty = col("row_count").isNull()
    return update_batches.join(scores, "batch_id", "left").withColumns(
        {
            "row_count": coalesce("row_count", lit(0)),
            "feature": when(is_empty, "batch_size").otherwise(col("feature")),
            "is_anomalous": coalesce(col("anomaly_score") >= threshold, is_empty),
        }
    )


def _employee_measures() -> dict[str, Column]:
    return {
        **{
            f"null_share_{name}": col(name).isNull()
            for name in get_schema("employee_extract").names
        },
        "log_salary": log("salary"),
        "job_grade": col("job_grade"),
        "left_share": has_left(),
        "name_length": length("full_name"),
    }
