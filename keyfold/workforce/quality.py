"""Data quality checks to run on keys and values before downstream use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyfold.functions.columns import parse_key_columns
from keyfold.operators import checks
from keyfold.operators.audit import profile_columns
from keyfold.operators.snapshot import live_rows
from keyfold.workforce import sql
from keyfold.workforce.tables import read, read_stored_table

# Uniqueness checks for stored indexes and candidate primary keys, as check name -> (table, key columns).
KEY_CHECKS = {
    "employee_index": ("employee_index", "emp_id"),
    "timecard_index": ("timecard_index", "emp_id, work_date, shift_code"),
    "timecard_day": ("timecard_index", "emp_id, work_date"),
    "extract_email": ("employee_extract", "email"),
    "change_id": ("badge_changes", "change_id"),
    "badge_code": ("badge_changes", "badge_code"),
}
PROFILED_COLUMNS = "emp_id full_name email dept_id manager_id job_grade emp_status salary hire_date".split()


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timecard keys within each batch, distinguishing exact duplicates from conflicting rows."""
    feed = read(spark, data_dir, "timecard_feed")
    return checks.find_duplicate_keys(
        feed, ["batch_id", "emp_id", "work_date", "shift_code"]
    )


DUPLICATE_KEYS_SQL = f"""
SELECT batch_id, {sql.TIMECARD_KEY}, count(*) AS row_count,
    count(DISTINCT row(clock_in, hours_worked, approved, remark)) AS distinct_rows
FROM timecard_feed GROUP BY ALL HAVING count(*) > 1"""


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored index and candidate primary key for uniqueness."""
    results = [
        checks.key_uniqueness(
            read(spark, data_dir, table), parse_key_columns(key)
        ).select(lit(name).alias("check_name"), "*")
        for name, (table, key) in KEY_CHECKS.items()
    ]
    return reduce(DataFrame.unionByName, results)


KEY_UNIQUENESS_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS check_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, repeated_keys = 0 AS is_unique
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for name, (table, key) in KEY_CHECKS.items()
)


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum for scalar columns of the employee snapshot."""
    return profile_columns(
        live_rows(*read_stored_table(spark, data_dir, "employee")), PROFILED_COLUMNS
    )


SNAPSHOT_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(DISTINCT {name}) AS distinct_count, min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
FROM {sql.LIVE_EMPLOYEES}""" for name in PROFILED_COLUMNS)
