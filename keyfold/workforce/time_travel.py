"""Point-in-time and change-tracking queries over the uncompacted history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keyfold.operators import versions
from keyfold.operators.index import get_latest_per_partition
from keyfold.operators.skew import needs_salting
from keyfold.operators.snapshot import live_rows, get_rows_as_of
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    SALARY_TOTAL_TYPE,
    has_left,
    read,
    get_schema,
    read_stored_table,
)

# Midnight UTC on 12 March and 15 February 2024, in epoch milliseconds.
AS_OF_MOMENT = 1710201600000
DIFF_SINCE = 1707955200000
QUARTER_START = date(2024, 1, 1)
QUARTER_END = date(2024, 3, 31)
AUDITED_COLUMNS = [
    "full_name",
    "email",
    "dept_id",
    "manager_id",
    "job_grade",
    "emp_status",
    "salary",
]
POSITION_COLUMNS = ["dept_id", "job_grade", "salary"]
TOP_KEYS = 100


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: int = AS_OF_MOMENT
) -> DataFrame:
    """Return each employee's latest version as of the given timestamp."""
    return get_rows_as_of(read(spark, data_dir, "employee_history"), ["emp_id"], moment)


SNAPSHOT_AS_OF_SQL = f"""
SELECT DISTINCT * EXCLUDE (partition_date_folder) FROM {sql.STAMPED_EMPLOYEES} WHERE event_timestamp <= {AS_OF_MOMENT}
QUALIFY rank() OVER (PARTITION BY emp_id ORDER BY event_timestamp DESC) = 1"""


def index_latest_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an end-of-day index of each employee's latest version per date partition."""
    return get_latest_per_partition(
        read(spark, data_dir, "employee_history"), ["emp_id"]
    )


INDEX_LATEST_PER_FOLDER_SQL = f"""
SELECT emp_id, {sql.VERSION_COLUMNS} FROM {sql.STAMPED_EMPLOYEES}
QUALIFY rank() OVER (PARTITION BY emp_id, partition_date_folder ORDER BY event_timestamp DESC) = 1"""


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity periods for each employee's department and grade."""
    return versions.build_validity_periods(
        *read_stored_table(spark, data_dir, "employee"), ["dept_id", "job_grade"]
    )


VERSION_INTERVALS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY event_timestamp)
        - row_number() OVER (PARTITION BY emp_id, dept_id, job_grade ORDER BY event_timestamp) AS run
    FROM {sql.EMPLOYEE_VERSIONS}),
periods AS (
    SELECT emp_id, min(event_timestamp) AS valid_from,
        lead(min(event_timestamp)) OVER (PARTITION BY emp_id ORDER BY min(event_timestamp)) AS valid_to,
        dept_id, job_grade, count(*) AS versions
    FROM runs GROUP BY emp_id, dept_id, job_grade, run)
SELECT p.*, valid_to IS NULL AND i.emp_id IS NOT NULL AS is_current
FROM periods p LEFT JOIN employee_index i USING (emp_id)"""


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the audited employee columns changed by each full-row upsert."""
    return versions.get_column_changes(
        read(spark, data_dir, "employee_history"), ["emp_id"], AUDITED_COLUMNS
    )


COLUMN_CHANGE_LOG_SQL = f"WITH versions AS {sql.EMPLOYEE_VERSIONS}" + " UNION ALL ".join(
    f"""
SELECT emp_id, event_timestamp, '{name}' AS column_name,
    lag(event_timestamp) OVER (PARTITION BY emp_id ORDER BY event_timestamp) AS previous_stamp,
    lag({name}::VARCHAR) OVER (PARTITION BY emp_id ORDER BY event_timestamp) AS old_value, {name}::VARCHAR AS new_value
FROM versions QUALIFY previous_stamp IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
    for name in AUDITED_COLUMNS
)


def snapshot_diff(
    spark: SparkSession, data_dir: str, since: int = DIFF_SINCE
) -> DataFrame:
    """Return the net additions, removals and position changes between an earlier snapshot and the current one."""
    return versions.get_net_changes(
        *read_stored_table(spark, data_dir, "employee"), POSITION_COLUMNS, since
    )


SNAPSHOT_DIFF_SQL = f"""
WITH earlier AS (
    SELECT * FROM {sql.EMPLOYEE_VERSIONS} WHERE event_timestamp <= {DIFF_SINCE}
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY event_timestamp DESC) = 1)
SELECT emp_id,
    CASE WHEN o.emp_id IS NULL THEN 'added' WHEN n.emp_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.dept_id AS old_dept_id, n.dept_id AS new_dept_id, o.job_grade AS old_job_grade, n.job_grade AS new_job_grade,
    o.salary AS old_salary, n.salary AS new_salary
FROM earlier o FULL JOIN {sql.CURRENT_EMPLOYEES} n USING (emp_id)
WHERE o.emp_id IS DISTINCT FROM n.emp_id OR o.dept_id IS DISTINCT FROM n.dept_id
    OR o.job_grade IS DISTINCT FROM n.job_grade OR o.salary IS DISTINCT FROM n.salary"""


def batch_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed and unchanged keys in each stored employee batch."""
    history = read(spark, data_dir, "employee_history")
    return versions.count_batch_changes(
        history, ["emp_id"], get_schema("employee_extract").names
    )


BATCH_CHANGE_COUNTS_SQL = f"""
WITH contents AS (
    SELECT emp_id, event_timestamp, list_sort(list(DISTINCT to_json(row({sql.EMPLOYEE_COLUMNS}))::VARCHAR)) AS content
    FROM {sql.STAMPED_EMPLOYEES} GROUP BY ALL),
compared AS (
    SELECT event_timestamp, content = lag(content) OVER (PARTITION BY emp_id ORDER BY event_timestamp) AS same
    FROM contents)
SELECT event_timestamp, count(*) FILTER (same IS NULL) AS inserted_keys, count(*) FILTER (NOT same) AS changed_keys,
    count(*) FILTER (same) AS unchanged_keys
FROM compared GROUP BY event_timestamp"""


def most_rewritten_keys(
    spark: SparkSession, data_dir: str, places: int = TOP_KEYS
) -> DataFrame:
    """Return the employee keys with the most versions in the history."""
    return versions.get_most_updated_keys(
        *read_stored_table(spark, data_dir, "employee"), places
    )


MOST_REWRITTEN_KEYS_SQL = f"""
SELECT emp_id, row_number() OVER (ORDER BY count(*) DESC, emp_id)::INT AS place, count(*) AS versions,
    min(v.event_timestamp) AS first_stamp, max(v.event_timestamp) AS last_stamp, count(i.emp_id) > 0 AS is_indexed
FROM {sql.EMPLOYEE_VERSIONS} v LEFT JOIN employee_index i USING (emp_id)
GROUP BY emp_id QUALIFY place <= {TOP_KEYS}"""


def timecards_at_employee_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current timecard to the employee's department, grade and salary as of the work date."""
    timecards = live_rows(*read_stored_table(spark, data_dir, "timecard")).select(
        "emp_id", "work_date", "shift_code", "hours_worked"
    )
    history = read(spark, data_dir, "employee_history")
    return versions.join_as_of_day(
        timecards, history, ["emp_id"], "work_date", POSITION_COLUMNS
    )


TIMECARDS_AT_EMPLOYEE_VERSION_SQL = f"""
SELECT t.emp_id, work_date, shift_code, hours_worked, v.event_timestamp AS version_stamp, dept_id, job_grade, salary
FROM {sql.LIVE_TIMECARDS} t ASOF LEFT JOIN {sql.EMPLOYEE_VERSIONS} v
    ON v.emp_id = t.emp_id AND epoch_ms((work_date + 1)::TIMESTAMP) > v.event_timestamp"""


def daily_headcount(
    spark: SparkSession,
    data_dir: str,
    first: date = QUARTER_START,
    last: date = QUARTER_END,
) -> DataFrame:
    """Compute end-of-day headcount and total salary by department, excluding employees who had left."""
    history = read(spark, data_dir, "employee_history")
    employees = versions.deduplicate_versions(
        history, ["emp_id"], ["dept_id", "emp_status", "salary"]
    )
    measures = {
        "headcount": when(~has_left(), 1),
        "total_salary": when(~has_left(), col("salary")),
    }
    totals = versions.compute_daily_totals(
        employees,
        ["emp_id"],
        "dept_id",
        measures,
        (first, last),
        needs_salting(history),
    )
    return totals.filter(col("headcount") > 0).withColumn(
        "total_salary", col("total_salary").cast(SALARY_TOTAL_TYPE)
    )


DAILY_HEADCOUNT_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(DATE '{QUARTER_START}', DATE '{QUARTER_END}', INTERVAL 1 DAY))::DATE AS as_of_date),
states AS (
    SELECT * FROM days JOIN {sql.EMPLOYEE_VERSIONS} ON event_timestamp < epoch_ms((as_of_date + 1)::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY as_of_date, emp_id ORDER BY event_timestamp DESC) = 1)
SELECT as_of_date, dept_id, count(*) AS headcount, coalesce(sum(salary), 0)::{SALARY_TOTAL_TYPE} AS total_salary
FROM states WHERE lower(trim(emp_status, ' ')) IS DISTINCT FROM 'left' GROUP BY ALL"""
