"""Reports on the current state of the employee and timecard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, grouping, weekday, when

from keyfold.functions.columns import total
from keyfold.operators.snapshot import get_current_values, live_rows, look_up_keys
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    HOURS_TOTAL_TYPE,
    SALARY_TOTAL_TYPE,
    read,
    read_stored_table,
)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, storage location and current values of each key pending deletion."""
    delete_keys = (
        read(spark, data_dir, "employee_deletes")
        .select("emp_id")
        .filter(col("emp_id").isNotNull())
        .distinct()
    )
    return look_up_keys(
        delete_keys,
        *read_stored_table(spark, data_dir, "employee"),
        values=["full_name", "salary"],
    )


KEY_LOOKUP_SQL = f"""
SELECT emp_id,
    CASE WHEN e.emp_id IS NOT NULL THEN 'live' WHEN i.emp_id IS NOT NULL THEN 'dangling'
        WHEN n > 0 THEN 'history_only' ELSE 'unknown' END AS key_state,
    {sql.VERSION_COLUMNS}, full_name, salary, coalesce(n, 0) AS history_rows
FROM (SELECT DISTINCT emp_id FROM employee_deletes WHERE emp_id IS NOT NULL)
LEFT JOIN employee_index i USING (emp_id) LEFT JOIN {sql.CURRENT_EMPLOYEES} e USING (emp_id)
LEFT JOIN (SELECT emp_id, count(*) AS n FROM employee_history GROUP BY emp_id) USING (emp_id)"""


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current headcount and salary by department, by division and overall."""
    employees = get_current_values(
        *read_stored_table(spark, data_dir, "employee"), ["dept_id", "salary"]
    )
    dept_totals = employees.groupBy("dept_id").agg(
        count("*").alias("employees"),
        count("salary").alias("paid_employees"),
        F.sum("salary").alias("total_salary"),
        F.max("salary").alias("max_salary"),
    )
    # A rollup over empty input has no grand total, so union in a zero-count placeholder row.
    placeholder_row = spark.range(1, numPartitions=1).select(
        col("id").alias("employees")
    )
    level = when(grouping("division") == 1, "total").when(
        grouping("dept_id") == 1, "division"
    )
    return (
        dept_totals.join(read(spark, data_dir, "departments"), "dept_id", "left")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("division", "dept_id")
        .agg(
            level.otherwise("department").alias("rollup_level"),
            total("employees").alias("employees"),
            total("paid_employees").alias("paid_employees"),
            F.sum("total_salary").cast(SALARY_TOTAL_TYPE).alias("total_salary"),
            F.max("max_salary").alias("max_salary"),
        )
        .filter((col("employees") > 0) | (col("rollup_level") == "total"))
        .select("rollup_level", "division", *dept_totals.columns)
    )


PAYROLL_ROLLUP_SQL = f"""
SELECT CASE grouping(division, dept_id) WHEN 0 THEN 'department' WHEN 1 THEN 'division' ELSE 'total' END
        AS rollup_level,
    division, dept_id, count(*) AS employees, count(salary) AS paid_employees,
    sum(salary)::{SALARY_TOTAL_TYPE} AS total_salary, max(salary) AS max_salary
FROM {sql.CURRENT_EMPLOYEES} LEFT JOIN departments USING (dept_id) GROUP BY ROLLUP (division, dept_id)"""


def weekly_hours_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hours worked by current department and week.

    Timecards are pre-aggregated by employee and week so that a shared account does not become a hot join key.
    """
    week_start = date_sub("work_date", weekday("work_date")).alias("week_start")
    weekly_totals = (
        live_rows(*read_stored_table(spark, data_dir, "timecard"))
        .groupBy("emp_id", week_start)
        .agg(
            count("*").alias("timecards"),
            F.sum("hours_worked").alias("hours"),
            F.sum(when(col("approved"), col("hours_worked"))).alias("approved_hours"),
        )
    )
    return (
        weekly_totals.join(
            get_current_values(
                *read_stored_table(spark, data_dir, "employee"), ["dept_id"]
            ),
            "emp_id",
            "left",
        )
        .groupBy("dept_id", "week_start")
        .agg(
            total("timecards").alias("timecards"),
            count("*").alias("employees"),
            total("hours", HOURS_TOTAL_TYPE).alias("total_hours"),
            total("approved_hours", HOURS_TOTAL_TYPE).alias("approved_hours"),
        )
    )


WEEKLY_HOURS_BY_DEPARTMENT_SQL = f"""
SELECT dept_id, date_trunc('week', work_date)::DATE AS week_start, count(*) AS timecards,
    count(DISTINCT emp_id) AS employees, coalesce(sum(hours_worked), 0)::{HOURS_TOTAL_TYPE} AS total_hours,
    coalesce(sum(hours_worked) FILTER (approved), 0)::{HOURS_TOTAL_TYPE} AS approved_hours
FROM {sql.LIVE_TIMECARDS} LEFT JOIN {sql.CURRENT_EMPLOYEES} USING (emp_id) GROUP BY 1, 2"""


def orphan_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with current timecards but no live employee row, with the reason and the affected hours."""
    timecard_totals = (
        live_rows(*read_stored_table(spark, data_dir, "timecard"))
        .groupBy("emp_id")
        .agg(
            count("*").alias("timecards"),
            total("hours_worked", HOURS_TOTAL_TYPE).alias("total_hours"),
            F.min("work_date").alias("first_work_date"),
            F.max("work_date").alias("last_work_date"),
        )
    )
    orphans = look_up_keys(
        timecard_totals, *read_stored_table(spark, data_dir, "employee")
    ).filter(col("key_state") != "live")
    return orphans.select(
        "emp_id", col("key_state").alias("reason"), *timecard_totals.columns[1:]
    )


ORPHAN_TIMECARDS_SQL = f"""
SELECT emp_id,
    CASE WHEN emp_id IN (SELECT emp_id FROM employee_index) THEN 'dangling'
        WHEN emp_id IN (SELECT emp_id FROM employee_history) THEN 'history_only' ELSE 'unknown' END AS reason,
    count(*) AS timecards, coalesce(sum(hours_worked), 0)::{HOURS_TOTAL_TYPE} AS total_hours,
    min(work_date) AS first_work_date, max(work_date) AS last_work_date
FROM {sql.LIVE_TIMECARDS} ANTI JOIN {sql.LIVE_EMPLOYEES} USING (emp_id) GROUP BY emp_id"""
