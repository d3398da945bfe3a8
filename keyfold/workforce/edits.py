"""Operations that depend on existing table state: partial upserts, syncs, and conditional updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyfold.functions.columns import TIMESTAMP_COL, all_not_null
from keyfold.plans.merges import (
    delete_cascading,
    delete_matching,
    patch,
    sync,
    update_matching,
)
from keyfold.plans.schedule import filter_by_mode, stamp_feed
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    LOAD_FOLDER,
    LOAD_STAMP,
    attach_stored_table,
    has_left,
    new_table,
    read,
    load_schedule,
)

# Timecards of up to this many hours are approved without manager review.
ROUTINE_HOURS = 8


def patch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the week's updates to the extract as partial upserts, where nulls preserve existing values."""
    table = new_table(spark, "employee")
    table.upsert(read(spark, data_dir, "employee_extract"), LOAD_STAMP, LOAD_FOLDER)
    update_batches = filter_by_mode(
        load_schedule(spark, data_dir, "employee"), "update"
    )
    patches = stamp_feed(read(spark, data_dir, "employee_feed"), update_batches)
    patch(table, patches, order=[TIMESTAMP_COL, "row_id"], folder=LOAD_FOLDER)
    return table.snapshot().select(table.schema.names)


_PATCHED_COLUMNS = ", ".join(
    f"last({name} ORDER BY event_timestamp NULLS FIRST, row_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in sql.EMPLOYEE_COLUMNS.split(", ")[1:]
)
PATCH_UPSERT_SQL = f"""
SELECT emp_id, {_PATCHED_COLUMNS}
FROM (
    SELECT * FROM employee_extract
    UNION ALL BY NAME SELECT * FROM employee_feed JOIN {sql.pending_batches_sql("employee", "update")} USING (batch_id))
WHERE emp_id IS NOT NULL GROUP BY emp_id"""


def sync_full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the employee table with the full extract and return each key's sync action and current partition."""
    table = attach_stored_table(spark, data_dir, "employee")
    actions = sync(table, read(spark, data_dir, "employee_extract"), folder=LOAD_FOLDER)
    return actions.join(table.index().drop(TIMESTAMP_COL), table.keys, "left")


SYNC_FULL_EXTRACT_SQL = f"""
WITH live AS (
    SELECT emp_id, count(*) AS n, min(partition_date_folder) AS folder,
        min(to_json(row({sql.EMPLOYEE_COLUMNS}))::VARCHAR) AS content
    FROM {sql.LIVE_EMPLOYEES} GROUP BY emp_id),
wanted AS (SELECT emp_id, to_json(row({sql.EMPLOYEE_COLUMNS}))::VARCHAR AS content FROM employee_extract)
SELECT emp_id,
    CASE WHEN n IS NULL THEN 'insert' WHEN wanted.content IS NULL THEN 'delete'
        WHEN n = 1 AND live.content = wanted.content THEN 'unchanged' ELSE 'update' END AS sync_action,
    CASE sync_action WHEN 'unchanged' THEN folder WHEN 'delete' THEN NULL ELSE '{LOAD_FOLDER}' END
        AS partition_date_folder
FROM live FULL JOIN wanted USING (emp_id)"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve all pending routine timecards and return the updated snapshot."""
    table = attach_stored_table(spark, data_dir, "timecard")
    is_routine = (col("hours_worked") > 0) & (col("hours_worked") <= ROUTINE_HOURS)
    is_pending = ~col("approved").eqNullSafe(True)
    update_matching(
        table, is_routine & is_pending, {"approved": lit(True)}, folder=LOAD_FOLDER
    )
    return table.snapshot()


UPDATE_WHERE_SQL = f"""
WITH chosen AS (
    SELECT * FROM (SELECT DISTINCT * FROM {sql.LIVE_TIMECARDS})
    QUALIFY count(*) OVER (PARTITION BY {sql.TIMECARD_KEY}) = 1
        AND approved IS NOT TRUE AND hours_worked > 0 AND hours_worked <= {ROUTINE_HOURS})
SELECT * EXCLUDE (event_timestamp) REPLACE (true AS approved, '{LOAD_FOLDER}' AS partition_date_folder) FROM chosen
UNION ALL SELECT * EXCLUDE (event_timestamp) FROM {sql.LIVE_TIMECARDS} ANTI JOIN chosen USING ({sql.TIMECARD_KEY})"""


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete employees whose current status is ``left`` and return the updated index."""
    table = attach_stored_table(spark, data_dir, "employee")
    delete_matching(table, has_left())
    return table.index().filter(all_not_null(table.keys))


DELETE_WHERE_SQL = f"""
SELECT * FROM employee_index
ANTI JOIN (SELECT emp_id FROM {sql.LIVE_EMPLOYEES} WHERE lower(trim(emp_status, ' ')) = 'left') USING (emp_id)
WHERE emp_id IS NOT NULL"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending employee deletes, cascade them to timecards, and return the remaining timecards."""
    employees = attach_stored_table(spark, data_dir, "employee")
    timecards = attach_stored_table(spark, data_dir, "timecard", employees.root)
    delete_cascading(employees, [timecards], read(spark, data_dir, "employee_deletes"))
    return timecards.snapshot()


CASCADE_DELETE_SQL = f"""
SELECT * EXCLUDE (event_timestamp) FROM {sql.LIVE_TIMECARDS} ANTI JOIN employee_deletes USING (emp_id)"""
