"""The basic operations of a keyed table: read, upsert, delete and append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.skew import lookup
from keyfold.operators.snapshot import flag_live
from keyfold.plans.batches import apply_batches
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    LOAD_FOLDER,
    LOAD_STAMP,
    attach_stored_table,
    load_feeds,
    new_table,
    read,
    load_schedule,
)


def read_snapshot(
    spark: SparkSession, data_dir: str, view: str = "employee"
) -> DataFrame:
    """Publish the current employee snapshot as a view and return it."""
    return attach_stored_table(spark, data_dir, "employee").publish(view)


READ_SNAPSHOT_SQL = f"SELECT * EXCLUDE (event_timestamp) FROM {sql.LIVE_EMPLOYEES}"


def read_snapshot_composite_key(
    spark: SparkSession, data_dir: str, view: str = "timecard"
) -> DataFrame:
    """Publish the current timecard snapshot, which has a three-column composite key, as a view and return it."""
    return attach_stored_table(spark, data_dir, "timecard").publish(view)


READ_SNAPSHOT_COMPOSITE_KEY_SQL = (
    f"SELECT * EXCLUDE (event_timestamp) FROM {sql.LIVE_TIMECARDS}"
)


def snapshot_max_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published view with SQL for the maximum employee id and the live row and key counts."""
    read_snapshot(spark, data_dir, view="employee")
    return spark.sql(
        "SELECT max(emp_id) AS max_emp_id, count(*) AS live_rows, count(DISTINCT emp_id) AS live_keys FROM employee"
    )


SNAPSHOT_MAX_KEY_SQL = f"""
SELECT max(emp_id) AS max_emp_id, count(*) AS live_rows, count(DISTINCT emp_id) AS live_keys
FROM {sql.LIVE_EMPLOYEES}"""


def fetch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored timecards for the keys in the pending batches, using the index for partition pruning."""
    return attach_stored_table(spark, data_dir, "timecard").get(
        read(spark, data_dir, "timecard_feed")
    )


FETCH_BY_KEY_SQL = f"SELECT * FROM {sql.LIVE_TIMECARDS} SEMI JOIN timecard_feed USING ({sql.TIMECARD_KEY})"


def upsert_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the employee table with an initial load of the extract, passed by view name."""
    read(spark, data_dir, "employee_extract").createOrReplaceTempView(
        "first_employee_batch"
    )
    table = new_table(spark, "employee")
    table.upsert("first_employee_batch", LOAD_STAMP, LOAD_FOLDER)
    return table.snapshot()


UPSERT_FIRST_LOAD_SQL = (
    f"SELECT *, '{LOAD_FOLDER}' AS partition_date_folder FROM employee_extract"
)


def upsert_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract into the stored employee table, replacing rows from earlier days and inserting new keys."""
    table = attach_stored_table(spark, data_dir, "employee")
    table.upsert(read(spark, data_dir, "employee_extract"), folder=LOAD_FOLDER)
    return table.snapshot()


UPSERT_STORED_TABLE_SQL = f"""
{UPSERT_FIRST_LOAD_SQL}
UNION ALL {READ_SNAPSHOT_SQL} ANTI JOIN employee_extract USING (emp_id)"""


def upsert_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``division`` column to the employee table without rewriting data, then upsert the enriched extract."""
    table = attach_stored_table(spark, data_dir, "employee")
    table.add_columns("division string")
    divisions_df = read(spark, data_dir, "departments").select("dept_id", "division")
    batch_df = lookup(
        read(spark, data_dir, "employee_extract"), divisions_df, ["dept_id"]
    )
    table.upsert(batch_df, folder=LOAD_FOLDER)
    return table.snapshot()


UPSERT_ADDED_COLUMN_SQL = f"""
SELECT {sql.EMPLOYEE_COLUMNS}, division, '{LOAD_FOLDER}' AS partition_date_folder
FROM employee_extract LEFT JOIN departments USING (dept_id)
UNION ALL
SELECT {sql.EMPLOYEE_COLUMNS}, NULL, partition_date_folder
FROM {sql.LIVE_EMPLOYEES} ANTI JOIN employee_extract USING (emp_id)"""


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending deletes, which modifies only the index, and return the remaining employees."""
    table = attach_stored_table(spark, data_dir, "employee")
    table.delete(read(spark, data_dir, "employee_deletes").select("emp_id"))
    return table.snapshot()


DELETE_BY_KEY_SQL = f"{READ_SNAPSHOT_SQL} ANTI JOIN employee_deletes USING (emp_id)"


def blind_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the append batches without key validation and return the employee history, with those rows not live."""
    table = attach_stored_table(spark, data_dir, "employee")
    apply_batches(
        table,
        load_schedule(spark, data_dir, "employee"),
        load_feeds(spark, data_dir, "employee", "append"),
    )
    return flag_live(table.history(), table.index(), table.keys)


BLIND_APPEND_SQL = f"""
SELECT h.*, i.emp_id IS NOT NULL AS is_live
FROM employee_history h LEFT JOIN employee_index i USING (emp_id, {sql.VERSION_COLUMNS})
UNION ALL
SELECT {sql.EMPLOYEE_COLUMNS}, NULL, partition_date_folder, false
FROM employee_feed JOIN {sql.pending_batches_sql("employee", "append")} USING (batch_id)"""
