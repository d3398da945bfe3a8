"""Auditing and recovery of stored tables after interrupted jobs and bad batches."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, translate, trim, when

from keyfold.operators.audit import find_integrity_issues, classify_stored_rows
from keyfold.operators.snapshot import flag_live
from keyfold.plans.recovery import (
    rebuild_index,
    repair_index,
    restore_keys,
    restore_version,
    roll_back,
    deduplicate_live_rows,
)
from keyfold.plans.rekey import rekey
from keyfold.workforce import sql
from keyfold.workforce.basics import UPSERT_STORED_TABLE_SQL
from keyfold.workforce.tables import (
    LOAD_FOLDER,
    attach_stored_table,
    new_dataset,
    new_table,
    get_input_path,
    read,
    get_schema,
    read_stored_table,
)

# 2024-03-12 00:00 UTC, in epoch milliseconds.
ROLLBACK_TARGET = 1710201600000

_NEWEST_FIRST = "ORDER BY event_timestamp DESC, partition_date_folder"


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity issues between the employee history and its index, one row per affected version."""
    return find_integrity_issues(*read_stored_table(spark, data_dir, "employee"))


STORE_INTEGRITY_AUDIT_SQL = f"""
WITH versions AS (
    SELECT emp_id, {sql.VERSION_COLUMNS}, {sql.IS_DATE_FOLDER} AS is_date_folder, count(*) AS row_count
    FROM employee_history GROUP BY ALL)
SELECT v.emp_id, v.event_timestamp, v.partition_date_folder,
    CASE WHEN NOT is_date_folder THEN 'stray_folder' WHEN v.emp_id IS NULL THEN 'null_key'
        WHEN v.event_timestamp IS NULL THEN 'unstamped'
        WHEN i.event_timestamp < v.event_timestamp THEN 'ahead_of_index'
        WHEN i.event_timestamp = v.event_timestamp AND i.partition_date_folder = v.partition_date_folder
            AND row_count > 1 THEN 'repeated_live' END AS finding,
    row_count
FROM versions v LEFT JOIN employee_index i USING (emp_id) WHERE finding IS NOT NULL
UNION ALL
SELECT *, 'dangling_entry', 0 FROM employee_index ANTI JOIN versions USING (emp_id, {sql.VERSION_COLUMNS})
WHERE emp_id IS NOT NULL"""


def index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the employee index from the history alone."""
    table = new_table(spark, "employee")
    table.attach(
        get_input_path(data_dir, "employee_history"),
        index_path=None,
        schema=get_schema("employee_history"),
    )
    rebuild_index(table)
    return table.index()


INDEX_REBUILD_SQL = f"""
SELECT emp_id, {sql.VERSION_COLUMNS} FROM {sql.STAMPED_EMPLOYEES} WHERE {sql.IS_DATE_FOLDER}
QUALIFY row_number() OVER (PARTITION BY emp_id {_NEWEST_FIRST}) = 1"""


def rollback_to_stamp(
    spark: SparkSession, data_dir: str, target: int = ROLLBACK_TARGET
) -> DataFrame:
    """Roll back all upserts after the ``target`` timestamp and return the live employee rows."""
    table = attach_stored_table(spark, data_dir, "employee")
    roll_back(table, target)
    return table.live()


ROLLBACK_TO_STAMP_SQL = f"""
WITH entries AS (
    SELECT * FROM employee_index WHERE event_timestamp <= {ROLLBACK_TARGET}
    UNION ALL
    SELECT emp_id, {sql.VERSION_COLUMNS} FROM employee_history
    WHERE event_timestamp <= {ROLLBACK_TARGET}
        AND emp_id IN (SELECT emp_id FROM employee_index WHERE event_timestamp > {ROLLBACK_TARGET})
    QUALIFY row_number() OVER (PARTITION BY emp_id {_NEWEST_FIRST}) = 1)
SELECT * FROM employee_history SEMI JOIN entries USING (emp_id, {sql.VERSION_COLUMNS})"""


def index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dangling timecard index entries, which were committed without their rows being written."""
    return repair_index(attach_stored_table(spark, data_dir, "timecard"))


INDEX_REPAIR_SQL = f"""
SELECT {sql.TIMECARD_KEY},
    CASE WHEN is_exact THEN 'kept' WHEN event_timestamp IS NULL THEN 'removed' ELSE 'repointed' END AS outcome,
    {sql.VERSION_COLUMNS}
FROM (
    SELECT i.emp_id, i.work_date, i.shift_code, h.event_timestamp, h.partition_date_folder,
        h.event_timestamp = i.event_timestamp AND h.partition_date_folder = i.partition_date_folder AS is_exact
    FROM timecard_index i LEFT JOIN timecard_history h ON h.emp_id = i.emp_id AND h.work_date = i.work_date
        AND h.shift_code = i.shift_code AND h.event_timestamp <= i.event_timestamp)
WHERE {sql.HAS_TIMECARD_KEY}
QUALIFY row_number() OVER (
    PARTITION BY {sql.TIMECARD_KEY} ORDER BY is_exact DESC, event_timestamp DESC, partition_date_folder) = 1"""


def restore_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest stored rows of deleted employees who are still in the extract."""
    return restore_keys(
        attach_stored_table(spark, data_dir, "employee"),
        read(spark, data_dir, "employee_extract"),
    )


RESTORE_DELETED_KEYS_SQL = f"""
SELECT * FROM {sql.STAMPED_EMPLOYEES} SEMI JOIN employee_extract USING (emp_id) ANTI JOIN employee_index USING (emp_id)
QUALIFY rank() OVER (PARTITION BY emp_id {_NEWEST_FIRST}) = 1"""


def undo_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract, apply pending deletes, then restore the pre-delete version.

    A rollback by timestamp cannot undo a delete.
    """
    table = attach_stored_table(spark, data_dir, "employee")
    table.upsert(read(spark, data_dir, "employee_extract"), folder=LOAD_FOLDER)
    version_before_delete = table.version
    table.delete(read(spark, data_dir, "employee_deletes"))
    restore_version(table, version_before_delete)
    return table.snapshot()


UNDO_TO_VERSION_SQL = UPSERT_STORED_TABLE_SQL


def resolve_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live timecards, keeping the most complete row per key, and return the snapshot."""
    table = attach_stored_table(spark, data_dir, "timecard")
    deduplicate_live_rows(table, folder=LOAD_FOLDER)
    return table.snapshot()


RESOLVE_REPEATED_ROWS_SQL = f"""
SELECT {sql.TIMECARD_COLUMNS},
    if(count(*) OVER (PARTITION BY {sql.TIMECARD_KEY}) > 1, '{LOAD_FOLDER}', partition_date_folder)
        AS partition_date_folder
FROM {sql.LIVE_TIMECARDS}
QUALIFY row_number() OVER (
    PARTITION BY {sql.TIMECARD_KEY}
    ORDER BY (clock_in IS NULL)::INT + (hours_worked IS NULL)::INT + (approved IS NULL)::INT + (remark IS NULL)::INT,
        clock_in DESC, hours_worked DESC, approved DESC, remark DESC) = 1"""


def show_history_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every timecard history row joined to its key's index entry, plus any dangling entries."""
    return classify_stored_rows(*read_stored_table(spark, data_dir, "timecard"))


SHOW_HISTORY_AND_INDEX_SQL = f"""
SELECT h.*, i.event_timestamp AS entry_stamp, i.partition_date_folder AS entry_folder,
    CASE WHEN i.emp_id IS NULL THEN 'unindexed'
        WHEN h.event_timestamp = entry_stamp AND h.partition_date_folder = entry_folder THEN 'live'
        ELSE 'hidden' END AS row_state
FROM timecard_history h LEFT JOIN timecard_index i USING ({sql.TIMECARD_KEY})
UNION ALL BY NAME
SELECT {sql.TIMECARD_KEY}, event_timestamp AS entry_stamp, partition_date_folder AS entry_folder,
    'dangling' AS row_state
FROM timecard_index ANTI JOIN timecard_history USING ({sql.TIMECARD_KEY}, {sql.VERSION_COLUMNS})
WHERE {sql.HAS_TIMECARD_KEY}"""


def rekey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey timecards to trimmed, uppercase shift codes. On a key collision, keep the latest and quarantine the rest."""
    target = new_table(spark, "timecard")
    quarantine = new_dataset(spark, "quarantine")
    normalized_code = translate(trim("shift_code"), ascii_lowercase, ascii_uppercase)
    rekey(
        attach_stored_table(spark, data_dir, "timecard"),
        {"shift_code": normalized_code},
        target,
        quarantine,
    )
    output_columns = [*get_schema("timecard_history").names, "old_shift_code"]
    outcome = when(col("is_live"), "live").otherwise("history").alias("outcome")
    rekeyed = flag_live(target.history(), target.index(), target.keys).select(
        *output_columns, outcome
    )
    return rekeyed.union(quarantine.read().select(*output_columns, lit("quarantined")))


REKEY_TABLE_SQL = f"""
WITH contenders AS (
    SELECT *, translate(trim(shift_code, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS new_code,
        row_number() OVER (PARTITION BY emp_id, work_date, new_code ORDER BY event_timestamp DESC, shift_code) AS place
    FROM timecard_index SEMI JOIN timecard_history USING ({sql.TIMECARD_KEY}, {sql.VERSION_COLUMNS})),
moved AS (
    SELECT h.* REPLACE (new_code AS shift_code), h.shift_code AS old_shift_code, place,
        h.event_timestamp = c.event_timestamp AND h.partition_date_folder = c.partition_date_folder AS is_live
    FROM timecard_history h JOIN contenders c USING ({sql.TIMECARD_KEY}))
SELECT * EXCLUDE (place, is_live),
    CASE WHEN place > 1 THEN 'quarantined' WHEN is_live THEN 'live' ELSE 'history' END AS outcome
FROM moved WHERE place = 1 OR is_live"""
