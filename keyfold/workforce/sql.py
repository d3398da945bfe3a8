"""DuckDB SQL fragments shared by the jobs' reference queries."""

EMPLOYEE_COLUMNS = "emp_id, full_name, email, dept_id, manager_id, job_grade, emp_status, salary, hire_date, skills, address, notes"
TIMECARD_KEY = "emp_id, work_date, shift_code"
TIMECARD_COLUMNS = f"{TIMECARD_KEY}, clock_in, hours_worked, approved, remark"
VERSION_COLUMNS = "event_timestamp, partition_date_folder"

HAS_TIMECARD_KEY = (
    "emp_id IS NOT NULL AND work_date IS NOT NULL AND shift_code IS NOT NULL"
)
IS_DATE_FOLDER = "regexp_full_match(partition_date_folder, '[0-9]{8}')"

LIVE_EMPLOYEES = f"(SELECT * FROM employee_history SEMI JOIN employee_index USING (emp_id, {VERSION_COLUMNS}))"
LIVE_TIMECARDS = f"(SELECT * FROM timecard_history SEMI JOIN timecard_index USING ({TIMECARD_KEY}, {VERSION_COLUMNS}))"
STAMPED_EMPLOYEES = "(SELECT * FROM employee_history WHERE emp_id IS NOT NULL AND event_timestamp IS NOT NULL)"

_MAX_VALUE_COLUMNS = """
    max(full_name) AS full_name, max(email) AS email, max(dept_id) AS dept_id, max(manager_id) AS manager_id,
    max(job_grade) AS job_grade, max(emp_status) AS emp_status, max(salary) AS salary"""
CURRENT_EMPLOYEES = (
    f"(SELECT emp_id, {_MAX_VALUE_COLUMNS} FROM {LIVE_EMPLOYEES} GROUP BY emp_id)"
)
EMPLOYEE_VERSIONS = f"(SELECT emp_id, event_timestamp, {_MAX_VALUE_COLUMNS} FROM {STAMPED_EMPLOYEES} GROUP BY 1, 2)"

VALID_CHANGES = """(
    SELECT DISTINCT * FROM badge_changes
    WHERE badge_code IS NOT NULL AND changed_at IS NOT NULL AND lower(change_mode) IN ('update', 'delete'))"""
LIVE_BADGES = f"""(
    SELECT * FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY badge_code ORDER BY changed_at DESC, change_id DESC) = 1
        AND lower(change_mode) = 'update')"""

_KEY = {"employee": "emp_id", "timecard": TIMECARD_KEY}
_HAS_KEY = {"employee": "emp_id IS NOT NULL", "timecard": HAS_TIMECARD_KEY}
_COLUMNS = {"employee": EMPLOYEE_COLUMNS, "timecard": TIMECARD_COLUMNS}
_DELETES = {"employee": "employee_deletes", "timecard": "timecard_feed"}


def pending_batches_sql(table: str, mode: str) -> str:
    """Build a subquery for a table's pending batches with the given mode."""
    return f"(SELECT * FROM ingest_batches WHERE target_table = '{table}' AND lower(batch_mode) = '{mode}')"


def valid_batches_sql(table: str) -> str:
    """Build a subquery for a table's non-empty update batches whose keys are all non-null and unique."""
    return f"""(
    SELECT * FROM {pending_batches_sql(table, "update")}
    WHERE batch_id IN (
        SELECT batch_id FROM {table}_feed GROUP BY batch_id
        HAVING count(*) = count(DISTINCT row({_KEY[table]})) FILTER ({_HAS_KEY[table]})))"""


def final_state_ctes(
    table: str, from_stored: bool = True, with_deletes: bool = True
) -> str:
    """Build a WITH clause that defines ``accepted``, ``written``, ``final_index`` and ``final_live``."""
    key = _KEY[table]
    stored_filter = f"WHERE {from_stored}"
    return f"""
WITH faultless AS {valid_batches_sql(table)},
old_history AS (SELECT * FROM {table}_history {stored_filter}),
accepted AS (
    SELECT * FROM faultless b
    WHERE NOT EXISTS (SELECT 1 FROM old_history h WHERE h.event_timestamp >= b.event_timestamp)
      AND NOT EXISTS (
          SELECT 1 FROM faultless e WHERE e.batch_id < b.batch_id AND e.event_timestamp >= b.event_timestamp)),
written AS (SELECT batch_id, {_COLUMNS[table]}, {VERSION_COLUMNS} FROM {table}_feed JOIN accepted USING (batch_id)),
index_events AS (
    SELECT {key}, {VERSION_COLUMNS}, batch_id FROM written
    UNION ALL SELECT {key}, {VERSION_COLUMNS}, NULL FROM {table}_index {stored_filter}
    UNION ALL SELECT {key}, NULL, NULL, batch_id
        FROM {_DELETES[table]} JOIN {pending_batches_sql(table, "delete")} USING (batch_id) WHERE {with_deletes}),
final_index AS (
    SELECT {key}, {VERSION_COLUMNS} FROM index_events WHERE {_HAS_KEY[table]}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id DESC NULLS LAST) = 1
        AND event_timestamp IS NOT NULL),
final_live AS (
    SELECT * FROM (SELECT * FROM old_history UNION ALL SELECT * EXCLUDE (batch_id) FROM written)
    SEMI JOIN final_index USING ({key}, {VERSION_COLUMNS}))"""
