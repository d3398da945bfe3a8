"""Jobs that validate and load the employee CSV files delivered by the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyfold.plans.csv_load import load_csv, get_rejected_lines
from keyfold.sources.csv_files import check_headers, check_records, read_lines
from keyfold.table import KeyedTable
from keyfold.workforce.tables import (
    LOAD_FOLDER,
    LOAD_STAMP,
    new_dataset,
    new_table,
    read,
)

DELIVERY_SCHEMA = "emp_id bigint, full_name string, dept_id bigint, salary decimal(12,2), hire_date date"

_FIELDS_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 5) + "$"
CHECKED_LINES_SQL = f"""
WITH split AS (
    SELECT *, regexp_matches(raw_line, '{_FIELDS_PATTERN}') AS well_formed,
        [CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END
            FOR text IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM employee_csv
    WHERE line_no > 1 AND file_id IN (
        SELECT file_id FROM employee_csv
        WHERE line_no = 1 AND lower(replace(raw_line, ' ', '')) = 'emp_id,full_name,dept_id,salary,hire_date')),
faults AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
        WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_key'
        WHEN NOT regexp_full_match(f[3], '[0-9]{{0,18}}')
            OR NOT regexp_full_match(f[4], '([0-9]{{1,10}}([.][0-9]{{1,2}})?)?')
            OR f[5] <> '' AND NOT (regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND f[5] >= '0001' AND try_cast(f[5] AS DATE) IS NOT NULL) THEN 'bad_value' END AS fault
    FROM split),
checked AS (
    SELECT *, coalesce(fault, CASE WHEN count(*) OVER (PARTITION BY fault, try_cast(f[1] AS BIGINT)) > 1
        THEN 'duplicate_key' END) AS reason
    FROM faults)"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV header for reserved column names, a missing key column and schema drift before loading."""
    return check_headers(
        read(spark, data_dir, "employee_csv"),
        StructType.fromDDL(DELIVERY_SCHEMA),
        ["emp_id"],
    )


CSV_HEADER_CHECK_SQL = """
WITH files AS (
    SELECT file_id, count(*) FILTER (line_no > 1) AS data_lines,
        string_split(lower(replace(max(raw_line) FILTER (line_no = 1), ' ', '')), ',') AS found,
        ['emp_id', 'full_name', 'dept_id', 'salary', 'hire_date'] AS expected
    FROM employee_csv GROUP BY file_id)
SELECT file_id,
    CASE WHEN found IS NULL THEN 'no_header'
        WHEN list_has_any(found, ['event_timestamp', 'partition_date_folder']) THEN 'reserved_column'
        WHEN NOT list_contains(found, 'emp_id') THEN 'missing_key'
        WHEN found <> expected THEN 'schema_drift' ELSE 'ok' END AS verdict,
    len([name FOR name IN expected IF NOT coalesce(list_contains(found, name), false)])::INT AS missing_columns,
    coalesce(len([name FOR name IN found IF NOT list_contains(expected, name)]), 0)::INT AS extra_columns,
    data_lines
FROM files"""


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their file, line number and rejection reason so the sender can correct them."""
    lines_df = read(spark, data_dir, "employee_csv")
    records_df = check_records(
        lines_df, StructType.fromDDL(DELIVERY_SCHEMA), ["emp_id"], signed=False
    )
    quarantine = new_dataset(spark, "quarantine")
    quarantine.replace(get_rejected_lines(records_df))
    return quarantine.read()


CSV_REJECT_REPORT_SQL = f"""{CHECKED_LINES_SQL}
SELECT file_id, line_no, reason, raw_line FROM checked WHERE reason IS NOT NULL"""


def load_deliveries(
    spark: SparkSession, inbox: str, line_end: str | None = None
) -> KeyedTable:
    """Create an employee table from the valid records of the CSV files in the ``inbox`` directory."""
    table = new_table(spark, "employee")
    quarantine = new_dataset(spark, "quarantine")
    lines_df = read_lines(spark, inbox, line_end)
    load_csv(
        table,
        lines_df,
        StructType.fromDDL(DELIVERY_SCHEMA),
        quarantine,
        LOAD_STAMP,
        LOAD_FOLDER,
        signed=False,
    )
    return table
