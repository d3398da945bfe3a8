"""The input tables of the workforce warehouse, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from keyfold.functions.columns import parse_key_columns
from keyfold.functions.dates import epoch_seconds
from keyfold.functions.text import normalize_text
from keyfold.operators.change_log import ChangeLogSpec
from keyfold.sources.dataset import Dataset
from keyfold.sources.history import History
from keyfold.sources.scratch import scratch_path
from keyfold.streaming.runner import StreamReplay
from keyfold.table import KeyedTable

_EMPLOYEE_DDL = (
    "emp_id bigint, full_name string, email string, dept_id bigint, manager_id bigint, job_grade int, "
    "emp_status string, salary decimal(12,2), hire_date date, skills array<string>, "
    "address struct<city:string,postcode:string>, notes string"
)
_TIMECARD_KEY_DDL = "emp_id bigint, work_date date, shift_code string"
_TIMECARD_DDL = f"{_TIMECARD_KEY_DDL}, clock_in timestamp_ntz, hours_worked decimal(5,2), approved boolean, remark string"
_VERSION_DDL = "event_timestamp bigint, partition_date_folder string"

SCHEMAS = {
    "employee_history": f"{_EMPLOYEE_DDL}, {_VERSION_DDL}",
    "employee_index": f"emp_id bigint, {_VERSION_DDL}",
    "timecard_history": f"{_TIMECARD_DDL}, {_VERSION_DDL}",
    "timecard_index": f"{_TIMECARD_KEY_DDL}, {_VERSION_DDL}",
    "ingest_batches": f"batch_id bigint, target_table string, batch_mode string, {_VERSION_DDL}",
    "employee_feed": f"row_id bigint, batch_id bigint, {_EMPLOYEE_DDL}",
    "employee_deletes": "emp_id bigint, batch_id bigint",
    "employee_extract": _EMPLOYEE_DDL,
    "employee_csv": "file_id bigint, line_no bigint, raw_line string",
    "timecard_feed": f"{_TIMECARD_DDL}, batch_id bigint",
    "timecard_edits": f"{_TIMECARD_DDL}, event_timestamp bigint",
    "badge_changes": (
        "change_id bigint, badge_code string, change_mode string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, emp_id bigint, site_code string, access_level int, detail string"
    ),
    "departments": "dept_id bigint, dept_name string, division string",
}
KEYS = {"employee": "emp_id", "timecard": "emp_id, work_date, shift_code"}
BADGE_LOG = ChangeLogSpec(keys=["badge_code"])

# The extract date, which is also the first day of pending input: 1 April 2024.
LOAD_STAMP = 1711929600000
LOAD_FOLDER = "20240401"
# Entered when an employee's email address is unknown.
PLACEHOLDER_EMAIL = "unknown@staff.example"
# Output types for salary and hours totals.
SALARY_TOTAL_TYPE = "decimal(22,2)"
HOURS_TOTAL_TYPE = "decimal(15,2)"


class StoredTable(NamedTuple):
    """A stored table's history, index and key columns, in the order the operators expect."""

    history: DataFrame
    index: DataFrame
    keys: list[str]


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def get_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Return the history, index and key columns of ``employee`` or ``timecard``, for read-only jobs."""
    history = read(spark, data_dir, f"{name}_history")
    index = read(spark, data_dir, f"{name}_index")
    return StoredTable(history, index, parse_key_columns(KEYS[name]))


def new_table(spark: SparkSession, name: str, root: str | None = None) -> KeyedTable:
    """Create an empty ``employee`` or ``timecard`` table, by default in a new scratch directory."""
    return KeyedTable(spark, root or scratch_path(spark, "warehouse"), name, KEYS[name])


def attach_stored_table(
    spark: SparkSession, data_dir: str, name: str, root: str | None = None
) -> KeyedTable:
    """Create a writable, zero-copy clone of the stored table. Its index is known to be unique, so it is not checked."""
    paths = get_input_path(data_dir, f"{name}_history"), get_input_path(
        data_dir, f"{name}_index"
    )
    return new_table(spark, name, root).attach(
        *paths, get_schema(f"{name}_history"), check=False
    )


def copy_stored_table(
    spark: SparkSession, data_dir: str, name: str, root: str | None = None
) -> KeyedTable:
    """Copy the stored table into date partitions, for jobs that list, overwrite and drop partitions."""
    history, index, _ = read_stored_table(spark, data_dir, name)
    return new_table(spark, name, root).load(history, index)


def new_dataset(spark: SparkSession, label: str) -> Dataset:
    """Create a ``Dataset`` in a new scratch directory."""
    return Dataset(spark, scratch_path(spark, label))


def new_history(spark: SparkSession, label: str) -> History:
    """Create a ``History`` in a new scratch directory."""
    return History(spark, scratch_path(spark, label))


def replay_badges(spark: SparkSession, data_dir: str, *extra_cols: str) -> StreamReplay:
    """Build a replay of the badge change log in arrival order, with the required columns plus ``extra_cols``."""
    changes = read(spark, data_dir, "badge_changes")
    projected = changes.select(
        "change_id",
        "badge_code",
        "change_mode",
        "changed_at",
        "received_at",
        *extra_cols,
    )
    return StreamReplay(projected, epoch_seconds(col("received_at")))


def load_schedule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the pending batches for a table."""
    return read(spark, data_dir, "ingest_batches").filter(col("target_table") == name)


def load_feeds(
    spark: SparkSession, data_dir: str, name: str, *modes: str
) -> dict[str, DataFrame]:
    """Map each mode to the feed containing the table's batch rows."""
    feed = read(spark, data_dir, f"{name}_feed").drop("row_id")
    feeds = dict.fromkeys(modes, feed)
    if name == "employee" and "delete" in feeds:
        feeds["delete"] = read(spark, data_dir, "employee_deletes")
    return feeds


def has_left() -> Column:
    """Return a predicate matching employee rows whose normalized status is ``left``."""
    return normalize_text(col("emp_status")).eqNullSafe("left")


def normalized_email() -> Column:
    """Return the normalized email address, or null if it is missing or the placeholder."""
    return nullif(normalize_text(col("email")), lit(PLACEHOLDER_EMAIL))
