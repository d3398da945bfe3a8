"""Downstream outputs: daily batches, summaries, incremental pulls, change feeds, a secondary index and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyfold.functions.columns import PARTITION_COL, total
from keyfold.functions.text import normalize_text
from keyfold.operators.change_log import collapse_daily_changes
from keyfold.operators.folders import repartition_for_write
from keyfold.plans.batches import apply_batches
from keyfold.plans.downstream import (
    build_secondary_index,
    pull_new_rows,
    refresh_summary,
)
from keyfold.sources.csv_files import read_export, write_export
from keyfold.sources.scratch import scratch_path
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    BADGE_LOG,
    LOAD_FOLDER,
    SALARY_TOTAL_TYPE,
    attach_stored_table,
    load_feeds,
    new_dataset,
    read,
    load_schedule,
)

# The timecard consumer has read everything up to 2024-03-15 00:00 UTC.
BOOKMARK = 1710460800000
EXPORTED_COLUMNS = [
    "emp_id",
    "full_name",
    "email",
    "dept_id",
    "salary",
    "hire_date",
    "notes",
]


def change_log_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the badge change log by badge and day, and write daily upsert and delete batches."""
    changes = read(spark, data_dir, "badge_changes")
    daily_changes = collapse_daily_changes(
        changes, BADGE_LOG, ["emp_id", "site_code", "access_level"]
    )
    path = scratch_path(spark, "daily-batches")
    repartition_for_write(daily_changes).write.partitionBy(
        PARTITION_COL, "batch_mode"
    ).parquet(path)
    return (
        spark.read.schema(daily_changes.schema)
        .parquet(path)
        .select(daily_changes.columns)
    )


CHANGE_LOG_DAILY_BATCHES_SQL = f"""
SELECT badge_code, strftime(changed_at, '%Y%m%d') AS partition_date_folder, lower(change_mode) AS batch_mode,
    change_id, emp_id, site_code, access_level,
    count(*) OVER (PARTITION BY badge_code, changed_at::DATE) AS changes_folded
FROM {sql.VALID_CHANGES}
QUALIFY row_number() OVER (PARTITION BY badge_code, changed_at::DATE ORDER BY changed_at DESC, change_id DESC) = 1"""


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the materialized department summary before and after an employee upsert and delete."""
    table = attach_stored_table(spark, data_dir, "employee")
    summary = new_dataset(spark, "department-summary")
    before = refresh_summary(table, summary, ["dept_id"], ["salary"]).toDF(
        "dept_id", "rows_before", "salary_before"
    )
    table.upsert(read(spark, data_dir, "employee_extract"), folder=LOAD_FOLDER)
    table.delete(read(spark, data_dir, "employee_deletes"))
    after = refresh_summary(table, summary, ["dept_id"], ["salary"]).toDF(
        "dept_id", "rows_after", "salary_after"
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("dept_id")
        .agg(
            *(total(name).alias(name) for name in ("rows_before", "rows_after")),
            *(
                total(name, SALARY_TOTAL_TYPE).alias(name)
                for name in ("salary_before", "salary_after")
            ),
        )
    )


SUMMARY_REFRESH_SQL = f"""
WITH upserted AS (
    SELECT emp_id, dept_id, salary FROM employee_extract
    UNION ALL SELECT emp_id, dept_id, salary FROM {sql.LIVE_EMPLOYEES} ANTI JOIN employee_extract USING (emp_id)),
states AS (
    SELECT dept_id, salary, true AS is_start FROM {sql.LIVE_EMPLOYEES}
    UNION ALL SELECT dept_id, salary, false FROM upserted ANTI JOIN employee_deletes USING (emp_id))
SELECT dept_id, count(*) FILTER (is_start) AS rows_before, count(*) FILTER (NOT is_start) AS rows_after,
    coalesce(sum(salary) FILTER (is_start), 0)::{SALARY_TOTAL_TYPE} AS salary_before,
    coalesce(sum(salary) FILTER (NOT is_start), 0)::{SALARY_TOTAL_TYPE} AS salary_after
FROM states GROUP BY dept_id"""


def incremental_pull(
    spark: SparkSession, data_dir: str, bookmark: int = BOOKMARK
) -> DataFrame:
    """Return the live timecards written after the consumer's bookmark, and advance the bookmark."""
    return pull_new_rows(
        attach_stored_table(spark, data_dir, "timecard"),
        new_dataset(spark, "outbox"),
        bookmark,
    )


INCREMENTAL_PULL_SQL = (
    f"SELECT * FROM {sql.LIVE_TIMECARDS} WHERE event_timestamp > {BOOKMARK}"
)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the week's timecard batches and return the change feed as before and after images, including deletes."""
    table = attach_stored_table(spark, data_dir, "timecard")
    start_version = table.version
    feeds = load_feeds(spark, data_dir, "timecard", "update", "delete")
    apply_batches(table, load_schedule(spark, data_dir, "timecard"), feeds)
    return table.changes(since=start_version)


CHANGE_FEED_SQL = f"""{sql.final_state_ctes("timecard")}
SELECT h.*, if(i.emp_id IS NULL, 'delete', 'update_before') AS change_type
FROM {sql.LIVE_TIMECARDS} h LEFT JOIN final_index i USING ({sql.TIMECARD_KEY})
WHERE h.event_timestamp IS DISTINCT FROM i.event_timestamp
UNION ALL
SELECT h.*, if(i.emp_id IS NULL, 'insert', 'update_after')
FROM final_live h LEFT JOIN timecard_index i USING ({sql.TIMECARD_KEY})
WHERE h.event_timestamp IS DISTINCT FROM i.event_timestamp"""


def secondary_index_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a secondary index of current employees by email address, with the number of keys sharing each address."""
    table = attach_stored_table(spark, data_dir, "employee")
    target = new_dataset(spark, "email-index")
    return build_secondary_index(
        table, target, "email_key", normalize_text(col("email"))
    )


SECONDARY_INDEX_BY_EMAIL_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY email_key) AS sharing_keys
FROM (SELECT DISTINCT lower(trim(email, ' ')) AS email_key, emp_id, {sql.VERSION_COLUMNS} FROM {sql.LIVE_EMPLOYEES})
WHERE email_key <> ''"""


def snapshot_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee snapshot to CSV and read it back to show that the round trip is lossless."""
    snapshot = (
        attach_stored_table(spark, data_dir, "employee")
        .snapshot()
        .select(EXPORTED_COLUMNS)
    )
    path = scratch_path(spark, "export")
    write_export(snapshot, path)
    return read_export(spark, path, snapshot.schema)


SNAPSHOT_EXPORT_CSV_SQL = (
    f"SELECT {', '.join(EXPORTED_COLUMNS)} FROM {sql.LIVE_EMPLOYEES}"
)
