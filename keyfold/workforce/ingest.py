"""Ingestion of the week's pending batches."""

from __future__ import annotations

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, all_not_null
from keyfold.operators.checks import batch_validation_report
from keyfold.plans.backfill import backfill, upsert_valid_rows
from keyfold.plans.batch_log import BatchLog
from keyfold.plans.batches import (
    apply_batches,
    maintain_index,
    run_table_lifecycle,
    iter_apply_batches,
)
from keyfold.plans.schedule import filter_by_mode, is_accepted
from keyfold.session import run_in_parallel
from keyfold.sources.scratch import scratch_path
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    KEYS,
    LOAD_FOLDER,
    attach_stored_table,
    copy_stored_table,
    load_feeds,
    new_dataset,
    new_table,
    get_input_path,
    read,
    load_schedule,
    get_schema,
)


def batch_admission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending employee update batches and report any rejection reasons, without modifying the table."""
    update_batches = filter_by_mode(
        load_schedule(spark, data_dir, "employee"), "update"
    )
    feed = read(spark, data_dir, "employee_feed")
    history = read(spark, data_dir, "employee_history")
    return batch_validation_report(update_batches, feed, history, ["emp_id"])


BATCH_ADMISSION_REPORT_SQL = f"""{sql.final_state_ctes("employee")},
per_key AS (SELECT batch_id, emp_id, count(*) AS n FROM employee_feed GROUP BY ALL),
counts AS (
    SELECT batch_id, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (emp_id IS NULL), 0)::BIGINT AS null_key_rows,
        count(emp_id) FILTER (n > 1) AS repeated_keys
    FROM {sql.pending_batches_sql("employee", "update")} LEFT JOIN per_key USING (batch_id) GROUP BY batch_id)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN null_key_rows > 0 THEN 'null_key'
    WHEN repeated_keys > 0 THEN 'duplicate_key' WHEN batch_id IN (SELECT batch_id FROM accepted) THEN 'accepted'
    ELSE 'stale_stamp' END AS verdict
FROM counts"""


def upsert_batch_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new employee table from the week's updates, rejecting invalid batches in full."""
    table = new_table(spark, "employee")
    apply_batches(
        table,
        load_schedule(spark, data_dir, "employee"),
        load_feeds(spark, data_dir, "employee", "update"),
    )
    return table.snapshot()


UPSERT_BATCH_SEQUENCE_SQL = f"""{sql.final_state_ctes("employee", from_stored=False, with_deletes=False)}
SELECT * EXCLUDE (event_timestamp) FROM final_live"""


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the week's updates into the timecard table, which has a three-column composite key of mixed types."""
    table = attach_stored_table(spark, data_dir, "timecard")
    apply_batches(
        table,
        load_schedule(spark, data_dir, "timecard"),
        load_feeds(spark, data_dir, "timecard", "update"),
    )
    return table.snapshot()


UPSERT_COMPOSITE_KEY_SQL = f"""{sql.final_state_ctes("timecard", with_deletes=False)}
SELECT * EXCLUDE (event_timestamp) FROM final_live"""


def delete_then_reinsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply timecard updates and deletes in order, and report whether each deleted key was reinserted."""
    table = attach_stored_table(spark, data_dir, "timecard")
    keys = table.keys
    schedule = load_schedule(spark, data_dir, "timecard")
    feeds = load_feeds(spark, data_dir, "timecard", "update", "delete")
    initial_index = table.index().select(
        *keys, col(TIMESTAMP_COL).alias("stamp_before")
    )
    outcomes = apply_batches(table, schedule, feeds)
    return (
        feeds["delete"]
        .filter(is_accepted(outcomes, "delete") & all_not_null(keys))
        .select(keys)
        .distinct()
        .join(initial_index, keys, "left")
        .join(table.index(), keys, "left")
        .select(
            *keys,
            col("stamp_before").isNotNull().alias("was_indexed"),
            col(TIMESTAMP_COL).isNotNull().alias("is_indexed"),
            TIMESTAMP_COL,
            PARTITION_COL,
        )
    )


DELETE_THEN_REINSERT_SQL = f"""{sql.final_state_ctes("timecard")},
named AS (
    SELECT DISTINCT {sql.TIMECARD_KEY} FROM timecard_feed JOIN {sql.pending_batches_sql("timecard", "delete")} USING (batch_id)
    WHERE {sql.HAS_TIMECARD_KEY})
SELECT named.*, i.event_timestamp IS NOT NULL AS was_indexed, f.event_timestamp IS NOT NULL AS is_indexed,
    f.event_timestamp, f.partition_date_folder
FROM named LEFT JOIN timecard_index i USING ({sql.TIMECARD_KEY}) LEFT JOIN final_index f USING ({sql.TIMECARD_KEY})"""


def index_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the week's updates and deletes to the employee index only, keeping the latest timestamp per key."""
    index = new_dataset(spark, "employee-index")
    index.create(
        get_schema("employee_index"),
        attached=get_input_path(data_dir, "employee_index"),
    )
    feeds = load_feeds(spark, data_dir, "employee", "update", "delete")
    maintain_index(index, ["emp_id"], load_schedule(spark, data_dir, "employee"), feeds)
    return index.read()


INDEX_MAINTENANCE_SQL = f"""
WITH offers AS (
    SELECT emp_id, {sql.VERSION_COLUMNS}, batch_id
    FROM employee_feed JOIN {sql.valid_batches_sql("employee")} USING (batch_id)
    UNION ALL SELECT *, NULL FROM employee_index WHERE emp_id IS NOT NULL),
last_deletes AS (
    SELECT emp_id, max(batch_id) AS deleted_by
    FROM employee_deletes JOIN {sql.pending_batches_sql("employee", "delete")} USING (batch_id) GROUP BY emp_id)
SELECT emp_id, {sql.VERSION_COLUMNS} FROM offers LEFT JOIN last_deletes USING (emp_id)
WHERE deleted_by IS NULL OR batch_id > deleted_by
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY event_timestamp DESC, batch_id NULLS FIRST) = 1"""


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the week's employee upserts, deletes and appends, then compact and return the history."""
    table = copy_stored_table(spark, data_dir, "employee")
    feeds = load_feeds(spark, data_dir, "employee", "update", "delete", "append")
    run_table_lifecycle(
        table,
        load_schedule(spark, data_dir, "employee"),
        feeds,
        view="compacted_employee",
    )
    return table.history()


TABLE_LIFECYCLE_SQL = f"""{sql.final_state_ctes("employee")}
SELECT * FROM final_live"""


def multi_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and publish employees and timecards in parallel under one root, and return per-table metrics."""
    root = scratch_path(spark, "warehouse")

    def process_table(table_name: str) -> DataFrame:
        table = attach_stored_table(spark, data_dir, table_name, root)
        feeds = load_feeds(spark, data_dir, table_name, "update", "delete")
        outcomes = apply_batches(
            table, load_schedule(spark, data_dir, table_name), feeds
        )
        update_outcomes = [
            outcome
            for outcome in outcomes
            if outcome.batch.mode == "update" and outcome.verdict != "empty"
        ]
        accepted_row_counts = [
            outcome.batch.counts.row_count
            for outcome in update_outcomes
            if outcome.verdict == "accepted"
        ]
        return table.publish(f"current_{table_name}").agg(
            lit(table_name).alias("target_table"),
            lit(len(accepted_row_counts)).cast("bigint").alias("accepted_batches"),
            lit(len(update_outcomes) - len(accepted_row_counts))
            .cast("bigint")
            .alias("refused_batches"),
            lit(sum(accepted_row_counts)).cast("bigint").alias("rows_written"),
            table.index()
            .agg(count_if(all_not_null(table.keys)))
            .scalar()
            .alias("index_entries"),
            count("*").alias("live_rows"),
        )

    return reduce(DataFrame.unionByName, run_in_parallel(spark, process_table, KEYS))


MULTI_TABLE_RUN_SQL = " UNION ALL ".join(f"""({sql.final_state_ctes(name)}
SELECT '{name}' AS target_table, (SELECT count(*) FROM accepted) AS accepted_batches,
    (SELECT count(*) FROM {sql.pending_batches_sql(name, "update")} SEMI JOIN {name}_feed USING (batch_id)
        ANTI JOIN accepted USING (batch_id)) AS refused_batches,
    (SELECT count(*) FROM written) AS rows_written, (SELECT count(*) FROM final_index) AS index_entries,
    (SELECT count(*) FROM final_live) AS live_rows)""" for name in KEYS)


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the employee table with all pending updates, including late arrivals, in a single commit."""
    table = attach_stored_table(spark, data_dir, "employee")
    backfill(
        table,
        load_schedule(spark, data_dir, "employee"),
        read(spark, data_dir, "employee_feed").drop("row_id"),
    )
    return table.snapshot()


BACKFILL_BATCHES_SQL = f"""
WITH best AS (
    SELECT * FROM employee_feed JOIN {sql.valid_batches_sql("employee")} USING (batch_id)
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY event_timestamp DESC, batch_id) = 1),
winners AS (
    SELECT * FROM best b
    ANTI JOIN employee_index i ON i.emp_id = b.emp_id AND i.event_timestamp >= b.event_timestamp)
SELECT {sql.EMPLOYEE_COLUMNS}, partition_date_folder
    FROM winners ANTI JOIN employee_history USING (emp_id, {sql.VERSION_COLUMNS})
UNION ALL SELECT * EXCLUDE (event_timestamp)
    FROM employee_history SEMI JOIN winners USING (emp_id, {sql.VERSION_COLUMNS})
UNION ALL SELECT * EXCLUDE (event_timestamp) FROM {sql.LIVE_EMPLOYEES} ANTI JOIN winners USING (emp_id)"""


def upsert_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee table from all updates, quarantining null or duplicate keys instead of rejecting batches."""
    table = new_table(spark, "employee")
    quarantine = new_dataset(spark, "quarantine")
    schedule = load_schedule(spark, data_dir, "employee")
    feed = read(spark, data_dir, "employee_feed")
    upsert_valid_rows(table, schedule, feed, quarantine, serial="row_id")
    quarantine_counts = (
        quarantine.read().groupBy("emp_id").agg(count("*").alias("quarantined_rows"))
    )
    return (
        table.snapshot()
        .join(quarantine_counts, "emp_id", "left")
        .fillna({"quarantined_rows": 0})
    )


UPSERT_WITH_QUARANTINE_SQL = f"""
SELECT {sql.EMPLOYEE_COLUMNS}, partition_date_folder,
    count(*) OVER (PARTITION BY emp_id) - count(DISTINCT batch_id) OVER (PARTITION BY emp_id) AS quarantined_rows
FROM employee_feed JOIN {sql.pending_batches_sql("employee", "update")} USING (batch_id)
WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY event_timestamp DESC, batch_id DESC, row_id DESC) = 1"""


def batch_queue_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process half of the timecard queue, resume twice from persisted state, and return the table's batch log."""
    schedule = load_schedule(spark, data_dir, "timecard")
    feeds = load_feeds(spark, data_dir, "timecard", "update", "delete")
    table = attach_stored_table(spark, data_dir, "timecard")
    list(
        islice(
            iter_apply_batches(table, schedule, feeds, measure=True),
            schedule.count() // 2,
        )
    )
    for _ in range(2):
        table = new_table(spark, "timecard", table.root)
        apply_batches(table, schedule, feeds, measure=True)
    applied_action = when(col("batch_mode") == "delete", "deleted").otherwise(
        "upserted"
    )
    verdict = col("verdict")
    outcome = (
        when(verdict == "accepted", applied_action)
        .when(verdict == "skipped", "ignored")
        .otherwise(verdict)
    )
    metric_columns = ["keys_added", "keys_replaced", "keys_removed", "history_rows"]
    return (
        BatchLog(table)
        .read()
        .select("batch_id", outcome.alias("outcome"), *metric_columns)
    )


BATCH_QUEUE_RESUME_SQL = f"""{sql.final_state_ctes("timecard")},
steps AS (
    SELECT batch_id, event_timestamp IS NOT NULL AS is_put,
        lag(event_timestamp) OVER (PARTITION BY {sql.TIMECARD_KEY} ORDER BY batch_id NULLS FIRST) IS NOT NULL AS was_in
    FROM (SELECT DISTINCT * FROM index_events WHERE {sql.HAS_TIMECARD_KEY}))
SELECT batch_id,
    CASE WHEN lower(batch_mode) NOT IN ('update', 'delete') THEN 'ignored'
        WHEN batch_id NOT IN (SELECT batch_id FROM timecard_feed) THEN 'empty'
        WHEN lower(batch_mode) = 'delete' THEN 'deleted'
        WHEN batch_id IN (SELECT batch_id FROM timecard_feed WHERE NOT ({sql.HAS_TIMECARD_KEY})) THEN 'null_key'
        WHEN batch_id NOT IN (SELECT batch_id FROM faultless) THEN 'duplicate_key'
        WHEN batch_id IN (SELECT batch_id FROM accepted) THEN 'upserted' ELSE 'stale_stamp' END AS outcome,
    (SELECT count(*) FROM steps s WHERE s.batch_id = b.batch_id AND is_put AND NOT was_in) AS keys_added,
    (SELECT count(*) FROM steps s WHERE s.batch_id = b.batch_id AND is_put AND was_in) AS keys_replaced,
    (SELECT count(*) FROM steps s WHERE s.batch_id = b.batch_id AND NOT is_put AND was_in) AS keys_removed,
    (SELECT count(*) FROM timecard_history) + (SELECT count(*) FROM written w WHERE w.batch_id <= b.batch_id)
        AS history_rows
FROM ingest_batches b WHERE target_table = 'timecard'
"""


def small_upserts_into_large_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a morning's micro-batches from the terminals into the timecard table, with one small commit per batch."""
    table = attach_stored_table(spark, data_dir, "timecard")
    edits = read(spark, data_dir, "timecard_edits").withColumn(
        "batch_id", col(TIMESTAMP_COL)
    )
    schedule_columns = {"batch_mode": lit("update"), PARTITION_COL: lit(LOAD_FOLDER)}
    apply_batches(
        table,
        edits.select("batch_id", TIMESTAMP_COL)
        .distinct()
        .withColumns(schedule_columns),
        {"update": edits.drop(TIMESTAMP_COL)},
    )
    return table.live()


SMALL_UPSERTS_INTO_LARGE_TABLE_SQL = f"""
WITH accepted AS (
    SELECT event_timestamp FROM timecard_edits e
    WHERE NOT EXISTS (SELECT 1 FROM timecard_history h WHERE h.event_timestamp >= e.event_timestamp)
    GROUP BY 1 HAVING count(*) = count(DISTINCT row({sql.TIMECARD_KEY})) FILTER ({sql.HAS_TIMECARD_KEY})),
newest AS (
    SELECT * FROM timecard_edits SEMI JOIN accepted USING (event_timestamp)
    QUALIFY row_number() OVER (PARTITION BY {sql.TIMECARD_KEY} ORDER BY event_timestamp DESC) = 1)
SELECT *, '{LOAD_FOLDER}' AS partition_date_folder FROM newest
UNION ALL SELECT * FROM {sql.LIVE_TIMECARDS} ANTI JOIN newest USING ({sql.TIMECARD_KEY})"""
