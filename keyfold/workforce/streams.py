"""Streaming jobs. Each replays its input incrementally, restarting from its checkpoint after every increment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, parse_key_columns
from keyfold.operators.index import index_entries
from keyfold.operators.screening import prefiltered_lookup
from keyfold.operators.snapshot import get_current_values
from keyfold.sources.scratch import materialize
from keyfold.streaming.landing import LandingSink
from keyfold.streaming.reports import (
    alert_repeated_keys,
    count_by_hour,
    maintain_live_key_counts,
    track_bursts,
)
from keyfold.streaming.runner import StreamReplay
from keyfold.streaming.tables import apply_changes, maintain_replica_index
from keyfold.table import KeyedTable
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    BADGE_LOG,
    KEYS,
    new_dataset,
    new_history,
    read,
    replay_badges,
    read_stored_table,
)

LATE_AFTER = timedelta(hours=1)
BURST_GAP = timedelta(minutes=30)


def catch_up_badge_table(replay: StreamReplay, root: str) -> KeyedTable:
    """Apply all delivered changes to the badge table under ``root``, using only persisted state."""
    table = KeyedTable(replay.stream.sparkSession, root, "badge", BADGE_LOG.keys)
    replay.catch_up(apply_changes(replay.stream, BADGE_LOG, table))
    return table


def stream_append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each badge change exactly once despite redeliveries, partitioned by received date."""
    replay = replay_badges(
        spark, data_dir, "emp_id", "site_code", "access_level", "detail"
    )
    history = new_history(spark, "badge-history")
    replay.run(
        LandingSink(
            replay.stream, BADGE_LOG.id, BADGE_LOG.received_at, history
        ).writer()
    )
    return history.read().drop(TIMESTAMP_COL)


STREAM_APPEND_ONCE_SQL = """
SELECT DISTINCT *, strftime(received_at, '%Y%m%d') AS partition_date_folder FROM badge_changes"""


def stream_index_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timecard history and maintain a replica index of each key's latest version."""
    keys = parse_key_columns(KEYS["timecard"])
    replay = StreamReplay(
        index_entries(read(spark, data_dir, "timecard_history"), keys),
        col(TIMESTAMP_COL),
    )
    index = new_dataset(spark, "replica-index")
    replay.run(maintain_replica_index(replay.stream, keys, index))
    return index.read()


STREAM_INDEX_FOLLOWER_SQL = f"""
SELECT {sql.TIMECARD_KEY}, {sql.VERSION_COLUMNS},
    min(event_timestamp) OVER (PARTITION BY {sql.TIMECARD_KEY}) AS first_stamp
FROM timecard_history WHERE {sql.HAS_TIMECARD_KEY} AND event_timestamp IS NOT NULL AND {sql.IS_DATE_FOLDER}
QUALIFY row_number() OVER (PARTITION BY {sql.TIMECARD_KEY} ORDER BY event_timestamp DESC, partition_date_folder) = 1"""


def stream_duplicate_key_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on duplicate keys that will cause an employee batch to be rejected, while it is still arriving."""
    replay = StreamReplay(
        read(spark, data_dir, "employee_feed").select("row_id", "batch_id", "emp_id"),
        col("row_id"),
    )
    alerts = new_dataset(spark, "alerts")
    replay.run(alert_repeated_keys(replay.stream, ["emp_id"], "row_id", alerts))
    return alerts.read()


STREAM_DUPLICATE_KEY_ALERTS_SQL = """
SELECT batch_id, emp_id, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM employee_feed WHERE emp_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def stream_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the badge stream's volume, deletes, invalid rows and late arrivals by event-time hour."""
    replay = replay_badges(spark, data_dir)
    seen_changes = new_history(spark, "seen-changes")
    counts = new_dataset(spark, "hourly-ingest")
    replay.run(
        count_by_hour(replay.stream, BADGE_LOG, LATE_AFTER, seen_changes, counts)
    )
    return counts.read()


STREAM_HOURLY_INGEST_SQL = f"""
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
    count(badge_code) FILTER (lower(change_mode) = 'update') AS upserts,
    count(badge_code) FILTER (lower(change_mode) = 'delete') AS deletes, changes - upserts - deletes AS unusable,
    count(*) FILTER (received_at > changed_at + INTERVAL '{LATE_AFTER}') AS late_changes
FROM (SELECT DISTINCT * FROM badge_changes) WHERE changed_at IS NOT NULL GROUP BY 1"""


def stream_snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the badge stream with each badge holder's current department and status, flagging unknown holders."""
    employees = get_current_values(
        *read_stored_table(spark, data_dir, "employee"), ["dept_id", "emp_status"]
    )
    holder_lookup = materialize(employees.withColumn("holder_found", lit(True)))

    def enrich_with_holder(changes: DataFrame) -> DataFrame:
        return prefiltered_lookup(changes, holder_lookup, ["emp_id"]).fillna(
            {"holder_found": False}
        )

    replay = replay_badges(spark, data_dir, "emp_id")
    output = new_history(spark, "enriched")
    replay.run(
        LandingSink(
            replay.stream,
            BADGE_LOG.id,
            BADGE_LOG.received_at,
            output,
            enrich_with_holder,
        ).writer()
    )
    return output.read().select(
        "change_id", "badge_code", "emp_id", "holder_found", "dept_id", "emp_status"
    )


STREAM_SNAPSHOT_LOOKUP_SQL = f"""
SELECT DISTINCT change_id, badge_code, c.emp_id, e.emp_id IS NOT NULL AS holder_found, dept_id, emp_status
FROM badge_changes c LEFT JOIN {sql.CURRENT_EMPLOYEES} e USING (emp_id)"""


def stream_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live badge counts by site and access level as badges are updated and deleted."""
    group_cols = ["site_code", "access_level"]
    replay = replay_badges(spark, data_dir, *group_cols)
    latest_changes = new_dataset(spark, "deciding-changes")
    totals = new_dataset(spark, "live-totals")
    replay.run(
        maintain_live_key_counts(
            replay.stream, BADGE_LOG, group_cols, latest_changes, totals
        )
    )
    return totals.read().withColumnRenamed("live_keys", "live_badges")


STREAM_LIVE_TOTALS_SQL = f"""
SELECT site_code, access_level, count(*) AS live_badges, max(changed_at) AS last_changed_at
FROM {sql.LIVE_BADGES} GROUP BY ALL"""


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each badge's changes into bursts. Only the last change in a burst needs to be written."""
    replay = replay_badges(spark, data_dir)
    seen_changes = new_history(spark, "seen-changes")
    bursts = new_history(spark, "bursts")
    replay.run(track_bursts(replay.stream, BADGE_LOG, BURST_GAP, seen_changes, bursts))
    return bursts.read().drop(TIMESTAMP_COL, PARTITION_COL)


STREAM_CHANGE_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY badge_code ORDER BY changed_at, change_id)
        + INTERVAL '{BURST_GAP}' AS after_pause
    FROM {sql.VALID_CHANGES}),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY badge_code ORDER BY changed_at, change_id) AS burst
    FROM marked)
SELECT badge_code, min(changed_at) AS burst_start, max(changed_at) AS burst_end, count(*) AS changes,
    last(change_id ORDER BY changed_at, change_id) AS last_change_id
FROM numbered GROUP BY badge_code, burst"""
