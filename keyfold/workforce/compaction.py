"""Storage maintenance jobs: planning and running compactions, archiving old rows and erasing personal data."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from keyfold.functions.columns import PARTITION_COL, total
from keyfold.operators.folders import describe_partitions, rank_for_compaction
from keyfold.plans.batches import apply_batches
from keyfold.plans.retention import (
    archive,
    compact_since,
    erase,
    merge_small_files,
    count_remaining_rows,
)
from keyfold.session import run_in_parallel
from keyfold.sources.history import History
from keyfold.sources.scratch import materialize, scratch_path
from keyfold.table import KeyedTable
from keyfold.workforce import sql
from keyfold.workforce.tables import (
    KEYS,
    LOAD_FOLDER,
    attach_stored_table,
    copy_stored_table,
    load_feeds,
    new_history,
    new_table,
    read,
    load_schedule,
    get_schema,
    read_stored_table,
)

FIRST_FOLDER = "20240101"
# Time travel must remain possible back to 1 March 2024.
RETENTION_CUTOFF = 1709251200000
ARCHIVE_BEFORE = date(2024, 2, 1)
KEPT_VERSIONS = 2


def history_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the employee history by date and report each partition's row count, batch count and timestamp range."""
    history = new_history(spark, "employee-history")
    history.create(
        get_schema("employee_extract"),
        ["emp_id"],
        rows=read(spark, data_dir, "employee_history"),
    )
    return describe_partitions(history.read(), history.keys)


HISTORY_BY_FOLDER_SQL = f"""
SELECT partition_date_folder, count(*) AS row_count, count(*) - count(event_timestamp) AS unstamped_rows,
    count(DISTINCT emp_id) AS distinct_keys, count(DISTINCT event_timestamp) AS batches,
    min(event_timestamp) AS first_stamp, max(event_timestamp) AS last_stamp, {sql.IS_DATE_FOLDER} AS is_date_folder
FROM employee_history GROUP BY partition_date_folder"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the timecard partitions by the number of rows compaction would remove. Nothing is rewritten."""
    return rank_for_compaction(*read_stored_table(spark, data_dir, "timecard"))


COMPACTION_PLAN_SQL = f"""
WITH counts AS (
    SELECT partition_date_folder, count(*) AS row_count, count(i.emp_id) AS live_rows,
        count(*) - count(i.emp_id) AS stale_rows
    FROM timecard_history LEFT JOIN timecard_index i USING ({sql.TIMECARD_KEY}, {sql.VERSION_COLUMNS}) GROUP BY 1)
SELECT *, stale_rows / row_count AS stale_share,
    CASE WHEN live_rows = 0 THEN 'drop' WHEN stale_rows = 0 THEN 'keep' ELSE 'rewrite' END AS advice,
    row_number() OVER (ORDER BY stale_rows DESC, partition_date_folder) AS priority
FROM counts"""


def major_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every partition to its live rows, delete the replaced files, and return the employee history."""
    table = copy_stored_table(spark, data_dir, "employee")
    table.compact()
    return table.history()


MAJOR_COMPACTION_SQL = f"SELECT * FROM {sql.LIVE_EMPLOYEES}"


def compact_one_folder(
    spark: SparkSession, data_dir: str, folder: str = FIRST_FOLDER
) -> DataFrame:
    """Compact a single partition without reading or rewriting the others, and return the employee history."""
    table = copy_stored_table(spark, data_dir, "employee")
    table.compact([folder])
    return table.history()


COMPACT_ONE_FOLDER_SQL = f"""
SELECT * FROM employee_history WHERE partition_date_folder <> '{FIRST_FOLDER}'
UNION ALL SELECT * FROM {sql.LIVE_EMPLOYEES} WHERE partition_date_folder = '{FIRST_FOLDER}'"""


def compact_with_retention(
    spark: SparkSession, data_dir: str, cutoff: int = RETENTION_CUTOFF
) -> DataFrame:
    """Compact and return the employee history, preserving time travel to any point since ``cutoff``."""
    table = attach_stored_table(spark, data_dir, "employee")
    compact_since(table, cutoff)
    return table.history()


COMPACT_WITH_RETENTION_SQL = f"""
SELECT h.* FROM {sql.STAMPED_EMPLOYEES} h LEFT JOIN employee_index i USING (emp_id, {sql.VERSION_COLUMNS})
QUALIFY i.emp_id IS NOT NULL OR h.event_timestamp > {RETENTION_CUTOFF} OR h.event_timestamp =
    max(h.event_timestamp) FILTER (h.event_timestamp <= {RETENTION_CUTOFF}) OVER (PARTITION BY h.emp_id)"""


def minor_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the week's employee updates, merge each day's small files without dropping rows, and return the history."""
    table = new_table(spark, "employee")
    apply_batches(
        table,
        load_schedule(spark, data_dir, "employee"),
        load_feeds(spark, data_dir, "employee", "update"),
    )
    merge_small_files(table.history_store)
    return table.history()


MINOR_COMPACTION_SQL = f"""{sql.final_state_ctes("employee", from_stored=False, with_deletes=False)}
SELECT * EXCLUDE (batch_id) FROM written"""


def archive_old_rows(
    spark: SparkSession, data_dir: str, before: date = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive timecards past their retention date, compact the table, and return the archived and remaining rows."""
    table = attach_stored_table(spark, data_dir, "timecard")
    archive_store = History(spark, f"{table.root}/ARCHIVE/{table.name}")
    archive(table, col("work_date") < before, archive_store)
    archived_df = archive_store.read().select(lit("archive").alias("stored_in"), "*")
    return archived_df.unionByName(
        table.history().withColumn("stored_in", lit("table"))
    )


ARCHIVE_OLD_ROWS_SQL = f"""
SELECT CASE WHEN work_date < DATE '{ARCHIVE_BEFORE}' THEN 'archive' ELSE 'table' END AS stored_in, *
FROM {sql.LIVE_TIMECARDS}"""


def erase_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete the requested employees from both tables and count the rows removed and still in storage."""
    root = scratch_path(spark, "warehouse")
    requests_df = (
        read(spark, data_dir, "employee_deletes")
        .select("emp_id")
        .filter(col("emp_id").isNotNull())
    )

    def erase_from_table(name: str) -> DataFrame:
        table = copy_stored_table(spark, data_dir, name, root)
        removed_df = erase(table, requests_df).removed.toDF(
            "emp_id", f"{name}_rows", f"{name}_entries"
        )
        return removed_df.unionByName(
            count_remaining_rows(table, requests_df), allowMissingColumns=True
        )

    audit_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        run_in_parallel(spark, erase_from_table, KEYS),
        requests_df,
    )
    count_cols = [
        "employee_rows",
        "employee_entries",
        "timecard_rows",
        "timecard_entries",
        "rows_left",
    ]
    return audit_df.groupBy("emp_id").agg(
        *(total(name).alias(name) for name in count_cols)
    )


ERASE_EMPLOYEES_SQL = """
SELECT emp_id,
    (SELECT count(*) FROM employee_history t WHERE t.emp_id = r.emp_id) AS employee_rows,
    (SELECT count(*) FROM employee_index t WHERE t.emp_id = r.emp_id) AS employee_entries,
    (SELECT count(*) FROM timecard_history t WHERE t.emp_id = r.emp_id) AS timecard_rows,
    (SELECT count(*) FROM timecard_index t WHERE t.emp_id = r.emp_id) AS timecard_entries,
    0::BIGINT AS rows_left
FROM (SELECT DISTINCT emp_id FROM employee_deletes WHERE emp_id IS NOT NULL) r"""


def reclaim_old_versions(
    spark: SparkSession, data_dir: str, kept: int = KEPT_VERSIONS
) -> DataFrame:
    """Write to a table retaining ``kept`` versions, compact it from a new instance, and report row counts per phase.

    ``stored_rows`` is counted directly from the data files, so it includes any rows that could not be removed.
    """

    def get_storage_stats(table: KeyedTable, phase: str) -> DataFrame:
        counts_df = (
            table.history_store.stored_rows()
            .groupBy(PARTITION_COL)
            .agg(count("*").alias("stored_rows"))
        )

        def get_version_stats(version: int) -> DataFrame:
            return counts_df.join(
                table.live(version).groupBy(PARTITION_COL).count(),
                PARTITION_COL,
                "left",
            ).select(
                lit(phase).alias("phase"),
                lit(version).cast("bigint").alias("table_version"),
                PARTITION_COL,
                coalesce("count", lit(0)).alias("live_rows"),
                "stored_rows",
            )

        return reduce(DataFrame.union, map(get_version_stats, table.versions()))

    writer_table = copy_stored_table(spark, data_dir, "employee")
    writer_table.keep_versions(kept)
    writer_table.commit(
        writer_table.stage(
            read(spark, data_dir, "employee_extract"), folder=LOAD_FOLDER
        )
    )
    deletes_df = read(spark, data_dir, "employee_deletes")
    for (batch_id,) in sorted(deletes_df.select("batch_id").distinct().collect()):
        writer_table.delete(deletes_df.filter(col("batch_id") == batch_id))
    pre_compaction_stats_df = materialize(get_storage_stats(writer_table, "written"))

    reopened_table = new_table(spark, "employee", writer_table.root)
    reopened_table.compact()
    return pre_compaction_stats_df.union(get_storage_stats(reopened_table, "reclaimed"))


RECLAIM_OLD_VERSIONS_SQL = f"""
WITH deletes AS (SELECT emp_id, 2 + dense_rank() OVER (ORDER BY batch_id) AS version FROM employee_deletes),
newest AS (SELECT coalesce(max(version), 2) AS version FROM deletes),
ends AS (SELECT emp_id, min(version) AS deleted_at FROM deletes GROUP BY emp_id),
lives AS (
    SELECT partition_date_folder, CASE WHEN i.emp_id IS NOT NULL THEN 1 END AS live_from,
        CASE WHEN x.emp_id IS NOT NULL THEN 2 ELSE deleted_at END AS live_until
    FROM employee_history h LEFT JOIN employee_index i USING (emp_id, {sql.VERSION_COLUMNS})
    LEFT JOIN employee_extract x ON x.emp_id = h.emp_id LEFT JOIN ends ON ends.emp_id = h.emp_id
    UNION ALL SELECT '{LOAD_FOLDER}', 2, deleted_at FROM employee_extract LEFT JOIN ends USING (emp_id)),
written AS (
    SELECT table_version, partition_date_folder,
        count(*) FILTER (live_from <= table_version AND coalesce(table_version < live_until, true)) AS live_rows,
        count(*) AS stored_rows
    FROM lives, (SELECT unnest(range(version - {KEPT_VERSIONS} + 1, version + 1)) AS table_version FROM newest)
    GROUP BY ALL)
SELECT 'written' AS phase, * FROM written
UNION ALL SELECT 'reclaimed', * REPLACE (live_rows AS stored_rows) FROM written
WHERE live_rows > 0 AND table_version = (SELECT version FROM newest)"""
