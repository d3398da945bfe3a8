"""Test streaming jobs against out-of-order changes, duplicates, crashes within a micro-batch and lost checkpoints."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, rand

from keyfold import KeyedTable
from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL
from keyfold.operators.screening import prefiltered_lookup
from keyfold.sources.dataset import Dataset
from keyfold.sources.history import History
from keyfold.streaming import runner
from keyfold.streaming.landing import LandingSink
from keyfold.streaming.reports import (
    count_by_hour,
    maintain_live_key_counts,
    track_bursts,
)
from keyfold.streaming.runner import StreamReplay, start
from keyfold.streaming.tables import apply_changes, upsert_aggregate
from keyfold.workforce import sql, streams
from keyfold.workforce.tables import BADGE_LOG, read
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_as_sql,
    make_df,
    local_path,
    reopen_table,
    rows,
    settings,
    measure_shuffle_write,
    stopping_before_commit,
)

MIDNIGHT = datetime(2024, 1, 1)


@pytest.fixture
def shuffled(spark, odd_dir):
    """Return a replay of the edge-case badge log, randomly split so that duplicates span two micro-batches."""
    changes_df = read(spark, odd_dir, "badge_changes").withColumn("draw", rand(7))
    replay = StreamReplay(changes_df, col("draw"), increments=2)
    replay.stream = replay.stream.drop("draw")
    return replay


def run_with_crash(replay, build_job):
    """Crash just before the last micro-batch's final commit, then resume from persisted state only.

    ``build_job`` returns a job backed by newly opened stores, and the store it commits to last.
    """
    deliveries = replay.deliveries()
    next(deliveries)
    start(build_job()[0], replay.progress).awaitTermination()
    next(deliveries)
    job, store = build_job()
    with stopping_before_commit(store, StreamingQueryException):
        start(job, replay.progress).awaitTermination()
    job, store = build_job()
    start(job, replay.progress).awaitTermination()
    return store


def test_table_is_consistent_after_crash_and_full_replay(
    spark, tmp_path, odd_dir, shuffled
):
    def build_job():
        table = KeyedTable(spark, str(tmp_path), "badge", BADGE_LOG.keys)
        return apply_changes(shuffled.stream, BADGE_LOG, table), table.index_store

    run_with_crash(shuffled, build_job)
    table = KeyedTable(spark, str(tmp_path), "badge")
    live_badges_sql = f"SELECT * FROM {sql.LIVE_BADGES}"
    assert_same_as_sql(
        table.snapshot().select(shuffled.stream.columns), odd_dir, live_badges_sql
    )
    start(build_job()[0], str(tmp_path / "new progress")).awaitTermination()
    assert_same_as_sql(
        reopen_table(table).snapshot().select(shuffled.stream.columns),
        odd_dir,
        live_badges_sql,
    )


def test_landing_sink_writes_exactly_once_despite_crash(
    spark, tmp_path, odd_dir, shuffled
):
    def build_job():
        history = History(spark, str(tmp_path))
        return (
            LandingSink(
                shuffled.stream, BADGE_LOG.id, BADGE_LOG.received_at, history
            ).writer(),
            history,
        )

    assert_same_as_sql(
        run_with_crash(shuffled, build_job).read().drop(TIMESTAMP_COL),
        odd_dir,
        streams.STREAM_APPEND_ONCE_SQL,
    )


@pytest.mark.parametrize(
    ("job", "span", "store", "statement"),
    [
        pytest.param(
            count_by_hour,
            streams.LATE_AFTER,
            Dataset,
            streams.STREAM_HOURLY_INGEST_SQL,
            id="hours",
        ),
        pytest.param(
            track_bursts,
            streams.BURST_GAP,
            History,
            streams.STREAM_CHANGE_BURSTS_SQL,
            id="bursts",
        ),
    ],
)
def test_report_counts_each_change_once_despite_crash_and_lost_checkpoint(
    spark, tmp_path, odd_dir, shuffled, job, span, store, statement
):
    def build_job():
        report = store(spark, str(tmp_path / "report"))
        return (
            job(
                shuffled.stream,
                BADGE_LOG,
                span,
                History(spark, str(tmp_path / "seen")),
                report,
            ),
            report,
        )

    assert_same_as_sql(
        run_with_crash(shuffled, build_job).read().drop(TIMESTAMP_COL, PARTITION_COL),
        odd_dir,
        statement,
    )
    full_replay_job, report = build_job()
    start(full_replay_job, str(tmp_path / "new progress")).awaitTermination()
    assert_same_as_sql(
        report.read().drop(TIMESTAMP_COL, PARTITION_COL), odd_dir, statement
    )


def make_single_row_replay(spark, *changes):
    """Build a replay with one micro-batch per ``(mode, minute, site[, badge])`` tuple. The badge defaults to A."""
    records = [
        (id, "".join(badge) or "A", mode, MIDNIGHT + timedelta(minutes=minute), site)
        for id, (mode, minute, site, *badge) in enumerate(changes)
    ]
    schema = "change_id bigint, badge_code string, change_mode string, changed_at timestamp_ntz, site string"
    return StreamReplay(
        make_df(spark, schema, *records), col("change_id"), increments=len(changes)
    )


def build_site_totals_job(stream_df, base_dir):
    """Return a job that counts live keys by site using newly opened stores, along with its totals store."""
    state_store, totals = (
        Dataset(stream_df.sparkSession, str(base_dir / name))
        for name in ("decided", "totals")
    )
    return (
        maintain_live_key_counts(stream_df, BADGE_LOG, ["site"], state_store, totals),
        totals,
    )


def collect_after_each_increment(replay, job, collect_result):
    results = []
    for _ in replay.deliveries():
        start(job, replay.progress).awaitTermination()
        results.append(collect_result())
    return results


def test_totals_retract_moved_key_and_ignore_late_update_after_delete(spark, tmp_path):
    replay = make_single_row_replay(
        spark,
        ("update", 1, "north"),
        ("update", 2, None),
        ("delete", 9, None),
        ("update", 5, "late"),
    )
    job, totals = build_site_totals_job(replay.stream, tmp_path)
    results = collect_after_each_increment(
        replay, job, lambda: rows(totals.read(), "site", "live_keys")
    )
    assert results == [[("north", 1)], [(None, 1)], [], []]


def test_totals_revert_to_earlier_timestamp_when_latest_key_moves_despite_crash(
    spark, tmp_path
):
    replay = make_single_row_replay(
        spark, ("update", 1, None, "B"), ("update", 5, None), ("update", 7, "south")
    )
    next(replay.deliveries())
    totals = run_with_crash(
        replay, lambda: build_site_totals_job(replay.stream, tmp_path)
    )
    timestamps = [MIDNIGHT + timedelta(minutes=minute) for minute in (1, 7)]
    assert rows(totals.read()) == [
        (None, 1, timestamps[0]),
        ("south", 1, timestamps[1]),
    ]


def test_stale_changes_with_new_checkpoint_do_not_overwrite_rows_or_undo_deletes(
    spark, tmp_path
):
    newer_replay = make_single_row_replay(
        spark, ("update", 10, "new"), ("delete", 10, None, "B")
    )
    older_replay = make_single_row_replay(
        spark,
        ("update", 5, "old"),
        ("update", 5, "old", "B"),
        ("update", 5, "first", "C"),
    )
    for replay in (newer_replay, older_replay):
        table = KeyedTable(spark, str(tmp_path), "badge", BADGE_LOG.keys)
        list(replay.deliveries())
        replay.catch_up(apply_changes(replay.stream, BADGE_LOG, table))
        assert not local_path(replay.progress).joinpath("state").exists()
    assert rows(table.history(), "badge_code", "site") == [("A", "new"), ("C", "first")]
    assert table.snapshot().count() == 2
    assert table.companion("ORDER").read().columns == [
        "badge_code",
        "changed_at",
        "change_id",
    ]


@pytest.mark.parametrize("kind", ["table", "totals", "bursts", "lookup"])
def test_small_micro_batch_does_not_shuffle_existing_data(spark, tmp_path, kind):
    changes_df = spark.range(20_003).selectExpr(
        "id AS change_id",
        "string(id % 20000) AS badge_code",
        "'update' AS change_mode",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id DIV 20000) * 9) AS changed_at",
        "string(id % 7) AS site",
    )
    source_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")
    changes_df.filter("change_id < 20000").write.parquet(source_dir)
    stream_df = spark.readStream.schema(changes_df.schema).parquet(source_dir)
    seen_changes, bursts = (
        History(spark, str(tmp_path / name)) for name in ("seen", "bursts")
    )

    def add_holder(batch_df):
        # The lookup relies on adaptive query execution (AQE) to split a hot key.
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        return prefiltered_lookup(
            batch_df,
            changes_df.select("badge_code", col("change_id").alias("holder")),
            ["badge_code"],
        )

    job = {
        "table": lambda: apply_changes(
            stream_df,
            BADGE_LOG,
            KeyedTable(spark, str(tmp_path), "badge", BADGE_LOG.keys),
        ),
        "totals": lambda: build_site_totals_job(stream_df, tmp_path)[0],
        "bursts": lambda: track_bursts(
            stream_df, BADGE_LOG, streams.BURST_GAP, seen_changes, bursts
        ),
        "lookup": lambda: LandingSink(
            stream_df, BADGE_LOG.id, BADGE_LOG.changed_at, seen_changes, add_holder
        ).writer(),
    }[kind]()
    start(job, checkpoint_dir).awaitTermination()
    changes_df.filter("change_id >= 20000").write.parquet(source_dir, mode="append")
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            0
            < measure_shuffle_write(
                spark, lambda: start(job, checkpoint_dir).awaitTermination()
            ).rows
            < 500
        )


def test_replay_respects_session_shuffle_partitions(spark, tmp_path):
    replay = make_single_row_replay(spark, ("update", 1, "north"))
    num_partitions = spark.sparkContext.defaultParallelism + 3
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        next(replay.deliveries())
        replay.catch_up(
            upsert_aggregate(
                replay.stream.groupBy("site").count(),
                ["site"],
                Dataset(spark, str(tmp_path)),
            )
        )
    assert (
        len(list(local_path(replay.progress).glob("state/0/[0-9]*"))) == num_partitions
    )
    replay.close()
    assert not local_path(replay.inbox).exists()


def test_running_job_processes_new_files_and_vacuums_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_RECLAIM_EVERY", 2)
    monkeypatch.setattr(runner, "_KEPT_COMMITS", 1)
    replay = make_single_row_replay(
        spark, ("update", 1, "north"), ("update", 2, "south")
    )
    job, totals = build_site_totals_job(replay.stream, tmp_path)
    query = start(job, replay.progress, "100 milliseconds")
    try:
        for num_delivered, _ in enumerate(replay.deliveries(), 1):
            while totals.version <= num_delivered:
                query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert (rows(totals.read(), "site"), totals.versions()) == ([("south",)], [3])


def test_late_change_merges_two_bursts_across_midnight(spark, tmp_path):
    replay = make_single_row_replay(
        spark, ("update", -30, None), ("update", 30, None), ("delete", 0, None)
    )
    seen_changes = History(spark, str(tmp_path / "seen"))
    bursts = History(spark, str(tmp_path / "bursts"))
    job = track_bursts(
        replay.stream, BADGE_LOG, timedelta(minutes=30), seen_changes, bursts
    )
    results = collect_after_each_increment(
        replay, job, lambda: rows(bursts.read(), "changes", "last_change_id")
    )
    assert results == [[(1, 0)], [(1, 0), (1, 1)], [(3, 1)]]
    assert rows(seen_changes.read(), "change_id", PARTITION_COL) == [
        (0, "20231231"),
        (1, "20240101"),
        (2, "20240101"),
    ]
