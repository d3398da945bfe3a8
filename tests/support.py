"""Helpers for building small DataFrames and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from keyfold import KeyedTable
from keyfold.settings import MAX_REWRITE_BYTES, MAX_VERSIONS_PER_WINDOW
from keyfold.workforce.tables import SCHEMAS, get_input_path

# Force the large-table code paths on small inputs: shuffle joins, overlays and split windows.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_REWRITE_BYTES.name: "0",
    MAX_VERSIONS_PER_WINDOW.name: "0",
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_df(spark, ddl, *data):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, values, strict=True)) for values in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def rows(df, *columns):
    """Collect a DataFrame, or the selected columns, as tuples sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_table_state(table, version=None):
    """Reopen the table and return the (id, name) pairs in its snapshot."""
    return rows(reopen_table(table).snapshot(version), "id", "name")


def reopen_table(table):
    return KeyedTable(table.spark, table.root, table.name)


def query_warehouse(data_dir, query):
    """Run a DuckDB query against the warehouse tables and return an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{get_input_path(data_dir, name)}'"
        )
    return connection.sql(query).to_arrow_table()


def query_warehouse_rows(data_dir, query):
    return [
        tuple(record.values())
        for record in query_warehouse(data_dir, query).to_pylist()
    ]


def assert_same_as_sql(df, data_dir, query):
    assert_same_tables(df.toArrow(), query_warehouse(data_dir, query))


def assert_same_tables(actual, expected):
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema
    actual_rows, expected_rows = (
        Counter(map(repr, table.to_pylist())) for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def parquet_files(location):
    return set(local_path(location).rglob("*.parquet"))


def local_path(location):
    return Path(urlparse(str(location)).path)


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def capture_spark_events(spark, action):
    """Run an action and return the Spark event log entries it produces."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line)
            for line in Path(log_dir, "events").read_text().splitlines()
        ]


def measure_max_broadcast_rows(spark, action):
    """Return the row count of the largest broadcast in an action."""
    events = capture_spark_events(spark, action)
    accumulator_values = dict(
        update for event in events for update in event.get("accumUpdates", [])
    )
    plan_nodes = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ]
    row_counts = [0]
    for node in plan_nodes:
        plan_nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            accumulator_ids = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            row_counts.append(
                accumulator_values.get(accumulator_ids["number of output rows"], 0)
            )
    return max(row_counts)


def measure_shuffle_write(spark, action):
    """Return an action's total shuffle write from the Spark event log, as ``rows`` and ``size`` in bytes."""
    events = capture_spark_events(spark, action)
    write_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    return SimpleNamespace(
        rows=sum(task["Shuffle Records Written"] for task in write_metrics),
        size=sum(task["Shuffle Bytes Written"] for task in write_metrics),
    )


def measure_max_task_shuffle_rows(spark, action):
    """Return the maximum number of shuffle records read by any single task of an action."""
    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before_commit(store, expected=SimulatedCrash):
    """Simulate a crash between writing files to a store and committing them, and assert that the block raises."""

    def fail_commit(_record):
        raise SimulatedCrash("stopped before the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected, match="stopped before the commit"
    ):
        patch.setattr(store, "_commit", fail_commit)
        yield
