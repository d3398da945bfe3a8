"""Create Spark sessions for the CLI and tests, and run independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings improve performance on large tables and do not affect results.
RECOMMENDED_SETTINGS = {
    # Always optimize skewed joins, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams keep one state row per key. Store state on disk instead of the heap, and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "keyfold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the given settings, applying any recommended settings not already configured.

    The Spark UI is disabled unless ``settings`` enables it.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = builder.getOrCreate()
    for setting, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run a job for each item concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
