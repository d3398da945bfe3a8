"""Python worker memory management: Arrow batch sizing and caching of helpers too expensive to build per task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Helper = TypeVar("Helper")

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1.5 MiB unless the session already sets a limit. This does not affect results.

    Each batch is copied several times outside the executor's heap, and Spark's default is forty times as large.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 3 * 2**19)


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], Helper], definition: str
) -> Callable[[], Helper]:
    """Return a getter for tasks that lazily calls ``build(definition)`` and caches the result per worker.

    The definition is broadcast, so executors need no local file. The helper is cached on the broadcast value, which
    workers retain between tasks, and is rebuilt if evicted. Its memory is freed once the worker moves on to other work.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> Helper:
        if "held" not in broadcast.value:
            broadcast.value["held"] = _CachedResource(
                build(broadcast.value["definition"])
            )
        return broadcast.value["held"].helper

    return get_or_build


def return_unused_memory() -> None:
    """Release freed memory to the OS. Workers outlive their stage and would otherwise stay at peak usage all job."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


class _CachedResource:
    """Wraps a cached helper and releases its memory to the OS when garbage collected."""

    def __init__(self, helper: object):
        self.helper = helper

    def __del__(self) -> None:
        del self.helper
        return_unused_memory()
