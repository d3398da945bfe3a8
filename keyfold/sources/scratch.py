"""Scratch storage for materializing intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from keyfold.errors import KeyfoldError
from keyfold.sources.files import FileSystem

_handed_out: set[str] = set()
_scratch_path_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _handed_out.add(FileSystem.claim(path))
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a directory that ``scratch_path`` allocated in this process. Any other path is ignored."""
    if path in _handed_out:
        _handed_out.remove(path)
        FileSystem(spark, path).discard(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete all scratch directories created by this process. Call this once their results are saved elsewhere."""
    while _handed_out:
        remove_scratch(spark, next(iter(_handed_out)))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, truncating its lineage and giving Spark its actual size."""
    return _write_and_read(
        rows, rows.sparkSession, scratch_path(rows.sparkSession, "step")
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        remove_scratch(df.sparkSession, _scratch_path_by_df.pop(df))


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read back with the given session and delete the files on exit."""
    path = scratch_path(spark, "step")
    try:
        yield _write_and_read(rows, spark, path)
    finally:
        remove_scratch(spark, path)


def _write_and_read(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_path_by_df[materialized_df] = path
    return materialized_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise KeyfoldError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyfold-"))
    return sc.getCheckpointDir()
