"""Tests for datasets, merge-on-read overlays that avoid rewriting large datasets, and scratch storage."""

import pytest
from pyspark.sql.functions import col, concat_ws, lit, md5, upper

from keyfold import MissingTable
from keyfold.settings import MAX_REWRITE_BYTES
from keyfold.sources import scratch
from keyfold.sources.dataset import Dataset
from tests.support import (
    local_path,
    parquet_files,
    rows,
    settings,
    stopping_before_commit,
)


@pytest.fixture
def large(spark, tmp_path):
    """Yield a dataset with IDs 0 to 1,999 that exceeds the rewrite size threshold."""
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace(
        spark.range(2000, numPartitions=1).withColumn(
            "name", md5(col("id").cast("string"))
        )
    )
    with settings(spark, {MAX_REWRITE_BYTES.name: "1000"}):
        yield dataset


def test_small_updates_do_not_rewrite_large_dataset(large, items, ids):
    [base_file] = parquet_files(large.path)
    large.update(
        ["id"],
        items((1, "one"), (5000, "new"), (5001, "brief")),
        removed=ids(1, 2, 3, 3, None),
    )
    large.update(["id"], items((3, "back")), removed=ids(5001))
    large.reclaim()

    assert large.read().count() == 2000
    assert rows(large.read().filter("id IN (1, 2, 3) OR id >= 2000")) == [
        (1, "one"),
        (3, "back"),
        (5000, "new"),
    ]
    [overlay_file] = parquet_files(large.path) - {base_file}
    assert overlay_file.stat().st_size < base_file.stat().st_size / 20


def test_overlay_is_merged_when_cumulative_cost_reaches_rewrite_cost(spark, large):
    [base_file] = parquet_files(large.path)
    updates_df = spark.range(800).withColumn(
        "name", upper(md5(col("id").cast("string")))
    )
    large.update(["id"], updates_df)
    large.reclaim()
    assert base_file.exists()
    for _ in range(2):
        large.update(["id"], updates_df)
    large.reclaim()
    assert not base_file.exists()
    assert large.read().count() == 2000
    assert rows(large.read().filter("id < 800")) == rows(updates_df)


def test_marks_commit_atomically_with_rows_and_persist_until_overwritten(
    spark, large, items
):
    large.update(["id"], items((1, "one")), bookmark=7)
    with stopping_before_commit(large):
        large.replace(items(), bookmark=8)
    large.replace(items(), other=1)
    assert [
        Dataset(spark, large.path).mark(name) for name in ("bookmark", "other")
    ] == [7, 1]


def test_reclaim_retains_requested_number_of_versions(large, items):
    for name in "ab":
        large.update(["id"], items((1, name)))
    large.reclaim(keep=2)
    assert rows(large.read(version=2).filter("id = 1")) == [(1, "a")]
    with pytest.raises(MissingTable):
        large.read(version=1)


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_paths(
    spark, tmp_path, items, monkeypatch
):
    monkeypatch.setattr(scratch, "_handed_out", set())
    (tmp_path / "not-ours").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = scratch.materialize(items((1, "a")))
    assert all(
        local_path(file).is_relative_to(tmp_path)
        for file in materialized_df.inputFiles()
    )
    scratch.clear_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]


def test_release_deletes_materialized_files(items):
    materialized_df = scratch.materialize(items((1, "a")))
    files = [local_path(file) for file in materialized_df.inputFiles()]
    scratch.release(materialized_df)
    assert files and not any(file.exists() for file in files)


def test_update_creates_one_commit_with_or_without_overlay_merge(spark, large):
    for version in range(2, 7):
        updates_df = spark.range(800).withColumn(
            "name", md5(concat_ws("-", "id", lit(version)))
        )
        large.update(["id"], updates_df)
        assert large.version == version
        assert large.read().exceptAll(large.read(version - 1)).count() == 800


def test_commit_does_not_list_previous_commits(large, items, monkeypatch):
    monkeypatch.setattr(
        large._files,
        "names_in",
        lambda directory: pytest.fail(f"{directory} was listed"),
    )
    large.update(["id"], items((1, "one")))
