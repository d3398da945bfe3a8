"""Test the operators' physical plans on large, skewed tables where one key holds a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    current_date,
    floor,
    lit,
    md5,
    nullif,
    sha2,
    spark_partition_id,
    when,
)

from keyfold import KeyedTable
from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL
from keyfold.operators.folders import (
    repartition_for_write,
    count_rows_by_partition,
    partition_staleness,
    retained_rows,
)
from keyfold.operators.index import index_entries, get_latest_entries, upsert_entries
from keyfold.operators.screening import among, without
from keyfold.operators.skew import lookup, needs_salting, apply_version_window
from keyfold.operators.snapshot import get_current_values, flag_live, get_rows_as_of
from keyfold.operators.versions import join_as_of_day, build_validity_periods
from tests.support import (
    LARGE_TABLE_SETTINGS,
    executed_plan,
    rows,
    settings,
    measure_shuffle_write,
)

NUM_ROWS = 30_000
# Spark's skewed partition thresholds, scaled down to the size of the test data.
SMALL_PARTITION_SETTINGS = {
    **LARGE_TABLE_SETTINGS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def hot(spark, tmp_path_factory):
    """Return a skewed table of about 100 keys over three days, where one live version holds a third of the rows."""
    table_dir = tmp_path_factory.mktemp("hot")
    is_hot_key = col("id") % 3 == 0
    day = when(is_hot_key, 3).otherwise(col("id") % 3)
    history_df = spark.range(NUM_ROWS, numPartitions=8).select(
        when(is_hot_key, -1).otherwise(col("id") % 100).alias("key"),
        md5(col("id").cast("string")).alias("wide"),
        col("id").alias("number"),
        day.cast("bigint").alias(TIMESTAMP_COL),
        concat(lit("2024010"), day).alias(PARTITION_COL),
    )
    history_df.write.partitionBy(PARTITION_COL).parquet(str(table_dir / "history"))
    get_latest_entries(history_df, ["key"]).write.parquet(str(table_dir / "index"))
    return KeyedTable(spark, str(table_dir), "hot", "key").attach(
        str(table_dir / "history"), str(table_dir / "index")
    )


def test_view_pushes_filters_to_both_scans_and_prunes_columns(spark, hot):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            hot.publish("hot")
            .filter(f"key = 5 AND {PARTITION_COL} = '20240102'")
            .select("number")
        )
    history_scan, index_scan = (
        line for line in plan.splitlines() if "FileScan" in line
    )
    assert "EqualTo(key,5)" in history_scan and "EqualTo(key,5)" in index_scan
    assert re.search(r"PartitionFilters: \[[^]]*20240102", history_scan)
    assert "wide" not in history_scan


def test_large_table_snapshot_shuffles_each_side_once(spark, hot):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert executed_plan(hot.snapshot()).count("Exchange") == 2


def test_small_batch_upsert_does_not_shuffle_index(hot):
    entries_df = index_entries(hot.history(["20240101"]), hot.keys).filter("key = 1")
    assert "Exchange hashpartitioning" not in executed_plan(
        upsert_entries(hot.index(), entries_df, hot.keys)
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda table: table.snapshot(), id="snapshot"),
        pytest.param(lambda table: table.get(table.index()), id="get"),
        pytest.param(
            lambda table: flag_live(table.history(), table.index(), table.keys),
            id="flag_live",
        ),
        pytest.param(
            lambda table: get_rows_as_of(table.history(), table.keys, 3), id="as_of"
        ),
        pytest.param(
            lambda table: retained_rows(table.history(), table.index(), table.keys, 3),
            id="retention",
        ),
        pytest.param(
            lambda table: join_as_of_day(
                table.history().withColumn("day", current_date()),
                table.history(),
                table.keys,
                "day",
                [],
            ),
            id="as_of_join",
        ),
    ],
)
def test_wide_row_joins_trigger_aqe_skew_optimization(spark, hot, operator):
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert "skew=true" in executed_plan(operator(hot))


def test_compaction_planning_prunes_data_columns(hot):
    assert "wide" not in executed_plan(
        partition_staleness(hot.history(), hot.index(), hot.keys)
    )


def test_skewed_version_is_partially_aggregated_before_shuffle(spark, hot):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = executed_plan(
            get_current_values(hot.history(), hot.index(), hot.keys, ["number"])
        )
    assert re.search(r"Exchange[^\n]*\n[^\n]*HashAggregate[^\n]*partial_max", plan)
    assert plan.count("Exchange") == 2


def test_large_table_lookup_distributes_hot_key_across_tasks(spark, hot):
    lookup_df = (
        hot.index().filter("key <> 7").select("key", col(TIMESTAMP_COL).alias("found"))
    )
    # Simulate a large dataset: one task per file and no partition coalescing.
    no_coalesce_settings = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {**SMALL_PARTITION_SETTINGS, **no_coalesce_settings}):
        joined_df = lookup(hot.history(), lookup_df, ["key"])
        rows_per_task = Counter(
            row[-1]
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
        )
        assert max(rows_per_task.values()) < 1.3 * NUM_ROWS / 8
        assert rows(joined_df) == rows(hot.history().join(lookup_df, "key", "left"))


def test_lookup_scans_and_shuffles_each_side_once_without_replicating_keys(spark, hot):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = executed_plan(
            lookup(
                hot.history(),
                hot.index().select("key", col(TIMESTAMP_COL).alias("found")),
                ["key"],
            )
        )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        2,
        1,
    )


def test_lookup_triggers_skew_optimization_between_aggregations_on_join_key(spark, hot):
    with settings(spark, SMALL_PARTITION_SETTINGS):
        joined_df = lookup(hot.history(), hot.index().groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.max("wide"), F.sum("count"))
        )


@pytest.mark.parametrize(
    ("screened", "how"), [(among, "left_semi"), (without, "left_anti")]
)
def test_prefiltered_join_matches_plain_join_and_shuffles_only_candidate_rows(
    spark, hot, screened, how
):
    keys_df = spark.range(-1, 100).select(
        nullif(col("id").cast("int") * 7, lit(0)).alias("number")
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        result_df = screened(hot.history(), keys_df, ["number"])
        assert measure_shuffle_write(spark, result_df.collect).rows < 500
    assert rows(result_df, "number") == rows(
        hot.history().join(keys_df, "number", how), "number"
    )


def test_wide_rows_are_not_shuffled_after_small_update_to_every_compacted_partition(
    spark, tmp_path
):
    wide_col = concat(
        *(sha2(concat_ws("-", "id", lit(i)), 512) for i in range(8))
    ).alias("wide")
    history_df = spark.range(20_000).select(
        "id", wide_col, lit(1).cast("bigint").alias(TIMESTAMP_COL)
    )
    history_df = history_df.withColumn(
        PARTITION_COL, concat(lit("2024010"), col("id") % 4 + 1)
    )
    table = KeyedTable(spark, str(tmp_path), "wide", "id").load(history_df, history_df)
    table.compact()
    max_shuffle_bytes = 20_000 * 1024 / 10  # 10% of the table size

    def check_snapshot():
        assert rows(
            table.snapshot().agg(count("*"), count_if(col("wide") == "new"))
        ) == [(20_000, 8)]

    with settings(spark, LARGE_TABLE_SETTINGS):
        table.upsert(spark.range(8).withColumn("wide", lit("new")), 2, "20240105")
        assert measure_shuffle_write(spark, table.index().collect).rows < 100
        assert measure_shuffle_write(spark, check_snapshot).size < max_shuffle_bytes
        assert measure_shuffle_write(spark, table.compact).size < max_shuffle_bytes
    check_snapshot()
    assert table.history().count() == 20_000


def test_write_uses_multiple_tasks_for_skewed_partition_and_one_per_small_partition(
    spark,
):
    partition = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 40).cast("string")
    )
    skewed_df = spark.range(1_200_000, numPartitions=8).select(
        partition.alias(PARTITION_COL)
    )
    repartitioned_df = repartition_for_write(
        skewed_df, count_rows_by_partition(skewed_df)
    ).withColumn("task", spark_partition_id())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tasks_per_partition = dict(
            rows(repartitioned_df.groupBy(PARTITION_COL).agg(count_distinct("task")))
        )
    assert tasks_per_partition.pop("hot") >= 4
    assert set(tasks_per_partition.values()) == {1}


@pytest.fixture
def restless(spark):
    """Return a single-key history with 1,000 versions per day and a value change every 700 versions."""
    row_id = col("id")
    return spark.range(NUM_ROWS).select(
        lit(1).alias("key"),
        (row_id * 86_400).alias(TIMESTAMP_COL),
        (floor(row_id / 700) % 2).alias("value"),
    )


def test_salting_splits_hot_key_versions_across_window_partitions(hot, restless):
    max_group_sizes = []

    def record_max_group_size(versions_df, partition_cols):
        max_group_sizes.append(
            versions_df.groupBy(partition_cols).count().agg(F.max("count")).first()[0]
        )
        return versions_df

    apply_version_window(
        restless, ["key"], record_max_group_size, needs_salting(restless)
    )
    assert max_group_sizes == [1000, 998]
    assert not needs_salting(hot.history())


def test_validity_periods_span_daily_salt_buckets_of_hot_key(restless):
    periods_df = build_validity_periods(
        restless, restless.select("key").distinct(), ["key"], ["value"]
    )
    expected = [
        (start * 86_400, min(700, NUM_ROWS - start), start + 700 > NUM_ROWS)
        for start in range(0, NUM_ROWS, 700)
    ]
    assert rows(periods_df, "valid_from", "versions", "is_current") == expected
