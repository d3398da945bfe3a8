"""Statistics, compaction retention and write layout for the date partitions of a history table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_of,
    all_not_null,
    quoted_col,
    columns,
)
from keyfold.functions.dates import is_date_partition
from keyfold.operators.index import index_entries
from keyfold.operators.snapshot import flag_live, get_timestamps_as_of

# Minimum row count that justifies a separate task and output file.
_MIN_SLICE_ROWS = 50_000


def filter_partitions(
    df: DataFrame,
    partitions: Collection[str] | None = None,
    without: Collection[str] = (),
) -> DataFrame:
    """Return the rows in the given date partitions (all by default), excluding the partitions in ``without``."""
    if without:
        df = df.filter(~col(PARTITION_COL).isin(list(without)))
    return (
        df
        if partitions is None
        else df.filter(col(PARTITION_COL).isin(list(partitions)))
    )


def count_rows_by_partition(df: DataFrame) -> dict[str, int]:
    """Return the row count of each date partition. Only one value per day is collected, regardless of input size."""
    return dict(df.groupBy(PARTITION_COL).count().collect())


def partition_checksums(index: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Return a checksum of the index entries referencing each date partition. The index is scanned but not shuffled."""
    checksum = concat_ws(
        ":", F.count("*"), bit_xor(xxhash64(*columns([*keys, TIMESTAMP_COL])))
    )
    return dict(index.groupBy(PARTITION_COL).agg(checksum).collect())


def checksum_entry_count(checksum: str | None) -> int:
    """Return the entry count encoded in a ``partition_checksums`` value, or 0 if the partition has no checksum."""
    return int(checksum.partition(":")[0]) if checksum else 0


def repartition_for_write(
    df: DataFrame, row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Repartition rows to write a small number of well-sized files per date partition.

    Spark coalesces small partitions and splits large ones by byte size. Given approximate ``row_counts``, partitions
    with too many rows for one task are also split by salting, regardless of how well they compress.
    """
    row_counts = row_counts or {}
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_rows = max(sum(row_counts.values()) / (2 * num_tasks), _MIN_SLICE_ROWS)
    # Rounding slice counts up to powers of two limits the expression to a few branches, each a set lookup.
    partitions_by_slice_count = defaultdict(list)
    for partition, row_count in row_counts.items():
        if row_count > target_rows:
            partitions_by_slice_count[
                2 ** math.ceil(math.log2(row_count / target_rows))
            ].append(partition)
    num_slices = coalesce(
        *(
            when(col(PARTITION_COL).isin(names), count)
            for count, names in partitions_by_slice_count.items()
        ),
        lit(1),
    )
    salted = df.withColumn("_slice", spark_partition_id() % num_slices)
    return salted.hint("rebalance", PARTITION_COL, "_slice").drop("_slice")


def describe_partitions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row, key and batch counts and the timestamp range for each partition."""
    return history.groupBy(PARTITION_COL).agg(
        F.count("*").alias("row_count"),
        count_if(col(TIMESTAMP_COL).isNull()).alias("unstamped_rows"),
        count_distinct(*columns(keys)).alias("distinct_keys"),
        count_distinct(TIMESTAMP_COL).alias("batches"),
        F.min(TIMESTAMP_COL).alias("first_stamp"),
        F.max(TIMESTAMP_COL).alias("last_stamp"),
        is_date_partition(col(PARTITION_COL)).alias("is_date_folder"),
    )


def partition_staleness(
    history: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return live and stale row counts for each partition. Only the key and version columns are read."""
    row_count = F.count("*")
    stale_count = count_if(~col("is_live"))
    return (
        flag_live(index_entries(history, keys), index, keys)
        .groupBy(PARTITION_COL)
        .agg(
            row_count.alias("row_count"),
            (row_count - stale_count).alias("live_rows"),
            stale_count.alias("stale_rows"),
            (stale_count / row_count).alias("stale_share"),
        )
    )


def rank_for_compaction(
    history: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each partition's staleness, ``advice`` (drop, keep or rewrite) and ``priority`` by stale row count."""
    action = (
        when(col("live_rows") == 0, "drop")
        .when(col("stale_rows") == 0, "keep")
        .otherwise("rewrite")
    )
    # A global window is safe here because there is only one row per date partition.
    priority_window = Window.orderBy(desc("stale_rows"), PARTITION_COL)
    return partition_staleness(history, index, keys).withColumns(
        {
            "advice": action,
            "priority": row_number().over(priority_window).cast("bigint"),
        }
    )


def retained_rows(
    history: DataFrame, index: DataFrame, keys: Sequence[str], cutoff: int
) -> DataFrame:
    """Return the rows needed for the current snapshot and for time travel back to ``cutoff``.

    Rows after the cutoff are retained without a join. Older rows are retained if they are live or are their key's
    latest version as of the cutoff; that version is retained in every partition that contains it.
    """
    valid_rows = history.filter(all_not_null(keys))
    cutoff_versions = get_timestamps_as_of(valid_rows, keys, cutoff).withColumn(
        PARTITION_COL, lit(None).cast("string")
    )
    required = cutoff_versions.unionByName(index_entries(index, keys)).select(
        struct("*").alias("_needed")
    )
    entry = col("_needed")
    version_matches = all_of(
        quoted_col(name) == entry[name] for name in [*keys, TIMESTAMP_COL]
    )
    partition_matches = entry[PARTITION_COL].isNull() | (
        entry[PARTITION_COL] == col(PARTITION_COL)
    )
    older_rows = valid_rows.filter(col(TIMESTAMP_COL) <= cutoff).join(
        required, version_matches & partition_matches, "left_semi"
    )
    return older_rows.unionByName(valid_rows.filter(col(TIMESTAMP_COL) > cutoff))
