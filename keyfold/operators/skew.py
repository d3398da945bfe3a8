"""Skew-resistant joins and windows for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from keyfold.functions.columns import TIMESTAMP_COL, all_of, quoted_col, columns
from keyfold.functions.dates import epoch_day
from keyfold.settings import MAX_VERSIONS_PER_WINDOW

# Number of hash buckets per shuffle partition used to count keys.
_BUCKETS_PER_TASK = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is reliable for stored data but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for rows is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a lookup table with one or a few rows per key (left, inner, semi or anti).

    Spark broadcasts a lookup table that is within its size threshold. Otherwise each side is shuffled once, and
    adaptive query execution splits a hot key's partition across tasks. It only does so if no adjacent operator shares
    the join's partitioning, so the condition includes a redundant term that gives the join its own partitioning.
    """
    key_aliases = {key: f"_their_key_{i}" for i, key in enumerate(keys)}
    key_pairs = [(quoted_col(key), col(name)) for key, name in key_aliases.items()]
    key_pairs.append(tuple(greatest(side, side) for side in key_pairs[0]))
    join_condition = all_of(left == right for left, right in key_pairs)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def has_hot_key(keys_df: DataFrame) -> Column:
    """Return a predicate that is true for every key with more than half a task's share of the rows in ``keys_df``.

    Keys are counted by hash bucket, so no key is shuffled and only a few counts per shuffle partition are collected.
    The few other keys that share a bucket with a hot key are also treated as hot. The predicate is never null.
    """
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal values of different types hash differently, so the predicate casts to the types that were counted.
    key_hash = xxhash64(
        *(quoted_col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    bucket = pmod(key_hash, lit(_BUCKETS_PER_TASK * num_partitions))
    bucket_sizes = dict(keys_df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / (2 * num_partitions)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def needs_salting(history: DataFrame) -> bool:
    """Return whether a key may have too many versions for one window, using distinct timestamps as an upper bound."""
    return history.agg(approx_count_distinct(TIMESTAMP_COL)).first()[
        0
    ] > MAX_VERSIONS_PER_WINDOW.of(history.sparkSession)


def apply_version_window(
    versions: DataFrame,
    keys: Sequence[str],
    window_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    use_salting: bool,
) -> DataFrame:
    """Apply ``window_fn(df, partition_cols)``, which processes each group in timestamp order, to each key's versions.

    Without salting, rows are grouped by key. With ``use_salting``, keys are salted by day so that no task gets all of a
    hot key, and the function runs twice: first within each day, then across the first and last rows of all days (at
    most two per key and day).
    """
    if not use_salting:
        return window_fn(versions, keys)
    salted_keys = [*keys, "_lane"]
    first_pass = window_fn(
        versions.withColumn("_lane", epoch_day(col(TIMESTAMP_COL))), salted_keys
    )
    day_window = timestamp_window(salted_keys)
    is_interior = (
        lag(TIMESTAMP_COL).over(day_window).isNotNull()
        & lead(TIMESTAMP_COL).over(day_window).isNotNull()
    )
    return window_fn(
        first_pass.withColumn("_lane", when(is_interior, col("_lane"))), salted_keys
    ).drop("_lane")


def timestamp_window(partition_cols: Sequence[str]) -> WindowSpec:
    """Return the timestamp-ordered window for a function passed to ``apply_version_window``."""
    return Window.partitionBy(columns(partition_cols)).orderBy(TIMESTAMP_COL)
