"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from keyfold.functions.columns import (
    PARTITION_COL,
    all_of,
    all_not_null,
    quoted_col,
    columns,
)

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_LOG_REGISTERS = 14
# Frequent-item sketches are first merged in this many groups, so that no task receives a sketch from every other task.
_MERGE_GROUPS = 256
# A Bloom filter block has eight 64-bit words. At 40 keys per block, the false positive rate is about 0.3%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40


def estimate_folder_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each partition, count the rows with a non-null key and estimate its distinct and cumulative distinct keys."""
    sketch = hll_sketch_agg(xxhash64(*columns(keys)), _LOG_REGISTERS)
    by_partition = history.filter(all_not_null(keys)).groupBy(PARTITION_COL)
    sketches = by_partition.agg(count("*").alias("row_count"), sketch.alias("keys"))
    # The unpartitioned window only processes one sketch per date partition.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy(PARTITION_COL))
    return sketches.select(
        PARTITION_COL,
        "row_count",
        hll_sketch_estimate("keys").alias("approx_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_keys_so_far"),
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's row count and one column per named approximate quantile of ``value_col``."""
    estimates = percentile_approx(
        quoted_col(value_col), list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(quoted_col(group_col)).agg(
        count("*").alias("row_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def estimate_hot_keys(
    df: DataFrame, key: str, min_share: float, relative_error: float = 0.1
) -> DataFrame:
    """Find the non-null keys with at least ``min_share`` of the rows, and their ``approx_rows``, in a single pass.

    Counts are accurate to within ``relative_error`` of that share, so the result may include keys that are below the
    threshold by up to twice that margin.
    """
    if not (0 < min_share <= 1 and 0 < relative_error < 0.5):
        raise ValueError(
            "The share must lie between 0 and 1, and the relative error below one half"
        )
    tolerance = relative_error * min_share
    max_items_tracked = math.ceil(4 / tolerance)
    top_k = math.ceil(1 / (min_share - 2 * tolerance))
    merged = (
        df.filter(quoted_col(key).isNotNull())
        .select(
            quoted_col(key).alias("item"),
            pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("group"),
        )
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        )
        # Group by a constant so that empty input yields no row; a global aggregate would have no sketch to return.
        .groupBy(lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    return (
        merged.select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= (min_share - tolerance) * col("rows"))
        .select(col("item").alias(key), col("count").alias("approx_rows"))
    )


def bloom_block_count(key_count: int) -> int:
    """Return the number of Bloom filter blocks needed for ``key_count`` keys."""
    return max(1, math.ceil(key_count / _KEYS_PER_BLOCK))


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    """Build a blocked Bloom filter of the keys, at about 13 bits per key, as a DataFrame with one row per block.

    All bits of a key fall in one block, so the filter is built with an aggregation and probed with a join. It never
    has to fit on one machine.
    """
    words = [bit_or(mask).alias(name) for name, mask in _bloom_bits(keys).items()]
    return (
        df.filter(all_not_null(keys))
        .groupBy(_bloom_block(keys, block_count).alias("_block"))
        .agg(*words)
    )


def probe_bloom(
    df: DataFrame,
    bloom_filter: DataFrame,
    keys: Sequence[str],
    block_count: int,
    output_col: str,
) -> DataFrame:
    """Add the boolean column ``output_col``, which is false only for keys that are definitely not in the filter."""
    might_contain = all_of(
        col(name).bitwiseAND(mask) != 0 for name, mask in _bloom_bits(keys).items()
    )
    probed = df.withColumn("_block", _bloom_block(keys, block_count)).join(
        bloom_filter, "_block", "left"
    )
    return probed.select(
        *columns(df.columns), coalesce(might_contain, lit(False)).alias(output_col)
    )


def in_key_sample(keys: Sequence[str], fraction: float, seed: int = 0) -> Column:
    """Return a deterministic, hash-based sampling predicate that selects the same keys across tables without a join."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *columns(keys)), 11) / 2**53
    return all_not_null(keys) & (uniform_hash < fraction)


def _bloom_block(keys: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), *columns(keys)), lit(block_count))


def _bloom_bits(keys: Sequence[str]) -> dict[str, Column]:
    """Return a single-bit mask for each word of a block, each derived from a different six bits of the key's hash."""
    key_hash = xxhash64(lit("bits"), *columns(keys))
    one = lit(1).cast("bigint")
    return {
        f"_word_{word_index}": call_function(
            "shiftleft",
            one,
            shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int"),
        )
        for word_index in range(_WORDS_PER_BLOCK)
    }
