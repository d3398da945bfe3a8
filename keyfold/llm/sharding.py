"""Split a corpus into shards that preserve its source mixture, using proportional stratified interleaving.

Rows are ranked within their source in a seeded random order, then ordered globally by rank as a fraction of the source
size. Any contiguous span of that order contains each source proportionally, so it can be split into equal-sized shards.

Both orders are numbered without a global sort or a window over an entire source: rows are bucketed into small ranges,
each range is numbered independently, and a cumulative sum of the range sizes gives their start offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from keyfold.functions.columns import columns, serialize_row
from keyfold.llm.documents import seeded_uniform, compute_partition_count
from keyfold.sources.scratch import materialize

RANGE_ROWS = 250_000


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return each row as a ``document`` struct with its ``shard`` and its ``slot`` in that shard, contiguous from 0.

    Shard sizes differ by at most one row. Assignment is based only on ``doc_id`` and ``source``, and null is a valid
    value for both. Rows that match on both get adjacent ranks, ordered by a content hash, so reruns are deterministic.
    Other columns may have any name and type, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_rows = docs.count()
    num_ranges = compute_partition_count(docs.sparkSession, num_rows, RANGE_ROWS)
    rows = docs.select(
        struct(*columns(docs.columns)).alias("document"),
        struct("source").alias("stratum"),
        seeded_uniform(seed, "doc_id").alias("draw"),
    ).withColumn("range", floor(col("draw") * num_ranges))
    source_offsets = _range_offsets(rows, ["stratum"])
    ranked = _with_row_numbers(
        rows,
        source_offsets,
        ["stratum"],
        [col("draw"), xxhash64(serialize_row(["document"]))],
    )

    def interleave(df: DataFrame) -> DataFrame:
        # Give each source its own phase; otherwise all single-row sources would cluster in the middle of the order.
        fraction = (
            col("number") + seeded_uniform(seed, lit("phase"), "stratum")
        ) / col("total")
        return df.withColumns(
            {"fraction": fraction, "range": floor(fraction * num_ranges)}
        ).drop("number", "total")

    # Generate the ranks from the per-source counts, so the global offsets need no extra scan of the documents.
    ranks = explode(sequence("start", col("start") + col("count") - 1)).alias("number")
    offsets = _range_offsets(
        interleave(
            source_offsets.repartition("range").select("stratum", "total", ranks)
        ),
        [],
    )
    indexed = _with_row_numbers(
        interleave(ranked), offsets, [], [col("fraction"), col("stratum")]
    )

    shard = _integer_divide(col("number") * num_shards, max(num_rows, 1))
    shard_start = _integer_divide(shard * num_rows + (num_shards - 1), num_shards)
    return indexed.select(
        "document",
        shard.cast("int").alias("shard"),
        (col("number") - shard_start).alias("slot"),
    )


def write_shards(assignments: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output partitioned by shard, with each file sorted by slot, without another shuffle."""
    assignments.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _range_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count``, ``start`` offset and group ``total`` for each ``range`` within a group of ``keys``."""
    group_window = Window.partitionBy(*keys)
    start = F.sum("count").over(group_window.orderBy("range")) - col("count")
    counts = df.groupBy(*keys, "range").count()
    return materialize(
        counts.withColumns({"start": start, "total": F.sum("count").over(group_window)})
    )


def _with_row_numbers(
    df: DataFrame, offsets: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 0-based ``number`` within its group and the group's ``total`` row count."""
    range_keys = [*keys, "range"]
    ranked = df.withColumn(
        "number",
        row_number().over(Window.partitionBy(range_keys).orderBy(*order_by)) - 1,
    )
    return (
        ranked.join(offsets, range_keys)
        .withColumn("number", col("start") + col("number"))
        .drop("start", "count")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("bigint"))
