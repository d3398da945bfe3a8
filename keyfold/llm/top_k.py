"""Exact top-k search by inner product between integer vectors.

Items are scanned in descending order of norm, so a query can stop at the first item whose norm is too small to reach
its top k. Rotating onto the items' singular vectors concentrates each inner product in the leading dimensions, and
the residual is bounded by Cauchy-Schwarz. Exact products are computed only for items whose upper bound reaches the
query's k-th best score. This follows Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender
Systems" (2017).

Spark range-partitions the items by norm into blocks. Every query searches the first block, and the resulting scores
are used to prune the remaining blocks. Neither side is broadcast, and a task holds one block from each side.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from keyfold.llm.arrays import expand_run_lengths
from keyfold.llm.documents import seeded_uniform
from keyfold.sources.scratch import materialize, release

ITEM_BLOCK = 8192
QUERY_BLOCK = 2048
# Maximum number of items used to fit the rotation. Any rotation gives exact results; a good one prunes more.
ROTATION_SAMPLE = 4096
# Partial inner products cover the leading directions that account for this fraction of the items' squared norm.
HEAD_SHARE = 0.8

_NO_SCORE = np.iinfo(np.int64).min
# Bounds are widened by this fraction of the maximum possible product, which far exceeds their rounding error.
_MARGIN = 1e-9
_MAX_STRIP_SIZE = 512
_PRODUCT_TERMS = 2**20


class Rotation(NamedTuple):
    """The leading singular vectors of the items, stored as the columns of ``head``."""

    head: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Rotation:
        """Fit the rotation to a matrix of item vectors."""
        sample = sample.astype(np.float64)
        directions, energy, _ = np.linalg.svd(sample.T @ sample)
        return cls(
            directions[
                :, : 1 + np.searchsorted(np.cumsum(energy), HEAD_SHARE * energy.sum())
            ]
        )

    def bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leading coordinates and residual norm.

        The inner product of two such rows is an upper bound on that of the original vectors.
        """
        leading = vectors @ self.head
        return np.column_stack(
            [leading, np.linalg.norm(vectors - leading @ self.head.T, axis=1)]
        )


class TopKResult(NamedTuple):
    """The top items for each query, keyed by query row index, and the number of exact inner products computed."""

    query: np.ndarray
    item_id: np.ndarray
    score: np.ndarray
    products: int


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    item_block: int = ITEM_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring items per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    ID, and ties go to the smaller ID. Rows with a null ID, vector or component are dropped. Rows are deduplicated by
    ID, keeping the greatest vector. Shorter vectors are zero-padded, and the result is empty if either input is.
    Raises ``ValueError`` if the norms are large enough for a score to overflow 64 bits. Block sizes do not affect the
    result.
    """
    queries = materialize(_with_norms(queries))
    items = materialize(_with_norms(items))
    summary_aggs = [
        count("*"),
        coalesce(F.max(size("vector")), lit(0)),
        coalesce(F.max("length"), lit(0.0)),
    ]
    counts, max_dims, max_norms = zip(
        queries.agg(*summary_aggs).first(), items.agg(*summary_aggs).first()
    )
    if math.prod(max_norms) >= 2**63 * (1 - _MARGIN):
        raise ValueError(
            "The vectors are too long for their inner products to fit 64 bits"
        )
    dim = max(1, *max_dims)
    sample = (
        items.orderBy(seeded_uniform(0, "vec_id"))
        .limit(ROTATION_SAMPLE)
        .select("vector")
        .toArrow()
    )
    rotation = Rotation.fit(_to_matrix(sample["vector"], dim))

    items_by_norm = items.repartitionByRange(
        max(1, math.ceil(counts[1] / item_block)), desc("length"), "vec_id"
    )
    blocks = materialize(items_by_norm.withColumn("block", spark_partition_id()))
    release(items)
    num_query_buckets = max(1, math.ceil(counts[0] / query_block))
    queries = queries.withColumn("lane", pmod(F.hash("vec_id"), lit(num_query_buckets)))

    def search_blocks(query_block_pairs: DataFrame) -> DataFrame:
        def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
            query_ids = query_table["vec_id"].to_numpy()
            item_ids = item_table["vec_id"].to_numpy()
            thresholds = pc.fill_null(query_table["floor"], _NO_SCORE).to_numpy()
            vectors = _to_matrix(query_table["vector"], dim), _to_matrix(
                item_table["vector"], dim
            )
            result = scan_top_k(*vectors, query_ids, item_ids, thresholds, k, rotation)
            return pa.table(
                {
                    "query_id": query_ids[result.query],
                    "vec_id": result.item_id,
                    "score": result.score,
                }
            )

        buckets_by_block = query_block_pairs.groupBy("block").agg(
            collect_set("lane").alias("lanes")
        )
        tile_items = blocks.join(buckets_by_block, "block").select(
            "block", explode("lanes").alias("lane"), "vec_id", "vector"
        )
        tile_queries = query_block_pairs.select(
            "block", "lane", "vec_id", "vector", "floor"
        )
        tiles = tile_queries.groupBy("block", "lane").cogroup(
            tile_items.groupBy("block", "lane")
        )
        return tiles.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score bigint"
        )

    initial_hits = materialize(
        search_blocks(
            queries.withColumns({"block": lit(0), "floor": lit(None).cast("bigint")})
        )
    )
    thresholds = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    remaining_hits = search_blocks(
        _remaining_candidate_blocks(queries.join(thresholds, "vec_id", "left"), blocks)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        initial_hits.union(remaining_hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def scan_top_k(
    queries: np.ndarray,
    items: np.ndarray,
    query_ids: np.ndarray,
    item_ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    rotation: Rotation,
) -> TopKResult:
    """Find each query's top ``k`` items scoring at or above its threshold, scanning in descending order of norm."""
    query_norms = np.linalg.norm(queries, axis=1)
    item_norms = np.linalg.norm(items, axis=1)
    order = np.lexsort((item_ids, -item_norms))
    items = items[order]
    item_ids = item_ids[order]
    item_norms = item_norms[order]
    query_bounds = rotation.bounding(queries)
    item_bounds = rotation.bounding(items)
    thresholds = thresholds.copy()
    best = np.zeros((3, 0), np.int64)
    num_products = 0
    # Start with small strips, because little can be pruned while the thresholds are still low.
    start, strip_size = 0, min(4 * k, _MAX_STRIP_SIZE)
    while start < len(items):
        max_scores = query_norms * item_norms[start]
        active = np.flatnonzero(max_scores * (1 + _MARGIN) >= thresholds)
        if not len(active):
            break
        bounds = query_bounds[active] @ item_bounds[start : start + strip_size].T
        rows, columns = np.nonzero(
            bounds >= (thresholds - max_scores * _MARGIN)[active, None]
        )
        rows, columns = active[rows], start + columns
        scores = _inner_products(queries, items, rows, columns)
        is_candidate = (scores >= thresholds[rows]) & (
            query_ids[rows] != item_ids[columns]
        )
        best = np.hstack(
            [best, np.array([rows, item_ids[columns], scores])[:, is_candidate]]
        )
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        _, rank = expand_run_lengths(np.bincount(best[0]))
        thresholds[best[0, rank == k - 1]] = best[2, rank == k - 1]
        best = best[:, rank < k]
        start = start + strip_size
        strip_size = min(2 * strip_size, _MAX_STRIP_SIZE)
        num_products = num_products + len(rows)
    return TopKResult(*best, num_products)


def _remaining_candidate_blocks(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each query with every ``block`` after the first whose score bound reaches its threshold (``floor``)."""
    # Collects only one value per item block to the driver.
    max_norm_by_block = dict(blocks.groupBy("block").agg(F.max("length")).collect())
    max_norms = lit(
        [
            max_norm_by_block.get(block, 0.0)
            for block in range(max(max_norm_by_block, default=0) + 1)
        ]
    )
    query_block_pairs = queries.select(
        "*", posexplode(max_norms).alias("block", "longest")
    )
    is_candidate = col("floor").isNull() | (
        col("length") * col("longest") * (1 + _MARGIN) >= col("floor")
    )
    return query_block_pairs.filter((col("block") > 0) & is_candidate)


def _with_norms(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", sqrt(squared_norm))
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _inner_products(
    queries: np.ndarray, items: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    num_chunks = 1 + len(rows) * queries.shape[1] // _PRODUCT_TERMS
    chunks = zip(np.array_split(rows, num_chunks), np.array_split(columns, num_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", queries[left], items[right]) for left, right in chunks]
    )
