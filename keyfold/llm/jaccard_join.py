"""A self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Documents with the same shingle set are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes that match on a band of their MinHash signatures share a bucket. Buckets are split into tiles of bounded size.
3. A task compares the signatures of a tile's pairs a few values at a time, and prunes a pair once its posterior
   probability of reaching the threshold is below the tolerance. A pair is assigned to its first matching band.
4. Texts are fetched only for the nodes of the remaining candidate pairs, and these pairs are verified exactly.
5. A tile emits each node's link count and one link that preserves connectivity. Pairs are never materialized as rows.

Bucket sizes are not capped. A large group of near duplicates would produce an oversized bucket in every band, so it
gets a dedicated bucket as a hub group (``gathering``). Its nodes that are close to a common pivot are guaranteed to be
linked, and are counted without being compared. If only clusters are needed, nodes similar to the group's most
representative node are not compared with each other. A small neighbour group (``family``) also gets a dedicated bucket,
so that its signatures and texts are not shuffled to many tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from keyfold.llm.arrays import to_record_batches, iter_sorted_groups
from keyfold.llm.documents import (
    keep_only,
    row_key,
    text_or_empty,
    join_texts,
    split_words,
)
from keyfold.llm.minhash import JaccardSimilarity, connected_component_roots
from keyfold.llm.workers import configure_arrow_batch_size
from keyfold.operators.clusters import connected_components
from keyfold.operators.screening import prefilter_by_keys
from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize, release

# A tile compares one block of a bucket with another. These are the approximate limits on nodes and shingles per block.
BLOCK_NODES = 256
BLOCK_SHINGLES = 400_000

# A node must share this many oversized buckets with a hub to join its group. Group buckets use sentinel band numbers.
_MEETINGS = 3
_GATHERED = -1
_FAMILY = -2
_CANDIDATES = pa.schema(
    {"tile": pa.int64(), "node": pa.int64(), "partners": pa.binary()}
)
_LINKS = pa.schema({"node": pa.int64(), "hub": pa.int64(), "links": pa.int64()})


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity | None = None,
    block_nodes: int = BLOCK_NODES,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id``, ``n_links``, ``kept`` and ``row_key``.

    Two documents are linked if their similarity reaches the threshold, by default 0.8 on five-word shingles.
    ``n_links`` counts the other rows linked to a document, including exact duplicates and repeated rows. A cluster is a
    connected component of the links; ``class_id`` is its smallest ``doc_id``, nulls last, and that document is
    ``kept``. There are no false positives, and a link exactly at the threshold is missed with a probability of a few
    times the tolerance.

    Words are compared without normalization. A text shorter than one shingle is linked only to texts with the same
    words, and null, empty and blank texts are linked to each other. Texts may have any length, other columns are
    ignored, and empty input returns no rows. ``block_nodes`` does not affect the result. If ``count_links`` is false,
    ``n_links`` is omitted; the clusters are the same, but near duplicates already known to share one are not compared.
    """
    configure_arrow_batch_size(docs.sparkSession)
    similarity = similarity or JaccardSimilarity()
    sketches = materialize(
        docs.select(row_key(), _sketch(similarity).alias("sketch")).select(
            "row_key", "sketch.*"
        )
    )
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    by_shingle_set = sketches.groupBy("set_hash", "size", "signature")
    distinct_sets = by_shingle_set.agg(
        count("*").alias("copies"), F.min(sort_key).alias("first")
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    members = _bucket_members(nodes, similarity)
    # Most nodes share no bucket, so filter them out before the joins below.
    colliding_nodes = materialize(prefilter_by_keys(nodes, members, ["node"]))
    hub_groups = _build_hub_groups(
        members.where(col("crowd") > block_nodes),
        colliding_nodes,
        docs,
        similarity,
        count_links,
    )
    neighbour_groups = materialize(
        _build_neighbour_groups(members, hub_groups, block_nodes)
    )
    memberships = materialize(
        _with_group_membership(members, hub_groups, neighbour_groups)
    )
    release(members, neighbour_groups)
    candidate_nodes = _prune(
        _assign_tiles(
            memberships, colliding_nodes.select("node", "signature"), block_nodes
        ),
        similarity,
    )
    candidates = materialize(
        lookup(
            candidate_nodes,
            colliding_nodes.select("node", "copies", "first.row_key"),
            ["node"],
        )
    )
    links = materialize(
        _verify_candidates(join_texts(candidates, docs), similarity).unionByName(
            _count_guaranteed_links(hub_groups)
        )
    )
    release(memberships, hub_groups, candidates)

    by_node = links.unionByName(
        connected_components(links), allowMissingColumns=True
    ).groupBy("node")
    node_stats = by_node.agg(
        F.sum("links").alias("links"), F.max("cluster_id").alias("cluster_id")
    )
    possible_duplicates = nodes.where(col("copies") > 1).unionByName(
        colliding_nodes.where(col("copies") == 1)
    )
    link_counts = lookup(possible_duplicates, node_stats, ["node"]).select(
        "set_hash",
        "first",
        coalesce("cluster_id", "node").alias("cluster_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    linked = materialize(link_counts.where(col("n_links") > 0))
    release(nodes, colliding_nodes, links)
    representatives = linked.groupBy("cluster_id").agg(
        F.min("first")["row_key"].alias("leader")
    )
    representative = coalesce("leader", "row_key")
    clusters = lookup(
        sketches, lookup(linked, representatives, ["cluster_id"]), ["set_hash"]
    ).select(
        "row_key.doc_id",
        representative["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (representative == col("row_key")).alias("kept"),
        "row_key",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity | None = None
) -> DataFrame:
    """Return one document per cluster found by ``find_near_duplicates``, with all its columns."""
    return keep_only(docs, find_near_duplicates(docs, similarity, count_links=False))


def _bucket_members(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the members of each multi-node bucket, with its node count (``crowd``) and smallest node (``least``)."""
    band_bytes = 2 * similarity.band_values
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    entries = banded.select("node", "size", "band", bucket.alias("bucket"))
    buckets = entries.groupBy("bucket", "band").agg(
        count("*").alias("crowd"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    # Near duplicates collide in most bands. Among buckets with identical members, only the first contributes new pairs.
    by_member_set = buckets.where(col("crowd") > 1).groupBy("crowd", "least", "roster")
    distinct_buckets = materialize(
        by_member_set.agg(
            min_by("bucket", "band").alias("bucket"), F.min("band").alias("band")
        )
    )
    members = materialize(
        lookup(
            prefilter_by_keys(entries, distinct_buckets, ["bucket"]),
            distinct_buckets,
            ["bucket", "band"],
            "inner",
        )
    )
    release(distinct_buckets)
    return members


def _find_frequent_hubs(oversized_buckets: DataFrame) -> DataFrame:
    """Return each ``node`` that often co-occurs with a hub in oversized buckets, with that hub as its ``gathering``.

    A bucket's hub is the member with the largest total bucket size across all bands. That node is central to its group
    and appears in nearly all of the group's buckets, which keeps the group from being split. The parts of a split group
    would be compared with each other in every band.
    """
    node_totals = oversized_buckets.groupBy("node").agg(F.sum("crowd").alias("company"))
    members = oversized_buckets.select("bucket", "node")
    hubs = (
        lookup(members, node_totals, ["node"])
        .groupBy("bucket")
        .agg(F.max(struct("company", "node")).alias("hub"))
    )
    cooccurrences = (
        lookup(members, hubs, ["bucket"])
        .groupBy("node", "hub")
        .count()
        .where(col("count") >= _MEETINGS)
    )
    return cooccurrences.groupBy("node").agg(
        max_by("hub.node", struct("count", "hub")).alias("gathering")
    )


def _build_hub_groups(
    oversized_buckets: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    similarity: JaccardSimilarity,
    count_links: bool,
) -> DataFrame:
    """Group nodes of oversized buckets by frequent hub (``gathering``), and flag those near the pivot (``is_close``).

    A group's pivot P is the set of shingles present in a majority of its nodes. If two sets lack a and b of these and
    have x and y others, their similarity is at least (|P| - a - b) / (|P| + x + y). This bound reaches a threshold t
    whenever both are close, meaning that a + t x and b + t y are at most (1 - t) |P| / 2.

    If links are not counted, close nodes only need to share a cluster. A node is then close if its exact similarity to
    the set nearest the pivot reaches the threshold.
    """
    node_metadata = nodes.select("node", "size", "copies", "first.row_key")
    hub_groups = materialize(
        node_metadata.join(_find_frequent_hubs(oversized_buckets), "node").withColumn(
            "is_close", lit(False)
        )
    )
    if hub_groups.isEmpty():
        return hub_groups
    shingle_sets = materialize(
        join_texts(hub_groups, docs)
        .withColumn("shingles", _shingles(similarity))
        .drop("text")
    )
    shingle_counts = (
        shingle_sets.select("gathering", explode("shingles").alias("shingle"))
        .groupBy("gathering", "shingle")
        .count()
    )
    with_group_sizes = lookup(
        shingle_counts,
        hub_groups.groupBy("gathering").agg(count("*").alias("nodes")),
        ["gathering"],
    )
    majority_shingles = with_group_sizes.where(2 * col("count") > col("nodes"))
    # The collected list is bounded: a pivot is at most twice the mean size of its group's sets.
    pivots = majority_shingles.groupBy("gathering").agg(
        collect_list("shingle").alias("pivot")
    )
    pivot_size, overlap = (
        size(column).cast("bigint")
        for column in ("pivot", array_intersect("shingles", "pivot"))
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    distance = denominator * (pivot_size - overlap) + numerator * (
        col("size") - overlap
    )
    if count_links:
        is_close = 2 * distance <= (denominator - numerator) * pivot_size
    else:
        nearest = min_by("shingles", struct(distance, "node"))
        pivots = (
            lookup(shingle_sets, pivots, ["gathering"])
            .groupBy("gathering")
            .agg(nearest.alias("pivot"))
        )
        is_close = denominator * overlap >= numerator * (
            pivot_size + col("size") - overlap
        )
    flagged = lookup(shingle_sets, pivots, ["gathering"]).withColumn(
        "is_close", col("pivot").isNotNull() & is_close
    )
    result = materialize(flagged.select(hub_groups.columns))
    release(hub_groups, shingle_sets)
    return result


def _count_guaranteed_links(hub_groups: DataFrame) -> DataFrame:
    close_nodes = hub_groups.where("is_close")
    totals = close_nodes.groupBy("gathering").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("total")
    )
    return lookup(close_nodes, totals, ["gathering"]).select(
        "node", "hub", (col("total") - col("copies")).alias("links")
    )


def _build_neighbour_groups(
    members: DataFrame, hub_groups: DataFrame, block_nodes: int
) -> DataFrame:
    """Group the nodes outside hub groups by their smallest neighbour in small buckets.

    Only groups of two to ``block_nodes`` nodes are returned. Different subsets of a near-duplicate group collide in
    each band, but nearly all members collide with its smallest node in some band. The group id (``family``) is one of
    the group's own nodes, so it never clashes with a hub group id.
    """
    small_buckets = members.where(col("crowd") <= block_nodes)
    neighbours = small_buckets.groupBy("node").agg(
        F.max("size").alias("size"), F.min("least").alias("least")
    )
    # A node has at most one block of such neighbours per band, which bounds the window partition size.
    group_window = Window.partitionBy("least")
    groups = neighbours.join(hub_groups, "node", "left_anti").select(
        "node",
        "size",
        F.min("node").over(group_window).alias("family"),
        count("*").over(group_window).alias("nodes"),
    )
    return groups.where(col("nodes").between(2, block_nodes)).drop("nodes")


def _with_group_membership(
    members: DataFrame, hub_groups: DataFrame, neighbour_groups: DataFrame
) -> DataFrame:
    """Union the members of band buckets and dedicated group buckets, with their group id (``kin``) there, if any.

    Pairs with the same ``kin`` are handled elsewhere: pairs within a hub or neighbour group in its dedicated bucket,
    and, within that bucket, pairs of a hub group's close nodes through their pivot.
    """
    node_columns = ["node", "size"]
    group_ids = hub_groups.select("node", col("gathering").alias("kin")).union(
        neighbour_groups.select("node", "family")
    )
    close_group_id = when(col("is_close"), col("gathering"))
    return (
        lookup(members.select("bucket", "band", *node_columns), group_ids, ["node"])
        .union(
            hub_groups.select(
                "gathering", lit(_GATHERED), *node_columns, close_group_id
            )
        )
        .union(
            neighbour_groups.select("family", lit(_FAMILY), *node_columns, lit(None))
        )
    )


def _assign_tiles(
    members: DataFrame, signatures: DataFrame, block_nodes: int
) -> DataFrame:
    """Replicate each member to every ``tile`` that includes its block, flagged as left side, right side or both.

    A bucket's largest ``kin`` group gets the last blocks, which are compared with the other blocks but not with each
    other. A signature is much wider than the rest of a member row, so it is joined only after the layout is computed.
    """
    bucket_keys = ["bucket", "band"]
    groups = members.groupBy(*bucket_keys, "kin").agg(
        count("*").alias("nodes"), F.sum("size").alias("shingles")
    )
    largest = F.max(
        when(col("kin").isNotNull(), struct("nodes", "kin", "shingles"))
    ).alias("core")
    totals = groups.groupBy(bucket_keys).agg(
        F.sum("nodes").alias("nodes"), F.sum("shingles").alias("shingles"), largest
    )

    def count_blocks(num_nodes: Column, num_shingles: Column) -> Column:
        return least(
            num_nodes,
            ceil(greatest(num_nodes / block_nodes, num_shingles / BLOCK_SHINGLES)),
        )

    core_nodes, core_shingles = (
        coalesce(name, lit(0)) for name in ("core.nodes", "core.shingles")
    )
    layouts = totals.select(
        *bucket_keys,
        col("core.kin").alias("core"),
        count_blocks(core_nodes, core_shingles).alias("core_blocks"),
        count_blocks(col("nodes") - core_nodes, col("shingles") - core_shingles).alias(
            "outer_blocks"
        ),
    ).where(col("outer_blocks") > 0)

    in_core = col("kin") == col("core")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    block = when(in_core, outer_blocks + pmod(xxhash64("node"), core_blocks)).otherwise(
        pmod(xxhash64("node"), outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    with_signatures = lookup(
        lookup(members, layouts, bucket_keys, "inner"), signatures, ["node"], "inner"
    )
    replicated = with_signatures.select(
        "*", block.alias("own"), explode(paired_blocks).alias("other")
    )
    # A bucket's tiles get consecutive ids, so they are distributed round-robin across tasks.
    low = least("own", "other")
    high = greatest("own", "other")
    return replicated.select(
        (
            shiftrightunsigned(xxhash64(*bucket_keys), 2)
            + shiftright(high * (high + 1), 1)
            + low
        ).alias("tile"),
        "node",
        "band",
        "signature",
        # Node ids are never negative, so this gives each ungrouped node a unique group id.
        coalesce("kin", -1 - col("node")).alias("kin"),
        (col("own") <= col("other")).alias("on_left"),
        (col("own") >= col("other")).alias("on_right"),
    )


def _prune(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each tile's nodes that remain in candidate pairs; ``partners`` is a bitmap of them in ascending order."""

    def prune_tile(tile: dict[str, list]) -> Iterable[tuple]:
        signatures = np.frombuffer(b"".join(tile["signature"]), "<u2").reshape(
            len(tile["node"]), -1
        )
        left = np.flatnonzero(tile["on_left"])
        right = np.flatnonzero(tile["on_right"])
        group_ids = np.array(tile["kin"])
        band = tile["band"][0]
        pair_mask = group_ids[left, None] != group_ids[right]
        if band == _FAMILY:
            pair_mask &= similarity.ever_met(signatures, left, right)
        elif band != _GATHERED:
            pair_mask &= similarity.first_met_in(band, signatures, left, right)
        rows, columns = np.nonzero(
            np.triu(pair_mask, 1) if np.array_equal(left, right) else pair_mask
        )
        pairs = similarity.prune(
            signatures, np.column_stack([left[rows], right[columns]])
        )
        adjacency = np.zeros((len(signatures), len(signatures)), bool)
        adjacency[pairs[:, 0], pairs[:, 1]] = True
        candidates = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        bitmaps = np.packbits(adjacency[np.ix_(candidates, candidates)], axis=1)
        return [
            (tile["tile"][0], tile["node"][row], bitmap.tobytes())
            for row, bitmap in zip(candidates, bitmaps)
        ]

    return _map_tiles(_repartition_by_tile(tiles), prune_tile, _CANDIDATES)


def _verify_candidates(
    candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify candidate pairs exactly, and return one row per tile and linked ``node``.

    ``links`` counts the documents linked to the node in that tile, and ``hub`` is the smallest node connected to it.
    """

    def verify_tile(tile: dict[str, list]) -> Iterable[tuple]:
        nodes = np.array(tile["node"])
        copies = np.array(tile["copies"])
        bitmaps = np.frombuffer(b"".join(tile["partners"]), np.uint8).reshape(
            len(nodes), -1
        )
        shingle_sets = [
            similarity.shingles(hashes.view(np.uint64)) for hashes in tile["words"]
        ]
        pairs = similarity.verify(
            shingle_sets, np.argwhere(np.unpackbits(bitmaps, axis=1))
        )
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, pairs.ravel(), copies[pairs[:, ::-1]].ravel())
        roots = nodes[connected_component_roots(pairs, len(nodes))]
        return zip(
            *(
                values[link_counts > 0].tolist()
                for values in (nodes, roots, link_counts)
            )
        )

    # Hash after the shuffle, because shuffled texts are half the size of their word hashes.
    hashed = _repartition_by_tile(candidates).select(
        "tile", "node", "copies", "partners", _word_hashes().alias("words")
    )
    return _map_tiles(hashed, verify_tile, _LINKS)


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(
        num_partitions, (col("tile") % num_partitions).cast("int")
    ).sortWithinPartitions("tile", "node")


def _map_tiles(
    rows: DataFrame,
    func: Callable[[dict[str, list]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each tile and return its rows. Most tiles are tiny, so many share an Arrow batch."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (row for tile in iter_sorted_groups(batches, "tile") for row in func(tile)),
            schema,
        )

    return rows.mapInArrow(map_partition, from_arrow_schema(schema))


def _sketch(similarity: JaccardSimilarity) -> Column:
    """Return the 128-bit ``set_hash``, the ``size`` and the MinHash ``signature`` of the shingle set of ``text``."""

    @arrow_udf("set_hash binary, size bigint, signature binary")
    def compute_sketches(word_hashes: pa.Array) -> pa.Array:
        sketches = [
            (
                hashlib.sha256(shingles).digest()[:16],
                len(shingles),
                similarity.signature(shingles).tobytes(),
            )
            for shingles in _iter_shingle_sets(word_hashes, similarity)
        ]
        return pa.array(
            sketches,
            pa.struct(
                {"set_hash": pa.binary(), "size": pa.int64(), "signature": pa.binary()}
            ),
        )

    return compute_sketches(_word_hashes())


def _shingles(similarity: JaccardSimilarity) -> Column:
    """Return the shingle set of ``text``."""

    @arrow_udf("array<bigint>")
    def compute_shingles(word_hashes: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in _iter_shingle_sets(word_hashes, similarity)
            ],
            pa.list_(pa.int64()),
        )

    return compute_shingles(_word_hashes())


def _word_hashes() -> Column:
    return transform(split_words(text_or_empty()), lambda word: xxhash64(word))


def _iter_shingle_sets(
    word_hashes: pa.Array, similarity: JaccardSimilarity
) -> Iterator[np.ndarray]:
    hashes = word_hashes.values.to_numpy().view(np.uint64)
    return (
        similarity.shingles(hashes[start:end])
        for start, end in pairwise(word_hashes.offsets.to_pylist())
    )
