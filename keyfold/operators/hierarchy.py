"""Traverse a hierarchy stored as an adjacency list, with one row per ``node`` and its ``parent``.

Deletes can orphan nodes and upserts can introduce cycles. Both traversals use pointer doubling, so depth d takes
about log2(d) iterations, and neither materializes the transitive closure of ancestor-descendant pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    least,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize


def resolve_chain_ends(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from each ``node`` and return its ``chain_end``, ``last`` node and ``depth``.

    ``chain_end`` is ``top`` (null parent), ``broken`` (nonexistent parent) or ``loop`` (a cycle, with no last node).
    """
    is_resolved = col("chain_end").isNotNull()
    walks = materialize(_initial_walks(nodes))
    resolved = []
    # A longer chain contains every shorter depth, so once an iteration resolves no walk, the rest all lead into cycles.
    while walks.agg(bool_or(is_resolved) & bool_or(~is_resolved)).first()[0]:
        extended = _double_walks(walks.filter(~is_resolved), _union([*resolved, walks]))
        resolved.append(walks.filter(is_resolved))
        walks = materialize(extended)
    cyclic_walks = walks.filter(~is_resolved).select(
        "node", lit("loop").alias("chain_end")
    )
    return _union([*resolved, walks.filter(is_resolved)]).unionByName(
        cyclic_walks, allowMissingColumns=True
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Count each node's ``children`` and ``descendants``, and sum the descendants' ``weight`` as ``descendant_weight``.

    Nodes in a cycle count as descendants of each other, but never of themselves.
    """
    weight = coalesce("weight", lit(0)).alias("weight")
    nodes = materialize(
        nodes.select("node", nullif("parent", "node").alias("parent"), weight)
    )
    bands, cycles = _build_distance_bands(nodes)
    descendant_totals = (
        _union(
            [
                band.select(
                    "node", "size", "sum", lit(band is bands[0]).alias("is_direct")
                )
                for band in bands
            ]
        )
        .groupBy("node")
        .agg(
            F.sum(when(col("is_direct"), col("size"))).alias("children"),
            F.sum("size").alias("descendants"),
            F.sum("sum").alias("descendant_weight"),
        )
    )
    metric_cols = ["children", "descendants", "descendant_weight"]
    totals = nodes.join(descendant_totals, "node", "left").fillna(0, metric_cols)
    if cycles is not None:
        totals = _correct_cycle_totals(
            materialize(totals.join(cycles, "node", "left")), cycles
        )
    return totals.select("node", *metric_cols)


def _initial_walks(nodes: DataFrame) -> DataFrame:
    """Initialize each node's walk with one hop to its parent, or zero hops if the parent is null or missing."""
    nodes = materialize(nodes.select("node", "parent"))
    parent_lookup = nodes.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    has_parent = col("has_parent").isNotNull()
    return lookup(nodes, parent_lookup, ["parent"]).select(
        "node",
        when(col("parent").isNull(), "top")
        .when(~has_parent, "broken")
        .alias("chain_end"),
        when(has_parent, col("parent")).otherwise(col("node")).alias("last"),
        has_parent.cast("bigint").alias("depth"),
    )


def _double_walks(unresolved_walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """Extend each unresolved walk with the walk that starts at its last node."""
    extensions = all_walks.select(
        col("node").alias("last"), struct("chain_end", "last", "depth").alias("onward")
    )
    return lookup(unresolved_walks, extensions, ["last"], how="inner").select(
        "node",
        "onward.chain_end",
        "onward.last",
        (col("depth") + col("onward.depth")).alias("depth"),
    )


def _build_distance_bands(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Compute the count (``size``) and weight (``sum``) of each node's descendants at distances 1, 2-3, 4-7 and so on.

    Also returns each ``node`` in a cycle with that cycle's minimum node as ``loop``, or None if there are no cycles.
    """
    child_totals = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("size"), F.sum("weight").alias("sum")
    )
    pointers = nodes.select(
        "node", col("parent").alias("jump"), col("node").alias("low")
    )
    bands = [materialize(child_totals.join(pointers, "node"))]
    row_count = bands[0].count()
    while previous_count := row_count:
        bands.append(materialize(_next_distance_band(bands[-1])))
        row_count, min_decreased = (
            bands[-1].agg(count("*"), bool_or("low_fell")).first()
        )
        if row_count == previous_count and not min_decreased:
            # Converged: the remaining nodes have descendants at every distance, and "low" is their cycle's minimum.
            return bands, bands[-1].select("node", col("low").alias("loop"))
    return bands, None


def _next_distance_band(band: DataFrame) -> DataFrame:
    """Compute each node's descendant totals at distances [2s, 4s) from those at [s, 2s).

    A band only contains nodes with descendants in its range, so bands shrink quickly. ``jump`` is the ancestor s
    hops up, and ``low`` is the minimum node on the path to it.
    """
    ancestors = band.select(
        col("node").alias("jump"),
        col("jump").alias("far"),
        col("low").alias("low_ahead"),
    )
    joined = lookup(band, ancestors, ["jump"])
    # Each row emits its updated pointer to its own node and its totals to the ancestors s and 2s hops up.
    is_self = col("place") == 0
    return (
        joined.select(
            "*", posexplode(array("node", "jump", "far")).alias("place", "target")
        )
        .filter(col("target").isNotNull())
        .groupBy(col("target").alias("node"))
        .agg(
            F.sum(when(~is_self, col("size"))).alias("size"),
            F.sum(when(~is_self, col("sum"))).alias("sum"),
            F.max(when(is_self, col("far"))).alias("jump"),
            F.max(when(is_self, least("low", "low_ahead"))).alias("low"),
            F.max(is_self & (col("low_ahead") < col("low"))).alias("low_fell"),
        )
        .filter(col("size").isNotNull() & col("low").isNotNull())
    )


def _correct_cycle_totals(totals: DataFrame, cycles: DataFrame) -> DataFrame:
    """Replace each cycle member's overcounted totals with those of its cycle and attached subtrees, excluding itself."""
    in_cycle = col("loop").isNotNull()
    contributions = totals.select(
        "node",
        "parent",
        (1 + when(in_cycle, 0).otherwise(col("descendants"))).alias("size"),
        when(in_cycle, 0).otherwise(col("descendant_weight")).alias("below"),
        "weight",
    )
    cycle_totals = (
        lookup(
            contributions,
            cycles.withColumnRenamed("node", "parent"),
            ["parent"],
            how="inner",
        )
        .groupBy("loop")
        .agg(
            F.sum("size").alias("loop_size"),
            (F.sum("below") + F.sum("weight")).alias("loop_weight"),
        )
    )
    cycle_members = lookup(totals.filter(in_cycle), cycle_totals, ["loop"]).withColumns(
        {
            "descendants": col("loop_size") - 1,
            "descendant_weight": col("loop_weight") - col("weight"),
        }
    )
    return totals.filter(~in_cycle).unionByName(cycle_members.select(totals.columns))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
