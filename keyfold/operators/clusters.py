"""Cluster keys that are transitively connected through shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize, release


def find_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Return the rows whose ``token`` is shared with another ``node``, adding the token's minimum node as ``hub``.

    Linking each node to the hub connects all nodes that share a token without generating every pair.
    """
    tokens = tokens.filter(col("node").isNotNull() & col("token").isNotNull())
    node_bounds = tokens.groupBy("token").agg(
        F.min("node").alias("hub"), F.max("node").alias("rim")
    )
    hubs = materialize(node_bounds.filter(col("hub") < col("rim")).drop("rim"))
    return lookup(tokens, hubs, ["token"], how="inner")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``cluster_id`` (the minimum node) and size for each endpoint of the edges where ``hub`` < ``node``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and even long chains converge in a logarithmic number of iterations.
    """
    links = materialize(
        links.filter(col("hub") < col("node")).select("node", "hub").distinct()
    )
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous_links = links
            links = materialize(step(links))
            release(previous_links)
    sizes = links.groupBy("hub").agg((count("*") + 1).alias("cluster_size"))
    members = lookup(links, sizes, ["hub"], how="inner")
    return members.unionByName(sizes.withColumn("node", col("hub"))).select(
        "node", col("hub").alias("cluster_id"), "cluster_size"
    )


def cluster_by_tokens(tokens: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``tokens`` to a cluster. Nodes that share no token form singleton clusters."""
    tokens = materialize(tokens.filter(col("node").isNotNull()).distinct())
    nodes = tokens.select("node").distinct()
    return nodes.join(
        connected_components(find_shared_tokens(tokens)), "node", "left"
    ).select(
        "node",
        coalesce("cluster_id", "node").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge from its hub to that hub's minimum neighbour, if the hub has a smaller one."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("hub").alias("least"))
        .withColumnRenamed("node", "hub")
    )
    joined = lookup(links, min_neighbours, ["hub"])
    return joined.select("node", coalesce("least", "hub").alias("hub"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other hubs to the node's minimum hub."""
    min_hubs = links.groupBy("node").agg(F.min("hub").alias("least"))
    source_node = when(col("hub") == col("least"), col("node")).otherwise(col("hub"))
    joined = lookup(links, min_hubs, ["node"], how="inner")
    return joined.select(
        source_node.alias("node"), col("least").alias("hub")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a hub appears in exactly one edge."""
    endpoints = links.select(
        expr("stack(2, node, true, hub, false) AS (node, has_hub)")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("has_hub") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
