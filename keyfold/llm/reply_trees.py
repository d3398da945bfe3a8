"""Select conversations from reply trees using native DataFrame operations.

The input is ``links``: ``conv_id``, ``message_id``, ``parent_id`` and ``score``. Message text is not needed until
``chat_template`` formats the selected paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    struct,
)

from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize, release


def turn_message_id() -> Column:
    """Derive ``message_id`` from a linear log's ``turn``, nulls last. Rows with the same turn form one message."""
    return coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("message_id")


def link_turns(turns: DataFrame) -> DataFrame:
    """Link each ``turn`` of a linear log to the previous one in its ``conv_id``, ignoring gaps in the numbering."""
    parent = lag("message_id").over(Window.partitionBy("conv_id").orderBy("message_id"))
    messages = turns.select("conv_id", turn_message_id()).distinct()
    return messages.withColumns(
        {"parent_id": parent, "score": lit(None).cast("double")}
    )


def best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top-ranked root-to-leaf paths of each conversation.

    The output columns are ``conv_id``, ``branch`` (1-based), ``position`` (0-based) and ``message_id``. Paths are
    ranked by the mean of their non-null scores, unscored paths last, with ties broken by leaf id. A message with a
    null or unknown parent is a root, and messages whose ancestors form a cycle are excluded.

    Null is a valid ``conv_id``, and links with a null ``message_id`` are ignored. Links are deduplicated per message,
    keeping the minimum parent id and maximum score. Other columns are ignored, and empty input returns no rows.
    """
    # Use exact decimals so that equally scored paths tie regardless of summation order.
    score = F.max(col("score").try_cast("decimal(28,9)")).alias("score")
    valid_links = links.filter(col("message_id").isNotNull())
    per_node = valid_links.groupBy(
        struct("conv_id").alias("tree"), col("message_id").alias("node")
    )
    nodes = materialize(per_node.agg(F.min("parent_id").alias("parent"), score))
    parent_keys = nodes.select(
        "tree", col("node").alias("parent"), lit(True).alias("has_parent")
    )
    non_leaves = nodes.select(
        "tree", col("parent").alias("node"), lit(True).alias("has_reply")
    ).distinct()
    sizes = nodes.groupBy("tree").agg(count("*").alias("tree_size"))
    joined = lookup(
        lookup(
            lookup(nodes, parent_keys, ["tree", "parent"]), non_leaves, ["tree", "node"]
        ),
        sizes,
        ["tree"],
    )
    flagged_nodes = materialize(joined.fillna(False, ["has_parent", "has_reply"]))
    release(nodes)

    path_nodes = _leaf_ancestors(flagged_nodes)
    scored = lookup(
        path_nodes,
        flagged_nodes.select("tree", "node", "score", "has_parent"),
        ["tree", "node"],
    )
    paths = scored.groupBy("tree", "leaf").agg(
        avg("score").alias("score"),
        F.max("height").alias("depth"),
        F.min("has_parent").alias("circles"),
    )
    # Spark applies the top-k limit in each task before the shuffle, so a huge tree does not skew one partition.
    branch = row_number().over(
        Window.partitionBy("tree").orderBy(col("score").desc_nulls_last(), "leaf")
    )
    top_paths = (
        paths.filter(~col("circles"))
        .withColumn("branch", branch)
        .filter(col("branch") <= branches)
    )
    position = (col("depth") - col("height")).alias("position")
    return lookup(path_nodes, top_paths, ["tree", "leaf"], "inner").select(
        "tree.conv_id", "branch", position, col("node").alias("message_id")
    )


def _leaf_ancestors(nodes: DataFrame) -> DataFrame:
    """Pair each ``leaf`` with itself and every ancestor as ``node``, along with the node's ``height`` above the leaf.

    Uses pointer jumping: each self-join doubles the stride, so a depth of 1,000 takes ten joins. Leaves keep every
    ancestor found, while other nodes keep only their longest jump.
    """
    reachable = nodes.filter("has_parent").select(
        "tree",
        "tree_size",
        col("node").alias("start"),
        (~col("has_reply")).alias("from_leaf"),
        col("parent").alias("node"),
        lit(1).cast("bigint").alias("height"),
    )
    reachable, stride = materialize(reachable), 1
    while not (jumps := reachable.filter(col("height") == stride)).isEmpty():
        next_hops = jumps.select(
            "tree", col("start").alias("node"), col("node").alias("above")
        )
        extended = lookup(reachable, next_hops, ["tree", "node"], "inner")
        extended = extended.withColumns(
            {"node": col("above"), "height": col("height") + stride}
        ).drop("above")
        # Guard against cycles: only a cyclic path can reach a height equal to the tree size.
        extended = extended.filter(col("height") < col("tree_size"))
        previous = reachable
        reachable = materialize(reachable.filter("from_leaf").unionByName(extended))
        release(previous)
        stride *= 2
    ancestors = reachable.filter("from_leaf").select(
        "tree", col("start").alias("leaf"), "node", "height"
    )
    return ancestors.union(
        nodes.filter(~col("has_reply")).select("tree", "node", "node", lit(0))
    )
