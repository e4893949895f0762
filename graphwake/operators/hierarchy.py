"""Ancestor lookup and subtree aggregation.

Most resources are leaves. Both functions traverse only the containers and attach the leaves with one
join, so a container of a billion items adds just one row to the traversal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.joins import semi_join, skew_join
from graphwake.operators.traversal import LinkGraph
from graphwake.storage.scratch import Scratch


def find_ancestors(parent_links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every ``uri`` with each ``ancestor`` other than itself, and the shortest path length as ``distance``."""
    parents = parent_links.select(F.col("dst").alias("src"))
    parent_graph = LinkGraph(semi_join(parent_links, parents, "src"), scratch)
    return (
        skew_join(
            parent_links.toDF("uri", "origin"),
            parent_graph.reach(parents.toDF("origin")),
            "origin",
        )
        .filter(F.col("uri") != F.col("node"))
        .groupBy("uri", F.col("node").alias("ancestor"))
        .agg((F.min("depth") + 1).alias("distance"))
    )


def aggregate_subtrees(
    links: DataFrame, weights: DataFrame, measures: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the subtree size, ``height`` and sum of each measure for every ``uri`` with an outgoing link.

    A subtree is the URI and all nodes reachable from it, each counted once; ``visited`` is its size. ``weights``
    holds the ``measures`` per ``uri``, and URIs missing from it contribute zero.
    """
    links = scratch.store(links.distinct())
    endpoints = F.array(
        F.struct(F.col("src").alias("uri"), F.lit(None).cast("string").alias("parent")),
        F.struct(F.col("dst").alias("uri"), F.col("src").alias("parent")),
    )
    is_container = F.bool_or(F.col("parent").isNull())
    # A leaf with a single parent is in exactly the same subtrees as that parent, so it is rolled up into it.
    only_parent = F.when(~is_container & (F.count("parent") == 1), F.min("parent"))
    nodes = scratch.store(
        links.select(F.inline(endpoints))
        .groupBy("uri")
        .agg(is_container.alias("is_container"), only_parent.alias("only_parent"))
    )
    node_totals = (
        nodes.join(weights, "uri", "left")
        .groupBy(F.coalesce("only_parent", "uri").alias("node"))
        .agg(
            F.count("*").alias("visited"),
            *(F.sum(F.zeroifnull(name)).alias(name) for name in measures),
            F.max(F.col("only_parent").isNotNull().cast("int")).alias("height"),
        )
    )
    traversal_nodes = nodes.filter(F.col("only_parent").isNull()).select(
        F.col("uri").alias("dst")
    )
    graph = LinkGraph(skew_join(links, traversal_nodes, "dst", "left_semi"), scratch)
    subtrees = graph.reach(
        nodes.filter("is_container").select(F.col("uri").alias("origin"))
    )
    return (
        skew_join(subtrees, node_totals, "node")
        .groupBy(F.col("origin").alias("uri"))
        .agg(
            *(F.sum(name).alias(name) for name in ("visited", *measures)),
            F.max(F.col("depth") + F.col("height")).alias("height"),
        )
    )
