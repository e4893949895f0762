"""Jobs that analyze the resource hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.uris import is_descendant_of
from graphwake.operators import hierarchy, resources
from graphwake.operators.frames import stacked
from graphwake.operators.joins import with_match_flag, skew_join
from graphwake.operators.traversal import LinkGraph, find_strongly_connected_components
from graphwake.sources.tables import Tables
from graphwake.storage.scratch import Scratch


def _containment(tables: Tables) -> DataFrame:
    return resources.get_containment_links(tables.read("triples"), tables.vocabulary)


def container_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parent-child pairs, flagging whether the child was harvested and whether its URI is under the parent's."""
    tables = Tables(spark, data_dir)
    parent, child = F.col("parent"), F.col("child")
    pairs = _containment(tables).distinct().toDF("parent", "child")
    harvested_uris = resources.get_resource_uris(tables.read("triples")).toDF("child")
    is_nested = (child == parent) | is_descendant_of(child, parent)
    flagged_df = with_match_flag(pairs, harvested_uris, "child", "harvested")
    return flagged_df.select(parent, child, "harvested", is_nested.alias("nested"))


def resource_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each resource's nearest repository root, and flag indexable resources that a full reindex would miss."""
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    vocabulary = tables.vocabulary
    roots = triples.filter(resources.marks_root(vocabulary))
    graph = LinkGraph(_containment(tables), Scratch(spark))
    reachable_df = graph.nearest_origin(roots.select(F.col("doc_uri").alias("origin")))
    return (
        resources.aggregate_resource_flags(triples, vocabulary)
        .join(
            reachable_df.withColumnsRenamed({"node": "uri", "origin": "root"}),
            "uri",
            "left",
        )
        .select(
            "uri",
            "root",
            "depth",
            (F.col("indexable") & F.col("root").isNull()).alias("missed"),
        )
    )


def containment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that contain themselves, directly or transitively, grouped by strongly connected component."""
    scratch = Scratch(spark)
    links = scratch.store(_containment(Tables(spark, data_dir)))
    self_loops = links.filter(F.col("src") == F.col("dst")).toDF("node", "leader")
    members = scratch.store(
        stacked(
            find_strongly_connected_components(links, scratch),
            self_loops.withColumn("self_link", F.lit(True)),
        )
        .groupBy(F.col("node").alias("uri"))
        .agg(
            F.min("leader").alias("group_uri"),
            (F.count("self_link") > 0).alias("self_link"),
        )
    )
    group_sizes = members.groupBy("group_uri").agg(F.count("*").alias("group_size"))
    return skew_join(members, group_sizes, "group_uri").select(
        "uri", "group_uri", "group_size", "self_link"
    )


def resource_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ancestors of every resource, so that searches and reports can be filtered by collection."""
    tables = Tables(spark, data_dir)
    scratch = Scratch(spark)
    parent_links = scratch.store(
        resources.get_parent_links(tables.read("triples"), tables.vocabulary)
    )
    return hierarchy.find_ancestors(parent_links, scratch)


def subtree_reindex_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of a recursive reindex from each container."""
    tables = Tables(spark, data_dir)
    weights = resources.build_resource_profiles(
        tables.read("triples"), tables.vocabulary
    ).withColumns({"indexable": F.col("indexable").cast("int"), "with_graph": F.lit(1)})
    measures = ["indexable", "with_graph", "triple_count"]
    totals = hierarchy.aggregate_subtrees(
        _containment(tables), weights, measures, Scratch(spark)
    )
    without_graph = (F.col("visited") - F.col("with_graph")).alias("without_graph")
    return totals.select(
        "uri", "visited", "indexable", without_graph, "triple_count", "height"
    )
