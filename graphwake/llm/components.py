"""Connected components of an edge list with integer node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.joins import skew_join
from graphwake.storage.scratch import Scratch


def connected_components(
    edges: DataFrame, scratch: Scratch, known: DataFrame | None = None
) -> DataFrame:
    """Return (id, component) for edges (a, b). A component is labelled by its smallest id, which gets no row itself.

    ``known`` is a previous result to extend incrementally; the edges must then be between its components.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees into single nodes, until
    no edges remain. Every two iterations at least halve the node count. No step collects a node's adjacency list.
    """
    while True:
        oriented = edges.filter("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = scratch.store(oriented.distinct())
        parents = edges.groupBy(F.col("a").alias("id")).agg(
            F.min("b").alias("component")
        )
        if edges.isEmpty():
            return parents if known is None else known
        roots = _compress_paths(scratch.store(parents), scratch)
        known = (
            roots
            if known is None
            else scratch.store(relabel(known, "component", roots).unionByName(roots))
        )
        edges = relabel(relabel(edges, "a", roots), "b", roots)


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component labels. Ids without a label are left unchanged."""
    labels = labels.select(
        F.col("id").alias(column), F.col("component").alias("_label")
    )
    labelled = skew_join(rows, labels, column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(
        rows.columns
    )


def _compress_paths(forest: DataFrame, scratch: Scratch) -> DataFrame:
    """Point every node at the root of its tree by pointer jumping, which halves the path length in each iteration."""
    while True:
        updated = scratch.store(
            relabel(
                forest.withColumn("before", F.col("component")), "component", forest
            )
        )
        forest = updated.select("id", "component")
        if updated.filter("before != component").isEmpty():
            return forest
