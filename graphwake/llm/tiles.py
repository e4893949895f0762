"""Tile pairwise comparisons within groups so that task size stays bounded regardless of group size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.joins import skew_join


def assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate members (group, id, is_probe, load) to tiles so that each (probe, non-probe) pair shares exactly one.

    Each group's probes and non-probes are separately hash-partitioned into blocks of about ``block_load``. A tile
    pairs one block from each side and is numbered within its group as ``tile``. Groups with only one side are dropped.
    """
    is_probe = F.col("is_probe")
    load = F.least("load", F.lit(block_load))
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_probe, load)) / block_load).alias("probe_blocks"),
        F.ceil(F.sum(F.when(~is_probe, load)) / block_load).alias("other_blocks"),
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    opposite_block = F.col("facing")
    own_block = F.pmod(
        F.xxhash64("id"), F.when(is_probe, probe_blocks).otherwise(other_blocks)
    )
    opposite_block_ids = F.sequence(
        F.lit(0), F.when(is_probe, other_blocks).otherwise(probe_blocks) - 1
    )
    tile = F.when(is_probe, own_block * other_blocks + opposite_block).otherwise(
        opposite_block * other_blocks + own_block
    )
    return (
        skew_join(
            members,
            block_counts.dropna(subset=["probe_blocks", "other_blocks"]),
            "group",
        )
        .withColumn("facing", F.explode(opposite_block_ids))
        .select(*members.drop("load").columns, tile.alias("tile"))
    )


def min_connected_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's connected component, given links between rows ``left`` and ``right``.

    A tile emits these instead of its links, whose count can be quadratic in the number of rows.
    """
    nodes, row_to_node = np.unique(ids, return_inverse=True)
    left = row_to_node[left]
    right = row_to_node[right]
    roots = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return nodes[roots[row_to_node]]
