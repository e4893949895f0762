"""Group near-duplicate embeddings into classes using an inverted multi-index and exact verification.

Every vector is indexed in its nearest cell (its home cell) and also probes the next nearest cells. In each pair,
only the vector with the lower home cell id acts as the probe, so a pair is compared at most once and links can be
counted locally. Tasks emit counts and components rather than pairs, so n near duplicates produce about n rows.

A wide group of near duplicates spans more cells than a vector probes, so the index connects it but misses many of
its links. For each class that may be missing links, a few landmarks are sampled, weighted by degree, and all members
near them are compared pairwise. This covers a dense group entirely, but only a few short sections of a long chain,
whose links the index finds at its target recall.

A group so large that pairwise comparison would dominate the job is treated as a dense cluster (see ``crowds``). Its
internal link counts are derived from its size, and its members use the index only to match vectors outside it.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.arrays import list_array, run_starts
from graphwake.llm.components import connected_components, relabel
from graphwake.llm.crowds import NO_CLUSTER, Crowds
from graphwake.llm.frames import checkpoint_result, workspace
from graphwake.llm.multi_index import ProductGrid, normalize_rows
from graphwake.llm.tiles import min_connected_ids, assign_tiles
from graphwake.llm.vectors import to_padded_matrix, is_finite
from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.storage.scratch import Scratch

# Target number of vectors per grid cell within one scope. Each side of a tile holds about one block.
_CELL_VECTORS = 8
_BLOCK_VECTORS = 1024
_SAMPLES_PER_CENTROID = 16

# Maximum number of landmarks per class.
_NUM_LANDMARKS = 32

_ASSIGNMENT_TYPE = "struct<cells: array<int>, crowd: long, nearby_crowds: array<long>>"


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold for linking two vectors, and the target recall for pairs exactly at it.

    A recall of 1 finds every link by comparing all vectors within a scope. The codebooks are fitted on at most
    ``sample_values`` vector components.
    """

    threshold: float
    recall: float = 0.98
    sample_values: int = 1 << 22
    seed: int = 0


def similar_vector_classes(
    vectors: DataFrame,
    search: SearchConfig,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scope_column: str | None = None,
) -> DataFrame:
    """Return one row per integer id: the id, n_links, component_id (the smallest connected id) and kept.

    Vectors are linked if their double-precision cosine similarity is at least the threshold and their scopes are
    equal and non-null. Identical vectors are always linked. A vector that is null, zero or has a null or non-finite
    component has no links. Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids
    resolve to the smallest valid (scope, vector). Other columns are ignored. Empty input returns no rows.
    """
    rows = _select_vectors(vectors, id_column, vector_column, scope_column)
    with workspace(vectors.sparkSession) as scratch:
        valid = scratch.store(_get_valid_vectors(rows))
        distinct = valid.groupBy("scope", "vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        distinct = scratch.store(distinct)
        indexed = scratch.store(
            distinct.withColumns(_places(distinct, search))
            .select("*", "place.*")
            .drop("place")
        )
        matches = scratch.store(
            _verified(indexed, search.threshold).union(
                _count_links_within_clusters(indexed)
            )
        )

        classes = connected_components(
            matches.selectExpr("id AS a", "smallest AS b"), scratch
        )
        members = (
            matches.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .withColumn("component", F.col("id"))
        )
        members = relabel(members, "component", classes).join(
            distinct.select("id", "copies"), "id"
        )
        links = _count_links_within_classes(
            scratch.store(members), indexed, search.threshold, scratch
        )
        links = links.union(distinct.select("id", F.col("copies") - 1))
        totals = links.groupBy(F.col("id").alias("first")).agg(
            F.sum("links").alias("links")
        )
        totals = relabel(
            totals.filter("links > 0").withColumn("component", F.col("first")),
            "component",
            classes,
        )
        with_canonical_id = skew_join(
            valid, distinct.withColumnRenamed("id", "first"), ["scope", "vector"]
        )
        linked = checkpoint_result(
            skew_join(with_canonical_id, totals, "first").select(
                "id", "links", "component"
            )
        )

    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .distinct()
        .join(linked, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
    )


def measure_recall(
    vectors: DataFrame,
    classes: DataFrame,
    threshold: float,
    sample_size: int = 1000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scope_column: str | None = None,
) -> float:
    """Estimate the link recall of ``classes`` by brute-force search for a sample. Return 1 if it has no true links."""
    valid = _get_valid_vectors(
        _select_vectors(vectors, id_column, vector_column, scope_column)
    )
    count, dim = valid.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = _sample_rows(valid, sample_size, count)
    queries = normalize_rows(to_padded_matrix(sample["vector"], np.float64, dim))
    scopes = sample["scope"].to_numpy()

    def count_links(batches):
        for batch in batches:
            for offset in range(0, len(batch), _BLOCK_VECTORS):
                block = batch[offset : offset + _BLOCK_VECTORS]
                is_similar = (
                    normalize_rows(to_padded_matrix(block["vector"], np.float64, dim))
                    @ queries.T
                    >= threshold
                )
                is_in_scope = (
                    block["scope"].to_numpy(zero_copy_only=False)[:, None] == scopes
                )
                yield pa.record_batch(
                    {"links": [int((is_similar & is_in_scope).sum())]}
                )

    true_links = (
        valid.mapInArrow(count_links, "links long").agg(F.sum("links")).first()[0] or 0
    ) - len(sample)
    found_links = (
        classes.filter(F.col(id_column).isin(sample["id"].to_pylist()))
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links > 0 else 1.0


def _select_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scope_column: str | None
) -> DataFrame:
    scope = F.col(scope_column) if scope_column else F.lit(0)
    vector_id = F.col(id_column).cast("long")
    vector = F.col(vector_column)
    rows = vectors.select(
        vector_id.alias("id"), scope.alias("scope"), vector.alias("vector")
    )
    return rows.dropna(subset="id")


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("vector")
    valid = rows.filter(
        F.col("scope").isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda value: value != 0)
    )
    return (
        valid.groupBy("id")
        .agg(F.min(F.struct("scope", "vector")).alias("least"))
        .select("id", "least.*")
    )


def _sample_rows(rows: DataFrame, size: int, total_rows: int) -> pa.Table:
    """Sample at most ``size`` of the ``total_rows`` rows deterministically, regardless of partitioning."""
    bucket = F.pmod(F.xxhash64("id"), max(total_rows, 1))
    return rows.filter(bucket < 2 * size).orderBy(bucket, "id").limit(size).toArrow()


def _places(distinct_vectors: DataFrame, search: SearchConfig) -> dict[str, Column]:
    """Fit the grid and return columns for each vector's assignment (home cell first) and the cells per region."""
    scope_stats = distinct_vectors.groupBy("scope").agg(
        F.count("*").alias("size"), F.max(F.size("vector")).alias("width")
    )
    count, max_scope_size, dim = scope_stats.agg(
        F.sum("size"), F.max("size"), F.max("width")
    ).first()
    if not count:
        return {"place": F.lit(None).cast(_ASSIGNMENT_TYPE), "region_cells": F.lit(1)}

    grid_size = math.ceil(math.sqrt(max_scope_size / _CELL_VECTORS))
    sampled_rows = _sample_rows(
        distinct_vectors,
        max(1, min(8 * _SAMPLES_PER_CENTROID * grid_size, search.sample_values // dim)),
        count,
    )
    sample = normalize_rows(to_padded_matrix(sampled_rows["vector"], np.float64, dim))
    clusters = Crowds.among(sample, search.threshold, _BLOCK_VECTORS / count)
    # Replace each dense cluster with its center, or it would pull a proportional share of the centroids to one point.
    sample = np.concatenate(
        [clusters.centres, sample[clusters.own(sample) == NO_CLUSTER]]
    )
    # Training vectors are unusually close to the fitted centroids, so measure recall on a holdout set.
    train = sample[: math.ceil(0.75 * len(sample))]
    holdout = sample[-math.ceil(0.25 * len(sample)) :]
    grid = ProductGrid.fit(
        train, max(1, min(grid_size, len(train) // _SAMPLES_PER_CENTROID)), search.seed
    )
    num_probes = grid.visits_for(holdout, search.threshold, search.recall, search.seed)

    def assign_block(vectors: pa.Array) -> pa.StructArray:
        block = normalize_rows(to_padded_matrix(vectors, np.float64, dim))
        cells = np.stack(
            list(islice(grid.nearest_cells(block), num_probes)), axis=1, dtype=np.int32
        )
        is_nearby = clusters.within_reach(block)
        columns = {
            "cells": list_array(cells.ravel(), np.full(len(block), num_probes)),
            "crowd": clusters.own(block),
            "nearby_crowds": list_array(
                np.nonzero(is_nearby)[1], is_nearby.sum(axis=1)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def assign_cells(vectors: pa.Array) -> pa.Array:
        offsets = range(0, len(vectors), _BLOCK_VECTORS)
        return pa.concat_arrays(
            [
                assign_block(vectors[offset : offset + _BLOCK_VECTORS])
                for offset in offsets
            ]
        )

    cells_per_region = max(1, _BLOCK_VECTORS // 4 * grid.size**2 // max_scope_size)
    return {
        "place": F.arrow_udf(assign_cells, _ASSIGNMENT_TYPE)("vector"),
        "region_cells": F.lit(cells_per_region),
    }


def _count_links_within_classes(
    members: DataFrame, indexed: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Count the links of members (id, links, component, copies) within their class, as partial counts (id, links).

    A class that is already a clique has no missing links. In any other class, the members near landmarks are
    searched exhaustively as a single-cell scope, and those links replace the ones the index found among them.
    """
    is_complete = F.min(F.col("links") + F.col("copies")) == F.sum("copies")
    incomplete = (
        members.groupBy("component")
        .agg(is_complete.alias("is_complete"))
        .filter("NOT is_complete")
    )
    candidates = indexed.join(
        skew_join(members, incomplete, "component").select("id", "component", "links"),
        "id",
    )
    candidates = scratch.store(candidates.withColumn("scope", F.col("component")))
    if candidates.isEmpty():
        return members.select("id", "links")
    near_landmarks = scratch.store(
        candidates.join(_find_near_landmarks(candidates, threshold), "id")
    )
    exact_counts = _verified(
        near_landmarks.withColumn("cells", F.array(F.lit(0))), threshold
    ).select("id", "links")
    negated_index_counts = _verified(near_landmarks, threshold).select(
        "id", -F.col("links")
    )
    return members.select("id", "links").union(exact_counts).union(negated_index_counts)


def _find_near_landmarks(members: DataFrame, threshold: float) -> DataFrame:
    """Return the ids of members within twice the threshold angle of a landmark in their component.

    This includes every member within two hops of a landmark.
    """
    min_cosine = math.cos(min(2 * math.acos(np.clip(threshold, -1, 1)), math.pi))

    def filter_near_landmarks(tile: pa.Table) -> pa.Table:
        vectors = normalize_rows(to_padded_matrix(tile["vector"], np.float64))
        is_landmark = tile["is_probe"].to_numpy()
        return tile.select(["id"]).filter(
            ~is_landmark & (vectors @ vectors[is_landmark].T >= min_cosine).any(axis=1)
        )

    # Weighted sampling: an exponential variate is the minimum with probability proportional to its rate (link count).
    sample_key = -F.log(
        (F.pmod(F.xxhash64("id", "component"), 1 << 32) + 1) / (1 << 32)
    ) / F.col("links")
    buckets = members.groupBy("component", F.pmod(F.xxhash64("id"), _NUM_LANDMARKS))
    landmarks = buckets.agg(F.min(F.struct(sample_key, "id"))["id"].alias("id"))
    sides = [
        side.select(
            F.col("component").alias("group"),
            "id",
            F.lit(is_probe).alias("is_probe"),
            F.lit(1).alias("load"),
        )
        for side, is_probe in ((landmarks, True), (members, False))
    ]
    tiles = assign_tiles(stacked(*sides), _BLOCK_VECTORS).join(
        members.select("id", "vector"), "id"
    )
    return (
        tiles.groupBy("group", "tile")
        .applyInArrow(filter_near_landmarks, "id long")
        .distinct()
    )


def _count_links_within_clusters(indexed: DataFrame) -> DataFrame:
    """Return each dense cluster member's id, with its link count and the smallest id in its cluster and scope."""
    members = indexed.filter(F.col("crowd") != NO_CLUSTER).select(
        "id", "copies", "scope", "crowd"
    )
    totals = members.groupBy("scope", "crowd").agg(
        F.sum("copies").alias("size"), F.min("id").alias("smallest")
    )
    return skew_join(members, totals, ["scope", "crowd"]).selectExpr(
        "id", "size - copies AS links", "smallest"
    )


def _verified(indexed: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs and return, per tile and linked vector, its id, link count and smallest connected id.

    A vector is shuffled once per region of consecutive cells that it probes, rather than once per cell. Members of
    a dense cluster are grouped separately from other indexed vectors and are probed only by nearby non-members.
    """

    def get_region(cell: Column) -> Column:
        return F.floor(cell / F.col("region_cells"))

    def build_side(
        region: Column, cluster: Column, cells: Column, is_probe: bool
    ) -> DataFrame:
        cells_in_region = F.filter(
            cells, lambda cell: get_region(cell) == F.col("region")
        )
        return (
            with_home_cell.withColumn("region", region)
            .withColumn("crowd", cluster)
            .select(
                F.struct("scope", "region", "crowd").alias("group"),
                *("id", "copies", "home"),
                cells_in_region.alias("cells"),
                F.lit(is_probe).alias("is_probe"),
                F.lit(1).alias("load"),
            )
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = _find_tile_links(tile, threshold)
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        columns = {
            "id": ids,
            "links": links.astype(np.int64),
            "smallest": min_connected_ids(ids, left, right),
        }
        return pa.table(columns).filter(links > 0)

    with_home_cell = indexed.withColumn("home", F.col("cells")[0])
    probed_cells = F.filter("cells", lambda cell: cell >= F.col("home"))
    index_side = build_side(
        get_region(F.col("home")), F.col("crowd"), F.array("home"), is_probe=False
    )
    regions = F.array_distinct(F.transform(probed_cells, get_region))
    clusters = F.array_prepend("nearby_crowds", NO_CLUSTER)
    probe_side = build_side(
        F.explode(regions), F.explode(clusters), probed_cells, is_probe=True
    )
    tiles = assign_tiles(index_side.union(probe_side), _BLOCK_VECTORS).join(
        indexed.select("id", "vector"), "id"
    )
    return tiles.groupBy("group", "tile").applyInArrow(
        verify_tile, "id long, links long, smallest long"
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked (probe, indexed) pairs that share a cell and that no other tile compares."""
    ids, home_cells, is_probe = (
        tile[name].to_numpy() for name in ("id", "home", "is_probe")
    )
    vectors = normalize_rows(to_padded_matrix(tile["vector"], np.float64))
    cell_lists = tile["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    cell_order = np.argsort(cells)
    left_rows, right_rows = [], []
    for rows in np.split(
        pc.list_parent_indices(cell_lists).to_numpy()[cell_order],
        run_starts(cells[cell_order])[1:],
    ):
        probes = rows[is_probe[rows]]
        targets = rows[~is_probe[rows]]
        is_canonical_pair = (home_cells[probes, None] != home_cells[targets]) | (
            ids[probes, None] < ids[targets]
        )
        probe_indices, target_indices = np.nonzero(
            is_canonical_pair & (vectors[probes] @ vectors[targets].T >= threshold)
        )
        left_rows.append(probes[probe_indices])
        right_rows.append(targets[target_indices])
    return np.concatenate(left_rows), np.concatenate(right_rows)
