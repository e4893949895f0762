"""Near-duplicate text clustering using BagMinHash signatures, LSH banding and exact verification.

Texts that share a band fall into the same bucket. Buckets are never expanded into all pairs:

1. Texts with identical shingle bags are linked immediately and reduced to one representative.
2. Each bucket member is compared with the bucket's pivot, its smallest id. This resolves a group of near
   duplicates of any size in linear time.
3. If the non-pivot members of a bucket still span several components, the *outliers* (members outside its largest
   component) are compared with all of them, in tiles of bounded size. No match within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphwake.llm.arrays import GOLDEN_GAMMA, binary_array, list_array, mix64
from graphwake.llm.bag_minhash import (
    compute_digests,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from graphwake.llm.components import connected_components, relabel
from graphwake.llm.frames import (
    checkpoint_result,
    join_lookup,
    unique_column_name,
    workspace,
)
from graphwake.llm.tiles import min_connected_ids, assign_tiles
from graphwake.llm.words import chunk_batches
from graphwake.operators.joins import semi_join, skew_join
from graphwake.storage.scratch import Scratch

# Target shingle count and maximum text count for one side of a tile.
_BLOCK_SHINGLES = 200_000
_BLOCK_TEXTS = 200


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_slots) ** bands. With the defaults, this
    false negative rate is 1 in 20,000 at the threshold and under 1 in a million at 0.85 or above.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_slots: int = 5


def near_duplicate_classes(
    documents: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per integer id: the id, class_id (the smallest id in its component) and kept (id == class_id).

    Texts are linked if the weighted Jaccard similarity of their shingle bags meets the threshold, ignoring case and
    whitespace differences. A text shorter than one shingle only matches equal texts, and a text that is null or has
    no words matches nothing. Texts are never truncated. Rows with a null id are dropped. Rows that share an id are
    treated as one document with the links of all its texts. Other columns are ignored, and empty input yields no
    rows.
    """
    texts = _select_texts(documents, id_column, text_column)
    ids = texts.select("id", F.col("id").alias("class_id")).distinct()
    classes = relabel(ids, "class_id", _find_duplicates(texts, config))
    return classes.select(
        F.col("id").alias(id_column),
        "class_id",
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each class of ``near_duplicate_classes``, preserving all columns.

    Rows with a null id are dropped. Among rows that share an id, one whose text sorts first by code point is kept.
    """
    duplicates = _find_duplicates(
        _select_texts(documents, id_column, text_column), config
    ).select(F.col("id").alias("key"))
    rank_column = unique_column_name(documents, "place")
    id_window = Window.partitionBy(id_column)
    # Each task emits one row per id, so a hot id cannot skew the single shuffle shared by the window and the join.
    # Avoid an anti join here: the optimizer would push it below the window.
    ranked = documents.withColumn(
        rank_column,
        F.row_number().over(id_window.orderBy(F.asc_nulls_last(text_column))),
    )
    first_per_id = ranked.filter(
        F.col(id_column).isNotNull() & (F.col(rank_column) == 1)
    ).drop(rank_column)
    joined, lookup_column = join_lookup(first_per_id, F.col(id_column), duplicates)
    return joined.filter(F.col(lookup_column).isNull()).drop(lookup_column)


def _select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    return texts.dropna(subset="id")


def _find_duplicates(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return (id, component) for every id that is not the smallest in its component."""
    with workspace(texts.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(texts, config))
        representatives = sketches.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.first("load").alias("load"),
            F.first("buckets").alias("buckets"),
        )
        exact_edges = skew_join(
            sketches.selectExpr("digest", "id AS a"),
            representatives.selectExpr("digest", "id AS b"),
            "digest",
        )
        exact_edges = scratch.store(exact_edges.filter("a != b").drop("digest"))

        banded = representatives.select(
            "id", "load", F.explode("buckets").alias("bucket")
        )
        pivots = (
            banded.groupBy("bucket")
            .agg(F.min("id").alias("pivot"), F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = scratch.store(skew_join(banded, pivots, "bucket"))
        texts = scratch.store(semi_join(texts, members, "id").distinct())

        pivot_groups = members.selectExpr(
            "pivot AS group", "id", "id = pivot AS is_probe", "load", "id AS component"
        )
        components = connected_components(
            _links(pivot_groups.distinct(), texts, config).union(exact_edges), scratch
        )

        unresolved = scratch.store(_find_unresolved_buckets(members, components))
        candidates = _build_candidate_groups(
            _prune_large_groups(unresolved, texts, config, scratch)
        )
        return checkpoint_result(
            connected_components(
                _links(candidates, texts, config), scratch, known=components
            )
        )


def _compute_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return the id, shingle bag digest, tile load and LSH buckets of each text that has at least one word."""
    signature_size = config.bands * config.band_slots

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            bags = build_shingle_bags(batch["text"], config.shingle_words)
            slot_hashes = mix64(
                compute_signatures(bags, signature_size)
                + np.arange(signature_size, dtype=np.uint64) * GOLDEN_GAMMA
            )
            buckets = (
                slot_hashes.reshape(-1, config.band_slots).sum(axis=1).view(np.int64)
            )
            columns = {
                "id": batch["id"],
                "digest": binary_array(compute_digests(bags), np.full(len(batch), 2)),
                "load": np.maximum(bags.totals, _BLOCK_SHINGLES // _BLOCK_TEXTS),
                "buckets": list_array(buckets, np.full(len(batch), config.bands)),
            }
            yield pa.record_batch(columns).filter(bags.totals > 0)

    return texts.mapInArrow(
        sketch_batches, "id long, digest binary, load long, buckets array<long>"
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets whose non-pivot members span several components. Buckets with the same members share a group."""
    non_pivots = members.filter("id != pivot AND size > 2").select(
        "bucket", "id", "load", F.col("id").alias("component")
    )
    non_pivots = relabel(non_pivots, "component", components)
    component_stats = non_pivots.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("group")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.bit_xor("group").alias("group"),
        F.max_by("component", F.struct("size", "component")).alias("largest"),
        (F.sum("size") - F.max("size")).alias("strangers"),
        F.count("*").alias("classes"),
    )
    return skew_join(non_pivots, bucket_stats.filter("classes > 1"), "bucket").drop(
        "bucket"
    )


def _build_candidate_groups(unresolved: DataFrame) -> DataFrame:
    """Group outliers with their bucket's largest component, and with each other if they span several components.

    The former groups are keyed by component, not by bucket, so a large component is shuffled once, not once per band.
    """
    is_outlier = F.col("component") != F.col("largest")
    needs_self_join = is_outlier & (F.col("classes") > 2)
    memberships = F.array(
        F.struct(F.col("largest").alias("group"), is_outlier.alias("is_probe")),
        *(
            F.when(
                needs_self_join, F.struct("group", F.lit(is_probe).alias("is_probe"))
            )
            for is_probe in (True, False)
        ),
    )
    return unresolved.select(
        F.inline(F.array_compact(memberships)), "id", "load", "component"
    ).distinct()


def _prune_large_groups(
    unresolved: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    scratch: Scratch,
) -> DataFrame:
    """Prune candidates from large groups, whose tile count would grow quadratically with their size.

    Shared boilerplate puts many dissimilar texts into one bucket. A text cannot match if the fraction of its shingles
    found in other components is below the threshold, which shingle counts reveal without pairwise comparisons.
    """
    is_large = F.col("strangers") > _BLOCK_TEXTS
    large_groups = unresolved.filter(is_large)
    if large_groups.isEmpty():
        return unresolved

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            text_indices, shingles, weights, totals = build_shingle_bags(
                batch["text"], config.shingle_words
            )
            key_columns = {
                name: batch[name].take(text_indices) for name in ("id", "component")
            }
            shingle_columns = {
                "total": totals[text_indices],
                "shingle": shingles.view(np.int64),
                "weight": weights,
            }
            yield pa.record_batch(key_columns | shingle_columns)

    large_group_texts = texts.join(
        large_groups.select("id", "component").distinct(), "id"
    )
    schema = "id long, component long, total long, shingle long, weight long"
    shingles = scratch.store(large_group_texts.mapInArrow(explode_shingles, schema))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    shared_shingles = skew_join(shingles, shingle_flags.filter("is_shared"), "shingle")
    text_flags = shared_shingles.groupBy("id").agg(
        (F.sum("weight") / F.min("total") >= config.threshold).alias("may_link")
    )
    candidates = semi_join(large_groups, text_flags.filter("may_link"), "id")
    return scratch.store(unresolved.filter(~is_large).unionByName(candidates))


def _links(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compare each group's probes with its other members and return edges (a, b) between matching components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(~is_probe)
        bags = build_shingle_bags(tile["text"], config.shingle_words)
        rows, columns = np.nonzero(
            weighted_jaccard(bags, probes, targets, components) >= config.threshold
        )
        min_ids = min_connected_ids(components, probes[rows], targets[columns])
        return pa.table({"a": components, "b": min_ids}).filter(components != min_ids)

    tiles = skew_join(assign_tiles(members, _BLOCK_SHINGLES), texts, "id").drop("id")
    return tiles.groupBy("group", "tile").applyInArrow(verify_tile, "a long, b long")
