"""Test the bit-sliced index and the inverted multi-index against brute-force search."""

from collections import Counter
from itertools import islice

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphwake.llm import bit_slices, queries, similar_vectors
from graphwake.llm.bit_slices import add_slices, build_index, quantize, top_k
from graphwake.llm.crowds import NO_CLUSTER, Crowds
from graphwake.llm.multi_index import ProductGrid, normalize_rows
from graphwake.llm.similar_vectors import (
    SearchConfig,
    measure_recall,
    similar_vector_classes,
)
from graphwake.llm.statements import HIGHEST_INNER_PRODUCTS_SQL
from tests.llm.corpus import smallest_reachable, with_conflicting_columns
from tests.support import row_multiset, make_df, collect_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, vectors: np.ndarray, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    return make_df(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels)),
        EMBEDDING_SCHEMA,
    ).repartition(3)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def random_cluster(rng: np.random.Generator, count: int, cosine: float) -> np.ndarray:
    """Add independent noise to one centroid, giving vectors with a pairwise cosine similarity of about ``cosine``."""
    centroid = normalize_rows(rng.standard_normal((1, 64)))
    return normalize_rows(
        centroid + np.sqrt((1 / cosine - 1) / 64) * rng.standard_normal((count, 64))
    )


def exact_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93
    return is_similar & (labels[:, None] == labels) & ~np.eye(len(vectors), dtype=bool)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**20), st.integers(0, 300)), min_size=1, max_size=64
    ),
    st.integers(0, 30),
)
def test_add_slices_matches_integer_addition(pairs, shift):
    def to_bit_slices(numbers) -> np.ndarray:
        bit_positions = range(max(1, max(numbers).bit_length()))
        words = [
            sum((number >> bit & 1) << row for row, number in enumerate(numbers))
            for bit in bit_positions
        ]
        return np.array(words, np.uint64)[:, None]

    sum_slices = add_slices(*map(to_bit_slices, zip(*pairs)), shift)[:, 0].tolist()
    sums = [
        sum((word >> row & 1) << bit for bit, word in enumerate(sum_slices))
        for row in range(len(pairs))
    ]
    assert sums == [left + (right << shift) for left, right in pairs]


@pytest.mark.parametrize(
    ("spread", "width"),
    [(1, 3), (300, 19), (10**8, 9)],
    ids=["many ties", "usual", "huge"],
)
def test_top_k_matches_brute_force_across_segments_and_tiles(
    spark, monkeypatch, spread, width
):
    for name, value in {
        "_SEGMENT_VALUES": 100 * width,
        "_TILE_QUERIES": 25,
        "_CACHED_WORDS": 16,
    }.items():
        monkeypatch.setattr(bit_slices, name, value)
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (400, width))
    quantized_df = quantize(embeddings(spark, vectors.astype(float)), scale=1)
    scores = (vectors @ vectors.T).tolist()
    expected = Counter(
        (query, rank, neighbor, scores[query][neighbor])
        for query in range(0, 400, 7)
        for rank, neighbor in enumerate(
            sorted(set(range(400)) - {query}, key=lambda n: (-scores[query][n], n))[:6],
            1,
        )
    )
    assert (
        row_multiset(
            top_k(build_index(quantized_df), quantized_df.filter("id % 7 = 0"), 6)
        )
        == expected
    )


def test_top_k_edge_cases(spark):
    invalid_vectors = [None, [1.0, None], [NAN, 1.0], [1.0, -INFINITY], [INFINITY, 0.0]]
    vectors = [
        (0, [0.5, -0.26]),
        (1, [0.3]),
        (1, [0.3]),
        (2, []),
        (3, [1.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = make_df(
        spark,
        [(*row, None) for row in [*vectors, *enumerate(invalid_vectors, start=10)]],
        EMBEDDING_SCHEMA,
    )
    quantized_df = quantize(
        with_conflicting_columns(embeddings_df, "id", "vector", "score"), scale=4
    )
    index = build_index(quantized_df)
    assert sorted(collect_rows(top_k(index, quantized_df.filter("id = 0"), 5))) == [
        (0, 1, 1, 2),
        (0, 2, 2, 0),
        (0, 3, 3, 0),
    ]
    assert collect_rows(
        top_k(index, quantized_df.filter("id = 0"), 1, skip_own_id=False)
    ) == [(0, 1, 0, 8)]
    assert (
        top_k(index, quantized_df.limit(0), 5).count()
        == top_k(build_index(quantized_df.limit(0)), quantized_df, 5).count()
        == 0
    )


def search_top_k(
    spark, vectors: dict[int, list[float]], scale: float, k: int = 5
) -> Counter:
    quantized_df = quantize(
        make_df(spark, list(vectors.items()), "vec_id bigint, embedding array<double>"),
        scale,
    )
    return row_multiset(
        top_k(build_index(quantized_df), quantized_df.filter("id % 50 = 0"), k)
    )


def test_top_k_supports_large_norm_queries_and_candidates(spark):
    actual = search_top_k(
        spark, {0: [1.0, 0.0], 1: [2e7, 0.0], 2: [0.5, 0.5], 50: [0.0, 2e7]}, scale=256
    )
    first_query_results = [
        (0, 1, 1, 1_310_720_000_000),
        (0, 2, 2, 32_768),
        (0, 3, 50, 0),
    ]
    assert actual == Counter(
        [
            *first_query_results,
            (50, 1, 2, 655_360_000_000),
            (50, 2, 0, 0),
            (50, 3, 1, 0),
        ]
    )


def test_top_k_raises_only_when_a_required_value_overflows(spark):
    extreme_vectors = {0: [1.0, 4.0], 1: [2.0**62, 0.0], 2: [-(2.0**63), -(2.0**62)]}
    assert search_top_k(spark, extreme_vectors, scale=1, k=1) == {(0, 1, 1, 2**62): 1}
    for vectors in (
        extreme_vectors,
        {0: [2.0**40], 1: [2.0**40]},
        {0: [1.0], 1: [1e308]},
    ):
        with pytest.raises(Exception, match="doesn't fit into 64 bits"):
            search_top_k(spark, vectors, scale=1)


def test_top_k_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = Counter(connection.sql(HIGHEST_INNER_PRODUCTS_SQL).fetchall())
    assert row_multiset(queries.highest_inner_products(spark, medium_dir)) == expected


def test_nearest_cells_yields_all_cells_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 7)))
    grid = ProductGrid.fit(vectors, 5, seed=0)
    centroids = np.array(
        [[*first, *second] for first in grid.first for second in grid.second]
    )
    expected_order = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert (np.stack(list(grid.nearest_cells(vectors)), axis=1) == expected_order).all()


def test_calibrated_probe_count_meets_recall_on_holdout_pairs_with_few_cells():
    rng = np.random.default_rng(1)
    training, calibration, holdout = normalize_rows(
        rng.standard_normal((9000, 64))
    ).reshape(3, 3000, 64)
    grid = ProductGrid.fit(training, 30, seed=0)
    num_probes = grid.visits_for(calibration, cosine=0.93, recall=0.98, seed=0)
    neighbor_cells = next(grid.nearest_cells(rotate_vectors(rng, holdout, 0.93)))
    assert (
        np.array(list(islice(grid.nearest_cells(holdout), num_probes)))
        == neighbor_cells
    ).any(axis=0).mean() > 0.96
    assert num_probes < grid.size**2 / 10


def test_meets_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((1500, 64)))
    labels = np.tile(rng.integers(0, 2, 1500), 2)
    vectors = np.concatenate(
        [
            originals,
            3 * rotate_vectors(rng, originals, rng.uniform(0.92, 0.945, (1500, 1))),
        ]
    )
    exact_degrees = exact_adjacency_matrix(vectors, labels).sum(axis=1)
    embeddings_df = embeddings(spark, vectors, labels.tolist())

    classes_df = similar_vector_classes(
        embeddings_df, SearchConfig(0.93), scope_column="label"
    )
    actual_degrees = np.array([row.n_links for row in sorted(collect_rows(classes_df))])
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.95 * exact_degrees.sum()
    assert (
        measure_recall(
            embeddings_df, classes_df, 0.93, len(vectors), scope_column="label"
        )
        == actual_degrees.sum() / exact_degrees.sum()
    )


@pytest.mark.usefixtures("many_partitions")
def test_link_counts_are_exact_across_tiles_for_dense_cluster_duplicates_and_chain(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_vectors, "_BLOCK_VECTORS", 40)
    monkeypatch.setattr(ProductGrid, "visits_for", lambda grid, *_: grid.size**2)
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((200, 16)))
    chain = [base_vectors[1:2]]
    for _ in range(10):
        chain.append(rotate_vectors(rng, chain[-1], 0.95))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[[0] * 150], 0.965),
            base_vectors[[0] * 20 + [2] * 5],
            *chain[1:],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    adjacency = exact_adjacency_matrix(vectors, labels)
    roots = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    classes_df = similar_vector_classes(
        embeddings(spark, vectors, labels.tolist()),
        SearchConfig(0.93),
        scope_column="label",
    )
    assert row_multiset(classes_df) == Counter(
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    )


def test_wide_cluster_split_by_fine_grid_keeps_all_links(spark, monkeypatch):
    # Size the grid for these 6,000 vectors as if there were 80,000: 100 centroids per subspace.
    monkeypatch.setattr(similar_vectors, "_CELL_VECTORS", 0.6)
    rng = np.random.default_rng(6)
    vectors = np.concatenate(
        [
            normalize_rows(rng.standard_normal((4000, 64))),
            random_cluster(rng, 2000, 0.95),
        ]
    )
    vectors = np.concatenate([vectors, vectors[-5:]])
    exact_degrees = exact_adjacency_matrix(vectors, np.zeros(len(vectors))).sum(axis=1)
    actual = sorted(
        collect_rows(
            similar_vector_classes(embeddings(spark, vectors), SearchConfig(0.93))
        )
    )
    assert sum(row.n_links for row in actual) == exact_degrees.sum()
    assert actual == [
        (n, exact_degrees[n], min(n, 4000), n <= 4000) for n in range(len(vectors))
    ]


def test_all_pairs_comparison_covers_wide_cluster_but_not_attached_chain(spark):
    rng = np.random.default_rng(9)
    cluster = random_cluster(rng, 300, 0.95)
    chain = [cluster[:1]]
    for _ in range(8000):
        chain.append(rotate_vectors(rng, chain[-1], 0.95))
    embeddings_df = embeddings(spark, np.concatenate([cluster, *chain[1:]]))
    members_df = embeddings_df.selectExpr(
        "vec_id id",
        "embedding vector",
        "0L component",
        "IF(vec_id < 300, 100, 2) links",
    )
    compared_ids = {
        row.id
        for row in collect_rows(similar_vectors._find_near_landmarks(members_df, 0.93))
    }
    assert (
        compared_ids >= set(range(300))
        and len(compared_ids) < 300 + 20 * similar_vectors._NUM_LANDMARKS
    )


def test_embedding_job_meets_recall_on_chain_without_double_counting(spark, tmp_path):
    rng = np.random.default_rng(10)
    chain = [normalize_rows(rng.standard_normal((1, 64)))]
    for _ in range(2000):
        chain.append(rotate_vectors(rng, chain[-1], 0.97))
    vectors = np.concatenate(chain)
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    exact_degrees = exact_adjacency_matrix(vectors, np.zeros(len(vectors))).sum(axis=1)
    actual_degrees = np.array(
        [
            row.n_links
            for row in sorted(
                collect_rows(queries.near_duplicate_embeddings(spark, str(tmp_path)))
            )
        ]
    )
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.97 * exact_degrees.sum()


def test_calibrated_probe_count_finds_rare_links_in_loose_cluster():
    rng = np.random.default_rng(7)
    sampled_members, holdout = np.split(random_cluster(rng, 8000, 0.86), 2)
    sample = rng.permutation(
        np.concatenate(
            [normalize_rows(rng.standard_normal((8000, 64))), sampled_members]
        )
    )
    grid = ProductGrid.fit(sample[:9000], 100, seed=0)
    num_probes = grid.visits_for(sample[9000:], cosine=0.93, recall=0.98, seed=0)
    probed_cells = np.stack(
        list(islice(grid.nearest_cells(holdout), num_probes)), axis=1
    )
    query_indices, neighbor_indices = np.nonzero(
        exact_adjacency_matrix(holdout, np.zeros(len(holdout)))
    )
    assert (probed_cells[query_indices] == probed_cells[neighbor_indices, :1]).any(
        axis=1
    ).mean() > 0.95


def test_full_recall_probes_every_cell():
    vectors = normalize_rows(np.random.default_rng(8).standard_normal((1000, 64)))
    assert (
        ProductGrid.fit(vectors, 20, seed=0).visits_for(
            vectors, cosine=0.93, recall=1, seed=0
        )
        == 20**2
    )


def test_dense_cluster_members_link_to_each_other_but_not_to_out_of_range_vectors():
    rng = np.random.default_rng(4)
    centroids = normalize_rows(rng.standard_normal((2, 3)))
    vectors = rotate_vectors(
        rng, centroids[rng.integers(2, size=1500)], 1 - rng.random((1500, 1)) ** 6
    )
    clusters = Crowds.among(vectors, 0.93, least_share=0.1)
    is_linked = vectors @ vectors.T >= 0.93
    assignments = clusters.own(vectors)
    in_range = clusters.within_reach(vectors)
    assert set(assignments) == {NO_CLUSTER, 0, 1}
    for cluster_id in (0, 1):
        assert is_linked[assignments == cluster_id][:, assignments == cluster_id].all()
        assert not is_linked[assignments == cluster_id][
            :, (assignments != cluster_id) & ~in_range[:, cluster_id]
        ].any()


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_verified = similar_vectors._verified
    verified_rows = []

    def spy_verified(indexed_df, threshold):
        result_df = original_verified(indexed_df, threshold)
        verified_rows.extend(collect_rows(result_df))
        return result_df

    monkeypatch.setattr(similar_vectors, "_verified", spy_verified)
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.standard_normal((4000, 32)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[[0] * 2000], 0.995),
            base_vectors[:1],
        ]
    )
    member_ids = {0, *range(len(base_vectors), len(vectors))}
    expected = [
        (n, len(member_ids) - 1, 0, n == 0) if n in member_ids else (n, 0, n, True)
        for n in range(len(vectors))
    ]
    assert row_multiset(
        similar_vector_classes(embeddings(spark, vectors), SearchConfig(0.93))
    ) == Counter(expected)
    assert verified_rows == []


def test_similar_vector_classes_edge_cases(spark):
    linked_rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300, 1e299], 0),
        (3, [1e-300], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 0.0],
        [INFINITY, 0.0],
    ]
    singleton_rows = [(4, [1.0, 0.0], 1), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    singleton_rows += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, start=7)
    ]
    embeddings_df = with_conflicting_columns(
        make_df(
            spark,
            [*linked_rows, *singleton_rows, (None, [1.0, 0.0], 0)],
            EMBEDDING_SCHEMA,
        ),
        "id",
        "n_links",
        "scope",
    )
    expected = [(n, 2, 1, n == 1) for n in (1, 2, 3)] + [
        (n, 0, n, True) for n, _, _ in singleton_rows
    ]
    assert row_multiset(
        similar_vector_classes(embeddings_df, SearchConfig(0.93), scope_column="label")
    ) == Counter(expected)
    assert (
        similar_vector_classes(embeddings_df.limit(0), SearchConfig(0.93)).count() == 0
    )
