"""Tests for the tokenization, tiling, connected components and sampling helpers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphwake.llm.components import connected_components
from graphwake.llm.frames import workspace
from graphwake.llm.tiles import min_connected_ids, assign_tiles
from graphwake.llm.training import sample_by_class, fit_logistic, join_labels, sigmoid
from graphwake.llm.words import WORD_PATTERN, TokenizedTexts, chunk_slices, ngram_hashes
from tests.llm.corpus import documents, random_text, smallest_reachable
from tests.support import row_multiset, make_df, collect_rows

TEXTS = st.lists(
    st.none() | st.text("aaaaab\x00\xe9\xa0\x1c \t\n\x0b\x0c\r\U0001f600", max_size=60),
    max_size=6,
)


def test_stem_hash_equals_hash_of_truncated_word():
    tokenized = TokenizedTexts(pa.array(["ab abcd abcde", None, "abcdefghijklm"]))
    assert (
        tokenized.stem_hashes(4).tolist()
        == TokenizedTexts(pa.array(["ab abcd abcd abcd"])).hashes.tolist()
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_regex_and_hashes_match_only_for_equal_tokens(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    actual = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert (actual, tokenized.counts.tolist()) == (
        sum(expected, []),
        [len(tokens) for tokens in expected],
    )
    assert (
        len(set(actual))
        == len(set(tokenized.hashes))
        == len(set(zip(actual, tokenized.hashes)))
    )


def test_long_word_hash_depends_on_every_byte_and_on_order():
    variants = {
        "a" * 40,
        "a" * 41,
        "a" * 16 + "b" * 8 + "c" * 8,
        "a" * 16 + "c" * 8 + "b" * 8,
    }
    variants |= {"a" * position + "b" + "a" * (39 - position) for position in range(40)}
    assert len(set(TokenizedTexts(pa.array(sorted(variants))).hashes)) == len(variants)


@pytest.mark.parametrize("length", [1, 2, 5, 12])
def test_ngram_hashes_match_only_for_equal_ngrams(length):
    letters = random.Random(0).choices("ab", k=5000)
    hashes = ngram_hashes(TokenizedTexts(pa.array([" ".join(letters)])).hashes, length)[
        : len(letters) - length + 1
    ]
    ngrams = [tuple(letters[start : start + length]) for start in range(len(hashes))]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_chunk_slices_cover_all_texts():
    texts = pa.array(["x" * size for size in (5000, 1, 1, 700, 0, 3000)])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 2000)] == [
        (0, 1),
        (1, 4),
        (4, 6),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))),
    st.permutations(range(-5, 15)),
)
def test_min_connected_ids_matches_union_find(edges, ids):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = smallest_reachable(ids, [(ids[src], ids[dst]) for src, dst in edges])
    assert min_connected_ids(np.array(ids), left, right).tolist() == [
        expected[node] for node in ids
    ]


def test_tiles_are_bounded_and_pair_each_probe_with_each_non_probe_once(spark):
    rows = [("hot", node, node < 150, 1) for node in range(600)] + [
        ("lone", 0, True, 1)
    ]
    tiles = defaultdict(lambda: ([], []))
    for row in collect_rows(
        assign_tiles(
            make_df(spark, rows, "group string, id bigint, is_probe boolean, load int"),
            50,
        )
    ):
        tiles[row.group, row.tile][row.is_probe].append(row.id)
    pair_counts = Counter(
        (probe, other)
        for non_probes, probes in tiles.values()
        for probe in probes
        for other in non_probes
    )
    assert pair_counts == Counter(
        (probe, other) for probe in range(150) for other in range(150, 600)
    )
    assert (
        max(len(non_probes) + len(probes) for non_probes, probes in tiles.values())
        < 150
    )


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_of_shuffled_path_star_and_self_loop(spark, scratch):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
        (500, 100),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), scratch
    )
    assert row_multiset(components_df) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_workspace_restores_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    with workspace(spark):
        assert dict(spark.conf.getAll) != original_conf
    assert dict(spark.conf.getAll) == original_conf


def test_join_labels_drops_invalid_duplicate_and_unmatched_labels(spark):
    labels_df = make_df(
        spark,
        [(0, 1), (0, 1), (1, None), (2, 0), (3, 7), (9, 1), (None, 1)],
        "doc_id bigint, good int",
    )
    examples_df = join_labels(
        documents(spark, ["a", "b", None, "d"]), labels_df, "good"
    )
    assert row_multiset(examples_df) == Counter([("a", 1), (None, 0)])


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = (
        [(random_text(rng, 100), 0) for _ in range(400)]
        + [("rare", 1)] * 30
        + [("x" * 90_000, 1)]
    )
    examples_df = make_df(spark, rows, "text string, label int")
    sample, repartitioned_sample = (
        sample_by_class(examples_df.repartition(n), 80_000) for n in (1, 5)
    )
    assert 20_000 < sample.texts.nbytes < 40_000
    assert sample.texts.filter(sample.labels == 1).to_pylist() == ["rare"]
    assert (
        sample.texts == repartitioned_sample.texts
        and sample.rates[0] < sample.rates[1] == 1
    )


def test_logistic_regression_recovers_true_coefficients():
    features = np.array([[1, value] for value in range(-5, 6)] * 2, float)
    labels = np.repeat([0, 1], 11)
    probabilities = sigmoid(features @ [0.5, -1.5])
    coefficients, _ = fit_logistic(
        features, labels, 1e6 * np.where(labels, probabilities, 1 - probabilities)
    )
    assert coefficients == pytest.approx([0.5, -1.5], abs=1e-3)
