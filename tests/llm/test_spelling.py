"""Test the FM-index and spelling variant grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphwake.llm import queries, spelling
from graphwake.llm.fm_index import WordIndex, sort_rotations
from graphwake.llm.spelling import spelling_variants, word_occurrences
from graphwake.llm.statements import SPELLING_GROUPS_SQL
from tests.llm.corpus import documents, run_duckdb_query, with_conflicting_columns
from tests.support import row_multiset, make_df

WORDS = st.lists(
    st.text("ab\xe9$\0\U0001f600", min_size=1, max_size=6),
    min_size=1,
    max_size=40,
    unique=True,
)


def is_one_deletion_or_substitution(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    return len(word) == len(other) + 1 and any(
        word[:i] + word[i + 1 :] == other for i in range(len(word))
    )


def expected_variants(counts: dict[str, int]) -> Counter:
    neighbors = {
        a: [
            b
            for b in counts
            if is_one_deletion_or_substitution(a, b)
            or is_one_deletion_or_substitution(b, a)
        ]
        for a in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (a, forms.get(a), find_root(a), n, len(neighbors[a]), counts.get(forms.get(a)))
        for a, n in counts.items()
    )


def make_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = make_df(spark, list(counts.items()), "word string, copies int")
    return counts_df.select("word", F.explode(F.sequence(F.lit(1), "copies")))


@given(st.lists(st.integers(1, 3), max_size=30))
def test_rotations_are_sorted(symbols):
    text = [0, *symbols]
    assert sort_rotations(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:] + text[:i]
    )


@settings(deadline=None, max_examples=300)
@given(WORDS, WORDS)
def test_search_schemes_find_exactly_the_words_at_edit_distance_one(words, other_words):
    query_words = [*words, *other_words, *(word + "z" for word in words)]
    actual = [
        (query_words[query_idx], words[word_idx])
        for query_idx, word_idx in zip(*WordIndex(words).one_edit_from(query_words))
    ]
    assert Counter(actual) == Counter(
        pair
        for pair in product(query_words, words)
        if is_one_deletion_or_substitution(*pair)
    )


def test_variants_match_brute_force_across_shards(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("ab\xe4", k=rng.randint(6, 8))) for _ in range(700)}
    counts = {word: rng.choice([5, 5, 24, 25, 25, 125, 700]) for word in sorted(words)}
    expected = expected_variants(counts)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert (
        row_multiset(
            spelling_variants(make_occurrences_df(spark, counts), shard_symbols=3000)
        )
        == expected
    )


def test_skewed_blocking_keys_are_split_without_losing_pairs(spark, scratch):
    counts = {"commonstem" + "".join(suffix): 5 for suffix in product("ab", repeat=9)}
    keyed_df = spelling._assign_blocking_keys(
        make_occurrences_df(spark, counts).select("word").distinct(),
        scratch,
        most_symbols=2000,
    )
    assert (
        keyed_df.groupBy("key").count().agg(F.max("count")).first()[0] <= 2000 // 19 + 1
    )
    assert row_multiset(
        spelling_variants(make_occurrences_df(spark, counts), shard_symbols=2000)
    ) == expected_variants(counts)


def test_spelling_variants_edge_cases(spark):
    long_word = "ab" * 600
    eligible_counts = {
        long_word: 25,
        long_word[1:]: 5,
        "aaaaaaa": 5,
        "aaaaaa": 25,
        "aaaaaab": 25,
    }
    words_df = with_conflicting_columns(
        make_occurrences_df(
            spark, eligible_counts | {None: 9, "": 9, "aaaaa": 99, "aaaaac": 4}
        ),
        "n",
        "form",
    )
    assert row_multiset(spelling_variants(words_df)) == expected_variants(
        eligible_counts
    )
    assert spelling_variants(words_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        spelling_variants(words_df, dominance=1)


def test_word_occurrences_splits_on_non_letters_and_lowercases_only_ascii(spark):
    docs_df = documents(
        spark,
        [None, "", "12 -", "Ab9c_\xc9T\xc9Āx", "Hi hi", "Hi hi"],
        [1, 2, 3, 4, None, None],
    )
    expected = {
        (4, "ab"): 1,
        (4, "c"): 1,
        (4, "\xc9t\xc9"): 1,
        (4, "x"): 1,
        (None, "hi"): 4,
    }
    assert (
        row_multiset(
            word_occurrences(with_conflicting_columns(docs_df, "id", "run", "word"))
        )
        == expected
    )


def test_spelling_groups_job_matches_reference_sql(spark, medium_dir):
    assert row_multiset(queries.spelling_groups(spark, medium_dir)) == run_duckdb_query(
        medium_dir, SPELLING_GROUPS_SQL
    )
