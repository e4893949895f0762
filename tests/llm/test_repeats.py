"""Test suffix-tree removal of repeated passages against brute-force n-gram counting."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphwake.llm import queries, repeats
from graphwake.llm.repeats import (
    SegmentSuffixTree,
    remove_repeats,
    build_suffix_subtree,
)
from graphwake.llm.statements import REPEATED_PASSAGES_SQL
from graphwake.llm.words import WORD_PATTERN
from tests.llm.corpus import (
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset, collect_rows


def assert_matches_brute_force(result_df, texts: dict[int, str], window: int) -> None:
    doc_tokens = {
        doc_id: re.findall(WORD_PATTERN, text) for doc_id, text in texts.items()
    }
    doc_ngrams = {
        doc_id: [tuple(tokens[n : n + window]) for n in range(len(tokens) - window + 1)]
        for doc_id, tokens in doc_tokens.items()
    }
    counts = Counter(ngram for ngrams in doc_ngrams.values() for ngram in ngrams)
    rows = collect_rows(result_df)
    assert len(rows) == len(texts)
    for row in rows:
        starts = [
            start
            for start, ngram in enumerate(doc_ngrams[row.doc_id])
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        assert [
            n for span in row.removed for n in range(span["start"], span["end"])
        ] == sorted(removed)
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(row.removed, row.removed[1:])
        )
        assert (row.n_words, row.n_removed) == (
            len(doc_tokens[row.doc_id]),
            len(removed),
        )
        assert re.findall(WORD_PATTERN, row.text) == [
            w for n, w in enumerate(doc_tokens[row.doc_id]) if n not in removed
        ]
        assert removed or row.text == texts[row.doc_id]


def texts_with_repeats() -> list[str]:
    """Generate texts with a common passage, a frequent short line, duplicates, periodic text and near-threshold repeats."""
    rng = random.Random(0)
    passage = words(rng, 70)
    line = random_text(rng, 20)
    original = random_text(rng, 300)
    texts = [
        f"{random_text(rng, 30)} {' '.join(passage[rng.randrange(30):])}\n{random_text(rng, 9)}"
        for _ in range(100)
    ]
    texts += [
        f"{random_text(rng, rng.randrange(25))}\t{line}  {random_text(rng, rng.randrange(25))}"
        for _ in range(150)
    ]
    texts += [
        texts[-1],
        texts[-2].replace(" ", "\r\n"),
        *(mutate_text(rng, original, 5) for _ in range(10)),
    ]
    texts += [" ".join(rng.choices("ab", [15, 1], k=200)) for _ in range(20)] + [
        "c " * 35,
        "d " * 36,
        "e f " * 30,
    ]
    for length in (34, 35, 36):
        phrase = random_text(rng, length)
        texts += [f"one {phrase} two", f"three {phrase}", f"{phrase.upper()} four"]
    return texts


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 256, 70_000]), min_size=4, max_size=40))
def test_suffix_subtree_returns_sorted_leaves_and_lcp_depths(symbols):
    leaves, depths = build_suffix_subtree(
        np.array(symbols), np.arange(len(symbols) - 3), 4
    )
    paths = [symbols[leaf : leaf + 4] for leaf in leaves]
    assert paths == sorted(
        symbols[start : start + 4] for start in range(len(symbols) - 3)
    )
    assert depths.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(paths, paths[1:])),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=3, max_size=14), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_maximal_repeats_match_pairwise_suffix_comparison(texts, window):
    positions = [
        (index, start) for index, text in enumerate(texts) for start in range(len(text))
    ]
    occurrences = set()
    for (index, start), (other_index, other_start) in permutations(positions, 2):
        length = len(
            os.path.commonprefix(
                [texts[index][start:], texts[other_index][other_start:]]
            )
        )
        if length >= window and not (
            start
            and other_start
            and texts[index][start - 1] == texts[other_index][other_start - 1]
        ):
            occurrences.add((texts[index], start, start + length))
    nested = {
        a
        for a, b in permutations(occurrences, 2)
        if a[0] == b[0] and b[1] <= a[1] and a[2] <= b[2]
    }

    distinct_texts, counts = zip(*Counter(texts).items())
    tree = SegmentSuffixTree(
        pa.array([list(text) for text in distinct_texts]), np.array(counts), window
    )
    actual = [
        (distinct_texts[segment], start, end)
        for segment, start, end in zip(*tree.maximal_repeats())
    ]
    assert sorted(actual) == sorted(occurrences - nested)


@pytest.mark.parametrize(
    ("window", "group_words"),
    [(35, 1_000_000), (35, 500), (3, 500), (1, 10_000), (70, 10_000)],
)
def test_remove_repeats_matches_brute_force(
    spark, many_partitions, window, group_words
):
    texts = texts_with_repeats()
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), window, group_words),
        dict(enumerate(texts)),
        window,
    )


def test_skewed_passage_is_spread_across_balanced_groups(spark, scratch):
    rng = random.Random(1)
    passage = random_text(rng, 36)
    texts_df = documents(spark, [passage] * 4000).select(
        F.col("doc_id").alias("key"), "text"
    )
    assignments_df = repeats._assign_groups(
        scratch.store(repeats._compute_anchors(texts_df, 35)), 35, 3000, scratch
    )
    groups = assignments_df.select(F.inline("stretches")).groupBy("group")
    group_sizes = [
        size
        for _, size in collect_rows(groups.agg(F.sum(F.col("end") - F.col("start"))))
    ]
    assert sum(group_sizes) >= 4000 * 36 and max(group_sizes) < 3 * 3000


def test_edge_case_rows(spark):
    rng = random.Random(2)
    passage = random_text(rng, 40)
    duplicate_text = random_text(rng, 40)
    long_text = " ".join(map(str, range(300_000)))
    expected = [
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, " \x0b\n", " \x0b\n", 0, 0),
        (4, f" \xa0first\n\n{passage}\t last\x1c ", " \xa0first\n\nlast\x1c ", 42, 40),
        (None, f"{long_text} {passage}", f"{long_text} ", 300_040, 40),
        (None, "x" * 600_000, "x" * 600_000, 1, 0),
        *[(5, duplicate_text, "", 40, 40)] * 9,
        (5, "another text", "another text", 2, 0),
    ]
    ids, texts, *_ = zip(*expected)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "key", "found", "spans", "n_words"
    )
    actual = row_multiset(
        remove_repeats(docs_df).select(
            "doc_id", "text", "n_words", "n_removed", "key", "found"
        )
    )
    assert actual == Counter(
        (doc_id, *result, "key", "found") for doc_id, _, *result in expected
    )
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = Counter(connection.sql(REPEATED_PASSAGES_SQL).fetchall())
    assert row_multiset(queries.repeated_passages(spark, medium_dir)) == expected
