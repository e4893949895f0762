"""Tests for the extendible hash index and exact deduplication, checked against a dict-based reference."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from graphwake.llm import queries
from graphwake.llm.exact_duplicates import (
    drop_exact_duplicates,
    duplicate_groups,
    build_temporary_index,
)
from graphwake.llm.hash_index import Directory, HashIndex
from graphwake.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    documents,
    random_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import row_multiset, collect_rows


def expected_duplicate_groups(texts: list[str]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text].append(doc_id)
    return Counter(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def texts_with_duplicates(count: int, max_distinct: int) -> list[str]:
    rng = random.Random(count)
    return rng.choices([random_text(rng, 20) for _ in range(max_distinct)], k=count)


@given(st.lists(st.integers(0, 30), min_size=32, max_size=32), st.integers(1, 200))
def test_buckets_split_only_until_within_capacity(loads, capacity):
    def expected_buckets(bucket: int, sizes: list[int]) -> list[int]:
        if sum(sizes) <= max(capacity, *sizes):
            return [bucket] * len(sizes)
        return expected_buckets(
            2 * bucket, sizes[: len(sizes) // 2]
        ) + expected_buckets(2 * bucket + 1, sizes[len(sizes) // 2 :])

    directory = Directory(np.ones(1, np.int64)).split(np.array(loads), capacity)
    assert np.repeat(
        directory.slots, 32 >> directory.depth
    ).tolist() == expected_buckets(1, loads)
    assert directory.depth == int(directory.slots.max()).bit_length() - 1


def test_index_splits_buckets_and_finds_duplicates_across_batches(spark, output):
    texts = texts_with_duplicates(900, 500)
    index = HashIndex(output, bucket_bytes=4000)
    depths = []
    for ids in (range(100), range(100, 898), range(898, 900)):
        index.add(documents(spark, [texts[doc_id] for doc_id in ids], list(ids)))
        depths.append(index.directory().depth)
    assert 0 < depths[0] < depths[1]
    assert row_multiset(duplicate_groups(index)) == expected_duplicate_groups(texts)
    assert Counter(row.text for row in collect_rows(index.texts())) == Counter(
        set(texts)
    )
    assert (
        index.texts().groupBy("bucket").sum("bytes").agg(F.max("sum(bytes)")).first()[0]
        <= 4000
    )
    assert len(list(Path(output.path).glob("000003.*/pages/bucket=*"))) <= 4


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, output):
    texts = texts_with_duplicates(300, 120)
    index = HashIndex(output, bucket_bytes=500, hash_of=lambda t: len(t) % 3 << 62)
    for ids in (range(150), range(150, 300)):
        index.add(documents(spark, [texts[doc_id] for doc_id in ids], list(ids)))
    assert index.texts().agg(F.max("link")).first()[0] > 20
    assert row_multiset(duplicate_groups(index)) == expected_duplicate_groups(texts)


def test_skewed_text_sends_bounded_number_of_copies_to_its_bucket(spark, output):
    texts = ["the same again"] * 400 + texts_with_duplicates(800, 700)
    index = HashIndex(output, most_copies=9)
    index.add(documents(spark, texts).repartition(25))
    assert row_multiset(duplicate_groups(index)) == expected_duplicate_groups(texts)
    hash_counts_df = spark.read.parquet(*output.glob("*/pages")).groupBy("hash").count()
    assert hash_counts_df.agg(F.max("count")).first()[0] <= 9


def test_batch_interrupted_before_directory_write_is_not_committed(
    spark, output, monkeypatch
):
    index = HashIndex(output)
    original_write = DataFrameWriter.parquet
    index.add(documents(spark, ["a", "b"]))

    def failing_write(writer, path):
        if path.endswith("directory"):
            raise InterruptedError("made-up stop")
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        index.add(documents(spark, ["b", "c"], [2, 3]))
    assert row_multiset(duplicate_groups(index)) == expected_duplicate_groups(
        ["a", "b"]
    )
    index.add(documents(spark, ["b", "c"], [2, 3]))
    assert row_multiset(duplicate_groups(index)) == expected_duplicate_groups(
        ["a", "b", "b", "c"]
    )


def test_edge_case_rows(spark):
    long_text = "Long " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Ab\xc9"),
        (4, "aB\xc9"),
        (5, "ab\xe9"),
        (6, "ab\xe9 "),
    ]
    rows += [(7, long_text), (8, long_text.lower())]
    rows += [
        (9, long_text + "!"),
        (10, "twice"),
        (10, "twice"),
        (None, "twice"),
        (None, "alone"),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = with_conflicting_columns(docs_df, "id", "hash", "key", "kept")
    index = build_temporary_index(docs_df)
    pairs = [
        (doc_id, keep_id, 2, doc_id == keep_id)
        for keep_id in (2, 4, 8)
        for doc_id in (keep_id - 1, keep_id)
    ]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (5, 6, 9)]
    id_edge_cases = [
        (10, 10, 3, True),
        (10, 10, 3, True),
        (None, 10, 3, False),
        (None, None, 1, False),
    ]
    assert row_multiset(duplicate_groups(index)) == Counter(
        pairs + singletons + id_edge_cases
    )
    assert row_multiset(drop_exact_duplicates(docs_df, index)) == row_multiset(
        docs_df.filter("doc_id IN (2, 4, 5, 6, 8, 9, 10)")
    )
    assert duplicate_groups(
        build_temporary_index(docs_df.limit(0)), size=F.length("text")
    ).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, EXACT_DUPLICATES_SQL)
    assert (
        row_multiset(queries.exact_duplicate_documents(spark, medium_dir)) == expected
    )
    assert any(not is_kept for _, _, _, is_kept, _ in expected)
