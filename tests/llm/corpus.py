"""Synthetic text generators and helpers for testing the corpus operators."""

import random
from collections import Counter
from itertools import product

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = [
    "ba",
    "do",
    "fi",
    "gu",
    "ke",
    "l\xe4",
    "mo",
    "ni",
    "p\xe9",
    "ru",
    "sa",
    "to",
]
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

# Nonsense words used as placeholders for toxic language.
TOXIC_WORDS = ["zorp", "quaxle", "wibnok", "vr\xfcmst"]


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, _FREQUENCIES, k=count)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def mutate_text(
    rng: random.Random,
    text: str,
    num_changes: int,
    replacements: list[str] = VOCABULARY,
) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = rng.choice(replacements)
    return " ".join(tokens)


def documents(
    spark, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def smallest_reachable(ids, edges) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def run_duckdb_query(input_dir: str, sql: str) -> Counter:
    """Run a DuckDB query against the documents table in `input_dir` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/documents.parquet").create_view(
            "documents"
        )
        return Counter(connection.sql(sql).fetchall())
