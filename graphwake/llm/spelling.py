"""Grouping the spellings of a word: a rare word is a variant of a far more frequent one that is one edit away."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.fm_index import WordIndex
from graphwake.llm.frames import checkpoint_result, workspace
from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.storage.scratch import Scratch

LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenize each full text into one (id, word) row per maximal run of Latin-1 letters, lowercasing only A-Z.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        F.col(text_column).cast("string"), F.lit(LETTER_RUN_PATTERN), 0
    )
    token = F.col("run")
    # Fast path: for pure ASCII, lower() gives the same result as translate() and is much faster.
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token))
    word = word.otherwise(
        F.translate(token, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    exploded = documents.select(
        F.col(id_column).alias("id"), F.explode(tokens).alias("run")
    )
    return exploded.select(F.col("id").alias(id_column), word.alias("word"))


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    shard_symbols: int = 500_000,
) -> DataFrame:
    """Return one row per ``word`` that meets ``min_length`` and ``min_count``, with its canonical spelling.

    Two such words are neighbors if they differ by inserting, deleting or substituting one code point. The columns are
    word; form, its most frequent neighbor (the smallest on ties) if at least ``dominance`` times as frequent, else
    null; root, the end of the chain of forms; n, its count; n_near, its number of neighbors; and form_n, the form's n.

    Null and empty words are skipped, duplicate rows all count, and other columns are ignored. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could go round in a circle."
        )
    with workspace(occurrences.sparkSession) as scratch:
        long_words = occurrences.select("word").filter(
            F.length("word") >= max(min_length, 1)
        )
        words = scratch.store(
            long_words.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count)
        )
        pairs = skew_join(
            find_near_word_pairs(words, scratch, shard_symbols),
            words.toDF("near", "near_n"),
            "near",
        )
        neighbor_stats = pairs.groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("near"),
            F.max("near_n").alias("near_n"),
        )
        is_variant = F.col("near_n") >= dominance * F.col("n")
        with_forms = words.join(neighbor_stats, "word", "left").select(
            "word",
            F.when(is_variant, F.col("near")).alias("form"),
            F.when(is_variant, F.col("near")).otherwise(F.col("word")).alias("root"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_variant, F.col("near_n")).alias("form_n"),
        )
        return checkpoint_result(_resolve_roots(scratch.store(with_forms), scratch))


def find_near_word_pairs(
    words: DataFrame, scratch: Scratch, shard_symbols: int
) -> DataFrame:
    """Return all (word, near) pairs of distinct, non-empty words at edit distance 1, in both orders.

    The vocabulary is partitioned into shards of about ``shard_symbols`` code points so that neighbors share a shard.
    Each shard builds an FM-index and queries it with its own words. A word has at most a few neighbors per position
    and alphabet symbol.
    """
    keyed_words = _assign_blocking_keys(words, scratch, shard_symbols)
    num_shards = max(
        1,
        math.ceil(
            keyed_words.agg(F.zeroifnull(F.sum("length"))).first()[0] / shard_symbols
        ),
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        vocabulary = shard["word"].unique()
        queries = shard["word"].filter(shard["is_longer"]).unique()
        query_indices, match_indices = WordIndex(vocabulary.to_pylist()).one_edit_from(
            queries.to_pylist()
        )
        return pa.table(
            {
                "word": queries.take(query_indices),
                "near": vocabulary.take(match_indices),
            }
        )

    is_longer = F.length("word") == F.col("length")
    sharded = keyed_words.select(
        F.pmod("key", F.lit(num_shards)).alias("shard"),
        "word",
        is_longer.alias("is_longer"),
    )
    pairs = (
        sharded.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "word string, near string")
    )
    reversed_pair = F.struct(F.col("near").alias("word"), F.col("word").alias("near"))
    return pairs.select(
        F.inline(F.array(F.struct("word", "near"), reversed_pair))
    ).distinct()


def _assign_blocking_keys(
    words: DataFrame, scratch: Scratch, most_symbols: int
) -> DataFrame:
    """Assign each word a few blocking keys so that neighbors share a ``key`` and no block is oversized.

    A key covers the pairs whose longer word has a given ``length`` and that share a prefix of ``head`` and a suffix of
    ``tail`` code points. The initial keys match on either half of the word. Oversized blocks are split repeatedly by
    halving the part between the prefix and the suffix.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") + 1))
    keyed_words = words.select(
        "word", lengths.alias("length"), F.lit(0).alias("head"), F.lit(0).alias("tail")
    )
    finalized = []
    while True:
        keyed_words = scratch.store(_split_blocking_keys(keyed_words))
        loads = (
            keyed_words.filter(_middle_length() > 1)
            .groupBy("key")
            .agg(F.sum("length") - F.max("length"))
            .toDF("key", "load")
        )
        hot_keys = scratch.store(loads.filter(F.col("load") > most_symbols))
        if hot_keys.isEmpty():
            return stacked(keyed_words, *finalized)
        finalized.append(skew_join(keyed_words, hot_keys, "key", "left_anti"))
        keyed_words = skew_join(keyed_words, hot_keys, "key", "left_semi")


def _middle_length() -> Column:
    return F.col("length") - F.col("head") - F.col("tail")


def _split_blocking_keys(keyed_words: DataFrame) -> DataFrame:
    head = F.col("head")
    tail = F.col("tail")
    half = F.shiftright(_middle_length(), 1)
    halves = F.array(
        F.struct((head + half).alias("head"), tail),
        F.struct(head, (tail + _middle_length() - half).alias("tail")),
    )
    key = F.xxhash64("length", head, tail, F.left("word", head), F.right("word", tail))
    return keyed_words.select("word", "length", F.inline(halves)).withColumn("key", key)


def _resolve_roots(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each word's final root by pointer jumping, which halves the remaining path in each iteration."""
    while True:
        pointers = words.filter(F.col("form").isNotNull()).select(
            F.col("word").alias("root"), F.col("root").alias("next")
        )
        joined = scratch.store(skew_join(words, pointers, "root", "left"))
        words = joined.withColumn("root", F.coalesce("next", "root")).select(
            words.columns
        )
        if joined.filter(F.col("next").isNotNull()).isEmpty():
            return words
