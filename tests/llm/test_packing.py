"""Test best-two-fit against a reference implementation and packed sequences against the tokenizer's output."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from graphwake.llm import queries
from graphwake.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from graphwake.llm.tokens import token_pieces
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import row_multiset, make_df, read_table, collect_rows

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        candidates = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if candidates:
            pair = max(candidates, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (
                    Counter(remaining) - Counter(pair) + Counter([current_bin.pop()])
                ).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(current_bin)
    return bins


def validated_sequence_lengths(pieces: list[tuple], capacity: int) -> list[int]:
    """Assert that every sequence is contiguous and within capacity, and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id] <= capacity - row.length
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10)) == [
        [4, 3, 3],
        [4, 3, 3],
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_best_two_fit_matches_reference(lengths):
    assert list(best_two_fit(np.array(lengths), 30)) == reference_best_two_fit(
        lengths, 30
    )


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, 0, 100 if n % 3 == 0 else min(512, 1 + int(rng.expovariate(1 / 120))))
        for n in range(6000)
    ]
    packed_df, repacked_df = (
        pack_pieces(
            make_df(spark, rows, PIECE_SCHEMA).repartition(n), 512, shard_pieces=1500
        )
        for n in (1, 5)
    )
    assert row_multiset(packed_df) == row_multiset(repacked_df) and row_multiset(
        packed_df.select("doc_id", "piece", "length")
    ) == Counter(rows)
    lengths = validated_sequence_lengths(collect_rows(packed_df), 512)
    assert len(lengths) <= math.ceil(sum(lengths) / 512) + 4


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_piece_is_spread_across_shards(spark, hot_id):
    rows = [(hot_id if n % 3 == 0 else n, 0, 100) for n in range(6000)]
    num_shards = 12
    packed = collect_rows(
        pack_pieces(
            make_df(spark, rows, PIECE_SCHEMA).repartition(3),
            512,
            shard_pieces=len(rows) // num_shards,
        )
    )
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert (
        max(Counter(row.sequence_id % num_shards for row in packed).values())
        < 1.3 * len(rows) / num_shards
    )
    assert len(validated_sequence_lengths(packed, 512)) <= len(rows) / 5 + num_shards


@pytest.mark.parametrize("shard_pieces", [500, 20_000])
def test_copies_of_upsampled_document_never_share_a_sequence(spark, shard_pieces):
    rng = random.Random(1)
    rows = [(n, 0, rng.randint(1, 300)) for n in range(1500)]
    packed = collect_rows(
        pack_pieces(make_df(spark, rows + rows[::3], PIECE_SCHEMA), 512, shard_pieces)
    )
    assert len({(row.doc_id, row.sequence_id) for row in packed}) == len(packed) == 2000
    lengths = validated_sequence_lengths(packed, 512)
    assert len(lengths) <= math.ceil(sum(lengths) / 512) + 4


def test_edge_case_pieces(spark):
    rows = [(1, 0, 4), (1, 0, 4), (None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = with_conflicting_columns(
        make_df(spark, rows, PIECE_SCHEMA), "row", "found", "key", "offset", "shard"
    )
    packed = collect_rows(pack_pieces(pieces_df, 10))
    assert Counter(
        (*row[:3], row.row, row.found, row.key) for row in packed
    ) == Counter((*row, "row", "found", "key") for row in rows)
    assert {row.doc_id for row in packed if row.sequence_id is None} == {2, 3, 4}
    assert sorted(
        validated_sequence_lengths(
            [row for row in packed if row.sequence_id is not None], 10
        )
    ) == [4, 6]
    assert pack_pieces(pieces_df.limit(0), 10).count() == 0


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_match_tokenizer_ids(spark, name, by_word):
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\N{LINE SEPARATOR}\x00^^'.1e",
        "'s",
        "Ba",
        "\U0001f600",
        "<|endoftext|>",
    ]
    fragments += "\N{COMBINING ACUTE ACCENT}\N{GREEK CAPITAL LETTER SIGMA}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        None,
        "",
        " ",
        random_text(rng, 60_000),
        "x" * 3000,
        "a " * 63,
        "a " * 64,
        "same",
        "same",
    ]
    doc_ids = [*range(len(texts) - 2), None, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "id", "piece", "ids", "length"
    )
    packed_df = pack_pieces(
        token_pieces(docs_df, tokenizer_path(name), 1, 64, by_word), 64
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in collect_rows(assemble_sequences(packed_df))
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in collect_rows(packed_df)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in zip(doc_ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, *tokens[start : start + 64])
            for start in range(0, len(tokens), 64)
        )
    assert actual == expected
    assert (
        token_pieces(docs_df.limit(0), tokenizer_path(name), 1, 64, by_word).count()
        == 0
    )


def test_job_checksums_match_tokenizer_ids(spark, medium_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for row in read_table(medium_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, piece_tokens in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected[
                row.doc_id,
                piece,
                4096 * piece,
                len(piece_tokens),
                zlib.crc32(piece_tokens.tobytes()),
            ] += 1
    packed = collect_rows(queries.packed_sequences(spark, medium_dir))
    lengths = validated_sequence_lengths(packed, 4096)
    assert Counter(row[:5] for row in packed) == expected
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
