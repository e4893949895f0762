"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

The index stores each attribute of a segment of rows as bitmaps, one *slice* per bit position. Attributes are added
with bitwise operations on whole bitmaps, 64 rows at a time, and the sum is itself bit-sliced. The top rows are found
by scanning from the most significant slice down, without materializing the other rows' scores.

Bit-sliced arrays in this module have slices on the first axis, least significant first, and bitmap words on the last.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from graphwake.llm.frames import checkpoint_result
from graphwake.llm.vectors import to_padded_matrix, is_finite

# Target number of vector components per segment, and of segments and queries per tile.
_SEGMENT_VALUES = 1 << 18
_TILE_SEGMENTS = 16
_TILE_QUERIES = 2048

# Queries are scored in batches of this many words per slice, so that the slices stay in the CPU cache.
_CACHED_WORDS = 1 << 11

_OVERFLOW_MESSAGE = "An inner product of query %d doesn't fit into 64 bits."

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(
    vectors: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (id, vector) rows with each component x quantized to floor(scale * x), computed in double precision.

    Drops rows with a null id, a null vector, or a null or non-finite component. Raises an error if a result overflows
    64 bits. Other columns are ignored.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        error = F.raise_error(
            F.format_string(
                "A scaled component of vector %d doesn't fit into 64 bits.", "id"
            )
        )
        return F.when(
            (scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled)
        ).otherwise(error)

    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    valid_rows = rows.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
    return valid_rows.select(
        "id", F.transform("vector", quantize_component).alias("vector")
    )


def build_index(rows: DataFrame) -> DataFrame:
    """Bit-slice (id, integer vector) rows into one row per segment: segment, ids, lowest (attribute minima), slices."""
    num_rows, dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_segments = max(1, math.ceil(num_rows / max(64, _SEGMENT_VALUES // (dim or 1))))

    def slice_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        values = to_padded_matrix(table["vector"], np.int64)
        min_values = values.min(axis=0)
        deltas = np.ascontiguousarray((values - min_values).T).view(np.uint64)
        slices = np.stack(
            [
                _pack_bitmaps(deltas >> bit & 1)
                for bit in range(max(1, int(deltas.max()).bit_length()))
            ]
        )
        columns = {
            "ids": [table["id"].to_numpy()],
            "lowest": [min_values],
            "slices": [slices.tobytes()],
        }
        return pa.table({"segment": table["segment"][:1], **columns})

    # Deduplicate by id, keeping the lexicographically smallest vector.
    deduplicated = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    by_segment = deduplicated.withColumn(
        "segment", F.pmod(F.xxhash64("id"), num_segments)
    ).groupBy("segment")
    schema = "segment long, ids array<long>, lowest array<long>, slices binary"
    return checkpoint_result(by_segment.applyInArrow(slice_segment, schema))


def top_k(
    index: DataFrame, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Find the ``k`` indexed rows with the highest inner product for each (id, integer vector) query.

    Returns query_id, rank (1-based), id and score, with fewer rows if the index has fewer and none if it is empty.
    Ties go to the smaller id. Shorter vectors are zero-padded. Queries and indexed rows are deduplicated by id,
    keeping the lexicographically smallest vector. Each query block is cogrouped with each block of segments, and only
    the local top ``k`` per query are shuffled for the final ranking. Sums are exact at any magnitude, and an error is
    raised only if a score that would be returned overflows 64 bits.
    """
    queries = checkpoint_result(
        queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    num_segments = index.count()
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_index_blocks = max(
        1, math.ceil(num_segments / _TILE_SEGMENTS), min(num_segments, 2 * parallelism)
    )
    num_query_blocks = max(1, math.ceil(queries.count() / _TILE_QUERIES))

    def group_by_tile(
        rows: DataFrame,
        block_column: str,
        block: Column,
        other_column: str,
        num_other_blocks: int,
    ) -> GroupedData:
        other_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        replicated = rows.withColumn(block_column, block.cast("int")).withColumn(
            other_column, other_blocks
        )
        return replicated.groupBy("index_block", "query_block")

    def search_tile(tile_segments: pa.Table, tile_queries: pa.Table) -> pa.Table:
        query_ids = tile_queries["id"].to_numpy()
        matrix = to_padded_matrix(tile_queries["vector"], np.int64)
        results = [
            _search_segment(segment, query_ids, matrix, k, skip_own_id)
            for segment in tile_segments.to_pylist()
        ]
        return pa.Table.from_batches(
            [batch for batches in results for batch in batches], _MATCH_SCHEMA
        )

    index_tiles = group_by_tile(
        index,
        "index_block",
        F.col("segment") % num_index_blocks,
        "query_block",
        num_query_blocks,
    )
    query_tiles = group_by_tile(
        queries,
        "query_block",
        F.pmod(F.xxhash64("id"), num_query_blocks),
        "index_block",
        num_index_blocks,
    )
    matches = index_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, "query_id long, id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    best = matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
    return best.withColumn(
        "score",
        F.coalesce(
            "score", F.raise_error(F.format_string(_OVERFLOW_MESSAGE, "query_id"))
        ),
    )


def _search_segment(
    segment: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
) -> list[pa.RecordBatch]:
    ids = np.array(segment["ids"])
    min_values = np.array(segment["lowest"])
    num_words = math.ceil(len(ids) / 64)
    subset_sums = _subset_sums(
        np.frombuffer(segment["slices"], "<u8").reshape(-1, len(min_values), num_words)
    )
    queries = np.pad(
        queries, ((0, 0), (0, max(0, len(min_values) - queries.shape[1])))
    )[:, : len(min_values)]

    batches = []
    batch_size = max(1, _CACHED_WORDS // num_words)
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        weights = queries[start : start + batch_size]
        total, bias = weighted_sum(subset_sums, weights)
        query_rows, rows = top_k_rows(
            total, _pack_bitmaps((ids != batch_ids[:, None]) | (not skip_own_id)), k
        )
        bits = total[:, query_rows, rows // 64] >> (rows % 64).astype(np.uint64) & 1
        powers = np.array([1 << bit for bit in range(len(bits))], object)
        scores = (
            powers @ bits.astype(object)
            - bias
            + (weights.astype(object) @ min_values.astype(object))[query_rows]
        )
        if (is_overflow := scores >= 2**63).any():
            raise OverflowError(
                _OVERFLOW_MESSAGE % batch_ids[query_rows][is_overflow][0]
            )
        # Emit null for scores below the int64 range, since rows from other segments will most likely outrank them.
        scores = pa.array(np.where(scores < -(2**63), None, scores), pa.int64())
        batches.append(
            pa.record_batch(
                [batch_ids[query_rows], ids[rows], scores], schema=_MATCH_SCHEMA
            )
        )
    return batches


def add_slices(left: np.ndarray, right: np.ndarray, shift: int = 0) -> np.ndarray:
    """Compute the slices of left + right * 2 ** shift using ripple-carry addition."""
    shape = np.broadcast_shapes(left.shape[1:], right.shape[1:])
    total = np.zeros((max(len(left), len(right) + shift) + 1, *shape), np.uint64)
    total[: len(left)] = left
    carry = total[-1]
    for bit, sum_slice in enumerate(total[shift:-1]):
        carry_out = sum_slice & carry
        sum_slice ^= carry
        if bit < len(right):
            carry_out |= sum_slice & right[bit]
            sum_slice ^= right[bit]
        carry[...] = carry_out
    return total if carry.any() else total[:-1]


def _subset_sums(attributes: np.ndarray) -> list[np.ndarray]:
    """Build a lookup table of all subset sums for each group of eight attributes, indexed by subset bitmask."""
    tables = []
    for start in range(0, attributes.shape[1], 8):
        sums = np.zeros((1, 1, attributes.shape[2]), np.uint64)
        for attribute in range(start, min(start + 8, attributes.shape[1])):
            new_sums = add_slices(sums, attributes[:, attribute, None])
            sums = np.concatenate(
                [
                    np.pad(sums, ((0, len(new_sums) - len(sums)), (0, 0), (0, 0))),
                    new_sums,
                ],
                axis=1,
            )
        tables.append(sums)
    return tables


def weighted_sum(
    subset_sums: list[np.ndarray], weights: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the slices of the attributes' weighted sum plus a bias for each row of weights, along with that bias.

    Each bit of the weights selects a subset of the attributes. In two's complement the sign bit has a negative weight.
    Adding its inverted slices instead of subtracting keeps all values non-negative and only adds a constant bias.
    """
    sign_bit = int(np.where(weights < 0, ~weights, weights).max()).bit_length()
    partial_sums = []
    for bit in range(sign_bit + 1):
        masks = np.packbits(weights >> bit & 1, axis=1, bitorder="little")
        subtotal = subset_sums[0].take(masks[:, 0], axis=1)
        for sums, mask in zip(subset_sums[1:], masks.T[1:]):
            subtotal = add_slices(subtotal, sums.take(mask, axis=1))
        partial_sums.append(subtotal)
    partial_sums[sign_bit] = ~partial_sums[sign_bit]

    total = partial_sums[0]
    for bit in range(1, sign_bit + 1):
        total = add_slices(total, partial_sums[bit], shift=bit)
    return total, (2 ** len(partial_sums[sign_bit]) - 1) << sign_bit


def top_k_rows(
    slices: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's ``k`` highest-valued candidates. Ties go to the earlier row."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in slices[::-1]:
        tentative = selected | (tied & bit_slice)
        exceeds_k = (np.bitwise_count(tentative).sum(axis=1) > k)[:, None]
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)

    # Rows that are still tied all equal the cutoff value, so fill the remaining positions from them in row order.
    remaining = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    while len(queries := np.flatnonzero((remaining > 0) & tied.any(axis=1))):
        first_word = queries, (tied[queries] != 0).argmax(axis=1)
        lowest_bit = tied[first_word] & (~tied[first_word] + 1)
        selected[first_word] |= lowest_bit
        tied[first_word] ^= lowest_bit
        remaining[queries] -= 1
    return np.nonzero(
        np.unpackbits(selected.view(np.uint8), axis=1, bitorder="little").view(bool)
    )


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack each row of a bit matrix into 64-bit words."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("<u8")
