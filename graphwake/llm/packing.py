"""Pack document pieces into training sequences using best-two-fit bin packing (Friesen and Langston, 1991)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.llm.frames import (
    checkpoint_result,
    join_lookup,
    unique_column_name,
    workspace,
)
from graphwake.operators.ordered import with_running_aggregates, total

# Up to this many duplicates of a piece are guaranteed separate sequences, even for small inputs.
DUPLICATE_SPREAD = 4


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 20_000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign a sequence_id and an offset to every piece (id, piece, length), using few sequences overall.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Pieces are hash-partitioned into shards
    of about ``shard_pieces`` so that all shards have the same length distribution, and each is packed by one task.
    This costs about one partially filled sequence per shard. Ties in length are broken by a hash of id and piece.

    All rows are packed, including duplicates and rows with a null id. Duplicates of a piece are distributed
    round-robin across shards, so they neither skew a task nor let a model copy from its own context. Rows whose length
    is null, below 1 or above the capacity get a null sequence_id and offset. Existing columns with those names are
    overwritten and all others are preserved. Empty input yields no rows.
    """
    row_id_column = unique_column_name(pieces, "row")
    # Checkpoint immediately, since the generated ids could change on recomputation.
    pieces = checkpoint_result(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_column, F.monotonically_increasing_id()
        )
    )
    items = pieces.select(
        F.col(row_id_column).alias("key"),
        F.xxhash64(id_column, "piece", "length").alias("lot"),
        "length",
    )
    with workspace(pieces.sparkSession) as scratch:
        valid_items = items.filter(F.col("length").between(1, capacity))
        items = checkpoint_result(
            with_running_aggregates(
                valid_items, ["lot"], ["key"], scratch, copy=total(F.lit(1))
            )
        )
    num_items, max_copies = items.agg(
        F.count("*"), F.zeroifnull(F.max("copy")) + 1
    ).first()
    num_shards = max(
        math.ceil(num_items / shard_pieces), min(max_copies, DUPLICATE_SPREAD)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "ascending"), ("turn", "ascending"), ("key", "ascending")]
        )
        bins = list(best_two_fit(shard["length"].to_numpy(), capacity))
        lengths = np.concatenate(bins)
        bin_ids = np.repeat(np.arange(len(bins)), [len(sizes) for sizes in bins])
        starts = np.cumsum(lengths) - lengths
        offsets = starts - starts[np.searchsorted(bin_ids, bin_ids)]
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "key": shard["key"],
                "sequence_id": sequence_ids[length_order],
                "offset": offsets[length_order],
            }
        )

    shard_id = (F.pmod("lot", F.lit(num_shards)) + F.col("copy")) % num_shards
    sharded = items.select(
        "key",
        "length",
        shard_id.alias("shard"),
        F.xxhash64("lot", "copy").alias("turn"),
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "key long, sequence_id long, offset long"
    )
    joined, lookup_column = join_lookup(pieces, F.col(row_id_column), assignments)
    return joined.withColumns(
        {name: F.col(lookup_column)[name] for name in ("sequence_id", "offset")}
    ).drop(row_id_column, lookup_column)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed pieces into sequence_id, length, ids, and the documents and offsets where attention resets."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", F.col(id_column).alias("document"), "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.dropna(subset="sequence_id").select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.document").alias("documents"),
        F.col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack ``lengths`` into bins and yield the lengths in each bin.

    Each bin is filled greedily with the longest unpacked piece that fits. If space remains, its shortest piece is
    swapped for the best-fitting pair of unpacked pieces, provided that the pair leaves less free space.
    """
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    num_remaining = len(lengths)
    while num_remaining:
        current_bin, free_space = [], capacity
        while len(candidates := np.flatnonzero(length_counts[: free_space + 1] > 0)):
            current_bin.append(int(candidates[-1]))
            length_counts[current_bin[-1]] -= 1
            free_space -= current_bin[-1]
        if (
            free_space
            and sum(
                pair := _find_best_pair(length_counts, free_space + current_bin[-1])
            )
            > current_bin[-1]
        ):
            length_counts[current_bin.pop()] += 1
            np.subtract.at(length_counts, pair, 1)
            current_bin += pair
        num_remaining -= len(current_bin)
        yield current_bin


def _find_best_pair(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two unpacked lengths with the largest sum that fits in ``free_space``, or an empty list.

    Ties go to the most balanced pair, which saves the shortest pieces for the smallest gaps.
    """
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(length_counts[: free_space + 1], 2)
    )
    complement_indices = (
        np.searchsorted(lengths, free_space - lengths, side="right") - 1
    )
    shorter_indices = np.flatnonzero(complement_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return []
    best_index = shorter_indices[
        np.argmax(
            lengths[shorter_indices] + lengths[complement_indices[shorter_indices]]
        )
    ]
    return [int(lengths[complement_indices[best_index]]), int(lengths[best_index])]
