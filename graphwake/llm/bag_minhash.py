"""Bags of word shingles and their BagMinHash signatures (Ertl, KDD 2018).

Weights are shingle counts, so the weight levels are integers. Level l of a shingle has a rate-1 Poisson process
seeded only by the shingle and l, and a bag includes the levels below its count for that shingle. Each point of a
process is assigned to a random signature slot, and each slot keeps its earliest point. The probability that two
bags match in a slot therefore equals their weighted Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphwake.llm.arrays import (
    GOLDEN_GAMMA,
    run_value_counts,
    mix64,
    concat_ranges,
    run_starts,
    run_sums,
)
from graphwake.llm.words import TokenizedTexts, ngram_hashes

_LEVELS = 1 << 32
_EMPTY = np.iinfo(np.uint64).max
_LOW_32_BITS_MASK = 0xFFFFFFFF
_MATRIX_CELLS = 1 << 22


class ShingleBags(NamedTuple):
    """One entry per (bag, distinct shingle), sorted by bag index (``owners``), plus each bag's total weight."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def build_shingle_bags(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> ShingleBags:
    """Count the shingles of ``shingle_size`` lowercased words in each text. A shorter text is a single shingle."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    hashes = ngram_hashes(words.hashes, shingle_size)
    is_short = (words.counts > 0) & (words.counts < shingle_size)
    if is_short.any():
        starts = words.firsts[is_short]
        counts = words.counts[is_short]
        salted = (
            words.hashes[concat_ranges(starts, counts)]
            + concat_ranges(0, counts).view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[starts] = run_sums(mix64(salted), counts)
    totals = np.maximum(words.counts - shingle_size + 1, is_short)
    return ShingleBags(
        *run_value_counts(hashes[concat_ranges(words.firsts, totals)], totals), totals
    )


def compute_digests(bags: ShingleBags) -> np.ndarray:
    """Compute a digest of two 64-bit hashes per bag, for identifying equal bags."""
    entry_hashes = mix64(mix64(bags.shingles) + bags.weights.view(np.uint64))
    sizes = np.bincount(bags.owners, minlength=len(bags.totals))
    return np.stack(
        [run_sums(entry_hashes, sizes), run_sums(mix64(entry_hashes), sizes)], axis=1
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` slots per bag, each holding a 32-bit hash of its earliest point.

    Points are generated only up to a time horizon by which all slots are likely to be filled, so the cost per bag is
    its shingle count plus about num_slots * log(num_slots). Bags with an empty slot are retried with a larger horizon.
    """
    slots = np.full((len(bags.totals), num_slots), _EMPTY)
    horizons = num_slots * (np.log(num_slots) + 2) / np.maximum(bags.totals, 1)
    is_pending = bags.totals > 0
    while is_pending.any():
        entries, levels, points = _first_points(
            bags, np.flatnonzero(is_pending[bags.owners]), horizons
        )
        seeds = mix64(mix64(bags.shingles[entries]) + levels.view(np.uint64))
        _fill_slots(slots, bags.owners[entries], seeds, points, horizons)
        is_pending &= (slots == _EMPTY).any(axis=1)
        horizons *= 1.5
    return slots & _LOW_32_BITS_MASK


def _first_points(
    bags: ShingleBags, entries: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the entry, level and first point of each level of a bag that has a point within the horizon.

    Each shingle starts as a single process over all levels, which is recursively split in two. One subprocess
    inherits the first point, with probability proportional to its rate, and the other restarts from that point.
    Subprocesses above the weight or beyond the horizon are pruned, so a count of a million costs little more than a
    count of 1. Ranges are split at 1, 2, 4, 8 and so on, and then bisected.
    """
    low, high = np.zeros(len(entries), np.int64), np.full(len(entries), _LEVELS)
    points = _exponential_waits(mix64(bags.shingles[entries])) / _LEVELS
    leaves = []
    while len(entries):
        middle = np.where(high == _LEVELS, np.maximum(2 * low, 1), (low + high) >> 1)
        random = mix64(bags.shingles[entries] + middle.view(np.uint64) * GOLDEN_GAMMA)
        is_lower = (random & _LOW_32_BITS_MASK) * 2.0**-32 * (high - low) < middle - low
        waits = _exponential_waits(random)
        lower_points = points + ~is_lower * waits / (middle - low)
        upper_points = points + is_lower * waits / (high - middle)

        horizon = horizons[bags.owners[entries]]
        lower, upper = np.flatnonzero(lower_points <= horizon), np.flatnonzero(
            middle < bags.weights[entries]
        )
        upper = upper[upper_points[upper] <= horizon[upper]]
        children = (
            (entries, entries),
            (low, middle),
            (middle, high),
            (lower_points, upper_points),
        )
        entries, low, high, points = (
            np.concatenate([left[lower], right[upper]]) for left, right in children
        )

        is_leaf = high - low == 1
        leaves.append((entries[is_leaf], low[is_leaf], points[is_leaf]))
        entries, low, high, points = (
            values[~is_leaf] for values in (entries, low, high, points)
        )
    return [np.concatenate(values) for values in zip(*leaves)]


def _fill_slots(
    slots: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    points: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Fill ``slots`` in place by sampling rate-1 processes from first point to horizon, in growing batches."""
    num_slots, num_drawn = slots.shape[1], 0
    while len(bag_ids):
        batch_size = 1 + num_drawn // 2
        random = mix64(
            seeds
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        times = np.cumsum(np.vstack([points, _exponential_waits(random)]), axis=0)
        in_horizon = times <= horizons[bag_ids]

        # Positive floats sort like their bit patterns, so one minimum selects both the earliest time and its hash.
        packed = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | (random * GOLDEN_GAMMA) >> 32
        )
        slot_indices = bag_ids * num_slots + (
            (random & _LOW_32_BITS_MASK) * num_slots >> 32
        ).view(np.int64)
        np.minimum.at(
            slots.reshape(-1),
            slot_indices.ravel(),
            np.where(in_horizon[:-1], packed, _EMPTY).ravel(),
        )

        active = np.flatnonzero(in_horizon[-1])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        points = times[-1, active]
        num_drawn = num_drawn + batch_size


def _exponential_waits(random: np.ndarray) -> np.ndarray:
    """Convert the upper 32 bits of random numbers to exponential waiting times with mean 1."""
    return -np.log(((random >> 32).view(np.int64) + 0.5) * 2.0**-32)


def weighted_jaccard(
    bags: ShingleBags, rows: np.ndarray, columns: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of bags ``rows`` to bags ``columns``; 0 where ``labels`` match."""
    # Treating the k-th occurrence of a shingle as a distinct element reduces bag intersection to set intersection.
    elements = (
        np.repeat(bags.shingles, bags.weights)
        + concat_ranges(0, bags.weights).view(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(elements)
    bag_ids = np.repeat(bags.owners, bags.weights)[order]
    starts = run_starts(elements[order])
    counts = np.diff(starts, append=len(elements))
    is_shared = np.minimum.reduceat(labels[bag_ids], starts) != np.maximum.reduceat(
        labels[bag_ids], starts
    )
    starts = starts[is_shared]
    counts = counts[is_shared]

    overlaps = np.zeros((len(rows), len(columns)))
    chunk_size = max(1, _MATRIX_CELLS // len(labels))
    for offset in range(0, len(starts), chunk_size):
        chunk_starts = starts[offset : offset + chunk_size]
        chunk_counts = counts[offset : offset + chunk_size]
        incidence = np.zeros((len(labels), len(chunk_starts)), np.float32)
        incidence[
            bag_ids[concat_ranges(chunk_starts, chunk_counts)],
            np.repeat(np.arange(len(chunk_starts)), chunk_counts),
        ] = 1
        overlaps += incidence[rows] @ incidence[columns].T
    overlaps[labels[rows, None] == labels[columns]] = 0
    return overlaps / np.maximum(
        bags.totals[rows, None] + bags.totals[columns] - overlaps, 1
    )
