"""Join keys that turn a range join between version ranges and versions into an equi-join.

Versions below ``2 ** levels`` are the leaves of a segment tree, whose nodes are *blocks*. A version belongs to one
block per level, and a range decomposes into at most two per level. A version is in a range iff they share a block.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blocks_containing(version: Column, levels: int) -> Column:
    """Return the IDs of the blocks that contain a version, one per level."""
    return F.transform(
        _level_sequence(levels), lambda level: _shift_right(version + 2**levels, level)
    )


def blocks_covering_range(start: Column, end: Column, levels: int) -> Column:
    """Return the minimal set of blocks covering the version range ``[start, end)``. A null ``end`` is unbounded."""

    def get_boundary_blocks(level: Column) -> Column:
        first = _shift_right(start + (2**levels - 1), level) + 1
        last = _shift_right(F.coalesce(end, F.lit(2**levels)) + 2**levels, level) - 1
        # A boundary block is needed if its sibling lies outside the range.
        is_nonempty = first <= last
        return F.array(
            F.when(is_nonempty & (first % 2 == 1), first),
            F.when(is_nonempty & (last % 2 == 0), last),
        )

    return F.array_compact(
        F.flatten(F.transform(_level_sequence(levels), get_boundary_blocks))
    )


def _level_sequence(levels: int) -> Column:
    return F.sequence(F.lit(0), F.lit(levels))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)
