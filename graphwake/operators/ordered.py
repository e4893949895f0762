"""Skew-resistant running aggregates and as-of lookups.

A window partitioned by URI would send all rows of a hot key to a single task. Instead, rows are
range-partitioned into sorted, evenly sized blocks, so a hot key spans many blocks. Each block is
aggregated independently, then merged with the key's carryover from earlier blocks. A plain window
is used only when the entire input is known to be very small.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphwake.operators.frames import is_broadcastable, stacked
from graphwake.storage.scratch import Scratch

_BLOCK = "_block"

# Fraction of the broadcast threshold (1 MB with the defaults) below which Spark would use a single task anyway.
_SMALL_INPUT_SHARE = 0.1


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` with a null-safe function for merging partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def highest(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def lowest(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    scratch: Scratch,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows with the same key."""
    if is_broadcastable(rows, _SMALL_INPUT_SHARE):
        return rows.withColumns(_running_aggregate_columns(aggregates, key, order))

    # Range boundaries are resampled on every evaluation, so materialize the blocks to keep them stable.
    blocks = scratch.store(
        rows.repartitionByRange(*key, *order).withColumn(_BLOCK, F.spark_partition_id())
    )
    # Safe to broadcast: at most two rows per block, regardless of input size.
    carryover = F.broadcast(_compute_block_carryover(blocks, key, aggregates))
    block_columns = _running_aggregate_columns(aggregates, [_BLOCK, *key], order)
    merged_columns = {
        name: agg.merge(F.col(name), block_columns[name])
        for name, agg in aggregates.items()
    }
    return (
        blocks.join(carryover, [_BLOCK, *key], "left")
        .withColumns(merged_columns)
        .drop(_BLOCK)
    )


def _running_aggregate_columns(
    aggregates: dict[str, RunningAggregate],
    key: Sequence[str],
    order: Sequence[str | Column],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg.merge(F.lit(None), agg.aggregate(agg.value).over(window))
        for name, agg in aggregates.items()
    }


def _compute_block_carryover(
    blocks: DataFrame, key: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over preceding blocks for each block's first and last key, the only keys that can span blocks."""
    key_bounds = F.array_distinct(F.array(F.min(F.struct(*key)), F.max(F.struct(*key))))
    boundary_keys = (
        blocks.groupBy(_BLOCK)
        .agg(key_bounds.alias("ends"))
        .select(_BLOCK, F.inline("ends"))
    )
    per_block = (
        blocks.join(F.broadcast(boundary_keys), [_BLOCK, *key], "left_semi")
        .groupBy(_BLOCK, *key)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    block_aggregates = {
        name: agg._replace(value=F.col(name)) for name, agg in aggregates.items()
    }
    return per_block.withColumns(
        _running_aggregate_columns(block_aggregates, key, [_BLOCK])
    )


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the zero-based row number within each key as ``output_col``."""
    numbered = with_running_aggregates(
        rows, key, order, scratch, **{output_col: total(F.lit(1))}
    )
    return numbered.withColumn(output_col, F.col(output_col).cast("int"))


def with_previous_event_time(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add to each probe row, as ``output_col``, the time of the latest strictly earlier event with the same key."""
    combined = stacked(
        probes.withColumn("_is_event", F.lit(False)),
        events.select(*key, time_col, F.lit(True).alias("_is_event")),
    )
    latest_event_time = highest(F.when(F.col("_is_event"), F.col(time_col)))
    aggregated = with_running_aggregates(
        combined,
        key,
        [time_col, "_is_event"],
        scratch,
        **{output_col: latest_event_time}
    )
    return aggregated.filter(~F.col("_is_event")).drop("_is_event")
