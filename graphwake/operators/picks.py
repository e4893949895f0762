"""Deduplicate to one row per key.

These use aggregations rather than windows: each task partially aggregates its rows before the shuffle,
so even a key that covers a third of the table shuffles only one row per task.

Pass ``whole=True`` when all columns are needed downstream. The ordering value is then shuffled once per row instead
of once per column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: str, whole: bool = False
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Tied rows must be exact duplicates."""
    return _select_row_per_key(rows, key, order, "max", whole)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str, whole: bool = False
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Tied rows must be exact duplicates."""
    return _select_row_per_key(rows, key, order, "min", whole)


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order: str, agg_name: str, whole: bool
) -> DataFrame:
    if whole:
        row_struct = F.struct(
            *(f"`{name}`" for name in rows.columns if name not in key)
        )
        selected_row = F.call_function(f"{agg_name}_by", row_struct, F.col(order))
        return rows.groupBy(*key).agg(selected_row.alias("_row")).select(*key, "_row.*")
    # One aggregate per column lets the optimizer prune columns that are unused downstream.
    agg_exprs = [
        F.expr(f"{agg_name}_by(`{name}`, `{order}`) AS `{name}`")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs)
