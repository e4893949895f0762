"""Salted shuffles that keep the data per task bounded, regardless of table size or key skew.

A *salt bucket* holds all rows of a key or, for a hot key, a subset of them. Co-locating a key's rows also improves
compression, both in the shuffle and in subsequent writes. An aggregation whose grouping keys include the key and the
``SALT`` column needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import estimate_source_bytes, is_broadcastable
from graphwake.operators.joins import (
    prune_to_batch_keys,
    split_by_key_bitmap,
    skew_join,
)
from graphwake.storage.scratch import Scratch

SALT = "_lot"

# A copy of the key lets Spark keep track of the partitioning after the key itself is dropped.
SALT_KEY = "_lot_key"
SALT_COLUMNS = (SALT, SALT_KEY)

_SALT_COUNT = "_shares"

# Metadata key on the ``SALT`` column that records the number of partitions.
_TASKS_KEY = "tasks"

# Approximate ratio of in-memory size to Parquet size for URI-heavy rows.
_MEMORY_EXPANSION_FACTOR = 32

# A salt bucket holds one row per this many bytes of task input, so each task gets at least a few dozen buckets.
_BYTES_PER_ROW = 256

# Size of one range partition, in salt buckets, when sorting the rows of hot keys.
_SALTS_PER_RANGE = 16

# Inputs within this fraction of the broadcast threshold (100 kB by default) don't justify shuffling a large table.
_SMALL_INPUT_SHARE = 0.01


def repartition_with_salt(
    df: DataFrame, key: str, by: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``SALT`` column and repartition by it. Rows with the same key and ``by`` columns get the same salt."""
    if (num_tasks := _estimate_task_count(df)) == 1:
        return df.withColumn(SALT, F.lit(0))
    return _salt_and_repartition(df, key, by, _broadcast_hot_keys(df, key), num_tasks)


def salted_distinct(df: DataFrame, key: str) -> DataFrame:
    return repartition_with_salt(df, key).distinct().drop(SALT)


def distinct_across_salts(df: DataFrame) -> DataFrame:
    """Deduplicate within salt buckets, drop ``SALT_COLUMNS``, then deduplicate globally at the same partition count."""
    num_tasks = df.schema[SALT].metadata.get(_TASKS_KEY) if SALT in df.columns else None
    deduplicated = df.distinct().drop(*SALT_COLUMNS)
    return (
        deduplicated.repartition(num_tasks, *deduplicated.columns)
        if num_tasks
        else deduplicated
    ).distinct()


def salted_join(
    table: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    by: Sequence[str | Column] | None = None,
    sized_like: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted 'inner' or 'left' join of a table with ``lookup``, which must have few rows per key.

    The result is salted and partitioned as by ``repartition_with_salt``. Detecting hot keys takes an extra scan of
    the table. If that is expensive, pass a source of its rows as ``sized_like``. To skip the scan, pass ``counts``
    with one row per key and that key's row ``count``.
    """
    source = table if sized_like is None else sized_like
    key_types_match = table.schema[key].dataType == lookup.schema[key].dataType
    if (
        (num_tasks := _estimate_task_count(source)) == 1
        or not key_types_match
        or is_broadcastable(lookup, _SMALL_INPUT_SHARE)
    ):
        return skew_join(table, lookup, key, how).withColumn(SALT, F.lit(0))
    hot_keys = _broadcast_hot_keys(source, key, counts)
    candidates = prefilter_by_keys(table, lookup, key) if how == "inner" else table
    salt_indices = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.coalesce(_SALT_COUNT, F.lit(1)) - 1)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        _SALT_COUNT, salt_indices
    )
    # Add the salt column after the shuffle. If both sides came directly from one, Spark would pick the partition count.
    salt = _lot(key, F.col(_SALT_COUNT))
    replicated = (
        replicated.repartition(num_tasks, salt, key)
        .withColumn(SALT, salt)
        .drop(_SALT_COUNT)
    )
    return _salt_and_repartition(candidates, key, by, hot_keys, num_tasks).join(
        replicated.hint("merge"), [SALT, key], how
    )


def salted_semi_join(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key occurs in ``other``."""
    return salted_join(table, other.select(key).distinct(), key).select(table.columns)


def sort_and_split_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys that fit in one task, and the rows of hot keys (None if there are none).

    Each partition is sorted by the key and ``order_by``. Hot keys are range-partitioned across consecutive partitions.
    """
    if _estimate_task_count(df) > 1:
        df = scratch.store(df)
    if (num_tasks := _estimate_task_count(df)) == 1:
        return df.repartition(key).sortWithinPartitions(key, *order_by), None
    salt_counts = scratch.store(_shares(df, key))
    hot_df = None
    if total_salts := salt_counts.agg(F.sum(_SALT_COUNT)).first()[0]:
        hot_keys = F.broadcast(salt_counts)
        hot_df = df.join(hot_keys, key, "left_semi").repartitionByRange(
            total_salts // _SALTS_PER_RANGE + 1, key, *order_by
        )
        df = df.join(hot_keys, key, "left_anti")
        hot_df = hot_df.sortWithinPartitions(key, *order_by)
    return df.repartition(num_tasks, key).sortWithinPartitions(key, *order_by), hot_df


def prefilter_by_keys(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop most rows of a large table that have no match in ``other``, so that a later join shuffles less."""
    pruned = prune_to_batch_keys(table, other, key)
    return (
        split_by_key_bitmap(table, other, key)[0]
        if pruned is table and _estimate_task_count(table) > 1
        else pruned
    )


def _salt_and_repartition(
    df: DataFrame,
    key: str,
    by: Sequence[str | Column] | None,
    hot_keys: DataFrame,
    num_tasks: int,
) -> DataFrame:
    salt_index = F.zeroifnull(
        F.pmod(F.xxhash64(key, *(by or _hashable_columns(df))), F.col(_SALT_COUNT))
    )
    salt = _lot(key, salt_index).alias(SALT, metadata={_TASKS_KEY: num_tasks})
    return (
        df.join(hot_keys, key, "left")
        .select(*df.columns, salt)
        .repartition(num_tasks, SALT, key)
    )


def _lot(key: str, salt_index: Column) -> Column:
    return F.xxhash64(key, salt_index)


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns that can be hashed and are cheap to read."""
    excluded_types = ("map<", "array<", "binary", "variant")
    return [
        name
        for name, dtype in df.dtypes
        if not any(excluded in dtype for excluded in excluded_types)
    ]


def _broadcast_hot_keys(
    df: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    return F.broadcast(_shares(df, key, counts))


def _shares(df: DataFrame, key: str, counts: DataFrame | None = None) -> DataFrame:
    """Return the hot keys and the number of salts each needs. Each has thousands of rows, so the result is small."""
    rows_per_salt = _file_bytes_per_task(df) // _BYTES_PER_ROW + 1
    if counts is None:
        counts = df.groupBy(key).count()
    hot_keys = counts.filter(F.col(key).isNotNull() & (F.col("count") > rows_per_salt))
    return hot_keys.select(
        key, F.ceil(F.col("count") / rows_per_salt).alias(_SALT_COUNT)
    )


def _estimate_task_count(df: DataFrame) -> int:
    num_tasks = estimate_source_bytes(df) // _file_bytes_per_task(df) + 1
    return (
        num_tasks
        if num_tasks == 1
        else max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
    )


def _file_bytes_per_task(df: DataFrame) -> int:
    """Return the on-disk size that expands to ``spark.sql.files.maxPartitionBytes`` in memory (4 MB by default)."""
    return (
        df.sparkSession._jconf.filesMaxPartitionBytes() // _MEMORY_EXPANSION_FACTOR + 1
    )
