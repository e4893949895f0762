"""Key lookups on large Parquet tables without a full table scan.

Tables are partitioned by ``bucket``, a hash of the key. Lookups join on both the key and its bucket, so Spark's
dynamic partition pruning skips the files of all other buckets.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from graphwake.operators.frames import is_broadcastable
from graphwake.operators.joins import FORCED_BROADCAST_SHARE
from graphwake.operators.lots import salted_semi_join
from graphwake.storage.scratch import Scratch

BUCKET_COLUMN = "bucket"

# Target bucket size, and a cap on the bucket count to keep directory listing affordable.
BUCKET_BYTES, MOST_BUCKETS = 32 * 1024**2, 2**16

# Filtering by up to this many keys pays off even if they hit every bucket, since fewer rows are shuffled downstream.
_SMALL_KEY_SET_LIMIT = 250


def bucket_count(table_bytes: int) -> int:
    return min(table_bytes // BUCKET_BYTES + 1, MOST_BUCKETS)


def bucketed_writer(rows: DataFrame, key: str, buckets: int) -> DataFrameWriter:
    """Return a writer that produces one file per bucket, or several for a bucket skewed by a hot key."""
    bucketed_df = rows.withColumn(BUCKET_COLUMN, _bucket_id(key, buckets)).hint(
        "rebalance", BUCKET_COLUMN
    )
    return bucketed_df.sortWithinPartitions(BUCKET_COLUMN, key).write.partitionBy(
        BUCKET_COLUMN
    )


def few_keys(keys: DataFrame, table_bytes: int, scratch: Scratch) -> DataFrame | None:
    """Deduplicate and materialize the single-column ``keys``, or return None if a full table scan is cheaper."""
    if (buckets := bucket_count(table_bytes)) == 1:
        return None
    max_keys = _SMALL_KEY_SET_LIMIT + buckets
    distinct_keys_df = scratch.store(keys.toDF("key").distinct().limit(max_keys + 1))
    return distinct_keys_df if distinct_keys_df.count() <= max_keys else None


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, buckets: int
) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``keys``. ``buckets`` is the table's bucket count."""
    keys_df, join_keys = keys.toDF(key), [key]
    if not is_broadcastable(keys_df, FORCED_BROADCAST_SHARE):
        return salted_semi_join(rows, keys_df, key)
    if buckets > 1:
        # Dynamic partition pruning only applies if the broadcast side has a filter, so add an always-true one.
        keys_df = keys_df.withColumn(BUCKET_COLUMN, _bucket_id(key, buckets)).filter(
            F.col(BUCKET_COLUMN) >= 0
        )
        join_keys = [BUCKET_COLUMN, key]
    return rows.join(F.broadcast(keys_df), join_keys, "left_semi").select(rows.columns)


def _bucket_id(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
