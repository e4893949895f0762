"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.llm.words import chunk_slices
from graphwake.session import SKEW_SETTINGS, defaults_for_now
from graphwake.storage.scratch import Scratch

# Shuffle files are never reread once a step is materialized, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For materialized results that are about as large as the corpus.
COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide shared scratch storage and Spark settings for one operator, scoped to the ``with`` block."""
    with defaults_for_now(spark, SKEW_SETTINGS | _SHUFFLE_CLEANUP_CONF), Scratch(
        spark
    ) as scratch:
        yield scratch


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialize data that a returned DataFrame depends on. It is retained until the application ends."""
    return Scratch(df.sparkSession).store(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` on its ``key`` column, adding the matching row as a struct (null if unmatched).

    Returns the joined DataFrame and the name of the struct column, which is chosen to avoid name collisions.
    """
    match_col = unique_column_name(df, "found")
    join_key_col = unique_column_name(df, "wanted")
    struct_df = lookup_df.select(F.struct("*").alias(match_col))
    # Compute the join key first, so a text column it derives from is shuffled only if the caller needs it.
    joined_df = df.withColumn(join_key_col, key).join(
        struct_df, F.col(join_key_col) == F.col(match_col)["key"], "left"
    )
    return joined_df.drop(join_key_col), match_col


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    text_column: str,
    result_type: str,
) -> Column:
    """Apply a vectorized function to ``text_column`` as an Arrow UDF, in chunks of bounded size."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[chunk_slice])) for chunk_slice in chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every filter on the result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.col(text_column).cast("string")
    )
