"""Equi-joins that stay balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from graphwake.operators.frames import is_broadcastable, stacked

_KEY_HASH = "_key_hash"
_WORD = "_word"
_BITS = "_bits"

# Broadcast size of one 64-bit bitmap word, and the minimum word count, which applies even if auto-broadcast is off.
_WORD_BYTES, _FEWEST_WORDS = 32, 1024

# Size estimates come from compressed files, so a broadcast is forced only well below the session's threshold.
FORCED_BROADCAST_SHARE = 0.25


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that an
    aggregation or another join has already partitioned by the key doesn't, so the hot key silently
    stays in one task. Adding a temporary hash of the key to the join keys forces a new shuffle on both sides.
    The hash also sorts faster than URIs, which share a long prefix.

    For outer, semi and anti joins the hot key must be on the left. No broadcast is forced: Spark
    chooses one only for a side that is below its broadcast threshold.
    """
    key = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(
        *(
            _cast_to_common_type(
                name, left.schema[name].dataType, right.schema[name].dataType
            )
            for name in key
        )
    )
    left, right = left.withColumn(_KEY_HASH, key_hash), right.withColumn(
        _KEY_HASH, key_hash
    )
    if how in ("left", "left_anti"):
        # Keep the right side non-empty, or Spark would eliminate the join along with its skew handling.
        right = stacked(right, _build_sentinel_row(right, key))
    return left.join(right, [_KEY_HASH, *key], how).drop(_KEY_HASH)


def _cast_to_common_type(
    name: str, left_type: DataType, right_type: DataType
) -> Column:
    """Cast a join key to the same type on both sides. Equal numbers of different widths would hash differently."""
    if left_type.simpleString() == right_type.simpleString():
        return F.col(name)
    return F.col(name).cast(
        "double"
        if isinstance(left_type, NumericType) or isinstance(right_type, NumericType)
        else "string"
    )


def _build_sentinel_row(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a row that never matches: an all-zero key with a deliberately incorrect hash."""
    zeros = (
        f"CAST(0 AS {dtype}) `{name}`"
        for name, dtype in df.dtypes
        if name in (*key, _KEY_HASH)
    )
    return df.sparkSession.sql(f"SELECT {', '.join(zeros)}")


def semi_join(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Return the rows whose key occurs in ``other``. Either side may have hot keys."""
    return skew_join(df, other.select(on).distinct(), on, "left_semi")


def prune_to_batch_keys(table: DataFrame, batch: DataFrame, on: str) -> DataFrame:
    """Filter a large table to the keys of a small batch. A small table or a large batch leaves it unchanged.

    Spark can't broadcast the left side of a left join, so without this even a batch of ten rows would
    shuffle the whole table.
    """
    if is_broadcastable(table):
        return table
    keys = batch.select(on).distinct()
    return (
        table.join(F.broadcast(keys), on, "left_semi")
        if is_broadcastable(keys, FORCED_BROADCAST_SHARE)
        else table
    )


def split_by_key_bitmap(
    table: DataFrame, other: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split a table into the rows whose key may occur in ``other`` and those whose key definitely doesn't.

    The key must have the same type on both sides. The table isn't shuffled: it probes a bitmap of key hashes (a
    single-hash Bloom filter) sized by the session's broadcast threshold. More keys only mean more false positives.
    """
    num_words = max(
        table.sparkSession._jconf.autoBroadcastJoinThreshold() // _WORD_BYTES,
        _FEWEST_WORDS,
    )
    word_index = F.pmod(F.shiftright(F.xxhash64(on), 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.xxhash64(on), F.lit(64)).cast("int"),
    )
    bitmap = other.groupBy(word_index.alias(_WORD)).agg(F.bit_or(bit_mask).alias(_BITS))
    joined = table.join(F.broadcast(bitmap), word_index == F.col(_WORD), "left")
    might_match = F.zeroifnull(_BITS).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop(_WORD, _BITS), joined.filter(
        ~might_match
    ).drop(_WORD, _BITS)


def with_match_flag(
    df: DataFrame, other: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key occurs in ``other``."""
    other_keys = other.select(on).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(df, other_keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
