"""A blocked Bloom filter, built and probed using only DataFrame functions.

The filter is a table of 512-bit blocks. Each value hashes to one block and sets one bit in each of its eight words,
so a probe is a single broadcast join on the block index. The probe side is never shuffled.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.frames import checkpoint_result, join_lookup, unique_column_name
from graphwake.operators.frames import stacked
from graphwake.storage.scratch import Scratch

_WORDS_PER_BLOCK = 8

# Maximum number of 64-byte blocks per broadcast. At 16 bits per value, this holds 16 million values.
_BROADCAST_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, value: Column, bits_per_value: float = 16
    ) -> "BlockedBloomFilter":
        """Build a filter from a column's values. At 16 bits per value, the false positive rate is about 0.1%."""
        size = max(
            1, math.ceil(rows.count() * bits_per_value / (64 * _WORDS_PER_BLOCK))
        )
        words = F.array(
            *(F.bit_or(_bit_for_word(value, word)) for word in range(_WORDS_PER_BLOCK))
        )
        return cls(
            checkpoint_result(
                rows.groupBy(_block(value, size).alias("key")).agg(words.alias("words"))
            ),
            size,
        )

    def probed(self, rows: DataFrame, value: Column, flag_column: str) -> DataFrame:
        """Add ``flag_column``, which is true for every value in the filter and for occasional false positives.

        A filter too large for a single broadcast is split into shards. Each task then writes its rows partitioned by
        shard, and the shards are probed sequentially so that an executor holds only one at a time.
        """
        if (num_shards := math.ceil(self.size / _BROADCAST_BLOCKS)) == 1:
            return self._probed_in(self.blocks, rows, value, flag_column)
        shard_column = unique_column_name(rows, "slice")
        sharded = rows.withColumn(
            shard_column, (_block(value, self.size) % num_shards).cast("int")
        )
        with Scratch(rows.sparkSession) as scratch:
            sharded.write.partitionBy(shard_column).parquet(
                path := scratch.new_folder().path
            )
            staged = rows.sparkSession.read.schema(sharded.schema).parquet(path)

            def probe_shard(shard: int) -> DataFrame:
                blocks = self.blocks.filter(F.col("key") % num_shards == shard)
                shard_rows = staged.filter(F.col(shard_column) == shard)
                return checkpoint_result(
                    self._probed_in(
                        blocks, shard_rows.drop(shard_column), value, flag_column
                    )
                )

            return stacked(*map(probe_shard, range(num_shards)))

    def _probed_in(
        self, blocks: DataFrame, rows: DataFrame, value: Column, flag_column: str
    ) -> DataFrame:
        rows, block_column = join_lookup(
            rows, _block(value, self.size), F.broadcast(blocks)
        )
        bit_checks = (
            F.col(block_column)["words"][word].bitwiseAND(_bit_for_word(value, word))
            != 0
            for word in range(_WORDS_PER_BLOCK)
        )
        might_contain = reduce(
            operator.and_,
            bit_checks,
            F.col(block_column).isNotNull() & value.isNotNull(),
        )
        return rows.withColumn(flag_column, might_contain).drop(block_column)


def _block(value: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(value), size)


def _bit_for_word(value: Column, word: int) -> Column:
    """Return the value's single-bit mask for one word, chosen by six bits of a hash independent of the block hash."""
    position = F.shiftrightunsigned(
        F.xxhash64(value, F.lit("bits")), 6 * word
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
