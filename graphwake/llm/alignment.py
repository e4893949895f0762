"""Align two tokenizations of a corpus, for cross-tokenizer distillation or vocabulary transfer.

Each text is tokenized in full with a leading space. A text yields no tokens (empty lists and zero counts) if it is
null, empty or invalid UTF-8, or if either tokenizer's token bytes don't reconstruct it. Every row is treated as a
document regardless of its id, so duplicate rows are returned and counted separately. Other columns are ignored, and
empty input gives an empty result. Text is never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.llm.arrays import binary_array, run_sums
from graphwake.llm.frames import COMPRESSION_CONF, checkpoint_result, workspace
from graphwake.llm.token_links import AlignedTexts, Aligner, concat_bytes, list_lengths
from graphwake.llm.words import chunk_batches, chunk_slices
from graphwake.operators.joins import skew_join
from graphwake.session import defaults_for_now

# Bytes of text that share one table of distinct words. Can be up to twice this if Spark passes larger batches.
_TABLE_BYTES = 8 << 20

# A document's links are twice the size of its text, so write, read and pass them to Python in small batches.
_SMALL_BATCH_CONF = {
    "parquet.block.size": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_TABLE_BYTES),
}

_LIST_COLUMNS = (
    "a_ids",
    "b_ids",
    "a_group_sizes",
    "b_group_sizes",
    "link_a",
    "link_b",
    "link_weights",
)
_COUNT_SOURCE_COLUMNS = {
    "n_a": "a_ids",
    "n_b": "b_ids",
    "n_groups": "a_group_sizes",
    "n_links": "link_a",
}
_SUM_COLUMNS = ["n_best", "count_sum"]


def align_tokens(
    documents: DataFrame,
    aligner: Aligner,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and its full alignment as integer arrays.

    a_ids and b_ids are the token ids. a_group_sizes and b_group_sizes give the number of tokens in each group. Link i
    connects the tokens at zero-based positions link_a[i] and link_b[i] and has weight link_weights[i].
    """
    aligner_bc = documents.sparkSession.sparkContext.broadcast(aligner)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, aligned in _align_batches(batches, aligner_bc):
            for rows in chunk_slices(batch["text"]):
                yield pa.record_batch(
                    {"id": batch["id"][rows], **aligned[rows].whole()}
                )

    texts = _select_texts(documents, id_column, text_column)
    schema = ", ".join(
        [_id_schema(texts), *(f"{name} array<int>" for name in _LIST_COLUMNS)]
    )
    return texts.mapInArrow(align_partition, schema).withColumnRenamed("id", id_column)


def count_links(
    documents: DataFrame, aligner: Aligner, text_column: str = "text"
) -> DataFrame:
    """Count the corpus's links per token id pair, pre-aggregating within each task. Returns a_id, b_id, count."""
    aligner_bc = documents.sparkSession.sparkContext.broadcast(aligner)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, aligned in _align_batches(batches, aligner_bc):
            links = pa.table(
                [*aligned.linked_ids(), aligned.link_occurrences()],
                ["a_id", "b_id", "count"],
            )
            sums = links.group_by(["a_id", "b_id"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from sums.rename_columns({"count_sum": "count"}).to_batches()

    partial_counts = _select_texts(documents, text_column, text_column).drop("id")
    partial_counts = partial_counts.mapInArrow(
        count_partition, "a_id int, b_id int, count long"
    ).filter(F.col("count") > 0)
    return partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


def alignment_report(
    documents: DataFrame,
    aligner: Aligner,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_pairs: int = 1 << 22,
    kept_of_groups: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Summarize each document's alignment and how frequent its links are in the corpus.

    Returns the id; n_a, n_b, n_groups and n_links; n_best, the number of links whose count (see ``count_links``) is the
    maximum for their B id, including ties; count_sum, the sum of the links' counts; and groups, each group's token ids
    formatted as ``a1,a2|b1;a3|b2,b3`` and then transformed by ``kept_of_groups``.

    Tokenization dominates the cost, so it runs once and each document's links are materialized as packed id pairs. The
    pair counts are broadcast in shards of at most roughly ``max_broadcast_pairs`` pairs, and each shard requires one
    pass over the stored links.
    """
    spark = documents.sparkSession
    codec = _PairCodec(len(aligner.a.spellings), len(aligner.b.spellings))
    with workspace(spark) as scratch, defaults_for_now(
        spark, COMPRESSION_CONF | _SMALL_BATCH_CONF
    ):
        with _scoped_broadcast(spark, aligner) as broadcast:
            summaries = _summarize_alignments(
                _select_texts(documents, id_column, text_column), broadcast, codec
            )
            zeros = dict.fromkeys(_SUM_COLUMNS, F.lit(0).cast("long"))
            summaries = scratch.store(
                summaries.withColumns(
                    {"groups": kept_of_groups(F.col("groups")), **zeros}
                )
            )
        counts = scratch.store(_count_pairs(summaries, codec))
        max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
        counts = scratch.store(skew_join(counts, max_counts, "b_id"))

        num_shards = max(1, math.ceil(counts.count() / max_broadcast_pairs))
        for shard in reversed(range(num_shards)):
            pairs = counts.filter(
                F.pmod(F.xxhash64("pair"), F.lit(num_shards)) == shard
            )
            with _scoped_broadcast(
                spark, _PairCounts(pairs.toArrow(), codec)
            ) as broadcast:
                updated = _accumulate_sums(summaries, broadcast, keeps_links=shard > 0)
                summaries = (
                    scratch.store(updated) if shard else checkpoint_result(updated)
                )
    return summaries.select(
        F.col("id").alias(id_column), *_COUNT_SOURCE_COLUMNS, *_SUM_COLUMNS, "groups"
    )


@contextmanager
def _scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy the broadcast on exit so that the executors' Python workers release it."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


class _PairCodec:
    """Encodes an id pair as the narrowest integer type that fits both vocabularies, and a list of pairs as binary."""

    def __init__(self, a_size: int, b_size: int):
        self.b_size = b_size
        self._type = np.min_scalar_type(a_size * b_size)

    def packed(
        self, a_ids: np.ndarray, b_ids: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        return binary_array(
            (a_ids.astype(np.int64) * self.b_size + b_ids).astype(self._type), sizes
        )

    def unpacked(self, links: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pairs of all lists and the length of each list."""
        pairs = np.frombuffer(concat_bytes(links), self._type)
        return (
            pa.array(pairs),
            pc.binary_length(links).to_numpy() // self._type.itemsize,
        )


class _PairCounts:
    """Lookup table from id pair to count. Missing pairs have a count of 0."""

    def __init__(self, pairs: pa.Table, codec: _PairCodec):
        pairs = pairs.sort_by("pair")
        self._packing = codec
        self._pairs = np.append(pairs["pair"].to_numpy(), np.iinfo(np.int64).max)
        self._counts = np.append(pairs["count"].to_numpy(), 0)
        self._is_best = (
            self._counts == np.append(pairs["highest"].to_numpy(), -1)
        ).astype(np.int64)

    def sums(self, links: pa.Array) -> list[np.ndarray]:
        """Return, per list of links, how many have the maximum count for their B id, and the sum of all link counts."""
        pairs, sizes = self._packing.unpacked(links)
        encoded = pairs.dictionary_encode()
        distinct = encoded.dictionary.to_numpy().astype(np.int64)
        indices = np.searchsorted(self._pairs, distinct)
        indices = np.where(self._pairs[indices] == distinct, indices, -1)[
            encoded.indices.to_numpy()
        ]
        return [
            run_sums(pair_values[indices], sizes)
            for pair_values in (self._is_best, self._counts)
        ]


def _summarize_alignments(
    texts: DataFrame, aligner_bc: Broadcast, codec: _PairCodec
) -> DataFrame:
    """Return each document's id, its token, group and link counts, its ``groups`` and its packed ``links``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, aligned in _align_batches(batches, aligner_bc):
            sizes = {
                name: list_lengths(aligned.words[column])
                for name, column in _COUNT_SOURCE_COLUMNS.items()
            }
            links = codec.packed(*aligned.linked_ids(), sizes["n_links"])
            groups = aligned.spelled_groups()
            for rows in chunk_slices(batch["text"]):
                chunk = aligned[rows]
                counts = {
                    name: chunk.totals(word_sizes) for name, word_sizes in sizes.items()
                }
                serialized = {
                    "groups": chunk.joined(groups, ";"),
                    "links": chunk.joined(links, b""),
                }
                yield pa.record_batch({"id": batch["id"][rows], **counts, **serialized})

    schema = ", ".join(
        [
            _id_schema(texts),
            *(f"{name} long" for name in _COUNT_SOURCE_COLUMNS),
            "groups string, links binary",
        ]
    )
    return texts.mapInArrow(summarize_partition, schema)


def _count_pairs(summaries: DataFrame, codec: _PairCodec) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["links"], _TABLE_BYTES):
                pair_counts = pc.value_counts(codec.unpacked(batch["links"][rows])[0])
                yield pa.record_batch(
                    [column.cast(pa.int64()) for column in pair_counts.flatten()],
                    ["pair", "count"],
                )

    partial_counts = summaries.select("links").mapInArrow(
        count_partition, "pair long, count long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    return counts.withColumn("b_id", F.col("pair") % codec.b_size)


def _accumulate_sums(
    summaries: DataFrame, counts_bc: Broadcast, keeps_links: bool
) -> DataFrame:
    """Add the contribution of one shard of pair counts to n_best and count_sum."""
    schema = (summaries if keeps_links else summaries.drop("links")).schema

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in chunk_slices(batch["links"])):
                increments = zip(_SUM_COLUMNS, counts_bc.value.sums(chunk["links"]))
                sums = {
                    name: chunk[name].to_numpy() + increment
                    for name, increment in increments
                }
                yield pa.record_batch(
                    {name: sums.get(name, chunk[name]) for name in schema.names}
                )

    return summaries.mapInArrow(accumulate_partition, schema)


def _align_batches(
    batches: Iterator[pa.RecordBatch], aligner_bc: Broadcast
) -> Iterator[tuple[pa.RecordBatch, AlignedTexts]]:
    for batch in chunk_batches(batches, 2 * _TABLE_BYTES):
        yield batch, aligner_bc.value.aligned(batch["text"])


def _select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.try_validate_utf8(F.col(text_column).cast("string"))
    return documents.select(F.col(id_column).alias("id"), text.alias("text"))


def _id_schema(texts: DataFrame) -> str:
    return f"id {texts.schema['id'].dataType.simpleString()}"
