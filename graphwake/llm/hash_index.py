"""An extendible hash index of texts on shared storage (Fagin, Nievergelt, Pippenger and Strong, 1979).

A directory maps the leading bits of a text's hash to a bucket. An overflowing bucket is split on the next bit, and the
directory doubles when it runs out of bits, so the index grows without rewriting other buckets. Hash collisions are
resolved by chaining and byte comparison: a text's address is its ``hash`` plus its ``link``, the position in the
chain. Each call to ``add`` writes one commit folder::

    index/000002.<attempt>/pages/bucket=13/     texts added to this bucket, either new or moved by a split
    index/000002.<attempt>/members/             the added ids, with the address of their text
    index/000002.<attempt>/directory/           written last, marking the commit as complete

The index is append-only and all files are written by Spark, so a lost executor or an aborted job cannot corrupt it.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.arrays import list_array, concat_ranges, run_starts
from graphwake.llm.frames import COMPRESSION_CONF, workspace
from graphwake.llm.words import chunk_batches
from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.session import defaults_for_now
from graphwake.storage.folders import SUCCESS_MARKER_OPTIONS, Location
from graphwake.storage.scratch import Scratch

# The directory is broadcast, so its depth is capped at this many bits. Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 22

_HASH_BITS = 63
_MAX_PARTITIONS = 100_000

# Chunk size for map-side deduplication. Equal texts within a chunk collapse into one group, with its id in ``lot``.
_CHUNK_BYTES = 16 << 20

_SCHEMAS = {
    "pages": "hash long, link int, bytes long, text string, lots array<long>, bucket long",
    "members": "hash long, link int, ids array<long>",
    "directory": "slot long, bucket long",
}


@dataclass(frozen=True)
class Directory:
    """Maps each hash prefix to a bucket. Bucket 1 covers all hashes, and bucket b splits into 2b and 2b + 1."""

    slots: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def split(self, prefix_bytes: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until none exceeds ``capacity``, as far as the resolution of ``prefix_bytes`` allows.

        ``prefix_bytes`` holds the byte count per hash prefix, for prefixes longer than the directory's depth.
        """
        slots = self.slots
        while True:
            bucket_starts = run_starts(slots)
            slot_counts = np.diff(bucket_starts, append=len(slots))
            prefix_starts = bucket_starts * (len(prefix_bytes) // len(slots))
            totals = np.add.reduceat(prefix_bytes, prefix_starts)
            should_split = (totals > capacity) & (
                totals > np.maximum.reduceat(prefix_bytes, prefix_starts)
            )
            if not should_split.any():
                return Directory(slots)
            if (slot_counts[should_split] == 1).any():
                slots = np.repeat(slots, 2)
            else:
                is_upper_half = concat_ranges(0, slot_counts) >= np.repeat(
                    slot_counts // 2, slot_counts
                )
                slots = np.where(
                    np.repeat(should_split, slot_counts),
                    2 * slots + is_upper_half,
                    slots,
                )


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored in ``folder``. It must always be opened with the same ``normalized`` and ``hash_of``."""

    folder: Location

    normalized: Callable[[pa.Array], pa.Array] = lambda texts: texts
    """Normalization applied to texts before they are compared and stored."""

    bucket_bytes: int = 32 << 20

    most_copies: int = 1000
    """Skew threshold. Hashes with more groups than this are pre-aggregated with a salt before the bucket shuffle."""

    hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest
    """Any unsigned 64-bit hash function. A weak one lengthens collision chains but doesn't affect correctness."""

    def add(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> None:
        """Index every row, treating null text as empty. Only the buckets that receive a text are read."""
        spark = self.folder.spark
        text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
        texts_df = documents.select(
            F.col(id_column).cast("long").alias("id"), text.alias("text")
        )
        deduplicate = partial(_deduplicate_chunks, self.normalized, self.hash_of)
        commit_dir = (
            self.folder / f"{len(self._additions()) + 1:06d}.{uuid.uuid4().hex[:12]}"
        )
        with workspace(spark) as scratch, defaults_for_now(spark, COMPRESSION_CONF):
            groups_df = texts_df.mapInArrow(
                deduplicate, "hash long, bytes long, text string, ids array<long>"
            )
            groups_df = scratch.store(
                groups_df.withColumn("lot", F.monotonically_increasing_id())
            )

            old_directory = self.directory()
            prefixes, _ = _bytes_per_prefix(groups_df, old_directory.depth)
            existing_df = self.texts(np.unique(old_directory.slots[prefixes]))
            directory, buckets = self._grown(
                old_directory, stacked(groups_df, existing_df)
            )

            combined_df = stacked(
                self._thinned(groups_df, scratch),
                existing_df.withColumnRenamed("bucket", "held_in"),
            )
            entries_df = _partition_by_bucket(
                combined_df, directory, buckets
            ).mapInArrow(_merge_into_chains, _SCHEMAS["pages"])
            entries_df = entries_df.filter(
                F.col("text").isNotNull() | F.col("lots").isNotNull()
            )
            entries_df.write.partitionBy("bucket").parquet((commit_dir / "pages").path)

            addresses_df = self._read("pages", [commit_dir]).select(
                "hash", "link", F.explode("lots").alias("lot")
            )
            members_df = addresses_df.join(groups_df.select("lot", "ids"), "lot").drop(
                "lot"
            )
            members_df.write.parquet((commit_dir / "members").path)
        slots_df = spark.createDataFrame(
            pa.table(
                {"slot": np.arange(len(directory.slots)), "bucket": directory.slots}
            )
        )
        slots_df.coalesce(1).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            (commit_dir / "directory").path
        )

    def directory(self) -> Directory:
        if not (commit_dirs := self._additions()):
            return Directory(np.ones(1, np.int64))
        return Directory(
            self._read("directory", commit_dirs[-1:])
            .toArrow()
            .sort_by("slot")["bucket"]
            .to_numpy()
        )

    def texts(self, buckets: np.ndarray | None = None) -> DataFrame:
        """Return the distinct normalized texts (hash, link, bytes, text, bucket), optionally limited to ``buckets``."""
        bucket_filter = pa.table(
            {
                "bucket": (
                    np.unique(self.directory().slots) if buckets is None else buckets
                )
            }
        )
        # Joining with a filtered table triggers dynamic partition pruning, so Spark skips all other buckets.
        bucket_filter = F.broadcast(
            self.folder.spark.createDataFrame(bucket_filter)
            .distinct()
            .filter(F.col("bucket") > 0)
        )
        pages_df = (
            self._read("pages", self._additions())
            .filter(F.col("bytes").isNotNull())
            .drop("lots")
        )
        return pages_df.join(bucket_filter, "bucket", "left_semi").select(
            pages_df.columns
        )

    def members(self) -> DataFrame:
        """Return the ``ids`` indexed under each ``hash`` and ``link``, in arrays of bounded length."""
        return self._read("members", self._additions())

    def _grown(
        self, directory: Directory, keys_df: DataFrame
    ) -> tuple[Directory, np.ndarray]:
        """Return the directory expanded to fit these keys, and the buckets that the keys map to."""
        sizes_df = keys_df.groupBy("hash").agg(F.max("bytes").alias("bytes"))
        total_bytes = sizes_df.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
        depth = min(
            directory.depth + (total_bytes // self.bucket_bytes).bit_length() + 2,
            MAX_DEPTH,
        )
        prefixes, prefix_bytes = _bytes_per_prefix(sizes_df, depth)
        new_directory = directory.split(
            np.bincount(prefixes, prefix_bytes, minlength=1 << depth), self.bucket_bytes
        )
        buckets = new_directory.slots[np.sort(prefixes) >> depth - new_directory.depth]
        return new_directory, buckets[run_starts(buckets)]

    def _thinned(self, groups_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return texts with their group ids in ``lots``, pre-aggregating a hot key's n groups to about sqrt(n) rows."""
        key_cols = ["hash", "bytes", "text"]
        hot_keys_df = scratch.store(
            groups_df.groupBy("hash").count().filter(F.col("count") > self.most_copies)
        )
        if hot_keys_df.isEmpty():
            return groups_df.select(*key_cols, F.array("lot").alias("lots"))
        salt = F.pmod(F.xxhash64("lot"), F.ceil(F.sqrt("count"))).alias("salt")
        salted_df = (
            skew_join(groups_df, hot_keys_df, "hash")
            .groupBy(*key_cols, salt)
            .agg(F.collect_list("lot").alias("lots"))
        )
        unskewed_df = skew_join(groups_df, hot_keys_df, "hash", "left_anti").select(
            *key_cols, F.array("lot").alias("lots")
        )
        return stacked(unskewed_df, salted_df.drop("salt"))

    def _additions(self) -> list[Location]:
        success_markers = self.folder.glob("*/directory/_SUCCESS")
        return [
            Location(self.folder.spark, marker.removesuffix("/directory/_SUCCESS"))
            for marker in success_markers
        ]

    def _read(self, table: str, commit_dirs: list[Location]) -> DataFrame:
        spark, schema = self.folder.spark, _SCHEMAS[table]
        dfs = [
            spark.read.schema(schema).parquet((commit_dir / table).path)
            for commit_dir in commit_dirs
        ]
        return stacked(*dfs) if dfs else spark.createDataFrame([], schema)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth)


def _bytes_per_prefix(keys_df: DataFrame, depth: int) -> list[np.ndarray]:
    """Return the distinct ``depth``-bit hash prefixes and the total bytes of each. Collects at most 2 ** depth rows."""
    totals = keys_df.groupBy(_hash_prefix(depth)).agg(F.sum("bytes")).toArrow()
    return [column.to_numpy() for column in totals.columns]


def _partition_by_bucket(
    df: DataFrame, directory: Directory, buckets: np.ndarray
) -> DataFrame:
    """Repartition into ranges of whole buckets, sorting each partition so that collision chains are contiguous."""
    num_partitions = min(max(len(buckets), 1), _MAX_PARTITIONS)
    slots = np.flatnonzero(np.isin(directory.slots, buckets))
    bucket_indices = (
        np.searchsorted(
            run_starts(directory.slots[slots]), np.arange(len(slots)), side="right"
        )
        - 1
    )
    routes = {
        "slot": slots,
        "bucket": directory.slots[slots],
        "owner": bucket_indices * num_partitions // max(len(buckets), 1),
    }
    routes = F.broadcast(df.sparkSession.createDataFrame(pa.table(routes)))
    routed_df = df.withColumn("slot", _hash_prefix(directory.depth)).join(
        routes, "slot"
    )
    partitioned_df = routed_df.repartitionById(
        num_partitions, F.col("owner").cast("int")
    )
    return partitioned_df.sortWithinPartitions("hash", F.asc_nulls_last("link"))


def _deduplicate_chunks(
    normalized: Callable[[pa.Array], pa.Array],
    hash_of: Callable[[bytes], int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct normalized texts of each chunk, with their document ids."""
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        encoded = normalized(batch["text"]).dictionary_encode()
        indices, texts = encoded.indices.to_numpy(), encoded.dictionary
        hashes = [
            hash_of(text) >> 64 - _HASH_BITS
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        ids = list_array(
            batch["id"].take(np.argsort(indices, kind="stable")), np.bincount(indices)
        )
        sizes = pc.binary_length(texts).cast(pa.int64())
        yield pa.record_batch(
            {
                "hash": pa.array(hashes, pa.int64()),
                "bytes": sizes,
                "text": texts,
                "ids": ids,
            }
        )


def _merge_into_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up each text of a partition in the collision chain for its hash, appending it if missing.

    Only one chain is held in memory at a time. Stored texts sort first, so their links are stable. A row's text is set
    to null if its bucket already contains it.
    """
    chain_hash, chain = None, []
    for batch in chunk_batches(batches):
        links, is_first = [], []
        for row_hash, text in zip(
            batch["hash"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        ):
            if row_hash != chain_hash:
                chain_hash, chain = row_hash, []
            is_first.append(text not in chain)
            if is_first[-1]:
                chain.append(text)
            links.append(chain.index(text))
        is_stored = (
            pc.equal(batch["held_in"], batch["bucket"])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        new_indices = pa.array(
            np.arange(len(batch)), mask=is_stored | ~np.array(is_first, bool)
        )
        payload = {name: batch[name].take(new_indices) for name in ("bytes", "text")}
        address = {"hash": batch["hash"], "link": pa.array(links, pa.int32())}
        yield pa.record_batch(
            {**address, **payload, "lots": batch["lots"], "bucket": batch["bucket"]}
        )
