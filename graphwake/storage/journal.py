"""Append-only tables with atomic batch commits.

Plain Parquet has no MERGE, and rewriting a large table for every small batch doesn't scale. Instead, each
batch is written to a new folder (a part), and the parts are merged on read::

    table/000001/000001.initial.<attempt>/
    table/000001/000002.<batch>.<attempt>/
    table/000001/000003.<batch>.<attempt>/
    table/000001/000004.merged-2.<attempt>/     supersedes the parts from serial 2 onwards
    table/000005/000005.snapshot.<attempt>.64/  a new generation, here with 64 buckets, superseding the older ones

A part becomes visible only once Spark has committed it with ``_SUCCESS``, so readers never see partial
writes. Nothing is overwritten, renamed or deleted. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphwake.operators.frames import is_broadcastable, stacked
from graphwake.operators.joins import (
    FORCED_BROADCAST_SHARE,
    split_by_key_bitmap,
    skew_join,
)
from graphwake.operators.picks import first_per_key, last_per_key
from graphwake.parallel import run_concurrently
from graphwake.storage.buckets import (
    BUCKET_COLUMN,
    bucket_count,
    bucketed_writer,
    few_keys,
    filter_by_keys,
)
from graphwake.storage.folders import SUCCESS_MARKER_OPTIONS, Location
from graphwake.storage.scratch import Scratch

INITIAL = "initial"
SNAPSHOT = "snapshot"
_MERGED = "merged-"

# Number of parts at which a table is considered fragmented and due for compaction.
FEW_PARTS = 16

# Rewrite a part just to bucket it only if it would fill at least this many buckets.
_MIN_BUCKETS = 4


class Part(NamedTuple):
    """One committed folder of a table."""

    generation: str
    serial: int
    batch: str
    path: str
    buckets: int = 1

    @classmethod
    def marked_by(cls, success_file: str) -> "Part":
        path = success_file.rpartition("/")[0]
        generation, name = path.split("/")[-2:]
        serial, batch, _attempt, *buckets = name.split(".")
        return cls(generation, int(serial), batch, path, *map(int, buckets))

    @property
    def is_rewrite(self) -> bool:
        return self.batch == SNAPSHOT or self.batch.startswith(_MERGED)


class Journal:
    """An append-only table in which each named batch is committed atomically and at most once.

    With a ``lookup_key``, large parts are bucketed once small batches follow them. A read that passes ``keys``, a
    single-column DataFrame, then scans only the matching buckets.
    """

    def __init__(
        self, folder: Location, schema: str | StructType, lookup_key: str | None = None
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.lookup_key = lookup_key
        self._sizes: dict[Part, int] = {}

    def parts(self) -> list[Part]:
        """Return the committed parts that currently make up the table, oldest first."""
        for generation in reversed(self.folder.glob("[0-9]*")):
            parts = []
            for part in map(
                Part.marked_by, Location(self.spark, generation).glob("*/_SUCCESS")
            ):
                if part.batch.startswith(_MERGED):
                    parts = [
                        older
                        for older in parts
                        if older.serial < int(part.batch.removeprefix(_MERGED))
                    ]
                parts.append(part)
            if parts:
                return parts
        return []

    def settled_parts(self) -> list[Part]:
        """Return the parts up to and including the last rewrite. Their batch names are no longer tracked."""
        parts = self.parts()
        return parts[: _compacted_part_count(parts)]

    def batches(self) -> list[str]:
        """Return the names of the batches appended since the table was last compacted or replaced, oldest first."""
        parts = self.parts()
        return [part.batch for part in parts[_compacted_part_count(parts) :]]

    def exists(self) -> bool:
        return bool(self.parts())

    def next_serial(self) -> int:
        """Return a serial number greater than that of every committed write."""
        return _next_serial(self.parts())

    def size(self) -> int:
        return sum(map(self._size_of, self.parts()))

    def read(
        self, batch: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows or a single batch, optionally filtered to the lookup keys in ``keys``."""
        return self.scan(
            [part for part in self.parts() if batch in (None, part.batch)], keys
        )

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, which for a plain append-only table means all rows."""
        return self.read(keys=keys)

    def for_many_reads(self, scratch: Scratch) -> DataFrame:
        """Return all ``current`` rows for repeated scans. Subclasses may materialize them in ``scratch``."""
        return self.current()

    def read_after(self, serial: int) -> DataFrame:
        """Read the rows written after the part numbered ``serial``. May include older rows rewritten since then."""
        return self.scan([part for part in self.parts() if part.serial > serial])

    def scan(self, parts: Sequence[Part], keys: DataFrame | None = None) -> DataFrame:
        def read_paths(paths: list[str], buckets: int) -> DataFrame:
            schema = (
                StructType([*self.schema]).add(BUCKET_COLUMN, "integer")
                if buckets > 1
                else self.schema
            )
            df = self.spark.read.schema(schema).parquet(*paths)
            df = (
                df
                if keys is None
                else filter_by_keys(df, keys, self.lookup_key, buckets)
            )
            return df.drop(BUCKET_COLUMN) if buckets > 1 else df

        dfs = [
            read_paths([part.path], part.buckets) for part in parts if part.buckets > 1
        ]
        if unbucketed_paths := [part.path for part in parts if part.buckets == 1]:
            dfs.append(read_paths(unbucketed_paths, 1))
        return stacked(*dfs) if dfs else self.no_rows()

    def few_keys(self, keys: DataFrame, scratch: Scratch) -> DataFrame | None:
        """Return the key filter for a read that must cover ``keys``, or None if a full scan is cheaper."""
        return few_keys(keys, self.size(), scratch)

    def no_rows(self) -> DataFrame:
        return self._conformed(self.spark.range(1).limit(0))

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append a batch unless an earlier attempt already committed it. Missing columns are filled with null."""
        if (
            not batch.replace("-", "").replace("_", "").isalnum()
            or batch == SNAPSHOT
            or batch.startswith(_MERGED)
        ):
            raise ValueError(
                f"{batch!r} can't name a batch; use letters, digits, '-' and '_'."
            )
        parts = self.parts()
        if all(part.batch != batch for part in parts):
            self._write(
                rows, batch, _next_serial(parts), parts[0].generation if parts else None
            )

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with ``rows``, which may be derived from the table itself."""
        self._write(
            rows, SNAPSHOT, self.next_serial(), generation=None, size=self.size()
        )

    def is_fragmented(self) -> bool:
        parts = self.parts()
        return len(parts) >= FEW_PARTS or bool(self._lacking_buckets(parts))

    def compact(self) -> None:
        """Rewrite the table as a single part."""
        self.replace(self.current())

    def merge_recent(self, compact: Callable[[], None] | None = None) -> None:
        """Merge the recent parts into one, skipping older parts that are larger than all later parts combined.

        This size-tiered compaction rewrites a row only when its part doubles in size. Once that applies to the oldest
        part, the whole table is compacted, using ``compact`` if given.
        """
        parts = self.parts()
        sizes = [self._size_of(part) for part in parts]
        mergeable_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        if (
            start := min(
                [
                    next(mergeable_indices, max(len(parts) - 1, 1)),
                    *self._lacking_buckets(parts),
                ]
            )
        ) == 0:
            (compact or self.compact)()
        else:
            merged_df = self._merged(self.scan(parts[start:]))
            batch = f"{_MERGED}{_next_serial(parts[:start])}"
            self._write(
                merged_df,
                batch,
                _next_serial(parts),
                parts[0].generation,
                size=sum(sizes[start:]),
            )

    def tidy(
        self,
        unless_holding: str | None = None,
        compact: Callable[[], None] | None = None,
    ) -> None:
        """Merge parts if fragmented. This discards batch names, so set ``unless_holding`` if a batch may be retried."""
        if self.is_fragmented() and unless_holding not in self.batches():
            self.merge_recent(compact)

    def _lacking_buckets(self, parts: Sequence[Part]) -> list[int]:
        """Return the indices of large unbucketed parts if the last batch was small. Bulk loads trigger no rewrite."""
        if (
            not (self.lookup_key and parts)
            or bucket_count(sum(map(self._size_of, self._last_batch(parts)))) > 1
        ):
            return []
        unbucketed_sizes = {
            index: self._size_of(part)
            for index, part in enumerate(parts)
            if part.buckets == 1
        }
        return [
            index
            for index, size in unbucketed_sizes.items()
            if bucket_count(size) >= _MIN_BUCKETS
        ]

    def _last_batch(self, parts: Sequence[Part]) -> Sequence[Part]:
        return parts[-1:]

    def _size_of(self, part: Part) -> int:
        if part not in self._sizes:
            self._sizes[part] = Location(self.spark, part.path).size()
        return self._sizes[part]

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance")

    def _arranged(self, rows: DataFrame, is_rewrite: bool) -> DataFrame:
        return rows

    def _conformed(self, rows: DataFrame) -> DataFrame:
        input_columns = set(rows.columns)
        casts = [
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
            for field in self.schema
        ]
        return rows.selectExpr(*casts)

    def _write(
        self,
        rows: DataFrame,
        batch: str,
        serial: int,
        generation: str | None,
        size: int = 0,
    ) -> None:
        """Write one part, deriving the bucket count from its expected ``size`` in bytes."""
        padded_serial = f"{serial:09d}"
        rows = self._conformed(rows)
        part_path = f"{generation or padded_serial}/{padded_serial}.{batch}.{uuid.uuid4().hex[:12]}"
        if self.lookup_key and (buckets := bucket_count(size)) > 1:
            writer = bucketed_writer(rows, self.lookup_key, buckets)
            part_path = f"{part_path}.{buckets}"
        else:
            writer = self._arranged(rows, is_rewrite=size > 0).write
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet((self.folder / part_path).path)


class KeyedTable(Journal):
    """A table with one current row per key: the one with the highest ``order``, or the lowest if ``first_wins``.

    Conflicts are resolved by ``order`` rather than write time, so batches may arrive out of order or be
    replayed. Keys must be unique within a batch. The first key column is the lookup key.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        order: str,
        first_wins: bool = False,
        **kwargs,
    ):
        super().__init__(folder, schema, lookup_key=key[0], **kwargs)
        self.key = list(key)
        self.order = order
        self.first_wins = first_wins

    def winners(self, rows: DataFrame, whole: bool = False) -> DataFrame:
        """Deduplicate ``rows`` by key using this table's ordering. See ``operators.picks`` for ``whole``."""
        deduplicate = first_per_key if self.first_wins else last_per_key
        return deduplicate(rows, self.key, self.order, whole)

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        parts = self.parts()
        df = self.scan(parts, keys)
        if len(parts) < 2:
            return df
        updated_keys_df = self.scan(parts[1:]).select(self.key)
        if (
            keys is not None
            or is_broadcastable(df)
            or not is_broadcastable(updated_keys_df, FORCED_BROADCAST_SHARE)
        ):
            return self.winners(df)
        # Deduplicate only the updated keys, to avoid shuffling a large table for a few recent batches.
        updated_df = df.join(F.broadcast(updated_keys_df), self.key, "left_semi")
        unchanged_df = self.scan(parts[:1]).join(
            F.broadcast(updated_keys_df), self.key, "left_anti"
        )
        return unchanged_df.unionByName(self.winners(updated_df))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.winners(rows)


class DeduplicatedLog(Journal):
    """A log of all ingested rows, deduplicated on an increasing numeric ``key``."""

    def __init__(
        self, folder: Location, schema: str, key: str, lookup_key: str | None = None
    ):
        super().__init__(folder, schema, lookup_key)
        self.key = key

    def unseen(self, rows: DataFrame) -> DataFrame | None:
        """Return one row for each key that is not yet in the log, or None if there are no new keys."""
        key_col = F.col(self.key)
        if not self.exists():
            return None if rows.isEmpty() else self._one_per_key(rows)
        min_key, max_key = rows.agg(F.min(key_col), F.max(key_col)).first()
        if min_key is None:
            return None
        # Predicate pushdown skips the rest of the log, and only keys are shuffled to find late-arriving rows.
        existing_keys_df = (
            self.read().filter(key_col.between(min_key, max_key)).select(key_col)
        )
        if (high_watermark := existing_keys_df.agg(F.max(key_col)).first()[0]) is None:
            return self._one_per_key(rows)
        older_df = rows.filter(key_col <= high_watermark)
        new_dfs = (
            [rows.filter(key_col > high_watermark)] if max_key > high_watermark else []
        )
        late_keys_df = (
            older_df.select(key_col)
            .distinct()
            .join(existing_keys_df, self.key, "left_anti")
        )
        if not late_keys_df.isEmpty():
            new_dfs.append(skew_join(older_df, late_keys_df, self.key, "left_semi"))
        return self._one_per_key(stacked(*new_dfs)) if new_dfs else None

    def record(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows returned by ``unseen`` as a new batch, whose name ends in ``number`` if given, else its serial."""
        self.append(
            rows,
            f"{self.key}-{self.next_serial()}"
            + ("" if number is None else f"-{number}"),
        )

    def record_unseen(self, rows: DataFrame) -> None:
        if (new_df := self.unseen(rows)) is not None:
            self.record(new_df)
            self.tidy()

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key. For large inputs, shuffle only the keys and then the rows that may be duplicates."""
        if is_broadcastable(rows):
            return rows.dropDuplicates([self.key])
        candidates_df, unique_df = split_by_key_bitmap(
            rows, rows.groupBy(self.key).count().filter("count > 1"), self.key
        )
        return stacked(unique_df, candidates_df.dropDuplicates([self.key]))

    def _arranged(self, rows: DataFrame, is_rewrite: bool) -> DataFrame:
        """Sort rewrites and small batches by key. Bulk batches are skipped, as each task would sort its entire input."""
        return (
            rows.sortWithinPartitions(self.key)
            if is_rewrite or is_broadcastable(rows)
            else rows
        )


class DerivedTable(Journal):
    """A table derived incrementally from a ``source`` table, tracking its progress with a watermark."""

    def __init__(
        self,
        folder: Location,
        schema: str,
        source: Journal,
        lookup_key: str | None = None,
    ):
        super().__init__(folder, schema, lookup_key)
        self.source = source

    def mark(self) -> int:
        """Return the watermark: the serial of the last source part known to be processed, or 0 if there is none."""
        batches = self.batches()
        return int(batches[-1].rpartition("-")[2]) if batches else 0

    def is_behind(self) -> bool:
        return self.mark() < self.source.next_serial() - 1

    def advance(self, rows: DataFrame) -> None:
        """Append the rows derived from source parts past the watermark, and advance it in the same commit."""
        self.append(
            rows, f"{self.next_serial()}-through-{self.source.next_serial() - 1}"
        )


class KeyedDerivedTable(KeyedTable, DerivedTable):
    """A derived table that keeps the latest row per key, ordered by the ``serial`` of the advance that wrote it."""

    def __init__(
        self, folder: Location, schema: str, key: Sequence[str], source: Journal
    ):
        super().__init__(
            folder, f"{schema}, serial bigint", key, "serial", source=source
        )

    def advance(self, rows: DataFrame) -> None:
        super().advance(rows.withColumn("serial", F.lit(self.next_serial())))


def publish_tables(folder: Location, **tables: DataFrame) -> list[DataFrame]:
    """Write each named table to ``folder``, replacing any previous version, and read them back."""

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        table = Journal(folder / name, df.schema.toNullable())
        table.replace(df)
        return table.read()

    return run_concurrently(
        folder.spark, *(partial(publish_table, name, df) for name, df in tables.items())
    )


def find_superseded_folders(output: Location, depth: int = 4) -> list[str]:
    """Return the paths of merged, replaced or uncommitted parts in all tables up to ``depth`` levels under ``output``.

    They can be deleted once no reader needs them. Parts whose write may still be in progress are excluded.
    """
    serial_glob = "[0-9]" * 9
    part_paths = [
        path
        for level in range(depth + 1)
        for path in output.glob(f"{'*/' * level}{serial_glob}/{serial_glob}.*")
    ]
    superseded_paths = []
    for table_path, table_part_paths in groupby(
        part_paths, lambda path: path.rsplit("/", 2)[0]
    ):
        parts = Journal(Location(output.spark, table_path), StructType()).parts()
        candidate_paths = {
            path
            for path in table_part_paths
            if int(path.rpartition("/")[2].partition(".")[0]) < _next_serial(parts)
        }
        superseded_paths += sorted(candidate_paths - {part.path for part in parts})
    return superseded_paths


def _next_serial(parts: Sequence[Part]) -> int:
    return parts[-1].serial + 1 if parts else 1


def _compacted_part_count(parts: Sequence[Part]) -> int:
    return max(
        (position for position, part in enumerate(parts, start=1) if part.is_rewrite),
        default=0,
    )
