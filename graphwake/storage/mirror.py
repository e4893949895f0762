"""A bucketed copy of an input table, so that small batches can read only the keys they need."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal
from graphwake.storage.scratch import Scratch


class BucketedMirror(Journal):
    """A copy of the Parquet table at ``source``, optionally transformed by ``reduce`` and bucketed by ``key``.

    Each source file is committed with a tracking row holding its fingerprint in ``file``, so new files are copied
    incrementally, regardless of modification time. The mirror is fully rebuilt if a copied file is modified or
    deleted, or if ``recipe``, the string that identifies ``reduce``, changes.
    """

    def __init__(
        self,
        folder: Location,
        source: Location,
        schema: str,
        key: str,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
        recipe: str = "",
    ):
        super().__init__(folder, f"{schema}, file bigint", lookup_key=key)
        self.source = source
        self._reduce = reduce
        self._recipe = recipe

    def source_state(self) -> tuple[str, int]:
        """Return a digest of the source files' paths, sizes and modification times, and their total size in bytes."""
        return tuple(
            self._listing()
            .agg(F.hex(F.zeroifnull(F.bit_xor("file"))), F.zeroifnull(F.sum("length")))
            .first()
        )

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        return self.read(keys=keys).filter(F.col("file").isNull()).drop("file")

    def read_after(self, serial: int) -> DataFrame:
        return super().read_after(serial).filter(F.col("file").isNull()).drop("file")

    def compact(self) -> None:
        self.replace(self.read())

    def refresh(self, digest: str) -> None:
        """Copy new source files, unless the last refresh used the same ``digest`` from ``source_state``."""
        if "".join(self.batches()[-1:]).endswith(f"_{digest}"):
            return
        self.tidy()
        parts = self.parts()
        serial = self.next_serial()
        source_files_df = self._listing()
        with Scratch(self.spark) as scratch:
            copied_files_df = scratch.store(self.read().select("file").dropna())
            is_incremental = (
                bool(parts)
                and copied_files_df.join(source_files_df, "file", "left_anti").isEmpty()
            )
            new_files_df = scratch.store(
                source_files_df.join(copied_files_df, "file", "left_anti")
                if is_incremental
                else source_files_df
            )
            min_mtime, total_bytes = new_files_df.agg(
                F.min(F.unix_micros("modificationTime")), F.zeroifnull(F.sum("length"))
            ).first()

            source_df = self.spark.read.schema(self.schema[:-1]).parquet(
                self.source.path
            )
            recent_df = source_df.filter(
                F.unix_micros("_metadata.file_modification_time") >= F.lit(min_mtime)
            )
            new_rows_df = skew_join(
                recent_df.withColumn("file", self._file()),
                new_files_df,
                "file",
                "left_semi",
            ).drop("file")
            generation = parts[0].generation if is_incremental else None
            self._write(
                stacked(self._reduce(new_rows_df), new_files_df.select("file")),
                f"{serial}_{digest}",
                serial,
                generation,
                total_bytes,
            )

    def _listing(self) -> DataFrame:
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.source.path)
        )
        return files_df.select(self._file().alias("file"), "length", "modificationTime")

    def _file(self) -> Column:
        metadata_columns = (
            f"_metadata.{name}"
            for name in ("file_path", "file_size", "file_modification_time")
        )
        return F.xxhash64(*metadata_columns, F.lit(self._recipe))
