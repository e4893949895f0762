"""Intermediate results materialized on shared storage, so that executor loss causes no recomputation."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from graphwake.storage.folders import Location, new_unique_folder

_active_scratches: set["Scratch"] = set()


class Scratch:
    """A folder of its own under ``spark.checkpoint.dir`` for results that are read more than once.

    The folder is removed on leaving a ``with`` block. One that a job's returned DataFrame still reads is
    removed by ``release_all``, or else when the application ends. What must lie on another file system gets its
    new folder ``under`` one there.
    """

    def __init__(self, spark: SparkSession, parent: Location | None = None):
        self.spark = spark
        self._folder = (
            new_unique_folder(spark, "scratch")
            if parent is None
            else parent / f"scratch-{uuid.uuid4().hex}"
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Truncate the lineage of ``df`` by writing it to Parquet and reading it back.

        Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics and lets
        downstream steps read only the columns and row groups they need.
        """
        path = self.new_folder().path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def new_folder(self) -> Location:
        """Return a unique location inside the scratch folder, which is deleted along with it."""
        if self not in _active_scratches:
            file_system, folder = self._folder.hadoop
            file_system.mkdirs(folder)
            file_system.deleteOnExit(folder)
            _active_scratches.add(self)
        return self._folder / uuid.uuid4().hex

    def release(self) -> None:
        """Delete the scratch folder. DataFrames stored in it can no longer be read."""
        if self in _active_scratches:
            _active_scratches.discard(self)
            file_system, folder = self._folder.hadoop
            file_system.cancelDeleteOnExit(folder)
            file_system.delete(folder, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()


def release_all() -> None:
    """Delete all scratch folders created by this process. Call this between jobs in a long-lived session."""
    for scratch in list(_active_scratches):
        scratch.release()
