"""Minimal file system utilities that work on any storage Spark is configured to access."""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Make Spark write a ``_SUCCESS`` marker on commit, even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Location:
    """A file or folder on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def hadoop(self):
        """The Hadoop ``FileSystem`` and ``Path`` JVM objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that non-Spark libraries require."""
        file_system, path = self.hadoop
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self.hadoop
        return file_system.exists(path)

    def make_folder(self) -> None:
        file_system, path = self.hadoop
        file_system.mkdirs(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match ``pattern``."""
        file_system, path = (self / pattern).hadoop
        return sorted(
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        file_system, path = self.hadoop
        return file_system.getContentSummary(path).getLength()


def get_shared_root(spark: SparkSession) -> Location:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session, where there is one machine, may leave the setting out.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphwake-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_unique_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique location under the shared root."""
    return get_shared_root(spark) / f"graphwake-{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the job's configured output folder, or a new unique one if none was given."""
    return Location(spark, output) if output else new_unique_folder(spark, "output")
