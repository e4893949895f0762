"""File sinks.

Each file is stored as a table row keyed by its path, because billions of small files would overwhelm any shared
file system, and a path derived from a URI may contain '..'. To write actual files, see ``sinks.archive``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.fields import format_fields
from graphwake.functions.uris import file_path, history_file_name
from graphwake.operators.dispatch import CollapseMode, ContentRequirement
from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.sinks.base import SinkBatch, TableSink, ContentJoiner
from graphwake.storage.folders import Location

EXPORT_EXTENSION = ".jcr.xml"

FILE_EXISTS = "file_exists"
DISPLACED = "displaced"

_WRITE_COLUMNS = ("seq", "request_id", "uri", "action")


def with_checksum(files: DataFrame) -> DataFrame:
    """Add the size (``bytes``) and ``sha256`` of ``content``, so that listings don't have to read the content."""
    content = F.col("content")
    return files.withColumns(
        {
            "bytes": F.octet_length(content).cast("bigint"),
            "sha256": F.sha2(content, 256),
        }
    )


def with_history_text(updates: DataFrame, with_content: ContentJoiner) -> DataFrame:
    """Add the named fields as ``text``, formatted once per resource rather than once per file."""
    resources = with_content(updates.select("uri").distinct())
    return skew_join(
        updates,
        resources.select("uri", format_fields(F.col("fields")).alias("text")),
        "uri",
    )


class HistoryFiles(TableSink):
    """Writes a text file of the named fields for every change, named after the resource and the timestamp.

    A removal writes an empty file. Changes that map to the same file name overwrite each other.
    """

    content_type = ContentRequirement.NAMED_FIELDS
    collapse = CollapseMode.ALL
    writes_files = True
    key = "name"
    columns = "text string"

    def __init__(self, output: Location, name: str = "history"):
        super().__init__(output, name)

    def key_of_delivery(self) -> Column:
        return history_file_name(F.col("uri"), F.col("arrived_ts"))

    def update(self, updates: DataFrame, with_content: ContentJoiner) -> DataFrame:
        return with_history_text(updates, with_content)

    def remove(self, removals: DataFrame) -> DataFrame:
        return removals.withColumn("text", F.lit(""))

    def size_of_row(self) -> Column:
        return F.octet_length("text")


class ExportFiles(TableSink):
    """Stores each resource's XML export byte for byte. An update overwrites the file and a removal truncates it."""

    content_type = ContentRequirement.EXPORT
    writes_files = True
    key = "path"
    columns = "content binary, bytes bigint, sha256 string"

    def __init__(
        self, output: Location, name: str = "exports", initial: DataFrame | None = None
    ):
        super().__init__(output, name, initial)

    def imported(self, initial: DataFrame) -> DataFrame:
        return with_checksum(initial)

    def key_of_delivery(self) -> Column:
        return file_path(F.col("uri"), EXPORT_EXTENSION)

    def update(self, updates: DataFrame, with_content: ContentJoiner) -> DataFrame:
        return with_checksum(with_content(updates))

    def remove(self, removals: DataFrame) -> DataFrame:
        return with_checksum(removals.withColumn("content", F.lit(b"")))

    def size_of_row(self) -> Column:
        return F.col("bytes")


class WriteOnceExportFiles(ExportFiles):
    """An export sink in which the first write to a path wins, even if it is the empty file from a removal.

    A stream must produce the same result regardless of batch boundaries. With ``in_step_order``, a late-arriving
    write from an earlier step therefore replaces the file, and the replaced write is logged as 'displaced'.
    """

    collapse = CollapseMode.FIRST

    def __init__(
        self,
        output: Location,
        name: str = "exports",
        initial: DataFrame | None = None,
        in_step_order: bool = False,
    ):
        super().__init__(output, name, initial)
        self.in_step_order = in_step_order

    def apply(self, batch: SinkBatch) -> DataFrame:
        candidates = batch.scratch.store(
            self.table.winners(self._keyed(batch), whole=True)
        )
        earlier_parts = [
            part for part in self.table.parts() if part.batch != batch.name
        ]
        existing = self.table.scan(
            earlier_parts, self.table.few_keys(candidates.select("path"), batch.scratch)
        )
        first_writes = existing.groupBy("path").agg(
            F.min(F.struct("position", *_WRITE_COLUMNS)).alias("holder")
        )

        precedes_existing = F.lit(self.in_step_order) & (
            F.col("position") < F.col("holder.position")
        )
        writes = candidates.join(first_writes, "path", "left").filter(
            F.col("holder").isNull() | precedes_existing
        )
        writes = batch.scratch.store(writes)
        self.table.append(self._rows_for(writes, batch), batch.name)
        rejected = batch.deliveries.join(writes, ["uri", "position"], "left_anti")
        displaced = writes.filter(F.col("holder").isNotNull()).select(
            "holder.*", F.lit(DISPLACED).alias("reason")
        )
        return stacked(rejected.withColumn("reason", F.lit(FILE_EXISTS)), displaced)
