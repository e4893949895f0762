"""Read-only access to sink contents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.sinks.base import StoredSink
from graphwake.sinks.registry import create_builtin_sink, inventory
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location


@dataclass(frozen=True)
class SinkContents:
    """Reads the sinks in an indexer's ``output`` folder, or their initial content in ``tables`` if none is given."""

    tables: Tables
    output: str | None = None

    def documents(self) -> DataFrame:
        if self.output is None:
            return self.tables.read("search_docs")
        return self._sink("search").read().select("id", "fields", "indexed_ts")

    def triples(self) -> DataFrame:
        return (
            self.tables.read("store_triples")
            if self.output is None
            else self._sink("triples").read()
        )

    def file_sizes(self) -> DataFrame:
        """Return the ``sink``, ``path`` and ``bytes`` of every snapshot and export."""
        if self.output is None:
            size = F.octet_length("content").cast("bigint")
            return self.tables.read("stored_files").select(
                "sink", "path", size.alias("bytes")
            )
        return inventory([self._sink("snapshots"), self._sink("exports")]).toDF(
            "sink", "path", "bytes"
        )

    def snapshots(self) -> DataFrame:
        """Return the ``path`` and ``content`` of the RDF files. A file may be split across rows at line boundaries."""
        if self.output is None:
            return (
                self.tables.read("stored_files")
                .filter(F.col("sink") == "snapshots")
                .select("path", "content")
            )
        return self._sink("snapshots").read().select("path", "content")

    def _sink(self, name: str) -> StoredSink:
        sink = create_builtin_sink(
            name, self.tables, Location(self.tables.spark, self.output)
        )
        if not sink.table.exists():
            raise FileNotFoundError(f"{self.output} has no sink {name!r}.")
        return sink
