"""Schemas and batch and streaming readers for the input tables."""

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from graphwake.functions.fields import FIELDS_TYPE
from graphwake.functions.rdf_terms import TRIPLE_SCHEMA
from graphwake.storage.folders import Location
from graphwake.storage.graphs import GraphTable
from graphwake.storage.journal import Journal
from graphwake.storage.scratch import Scratch
from graphwake.vocabulary import Vocabulary

SCHEMAS = {
    "change_events": (
        "seq bigint, message_id string, base_url string, identifier string, event_type string, "
        "properties string, ts timestamp, received_ts timestamp"
    ),
    "reindex_requests": "request_id bigint, base_uri string, recursive_param string, requested_ts timestamp",
    "triples": f"doc_uri string, {TRIPLE_SCHEMA}",
    "link_headers": "uri string, pos int, link_value string",
    "transform_results": (
        "fetch_id bigint, uri string, transform_key string, status int, body string, fetched_ts timestamp"
    ),
    "export_documents": "fetch_id bigint, uri string, status int, content binary, fetched_ts timestamp",
    "rdf_bodies": (
        "fetch_id bigint, uri string, status int, media_type string, body string, fetched_ts timestamp"
    ),
    "store_triples": TRIPLE_SCHEMA,
    "search_docs": f"id string, fields {FIELDS_TYPE}, indexed_ts timestamp",
    "stored_files": "path string, sink string, content binary, written_ts timestamp",
    "field_mappings": "transform_key string, rdf_type string, field string, predicate string",
    "transform_programs": "transform_key string, rdf_type string, field string, path string",
    "sinks": "sink string, content_type string, collapse string, writes_files boolean",
}

# Process a backlog in bounded micro-batches. With the default maxFileAge, Spark would skip files arriving a week late.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 8 * 1024**3, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Tables:
    """A folder of input tables, each stored as a Parquet file or directory named ``NAME.parquet``.

    Once a harvest has been merged into the folder, its ``graphs`` table is used in place of ``triples``.
    """

    spark: SparkSession
    folder: str

    def kept(self, name: str) -> Journal | None:
        """Return the library-managed table that replaces the named input table, if there is one."""
        return (
            self._merged_graphs
            if name == "triples" and self._merged_graphs.exists()
            else None
        )

    def location(self, name: str) -> Location:
        managed_table = self.kept(name)
        return (
            managed_table.folder
            if managed_table
            else Location(self.spark, self.folder) / f"{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        if managed_table := self.kept(name):
            return managed_table.current()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def for_many_reads(self, name: str, scratch: Scratch) -> DataFrame:
        """Like ``read``, but for callers that scan the table repeatedly during the lifetime of ``scratch``."""
        return (
            managed_table.for_many_reads(scratch)
            if (managed_table := self.kept(name))
            else self.read(name)
        )

    def read_if_present(self, name: str) -> DataFrame | None:
        return self.read(name) if self.location(name).exists() else None

    def stream(self, name: str) -> DataFrame:
        """Stream the table's rows, including those of files added later."""
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        pattern = Location(self.spark, self.folder) / f"{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**FILE_STREAM_OPTIONS)
            .parquet(pattern.path)
        )

    @cached_property
    def _merged_graphs(self) -> GraphTable:
        return GraphTable(Location(self.spark, self.folder) / "graphs")

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The default terms, with those of the folder's ``vocabulary.json`` in their place."""
        overrides = Location(self.spark, self.folder) / "vocabulary.json"
        if not overrides.exists():
            return Vocabulary()
        terms = (
            self.spark.read.json(overrides.path, multiLine=True, mode="FAILFAST")
            .first()
            .asDict()
        )
        if unknown := terms.keys() - {field.name for field in fields(Vocabulary)}:
            raise ValueError(f"{overrides.path} names unknown terms: {sorted(unknown)}")
        return Vocabulary(**terms)
