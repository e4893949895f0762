"""Registry of built-in sinks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.dispatch import read_sink_specs
from graphwake.operators.frames import stacked
from graphwake.operators.rdf_writers import NTRIPLES, RdfFormat
from graphwake.sinks.base import Sink, StoredSink
from graphwake.sinks.files import HistoryFiles, WriteOnceExportFiles
from graphwake.sinks.rdf_files import RdfFiles
from graphwake.sinks.recorder import RecorderSink
from graphwake.sinks.search import DocumentIndex, SearchIndex
from graphwake.sinks.triples import TripleStore
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location

SINK_NAMES = (
    "search",
    "documents",
    "triples",
    "history",
    "snapshots",
    "exports",
    "recorder",
)
DEFAULT_SINKS = ("triples", "history", "snapshots", "exports")


def create_builtin_sink(
    name: str,
    tables: Tables,
    output: Location,
    rdf_format: RdfFormat = NTRIPLES,
    is_streamed: bool = False,
) -> StoredSink:
    """Create the named built-in sink. On first use it is seeded from its table in ``tables``, if present.

    A late-arriving message can displace a write-once export only when ``is_streamed`` is set.
    """
    match name:
        case "search":
            return SearchIndex(output, name, tables.read_if_present("search_docs"))
        case "documents":
            return DocumentIndex(output, name)
        case "triples":
            return TripleStore(output, name, tables.read_if_present("store_triples"))
        case "history":
            return HistoryFiles(output, name)
        case "snapshots":
            return RdfFiles(output, name, stored_files(tables, name), rdf_format)
        case "exports":
            return WriteOnceExportFiles(
                output, name, stored_files(tables, name), in_step_order=is_streamed
            )
        case "recorder":
            return RecorderSink(output, name)
    raise ValueError(
        f"There is no built-in sink {name!r}; choose from {', '.join(SINK_NAMES)}."
    )


def stored_files(tables: Tables, sink_name: str) -> DataFrame | None:
    """Return the ``path`` and ``content`` of a sink's initial files, or None if there is no such table."""
    files = tables.read_if_present("stored_files")
    return (
        None
        if files is None
        else files.filter(F.col("sink") == sink_name).select("path", "content")
    )


def inventory(sinks: Iterable[Sink]) -> DataFrame:
    """List every entry in the stored sinks as ``sink``, ``entry`` and ``size``."""
    stored_sinks = [sink for sink in sinks if isinstance(sink, StoredSink)]
    return stacked(
        *(
            sink.sizes().select(F.lit(sink.name).alias("sink"), "entry", "size")
            for sink in stored_sinks
        )
    )
