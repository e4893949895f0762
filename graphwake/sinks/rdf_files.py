"""A sink that stores one RDF file per resource."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.uris import file_path
from graphwake.operators.dispatch import CollapseMode, ContentRequirement
from graphwake.operators.frames import stacked
from graphwake.operators.intake import is_update
from graphwake.operators.joins import with_match_flag, skew_join
from graphwake.operators.picks import last_per_key
from graphwake.operators.rdf_writers import (
    NTRIPLES,
    RdfFormat,
    PieceSlot,
    build_single_piece_files,
)
from graphwake.sinks.base import ORIGIN_SCHEMA, SinkBatch, StoredSink, ContentJoiner
from graphwake.storage.folders import Location
from graphwake.storage.journal import INITIAL, Journal

NOT_EXPRESSIBLE = "not_expressible"


class RdfFiles(StoredSink):
    """Stores each resource's graph as a file. An update overwrites the file and a removal writes an empty graph.

    Files are stored in pieces (see ``operators.rdf_writers``), so writing a large graph can be spread
    across tasks. One piece of each write carries the lineage columns, and a file's current content
    consists of the pieces from the batch that last wrote to its path.
    """

    content_type = ContentRequirement.RDF
    collapse = CollapseMode.LAST
    writes_files = True

    def __init__(
        self,
        output: Location,
        name: str = "snapshots",
        initial: DataFrame | None = None,
        rdf_format: RdfFormat = NTRIPLES,
    ):
        super().__init__(output, name, initial)
        self.format = rdf_format
        piece_schema = "path string, section string, slot int, content binary, bytes bigint, batch string"
        self.table = Journal(
            self.folder, f"{piece_schema}, {ORIGIN_SCHEMA}", lookup_key="path"
        )

    def imported(self, initial: DataFrame) -> DataFrame:
        return initial.withColumns(
            {"bytes": F.octet_length("content"), "batch": F.lit(INITIAL)}
        )

    def apply(self, batch: SinkBatch) -> DataFrame | None:
        deliveries, failed = batch.deliveries, None
        if self.format.fits is not None:
            updated_uris = deliveries.filter(is_update()).select("uri").distinct()
            unserializable_uris = batch.scratch.store(
                self.inexpressible(batch.with_content(updated_uris))
            )
            flagged = with_match_flag(
                deliveries, unserializable_uris, "uri", "is_misfit"
            )
            is_failed = is_update() & F.col("is_misfit")
            deliveries = flagged.filter(~is_failed)
            failed = flagged.filter(is_failed)
        last_steps = last_per_key(deliveries, ["uri"], "position", whole=True)
        writes = last_per_key(
            self.with_path(last_steps), ["path"], "position", whole=True
        )
        self.write(batch.scratch.store(writes), batch.graphs_to_write, batch.name)
        return (
            None
            if failed is None
            else failed.withColumn("reason", F.lit(NOT_EXPRESSIBLE))
        )

    def key_of_delivery(self) -> Column:
        return file_path(F.col("uri"), self.format.extension)

    def with_path(self, resources: DataFrame) -> DataFrame:
        return resources.withColumn("path", self.key_of_delivery())

    def inexpressible(self, graphs: DataFrame) -> DataFrame:
        """Return the ``uri`` of each graph that can't be serialized in this sink's format."""
        is_unserializable = (
            F.lit(False) if self.format.fits is None else ~self.format.fits()
        )
        return graphs.filter(is_unserializable).select("uri").distinct()

    def write(self, writes: DataFrame, with_content: ContentJoiner, batch: str) -> None:
        """Store one write per ``path``: the resource's graph for an update, an empty graph for a removal."""
        updates = writes.filter(is_update()).select("uri", "path")
        lineage_pieces = build_single_piece_files(
            writes, F.when(is_update(), "").otherwise(self.format.empty_graph)
        )
        pieces = stacked(
            lineage_pieces, self.format.pieces(with_content(updates).drop("uri"))
        )
        columns = {
            "content": F.col("text").cast("binary"),
            "bytes": F.octet_length("text"),
            "batch": F.lit(batch),
        }
        self.table.append(pieces.withColumns(columns), batch)

    def read(self) -> DataFrame:
        """Return the pieces of the current files."""
        return _get_current_pieces(self.table.read())

    def listing(self) -> DataFrame:
        """Return one row per file: its ``path``, the lineage of its last write, and byte, subject and triple counts.

        Subjects aren't counted for N-Triples, and files loaded as initial content report only ``bytes``.
        """
        pieces = self.table.read()
        totals = pieces.groupBy("path", "batch").agg(
            F.sum("bytes").alias("bytes"),
            F.count_if(F.col("slot") == PieceSlot.OPENING.value).alias("subject_count"),
            F.count_if(F.col("slot") == PieceSlot.TRIPLE.value).alias("triple_count"),
        )
        return _get_last_writes(pieces).join(totals, ["path", "batch"])

    def open(self, path: str) -> Iterator[bytes]:
        """Stream one file's content piece by piece, so that it never has to fit in memory."""
        lookup_keys = self.table.spark.range(1).select(F.lit(path).alias("path"))
        pieces = _get_current_pieces(
            self.table.read(keys=lookup_keys).filter(F.col("path") == path)
        )
        for piece in (
            pieces.orderBy("section", "slot", "content")
            .select("content")
            .toLocalIterator()
        ):
            yield bytes(piece["content"])

    def sizes(self) -> DataFrame:
        return self.listing().select(
            F.col("path").alias("entry"), F.col("bytes").alias("size")
        )

    def compact(self) -> None:
        self.table.replace(self.read())


def _get_last_writes(pieces: DataFrame) -> DataFrame:
    # Every position has a lane. Parquet predicate pushdown works on that field, but not on the whole struct.
    writes = pieces.filter(F.col("position.lane").isNotNull())
    return last_per_key(
        writes.select("path", "batch", "uri", "seq", "request_id", "position"),
        ["path"],
        "position",
    )


def _get_current_pieces(pieces: DataFrame) -> DataFrame:
    return skew_join(pieces, _get_last_writes(pieces), ["path", "batch"], "left_semi")
