"""Incremental maintenance of a harvest's containment links as graphs are merged into it."""

from pyspark.sql import DataFrame

from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.operators.resources import get_containment_links
from graphwake.operators.traversal import LinkGraph
from graphwake.sources.tables import Tables
from graphwake.storage.scratch import Scratch


class Containment:
    """Computes containment links for all graphs once, then only for the graphs merged since that snapshot.

    Falls back to a full recompute when the changed graphs can't be identified: after the merged graphs have been
    compacted, or when the harvester writes ``triples`` as a plain table.
    """

    def __init__(self, tables: Tables):
        self._tables = tables
        self._scratch = Scratch(tables.spark)
        self._links: DataFrame | None = None
        self._serial = 0

    def graph(self, scratch: Scratch) -> LinkGraph:
        """Return the current link graph. Graphs returned by earlier calls can no longer be traversed."""
        graphs = self._tables.kept("triples")
        vocabulary = self._tables.vocabulary
        changed_uris = (
            graphs.merged_after(self._serial)
            if graphs and self._links is not None
            else None
        )
        if changed_uris is None:
            self.release()
            self._serial = graphs.next_serial() - 1 if graphs else 0
            self._links = self._scratch.store(
                get_containment_links(
                    self._tables.read("triples"), vocabulary
                ).distinct()
            )
            return LinkGraph(self._links, scratch, are_stored=True)
        changed_uris = scratch.store(changed_uris)
        updated_links = scratch.store(
            get_containment_links(graphs.current(changed_uris), vocabulary).distinct()
        )
        unchanged_links = skew_join(
            self._links, changed_uris.toDF("src"), "src", "left_anti"
        )
        return LinkGraph(
            stacked(unchanged_links, updated_links), scratch, are_stored=True
        )

    def release(self) -> None:
        self._links = None
        self._scratch.release()
