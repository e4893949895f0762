"""A triple store with blank nodes scoped to their graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import TRIPLE_COLUMNS
from graphwake.operators.audits import memberships_in_lots
from graphwake.operators.blank_nodes import (
    MAX_COMPONENT_LINKS,
    count_blank_nodes,
    with_canonical_labels,
)
from graphwake.operators.frames import stacked
from graphwake.operators.lots import salted_distinct, salted_semi_join
from graphwake.operators.resources import get_indexable_uris
from graphwake.storage.folders import Location
from graphwake.storage.graphs import GRAPH_COLUMNS, GraphTable
from graphwake.storage.journal import Journal
from graphwake.storage.scratch import Scratch
from graphwake.vocabulary import Vocabulary

INSERTED = "inserted"
DELETED = "deleted"
SAME = "same"
CHANGED = "changed"


class GraphStore:
    """Stores the graphs of all indexable resources, using the canonical labels from ``operators.blank_nodes``.

    Canonical labels keep blank nodes from different graphs from colliding, and a graph that is refetched with different
    labels counts as unchanged and is not rewritten. The ``graph_changes`` table logs the graphs each refresh changed.
    """

    def __init__(
        self,
        output: Location,
        vocabulary: Vocabulary,
        max_component_links: int = MAX_COMPONENT_LINKS,
    ):
        self.spark = output.spark
        self.vocabulary = vocabulary
        self.tangle_links = max_component_links
        self.graphs = GraphTable(output / "graph_store")
        self.changes = Journal(
            output / "graph_changes", "doc_uri string, change string"
        )

    def triples(self) -> DataFrame:
        """Return the distinct triples across all stored graphs."""
        return self.graphs.current().select(*TRIPLE_COLUMNS).distinct()

    def create(self, triples: DataFrame) -> None:
        """Initialize the store from ``triples`` if it does not already exist."""
        if not self.graphs.exists():
            with Scratch(self.spark) as scratch:
                self.graphs.create(self._to_be_stored(triples, scratch))

    def refresh(
        self, triples: DataFrame, fetched_uris: DataFrame | None = None
    ) -> None:
        """Sync the store with ``triples``, limited to the ``doc_uri`` values in ``fetched_uris`` if given.

        Changes are logged first and then applied in a single commit, so after an interruption they are either fully
        applied or detected again. Nothing is written if there are no changes.
        """
        with Scratch(self.spark) as scratch:
            if fetched_uris is not None:
                fetched_uris = scratch.store(fetched_uris.select("doc_uri").distinct())
                triples = scratch.store(
                    salted_semi_join(triples, fetched_uris, "doc_uri")
                )
            new_graphs = self._to_be_stored(triples, scratch)
            change_type = (
                F.when(~F.bool_or("old"), INSERTED)
                .when(~F.bool_or("new"), DELETED)
                .when(F.bool_or(F.col("old") != F.col("new")), CHANGED)
            )
            diff = memberships_in_lots(
                GRAPH_COLUMNS, old=self.graphs.current(fetched_uris), new=new_graphs
            )
            changes = scratch.store(
                diff.groupBy("doc_uri")
                .agg(change_type.alias("change"))
                .dropna(subset="change")
            )
            if not changes.isEmpty():
                self.changes.tidy()
                self.changes.append(changes, f"refresh-{self.changes.next_serial()}")
                changed_graphs = scratch.store(
                    salted_semi_join(new_graphs, changes, "doc_uri")
                )
                self.graphs.merge(salted_distinct(changed_graphs, "doc_uri"), changes)

    def report(self) -> DataFrame:
        """Return each ``uri`` with its ``change`` in the last refresh that had changes, plus its current counts."""
        current_graphs = self.graphs.current()
        last_changes = self.changes.read(*self.changes.batches()[-1:])
        stats = stacked(
            last_changes,
            self.graphs.sizes("triple_count"),
            count_blank_nodes(current_graphs),
        )
        counts = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("triple_count", "blank_nodes", "blank_triples")
        )
        change_type = F.coalesce(F.max("change"), F.lit(SAME))
        return stats.groupBy(F.col("doc_uri").alias("uri")).agg(
            change_type.alias("change"), *counts
        )

    def _to_be_stored(self, triples: DataFrame, scratch: Scratch) -> DataFrame:
        indexable_uris = scratch.store(
            get_indexable_uris(triples, self.vocabulary).toDF("doc_uri")
        )
        graphs = scratch.store(salted_semi_join(triples, indexable_uris, "doc_uri"))
        return with_canonical_labels(graphs, scratch, self.tangle_links)
