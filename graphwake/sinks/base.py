"""Sink base classes. To add a sink, subclass one of these and pass an instance to the indexer."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators.dispatch import CollapseMode, ContentRequirement, SinkSpec
from graphwake.operators.frames import stacked
from graphwake.operators.intake import is_update
from graphwake.operators.resources import join_graphs_salted
from graphwake.operators.steps import POSITION_TYPE, initial_position
from graphwake.storage.folders import Location
from graphwake.storage.journal import INITIAL, Journal, KeyedTable
from graphwake.storage.scratch import Scratch

UNINDEX = "unindex"

# Lineage columns identifying the step behind each write. For initial content, all except position are null.
ORIGIN_SCHEMA = f"uri string, seq bigint, request_id bigint, action string, position {POSITION_TYPE}"

ContentJoiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SinkBatch:
    """One batch of work for one sink."""

    name: str
    """Batch identifier. Stays the same when the batch is retried after an interruption."""

    deliveries: DataFrame
    """Steps (see ``operators.steps``) whose ``action`` is 'update' or 'remove'."""

    with_content: ContentJoiner
    """Joins the content that the sink requires onto rows with a ``uri`` column."""

    scratch: Scratch
    """Storage for intermediate results, released when the batch completes."""

    graphs: DataFrame | None = None
    """The table from which ``with_content`` reads RDF, if available."""

    graph_sizes: DataFrame | None = None
    """The triple ``count`` per ``uri``, if known. Avoids scanning ``graphs`` to find oversized graphs."""

    def graphs_to_write(self, rows: DataFrame) -> DataFrame:
        """Join RDF content like ``with_content``, but keep the salt buckets for ``operators.rdf_writers`` to use."""
        return (
            self.with_content(rows)
            if self.graphs is None
            else join_graphs_salted(rows, self.graphs, self.graph_sizes)
        )


class Sink(ABC):
    """A destination that is kept in sync with the repositories."""

    content_type = ContentRequirement.NONE
    collapse = CollapseMode.ALL

    writes_files = False
    """Whether the sink writes files, and therefore rejects URIs that end in '/'."""

    unindexes = False
    """Whether the sink also receives updates to non-indexable resources, with action 'unindex'."""

    def __init__(self, name: str):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(
                f"{name!r} can't name a sink; use letters, digits and '_'."
            )
        self.name = name
        self.spec = SinkSpec(name, self.content_type, self.collapse, self.writes_files)

    def create(self) -> None:
        """Initialize the sink if it doesn't exist yet."""

    @abstractmethod
    def apply(self, batch: SinkBatch) -> DataFrame | None:
        """Apply a batch and return any failed deliveries, each with a ``reason``.

        Must be idempotent: reapplying a batch must leave the sink unchanged.
        """

    def finish_run(self) -> None:
        """Called after the sink has processed all batches of a run, even if there were none."""
        self.tidy()

    def tidy(self, force: bool = False) -> None:
        """Run maintenance between batches if it is due or ``force`` is set."""


class StoredSink(Sink):
    """A sink backed by a table under the output folder, optionally seeded with existing content."""

    table: Journal

    def __init__(self, output: Location, name: str, initial: DataFrame | None = None):
        super().__init__(name)
        self.folder = output / "sinks" / name
        self._initial = initial

    def create(self) -> None:
        if self._initial is not None and not self.table.exists():
            rows = self.imported(self._initial).withColumn(
                "position", initial_position()
            )
            self.table.append(rows, INITIAL)

    def imported(self, initial: DataFrame) -> DataFrame:
        """Convert the initial content to table rows."""
        return initial

    def tidy(self, force: bool = False) -> None:
        if force and self.table.exists():
            self.compact()
        self.table.tidy(compact=self.compact)

    def key_of_delivery(self) -> Column:
        """Return the key of the sink entry that a delivery targets."""
        return F.col("uri")

    def compact(self) -> None:
        """Rewrite the table without obsolete rows."""
        self.table.compact()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the sink's current contents."""

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return one row per ``entry``, with its ``size`` in a sink-specific unit."""


class TableSink(StoredSink):
    """A sink with one row per key. The last delivery for a key wins, or the first with ``CollapseMode.FIRST``."""

    collapse = CollapseMode.LAST

    key = "id"
    """The name of the key column."""

    columns: str
    """The schema of the columns that ``update`` and ``remove`` populate."""

    def __init__(self, output: Location, name: str, initial: DataFrame | None = None):
        super().__init__(output, name, initial)
        self.table = KeyedTable(
            self.table_folder(),
            f"{self.key} string, {self.columns}, deleted boolean, {ORIGIN_SCHEMA}",
            key=[self.key],
            order="position",
            first_wins=self.collapse == CollapseMode.FIRST,
        )

    def table_folder(self) -> Location:
        return self.folder

    def size_of_row(self) -> Column:
        return F.lit(0)

    def update(self, updates: DataFrame, with_content: ContentJoiner) -> DataFrame:
        """Return the updates with the sink's ``columns`` added."""
        return with_content(updates)

    def remove(self, removals: DataFrame) -> DataFrame:
        """Return the removals as ``deleted`` tombstones, or with replacement values for the sink's ``columns``."""
        return removals.withColumn("deleted", F.lit(True))

    def apply(self, batch: SinkBatch) -> DataFrame | None:
        # Deduplicate by key first, so content is fetched only for the deliveries that are kept.
        self.table.append(
            self._rows_for(self.table.winners(self._keyed(batch), whole=True), batch),
            batch.name,
        )
        return None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        return (
            self.table.current(keys)
            .filter(~F.col("deleted").eqNullSafe(True))
            .drop("deleted")
        )

    def sizes(self) -> DataFrame:
        return self.read().select(
            F.col(self.key).alias("entry"),
            self.size_of_row().cast("bigint").alias("size"),
        )

    def _keyed(self, batch: SinkBatch) -> DataFrame:
        return batch.deliveries.withColumn(self.key, self.key_of_delivery())

    def _rows_for(self, deliveries: DataFrame, batch: SinkBatch) -> DataFrame:
        updates = self.update(deliveries.filter(is_update()), batch.with_content)
        return stacked(updates, self.remove(deliveries.filter(~is_update())))


class FallibleSink(TableSink):
    """A table sink whose ``update`` or ``remove`` can fail individual deliveries by setting a ``reason``.

    Every delivery is passed to one of them exactly once. A failed delivery is logged but not written, so the previous
    value for its key is retained.
    """

    collapse = CollapseMode.ALL

    def apply(self, batch: SinkBatch) -> DataFrame | None:
        deliveries = self._keyed(batch).withColumn("reason", F.lit(None).cast("string"))
        results = batch.scratch.store(self._rows_for(deliveries, batch))
        self.table.append(
            self.table.winners(results.filter(F.col("reason").isNull())), batch.name
        )
        return results.filter(F.col("reason").isNotNull())
