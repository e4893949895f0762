"""Index sinks for documents built from named fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.fields import FIELDS_TYPE, value_count, with_id_field
from graphwake.operators.dispatch import CollapseMode, ContentRequirement
from graphwake.operators.frames import stacked
from graphwake.operators.intake import is_update
from graphwake.operators.joins import with_match_flag
from graphwake.operators.picks import last_per_key
from graphwake.sinks.base import SinkBatch, TableSink, ContentJoiner
from graphwake.storage.folders import Location
from graphwake.storage.journal import INITIAL, Journal

# All values in a search document are weighted equally.
BOOST = 1.0


class SearchIndex(TableSink):
    """Stores search documents keyed by URI. An update replaces the whole document and a removal deletes it.

    A resource that is no longer marked indexable keeps its stale document, unless ``unindexes`` is set.
    """

    content_type = ContentRequirement.NAMED_FIELDS
    columns = f"fields {FIELDS_TYPE}, indexed_ts timestamp"

    def __init__(
        self,
        output: Location,
        name: str = "search",
        initial: DataFrame | None = None,
        unindexes: bool = False,
    ):
        super().__init__(output, name, initial)
        self.unindexes = unindexes

    def update(self, updates: DataFrame, with_content: ContentJoiner) -> DataFrame:
        document = with_id_field(F.col("fields"), F.col("uri"))
        return with_content(updates).withColumns(
            {"fields": document, "indexed_ts": F.col("arrived_ts")}
        )

    def remove(self, removals: DataFrame) -> DataFrame:
        return super().remove(removals).withColumn("indexed_ts", F.col("arrived_ts"))

    def size_of_row(self) -> Column:
        return value_count(F.col("fields"))


class LoggedSearchIndex(SearchIndex):
    """A search index that keeps a changelog of every delivery and its document, for consumers to replay."""

    collapse = CollapseMode.ALL

    def __init__(self, output: Location, name: str, initial: DataFrame | None = None):
        super().__init__(output, name, initial)
        self.table = Journal(self.table.folder, self.table.schema, lookup_key=self.key)

    def apply(self, batch: SinkBatch) -> None:
        self.table.append(self._rows_for(self._keyed(batch), batch), batch.name)

    def read(self) -> DataFrame:
        return (
            last_per_key(self.table.read(), [self.key], "position")
            .filter(F.col("deleted").isNull())
            .drop("deleted")
        )

    def entries(self) -> DataFrame:
        """Return the changelog entries, excluding the initial documents."""
        return self.table.read().filter(F.col("action").isNotNull())

    def compact_through(self, seq: int) -> None:
        """Atomically compact the changelog up to and including ``seq``, keeping only the entries needed for replay.

        The latest entry per document is kept, unless it is a tombstone for a document not in the initial content.
        """
        rows = self.table.read()
        is_compactable = F.coalesce(F.col("seq") <= seq, F.lit(False))
        latest_entries = last_per_key(rows.filter(is_compactable), ["id"], "position")
        flagged = with_match_flag(
            latest_entries, rows.filter(F.col("action").isNull()), "id", "was_initial"
        )
        self.table.replace(
            stacked(
                rows.filter(~is_compactable),
                flagged.filter(is_update() | F.col("was_initial")),
            )
        )


class DocumentIndex(TableSink):
    """Stores each resource's named fields unchanged, keyed by URI, in a named index with a single document type."""

    content_type = ContentRequirement.NAMED_FIELDS
    columns = f"fields {FIELDS_TYPE}"

    def __init__(
        self,
        output: Location,
        name: str = "documents",
        index_name: str = "resources",
        index_type: str = "resource",
    ):
        if not (index_name.isidentifier() and index_type.isidentifier()):
            raise ValueError(
                "An index's name and type may hold only letters, digits and '_'."
            )
        self.index_name = index_name
        self.index_type = index_type
        super().__init__(output, name)

    def table_folder(self) -> Location:
        return self.folder / self.index_name / self.index_type

    def create(self) -> None:
        if not self.table.exists():
            self.table.append(self.table.no_rows(), INITIAL)

    def read(self) -> DataFrame:
        index_columns = (
            F.lit(self.index_name).alias("index_name"),
            F.lit(self.index_type).alias("index_type"),
        )
        return super().read().select(*index_columns, "*")

    def size_of_row(self) -> Column:
        return value_count(F.col("fields"))
