"""A search index that uses an inverted index to answer queries without scanning its documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.functions.fields import get_first_value
from graphwake.operators.audits import memberships
from graphwake.operators.joins import skew_join
from graphwake.operators.postings import POSTING_COLUMNS, matches, build_postings
from graphwake.sinks.base import SinkBatch
from graphwake.sinks.search import SearchIndex
from graphwake.storage.folders import Location
from graphwake.storage.journal import KeyedDerivedTable, Part
from graphwake.storage.scratch import Scratch


class SearchableIndex(SearchIndex):
    """A search index with a persisted inverted index, ``postings``, that maps each field and value to its documents.

    The postings are maintained incrementally from the document table: each commit inserts and deletes the postings
    that changed, and its name records the last part processed. They therefore catch up after an interruption, or after
    a job writes documents without updating them.
    """

    def __init__(
        self, output: Location, name: str = "search", initial: DataFrame | None = None
    ):
        super().__init__(output, name, initial)
        schema = "value string, field string, id string, deleted boolean"
        self.postings = KeyedDerivedTable(
            output / "postings" / name, schema, POSTING_COLUMNS, self.table
        )

    def create(self) -> None:
        super().create()
        self.follow()

    def apply(self, batch: SinkBatch) -> None:
        super().apply(batch)
        self.follow()

    def tidy(self, force: bool = False) -> None:
        self.follow()
        super().tidy(force)
        if force and self.postings.exists():
            self.postings.compact()
        self.postings.tidy()
        # Compacting either table doesn't change any documents, so an empty commit is enough to catch up.
        if self.postings.is_behind():
            self.postings.advance(self.postings.no_rows())

    def follow(self) -> None:
        """Sync the postings with the document table."""
        if not self.postings.is_behind():
            return
        parts = self.table.parts()
        last_serial = self.postings.mark()
        processed_parts = [part for part in parts if part.serial <= last_serial]
        new_parts = parts[len(processed_parts) :]
        with Scratch(self.table.spark) as scratch:
            if not self.postings.exists():
                changes = build_postings(self.read()).withColumn("old", F.lit(False))
            elif not processed_parts or any(part.is_rewrite for part in new_parts):
                changes = _differences(
                    self.postings.current().filter("NOT deleted"),
                    build_postings(self.read()),
                )
            else:
                ids = scratch.store(self.table.scan(new_parts).select("id").distinct())
                changes = _differences(
                    self._postings_in(processed_parts, ids),
                    self._postings_in(parts, ids),
                )
            self.postings.advance(changes.withColumnRenamed("old", "deleted"))

    def search(self, conditions: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the ``id`` and ``title`` of each match for conditions of ``search_name``, ``field`` and ``value``.

        A document must match every condition of a search exactly. Duplicate conditions count once.
        """
        if self.postings.is_behind():
            raise RuntimeError(
                f"The postings of {self.name} are behind its documents; run its indexer first."
            )
        conditions = scratch.store(
            conditions.select("search_name", "field", "value").dropna(
                subset="search_name"
            )
        )
        postings = self.postings.current(
            self.postings.few_keys(conditions.select("value"), scratch)
        )
        hits = scratch.store(
            matches(conditions, postings.filter("NOT deleted"), scratch)
        )
        documents = self.read(self.table.few_keys(hits.select("id"), scratch))
        titles = documents.select(
            "id", get_first_value(F.col("fields"), "title").alias("title")
        )
        return skew_join(hits, titles, "id").select("search_name", "id", "title")

    def _postings_in(self, parts: Sequence[Part], ids: DataFrame) -> DataFrame:
        documents = self.table.winners(self.table.scan(parts, ids))
        return build_postings(documents.filter(~F.col("deleted").eqNullSafe(True)))


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    return memberships(POSTING_COLUMNS, old=old, new=new).filter("old != new")
