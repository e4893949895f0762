"""Tables with group-level upserts, such as the graph table that incremental harvests are merged into."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from graphwake.operators.frames import is_broadcastable, stacked
from graphwake.operators.joins import (
    FORCED_BROADCAST_SHARE,
    split_by_key_bitmap,
    skew_join,
)
from graphwake.operators.lots import salted_distinct, salted_join
from graphwake.storage.folders import Location
from graphwake.storage.journal import INITIAL, SNAPSHOT, Journal
from graphwake.storage.scratch import Scratch

GRAPH_COLUMNS = ["doc_uri", *TRIPLE_COLUMNS]


class GroupTable(Journal):
    """A table in which all rows sharing a ``key`` form a group, of any size, that is replaced as a unit.

    A merge writes only the new groups and a tombstone for each old one: a row whose ``required`` column is
    null. Both are written in a single commit, so replacing a group is atomic.
    """

    def __init__(self, folder: Location, schema: str, key: str, required: str):
        super().__init__(folder, f"{schema}, serial bigint", lookup_key=key)
        self._is_mark = F.col(required).isNull()

    def merge(self, groups_df: DataFrame, tombstone_keys_df: DataFrame) -> None:
        """Delete the groups in ``tombstone_keys_df`` and insert ``groups_df``, whose keys must be among them."""
        serial = self.next_serial()
        changes_df = stacked(
            groups_df, tombstone_keys_df.select(self.lookup_key)
        ).withColumn("serial", F.lit(serial))
        self.append(changes_df, f"merge-{serial}")
        self.tidy()

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        live_df = self._not_voided(self.read(keys=keys).filter(~self._is_mark), keys)
        return live_df.select(self.schema.names[:-1])

    def for_many_reads(self, scratch: Scratch) -> DataFrame:
        """Return the current rows, materialized after a large merge so applying tombstones shuffles only once."""
        return (
            scratch.store(self.current()) if self._has_many_marks() else self.current()
        )

    def merged_after(self, serial: int) -> DataFrame | None:
        """Return the keys of the groups replaced or deleted after the part numbered ``serial``.

        All versions of these groups since then are still available through ``read``. Return None if that history is
        unavailable because the table was created or compacted later.
        """
        newer_parts = [part for part in self.parts() if part.serial > serial]
        if any(part.batch in (INITIAL, SNAPSHOT) for part in newer_parts):
            return None
        return (
            self.scan(newer_parts)
            .filter(self._is_mark & (F.col("serial") > serial))
            .select(self.lookup_key)
            .distinct()
        )

    def sizes(self, count_column: str) -> DataFrame:
        """Return the key of each current group, with its row count in ``count_column``."""
        counts_df = (
            self.read()
            .filter(~self._is_mark)
            .groupBy(self.lookup_key, "serial")
            .agg(F.count("*").alias(count_column))
        )
        return self._not_voided(counts_df, None).select(self.lookup_key, count_column)

    def _has_many_marks(self) -> bool:
        delta_parts = self.parts()[1:]
        return bool(delta_parts) and not is_broadcastable(
            self.scan(delta_parts)[[self.lookup_key]], FORCED_BROADCAST_SHARE
        )

    def _not_voided(self, df: DataFrame, keys: DataFrame | None) -> DataFrame:
        # Scan only the delta parts for tombstones, so Spark estimates a small size and avoids shuffling the data rows.
        if not (delta_parts := self.parts()[1:]):
            return df
        tombstones_df = self.scan(delta_parts, keys).filter(self._is_mark)
        valid_from_df = tombstones_df.groupBy(self.lookup_key).agg(
            F.max("serial").alias("valid_from")
        )
        if keys is None and self._has_many_marks():
            candidates_df, unaffected_df = split_by_key_bitmap(
                df, tombstones_df, self.lookup_key
            )
            joined_df = stacked(
                salted_join(candidates_df, valid_from_df, self.lookup_key, "left"),
                unaffected_df,
            )
        else:
            joined_df = skew_join(df, valid_from_df, self.lookup_key, "left")
        return joined_df.filter(F.zeroifnull("serial") >= F.zeroifnull("valid_from"))


class GraphTable(GroupTable):
    """A table holding the current graph of each ``doc_uri``."""

    def __init__(self, folder: Location):
        super().__init__(
            folder, f"doc_uri string, {TRIPLE_SCHEMA}", key="doc_uri", required="p"
        )

    def create(self, triples: DataFrame) -> None:
        """Initialize the table from the deduplicated ``triples`` if it does not exist yet."""
        if not self.exists():
            self.append(salted_distinct(triples, "doc_uri"), INITIAL)
