"""Incrementally maintained reachability: which resources a full reindex from the repository roots would visit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators import resources
from graphwake.operators.audits import memberships
from graphwake.operators.frames import stacked
from graphwake.operators.joins import semi_join, skew_join
from graphwake.operators.traversal import LinkGraph
from graphwake.storage.folders import Location
from graphwake.storage.graphs import GraphTable
from graphwake.storage.journal import SNAPSHOT, KeyedDerivedTable
from graphwake.storage.scratch import Scratch
from graphwake.vocabulary import Vocabulary

KEPT = "kept"

_REACHABILITY_COLUMNS = ("root", "depth", "indexable")


class ReachabilityStore:
    """Stores each resource's nearest ``root`` and ``depth``, along with the containment links they are derived from.

    A refresh uses the delete-and-rederive (DRed) algorithm (Gupta, Mumick and Subrahmanian, 1993). It filters the
    merged graphs down to the changes that can affect reachability: a removed link on a shortest path, a new link that
    shortens a path, or an added or removed root or graph. Only the resources at or below those changes are invalidated,
    then recomputed from their incoming paths. A disconnected cycle therefore can't keep itself reachable, and adding a
    child to a container writes only two rows.

    Links and resources share one table, and each refresh is a single commit whose name records how much of ``graphs``
    has been processed, so an interruption loses no data.
    """

    def __init__(self, output: Location, graphs: GraphTable, vocabulary: Vocabulary):
        self.graphs = graphs
        self.vocabulary = vocabulary
        resource_schema = "root string, depth int, indexable boolean, change string"
        schema = f"uri string, is_link boolean, child string, {resource_schema}, deleted boolean"
        self.table = KeyedDerivedTable(
            output / "reachability", schema, ["uri", "is_link", "child"], graphs
        )

    def read(self) -> DataFrame:
        """Return each ``uri`` with its ``root``, ``depth`` and a ``missed`` flag (indexable but unreachable)."""
        return self._places().select(
            "uri", "root", "depth", _is_indexable_but_unreachable()
        )

    def report(self) -> DataFrame:
        """Like ``read``, but add each resource's ``change`` in the last refresh and include the ones it deleted."""
        is_recent = (F.col("serial") == self.table.next_serial() - 1) & F.col(
            "change"
        ).isNotNull()
        rows = self.table.current().filter(
            ~F.col("is_link") & (is_recent | ~F.col("deleted"))
        )
        change = F.when(is_recent, F.col("change")).otherwise(KEPT)
        return rows.select(
            "uri",
            change.alias("change"),
            "root",
            "depth",
            _is_indexable_but_unreachable(),
        )

    def refresh(self) -> None:
        """Sync the table with the current graphs, writing only the rows that changed."""
        if not self.table.is_behind():
            return
        with Scratch(self.table.spark) as scratch:
            rows = (
                self._changes(scratch)
                if self.table.exists()
                else self._derived_whole(scratch)
            )
            self.table.tidy()
            self.table.advance(rows.fillna({"child": ""}))

    def _places(self, uris: DataFrame | None = None) -> DataFrame:
        return (
            self.table.current(uris)
            .filter("NOT is_link AND NOT deleted")
            .select("uri", *_REACHABILITY_COLUMNS)
        )

    def _links(self, sources: DataFrame | None = None) -> DataFrame:
        return (
            self.table.current(sources)
            .filter("is_link AND NOT deleted")
            .selectExpr("uri AS src", "child AS dst")
        )

    def _marks(self, triples: DataFrame) -> DataFrame:
        return triples.groupBy(F.col("doc_uri").alias("uri")).agg(
            F.bool_or(resources.marks_root(self.vocabulary)).alias("is_root"),
            F.bool_or(resources.marks_indexable(self.vocabulary)).alias("indexable"),
        )

    def _derived_whole(self, scratch: Scratch) -> DataFrame:
        triples = self.graphs.current()
        flags = scratch.store(self._marks(triples))
        graph = LinkGraph(
            resources.get_containment_links(triples, self.vocabulary), scratch
        )
        nodes = _with_root_and_depth(
            flags,
            graph.nearest_origin(flags.filter("is_root").selectExpr("uri AS origin")),
        )
        rows = stacked(
            nodes.withColumn("is_link", F.lit(False)), _to_link_rows(graph.links)
        )
        return rows.withColumn("deleted", F.lit(False))

    def _changes(self, scratch: Scratch) -> DataFrame:
        last_serial = self.table.mark()
        merged = self.graphs.read_after(last_serial).selectExpr("doc_uri AS uri")
        # A rewritten table no longer records which graphs were deleted, so recheck every known resource.
        if any(
            part.batch == SNAPSHOT and part.serial > last_serial
            for part in self.graphs.parts()
        ):
            merged = merged.union(self._places().select("uri"))
        merged = scratch.store(merged.distinct())
        triples = self.graphs.current(merged)
        flags = scratch.store(merged.join(self._marks(triples), "uri", "left"))
        new_links = resources.get_containment_links(triples, self.vocabulary).filter(
            "src != dst"
        )
        link_diff = scratch.store(
            memberships(["src", "dst"], old=self._links(merged), new=new_links).filter(
                "old != new"
            )
        )

        unchanged_links = self._links().join(
            link_diff.filter("old"), ["src", "dst"], "left_anti"
        )
        links = unchanged_links.union(link_diff.filter("new").select("src", "dst"))
        affected = scratch.store(self._in_doubt(flags, link_diff, links, scratch))
        candidate_uris = scratch.store(merged.union(affected).distinct())
        before = self._places(candidate_uris)

        unmerged = before.join(merged, "uri", "left_anti").selectExpr(
            "uri", "depth <=> 0 AS is_root", "indexable"
        )
        flags = scratch.store(flags.dropna(subset="indexable").union(unmerged))
        unaffected = before.join(affected, "uri", "left_anti").selectExpr(
            "root AS origin", "uri AS node", "depth"
        )
        after = _with_root_and_depth(
            flags, stacked(unaffected, self._rederived(affected, flags, links, scratch))
        )
        return stacked(
            _differences(before, after),
            _to_link_rows(link_diff.withColumn("deleted", F.col("old"))),
        )

    def _in_doubt(
        self, flags: DataFrame, link_diff: DataFrame, links: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return each ``uri`` at or below a change that can affect reachability. Links into roots aren't traversed."""
        path = F.when(F.col("depth").isNotNull(), F.struct("depth", "root"))
        endpoints = scratch.store(
            stacked(flags, link_diff.selectExpr("dst AS uri")).select("uri").distinct()
        )
        stored_paths = scratch.store(
            self._places(endpoints).select("uri", "depth", path.alias("route"))
        )
        joined = skew_join(
            link_diff, stored_paths.selectExpr("uri AS src", "route AS above"), "src"
        )
        joined = skew_join(
            joined.dropna(subset="above"),
            stored_paths.selectExpr("uri AS dst", "route"),
            "dst",
            "left",
        )
        path_via_link = F.col("above").withField("depth", F.col("above.depth") + 1)
        path = F.col("route")
        affects_path = F.when(F.col("old"), path_via_link == path).otherwise(
            path.isNull() | (path_via_link < path)
        )

        was_root = stored_paths.select(
            "uri", F.col("depth").eqNullSafe(0).alias("was_root")
        )
        flag_changes = flags.join(was_root, "uri", "left").filter(
            "NOT is_root <=> was_root"
        )
        seeds = scratch.store(
            joined.filter(affects_path)
            .select("dst")
            .union(flag_changes.select("uri"))
            .toDF("origin")
        )
        roots = scratch.store(
            self._places().filter("depth = 0").selectExpr("uri AS dst")
        )
        descendant_graph = LinkGraph(
            links.join(roots, "dst", "left_anti"), scratch, are_stored=True
        )
        return descendant_graph.nearest_origin(seeds).selectExpr("node AS uri")

    def _rederived(
        self, affected: DataFrame, flags: DataFrame, links: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Recompute shortest paths to the affected resources, from affected roots and links from unaffected parents."""
        inbound = scratch.store(semi_join(links, affected.toDF("dst"), "dst"))
        boundary_uris = scratch.store(
            inbound.selectExpr("src AS uri")
            .distinct()
            .join(affected, "uri", "left_anti")
        )
        parents = (
            self._places(boundary_uris)
            .dropna(subset="root")
            .selectExpr("uri AS src", "root", "depth")
        )
        frontier = skew_join(inbound, parents, "src").selectExpr(
            "root AS origin", "dst AS node", "depth + 1 AS depth"
        )
        roots = (
            flags.filter("is_root")
            .join(affected, "uri")
            .selectExpr("uri AS origin", "uri AS node", "0 AS depth")
        )
        return LinkGraph(inbound, scratch, are_stored=True).nearest_through(
            scratch.store(frontier.union(roots))
        )


def _is_indexable_but_unreachable() -> Column:
    return (F.col("indexable") & F.col("root").isNull()).alias("missed")


def _with_root_and_depth(flags: DataFrame, reached: DataFrame) -> DataFrame:
    return flags.join(
        reached.selectExpr("node AS uri", "origin AS root", "depth"), "uri", "left"
    )


def _to_link_rows(links: DataFrame) -> DataFrame:
    return links.withColumnsRenamed({"src": "uri", "dst": "child"}).withColumn(
        "is_link", F.lit(True)
    )


def _differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a row for each resource whose reachability columns changed, with the type of ``change``."""
    old, new = F.col("old"), F.col("new")
    joined = before.select("uri", F.struct(*_REACHABILITY_COLUMNS).alias("old"))
    joined = joined.join(
        after.select("uri", F.struct(*_REACHABILITY_COLUMNS).alias("new")),
        "uri",
        "full",
    )
    change = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old["root"].isNotNull() & new["root"].isNull(), "cut_off")
        .when(old["root"].isNull() & new["root"].isNotNull(), "attached")
        .when((old["root"] != new["root"]) | (old["depth"] != new["depth"]), "moved")
        .otherwise(KEPT)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "uri",
        F.lit(False).alias("is_link"),
        "new.*",
        change.alias("change"),
        new.isNull().alias("deleted"),
    )
