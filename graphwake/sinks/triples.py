"""Triple store sink backed by an append-only log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA, URI
from graphwake.functions.uris import uri_prefixes
from graphwake.operators.dispatch import ContentRequirement
from graphwake.operators.frames import stacked
from graphwake.operators.intake import REMOVE, UPDATE, is_removal, is_update
from graphwake.operators.joins import semi_join, split_by_key_bitmap, skew_join
from graphwake.operators.lots import SALT, salted_join
from graphwake.operators.picks import last_per_key
from graphwake.operators.resources import (
    compute_digests_for_uris,
    compute_graph_digests,
)
from graphwake.operators.steps import POSITION_TYPE, position_after
from graphwake.operators.sweeps import (
    INITIAL_GRAPH,
    build_graph_name,
    find_last_sweeps,
    is_child_link,
    extract_graph_number,
    get_relevant_removals,
    extract_graph_uri,
)
from graphwake.operators.versions import blocks_containing, blocks_covering_range
from graphwake.parallel import run_concurrently
from graphwake.sinks.base import SinkBatch, StoredSink, ContentJoiner
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal, Part
from graphwake.storage.scratch import Scratch

_INSERT = "insert"
_STORED = "stored"
_SUBJECT = "subject"
_SWEEP = "sweep"

# Batch name suffix for the second commit, which holds the sweeps (cascading deletes).
_SWEEPS_SUFFIX = "-sweeps"


class _TripleLog(Journal):
    """Log that treats a bulk batch and its small sweep commit as one batch, so the sweeps don't trigger a rewrite."""

    def _last_batch(self, parts: Sequence[Part]) -> Sequence[Part]:
        return [
            part
            for part in parts[-2:]
            if parts[-1].batch in (part.batch, part.batch + _SWEEPS_SUFFIX)
        ]


class TripleStore(StoredSink):
    """A set of triples whose final state is equivalent to applying the steps sequentially.

    An update deletes the triples whose subject is the resource and inserts the resource's whole graph.
    A removal also deletes them, and cascades to the children below the resource that it links to at that time.

    Batches are append-only and write only the diff against a graph's previous version. Updating an unchanged
    container therefore writes one row, and adding a child writes three. The ``action`` column gives the row type:

    - 'insert': a triple introduced in version ``graph``. Every update that references this or a later version adds
      it, up to version ``until``, which is set by a second 'insert' row once the triple is dropped from the graph.
    - 'stored': records that ``graph`` is a version of resource ``s``, along with its ``digest``.
    - 'subject': records that the graph of ``s`` also has subject ``o``, so its triples can be found without a scan.
    - 'update' or 'remove': a step, which deletes everything previously added for subject ``s``.
    - 'sweep': a cascading delete of child ``s``, caused by the removal of its parent ``swept_by``. A late-arriving
      step can change the outcome, so the row with the highest ``serial`` takes precedence.
    """

    content_type = ContentRequirement.RDF

    def __init__(
        self, output: Location, name: str = "triples", initial: DataFrame | None = None
    ):
        super().__init__(output, name, initial)
        version_schema = "graph string, until bigint, digest bigint"
        metadata_schema = f"position {POSITION_TYPE}, {version_schema}, swept_by string, serial bigint"
        self.table = _TripleLog(
            self.folder,
            f"action string, {TRIPLE_SCHEMA}, {metadata_schema}",
            lookup_key="s",
        )
        # Marker folder: no graph has a second version until it exists.
        self._revised = self.folder / "revised"

    def imported(self, initial: DataFrame) -> DataFrame:
        return initial.withColumns(
            {"action": F.lit(_INSERT), "graph": F.lit(INITIAL_GRAPH)}
        )

    def apply(self, batch: SinkBatch) -> None:
        """Commit the steps and their new graphs, then derive the sweeps from the table and commit those."""
        affected = batch.deliveries.groupBy("uri", "action").agg(
            F.min("position.tick").alias("first_tick")
        )
        affected = batch.scratch.store(affected)
        commit = partial(
            self._commit, batch, affected.filter(is_update()).select("uri")
        )
        _, parents = run_concurrently(
            self.table.spark,
            commit,
            partial(self._removed_parents, affected, batch.scratch),
        )
        if parents is not None:
            self.table.append(
                self._sweeps_by(parents, batch.scratch), batch.name + _SWEEPS_SUFFIX
            )

    def refresh(self, resources: DataFrame, with_content: ContentJoiner) -> None:
        """Update every ``uri`` at the same position, so that all deletes precede all inserts."""
        updates = resources.withColumns(
            {"action": F.lit(UPDATE), "position": position_after(self.table.read())}
        )
        with Scratch(self.table.spark) as scratch:
            batch = SinkBatch(
                f"refresh-{self.table.next_serial()}", updates, with_content, scratch
            )
            self._commit(batch, updates.select("uri").distinct())

    def purge(self, subjects: DataFrame) -> None:
        """Rewrite the store without the triples of the URIs in column ``s`` of ``subjects``."""
        purge_keys = subjects.select("s").distinct().withColumn("is_named", F.lit(True))
        is_retained = F.col("is_named").isNull() | ~F.col("s_kind").eqNullSafe(URI)
        # Any graph may lose triples, which invalidates all digests.
        candidates, unaffected = split_by_key_bitmap(
            self.table.read().drop("digest"), purge_keys, "s"
        )
        self.table.replace(
            stacked(
                salted_join(candidates, purge_keys, "s", "left").filter(is_retained),
                unaffected,
            )
        )

    def read(self, subjects: DataFrame | None = None) -> DataFrame:
        """Return all triples, or only those whose subject is in ``subjects``, which has the single column ``s``."""
        parts = self.table.parts()
        log = self.table.scan(parts)
        subject_log = self.table.scan(parts, subjects)
        inserts = self._with_last_changes(
            subject_log,
            log,
            deletions=stacked(_get_steps(subject_log), _sweeps(subject_log)),
        )
        return (
            inserts.filter(_survives_deletion())
            .select(*TRIPLE_COLUMNS, SALT)
            .distinct()
            .drop(SALT)
        )

    def subjects_touched_after(self, serial: int) -> DataFrame:
        """Return each subject ``s`` that may have been changed by steps in the table parts after ``serial``."""
        recent = self.table.read_after(serial)
        subject_markers = _filter_by_action(
            self.table.read(keys=recent.filter(is_update()).select("s")), _SUBJECT
        )
        return recent.select("s").union(subject_markers.select("o")).distinct()

    def sizes(self) -> DataFrame:
        return (
            self.read()
            .groupBy(F.col("s").alias("entry"))
            .agg(F.count("*").alias("size"))
        )

    def compact(self) -> None:
        """Retain each resource's latest graph in full, plus the rows of earlier versions that can still affect results.

        These include swept triples and old child links, since a late-arriving step may undo or trigger a sweep.
        """
        log = self.table.read()
        retains_version = (
            _has_version(F.col("graph")) & F.col("until").isNull()
        ) | is_child_link()
        version_range = (
            F.when(retains_version, F.col(name)).alias(name)
            for name in ("graph", "until")
        )
        retained = (
            self._with_last_changes(log, log, deletions=_get_steps(log))
            .filter(retains_version | _survives_deletion())
            .groupBy("action", *TRIPLE_COLUMNS, *version_range)
            .agg(F.max("position").alias("position"))
        )
        subjects = (
            _filter_by_action(log, _SUBJECT).select("action", "s", "o").distinct()
        )
        self.table.replace(
            stacked(
                retained,
                _get_latest_versions(log),
                subjects,
                _get_steps(log),
                _sweeps(log),
            )
        )

    def _commit(self, batch: SinkBatch, updated_uris: DataFrame) -> None:
        """Append the batch's steps and the graph of each ``uri`` in ``updated_uris``, which must be deduplicated.

        A resource's first version is numbered 0. Later versions take the serial of the part that introduces them.
        """
        serial = self.table.next_serial()
        stored = _get_latest_versions(
            self.table.read(keys=self.table.few_keys(updated_uris, batch.scratch))
        )
        stored = stored.select(
            F.col("s").alias("uri"), F.struct("graph", "digest").alias("stored")
        )
        is_first = F.col("stored").isNull()
        is_new = ~F.col("digest").eqNullSafe(F.col("stored.digest"))
        new_graph = F.when(
            is_new,
            build_graph_name(F.col("uri"), F.when(is_first, 0).otherwise(serial)),
        )
        versions = _compute_batch_digests(updated_uris, batch).join(
            stored, "uri", "left"
        )
        versions = batch.scratch.store(
            versions.withColumn("graph", F.coalesce(new_graph, "stored.graph"))
        )

        inserts = batch.with_content(versions.filter(is_first).select("uri", "graph"))
        if not (
            revised_uris := versions.filter(is_new & ~is_first).select("uri")
        ).isEmpty():
            self._revised.make_folder()
            inserts = stacked(inserts, self._differences(revised_uris, serial, batch))
        steps = skew_join(
            batch.deliveries, versions.select("uri", "graph"), "uri", "left"
        )
        rows = stacked(
            steps.withColumn(
                "graph", F.when(is_update(), F.col("graph"))
            ).withColumnRenamed("uri", "s"),
            versions.filter(is_new).select(
                F.lit(_STORED).alias("action"),
                F.col("uri").alias("s"),
                "graph",
                "digest",
            ),
            _with_subject_markers(inserts),
        )
        self.table.append(rows, batch.name)

    def _differences(
        self, revised_uris: DataFrame, version: int, batch: SinkBatch
    ) -> DataFrame:
        """Return the triples added to or dropped from these graphs. Dropped ones have ``until`` set to ``version``."""
        other_subjects = _filter_by_action(
            self.table.read(keys=revised_uris), _SUBJECT
        ).select("o")
        pruned_log = self.table.read(
            keys=self.table.few_keys(revised_uris.union(other_subjects), batch.scratch)
        )
        versioned = pruned_log.filter(_has_version(F.col("graph"))).withColumn(
            "uri", extract_graph_uri(F.col("graph"))
        )
        existing = _get_version_ranges(
            semi_join(versioned, revised_uris, "uri"), "uri"
        ).filter(F.col("until").isNull())
        grouped = stacked(existing, batch.with_content(revised_uris)).groupBy(
            "uri", *TRIPLE_COLUMNS
        )
        compared = grouped.agg(
            F.max("graph").alias("came_with"),
            F.bool_or(F.col("graph").isNull()).alias("is_stated"),
        )
        graph = F.coalesce("came_with", build_graph_name(F.col("uri"), F.lit(version)))
        changed = compared.filter("came_with IS NULL OR NOT is_stated")
        return changed.withColumns(
            {"graph": graph, "until": F.when(~F.col("is_stated"), version)}
        )

    def _removed_parents(
        self, affected: DataFrame, scratch: Scratch
    ) -> DataFrame | None:
        """Return the relevant removed URIs, or None. A batch can only affect sweeps at or after its first step."""
        first_tick = affected.agg(F.min("first_tick")).first()[0]
        later_rows = (
            self.table.read()
            .filter(F.col("position.tick") >= F.lit(first_tick))
            .withColumnRenamed("s", "uri")
        )
        recent = (
            stacked(affected, later_rows)
            .filter(is_removal())
            .select("uri", F.lit(True).alias("is_recent"))
        )
        ancestors = self.table.few_keys(
            recent.select(F.explode(uri_prefixes(F.col("uri")))), scratch
        )
        older = _filter_by_action(self.table.read(keys=ancestors), REMOVE).select(
            F.col("s").alias("uri"), F.lit(False)
        )
        parents = scratch.store(get_relevant_removals(recent.union(older)))
        return None if parents.isEmpty() else parents

    def _sweeps_by(self, parents: DataFrame, scratch: Scratch) -> DataFrame:
        parent_log = self.table.read(
            keys=self.table.few_keys(parents.select("parent"), scratch)
        )
        levels = self._levels()
        all_steps, parent_steps = (
            _get_steps(log).withColumnRenamed("s", "uri")
            for log in (self.table.read(), parent_log)
        )
        links = _explode_version_blocks(
            parent_log.filter(is_child_link()), levels
        ).selectExpr("s parent", "o child", "block graph")
        sweeps = find_last_sweeps(
            parents,
            all_steps,
            links,
            scratch,
            parent_steps,
            partial(_blocks_for_version, levels=levels),
        )
        return skew_join(
            sweeps, parents.filter("is_recent"), "parent", "left_semi"
        ).select(
            F.lit(_SWEEP).alias("action"),
            F.col("child").alias("s"),
            F.col("parent").alias("swept_by"),
            F.lit(self.table.next_serial()).alias("serial"),
            "position",
        )

    def _with_last_changes(
        self, subject_log: DataFrame, log: DataFrame, deletions: DataFrame
    ) -> DataFrame:
        """Return the inserts in ``subject_log`` per block, with their last insert ``position`` and ``deleted_at``.

        The result is partitioned by salted subject, which is the only shuffle for most rows. Two cases skip the join
        on block: the initial content, which no update adds and which would all share one block, and, until any graph
        is revised, a subject's own graph, whose insert position follows from that subject's steps.
        """
        levels, graph = self._levels(), F.col("graph")
        is_own_graph = F.lit(levels == 0) & graph.eqNullSafe(
            build_graph_name(F.col("s"), F.lit(0))
        )
        needs_block_join = _has_version(graph) & ~is_own_graph
        updates = _filter_by_action(log, UPDATE)
        if levels:
            updates = updates.groupBy(graph).agg(F.max("position").alias("position"))
        updates = updates.withColumn(
            "block", F.explode(_blocks_for_version(graph, levels))
        )
        last_added = updates.groupBy("block").agg(F.max("position").alias("added_at"))
        block_inserts = skew_join(
            _explode_version_blocks(subject_log.filter(needs_block_join), levels),
            last_added,
            "block",
            "left",
        )
        inserts = stacked(
            block_inserts,
            _filter_by_action(subject_log, _INSERT).filter(~needs_block_join),
        )

        own_update_position = F.when(is_update() & is_own_graph, F.col("position"))
        last_changes = deletions.groupBy("s").agg(
            F.max("position").alias("deleted_at"),
            F.max(own_update_position).alias("updated_at"),
        )
        joined = salted_join(
            inserts,
            last_changes,
            "s",
            "left",
            by=TRIPLE_COLUMNS,
            sized_like=_filter_by_action(log, _INSERT),
        )
        return joined.withColumn(
            "position",
            F.coalesce(
                "added_at", F.when(is_own_graph, F.col("updated_at")), "position"
            ),
        )

    def _levels(self) -> int:
        """Return the number of block levels needed to cover all versions; see ``operators.versions``."""
        return self.table.next_serial().bit_length() if self._revised.exists() else 0


def _compute_batch_digests(updated_uris: DataFrame, batch: SinkBatch) -> DataFrame:
    if batch.graphs is None:
        return compute_graph_digests(batch.with_content(updated_uris), "uri")
    return compute_digests_for_uris(updated_uris, batch.graphs, batch.graph_sizes)


def _filter_by_action(log: DataFrame, *actions: str) -> DataFrame:
    return log.filter(F.col("action").isin(*actions))


def _get_steps(log: DataFrame) -> DataFrame:
    return _filter_by_action(log, UPDATE, REMOVE).select(
        "action", "s", "position", "graph"
    )


def _sweeps(log: DataFrame) -> DataFrame:
    sweep_rows = _filter_by_action(log, _SWEEP).select(
        "action", "s", "swept_by", "position", "serial"
    )
    return last_per_key(sweep_rows, ["action", "s", "swept_by"], "serial")


def _get_latest_versions(log: DataFrame) -> DataFrame:
    versions = _filter_by_action(log, _STORED).select(
        "action",
        "s",
        "graph",
        "digest",
        extract_graph_number(F.col("graph")).alias("number"),
    )
    return last_per_key(versions, ["action", "s"], "number")


def _has_version(graph: Column) -> Column:
    return graph.isNotNull() & (graph != INITIAL_GRAPH)


def _with_subject_markers(triples: DataFrame) -> DataFrame:
    """Return the triples as inserts, plus a 'subject' marker for each one whose subject isn't its graph's ``uri``."""
    uri = F.col("uri")
    is_insert = F.col("action") == _INSERT
    actions = F.when(F.col("s") == uri, F.lit([_INSERT])).otherwise(
        F.lit([_INSERT, _SUBJECT])
    )
    marker_columns = {"s": uri, "o": F.col("s")}
    columns = {
        name: F.when(is_insert, F.col(name)).otherwise(marker_columns.get(name))
        for name in triples.columns
    }
    return triples.withColumn("action", F.explode(actions)).withColumns(columns)


def _get_version_ranges(log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the inserts, giving each its end version ``until``."""
    inserts = _filter_by_action(log, _INSERT).groupBy(
        "action", *TRIPLE_COLUMNS, "graph", *columns
    )
    return inserts.agg(
        F.max("until").alias("until"), F.max("position").alias("position")
    )


def _explode_version_blocks(log: DataFrame, levels: int) -> DataFrame:
    """Explode each insert into one row per ``block`` of its version range."""
    graph = F.col("graph")
    if levels == 0:
        return _filter_by_action(log, _INSERT).withColumn("block", graph)
    blocks = blocks_covering_range(extract_graph_number(graph), F.col("until"), levels)
    return _get_version_ranges(log).withColumn(
        "block", F.explode(_block_graph_names(blocks, graph))
    )


def _blocks_for_version(graph: Column, levels: int) -> Column:
    """Return the blocks whose inserts are added by an update that references this version."""
    return (
        F.array(graph)
        if levels == 0
        else _block_graph_names(
            blocks_containing(extract_graph_number(graph), levels), graph
        )
    )


def _block_graph_names(blocks: Column, graph: Column) -> Column:
    names = F.transform(
        blocks, lambda block: build_graph_name(extract_graph_uri(graph), block)
    )
    return F.when(_has_version(graph), names).otherwise(F.array(graph))


def _survives_deletion() -> Column:
    """Check that an insert is still live. Ties survive, as an update deletes and then inserts at the same position."""
    return F.col("deleted_at").isNull() | (F.col("position") >= F.col("deleted_at"))
