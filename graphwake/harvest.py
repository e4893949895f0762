"""Lookups on the current repository state, as written to the input tables by a harvester."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.containment import Containment
from graphwake.functions.fields import with_id_field
from graphwake.operators import resources
from graphwake.operators.dispatch import ContentRequirement
from graphwake.operators.frames import stacked
from graphwake.operators.joins import semi_join, prune_to_batch_keys, skew_join
from graphwake.operators.lots import prefilter_by_keys
from graphwake.operators.steps import build_parent_chains, changes_to_steps
from graphwake.operators.traversal import LinkGraph
from graphwake.parallel import run_concurrently
from graphwake.sources.fetches import validate_exports
from graphwake.sources.tables import SCHEMAS, Tables
from graphwake.sources.transforms import OK, parse_latest_responses
from graphwake.storage.buckets import few_keys
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal
from graphwake.storage.mirror import BucketedMirror
from graphwake.storage.scratch import Scratch

# Reasons a resource can have no named fields, in addition to the transform response verdicts.
NO_KEY = "no_transform_key"
NEVER_FETCHED = "never_fetched"

# Source tables required by each content type, in addition to the triples table.
CONTENT_TABLES = {
    ContentRequirement.NAMED_FIELDS: ("link_headers", "transform_results"),
    ContentRequirement.EXPORT: ("export_documents",),
}

# Cached lookups that depend on each source table.
_DEPENDENT_LOOKUPS = {
    "triples": (
        "triples",
        "summaries",
        "marks",
        "profiles",
        "chains",
        "containment",
        "addresses",
        "fields",
    ),
    "link_headers": ("profiles", "addresses", "fields"),
    "transform_results": ("fields",),
    "export_documents": ("exported",),
}


def resource_fields(tables: Tables, triples: DataFrame | None = None) -> DataFrame:
    """Return one row per resource with a transform key: ``uri``, ``transform_key``, ``verdict``, ``fields``.

    ``fields`` is null unless the verdict on the latest transform response is 'ok'. Pass ``triples`` to reuse
    a DataFrame that has already been read.
    """
    triples = tables.read("triples") if triples is None else triples
    transform_keys = resources.get_transforms_with_key(
        triples, tables.read("link_headers"), tables.vocabulary
    )
    responses = parse_latest_responses(tables.read("transform_results")).select(
        F.col("uri").alias("source_uri"), "transform_key", "verdict", "fields"
    )
    verdict = F.coalesce("verdict", F.lit(NEVER_FETCHED))
    joined = skew_join(
        transform_keys, responses, ["source_uri", "transform_key"], "left"
    )
    return joined.select("uri", "transform_key", verdict.alias("verdict"), "fields")


def expected_documents(tables: Tables) -> DataFrame:
    """Return one row per resource: ``id``, ``indexable``, the transform's ``verdict``, and ``fields``.

    ``fields`` is the resource's search document, or null if it isn't indexable or has no named fields.
    """
    flags = resources.aggregate_resource_flags(
        tables.read("triples"), tables.vocabulary
    )
    document = F.when(F.col("indexable"), with_id_field(F.col("fields"), F.col("uri")))
    return flags.join(resource_fields(tables), "uri", "left").select(
        F.col("uri").alias("id"),
        "indexable",
        F.coalesce("verdict", F.lit(NO_KEY)).alias("verdict"),
        document.alias("fields"),
    )


class Harvest:
    """Cached lookups on the harvested tables, used to route steps and fetch their content.

    Each lookup table is materialized on first use, so all sinks join against one narrow row per resource
    instead of rescanning the graphs. Exiting the ``with`` block releases the lookups.
    """

    def __init__(self, tables: Tables):
        self.tables = tables
        self.vocabulary = tables.vocabulary
        self._scratches: dict[str, Scratch] = defaultdict(
            partial(Scratch, tables.spark)
        )
        self._containment: Containment | None = None

    def forget(self, tables: Collection[str] = tuple(_DEPENDENT_LOOKUPS)) -> None:
        """Invalidate the lookups that depend on ``tables``. DataFrames built on those lookups become unreadable."""
        for lookup in {
            lookup for name in tables for lookup in _DEPENDENT_LOOKUPS[name]
        }:
            vars(self).pop(lookup, None)
            if lookup in self._scratches:
                self._scratches.pop(lookup).release()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()

    def release(self) -> None:
        """Release all lookups, including the containment links that ``forget`` retains across graph updates."""
        self.forget()
        if self._containment:
            self._containment.release()

    def read_graphs(self) -> DataFrame:
        """Return the source triples. Call before building lookups concurrently so they are materialized only once."""
        return self.triples

    def prepare(self, content_types: Collection[str]) -> None:
        """Concurrently build only the lookups required by sinks of the given content types."""
        self.read_graphs()
        tasks = [lambda: self.marks] if content_types else []
        if ContentRequirement.NAMED_FIELDS in content_types:
            tasks.append(lambda: self.fields)
        if ContentRequirement.EXPORT in content_types:
            tasks.append(lambda: self.exported)
        run_concurrently(self.tables.spark, *tasks)

    @cached_property
    def triples(self) -> DataFrame:
        return self.tables.for_many_reads("triples", self._scratches["triples"])

    @cached_property
    def summaries(self) -> DataFrame:
        """The ``indexable`` flag and triple ``count`` (including duplicates) for each ``uri``."""
        flags = resources.aggregate_resource_flags(
            self.triples, self.vocabulary, F.count("*").alias("count")
        )
        return self._scratches["summaries"].store(
            flags.select("uri", "indexable", "count")
        )

    @cached_property
    def marks(self) -> DataFrame:
        return self.summaries.select("uri", "indexable")

    @property
    def graph_sizes(self) -> DataFrame:
        return self.summaries.select("uri", "count")

    @cached_property
    def profiles(self) -> DataFrame:
        keys = resources.get_transforms_with_key(
            self.triples, self.tables.read("link_headers"), self.vocabulary
        )
        profiles = resources.build_resource_profiles(self.triples, self.vocabulary)
        return self._scratches["profiles"].store(
            profiles.join(keys.drop("source_uri"), "uri", "left")
        )

    @cached_property
    def chains(self) -> DataFrame:
        return build_parent_chains(
            self.triples, self.vocabulary, self._scratches["chains"]
        )

    @cached_property
    def containment(self) -> LinkGraph:
        self._containment = self._containment or Containment(self.tables)
        return self._containment.graph(self._scratches["containment"])

    @cached_property
    def addresses(self) -> DataFrame:
        """The ``source_uri`` and ``transform_key`` of each indexable ``uri`` that has a transform key."""
        keys = resources.get_transforms_with_key(
            self.triples, self.tables.read("link_headers"), self.vocabulary
        )
        indexable_uris = resources.get_indexable_uris(self.triples, self.vocabulary)
        return self._scratches["addresses"].store(keys.join(indexable_uris, "uri"))

    @cached_property
    def fields(self) -> DataFrame:
        return self._scratches["fields"].store(
            resource_fields(self.tables, self.triples)
        )

    @cached_property
    def exported(self) -> DataFrame:
        valid_exports = validate_exports(self.tables.read("export_documents")).filter(
            "usable"
        )
        return self._scratches["exported"].store(
            valid_exports.select("uri", F.col("usable").alias("has_export"))
        )

    def steps(self, changes: DataFrame) -> DataFrame:
        """Expand changes into steps, including cascaded parent updates."""
        return changes_to_steps(
            changes, prune_to_batch_keys(self.chains, changes, "uri")
        )

    def with_status(self, df: DataFrame, content_types: Collection[str]) -> DataFrame:
        """Add the status columns needed to route each row's ``uri`` to sinks of the given content types.

        ``indexable`` is null if there is no graph. ``has_fields`` is null if there is no transform key, and
        false if the transform failed. ``has_export`` is true or null.
        """
        lookups = [self.marks]
        if ContentRequirement.NAMED_FIELDS in content_types:
            lookups.append(
                self.fields.select("uri", (F.col("verdict") == OK).alias("has_fields"))
            )
        if ContentRequirement.EXPORT in content_types:
            lookups.append(self.exported)
        status = prune_to_batch_keys(stacked(*lookups), df, "uri")
        if len(lookups) > 1:
            status = status.groupBy("uri").agg(
                *(F.max(name).alias(name) for name in status.columns[1:])
            )
        return skew_join(df, status, "uri", "left")

    def with_content(self, content_type: str, df: DataFrame) -> DataFrame:
        """Join each row to the current content of its ``uri``, dropping rows without content.

        Named fields are added as ``fields`` and exports as ``content``. RDF yields one row per triple
        of the graph, so deduplicate the input by resource first.
        """
        if content_type == ContentRequirement.RDF:
            return resources.with_graphs(df, self.triples)
        if content_type == ContentRequirement.NAMED_FIELDS:
            fields = self.fields.filter(F.col("verdict") == OK).select("uri", "fields")
            return skew_join(df, prefilter_by_keys(fields, df, "uri"), "uri")
        if content_type == ContentRequirement.EXPORT:
            exports = validate_exports(
                prefilter_by_keys(self.tables.read("export_documents"), df, "uri")
            )
            return skew_join(
                df, exports.filter("usable").select("uri", "content"), "uri"
            )
        return df


@dataclass(frozen=True)
class _HarvestSubset(Tables):
    """The harvested tables filtered to the resources in ``keys``, read using bucket pruning."""

    copies: Mapping[str, Journal]
    keys: DataFrame

    def read(self, name: str) -> DataFrame:
        return self.copies[name].current(self.keys)

    def for_many_reads(self, name: str, scratch: Scratch) -> DataFrame:
        return self.read(name)


class BatchHarvest(Harvest):
    """A harvest that reads only the data each batch needs.

    Bulk batches read the source tables directly, and their lookups stay cached until a table they depend on changes.
    The graphs and ``other_tables`` are mirrored under ``folder`` only when a small batch runs against a harvest that
    spans several buckets; the batch then reads just its own buckets. If ``whole_graphs`` is false, only the triples
    needed for routing are mirrored. ``whole`` always covers all resources, as required for tree traversal.
    """

    def __init__(
        self,
        tables: Tables,
        folder: Location,
        other_tables: Collection[str],
        whole_graphs: bool,
    ):
        super().__init__(tables)
        self.source = tables
        self.whole = Harvest(tables)
        self._mirrors = {
            name: BucketedMirror(
                folder / name, tables.location(name), SCHEMAS[name], "uri"
            )
            for name in other_tables
        }
        make_mirror = partial(
            BucketedMirror,
            source=tables.location("triples"),
            schema=SCHEMAS["triples"],
            key="doc_uri",
        )
        if whole_graphs:
            self._mirrors["triples"] = make_mirror(folder / "triples")
        else:
            filter_triples = partial(
                resources.routing_triples, vocabulary=self.vocabulary
            )
            self._mirrors["triples"] = make_mirror(
                folder / "routing_triples",
                reduce=filter_triples,
                recipe=repr(self.vocabulary),
            )
        self._states: dict[str, tuple[str, int]] = {}
        self._keys = Scratch(tables.spark)

    def release(self) -> None:
        self._widen()
        super().release()
        self.whole.release()

    def synchronize(self) -> None:
        """Detect source tables that changed since the last call and invalidate their lookups."""
        states = run_concurrently(
            self.source.spark,
            *(partial(self._state_of, name) for name in self._mirrors),
        )
        previous_states, self._states = self._states, dict(zip(self._mirrors, states))
        changed_tables = [
            name
            for name, state in self._states.items()
            if state != previous_states.get(name)
        ]
        self.forget(changed_tables)
        self.whole.forget(changed_tables)

    def streams(self) -> list[DataFrame]:
        """Return a streaming DataFrame for each table that the harvester appends files to."""
        return [self.source.stream(name) for name in sorted(self._mirrors)]

    def serials(self) -> dict[str, int]:
        """Return the serial number of each table's latest part, keyed by folder name."""
        return {
            table.folder.name: table.next_serial() - 1
            for table in self._copies().values()
        }

    def touched_after(self, serials: Mapping[str, int]) -> DataFrame:
        """Return the ``uri`` of every resource with data harvested since the ``serials`` checkpoint."""
        keyed_tables = self._copies()
        updated_uris = {
            name: table.read_after(serials.get(table.folder.name, 0)).select(
                F.col(table.lookup_key).alias("uri")
            )
            for name, table in keyed_tables.items()
        }
        if "transform_results" not in updated_uris:
            return stacked(*updated_uris.values())
        description_links = resources.get_description_links(
            keyed_tables["link_headers"].current()
        )
        matched_links = semi_join(
            description_links,
            updated_uris["transform_results"].toDF("described_by"),
            "described_by",
        )
        return stacked(*updated_uris.values(), matched_links.select("uri"))

    def focus(self, df: DataFrame) -> None:
        """Scope subsequent lookups to cover at least the ``uri`` values in ``df`` and the parents they cascade to."""
        self._widen()
        get_keys_if_small = partial(
            few_keys,
            table_bytes=max(size for _, size in self._states.values()),
            scratch=self._keys,
        )
        if (keys := get_keys_if_small(df.select("uri"))) is None:
            return
        keyed_tables = self._copies()
        while keys is not None:
            subset = _HarvestSubset(
                self.source.spark, self.source.folder, keyed_tables, keys
            )
            missing_keys = (
                self._further_uris(subset).toDF("key").join(keys, "key", "left_anti")
            )
            if missing_keys.isEmpty():
                self.forget()
                self.tables = subset
                return
            keys = get_keys_if_small(keys.union(missing_keys))

    def _widen(self) -> None:
        """Reset the lookup scope to all resources."""
        if self.tables is not self.source:
            self.forget()
            self.tables = self.source
        self._keys.release()

    def _state_of(self, name: str) -> tuple[str, int]:
        """Return a table's version identifier and size in bytes."""
        if managed_table := self.source.kept(name):
            return f"part {managed_table.next_serial()}", managed_table.size()
        return self._mirrors[name].source_state()

    def _copies(self) -> dict[str, Journal]:
        """Return each table in a form that supports key lookups. Library-managed tables need no mirror."""
        keyed_tables = {
            name: self.source.kept(name) or mirror
            for name, mirror in self._mirrors.items()
        }
        mirrored_names = [
            name
            for name, table in keyed_tables.items()
            if isinstance(table, BucketedMirror)
        ]
        run_concurrently(
            self.source.spark,
            *(
                partial(keyed_tables[name].refresh, self._states[name][0])
                for name in mirrored_names
            ),
        )
        return keyed_tables

    def _further_uris(self, subset: _HarvestSubset) -> DataFrame:
        """Return the parent and description URIs of the resources in ``subset``."""
        parents = resources.get_cascade_parents(
            subset.read("triples"), self.vocabulary
        ).select("parent")
        if "transform_results" not in subset.copies:
            return parents
        return parents.union(
            resources.get_description_links(subset.read("link_headers")).select(
                "described_by"
            )
        )
