"""Compute which children a series of removals deletes from a triple store, without sequential replay.

Every step deletes its own URI from the store, and an update then inserts a graph. These effects don't
depend on the store's state, so they need no ordering. A *sweep* (cascading delete) does: a removal also
deletes the descendants it links to at that moment. The link must have been inserted with some graph, and
the parent must not have been deleted since, either by its own step or by an ancestor's sweep.

Sweeps are resolved per graph rather than per link, so the cost for a container with many children and
many removals is O(children + removals) rather than O(children * removals).
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import URI
from graphwake.functions.uris import uri_prefixes, is_descendant_of
from graphwake.operators.frames import stacked
from graphwake.operators.intake import is_removal, is_update
from graphwake.operators.joins import semi_join, skew_join
from graphwake.operators.ordered import (
    highest,
    lowest,
    with_running_aggregates,
    with_previous_event_time,
)
from graphwake.operators.steps import initial_position
from graphwake.parallel import run_concurrently
from graphwake.storage.scratch import Scratch

# Sentinel graph name for the store's initial contents.
INITIAL_GRAPH = ""

_ATTEMPT_KEY = ["parent", "graph", "position"]


def is_child_link() -> Column:
    """Return whether a triple's object is a URI that is a descendant of its subject."""
    return (F.col("o_kind") == URI) & is_descendant_of(F.col("o"), F.col("s"))


def build_graph_name(uri: Column, number: Column) -> Column:
    """Build the name of one version of a resource's graph, or of a fragment shared by several versions."""
    return F.concat(number.cast("string"), F.lit(" "), uri)


def extract_graph_uri(graph: Column) -> Column:
    return F.substr(graph, F.instr(graph, " ") + 1)


def extract_graph_number(graph: Column) -> Column:
    return F.substring_index(graph, " ", 1).try_cast("bigint")


def get_relevant_removals(removals: DataFrame) -> DataFrame:
    """Return, as ``parent``, each removed URI with an ``is_recent`` removal of itself or of a descendant.

    No other removal can affect what the recent removals sweep.
    """
    is_recent = F.col("is_recent")
    is_self = F.col("parent") == F.col("uri")
    candidate_uris = F.when(is_recent, uri_prefixes(F.col("uri"))).otherwise(
        F.array("uri")
    )
    return (
        removals.select("uri", is_recent, F.explode(candidate_uris).alias("parent"))
        .groupBy("parent")
        .agg(
            (F.bool_or(is_self) & F.bool_or(is_recent)).alias("is_involved"),
            F.bool_or(is_self & is_recent).alias("is_recent"),
        )
        .filter("is_involved")
        .drop("is_involved")
    )


def find_last_sweeps(
    parents: DataFrame,
    steps: DataFrame,
    links: DataFrame,
    scratch: Scratch,
    prefiltered_steps: DataFrame | None = None,
    get_fragments: Callable[[Column], Column] = F.array,
) -> DataFrame:
    """Return the ``position`` of the last sweep for each linked ``parent`` and ``child``, or null if there is none.

    ``parents`` comes from ``get_relevant_removals``. ``steps`` has ``uri``, ``action``, ``position`` and, for an
    update, the ``graph`` it inserts. ``links`` has ``parent``, ``child`` and the ``graph`` containing the link.
    If given, ``prefiltered_steps`` must include all steps of the parents, and ``steps`` is then rarely scanned.
    If links refer to graph fragments, ``get_fragments`` returns the fragments that make up a step's graph.
    """
    candidate_steps = (
        steps if prefiltered_steps is None else prefiltered_steps
    ).withColumnRenamed("uri", "parent")
    links, parent_steps = run_concurrently(
        scratch.spark,
        partial(
            scratch.store, skew_join(links, parents, "parent", "left_semi").distinct()
        ),
        partial(
            scratch.store, skew_join(candidate_steps, parents, "parent", "left_semi")
        ),
    )
    attempts = scratch.store(
        _find_sweep_attempts(
            semi_join(parent_steps, links, "parent"),
            steps,
            links,
            get_fragments,
            scratch,
        )
    )
    sweeps = _filter_effective_attempts(attempts, links, scratch)
    last_sweeps = sweeps.groupBy("parent", "graph").agg(
        F.max("position").alias("position")
    )
    link_sweeps = skew_join(links, last_sweeps, ["parent", "graph"], "left")
    return link_sweeps.groupBy("parent", "child").agg(
        F.max("position").alias("position")
    )


def _find_sweep_attempts(
    parent_steps: DataFrame,
    steps: DataFrame,
    links: DataFrame,
    get_fragments: Callable[[Column], Column],
    scratch: Scratch,
) -> DataFrame:
    """Pair each removal with every graph inserted (``added_at``) at or after the parent's previous step."""
    previous_step = highest(F.struct("position", "graph"))
    initial_state = F.struct(
        initial_position().alias("position"), F.lit(INITIAL_GRAPH).alias("graph")
    )
    removals = (
        with_running_aggregates(
            parent_steps, ["parent"], ["position"], scratch, previous=previous_step
        )
        .filter(is_removal())
        .select(
            "parent",
            "position",
            F.coalesce("previous", initial_state).alias("previous"),
        )
    )
    added_graph = F.explode(get_fragments(F.col("previous.graph"))).alias("graph")
    attempts = removals.filter(F.col("previous.graph").isNotNull()).select(
        "parent", added_graph, "position", F.col("previous.position").alias("added_at")
    )

    # In rare cases, one resource's graph also contains another resource's links.
    is_cross_graph = (F.col("graph") != INITIAL_GRAPH) & (
        extract_graph_uri(F.col("graph")) != F.col("parent")
    )
    cross_graph_pairs = links.filter(is_cross_graph).select("parent", "graph")
    if cross_graph_pairs.isEmpty():
        return attempts
    intervals = removals.select(
        "parent", "position", F.col("previous.position").alias("since")
    )
    steps = steps.withColumn("graph", F.explode(get_fragments(F.col("graph"))))
    return stacked(
        attempts,
        _find_cross_graph_attempts(
            scratch.store(intervals), steps, cross_graph_pairs.distinct(), scratch
        ),
    )


def _find_cross_graph_attempts(
    removals: DataFrame, steps: DataFrame, pairs: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each pair of a parent and another resource's graph, find the removals that follow an insert of the graph.

    The as-of join for each pair is driven from the side with fewer steps. This avoids a row explosion when
    many graphs reference one parent or one graph references many parents.
    """
    additions = scratch.store(
        semi_join(steps.filter(is_update()), pairs, "graph").select("graph", "position")
    )
    pairs = skew_join(
        pairs, removals.groupBy("parent").agg(F.count("*").alias("removals")), "parent"
    )
    pairs = skew_join(
        pairs, additions.groupBy("graph").agg(F.count("*").alias("additions")), "graph"
    )
    has_fewer_removals = F.col("removals") <= F.col("additions")

    backward_input = skew_join(removals, pairs.filter(has_fewer_removals), "parent")
    backward_matches = with_previous_event_time(
        backward_input, additions, ["graph"], "position", "added_at", scratch
    )

    forward_input = stacked(
        skew_join(additions, pairs.filter(~has_fewer_removals), "graph"), removals
    )
    next_removal = lowest(
        F.when(F.col("graph").isNull(), F.struct("position", "since"))
    )
    forward_matches = (
        with_running_aggregates(
            forward_input,
            ["parent"],
            [F.desc("position")],
            scratch,
            removal=next_removal,
        )
        .filter(F.col("graph").isNotNull())
        .select("parent", "graph", F.col("position").alias("added_at"), "removal.*")
    )
    valid_matches = stacked(backward_matches, forward_matches).filter(
        F.col("added_at") >= F.col("since")
    )
    return valid_matches.groupBy(_ATTEMPT_KEY).agg(F.max("added_at").alias("added_at"))


def _filter_effective_attempts(
    attempts: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep the attempts whose parent wasn't itself swept between the graph's insert and the removal.

    Only an effective sweep can invalidate another, so this iterates to a fixed point. A sweep always
    originates from a shorter URI, so each iteration resolves one more level of nested removals.
    """
    ancestor_links = links.select(
        F.col("child").alias("parent"),
        F.col("parent").alias("sweeper"),
        F.col("graph").alias("sweeper_graph"),
    )
    nested_attempts = scratch.store(skew_join(attempts, ancestor_links, "parent"))
    if nested_attempts.isEmpty():
        return attempts
    sweeps, previous_count = attempts, 0
    while True:
        ancestor_sweeps = sweeps.withColumnsRenamed(
            {"parent": "sweeper", "graph": "sweeper_graph"}
        )
        joined = with_previous_event_time(
            nested_attempts,
            ancestor_sweeps,
            ["sweeper", "sweeper_graph"],
            "position",
            "swept_at",
            scratch,
        )
        invalidated = scratch.store(
            joined.filter(F.col("swept_at") > F.col("added_at")).select(*_ATTEMPT_KEY)
        )
        # Each iteration yields a superset or subset of the previous rows, so equal counts imply convergence.
        if (current_count := invalidated.count()) == previous_count:
            return sweeps
        sweeps = attempts.join(invalidated, _ATTEMPT_KEY, "left_anti")
        previous_count = current_count
