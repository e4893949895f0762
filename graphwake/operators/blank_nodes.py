"""Canonical blank node labels, derived from graph content rather than from the input labels.

This uses colour refinement. Each node's initial *colour* is a hash of the triples that mention it. Nodes of one graph
that share a colour are *tied*, and are rehashed with their neighbours' colours until no more can be distinguished.
Refinement uses only joins and aggregations, so there is no limit on graph size or on the number of triples per node.

The remaining tied nodes are grouped into connected components (the ``tangle`` column). Nearly all are single,
interchangeable nodes, which are simply numbered. Larger symmetric components, such as cycles, need a canonical form
search (see ``tangles``). Two versions of a graph therefore produce equal triples if and only if they are isomorphic.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import BLANK_NODE, TRIPLE_COLUMNS
from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.operators.ordered import with_row_number
from graphwake.operators.tangles import compute_canonical_form
from graphwake.operators.traversal import LinkGraph
from graphwake.storage.scratch import Scratch

# Maximum number of links that one task searches. Above this, refinement continues until it converges.
MAX_COMPONENT_LINKS = 20_000

# After this many passes, the search resolves a graph's few remaining ties, as a long chain needs one pass per link.
_REFINEMENT_PASSES = 3


def is_blank(term: str) -> Column:
    """Return whether a triple's 's' or 'o' term is a blank node."""
    return F.col(f"{term}_kind").eqNullSafe(BLANK_NODE)


def with_canonical_labels(
    triples: DataFrame, scratch: Scratch, tangle_links: int = MAX_COMPONENT_LINKS
) -> DataFrame:
    """Relabel the blank nodes of each ``doc_uri`` with labels unique to that graph and invariant under renaming.

    Duplicate rows don't affect the labels and may remain in the output. Raises ValueError if a tied component has more
    than ``tangle_links`` links, which requires thousands of connected, indistinguishable blank nodes.
    """
    triples = triples.select("doc_uri", *TRIPLE_COLUMNS)
    has_blank_node = is_blank("s") | is_blank("o")
    scoped_ids = {
        term: F.when(is_blank(term), _hash_columns("doc_uri", term)).otherwise(
            F.col(term)
        )
        for term in "so"
    }
    blank_triples = scratch.store(
        triples.filter(has_blank_node).withColumns(scoped_ids).distinct()
    )
    if blank_triples.isEmpty():
        return triples

    mentions = _extract_mentions(blank_triples)
    links = mentions.dropna(subset="other").drop("doc_uri")
    nodes = _refine_colours(mentions, links, scratch, tangle_links)
    if not (tied := nodes.filter("is_tied")).isEmpty():
        nodes = scratch.store(
            stacked(
                nodes.filter("NOT is_tied"),
                _break_ties(tied, links, scratch, tangle_links),
            )
        )
    for term in "so":
        labels = nodes.select(
            F.col("node").alias(term), F.concat(F.lit("b"), "colour").alias("label")
        )
        relabelled = F.when(is_blank(term), F.col("label")).otherwise(F.col(term))
        blank_triples = (
            skew_join(blank_triples, labels, term, "left")
            .withColumn(term, relabelled)
            .drop("label")
        )
    return triples.filter(~has_blank_node).unionByName(blank_triples)


def count_blank_nodes(triples: DataFrame) -> DataFrame:
    """Count the ``blank_nodes`` of each ``doc_uri`` that has any, and the ``blank_triples`` using them in any graph."""
    labels = F.array_distinct(
        F.array_compact(
            F.array(*(F.when(is_blank(term), F.col(term)) for term in "so"))
        )
    )
    mentions = triples.filter(is_blank("s") | is_blank("o")).withColumn(
        "label", F.explode(labels)
    )
    doc_labels = mentions.select("doc_uri", "label").distinct()
    joined = skew_join(
        mentions.select("label", _hash_columns(*TRIPLE_COLUMNS).alias("triple")),
        doc_labels,
        "label",
    )
    return joined.groupBy("doc_uri").agg(
        F.count_distinct("label").alias("blank_nodes"),
        F.count_distinct("triple").alias("blank_triples"),
    )


def _hash_columns(*columns: Column | str) -> Column:
    """Return a 128-bit hash of string columns, any of which may be null."""
    return F.left(F.sha2(F.to_json(F.array(*columns)), 256), F.lit(32))


def _multiset_hash_aggregates(*columns: str) -> list[Column]:
    """Return aggregates that hash a group's rows regardless of order. They support map-side partial aggregation."""
    return [
        F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38, 0)")).cast("string")
        for seed in range(2)
    ]


def _extract_mentions(blank_triples: DataFrame) -> DataFrame:
    """Return one row per triple and blank ``node`` in it, with the node's ``role`` and any ``other`` blank node."""
    ground_terms = [F.when(~is_blank(term), F.col(term)) for term in "so"]
    is_link = is_blank("s") & is_blank("o") & (F.col("s") != F.col("o"))

    def select_mentions(term: str, other_term: str) -> DataFrame:
        role = _hash_columns(
            F.lit(term),
            is_link.cast("string"),
            *ground_terms,
            "s_kind",
            "p",
            "o_kind",
            "o_datatype",
            "o_lang",
        )
        other = F.when(is_link, F.col(other_term))
        return (
            blank_triples.filter(is_blank(term))
            .select("doc_uri", term, role, other)
            .toDF("doc_uri", "node", "role", "other")
        )

    return select_mentions("s", "o").union(select_mentions("o", "s"))


def _refine_colours(
    mentions: DataFrame, links: DataFrame, scratch: Scratch, tangle_links: int
) -> DataFrame:
    """Return each ``node`` with its refined ``colour`` and ``is_tied`` flag. Each graph terminates independently."""
    nodes = mentions.groupBy("doc_uri", "node").agg(
        _hash_columns("doc_uri", *_multiset_hash_aggregates("role")).alias("colour"),
        F.count("other").alias("links"),
    )
    nodes = scratch.store(nodes).withColumn("colours_before", F.lit(0))
    finished = []
    for pass_number in count(1):
        classes = nodes.groupBy("doc_uri", "colour").agg(
            (F.count("*") > 1).alias("is_tied"), F.sum("links").alias("n")
        )
        graph_stats = classes.groupBy("doc_uri").agg(
            F.count("*").alias("colours"),
            F.sum(F.when(F.col("is_tied"), F.col("n")).otherwise(0)).alias(
                "tied_links"
            ),
        )
        node_stats = skew_join(
            skew_join(nodes, classes.select("colour", "is_tied"), "colour"),
            graph_stats,
            "doc_uri",
        )
        needs_refinement = F.col("tied_links") > (
            tangle_links if pass_number >= _REFINEMENT_PASSES else 0
        )
        should_continue = needs_refinement & (
            F.col("colours") > F.col("colours_before")
        )
        nodes = scratch.store(node_stats.withColumn("goes_on", should_continue))
        if not (tied := nodes.filter("is_tied AND links > 0")).isEmpty():
            # Update on the final pass too: a tied node's colour must encode which resolved nodes it is linked to.
            nodes = scratch.store(
                _update_colours(nodes, skew_join(links, tied.select("node"), "node"))
            )
        finished.append(nodes.filter("NOT goes_on").select("node", "colour", "is_tied"))
        nodes = nodes.filter("goes_on").selectExpr(
            "doc_uri", "node", "colour", "links", "colours AS colours_before"
        )
        if nodes.isEmpty():
            return stacked(*finished)


def _update_colours(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Rehash the colour of each node that has ``links`` with its neighbours' colours. Other nodes are unchanged."""
    neighbours = skew_join(
        links, nodes.select(F.col("node").alias("other"), "colour"), "other"
    )
    neighbour_hashes = neighbours.groupBy("node").agg(
        _hash_columns(*_multiset_hash_aggregates("role", "colour")).alias("around")
    )
    colour = F.when(F.col("around").isNull(), F.col("colour")).otherwise(
        _hash_columns("colour", "around")
    )
    return (
        nodes.join(neighbour_hashes, "node", "left")
        .withColumn("colour", colour)
        .drop("around")
    )


def _break_ties(
    tied: DataFrame, links: DataFrame, scratch: Scratch, tangle_links: int
) -> DataFrame:
    """Give each tied node a unique colour from its component's ``form``, its ``place`` in it and the copy number."""
    members = tied.select("node", "colour")
    tied_links = scratch.store(
        skew_join(
            skew_join(links, members, "node"),
            members.selectExpr("node AS other"),
            "other",
        )
    )
    positions = members.selectExpr(
        "node", "node AS tangle", "colour AS form", "colour AS place"
    )
    if not tied_links.isEmpty():
        singletons = positions.join(
            tied_links.select("node").distinct(), "node", "left_anti"
        )
        positions = scratch.store(
            stacked(
                singletons, _canonicalize_components(tied_links, scratch, tangle_links)
            )
        )
    copies = with_row_number(
        positions.filter("node = tangle").select("tangle", "form"),
        ["form"],
        ["tangle"],
        "copy",
        scratch,
    )
    colour = _hash_columns("form", "place", F.col("copy").cast("string"))
    return positions.join(copies.drop("form"), "tangle").select(
        "node", colour.alias("colour")
    )


def _canonicalize_components(
    links: DataFrame, scratch: Scratch, tangle_links: int
) -> DataFrame:
    """Return each linked node's component ID (``tangle``, its smallest member), canonical ``form`` and ``place``."""
    graph = LinkGraph(links.selectExpr("node AS src", "other AS dst"), scratch)
    components = graph.smallest_origin(links.selectExpr("node AS origin")).selectExpr(
        "node", "origin AS tangle"
    )
    component_links = skew_join(links, components, "node")
    # Halve the count because each link appears once per endpoint.
    if (
        largest := component_links.groupBy("tangle")
        .count()
        .agg(F.max("count"))
        .first()[0]
        // 2
    ) > tangle_links:
        raise ValueError(
            f"A graph has {largest} links between blank nodes that look alike; raise tangle_links."
        )

    def canonicalize(table: pa.Table) -> pa.Table:
        nodes, colours, roles, neighbours = (
            table[name].to_pylist() for name in ("node", "colour", "role", "other")
        )
        adjacency = {node: [] for node in nodes}
        for node, *link in zip(nodes, roles, neighbours):
            adjacency[node].append(tuple(link))
        form, positions = compute_canonical_form(dict(zip(nodes, colours)), adjacency)
        component_columns = {
            "tangle": table["tangle"][: len(positions)],
            "form": [form] * len(positions),
        }
        return pa.table(
            {
                "node": list(positions),
                **component_columns,
                "place": list(positions.values()),
            }
        )

    return component_links.groupBy("tangle").applyInArrow(
        canonicalize, "node string, tangle string, form string, place string"
    )
