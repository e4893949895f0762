"""Cycle-safe traversal of directed graphs to any depth.

Breadth-first search costs one pass over the links per level. This module also uses path doubling:
links are self-joined into jumps of 2, 4, 8... hops, so a depth of d takes about log2(d) passes. In a
tree, each jump table is smaller than the previous one. If a high-degree node would make it much larger,
doubling stops and the traversal continues at the current stride, with the same result. A small traversal
of a large graph skips doubling at first: its frontier is broadcast, and the links are only scanned.
"""

import threading
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import is_broadcastable, stacked
from graphwake.operators.joins import semi_join, skew_join
from graphwake.parallel import run_concurrently
from graphwake.storage.scratch import Scratch

# Path doubling continues only while it yields at most this many pairs per link in the graph.
MAX_PAIRS_PER_LINK = 4

# From this depth on, path doubling is used even if the frontier is small enough to broadcast.
DEEP_WALK_THRESHOLD = 16


class LinkGraph:
    """A directed graph, given as an edge list with ``src`` and ``dst`` columns.

    Traversals take a DataFrame with the single column ``origin`` and return rows of ``origin``,
    ``node`` and ``depth``, the shortest path length between the two. An origin reaches itself at depth 0.
    The links are first deduplicated and materialized, unless ``are_stored`` says they already are.
    """

    def __init__(self, links: DataFrame, scratch: Scratch, are_stored: bool = False):
        self._scratch = scratch
        self.links = (
            links.filter(F.col("src") != F.col("dst"))
            if are_stored
            else self._stored(links)
        )
        self._jumps = [self.links]
        self._pair_budget: float | None = None
        self._can_compose = True
        self._lock = threading.Lock()

    def reach(self, origins: DataFrame) -> DataFrame:
        """Return all nodes reachable from each origin."""
        return self._walk(
            _initial_frontier(origins), per=("origin", "node"), prefer=("depth",)
        )

    def nearest_origin(self, origins: DataFrame) -> DataFrame:
        """Return the nearest origin for each reachable node, breaking ties by the smallest origin."""
        return self.nearest_through(_initial_frontier(origins))

    def nearest_through(self, frontier: DataFrame) -> DataFrame:
        """Like ``nearest_origin``, but resume from an existing frontier of ``origin``, ``node`` and ``depth`` rows."""
        return self._walk(
            frontier.select("origin", "node", "depth"),
            per=("node",),
            prefer=("depth", "origin"),
        )

    def smallest_origin(self, origins: DataFrame, backwards: bool = False) -> DataFrame:
        """Return the smallest origin that reaches each node, following links in reverse if ``backwards`` is set."""
        return self._walk(
            _initial_frontier(origins),
            per=("node",),
            prefer=("origin", "depth"),
            backwards=backwards,
        )

    def _walk(
        self,
        visited: DataFrame,
        per: tuple[str, ...],
        prefer: tuple[str, ...],
        backwards: bool = False,
    ) -> DataFrame:
        from_col, to_col = ("dst", "src") if backwards else ("src", "dst")
        explored_depth = level = 0
        while True:
            # Depths up to `explored_depth` are final. The last `stride` of them form the frontier.
            jumps, stride = self._jumps_at(level)
            frontier = visited.filter(F.col("depth") > explored_depth - stride)
            expanded = skew_join(
                frontier, jumps.withColumnRenamed(from_col, "node"), "node"
            ).select(
                "origin",
                F.col(to_col).alias("node"),
                (F.col("depth") + stride).alias("depth"),
            )
            explored_depth += stride
            advance = partial(
                self._settle,
                _min_row_per_key(stacked(visited, expanded), per, prefer),
                explored_depth,
            )
            if (
                explored_depth >= DEEP_WALK_THRESHOLD
                or is_broadcastable(jumps)
                or not is_broadcastable(frontier)
            ):
                level += 1
            precompute_jumps = partial(self._jumps_at, level)
            (visited, is_finished), _ = run_concurrently(
                self._scratch.spark, advance, precompute_jumps
            )
            if is_finished:
                return visited

    def _settle(
        self, visited: DataFrame, explored_depth: int
    ) -> tuple[DataFrame, bool]:
        materialized = self._scratch.store(visited)
        return (
            materialized,
            materialized.filter(F.col("depth") >= explored_depth).isEmpty(),
        )

    def _jumps_at(self, level: int) -> tuple[DataFrame, int]:
        """Return the node pairs 2**level hops apart and their stride, capped at the highest level within budget."""
        with self._lock:
            if level == len(self._jumps) and self._can_compose:
                self._compose()
            level = min(level, len(self._jumps) - 1)
        return self._jumps[level], 2**level

    def _compose(self) -> None:
        jumps = self._jumps[-1]
        link_count, path_count = _count_links_and_two_hop_paths(jumps)
        if self._pair_budget is None:
            self._pair_budget = MAX_PAIRS_PER_LINK * link_count
        self._can_compose = path_count <= self._pair_budget
        if self._can_compose:
            first_hop = jumps.withColumnRenamed("dst", "via")
            second_hop = jumps.withColumnRenamed("src", "via")
            self._jumps.append(self._stored(skew_join(first_hop, second_hop, "via")))

    def _stored(self, links: DataFrame) -> DataFrame:
        return self._scratch.store(
            links.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
        )


def _initial_frontier(origins: DataFrame) -> DataFrame:
    return origins.select(
        "origin", F.col("origin").alias("node"), F.lit(0).alias("depth")
    ).distinct()


def _min_row_per_key(
    df: DataFrame, per: tuple[str, ...], prefer: tuple[str, ...]
) -> DataFrame:
    if len(prefer) == 1:
        # A numeric column allows hash aggregation, whereas a struct would force a sort-based aggregation.
        return df.groupBy(*per).agg(F.min(prefer[0]).alias(prefer[0]))
    return (
        df.groupBy(*per)
        .agg(F.min(F.struct(*prefer)).alias("best"))
        .select(*per, "best.*")
    )


def _count_links_and_two_hop_paths(links: DataFrame) -> tuple[int, float]:
    """Count links and two-hop paths from the node degrees, without materializing the paths."""
    endpoints = links.select(
        F.posexplode(F.array("dst", "src")).alias("leaves", "node")
    )
    degrees = endpoints.groupBy(F.xxhash64("node")).agg(
        F.sum("leaves").alias("outgoing"), F.sum(1 - F.col("leaves")).alias("incoming")
    )
    total_paths = F.sum(F.col("incoming").cast("double") * F.col("outgoing"))
    link_count, path_count = degrees.agg(F.sum("outgoing"), total_paths).first()
    return link_count or 0, path_count or 0


def find_strongly_connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the nodes on a cycle, ignoring self-loops, each with the smallest member of its component.

    The smallest member of a strongly connected component is the target of a link from a larger node,
    and such links are rare when child URIs extend their parent's. These targets serve as pivots: every
    node is labelled with its smallest upstream pivot and its smallest downstream pivot. If the two match,
    the node is in that pivot's component. A link between differently labelled nodes can't be on a cycle
    and is dropped, and the search repeats on the remaining graph.

    Returns ``node`` and ``leader``.
    """
    trimmed_links = semi_join(links, links.select(F.col("src").alias("dst")), "dst")
    graph = LinkGraph(trimmed_links, scratch)
    member_dfs = [
        links.select(F.col("src").alias("node"), F.col("dst").alias("leader")).limit(0)
    ]
    while not (
        pivot_links := graph.links.filter(F.col("dst") < F.col("src"))
    ).isEmpty():
        labels = _compute_reachability_labels(
            graph, pivot_links.select(F.col("dst").alias("origin"))
        )
        labelled_links = skew_join(
            graph.links, labels.withColumnRenamed("node", "src"), "src"
        )
        same_label_links = scratch.store(
            skew_join(
                labelled_links,
                labels.withColumnRenamed("node", "dst"),
                ["dst", "upstream", "downstream"],
            )
        )
        in_component = F.col("upstream") == F.col("downstream")
        member_dfs.append(
            same_label_links.filter(in_component).select(
                F.col("src").alias("node"), F.col("upstream").alias("leader")
            )
        )
        graph = LinkGraph(same_label_links.filter(~in_component), scratch)
    return stacked(*member_dfs).distinct()


def _compute_reachability_labels(graph: LinkGraph, origins: DataFrame) -> DataFrame:
    upstream, downstream = run_concurrently(
        origins.sparkSession,
        partial(graph.smallest_origin, origins),
        partial(graph.smallest_origin, origins, backwards=True),
    )
    return upstream.select("node", F.col("origin").alias("upstream")).join(
        downstream.select("node", F.col("origin").alias("downstream")), "node"
    )
