"""Stored full-reindex reachability is updated incrementally after graph merges and matches a full traversal."""

import random
from collections import Counter

from graphwake.operators.traversal import LinkGraph
from graphwake.reachability import ReachabilityStore
from graphwake.sources.tables import SCHEMAS
from graphwake.storage.graphs import GraphTable
from tests.model import bfs_depths
from tests.support import V, row_multiset, make_df, graph, link, collect_rows

# Maps each resource URI to (is_root, indexable, children).
Resources = dict[str, tuple[bool, bool, list[str]]]


def expected_reachability(resources: Resources) -> dict[str, tuple]:
    children = {uri: child_uris for uri, (_, _, child_uris) in resources.items()}
    depths_by_root = {
        uri: bfs_depths(children, uri)
        for uri, (is_root, _, _) in resources.items()
        if is_root
    }
    reachability = {}
    for uri, (_, indexable, _) in resources.items():
        depth, root = min(
            (
                (depths_by_root[root][uri], root)
                for root in depths_by_root
                if uri in depths_by_root[root]
            ),
            default=(None, None),
        )
        reachability[uri] = root, depth, indexable and root is None
    return reachability


def report(before: Resources, after: Resources) -> Counter:
    old = expected_reachability(before)
    new = expected_reachability(after)

    def classify_change(uri: str) -> str:
        if uri not in old or uri not in new:
            return "inserted" if uri in new else "deleted"
        if old[uri][:2] == new[uri][:2]:
            return "kept"
        return (
            "attached"
            if old[uri][0] is None
            else "cut_off" if new[uri][0] is None else "moved"
        )

    return Counter(
        (uri, classify_change(uri), *new.get(uri, (None, None, None)))
        for uri in old.keys() | new.keys()
    )


def triples(spark, resources: Resources):
    rows = []
    for uri, (is_root, indexable, children) in resources.items():
        root_type_triples = (
            [link(uri, V.rdf_type, V.repository_root)] if is_root else []
        )
        rows += graph(
            uri,
            *root_type_triples,
            *(link(uri, V.contains, child) for child in children),
            indexable=indexable,
        )
    return make_df(spark, rows, SCHEMAS["triples"])


def init_stored_reach(spark, output, resources: Resources) -> ReachabilityStore:
    graphs = GraphTable(output / "graphs")
    graphs.create(triples(spark, resources))
    store = ReachabilityStore(output, graphs, V)
    store.refresh()
    return store


def merge_resources(
    spark,
    store: ReachabilityStore,
    before: Resources,
    upserts: Resources,
    deleted_uris: list[str],
) -> Resources:
    store.graphs.merge(
        triples(spark, upserts),
        make_df(spark, [(uri,) for uri in {*upserts, *deleted_uris}], "doc_uri string"),
    )
    return {
        uri: attributes for uri, attributes in before.items() if uri not in deleted_uris
    } | upserts


def test_random_merges_into_small_cyclic_graphs_match_full_traversal(spark, output):
    rng = random.Random(0)
    uri_groups = [[f"w{group_id}/{n}" for n in range(10)] for group_id in range(200)]

    def sample_resources(fraction: float) -> Resources:
        return {
            uri: (
                rng.random() < 0.15,
                rng.random() < 0.5,
                rng.choices(group, k=rng.choice([0, 1, 1, 2, 3])),
            )
            for group in uri_groups
            for uri in group
            if rng.random() < fraction
        }

    store = init_stored_reach(spark, output, before := sample_resources(0.9))
    for should_compact in (False, True):
        after = merge_resources(
            spark, store, before, sample_resources(0.1), [*sample_resources(0.03)]
        )
        after = merge_resources(spark, store, after, sample_resources(0.05), [])
        if should_compact:
            store.graphs.compact()
        store.refresh()
        assert row_multiset(store.report()) == report(before, after)
        assert len({change for _, change, *_ in report(before, after)}) == 6
        before = after


def test_refresh_traverses_only_affected_descendants_and_writes_only_changes(
    spark, output, monkeypatch
):
    items = [f"item{n}" for n in range(500)]
    before = {
        "root": (True, False, ["bulk", "a"]),
        "bulk": (False, False, items),
        "a": (False, True, ["b"]),
    }
    before |= {
        "b": (False, False, ["a", "root"]),
        **dict.fromkeys(items, (False, True, [])),
    }
    store = init_stored_reach(spark, output, before)
    upserts = {
        "root": (True, False, ["bulk"]),
        "bulk": (False, False, [*items, "new"]),
        "new": (False, True, []),
    }
    after = merge_resources(spark, store, before, upserts, [])

    visited, original_walk = set(), LinkGraph._walk

    def spy_walk(*args, **kwargs):
        reached_df = original_walk(*args, **kwargs)
        visited.update(row.node for row in collect_rows(reached_df))
        return reached_df

    monkeypatch.setattr(LinkGraph, "_walk", spy_walk)
    for _ in range(2):
        store.refresh()
    assert visited == {"a", "b", "new"}
    assert (
        store.table.read_after(1).count() == len(visited) + 2
    ), "and a row for each of the two links"
    assert row_multiset(store.report()) == report(before, after)
