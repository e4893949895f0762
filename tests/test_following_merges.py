"""Test that containment links and program fields are updated for merged graphs without recomputing the rest."""

import random
from collections import Counter, defaultdict

import pytest
from graphwake.harvest import Harvest
from graphwake.sources.tables import SCHEMAS, Tables
from graphwake.storage.folders import Location
from graphwake.storage.graphs import GraphTable
from tests.model import bfs_depths
from tests.support import V, row_multiset, make_df, graph, link, collect_rows, text


def make_tables_with_graphs(spark, folder: str, triples: list[tuple]) -> Tables:
    GraphTable(Location(spark, folder) / "graphs").create(
        make_df(spark, triples, SCHEMAS["triples"])
    )
    return Tables(spark, folder)


def merge(tables: Tables, triples: list[tuple], *deleted_uris: str) -> None:
    invalidated_df = make_df(
        tables.spark,
        [(uri,) for uri in {*deleted_uris, *(row[0] for row in triples)}],
        "doc_uri string",
    )
    tables.kept("triples").merge(
        make_df(tables.spark, triples, SCHEMAS["triples"]), invalidated_df
    )


def test_traversal_reflects_merges_and_needs_full_scan_only_after_compaction(
    spark, make_tables
):
    rng = random.Random(0)
    uris = [f"urn:n{i}" for i in range(12)]
    children = defaultdict(set)

    def simulate_fetch(fetch_uris: list[str]) -> list[tuple]:
        children.update({uri: set(rng.sample(uris, 3)) for uri in fetch_uris})
        return [
            row
            for uri in fetch_uris
            for row in graph(
                uri, *(link(uri, V.contains, child) for child in children[uri])
            )
        ]

    def refresh_and_assert_links(harvest: Harvest) -> None:
        harvest.forget(["triples"])
        expected_links = [
            (uri, child)
            for uri, child_uris in children.items()
            for child in child_uris
            if child != uri
        ]
        assert row_multiset(harvest.containment.links.select("src", "dst")) == Counter(
            expected_links
        )

    tables = make_tables_with_graphs(spark, make_tables(), simulate_fetch(uris))
    with Harvest(tables) as harvest:
        refresh_and_assert_links(harvest)
        with pytest.MonkeyPatch.context() as patch:
            patch.delattr(Tables, "read")
            for deleted_uri, refetched_uris in (
                (uris[1], uris[2:5]),
                (uris[2], uris[:2]),
            ):
                del children[deleted_uri]
                merge(tables, simulate_fetch(refetched_uris), deleted_uri)
                refresh_and_assert_links(harvest)
            reachable_df = harvest.containment.reach(
                make_df(spark, [(uris[0],)], "origin string")
            )
            assert dict(
                collect_rows(reachable_df.select("node", "depth"))
            ) == bfs_depths(children, uris[0])
        del children[uris[5]]
        merge(tables, [], uris[5])
        tables.kept("triples").compact()
        refresh_and_assert_links(harvest)
