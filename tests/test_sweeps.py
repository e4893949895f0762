"""Tests that sweeps (cascading deletes) computed for a whole batch match a sequential replay."""

import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from graphwake.operators.steps import position
from graphwake.operators.sweeps import INITIAL_GRAPH, find_last_sweeps
from tests.support import make_df, collect_rows


def random_history(rng: random.Random, root: str) -> tuple[list[tuple], list[tuple]]:
    """Generate random steps and links for a small tree. Links belong to the initial, parent's or another node's graph."""
    uris = [
        root + "".join(path)
        for depth in range(4)
        for path in itertools.product(["/a", "/b"], repeat=depth)
    ]
    descendant_pairs = [
        (parent, child)
        for parent in uris
        for child in uris
        if child.startswith(parent + "/")
    ]
    links = [
        (
            parent,
            child,
            rng.choice([INITIAL_GRAPH, f"batch {parent}", f"batch {rng.choice(uris)}"]),
        )
        for parent, child in rng.choices(descendant_pairs, k=30)
    ]
    sampled_uris = rng.choices(
        uris, weights=[rng.random() ** 2 for _ in uris], k=rng.randrange(10, 60)
    )
    steps = [
        (
            (uri, "remove", tick, None)
            if rng.random() < 0.5
            else (uri, "update", tick, f"batch {uri}")
        )
        for tick, uri in enumerate(sampled_uris)
    ]
    return steps, links


def expected_sweeps(
    steps: list[tuple], links: list[tuple]
) -> dict[tuple[str, str], int]:
    children_by_parent, sweeps = defaultdict(set), {}

    def add_graph_links(added_graph: str | None) -> None:
        for parent, child, graph in links:
            if graph == added_graph:
                children_by_parent[parent].add(child)

    add_graph_links(INITIAL_GRAPH)
    for uri, action, tick, graph in steps:
        children = children_by_parent.pop(uri, ())
        for child in children if action == "remove" else ():
            children_by_parent.pop(child, None)
            sweeps[uri, child] = tick
        add_graph_links(graph)
    return sweeps


def test_find_last_sweeps_matches_sequential_replay_on_random_histories(spark, scratch):
    rng = random.Random(0)
    histories = [random_history(rng, f"tree{i}") for i in range(150)]
    all_steps, all_links = (list(itertools.chain(*parts)) for parts in zip(*histories))
    steps_df = make_df(
        spark, all_steps, "uri string, action string, tick bigint, graph string"
    )
    steps_df = steps_df.withColumn("position", position(F.col("tick"), lane=0))
    parents_df = (
        steps_df.filter("action = 'remove'")
        .select(F.col("uri").alias("parent"))
        .distinct()
    )
    links_df = make_df(spark, all_links, "parent string, child string, graph string")

    actual = collect_rows(
        find_last_sweeps(parents_df, steps_df, links_df, scratch).dropna()
    )
    expected = {
        pair: tick
        for history in histories
        for pair, tick in expected_sweeps(*history).items()
    }
    assert {(row.parent, row.child): row.position["tick"] for row in actual} == expected
