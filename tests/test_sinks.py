"""Tests for individual sinks and their maintenance jobs, using small datasets."""

import json
import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from graphwake.harvest import Harvest
from graphwake.indexer import Indexer
from graphwake.operators.dispatch import ContentRequirement
from graphwake.operators.resources import with_graphs
from graphwake.operators.steps import position
from graphwake.plans import audits, catalog, maintenance
from graphwake.sinks.base import SinkBatch
from graphwake.sinks.registry import create_builtin_sink
from graphwake.sinks.search import LoggedSearchIndex
from graphwake.sinks.triples import TripleStore
from graphwake.sources.tables import SCHEMAS, Tables
from tests.model import SequentialIndexer
from tests.support import (
    BASE,
    V,
    timestamp_at,
    row_multiset,
    make_df,
    graph,
    link,
    messages,
    read_table,
    removal,
    collect_rows,
    stopping_before,
    text,
    update,
    read_output_table,
)

A = f"{BASE}/a"
B = f"{BASE}/a/b"
C = f"{BASE}/a/b/c"
HIERARCHY_TRIPLES = [
    *graph(
        A,
        link(A, V.contains, B),
        link(A, V.contains, f"{BASE}/a1"),
        text(A, V.title, f"{A}/unlinked"),
    ),
    *graph(B, link(B, V.contains, C)),
    *graph(C),
    *graph(f"{BASE}/a1"),
    *graph(f"{A}/unlinked"),
]
OTHER_URIS = {f"{BASE}/a1", f"{A}/unlinked"}


def build_reference_indexer(data_dir: str) -> SequentialIndexer:
    return SequentialIndexer(data_dir).take_messages(
        read_table(data_dir, "change_events")
    )


def test_updating_unchanged_container_appends_one_row(
    spark, make_tables, output, scratch
):
    triples = graph(A, *(link(A, V.contains, f"{A}/{child}") for child in range(1000)))
    harvest = Harvest(Tables(spark, make_tables(triples=triples)))
    store = TripleStore(output)
    for tick in range(20):
        steps_df = make_df(
            spark, [(A, "update")], "uri string, action string"
        ).withColumn("position", position(tick, 0))
        store.apply(
            SinkBatch(
                str(tick),
                steps_df,
                partial(harvest.with_content, ContentRequirement.RDF),
                scratch,
            )
        )
        store.tidy()
    assert store.table.read().count() == len(triples) + 20 + 1
    store.compact()
    assert (store.table.read().count(), store.read().count()) == (
        len(triples) + 20 + 1,
        len(triples),
    )


def apply_steps(
    spark, store: TripleStore, steps: list[tuple], triples: list[tuple], scratch
) -> None:
    """Apply (uri, action, tick) steps to the store as one batch, using `triples` as the harvested content."""
    steps_df = make_df(spark, steps, "uri string, action string, tick bigint")
    steps_df = steps_df.withColumn("position", position(F.col("tick"), 0))
    attach_content = partial(
        with_graphs, triples=make_df(spark, triples, SCHEMAS["triples"])
    )
    store.apply(
        SinkBatch(str(store.table.next_serial()), steps_df, attach_content, scratch)
    )


def test_growing_container_is_stored_incrementally(spark, output, scratch):
    store = TripleStore(output)
    for tick in range(21):
        triples = graph(
            A, *(link(A, V.contains, f"{A}/{child}") for child in range(1000 + tick))
        )
        apply_steps(spark, store, [(A, "update", tick)], triples, scratch)
    assert store.table.read().count() == len(triples) + 2 * 21 < 1200
    assert row_multiset(store.read()) == Counter(row[1:] for row in triples)


def test_store_matches_sequential_replay_after_graph_changes_late_steps_and_compaction(
    spark, output, scratch
):
    rng = random.Random(3)
    store = TripleStore(output)
    history = []
    trees = [
        [f"urn:{n}{path}" for path in ("", "/a", "/b", "/a/c", "/a/c/d")]
        for n in range(60)
    ]
    ticks = rng.sample(range(10_000), 10_000)
    for batch_index in range(5):
        graphs = {
            uri: {
                link(s, V.contains, o)
                for s in tree
                for o in tree
                if rng.random() < (0.6 if s == uri else 0.06)
            }
            for tree in trees
            for uri in tree
        }
        graphs = {uri: graph(uri, *triples) for uri, triples in graphs.items()}
        actions = rng.choices(["update", "update", "remove"], k=300)
        steps = [(rng.choice([*graphs]), action, ticks.pop()) for action in actions]
        apply_steps(
            spark,
            store,
            steps,
            [row for rows in graphs.values() for row in rows],
            scratch,
        )
        history += [(tick, uri, action, graphs[uri]) for uri, action, tick in steps]
        if batch_index == 2:
            store.compact()

    expected = set()
    for _, uri, action, rows in sorted(history):
        deleted_children = {
            o
            for s, _, _, o, *_ in expected
            if action == "remove" and s == uri and o.startswith(f"{uri}/")
        }
        expected = {
            triple
            for triple in expected
            if triple[0] != uri and triple[0] not in deleted_children
        }
        expected |= {row[1:] for row in rows if action == "update"}
    assert row_multiset(store.read()) == Counter(expected)


def test_reverted_graph_is_fully_restored_across_compaction(spark, output):
    versions = {
        title: graph(A, text(A, V.title, title), text(B, V.title, title))
        for title in ("first", "second")
    }
    store = TripleStore(output)
    updated_df = make_df(spark, [(A,)], "uri string")
    for should_compact, title in (
        (False, "first"),
        (False, "second"),
        (True, "first"),
        (False, "second"),
    ):
        store.refresh(
            updated_df,
            partial(
                with_graphs, triples=make_df(spark, versions[title], SCHEMAS["triples"])
            ),
        )
        if should_compact:
            store.compact()
        assert {tuple(row) for row in collect_rows(store.read()) if row.s == A} == {
            row[1:] for row in versions[title][:2]
        }
    assert {row.o for row in collect_rows(store.read()) if row.s == B} == {
        "first",
        "second",
    }


@pytest.mark.parametrize(
    ("is_streamed", "file", "logged"),
    [(False, (5, 4), (3, "file_exists")), (True, (3, 0), (5, "displaced"))],
)
def test_late_step_overwrites_export_only_when_streaming(
    spark, make_tables, output, is_streamed, file, logged
):
    tables = Tables(
        spark,
        make_tables(
            triples=graph(A), export_documents=[(1, A, 200, b"<a/>", timestamp_at(0))]
        ),
    )
    export_sink = create_builtin_sink(
        "exports", tables, output, is_streamed=is_streamed
    )
    indexer = Indexer(tables, [export_sink], output)
    indexer.run(messages(spark, [update(5, "/a")]))
    with stopping_before("failures/exports"):
        indexer.run(messages(spark, [removal(3, "/a")]))
    indexer.run()
    assert collect_rows(export_sink.read().select("seq", "bytes")) == [file]
    assert collect_rows(indexer.failures().select("seq", "reason")) == [logged]


def test_search_log_compaction_preserves_index_and_is_idempotent(
    spark, sample_dir, output
):
    entries = row_multiset(
        maintenance.search_log_compaction(spark, sample_dir, output.path)
    )
    replayed_rows = collect_rows(LoggedSearchIndex(output, "search_log").read())
    assert {
        row.id: {f["field"]: f["vals"] for f in row.fields} for row in replayed_rows
    } == build_reference_indexer(sample_dir).search
    assert (
        row_multiset(maintenance.search_log_compaction(spark, sample_dir, output.path))
        == entries
    )


def test_search_index_repair_passes_audit_and_is_idempotent(spark, tangled_dir, output):
    expected_deletes_df = (
        audits.search_index_audit(spark, tangled_dir)
        .filter("state IN ('orphan', 'unmarked')")
        .select("id")
    )
    maintenance.search_index_repair(spark, tangled_dir, output.path)
    states = {
        row.state
        for row in collect_rows(
            audits.search_index_audit(spark, tangled_dir, output.path)
        )
    }
    assert states == {"in_sync", "no_content"}
    assert {
        row.change
        for row in collect_rows(
            maintenance.search_index_repair(spark, tangled_dir, output.path)
        )
    } == {"kept"}
    assert row_multiset(
        read_output_table(output, "repairs").filter("action = 'deleted'").select("id")
    ) == row_multiset(expected_deletes_df)


def test_refresh_purge_and_backfill_are_idempotent(spark, tangled_dir, output):
    def run_twice(job) -> list[list[tuple]]:
        return [collect_rows(job(spark, tangled_dir, output.path)) for _ in range(2)]

    first, second = run_twice(maintenance.replace_triples)
    assert Counter(first) == Counter(second)
    first, second = run_twice(maintenance.purge_subtrees)
    assert Counter(first) == Counter(second) and any(row.removed_by for row in second)
    first, second = run_twice(maintenance.export_backfill)
    assert {r.uri for r in first if r.result == "inserted"} <= {
        r.uri for r in second if r.result == "same"
    }
    assert {row.result for row in second} == {"same", "differs"}


def test_vocabulary_file_in_data_dir_overrides_default(spark, make_tables):
    data_dir = make_tables(
        triples=graph(A) + graph(B, link(B, V.rdf_type, "urn:ours#Findable"))
    )
    Path(data_dir, "vocabulary.json").write_text(
        json.dumps({"indexable": "urn:ours#Findable"}, indent=2)
    )
    assert {
        row.uri
        for row in collect_rows(catalog.indexable_resources(spark, data_dir))
        if row.indexable
    } == {B}
