"""Shuffles of large triple tables are few and evenly distributed, regardless of Spark's skew thresholds."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from graphwake.graph_store import GraphStore
from graphwake.harvest import Harvest
from graphwake.indexer import Indexer
from graphwake.jobs import discover_jobs
from graphwake.operators import resources
from graphwake.operators.dispatch import ContentRequirement
from graphwake.operators.picks import first_per_key, last_per_key
from graphwake.operators.postings import matches
from graphwake.sinks.rdf_files import RdfFiles
from graphwake.sinks.triples import TripleStore
from graphwake.sources.tables import SCHEMAS, Tables
from graphwake.storage import buckets
from graphwake.storage.graphs import GraphTable
from graphwake.storage.journal import DeduplicatedLog
from tests.model import ntriples_line
from tests.support import (
    BASE,
    append_table_file,
    timestamp_at,
    row_multiset,
    make_df,
    graph,
    messages,
    removal,
    collect_rows,
    get_file_scans,
    text,
    update,
)

NAMES = [f"/r{i}" for i in range(400)]
HUGE_GRAPH_URI = f"{BASE}/huge"


def graph_with_titles(uri: str, count: int, version: int = 0) -> list[tuple]:
    titles = (
        hashlib.sha256(f"{uri} {i} {version}".encode()).hexdigest()[:16]
        for i in range(count)
    )
    return graph(uri, *(text(uri, "urn:dc#title", title) for title in titles))


# Skewed input: one graph holds half of the triples.
TRIPLES = [
    row for name in NAMES for row in graph_with_titles(BASE + name, 9)
] + graph_with_titles(HUGE_GRAPH_URI, 3999)


class ShuffleStats(NamedTuple):
    columns: set[str]
    rows: int
    largest_share: float


def collect_shuffle_stats(df) -> list[ShuffleStats]:
    def walk_plan(node) -> Iterator[ShuffleStats]:
        name = node.nodeName()
        if name == "ShuffleQueryStage" and node.plan().nodeName() == "Exchange":
            if (
                row_count := node.plan()
                .metrics()
                .apply("shuffleRecordsWritten")
                .value()
            ):
                partition_sizes = list(node.mapStats().get().bytesByPartitionId())
                yield ShuffleStats(
                    set(node.schema().fieldNames()),
                    row_count,
                    max(partition_sizes) / sum(partition_sizes),
                )
        children = node.children()
        for child in (
            [node.plan()]
            if name.endswith("QueryStage")
            else map(children.apply, range(children.size()))
        ):
            yield from walk_plan(child)

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk_plan(execution.executedPlan().executedPlan()))


def count_shuffled_rows(column: str, shuffles: list[ShuffleStats]) -> int:
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


def largest_share(shuffles: list[ShuffleStats]) -> float:
    return max(
        shuffle.largest_share for shuffle in shuffles if shuffle.rows > len(TRIPLES) / 4
    )


@pytest.fixture
def tables(spark, make_tables, configure) -> Tables:
    """Create tables that Spark treats as large by lowering the scan partition size and broadcast threshold."""
    size_conf = {
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.autoBroadcastJoinThreshold": "256",
    }
    configure({**size_conf, "spark.sql.shuffle.partitions": "16"})
    events = [update(seq, name) for seq, name in enumerate([*NAMES, "/huge"])] + [
        removal(1000, NAMES[0])
    ]
    stored_triples = [row[1:] for row in TRIPLES]
    return Tables(
        spark,
        make_tables(
            triples=TRIPLES + TRIPLES[::50],
            store_triples=stored_triples,
            change_events=events,
        ),
    )


@pytest.fixture
def two_partitions(tables, configure) -> None:
    """Use two shuffle partitions, so any shuffle with the session default puts half of its rows in one task."""
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def write_shuffles(monkeypatch) -> list[ShuffleStats]:
    """Collect shuffle statistics for each Parquet write derived from triples."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan()
        if plan.nodeName() == "AdaptiveSparkPlan" and "o_lang" in plan.toString():
            shuffles.extend(collect_shuffle_stats(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return shuffles


def test_graphs_unchanged_by_large_merge_are_read_without_shuffle(
    spark, tables, output
):
    graphs = GraphTable(output)
    invalidated_uris = {BASE + name for name in NAMES[:40]}
    fetched = [
        row
        for name in NAMES[:30]
        for row in graph_with_titles(BASE + name, 5, version=1)
    ]
    graphs.create(tables.read("triples"))
    graphs.merge(
        make_df(spark, fetched, SCHEMAS["triples"]),
        make_df(spark, [(uri,) for uri in invalidated_uris], "doc_uri string"),
    )
    assert row_multiset(graphs.current()) == Counter(
        fetched + [row for row in TRIPLES if row[0] not in invalidated_uris]
    )
    assert (
        count_shuffled_rows("o", collect_shuffle_stats(graphs.current()))
        < len(TRIPLES) / 4
    )


def test_digests_for_selected_graphs_do_not_shuffle_triples(tables):
    triples = tables.read("triples")
    selected_uris = resources.get_resource_uris(triples).filter(
        ~F.col("uri").endswith("7")
    )
    expected_df = resources.compute_graph_digests(
        make_df(tables.spark, TRIPLES, SCHEMAS["triples"])
    )
    assert row_multiset(
        resources.compute_digests_for_uris(selected_uris, triples)
    ) == row_multiset(expected_df.filter(~F.col("doc_uri").endswith("7")))
    assert (
        count_shuffled_rows(
            "o",
            collect_shuffle_stats(
                resources.compute_digests_for_uris(selected_uris, triples)
            ),
        )
        == 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "purge_subtrees",
        "triple_store_patch",
        "triple_store_audit",
    ],
)
def test_job_shuffles_triples_without_skew(tables, output, write_shuffles, name):
    discover_jobs()[name](tables.spark, tables.folder).write.parquet(output.path)
    large_shuffles = [
        shuffle
        for shuffle in write_shuffles
        if "o" in shuffle.columns and shuffle.rows > len(TRIPLES) / 4
    ]
    assert max(shuffle.largest_share for shuffle in large_shuffles) < 0.25


def test_reading_purged_store_shuffles_triples_once(spark, tables, output):
    store = TripleStore(output, initial=tables.read("store_triples"))
    purged_uris = {BASE + name for name in NAMES[:40]}
    store.create()
    store.purge(make_df(spark, [(uri,) for uri in purged_uris] * 2, "s string"))
    assert row_multiset(store.read()) == Counter(
        row[1:] for row in TRIPLES if row[1] not in purged_uris
    )
    assert count_shuffled_rows("o", collect_shuffle_stats(store.read())) <= len(TRIPLES)


def test_store_excludes_initial_content_from_joins_on_updated_graphs(
    spark, tables, output
):
    store = TripleStore(output, initial=tables.read("store_triples"))
    uri = BASE + NAMES[0]
    store.create()
    for version in (1, 2, 2):
        with_content = partial(
            resources.with_graphs,
            triples=make_df(
                spark, graph_with_titles(uri, 3, version), SCHEMAS["triples"]
            ),
        )
        store.refresh(make_df(spark, [(uri,)], "uri string"), with_content)
    expected = graph_with_titles(uri, 3, version=2) + [
        row for row in TRIPLES if row[0] != uri
    ]
    assert row_multiset(store.read()) == Counter(row[1:] for row in expected)
    assert count_shuffled_rows("o", collect_shuffle_stats(store.read())) < 1.1 * len(
        TRIPLES
    )


def test_writing_batch_to_triple_store_shuffles_graphs_once(
    tables, output, write_shuffles
):
    Indexer(tables, [TripleStore(output)], output).run(tables.read("change_events"))
    assert count_shuffled_rows("o", write_shuffles) < 1.1 * len(TRIPLES)


def test_batch_above_broadcast_threshold_shuffles_few_unrelated_exports(
    spark, tables, scratch
):
    exports = [
        (i, f"urn:{i}", 200, b"<node%d/>" % i, timestamp_at(0)) for i in range(4000)
    ]
    append_table_file(tables.folder, "export_documents", exports)
    batch = scratch.store(
        make_df(spark, [row[1:2] for row in exports[:200]], "uri string")
    )
    result_df = Harvest(tables).with_content(ContentRequirement.EXPORT, batch)
    assert row_multiset(result_df) == Counter((row[1], row[3]) for row in exports[:200])
    assert (
        max(shuffle.rows for shuffle in collect_shuffle_stats(result_df))
        < len(exports) / 4
    )


def test_batch_above_broadcast_threshold_shuffles_few_unrelated_graphs(
    spark, tables, scratch
):
    uris = {BASE + name for name in NAMES[:40]}
    batch = scratch.store(
        make_df(spark, [(uri,) for uri in (*uris, None)] * 2, "uri string")
    )
    result_df = Harvest(tables).with_content(ContentRequirement.RDF, batch)
    assert row_multiset(result_df) == Counter(
        [row for row in TRIPLES + TRIPLES[::50] if row[0] in uris] * 2
    )
    assert count_shuffled_rows("o", collect_shuffle_stats(result_df)) < len(TRIPLES) / 4


def test_huge_graph_is_stored_compared_and_replaced_without_skew(
    spark, tables, output, scratch, write_shuffles
):
    store = GraphStore(output, tables.vocabulary)
    fetched = TRIPLES[10:-2] + TRIPLES[-1:]
    store.create(tables.read("triples"))
    store.refresh(scratch.store(make_df(spark, fetched, SCHEMAS["triples"])))
    assert row_multiset(store.graphs.current()) == Counter(fetched)
    assert row_multiset(store.changes.read()) == Counter(
        [(BASE + NAMES[0], "deleted"), (HUGE_GRAPH_URI, "changed")]
    )
    assert (
        max(
            shuffle.largest_share
            for shuffle in write_shuffles
            if shuffle.rows > len(TRIPLES) / 4
        )
        < 0.25
    )


def test_huge_graph_is_fetched_for_multiple_sinks_without_skew(
    tables, output, write_shuffles
):
    indexer = Indexer(tables, [TripleStore(output), RdfFiles(output)], output)
    uris = [HUGE_GRAPH_URI, *(BASE + name for name in NAMES)]
    requests = [
        (request_id, uri, "false", timestamp_at(request_id))
        for request_id, uri in enumerate(uris)
    ]
    indexer.run(requests=make_df(tables.spark, requests, SCHEMAS["reindex_requests"]))
    assert (
        max(
            shuffle.largest_share
            for shuffle in write_shuffles
            if shuffle.rows > len(TRIPLES) / 4
        )
        < 0.25
    )


def test_shared_graphs_are_shuffled_only_by_consuming_sinks(
    tables, output, write_shuffles
):
    store = TripleStore(output)
    Indexer(tables, [store, RdfFiles(output)], output).run(tables.read("change_events"))
    assert row_multiset(store.read()) == Counter(
        row[1:] for row in TRIPLES if row[0] != BASE + NAMES[0]
    )
    assert count_shuffled_rows("o", write_shuffles) < 2.1 * len(TRIPLES)


def test_shared_graphs_are_not_scanned_for_skew_detection(tables, output, write_scans):
    Indexer(tables, [TripleStore(output), RdfFiles(output)], output).run(
        tables.read("change_events")
    )
    graph_scans = [scan for scan in write_scans if "doc_uri" in scan.columns]
    assert all(scan.columns != {"doc_uri"} for scan in graph_scans)
    assert sum(not scan.path.endswith("triples.parquet") for scan in graph_scans) == 3


@pytest.mark.parametrize("unindexes", [False, True])
def test_shares_only_graphs_that_sinks_may_request(
    spark, tables, output, monkeypatch, unindexes
):
    non_indexable_uri = f"{BASE}/unmarked"
    file_sink = RdfFiles(output)
    shared_uris = set()
    append_table_file(
        tables.folder, "triples", graph(non_indexable_uri, indexable=False)
    )
    file_sink.unindexes = unindexes
    monkeypatch.setattr(
        file_sink,
        "apply",
        lambda batch: shared_uris.update(
            row.doc_uri for row in collect_rows(batch.graphs)
        ),
    )
    events = messages(spark, [update(1, NAMES[0]), update(2, "/unmarked")])
    Indexer(tables, [TripleStore(output), file_sink], output).run(events)
    assert shared_uris == {BASE + NAMES[0]} | (
        {non_indexable_uri} if unindexes else set()
    )


def test_triple_store_scans_steps_once_to_aggregate_and_once_to_write(
    tables, output, write_scans
):
    store = TripleStore(output)
    Indexer(tables, [store], output).run(tables.read("change_events"))
    assert row_multiset(store.read()) == Counter(
        row[1:] for row in TRIPLES if row[0] != BASE + NAMES[0]
    )
    assert (
        sum(
            "/steps/" in scan.path and "depth" not in scan.columns
            for scan in write_scans
        )
        == 2
    )


def test_latest_file_writes_are_read_with_parquet_filter_pushdown(spark, output):
    initial = [("a.nt", b"abc"), ("empty.nt", None), (None, b"x")]
    file_sink = RdfFiles(
        output, initial=make_df(spark, initial, "path string, content binary")
    )
    file_sink.create()
    assert row_multiset(file_sink.sizes()) == Counter([("a.nt", 3), ("empty.nt", None)])
    assert any(
        "IsNotNull(position.lane)" in scan.pushed_filters
        for scan in get_file_scans(file_sink.sizes())
    )


def test_precomputed_sizes_preserve_results_with_null_duplicate_or_unknown_keys(
    spark, tables, scratch
):
    append_table_file(
        tables.folder, "triples", [(None, *row[1:]) for row in TRIPLES[-2000:]]
    )
    uris = [HUGE_GRAPH_URI, BASE + NAMES[0]]
    triples = tables.read("triples")
    sizes = Harvest(tables).graph_sizes
    batch = scratch.store(
        make_df(
            spark,
            [(uri,) for uri in (*uris, None, "", f"{BASE}/unknown")] * 2,
            "uri string",
        )
    )
    expected = Counter([row for row in TRIPLES + TRIPLES[::50] if row[0] in uris] * 2)
    for known_sizes in (sizes, sizes.limit(0)):
        assert (
            row_multiset(resources.with_graphs(batch, triples, known_sizes)) == expected
        )
        assert row_multiset(
            resources.compute_digests_for_uris(batch, triples, known_sizes)
        ) == row_multiset(resources.compute_digests_for_uris(batch, triples))


def test_batch_above_broadcast_threshold_shuffles_few_unrelated_fields(
    spark, tables, scratch
):
    fields = [(f"urn:{i}", "ok", str(i)) for i in range(4000)]
    harvest = Harvest(tables)
    harvest.fields = scratch.store(
        make_df(spark, fields, "uri string, verdict string, fields string")
    )
    batch = scratch.store(
        make_df(spark, [row[:1] for row in fields[:200]], "uri string")
    )
    result_df = harvest.with_content(ContentRequirement.NAMED_FIELDS, batch)
    assert row_multiset(result_df) == Counter(row[::2] for row in fields[:200])
    assert (
        count_shuffled_rows("fields", collect_shuffle_stats(result_df))
        < len(fields) / 4
    )


@pytest.mark.usefixtures("tables")
def test_deduplicated_log_shuffles_few_rows_with_unique_keys(spark, output, scratch):
    rows = [(seq, f"note {seq}") for seq in (None, *range(4000))]
    schema = "seq bigint, note string"
    unseen_df = DeduplicatedLog(output, schema, "seq").unseen(
        scratch.store(make_df(spark, rows + rows[::40], schema))
    )
    assert row_multiset(unseen_df) == Counter(rows)
    assert (
        sum(
            shuffle.rows
            for shuffle in collect_shuffle_stats(unseen_df)
            if shuffle.columns != {"seq", "count"}
        )
        < len(rows) / 4
    )


@pytest.mark.parametrize("pick", [first_per_key, last_per_key])
def test_whole_row_selection_per_key_matches_default(spark, pick):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("b", None, "y"),
        (None, 3, "z"),
        (None, 4, "w"),
    ]
    df = make_df(spark, rows * 2, "key string, place int, note string")
    assert row_multiset(pick(df, ["key"], "place", whole=True)) == row_multiset(
        pick(df, ["key"], "place")
    )


def test_bulk_batch_sweeps_do_not_trigger_compaction(tables, output, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 30_000)
    store = TripleStore(output, initial=tables.read("store_triples"))
    Indexer(tables, [store], output).run(tables.read("change_events"))
    assert store.table.batches() == ["initial", "seq-1", "seq-1-sweeps"]
    for batch in ("small", "small-sweeps"):
        store.table.append(store.table.no_rows(), batch)
        assert store.table.is_fragmented()


@pytest.mark.usefixtures("many_partitions")
def test_search_does_not_shuffle_partially_matching_documents(spark, scratch):
    documents = {
        f"{a} {b}": {"a": str(a), "b": str(b)} for a in range(30) for b in range(30)
    }
    terms = [
        (value, field, doc_id)
        for doc_id, fields in documents.items()
        for field, value in fields.items()
    ]
    postings = make_df(
        spark, terms + terms[:2], "value string, field string, id string"
    )
    conditions = make_df(
        spark,
        [*terms, ("0", "a", "row")],
        "value string, field string, search_name string",
    )
    matches_df = matches(conditions, postings, scratch)
    shuffled_pair_counts = [
        shuffle.rows
        for shuffle in collect_shuffle_stats(matches_df)
        if {"search_name", "id"} <= shuffle.columns
    ]
    assert max(shuffled_pair_counts) < 2 * len(documents)
    assert row_multiset(matches_df) == Counter(
        [(doc_id, doc_id) for doc_id in documents]
        + [("row", f"0 {b}") for b in range(30)]
    )
