"""Sinks remain correct when the harvest changes between batches, during an outage, or after messages arrive."""

import copy
from collections import Counter

import pytest

from graphwake.indexer import Indexer, SinkFailureError
from graphwake.sinks.registry import create_builtin_sink, inventory
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location
from graphwake.storage.graphs import GraphTable
from graphwake.streaming.indexing import start_indexing
from tests.model import accepted_messages, file_path
from tests.support import (
    BASE,
    V,
    append_table_file,
    timestamp_at,
    row_multiset,
    graph,
    messages,
    read_table,
    removal,
    collect_rows,
    text,
    update,
)

A = f"{BASE}/a"


def graph_with_transform_key(uri: str) -> list[tuple]:
    return graph(uri, text(uri, V.has_transform, "k"))


def response(response_id: int, title: str) -> list[tuple]:
    return [
        (
            response_id,
            A,
            "k",
            200,
            f'[{{"title": ["{title}"]}}]',
            timestamp_at(response_id),
        )
    ]


def titles(index) -> list[str]:
    return [row.fields[1]["vals"][0] for row in collect_rows(index.read())]


def test_stream_with_redelivery_indexes_late_content_without_new_message(
    spark, make_tables, output
):
    tables = Tables(
        spark,
        make_tables(
            triples=graph_with_transform_key(A), change_events=[update(1, "/a")]
        ),
    )
    index = create_builtin_sink("search", tables, output)
    indexer = Indexer(tables, [index], output)
    query = start_indexing(
        indexer, tables.stream("change_events"), every="1 second", redelivers=True
    )
    try:
        query.processAllAvailable()
        assert titles(index) == []
        append_table_file(tables.folder, "transform_results", response(1, "landed"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert titles(index) == ["landed"]


def test_applies_removal_and_logs_failed_update_when_content_is_lost_during_outage(
    spark, make_tables, output
):
    data_dir = make_tables(
        triples=graph_with_transform_key(A),
        transform_results=[(1, A, "k", 200, "[{}]", timestamp_at(0))],
        export_documents=[(1, A, 200, b"<a/>", timestamp_at(0))],
        search_docs=[(A, [{"field": "id", "vals": [A]}], None)],
        store_triples=[text(A, V.title, "old")],
        stored_files=[(f"{file_path(A)}.nt", "snapshots", b"old", timestamp_at(0))],
    )
    tables = Tables(spark, data_dir)

    def fail_fetches() -> None:
        append_table_file(
            data_dir, "transform_results", [(2, A, "k", 503, None, timestamp_at(1))]
        )
        append_table_file(
            data_dir, "export_documents", [(2, A, 503, None, timestamp_at(1))]
        )

    def clear_graphs() -> None:
        GraphTable(Location(spark, data_dir) / "graphs").create(
            tables.read("triples").limit(0)
        )

    for sink_names, remove_content, empty_file_suffix in (
        (["search", "exports"], fail_fetches, ".jcr.xml"),
        (["triples", "snapshots"], clear_graphs, ".nt"),
    ):
        sinks = [
            create_builtin_sink(name, tables, output / sink_names[0])
            for name in sink_names
        ]
        indexer = Indexer(tables, sinks, output / sink_names[0])
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SinkFailureError):
            for sink in sinks:
                patch.setattr(sink, "apply", None)
            indexer.run(messages(spark, [removal(1, "/a"), update(2, "/a")]))
        remove_content()
        indexer.run()
        assert collect_rows(inventory(sinks)) == [
            (sink_names[1], file_path(A) + empty_file_suffix, 0)
        ]
        failures = indexer.failures().select("sink", "seq", "reason")
        assert row_multiset(failures) == Counter(
            (name, 2, "retrieval_failed") for name in sink_names
        )
