"""Test that feeds for external servers publish each change exactly once, despite failures and crashes."""

import json
from collections import Counter

import pytest

from graphwake.indexer import Indexer
from graphwake.plans import feeds
from graphwake.sources.tables import Tables
from tests.model import SequentialIndexer
from tests.rdf_model import read_ntriples_line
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
    stopping_before,
    text,
    update,
)

A, B, C = f"{BASE}/a", f"{BASE}/b", f"{BASE}/c"


def build_reference_indexer(folder: str) -> SequentialIndexer:
    return SequentialIndexer(folder).take_messages(read_table(folder, "change_events"))


def test_applying_patch_to_initial_store_yields_final_store(spark, tangled_dir):
    store = {tuple(row) for row in read_table(tangled_dir, "store_triples")}
    for row in collect_rows(feeds.triple_store_patch(spark, tangled_dir)):
        triple = read_ntriples_line(row.line.removeprefix(row.operation))
        assert (triple in store) == (row.operation == "D")
        store ^= {triple}
    assert Counter(store) == build_reference_indexer(tangled_dir).stored_triples()


def test_applying_feed_to_initial_index_yields_final_index(spark, sample_dir):
    def drop_empty_fields(fields: dict) -> dict:
        return {name: values for name, values in fields.items() if values}

    index = {
        uri: drop_empty_fields(fields)
        for uri, fields in SequentialIndexer(sample_dir).search.items()
    }
    for row in collect_rows(feeds.search_update_feed(spark, sample_dir)):
        if row.operation == "delete":
            del index[row.id]
        else:
            assert index.get(row.id) != drop_empty_fields(json.loads(row.document))
            index[row.id] = drop_empty_fields(json.loads(row.document))
    assert index == {
        uri: drop_empty_fields(fields)
        for uri, fields in build_reference_indexer(sample_dir).search.items()
    }


@pytest.mark.parametrize(
    ("job", "table", "changes"),
    [
        (
            feeds.triple_store_patch,
            "patches",
            [(A, "A", 1), (A, "A", 1), (B, "A", 2), (C, "D", 2)],
        ),
        (feeds.search_update_feed, "feeds", [(A, "add", 1), (C, "delete", 2)]),
    ],
)
def test_crash_between_sink_and_feed_writes_loses_no_changes(
    spark, make_tables, output, job, table, changes
):
    folder = make_tables(
        triples=graph(
            A, text(A, V.has_transform, "k"), text(B, V.title, "stated by a")
        ),
        transform_results=[(1, A, "k", 200, "[{}]", timestamp_at(0))],
        store_triples=[text(C, V.title, "old")],
        search_docs=[(C, [{"field": "id", "vals": [C]}], None)],
        change_events=[update(1, "/a"), removal(2, "/b")],
    )
    job(spark, folder, output.path)
    append_table_file(folder, "change_events", [update(3, "/a"), removal(4, "/c")])
    with stopping_before(table):
        job(spark, folder, output.path)
    for offset in (0, 1):
        published = row_multiset(
            job(spark, folder, output.path, offset).drop("line", "document")
        )
        assert published == Counter(change for change in changes if change[-1] > offset)
