"""The indexer matches a sequential consumer regardless of batching, arrival order and interruptions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphwake.indexer import Indexer, SinkFailureError
from graphwake.operators.dispatch import ContentRequirement
from graphwake.sinks.base import Sink
from graphwake.sinks.recorder import RecorderSink
from graphwake.sinks.registry import create_builtin_sink, inventory
from graphwake.sinks.search import DocumentIndex
from graphwake.sources.tables import SCHEMAS, Tables
from graphwake.streaming.indexing import index_changes_stream
from tests.model import SequentialIndexer
from tests.support import (
    BASE,
    V,
    append_table_file,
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
)
from tests.tangle import generate_random_tables


def build_reference_indexer(data_dir: str) -> SequentialIndexer:
    return SequentialIndexer(data_dir).take_messages(
        read_table(data_dir, "change_events")
    )


def test_stream_matches_sequential_indexer_for_all_sinks(spark, sample_dir, output):
    assert (
        row_multiset(index_changes_stream(spark, sample_dir, output.path))
        == build_reference_indexer(sample_dir).inventory()
    )
    assert len(output.glob("steps/*/*")) == 3


def test_cached_lookups_refresh_when_harvest_changes_between_runs(
    spark, make_tables, output
):
    tables = Tables(spark, make_tables())
    recorder = RecorderSink(output)
    indexer = Indexer(tables, [recorder], output)
    with indexer.harvest:
        indexer.run(messages(spark, [update(1, "/a")]), keep_lookups=True)
        append_table_file(tables.folder, "triples", graph(f"{BASE}/a"))
        indexer.run(messages(spark, [update(2, "/a")]), keep_lookups=True)
    assert row_multiset(indexer.outcomes(recorder).select("seq", "outcome")) == Counter(
        [(1, "retrieval_failed"), (2, "update")]
    )


def test_failure_logs_for_multiple_sinks_scan_steps_once(
    spark, make_tables, output, write_scans
):
    tables = Tables(spark, make_tables(triples=graph(f"{BASE}/a")))
    indexer = Indexer(
        tables,
        [RecorderSink(output), RecorderSink(output, "other"), DocumentIndex(output)],
        output,
    )
    without_headers = (4, None, None, None, None, None, None, timestamp_at(4))
    indexer.run(
        messages(
            spark,
            [
                update(1, "/a"),
                update(2, "/b"),
                update(2, "/b"),
                removal(3, "/a"),
                without_headers,
            ],
        )
    )
    retrieval_failures = [
        (name, 2, 0, f"{BASE}/b", "retrieval_failed")
        for name in ("recorder", "other", "documents")
    ]
    failures = indexer.failures().select("sink", "seq", "depth", "uri", "reason")
    assert row_multiset(failures) == Counter(
        [("documents", 1, 0, f"{BASE}/a", "error_no_content"), *retrieval_failures]
    )
    log_columns = {"seq", "request_id", "depth", "uri", "action", "outcomes"}
    assert (
        sum(
            "/steps/" in scan.path and scan.columns == log_columns
            for scan in write_scans
        )
        == 1
    )


def test_reindex_is_applied_in_order_between_messages(spark, make_tables, output):
    tables = Tables(spark, make_tables(triples=graph(f"{BASE}/a") + graph(f"{BASE}/b")))
    store = create_builtin_sink("triples", tables, output)
    indexer = Indexer(tables, [store], output)
    indexer.run(messages(spark, [removal(10, "/a"), removal(11, "/b")]))
    requests = [
        (1, f"{BASE}/a", None, timestamp_at(0)),
        (2, f"{BASE}/b", "no", timestamp_at(0)),
        (3, None, None, timestamp_at(0)),
    ]
    indexer.run(requests=make_df(spark, requests, SCHEMAS["reindex_requests"]))
    indexer.run(messages(spark, [removal(12, "/b")]))

    assert [row.s for row in collect_rows(store.read())] == [f"{BASE}/a"]
    assert row_multiset(
        indexer.requests.read().select("request_id", "status")
    ) == Counter([(1, 200), (2, 200), (3, 400)])


@pytest.mark.parametrize(
    "stage", ["quarantine", "steps", "sinks/exports", "failures/exports"]
)
def test_next_run_recovers_from_interruption_before_any_stage(
    spark, make_tables, output, stage
):
    rows = {
        "triples": graph(f"{BASE}/a"),
        "export_documents": [(1, f"{BASE}/a", 200, b"<a/>", timestamp_at(0))],
    }
    tables = Tables(spark, make_tables(**rows))
    events = [
        update(1, "/a"),
        update(2, "/a"),
        update(3, "/a b"),
        update(4, "/unknown"),
    ]
    with stopping_before(stage):
        Indexer(tables, [create_builtin_sink("exports", tables, output)], output).run(
            messages(spark, events)
        )

    exports = create_builtin_sink("exports", tables, output)
    indexer = Indexer(tables, [exports], output)
    indexer.run(messages(spark, [*events, removal(5, "/b")]))
    assert row_multiset(exports.read().select("seq", "bytes")) == Counter(
        [(1, 4), (5, 0)]
    )
    assert row_multiset(indexer.failures().select("seq", "reason")) == Counter(
        [(2, "file_exists"), (4, "retrieval_failed")]
    )
    assert row_multiset(
        indexer.quarantine.read().select("identifier", "verdict")
    ) == Counter([("/a b", "invalid_uri")])


class FlakySink(RecorderSink):
    is_down = True

    def apply(self, batch):
        if self.is_down:
            raise ConnectionError("made-up outage")
        super().apply(batch)


def test_failed_sink_does_not_block_other_sinks_and_catches_up(
    spark, make_tables, output
):
    tables = Tables(spark, make_tables(triples=graph(f"{BASE}/a")))
    flaky_sink = FlakySink(output, "flaky")
    healthy_sink = RecorderSink(output)
    indexer = Indexer(tables, [flaky_sink, healthy_sink], output)
    with pytest.raises(SinkFailureError, match="flaky"):
        indexer.run(messages(spark, [update(1, "/a"), removal(2, "/b")]))
    assert (healthy_sink.read().count(), flaky_sink.read().count()) == (2, 0)
    assert indexer.waiting_batches() == {"flaky": ["seq-1"], "recorder": []}

    flaky_sink.is_down = False
    indexer.run()
    assert row_multiset(flaky_sink.read()) == row_multiset(healthy_sink.read())


def test_new_or_skipped_sinks_catch_up(spark, make_tables, output):
    tables = Tables(spark, make_tables(triples=graph(f"{BASE}/a")))
    first = RecorderSink(output, "first")
    second = RecorderSink(output, "second")
    for sink, event in ((first, update(1, "/a")), (second, removal(2, "/b"))):
        indexer = Indexer(tables, [sink], output)
        indexer.run(messages(spark, [event]))
        indexer.compact()
    Indexer(tables, [first], output).run()
    assert (
        row_multiset(first.read())
        == row_multiset(second.read())
        == Counter([(f"{BASE}/a", True, False), (f"{BASE}/b", False, True)])
    )


class SpySink(Sink):
    def __init__(self, name, content_type):
        self.content_type = content_type
        super().__init__(name)
        self.handed = []

    def apply(self, batch):
        self.handed.append(batch.with_content(batch.deliveries.select("uri")).columns)


def test_sink_receives_only_required_content_and_each_message_once(
    spark, make_tables, output
):
    tables = Tables(spark, make_tables(triples=graph(f"{BASE}/a")))
    spies = [
        SpySink(requirement.name.lower(), requirement)
        for requirement in ContentRequirement
    ]
    for _ in range(2):
        Indexer(tables, spies, output).run(messages(spark, [update(1, "/a")]))
    assert {spy.name: spy.handed for spy in spies} == {
        "named_fields": [["uri", "fields"]],
        "rdf": [["uri", "s", "s_kind", "p", "o", "o_kind", "o_datatype", "o_lang"]],
        "export": [["uri", "content"]],
        "none": [["uri"]],
    }


def test_later_batches_read_updated_harvest(spark, make_tables, output):
    parent, child = f"{BASE}/a", f"{BASE}/a/b"
    tables = Tables(spark, make_tables(triples=graph(parent) + graph(child)))
    store = create_builtin_sink("triples", tables, output)
    indexer = Indexer(tables, [store], output)
    indexer.run(messages(spark, [update(1, "/a"), update(2, "/a/b")]))

    # The parent now links to its child, but the link is not in the store when the removal is processed.
    append_table_file(
        tables.folder, "triples", graph(parent, link(parent, V.contains, child))
    )
    append_table_file(
        tables.folder, "triples", graph(f"{BASE}/c", text(f"{BASE}/c", V.title, "new"))
    )
    indexer.run(messages(spark, [removal(3, "/a"), update(4, "/c")]))
    assert row_multiset(store.sizes()) == Counter([(child, 1), (f"{BASE}/c", 2)])


def test_rejects_duplicate_or_invalid_sink_names(spark, make_tables, output):
    with pytest.raises(ValueError, match="name of its own"):
        Indexer(
            Tables(spark, make_tables()),
            [RecorderSink(output), RecorderSink(output)],
            output,
        )
    with pytest.raises(ValueError, match="can't name a sink"):
        RecorderSink(output, "../elsewhere")


@pytest.mark.parametrize("seed", [3, 4])
def test_triple_store_matches_sequential_replay(spark, make_tables, output, seed):
    rows = generate_random_tables(seed, messages=120)
    tables = Tables(spark, make_tables(**rows))
    store = create_builtin_sink("triples", tables, output)
    indexer = Indexer(tables, [store], output)
    events = read_table(tables.folder, "change_events")
    late_seqs = set(random.Random(seed).sample([row.seq for row in events], 30))

    indexer.run(tables.read("change_events").filter(~F.col("seq").isin(late_seqs)))
    on_time_reference = SequentialIndexer(tables.folder).take_messages(
        [row for row in events if row.seq not in late_seqs]
    )
    assert row_multiset(store.read()) == on_time_reference.stored_triples()
    indexer.run(tables.read("change_events"))
    assert (
        row_multiset(store.read())
        == build_reference_indexer(tables.folder).stored_triples()
    )
