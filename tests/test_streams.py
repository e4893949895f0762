"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries, restarts and redelivery."""

import json
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from graphwake.indexer import Indexer
from graphwake.operators.steps import Clock
from graphwake.sinks.triples import TripleStore
from graphwake.sources.messages import parse_kafka_records
from graphwake.sources.tables import SCHEMAS, Tables
from graphwake.statements import statement
from graphwake.storage.journal import Journal
from graphwake.streaming import indexing, monitors
from graphwake.streaming.landing import MessageLoader
from tests.support import (
    BASE,
    V,
    append_table_file,
    arrow_table,
    timestamp_at,
    row_multiset,
    make_df,
    graph,
    messages,
    removal,
    collect_rows,
    run_duckdb_query,
)
from tests.tangle import generate_random_tables

KAFKA_RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, headers array<struct<key: string, value: binary>>"

# Maps each job to the tables it streams in addition to change_events.
JOBS = {
    monitors.live_state_stream: [],
    monitors.redelivery_filter_stream: [],
    monitors.change_rate_stream: [],
    monitors.edit_bursts_stream: [],
    monitors.message_enrichment_stream: [],
    monitors.fetch_lag_stream: ["export_documents"],
    indexing.indexer_service_stream: ["reindex_requests"],
}


def crash_after_each_batch(monkeypatch) -> None:
    """Fail the stream after a micro-batch is written but before it is committed, so it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("made-up crash")

        return original_foreach_batch(writer, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_reference_sql_after_random_batches_crash_and_compaction(
    spark, make_tables, output, monkeypatch, job
):
    monkeypatch.setattr(Journal, "is_fragmented", lambda table: len(table.parts()) > 1)
    rows_by_table = generate_random_tables(seed=5)
    rng = random.Random(0)
    streamed_tables = {
        name: rows_by_table.pop(name) for name in ["change_events", *JOBS[job]]
    }
    shuffled_tables = {
        name: rng.sample(rows, len(rows)) for name, rows in streamed_tables.items()
    }
    data_dir = make_tables(**rows_by_table)
    for batch_index in range(3):
        for name, rows in shuffled_tables.items():
            append_table_file(data_dir, name, rows[batch_index::3])
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                crash_after_each_batch(patch)
                job(spark, data_dir, output.path)
        else:
            result_df = job(spark, data_dir, output.path)
    assert (
        row_multiset(result_df)
        == run_duckdb_query(data_dir, statement(job.__name__))[1]
    )


def test_resumed_stream_ingests_rewritten_and_new_files_without_duplicates(
    spark, make_tables, output
):
    events = [removal(seq, f"/{seq}") for seq in range(4)]
    data_dir = make_tables(
        sinks=[("recorder", "NO_CONTENT", "ALL", False)], change_events=events[:2]
    )
    indexing.index_changes_stream(spark, data_dir, output.path)
    pq.write_table(
        arrow_table(events[1:3], SCHEMAS["change_events"]),
        f"{data_dir}/change_events.parquet/part-0.parquet",
    )
    assert indexing.index_changes_stream(spark, data_dir, output.path).count() == 3
    append_table_file(data_dir, "change_events", events[3:])
    result_df = indexing.index_changes_stream(spark, data_dir, output.path)
    assert row_multiset(result_df.select("entry")) == Counter(
        (f"{BASE}/{seq}",) for seq in range(4)
    )
    assert [
        spark.read.parquet(part).count() for part in output.glob("messages/*/*")
    ] == [2, 1, 1]


def test_stream_with_trigger_interval_runs_until_stopped(spark, make_tables, output):
    data_dir = make_tables(
        sinks=[("recorder", "NO_CONTENT", "ALL", False)],
        change_events=[removal(1, "/a")],
    )

    def wait_for_batch(batch_id: int) -> None:
        while not (
            future.done() or (output / f"checkpoint/commits/{batch_id}").exists()
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            indexing.index_changes_stream,
            spark,
            data_dir,
            output.path,
            every="1 second",
        )
        wait_for_batch(0)
        append_table_file(f"{data_dir}/next", "change_events", [removal(2, "/b")])
        Path(data_dir, "next/change_events.parquet/part-0.parquet").rename(
            f"{data_dir}/change_events.parquet/next.parquet"
        )
        wait_for_batch(1)
        for query in spark.streams.active:
            query.stop()
    assert future.result().count() == 2


def test_backlog_is_split_into_seq_ranges_by_time_and_size(spark):
    backlog_df = messages(spark, [removal(seq, "/a") for seq in range(100, 220)])

    def collect_batch_seqs(*limits) -> list[list[int]]:
        return [
            sorted(row.seq for row in collect_rows(batch_df))
            for batch_df in indexing.split_into_batches(backlog_df, *limits)
        ]

    assert collect_batch_seqs(timedelta(minutes=1)) == [
        [*range(100, 120)],
        [*range(120, 180)],
        [*range(180, 220)],
    ]
    size_limited_batches = collect_batch_seqs(None, 2000)
    assert (
        sum(size_limited_batches, []) == [*range(100, 220)]
        and len(size_limited_batches) == 4
    )


def test_message_loader_deduplicates_messages_and_quarantines_invalid_records(
    spark, output, tmp_path
):
    message = {
        "seq": 1,
        "message_id": " \xe9\n",
        "base_url": "",
        "received_ts": "2025-03-03T00:00:00.000123Z",
    }
    valid_line = json.dumps(message)
    # Intentionally invalid lines, mapped to their expected quarantine reasons.
    invalid_lines = {
        valid_line[:-1]: "bad_json",
        valid_line + "}": "bad_json",
        '{"seq": "one"}': "wrong_type",
        "{}": "no_arrival",
    }
    landing_dir = Path(tmp_path, "landing")
    landing_dir.mkdir()
    loader = MessageLoader(output)
    for filename, lines in {
        "a.json": [valid_line, "", *invalid_lines, valid_line],
        "b.json": [valid_line],
    }.items():
        (landing_dir / filename).write_text("\n".join(lines))
        loader.start(str(landing_dir)).awaitTermination()

    assert row_multiset(loader.messages.read()) == Counter(
        [(1, " \xe9\n", "", None, None, None, None, timestamp_at(0.000123))]
    )
    assert row_multiset(loader.quarantine.read().select("raw", "reason")) == Counter(
        invalid_lines.items()
    )


def test_kafka_headers_are_parsed_into_message_columns(spark):
    pairs = [
        ("messageId", b"m"),
        ("identifier", b"/old"),
        ("identifier", b"/a"),
        ("baseURL", b"\xff"),
    ]
    headers = [{"key": key, "value": value} for key, value in pairs]
    records_df = make_df(
        spark,
        [(3, 2, timestamp_at(0), headers), (0, 0, timestamp_at(1), None)],
        KAFKA_RECORD_SCHEMA,
    )
    assert row_multiset(parse_kafka_records(records_df)) == Counter(
        [
            (
                2 * 65536 + 3,
                "m",
                None,
                "/a",
                None,
                None,
                timestamp_at(0),
                timestamp_at(0),
            ),
            (0, None, None, None, None, None, timestamp_at(1), timestamp_at(1)),
        ]
    )


def test_removal_from_lagging_kafka_partition_is_ordered_after_earlier_reindex(
    spark, make_tables, output
):
    def make_kafka_message(
        partition: int, offset: int, seconds: int, identifier: str, event_type: str
    ):
        header_values = {
            "messageId": "m",
            "baseURL": BASE,
            "identifier": identifier,
            "eventType": event_type,
        }
        headers = [
            {"key": key, "value": value.encode()}
            for key, value in header_values.items()
        ]
        return parse_kafka_records(
            make_df(
                spark,
                [(partition, offset, timestamp_at(seconds), headers)],
                KAFKA_RECORD_SCHEMA,
            )
        )

    tables = Tables(spark, make_tables(triples=graph(f"{BASE}/a")))
    store = TripleStore(output)
    first_message_df = make_kafka_message(0, 100, 1, "/other", V.node_added)
    with pytest.raises(ValueError, match="only be ordered by arrival"):
        Indexer(tables, [store], output, Clock.SEQUENCE).run(first_message_df)
    Indexer(tables, [store], output).run(first_message_df)
    request_df = make_df(
        spark, [(1, f"{BASE}/a", "false", timestamp_at(2))], SCHEMAS["reindex_requests"]
    )
    Indexer(tables, [store], output).run(requests=request_df)
    assert store.read().count() == 1
    Indexer(tables, [store], output).run(
        make_kafka_message(1, 5, 3, "/a", V.node_removed)
    )
    assert store.read().count() == 0
