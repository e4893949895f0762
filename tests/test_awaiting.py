"""Test that updates awaiting content have the same outcomes as a sequential, time-ordered replay of both streams."""

import json
import random
from collections import Counter
from datetime import timedelta

import pytest

from graphwake.sources.tables import Tables
from graphwake.statements import statement
from graphwake.streaming.awaiting import DeferredIndexer, awaited_content_stream
from tests.model import RepositoryModel, accepted_messages, classify_body
from tests.support import (
    BASE,
    V,
    append_table_file,
    timestamp_at,
    row_multiset,
    graph,
    read_table,
    removal,
    collect_rows,
    run_duckdb_query,
    stopping_before,
    text,
    update,
)

HOUR = 3600


def graph_with_transform_key(name: str, source: str | None = None) -> list[tuple]:
    return graph(
        f"{BASE}/{name}", text(source or f"{BASE}/{name}", V.has_transform, "k")
    )


def expected_by_replay(folder: str) -> Counter:
    repository = RepositoryModel(folder)
    value_counts = {
        row.id: sum(len(entry["vals"]) for entry in row.fields)
        for row in read_table(folder, "search_docs")
    }
    timeline = [
        (row.fetched_ts, 0, row.fetch_id, None, row)
        for row in set(read_table(folder, "transform_results"))
    ]
    accepted = accepted_messages(read_table(folder, "change_events"))
    timeline += [(row.received_ts, 1, row.seq, uri, row) for uri, row in accepted]
    latest_responses, pending, results = {}, {}, {}

    def apply_latest_response(seq: int, uri: str, outcome: str) -> None:
        response = latest_responses.get(repository.transform(uri))
        if (
            response
            and response.status == 200
            and (fields := classify_body(response.body)[1]) is not None
        ):
            results[seq, uri] = outcome, response.fetch_id
            value_counts[uri] = sum(map(len, {**fields, "id": [uri]}.values()))

    for ts, is_message, record_id, uri, row in sorted(timeline):
        pending = {
            pending_uri: (seq, since)
            for pending_uri, (seq, since) in pending.items()
            if ts - since <= timedelta(hours=1)
        }
        if not is_message:
            latest_responses[row.uri, row.transform_key] = row
            for pending_uri, (seq, _) in pending.items():
                if repository.transform(pending_uri) == (row.uri, row.transform_key):
                    apply_latest_response(seq, pending_uri, "after_wait")
            continue
        if (
            uri in pending
            and results[previous_key := (pending.pop(uri)[0], uri)][1] is None
        ):
            results[previous_key] = "superseded", None
        if row.event_type == V.node_removed:
            value_counts.pop(uri, None)
        elif repository.is_indexable(uri) and repository.transform(uri)[1] is not None:
            pending[uri], results[record_id, uri] = (record_id, ts), ("expired", None)
            apply_latest_response(record_id, uri, "at_once")
    return Counter(
        (seq, uri, *result, value_counts.get(uri))
        for (seq, uri), result in results.items()
    )


@pytest.mark.usefixtures("many_partitions")
def test_matches_replay_despite_out_of_order_batches_duplicates_and_crash(
    spark, make_tables, output
):
    rng = random.Random(0)
    names = [f"r{i}" for i in range(120)]
    sources = {
        name: "urn:shared" if name in names[:2] else f"{BASE}/{name}" for name in names
    }
    folder = make_tables(
        triples=[
            row
            for name in names[:-5]
            for row in graph_with_transform_key(name, sources[name])
        ]
        + graph(f"{BASE}/{names[-1]}"),
        link_headers=[
            (f"{BASE}/{name}", 0, f"<{source}>; rel=describedby")
            for name, source in sources.items()
        ],
        search_docs=[
            (f"{BASE}/{name}", [{"field": "old", "vals": ["x"] * 9}], None)
            for name in names[::2]
        ],
    )

    def random_timestamp():
        return timestamp_at(rng.randrange(16) * HOUR / 2)

    def random_body() -> str:
        return rng.choice(
            ["[", *(json.dumps([{"a": ["x"] * size}]) for size in range(5))]
        )

    events = [
        (
            *rng.choice([update] * 4 + [removal])(n, f"/{rng.choice(names)}")[:-1],
            random_timestamp(),
        )
        for n in range(450)
    ]
    statuses = rng.choices([200, 200, 503], k=450)
    responses = [
        (n, sources[rng.choice(names)], "k", status, random_body(), random_timestamp())
        for n, status in enumerate(statuses)
    ]
    for batch_slice in (slice(0, 200), slice(150, 300), slice(300, None)):
        append_table_file(folder, "change_events", events[batch_slice] + events[:10])
        append_table_file(
            folder, "transform_results", responses[batch_slice] + responses[:10]
        )
        if batch_slice.start == 150:
            with stopping_before("sinks/search"):
                awaited_content_stream(spark, folder, output.path)
        else:
            assert row_multiset(
                awaited_content_stream(spark, folder, output.path)
            ) == expected_by_replay(folder)
    assert {row[2] for row in expected_by_replay(folder)} == {
        "after_wait",
        "at_once",
        "superseded",
        "expired",
    }
    assert run_duckdb_query(folder, statement("awaited_content_stream"))[
        1
    ] == expected_by_replay(folder)


def test_update_is_delivered_when_content_arrives_or_logged_on_expiry(
    spark, make_tables, output
):
    events = [update(1, "/a"), update(2, "/b"), update(3, "/a b"), update(HOUR, "/c")]
    tables = Tables(
        spark,
        make_tables(
            triples=graph_with_transform_key("a")
            + graph_with_transform_key("b")
            + graph_with_transform_key("c"),
            change_events=events,
        ),
    )

    def run_and_get_outcomes() -> dict[int, str]:
        indexer.start(
            tables.stream("change_events"), tables.stream("transform_results")
        ).awaitTermination()
        return dict(collect_rows(indexer.outcomes().select("seq", "outcome")))

    indexer = DeferredIndexer(tables, output)
    assert (
        run_and_get_outcomes() == {1: "waiting", 2: "waiting", HOUR: "waiting"}
        and indexer.index.read().isEmpty()
    )
    responses = [
        (1, f"{BASE}/a", "k", 200, "[{}]", timestamp_at(HOUR + 1)),
        (2, f"{BASE}/b", "k", 200, "[{}]", timestamp_at(HOUR + 3)),
    ]
    append_table_file(tables.folder, "transform_results", responses)
    indexer = DeferredIndexer(tables, output)
    assert run_and_get_outcomes() == {1: "after_wait", 2: "expired", HOUR: "waiting"}
    assert [row.id for row in collect_rows(indexer.index.read())] == [f"{BASE}/a"]
    for _ in range(2):
        indexer.finish()
    assert row_multiset(indexer.expired.read().drop("uri")) == Counter(
        [(2, timestamp_at(HOUR + 2)), (HOUR, timestamp_at(2 * HOUR))]
    )
    assert [row.verdict for row in collect_rows(indexer.quarantine.read())] == [
        "invalid_uri"
    ]
