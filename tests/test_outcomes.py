"""Per-batch outcomes are recorded exactly once."""

from collections import Counter

import pytest

from graphwake.indexer import Indexer, SinkFailureError
from graphwake.sinks.recorder import RecorderSink
from graphwake.sources.tables import Tables
from graphwake.streaming.outcomes import OutcomeRecorder, batch_outcomes_stream
from tests.support import (
    BASE,
    V,
    append_table_file,
    timestamp_at,
    row_multiset,
    graph,
    link,
    messages,
    removal,
    collect_rows,
    stopping_before,
    update,
)

A, B = f"{BASE}/a", f"{BASE}/a/b"


@pytest.mark.parametrize("stage", ["outcomes", "failures/recorder"])
def test_batches_are_counted_once_across_restart_and_empty_batch_keeps_its_number(
    spark, make_tables, output, stage
):
    data_dir = make_tables(
        sinks=[("recorder", "NO_CONTENT", "ALL", False)],
        triples=graph(A)
        + graph(B, link(B, V.rdf_type, V.binary_description), link(B, V.has_parent, A)),
        change_events=[
            update(1, "/a/b"),
            update(1, "/a/b"),
            update(2, "/a b"),
            removal(30, "/a"),
            update(31, "/c"),
        ],
    )
    first_batch_outcome = (1, "recorder", "update", 2, 1, 1)
    with stopping_before(stage, after_writes=1):
        batch_outcomes_stream(
            spark, data_dir, output.path, [timestamp_at(10), timestamp_at(20)]
        )
    assert collect_rows(
        OutcomeRecorder(
            Indexer(Tables(spark, data_dir), [RecorderSink(output)], output)
        ).read()
    ) == [first_batch_outcome]

    outcomes_df = batch_outcomes_stream(
        spark, data_dir, output.path, [timestamp_at(10), timestamp_at(20)]
    )
    last_batch_outcomes = [
        (3, "recorder", "remove", 1, 0, 30),
        (3, "recorder", "retrieval_failed", 1, 0, 31),
    ]
    assert row_multiset(outcomes_df) == Counter(
        [first_batch_outcome, *last_batch_outcomes]
    )


def test_running_stream_reports_message_and_outcome_counts(spark, make_tables):
    events = [update(1, "/a"), update(2, "/a b"), removal(3, "/a")]
    reports = []
    data_dir = make_tables(
        sinks=[("recorder", "NO_CONTENT", "ALL", False)],
        triples=graph(A),
        change_events=events,
    )
    batch_outcomes_stream(
        spark, data_dir, cuts=[timestamp_at(2), timestamp_at(3)], publish=reports.append
    )
    expected_steps = {
        ("seq-1-1", "recorder", "update"): 1,
        ("seq-3-3", "recorder", "remove"): 1,
    }
    assert [(report.messages, report.steps) for report in reports] == [
        (3, expected_steps)
    ]


def test_records_actual_outcomes_when_failed_sink_catches_up(
    spark, make_tables, output
):
    tables = Tables(spark, make_tables())
    lagging_sink = RecorderSink(output, "late")
    indexer = Indexer(tables, [lagging_sink, RecorderSink(output)], output)
    outcome_recorder = OutcomeRecorder(indexer)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SinkFailureError):
        patch.setattr(lagging_sink, "apply", None)
        indexer.run(messages(spark, [update(1, "/a")]))
    append_table_file(tables.folder, "triples", graph(A))
    indexer.run()
    assert row_multiset(outcome_recorder.read()) == Counter(
        [(1, "recorder", "retrieval_failed", 1, 0, 1), (1, "late", "update", 1, 0, 1)]
    )
