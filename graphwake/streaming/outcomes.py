"""Monitor the running indexer by counting step outcomes per batch and sink."""

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from graphwake.indexer import Indexer
from graphwake.operators.dispatch import count_outcomes, outcome_count_aggregates
from graphwake.sinks.base import Sink
from graphwake.sinks.registry import registered_sinks
from graphwake.sources.tables import Tables
from graphwake.storage.folders import resolve_output_folder
from graphwake.storage.journal import KeyedTable
from graphwake.streaming.indexing import (
    ARRIVALS,
    NumberedBatches,
    start_batched_indexing,
)

logger = logging.getLogger(__name__)

# Each cutoff ends one batch of `batch_outcomes_stream`; a final batch holds the remaining messages.
BATCH_CUTOFFS = (datetime(2025, 3, 12, tzinfo=UTC), datetime(2025, 3, 21, tzinfo=UTC))

_COUNTS_SCHEMA = (
    "array<struct<outcome: string, steps: bigint, cascaded: bigint, last_seq: bigint>>"
)


@dataclass(frozen=True)
class TriggerReport:
    """Metrics for one trigger of the stream."""

    trigger: int
    seconds: float
    messages: int

    steps: dict[tuple[str, str, str], int]
    """Step counts keyed by (batch name, sink, outcome)."""


class OutcomeRecorder:
    """Records outcome counts for each batch ``indexer`` delivers from now on, in its ``outcomes`` table.

    A batch is counted just before it is written to the sinks, and its counts become visible as each sink completes it.
    A batch replayed after a restart or failure overwrites its earlier counts, so none are lost or duplicated.
    """

    def __init__(self, indexer: Indexer):
        self.indexer = indexer
        schema = f"name string, sink string, counts {_COUNTS_SCHEMA}, serial bigint"
        self.table = KeyedTable(
            indexer.output / "outcomes", schema, ["name", "sink"], "serial"
        )
        self._listeners: list[_ProgressReporter] = []
        indexer.watchers.append(self._count)

    def read(self) -> DataFrame:
        """Return the ``steps`` and ``cascaded`` counts and the ``last_seq`` per ``batch``, ``sink`` and ``outcome``.

        ``batch`` is the batch number for message batches. It is null for reindex requests, redeliveries and backfills
        of new sinks.
        """
        pending = [
            f"{sink} {name}"
            for sink, names in self.indexer.waiting_batches().items()
            for name in names
        ]
        finished = self.table.current().filter(
            ~F.concat_ws(" ", "sink", "name").isin(pending)
        )
        name = F.col("name")
        batch_number = F.when(
            name.startswith(f"{self.indexer.messages.key}-"),
            F.substring_index(name, "-", -1).cast("int"),
        )
        counts = finished.select(
            batch_number.alias("batch"), "sink", F.inline("counts")
        )
        return counts.groupBy("batch", "sink", "outcome").agg(
            *outcome_count_aggregates()
        )

    @contextmanager
    def reporting(
        self, publish: Callable[[TriggerReport], None] = logger.info
    ) -> Iterator[None]:
        """Call ``publish`` with a report after each trigger of the indexer's stream while the context is active.

        Reports are meant for dashboards and alerts. They come from another thread, and the last may be lost on shutdown.
        """
        streams = self.indexer.spark.streams
        reporter = _ProgressReporter(self.indexer.output.path, publish)
        streams.addListener(reporter)
        self._listeners.append(reporter)
        try:
            yield
        finally:
            self._listeners.remove(reporter)
            # Drain the listener bus first: Spark delivers events asynchronously and drops them for removed listeners.
            self.indexer.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            streams.removeListener(reporter)

    def _count(self, batch_name: str, steps: DataFrame, sinks: Sequence[Sink]) -> None:
        entry = F.struct("outcome", "steps", "cascaded", "last_seq")
        observation = Observation()
        counts = count_outcomes(steps, [sink.name for sink in sinks])
        rows = counts.groupBy("sink").agg(F.collect_list(entry).alias("counts"))
        # There is only one row per sink, so collect them as an observed metric during the write to avoid another pass.
        rows = rows.observe(
            observation, F.collect_list(F.struct("sink", "counts")).alias("sinks")
        )
        self.table.tidy()
        serial = self.table.next_serial()
        self.table.append(
            rows.withColumns({"name": F.lit(batch_name), "serial": F.lit(serial)}),
            str(serial),
        )
        for listener in self._listeners:
            for sink, sink_counts in observation.get["sinks"]:
                listener.unreported.extend(
                    ((batch_name, sink, count.outcome), count.steps)
                    for count in sink_counts
                )


class _ProgressReporter(StreamingQueryListener):
    """Combines Spark's progress event for a trigger with the outcome counts of that trigger's indexer batches."""

    def __init__(self, query_name: str, publish: Callable[[TriggerReport], None]):
        self.unreported: deque[tuple[tuple[str, str, str], int]] = deque()
        self._query_name = query_name
        self._publish = publish

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: there is nothing to report yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name == self._query_name and ARRIVALS in progress.observedMetrics:
            step_counts = dict(
                self.unreported.popleft() for _ in range(len(self.unreported))
            )
            message_count = progress.observedMetrics[ARRIVALS]["messages"]
            self._publish(
                TriggerReport(
                    progress.batchId,
                    progress.batchDuration / 1000,
                    message_count,
                    step_counts,
                )
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """No-op: the caller sees how the query ended through ``awaitTermination``."""


def split_at_seqs(
    messages: DataFrame, end_seqs: Sequence[int | None]
) -> NumberedBatches:
    """Split messages into batches numbered from 1: one per inclusive bound in ``end_seqs``, plus one for the rest."""
    candidates = (
        F.when(F.col("seq") <= F.lit(end), number)
        for number, end in enumerate(end_seqs, start=1)
    )
    batch_number = F.coalesce(*candidates, F.lit(len(end_seqs) + 1))
    return [
        (number, messages.filter(batch_number == number))
        for number in range(1, len(end_seqs) + 2)
    ]


def batch_outcomes_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
    publish: Callable[[TriggerReport], None] = logger.info,
) -> DataFrame:
    """Stream the messages to all registered sinks and record step outcomes per batch and sink.

    Each batch ends at the last message received before its cutoff in ``cuts``, and keeps its number even if it is
    empty. Returns the outcome counts, which a restart neither loses nor duplicates; see ``OutcomeRecorder``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    indexer = Indexer(
        tables, registered_sinks(tables, folder, is_streamed=True), folder
    )
    recorder = OutcomeRecorder(indexer)
    end_seq_aggs = (
        F.max(F.when(F.col("received_ts") < cutoff, F.col("seq"))) for cutoff in cuts
    )
    end_seqs = tables.read("change_events").agg(F.array(*end_seq_aggs)).first()[0]
    with recorder.reporting(publish):
        query = start_batched_indexing(
            indexer,
            tables.stream("change_events"),
            lambda batch, _batch_id: split_at_seqs(batch, end_seqs),
        )
        query.awaitTermination()
    indexer.run()
    return recorder.read()
