"""The indexer: ingests change messages and reindex requests, and keeps a set of sinks in sync.

Each batch is ingested, planned and delivered, and each stage writes its tables to the output folder::

    messages/  requests/    ingested records, with their verdict or response
    quarantine/             invalid messages, with their raw headers
    steps/                  the planned steps, with the outcome for each sink
    sinks/NAME/             the contents of each stored sink
    failures/NAME/          the steps that failed or were rejected at each sink
    mirrors/                bucketed copies of the harvested tables, created when a small batch queries large ones

Each stage processes the upstream batches it has not completed yet. An interrupted run is therefore
resumed by the next one, and a sink that failed, was omitted from a run or is new catches up later
without blocking the others. Outcomes and content always come from the same snapshot of the harvest.
"""

import logging
import operator
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.content_notes import ContentDigestStore
from graphwake.harvest import CONTENT_TABLES, BatchHarvest, Harvest
from graphwake.operators import dispatch, intake, reindex, resources
from graphwake.operators.dispatch import NOT_DUE, ContentRequirement
from graphwake.operators.frames import stacked
from graphwake.operators.lots import prefilter_by_keys
from graphwake.operators.steps import (
    FIRST_TICK,
    STEP_SCHEMA,
    Clock,
    messages_to_changes,
    reissue_superseded_steps,
    positions_after,
    visits_to_changes,
)
from graphwake.parallel import run_concurrently
from graphwake.sinks.base import UNINDEX, SinkBatch, Sink, ContentJoiner
from graphwake.sources.messages import is_ordered_by_seq
from graphwake.sources.tables import SCHEMAS, Tables
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal, DeduplicatedLog
from graphwake.storage.scratch import Scratch

logger = logging.getLogger(__name__)

MESSAGE_RECORD_SCHEMA = (
    f"{SCHEMAS['change_events']}, uri string, action string, verdict string"
)
REQUEST_RECORD_SCHEMA = f"{SCHEMAS['reindex_requests']}, uri string, is_recursive boolean, status int, message string"
FAILURE_RECORD_SCHEMA = (
    "seq bigint, request_id bigint, depth int, uri string, action string, reason string"
)

# Marker directory indicating that the output folder contains redelivered steps.
_REDELIVERED = "redelivered"

# Called before each delivery with the batch name, its steps with their ``outcomes``, and the target sinks.
BatchListener = Callable[[str, DataFrame, Sequence[Sink]], None]


class SinkFailureError(RuntimeError):
    """One or more sinks failed. The others are up to date, and the next run retries the failed ones."""


class Indexer:
    """Updates ``sinks`` from the harvested ``tables`` and stores its state under ``output``.

    ``clock`` defaults to the one the output folder already uses; a new folder uses ``seq`` if its messages are
    ordered by it. With ``merge_repeats``, equivalent requests in a batch are deduplicated and only the last is
    executed. This does not affect sinks that keep only the latest update per resource.
    """

    def __init__(
        self,
        tables: Tables,
        sinks: Sequence[Sink],
        output: Location,
        clock: Clock | None = None,
        merge_repeats: bool = False,
    ):
        if not sinks or len({sink.name.lower() for sink in sinks}) < len(sinks):
            raise ValueError(
                "An indexer needs at least one sink, and each sink a name of its own."
            )
        self.spark = tables.spark
        self.tables = tables
        self.sinks = list(sinks)
        self.output = output
        self.clock = clock
        self.merge_repeats = merge_repeats

        content_types = {
            content_type
            for sink in sinks
            for content_type in (sink.content_type, sink.spec.content_type)
        }
        other_tables = [
            name
            for content_type in content_types
            for name in CONTENT_TABLES.get(content_type, ())
        ]
        self.harvest = BatchHarvest(
            tables,
            output / "mirrors",
            other_tables,
            whole_graphs=ContentRequirement.RDF in content_types,
        )

        outcome_fields = ", ".join(f"`{sink.name}`: string" for sink in sinks)
        self.messages = DeduplicatedLog(
            output / "messages", MESSAGE_RECORD_SCHEMA, "seq"
        )
        self.requests = DeduplicatedLog(
            output / "requests", REQUEST_RECORD_SCHEMA, "request_id"
        )
        self.quarantine = Journal(output / "quarantine", MESSAGE_RECORD_SCHEMA)
        self.steps = Journal(
            output / "steps", f"{STEP_SCHEMA}, outcomes struct<{outcome_fields}>"
        )
        self.content = ContentDigestStore(output / "content")
        self.watchers: list[BatchListener] = [self._note_content]
        self._failures = {sink.name: self._failure_log(sink.name) for sink in sinks}
        self._breakdowns: dict[str, Exception] = {}

    def run(
        self,
        messages: DataFrame | None = None,
        requests: DataFrame | None = None,
        keep_lookups: bool = False,
    ) -> None:
        """Call ``process``, release the lookups, and raise ``SinkFailureError`` if any sink failed.

        With ``keep_lookups``, the caller must release ``harvest``, and the next run rebuilds only stale lookups.
        """
        with nullcontext() if keep_lookups else self.harvest:
            self.process(messages, requests)
        self.raise_if_behind()

    def process(
        self,
        messages: DataFrame | None = None,
        requests: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Ingest new messages and requests, and bring every sink up to date.

        A new batch's name is suffixed with ``number``, or with an auto-incrementing number if omitted.
        """
        self._breakdowns.clear()
        new_records = self._unseen(messages, requests)
        create_tasks = [
            partial(self._shielded, sink, sink.create) for sink in self.sinks
        ]
        if new_records or self.has_unfinished_batches():
            self.keep_to_one_clock(messages)
            ingest_tasks = [
                partial(log.record, df, number) for log, df in new_records.items()
            ]
            run_concurrently(
                self.spark, self.harvest.synchronize, *ingest_tasks, *create_tasks
            )
            run_concurrently(
                self.spark, self._set_unusable_aside, self._work_off_batches
            )
            self._tidy_records()
        else:
            run_concurrently(self.spark, *create_tasks)
        run_concurrently(
            self.spark,
            *(
                partial(self._shielded, sink, sink.finish_run)
                for sink in self._working_sinks()
            ),
        )

    def redeliver(self, pending_updates: DataFrame, batch: str) -> None:
        """Resend an update for each ``uri`` to its ``sink``, as if requested at ``arrived_ts``.

        The updates are positioned after all existing steps, ordered by URI, and don't cascade. If ``batch`` was
        already planned, it is only resumed. A late-arriving message still takes precedence for its resource.
        """
        updates_by_uri = pending_updates.groupBy("uri").agg(
            F.collect_set("sink").alias("sinks"),
            F.max("arrived_ts").alias("arrived_ts"),
        )
        outcomes = (
            F.when(F.array_contains("sinks", sink.name), intake.UPDATE)
            .otherwise(NOT_DUE)
            .alias(sink.name)
            for sink in self.sinks
        )
        step_columns = {
            "action": F.lit(intake.UPDATE),
            "depth": F.lit(0),
            "outcomes": F.struct(*outcomes),
        }
        position = positions_after(self.steps.read(), F.col("uri"))
        (self.output / _REDELIVERED).make_folder()
        self.steps.append(
            updates_by_uri.withColumns({**step_columns, "position": position}), batch
        )
        self.process()

    def request_for(self, base_uri: str, recursive: bool = True) -> DataFrame:
        """Build a reindex request with the current timestamp. Its ID is the epoch time in microseconds."""
        now_micros = time.time_ns() // 1000
        return self.spark.range(1).select(
            F.lit(now_micros).alias("request_id"),
            F.lit(base_uri).alias("base_uri"),
            F.lit(recursive).cast("string").alias("recursive_param"),
            F.timestamp_micros(F.lit(now_micros)).alias("requested_ts"),
        )

    def keep_to_one_clock(self, messages: DataFrame | None) -> None:
        """Resolve and persist the clock that orders steps. Raise if it conflicts with the folder or the messages."""
        is_seq_ordered = messages is None or is_ordered_by_seq(messages)
        existing_clock = next(
            (clock for clock in Clock if (self.output / "clock" / clock).exists()), None
        )
        clock = (
            self.clock
            or existing_clock
            or (Clock.SEQUENCE if is_seq_ordered else Clock.ARRIVAL)
        )
        if existing_clock not in (None, clock):
            raise ValueError(
                f"The steps in {self.output.path} are ordered by {existing_clock}, not by {clock}."
            )
        if clock == Clock.SEQUENCE and not is_seq_ordered:
            raise ValueError(
                f"Messages from several partitions can only be ordered by {Clock.ARRIVAL}."
            )
        self.clock = clock
        (self.output / "clock" / clock).make_folder()

    def raise_if_behind(self) -> None:
        if self._breakdowns:
            sink_names = ", ".join(sorted(self._breakdowns))
            raise SinkFailureError(f"These sinks are behind: {sink_names}") from next(
                iter(self._breakdowns.values())
            )

    def compact(self) -> None:
        """Finish pending batches, then compact every table into one part. Small parts are also merged automatically."""
        self.run()
        run_concurrently(
            self.spark, *(partial(sink.tidy, force=True) for sink in self.sinks)
        )
        self._tidy_records(force=True)

    def outcomes(self, sink: Sink, batch: str | None = None) -> DataFrame:
        """Return all steps, or those of one batch, with the ``outcome`` planned for ``sink``."""
        steps = _with_sink_outcome(sink, self.steps.read(batch))
        if steps.filter(F.col("outcome").isNull()).isEmpty():
            return steps
        # Some steps were planned by a run that didn't include this sink.
        steps_with_status = Harvest(self.tables).with_status(
            steps, [sink.spec.content_type]
        )
        return steps_with_status.withColumn(
            "outcome", F.coalesce("outcome", dispatch.outcome(sink.spec))
        ).select(steps.columns)

    def waiting_batches(self) -> dict[str, list[str]]:
        """Return the ingested batches that each sink has not completed, keyed by sink name."""
        return {
            name: _get_pending_batches(self.messages, log)
            + _get_pending_batches(self.requests, log)
            for name, log in self._failures.items()
        }

    def has_unfinished_batches(self) -> bool:
        stages = [
            (self.messages, self.quarantine),
            (self.messages, self.steps),
            (self.requests, self.steps),
        ]
        stages += [(self.steps, log) for log in self._failures.values()]
        has_new_sink = self.steps.exists() and not all(
            log.exists() for log in self._failures.values()
        )
        return has_new_sink or any(
            _get_pending_batches(upstream, downstream)
            for upstream, downstream in stages
        )

    def failures(self) -> DataFrame:
        """Return every failed or rejected step, with its ``sink`` and ``reason``."""
        logs = (
            log.read().withColumn("sink", F.lit(name))
            for name, log in self._failures.items()
        )
        return stacked(*logs)

    def _unseen(
        self, messages: DataFrame | None, requests: DataFrame | None
    ) -> dict[DeduplicatedLog, DataFrame]:
        new_records = {}
        if (
            messages is not None
            and (new_df := self.messages.unseen(messages)) is not None
        ):
            new_records[self.messages] = intake.validate_messages(
                new_df, self.harvest.vocabulary
            )
        if (
            requests is not None
            and (new_df := self.requests.unseen(requests)) is not None
        ):
            new_records[self.requests] = intake.validate_requests(new_df)
        return new_records

    def _work_off_batches(self) -> None:
        """Backfill the planned steps that any sink is missing, then plan and deliver newly ingested batches."""
        if history_parts := self.steps.settled_parts():
            new_sinks = [
                sink
                for sink in self._working_sinks()
                if not self._failures[sink.name].exists()
            ]
            self._catch_up(
                new_sinks,
                f"history-{history_parts[-1].serial}",
                partial(self.steps.scan, history_parts),
            )
        pending_by_sink = {
            sink.name: _get_pending_batches(self.steps, self._failures[sink.name])
            for sink in self.sinks
        }
        for batch in self.steps.batches():
            lagging_sinks = [
                sink
                for sink in self._working_sinks()
                if batch in pending_by_sink[sink.name]
            ]
            self._catch_up(lagging_sinks, batch, partial(self.steps.read, batch))

        for batch in _get_pending_batches(self.messages, self.steps):
            self._take_on(
                batch,
                messages_to_changes(
                    self.messages.read(batch).filter(intake.is_accepted()), self.clock
                ),
            )
        for batch in _get_pending_batches(self.requests, self.steps):
            self._take_on(batch, self._request_changes(self.requests.read(batch)))

    def _request_changes(self, validated_requests: DataFrame) -> DataFrame:
        requests = reindex.get_accepted_requests(validated_requests)
        if self.merge_repeats:
            requests = reindex.deduplicate_requests(requests, self.clock)
        if self.clock == Clock.ARRIVAL:
            tick = F.unix_micros("requested_ts")
        else:
            tick = F.lit(
                self.messages.read()
                .agg(F.coalesce(F.max("seq"), F.lit(FIRST_TICK)))
                .first()[0]
            )
        return visits_to_changes(
            reindex.expand_request_visits(requests, self.harvest.whole.containment),
            tick,
        )

    def _take_on(self, batch: str, changes: DataFrame) -> None:
        """Plan a new batch's steps, persist them with their outcomes, and deliver them."""
        self.harvest.focus(changes)
        self.harvest.read_graphs()
        prepare_lookups = partial(self.harvest.prepare, _content_types(self.sinks))
        steps, _ = run_concurrently(
            self.spark, partial(self.harvest.steps, changes), prepare_lookups
        )
        if (self.output / _REDELIVERED).exists():
            steps = stacked(steps, reissue_superseded_steps(steps, self.steps.read()))
        outcomes = F.struct(
            *(dispatch.outcome(sink.spec).alias(sink.name) for sink in self.sinks)
        )
        routed_steps = self.harvest.with_status(
            steps, _content_types(self.sinks)
        ).withColumn("outcomes", outcomes)

        def persist_steps(_scratch: Scratch) -> DataFrame:
            self.steps.append(routed_steps, batch)
            return self.steps.read(batch)

        self._deliver(self._working_sinks(), batch, persist_steps)

    def _catch_up(
        self, sinks: Sequence[Sink], batch: str, read_steps: Callable[[], DataFrame]
    ) -> None:
        """Deliver previously planned steps. Outcomes are recomputed because the harvest may have changed."""
        if not sinks:
            return
        steps = read_steps()
        planned_outcomes = F.col("outcomes")
        self.harvest.focus(steps)
        self.harvest.prepare(_content_types(sinks))
        outcomes = (
            F.when(planned_outcomes[sink.name] == NOT_DUE, NOT_DUE)
            .otherwise(dispatch.outcome(sink.spec))
            .alias(sink.name)
            for sink in sinks
        )
        routed_steps = self.harvest.with_status(
            steps, _content_types(sinks)
        ).withColumn("outcomes", F.struct(*outcomes))
        self._deliver(
            sinks,
            batch,
            lambda scratch: scratch.store(routed_steps.select(steps.columns)),
        )

    def _set_unusable_aside(self) -> None:
        for batch in _get_pending_batches(self.messages, self.quarantine):
            self.quarantine.append(
                self.messages.read(batch).filter(~intake.is_accepted()), batch
            )

    def _deliver(
        self,
        sinks: Sequence[Sink],
        batch: str,
        store_outcomes: Callable[[Scratch], DataFrame],
    ) -> None:
        """Materialize the steps with their outcomes and fetch their graphs, then write to the sinks concurrently."""
        with Scratch(self.spark) as scratch:
            routed_steps = store_outcomes(scratch)
            shared_tasks = (
                partial(func, sinks, routed_steps, scratch)
                for func in (self._graphs_for, _get_failed_steps)
            )
            graphs, failure_candidates = run_concurrently(self.spark, *shared_tasks)
            for listener in self.watchers if sinks else ():
                listener(batch, routed_steps, sinks)

            def write_to_sink(sink: Sink) -> None:
                with_content = partial(self.harvest.with_content, sink.content_type)
                if sink.content_type == ContentRequirement.RDF:
                    with_content = partial(
                        resources.with_graphs,
                        triples=graphs,
                        sizes=self.harvest.graph_sizes,
                    )
                steps = _with_sink_outcome(sink, routed_steps)
                sink_failure_candidates = _with_sink_outcome(sink, failure_candidates)
                self._shielded(
                    sink,
                    partial(
                        self._apply,
                        sink,
                        batch,
                        steps,
                        sink_failure_candidates,
                        with_content,
                        graphs,
                    ),
                )

            run_concurrently(
                self.spark, *(partial(write_to_sink, sink) for sink in sinks)
            )

    def _note_content(
        self, _batch: str, steps: DataFrame, sinks: Sequence[Sink]
    ) -> None:
        if self.content.exists():
            self.content.note_deliveries(
                steps, self.harvest, [sink.spec for sink in sinks]
            )

    def _graphs_for(
        self, sinks: Sequence[Sink], steps: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the graphs needed for the steps. If several sinks need RDF, the graphs are prefiltered once for all.

        The prefilter requires no shuffle and considers only updates routed to one of those sinks. It lets a few
        false positives through, which each sink's own join removes.
        """
        rdf_sinks = [
            sink for sink in sinks if sink.content_type == ContentRequirement.RDF
        ]
        if len(rdf_sinks) < 2:
            return self.harvest.triples
        updated_uris = steps.filter(
            reduce(operator.or_, map(_is_update_for, rdf_sinks))
        ).select(F.col("uri").alias("doc_uri"))
        return scratch.store(
            prefilter_by_keys(self.harvest.triples, updated_uris, "doc_uri")
        )

    def _apply(
        self,
        sink: Sink,
        batch: str,
        steps: DataFrame,
        failure_candidates: DataFrame,
        with_content: ContentJoiner,
        graphs: DataFrame,
    ) -> None:
        """Apply one batch to one sink. Appending to its failure log, even with no rows, marks the batch complete."""
        outcome = F.col("outcome")
        deliveries = steps.filter(outcome.isin(*dispatch.DELIVERED))
        if sink.unindexes:
            skipped_steps = steps.filter(outcome == dispatch.SKIPPED)
            deliveries = stacked(
                deliveries, skipped_steps.withColumn("action", F.lit(UNINDEX))
            )
        failed_steps = failure_candidates.filter(
            outcome.isin(*dispatch.FAILED)
        ).withColumn("reason", outcome)
        with Scratch(self.spark) as scratch:
            sink_batch = SinkBatch(
                batch,
                deliveries.drop("outcome"),
                with_content,
                scratch,
                graphs,
                self.harvest.graph_sizes,
            )
            rejected_steps = sink.apply(sink_batch)
            self._failures[sink.name].append(
                (
                    failed_steps
                    if rejected_steps is None
                    else stacked(failed_steps, rejected_steps)
                ),
                batch,
            )
        logger.info("Sink %s has taken batch %s.", sink.name, batch)

    def _shielded(self, sink: Sink, task: Callable[[], None]) -> None:
        """Run a task for one sink, recording any exception so that the other sinks can continue."""
        try:
            task()
        except Exception as error:
            logger.exception("Sink %s broke down and will be tried again.", sink.name)
            self._breakdowns[sink.name] = error

    def _working_sinks(self) -> list[Sink]:
        return [sink for sink in self.sinks if sink.name not in self._breakdowns]

    def _tidy_records(self, force: bool = False) -> None:
        """Compact the logs once every sink the folder has ever had is up to date, as compaction drops batch names."""
        if not (force or self.steps.is_fragmented()) or self.has_unfinished_batches():
            return
        failure_logs = [
            self._failure_log(path.rpartition("/")[2])
            for path in self.output.glob("failures/*")
        ]
        if not any(_get_pending_batches(self.steps, log) for log in failure_logs):
            # Compact upstream stages first, so an interruption cannot make a completed batch look pending.
            for table in (
                self.messages,
                self.requests,
                self.quarantine,
                self.steps,
                *failure_logs,
            ):
                if force and table.exists():
                    table.compact()
                elif table.batches():
                    table.merge_recent()

    def _failure_log(self, sink_name: str) -> Journal:
        return Journal(self.output / "failures" / sink_name, FAILURE_RECORD_SCHEMA)


def _with_sink_outcome(sink: Sink, steps: DataFrame) -> DataFrame:
    return steps.withColumn("outcome", F.col("outcomes")[sink.name]).drop("outcomes")


def _get_failed_steps(
    sinks: Sequence[Sink], steps: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the steps to check for failures, prefiltered to those failing at any sink when that saves scans."""
    if len(sinks) < 3:
        return steps
    failure_conditions = (
        F.col("outcomes")[sink.name].isin(*dispatch.FAILED) for sink in sinks
    )
    return scratch.store(
        steps.filter(reduce(operator.or_, failure_conditions)).drop(
            "arrived_ts", "position"
        )
    )


def _is_update_for(sink: Sink) -> Column:
    """Return a predicate on ``outcomes`` that matches updates sent to the sink, either to index or to unindex."""
    update_outcomes = (
        [intake.UPDATE, dispatch.SKIPPED] if sink.unindexes else [intake.UPDATE]
    )
    return F.col("outcomes")[sink.name].isin(update_outcomes)


def _content_types(sinks: Sequence[Sink]) -> set[str]:
    return {sink.spec.content_type for sink in sinks}


def _get_pending_batches(upstream: Journal, downstream: Journal) -> list[str]:
    completed = set(downstream.batches())
    return [batch for batch in upstream.batches() if batch not in completed]
