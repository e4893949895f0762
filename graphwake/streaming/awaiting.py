"""Search indexing that defers each update until its content is available.

A message usually arrives before the fetch it triggers. Both are consumed as streams, and an update is delivered when
its transform response arrives, or logged as expired once its deadline has passed.

Pending updates are stored in a table rather than in keyed streaming state. Keyed state would route all steps of a hot
resource through one task, and its watermark would drop late data. Instead, each batch re-evaluates the time range it
can affect, for its own resources only, so the result is independent of batching and arrival order.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphwake.functions.fields import FIELDS_TYPE, value_count, with_id_field
from graphwake.functions.times import to_micros, time_bucket
from graphwake.harvest import BatchHarvest
from graphwake.indexer import MESSAGE_RECORD_SCHEMA
from graphwake.operators import intake
from graphwake.operators.frames import stacked
from graphwake.operators.joins import semi_join, skew_join
from graphwake.operators.picks import last_per_key
from graphwake.operators.steps import cascade_to_parents, position
from graphwake.operators.waits import resolve_wait_outcomes
from graphwake.parallel import run_concurrently
from graphwake.sinks.search import SearchIndex
from graphwake.sources.tables import Tables
from graphwake.sources.transforms import classify_responses
from graphwake.storage.folders import Location, resolve_output_folder
from graphwake.storage.journal import Journal, KeyedTable, DeduplicatedLog
from graphwake.storage.scratch import Scratch
from graphwake.streaming.indexing import BACKLOG_SPAN
from graphwake.streaming.runner import start_stream

DEFAULT_WAIT_TIMEOUT = timedelta(hours=1)

WAITING, EXPIRED = "waiting", "expired"

_RESPONSE_KEY = ["source_uri", "transform_key"]
_UPDATE_KEY = ["uri", "seq"]


class DeferredIndexer:
    """Maintains the search index and its supporting tables under ``output``.

    ``steps`` and ``responses`` hold the input, ``waits`` the outcome of each step, ``expired`` the updates that got no
    content by their ``deadline``, and ``quarantine`` the invalid messages. Processing is idempotent, so after a
    restart the stream simply replays its batch.
    """

    def __init__(
        self,
        tables: Tables,
        output: Location,
        wait_timeout: timedelta = DEFAULT_WAIT_TIMEOUT,
    ):
        self.spark = tables.spark
        self.output = output
        self.patience = wait_timeout
        self.harvest = BatchHarvest(
            tables, output / "mirrors", ["link_headers"], whole_graphs=False
        )
        self._initial = tables.read_if_present("search_docs")
        self.index = SearchIndex(output, initial=self._initial)

        step_schema = "uri string, time timestamp, seq bigint, action string"
        response_schema = f"source_uri string, transform_key string, time timestamp, fetch_id bigint, fields {FIELDS_TYPE}"
        self.steps = Journal(
            output / "timeline" / "steps", step_schema, lookup_key="uri"
        )
        self.responses = Journal(
            output / "timeline" / "responses",
            f"{response_schema}, is_ok boolean",
            "source_uri",
        )
        wait_schema = f"{step_schema}, outcome string, fetch_id bigint, serial bigint"
        self.waits = KeyedTable(output / "waits", wait_schema, _UPDATE_KEY, "serial")
        self.expired = Journal(
            output / "expired", "uri string, seq bigint, deadline timestamp"
        )
        self.quarantine = DeduplicatedLog(
            output / "quarantine", MESSAGE_RECORD_SCHEMA, "seq"
        )

    def start(
        self,
        messages: DataFrame,
        responses: DataFrame,
        every: str | None = None,
        span: timedelta = BACKLOG_SPAN,
    ) -> StreamingQuery:
        """Consume the change message and transform response streams, processing a backlog one ``span`` at a time."""
        self.index.create()
        arrivals = stacked(
            messages.select(
                F.col("received_ts").alias("time"), F.struct("*").alias("message")
            ),
            responses.select(
                F.col("fetched_ts").alias("time"), F.struct("*").alias("response")
            ),
        )

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                staged, _ = run_concurrently(
                    self.spark, partial(scratch.store, batch), self.harvest.synchronize
                )
                time_micros = F.unix_micros("time")
                time_ranges = (
                    staged.groupBy(time_bucket(F.col("time"), span))
                    .agg(F.min(time_micros), F.max(time_micros))
                    .dropna()
                    .collect()
                )
                for _, start_us, end_us in sorted(time_ranges):
                    self._take(
                        staged.filter(
                            F.col("time").between(
                                _timestamp_from_micros(start_us),
                                _timestamp_from_micros(end_us),
                            )
                        ),
                        start_us,
                        end_us,
                    )

        return start_stream(arrivals, process_batch, self.output, every)

    def finish(self) -> None:
        """Mark all pending updates as expired. Call this once the streams have ended."""
        self._log_expired()

    def outcomes(self) -> DataFrame:
        """Return each update's ``seq``, ``uri``, ``outcome`` and the ``fetch_id`` of the last response it stored."""
        expired = self.expired.read().select(
            *_UPDATE_KEY, F.lit(EXPIRED).alias("logged")
        )
        updates = (
            self.waits.current()
            .filter(intake.is_update())
            .join(expired, _UPDATE_KEY, "left")
        )
        outcome = F.coalesce("outcome", "logged", F.lit(WAITING))
        return updates.select("seq", "uri", outcome.alias("outcome"), "fetch_id")

    def _take(self, arrivals: DataFrame, start_us: int, end_us: int) -> None:
        """Process the rows that arrived between ``start_us`` and ``end_us``, given in epoch microseconds."""
        messages, responses = (
            arrivals.dropna(subset=name).select(f"{name}.*")
            for name in ("message", "response")
        )
        messages = intake.validate_messages(messages, self.harvest.vocabulary)
        accepted = messages.filter(intake.is_accepted()).selectExpr(
            "uri", "received_ts AS time", "seq", "action"
        )
        parsed = classify_responses(responses).withColumnsRenamed(
            {"uri": "source_uri", "fetched_ts": "time"}
        )
        new_steps, new_responses, addresses, _ = run_concurrently(
            self.spark,
            lambda: _append_and_read(
                self.steps, cascade_to_parents(accepted, self.harvest.whole.chains)
            ),
            lambda: _append_and_read(
                self.responses, parsed.withColumn("is_ok", F.col("fields").isNotNull())
            ),
            lambda: self.harvest.whole.addresses,
            lambda: self.quarantine.record_unseen(
                messages.filter(~intake.is_accepted())
            ),
        )
        with Scratch(self.spark) as scratch:
            with_response = skew_join(
                addresses, new_responses.select(_RESPONSE_KEY).distinct(), _RESPONSE_KEY
            )
            affected = scratch.store(
                stacked(new_steps, with_response)
                .select("uri")
                .distinct()
                .join(addresses, "uri", "left")
            )
            stored_responses = self.responses.read(
                keys=self.responses.few_keys(affected.select("source_uri"), scratch)
            )
            stored_responses = skew_join(
                stored_responses, affected.dropna(), _RESPONSE_KEY
            )
            _append_and_read(
                self.waits,
                self._judged_since(
                    start_us - to_micros(self.patience),
                    affected,
                    stored_responses,
                    scratch,
                ),
            )
            deliver = partial(
                self._deliver, affected.select("uri"), stored_responses, scratch
            )
            run_concurrently(
                self.spark, deliver, partial(self._log_expired, start_us, end_us)
            )

    def _judged_since(
        self, start_us: int, affected: DataFrame, responses: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Resolve the affected resources' steps from ``start_us`` on, skipping updates that can't yield a document."""
        is_recent = F.col("time") >= _timestamp_from_micros(start_us)
        steps = self.steps.read(
            keys=self.steps.few_keys(affected.select("uri"), scratch)
        ).filter(is_recent)
        steps = skew_join(steps, affected, "uri").filter(
            intake.is_removal() | F.col("transform_key").isNotNull()
        )

        responses = responses.select("uri", "time", "fetch_id", "is_ok")
        latest = F.max(F.struct("time", "fetch_id", "is_ok")).alias("latest")
        latest_prior = (
            responses.filter(~is_recent)
            .groupBy("uri")
            .agg(latest)
            .select("uri", "latest.*")
        )
        return resolve_wait_outcomes(
            steps.drop(*_RESPONSE_KEY),
            responses.filter(is_recent).union(latest_prior),
            self.patience,
            scratch,
        )

    def _deliver(self, uris: DataFrame, responses: DataFrame, scratch: Scratch) -> None:
        """Upsert the document from each resource's latest effective step, unless it is already indexed."""
        waits = semi_join(
            self.waits.current(self.waits.few_keys(uris, scratch)), uris, "uri"
        )
        effective = waits.filter(intake.is_removal() | F.col("fetch_id").isNotNull())
        latest_steps = last_per_key(
            effective.withColumn("order", F.struct("time", "seq")), ["uri"], "order"
        )

        indexed = semi_join(
            self.index.table.current(self.index.table.few_keys(uris, scratch)),
            uris,
            "uri",
        )
        indexed = indexed.select(
            "uri",
            F.col("seq").alias("held_seq"),
            F.col("position.number").alias("held_fetch_id"),
        )
        changed = latest_steps.join(indexed, "uri", "full").filter(
            "NOT (seq <=> held_seq AND fetch_id <=> held_fetch_id)"
        )
        changed = scratch.store(
            changed.selectExpr(
                "uri", "uri AS id", "seq", "action", "fetch_id", "time AS indexed_ts"
            )
        )

        documents = changed.join(
            responses.select("uri", "fetch_id", "fields"), ["uri", "fetch_id"]
        )
        cleared = changed.filter(F.col("fetch_id").isNull())
        # Late data can retract a resource's only effective step, in which case its initial document is restored.
        if (
            self._initial is not None
            and not changed.filter(F.col("seq").isNull()).isEmpty()
        ):
            initial_fields = F.when(F.col("seq").isNull(), F.col("fields"))
            cleared = cleared.join(
                self._initial.select("id", "fields"), "id", "left"
            ).withColumn("fields", initial_fields)
        rows = stacked(
            documents.withColumn(
                "fields", with_id_field(F.col("fields"), F.col("uri"))
            ),
            cleared,
        )
        self.index.tidy()
        position_col = position(
            self.index.table.next_serial(), lane=0, number=F.col("fetch_id")
        )
        _append_and_read(
            self.index.table,
            rows.withColumns(
                {"deleted": F.col("fields").isNull(), "position": position_col}
            ),
        )

    def _log_expired(
        self, start_us: int | None = None, end_us: int | None = None
    ) -> None:
        """Log the pending updates whose deadline has passed as of this time range, or all of them if none is given.

        The name of the log's last batch records the high-water mark, so older updates aren't rescanned.
        """
        high_water_mark = [
            int(batch_name.partition("_")[2])
            for batch_name in self.expired.batches()[-1:]
        ]
        times_us = (
            high_water_mark
            if start_us is None
            else [*high_water_mark, start_us, end_us]
        )
        waits = self.waits.read()
        logged = self.expired.read()
        if high_water_mark:
            waits = waits.filter(
                F.col("time")
                >= _timestamp_from_micros(min(times_us) - to_micros(self.patience))
            )
            logged = logged.filter(
                F.col("deadline") >= _timestamp_from_micros(min(times_us))
            )
        deadline = F.timestamp_micros(F.unix_micros("time") + to_micros(self.patience))
        pending = self.waits.winners(waits).filter(
            intake.is_update() & F.col("outcome").isNull()
        )
        overdue = (
            pending
            if start_us is None
            else pending.filter(deadline < _timestamp_from_micros(max(times_us)))
        )
        self.expired.tidy()
        newly_expired = overdue.join(logged, _UPDATE_KEY, "left_anti").withColumn(
            "deadline", deadline
        )
        self.expired.append(
            newly_expired, f"{self.expired.next_serial()}_{max(times_us, default=0)}"
        )


def _timestamp_from_micros(microseconds: int) -> Column:
    return F.timestamp_micros(F.lit(microseconds))


def _append_and_read(table: Journal, rows: DataFrame) -> DataFrame:
    """Append rows as a new batch, with the batch number as their ``serial``, and read them back."""
    table.tidy()
    serial = table.next_serial()
    table.append(rows.withColumn("serial", F.lit(serial)), str(serial))
    return table.read(str(serial))


def awaited_content_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wait_timeout: timedelta = DEFAULT_WAIT_TIMEOUT,
    every: str | None = None,
) -> DataFrame:
    """Maintain the search index from messages and transform responses, deferring updates until their content arrives.

    Returns one row per update of an indexable resource with a transform key: its ``outcome``, the last response it
    stored, and the ``value_count`` of the resource's final document.
    """
    tables = Tables(spark, data_dir)
    indexer = DeferredIndexer(
        tables, resolve_output_folder(spark, output), wait_timeout
    )
    with indexer.harvest:
        indexer.start(
            tables.stream("change_events"), tables.stream("transform_results"), every
        ).awaitTermination()
    indexer.finish()
    value_counts = indexer.index.read().select(
        F.col("id").alias("uri"), value_count(F.col("fields")).alias("value_count")
    )
    outcomes = indexer.outcomes()
    return skew_join(outcomes, value_counts, "uri", "left").select(
        *outcomes.columns, "value_count"
    )
