"""Materialized views maintained incrementally from a stream of change messages.

No view uses a watermark, since late messages must never be dropped. Streaming state therefore grows with
the number of messages; it is partitioned by key across the cluster and kept on disk (see ``runner``).
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphwake.functions.times import elapsed_exceeds, utc_hour
from graphwake.functions.uris import get_repository_root
from graphwake.operators import intake
from graphwake.operators.bursts import compute_burst_changes, build_burst_fragments
from graphwake.operators.picks import last_per_key
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal, KeyedTable
from graphwake.storage.scratch import Scratch
from graphwake.streaming.runner import start_stream
from graphwake.vocabulary import Vocabulary


class StreamView(ABC):
    """A keyed table into which each micro-batch upserts only the rows it changed."""

    schema: str
    key: list[str]

    def __init__(self, output: Location, vocabulary: Vocabulary):
        self.output = output
        self.vocabulary = vocabulary
        self.table = KeyedTable(
            output / "table", f"{self.schema}, batch bigint", self.key, order="batch"
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(self.changes(events), self.store, self.output, every)

    def read(self) -> DataFrame:
        return self.table.current().drop("batch")

    @abstractmethod
    def changes(self, events: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``store``."""

    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows.

        A replayed batch is rewritten rather than skipped: Spark commits its state only when
        the batch is consumed, and the write is idempotent.
        """
        self.table.tidy()
        self.table.append(
            changes.withColumn("batch", F.lit(batch_id)),
            f"{batch_id}-{self.table.next_serial()}",
        )

    def timed_messages(self, events: DataFrame, *columns: str) -> DataFrame:
        """Return the accepted messages that have an event time, deduplicated by ``seq``."""
        rows = intake.get_accepted_rows(events, self.vocabulary, "ts", *columns)
        return rows.filter(F.col("ts").isNotNull()).dropDuplicates(["seq"])


class LiveState(StreamView):
    """The latest message for each resource. A late or duplicate message never overwrites a newer one."""

    schema = "uri string, action string, seq bigint, ts timestamp"
    key = ["uri"]

    def changes(self, events: DataFrame) -> DataFrame:
        return last_per_key(
            intake.get_accepted_rows(events, self.vocabulary, "ts"), self.key, "seq"
        )


class ChangeRates(StreamView):
    """Counts of updates, removals and late messages per repository and event-time hour."""

    schema = "repository string, hour_start timestamp, updates bigint, removals bigint, late bigint"
    key = ["repository", "hour_start"]
    late_after = timedelta(minutes=10)

    def changes(self, events: DataFrame) -> DataFrame:
        repository = get_repository_root(F.col("uri"))
        hour = utc_hour(F.col("ts"))
        return (
            self.timed_messages(events, "received_ts")
            .groupBy(repository.alias("repository"), hour.alias("hour_start"))
            .agg(
                F.count_if(intake.is_update()).alias("updates"),
                F.count_if(intake.is_removal()).alias("removals"),
                F.count_if(
                    elapsed_exceeds(self.late_after, F.col("ts"), F.col("received_ts"))
                ).alias("late"),
            )
        )


class FirstDeliveries(StreamView):
    """One record per message ID, with its first delivery and its delivery count."""

    schema = "message_id string, seq bigint, base_url string, identifier string, event_type string, deliveries bigint"
    key = ["message_id"]

    def __init__(self, output: Location, vocabulary: Vocabulary):
        super().__init__(output, vocabulary)
        self.quarantine = Journal(
            output / "quarantine", f"{self.schema}, reason string"
        )

    def changes(self, events: DataFrame) -> DataFrame:
        # Group rows with a null ID by `seq`, so each one survives the aggregation and can be quarantined.
        fallback_key = F.when(F.col("message_id").isNull(), F.col("seq")).alias(
            "anonymous"
        )
        return (
            events.dropDuplicates(["seq"])
            .groupBy("message_id", fallback_key)
            .agg(
                F.min("seq").alias("seq"),
                *(
                    F.min_by(header, "seq").alias(header)
                    for header in ("base_url", "identifier", "event_type")
                ),
                F.count("*").alias("deliveries"),
            )
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        has_id = F.col("message_id").isNotNull()
        with Scratch(self.output.spark) as scratch:
            changes = scratch.store(changes)
            self.quarantine.tidy(unless_holding=str(batch_id))
            self.quarantine.append(
                changes.filter(~has_id).withColumn("reason", F.lit("no_message_id")),
                str(batch_id),
            )
            super().store(changes.filter(has_id), batch_id)


class EditBursts(StreamView):
    """Each resource's messages sessionized into bursts, separated by more than ``gap`` of inactivity.

    Spark's session windows need a watermark to emit results, and then drop late messages. Instead, each
    batch is merged into the stored bursts, so a late message can still extend a burst or merge two.
    """

    schema = "uri string, first_ts timestamp, last_ts timestamp, messages bigint, last_seq bigint, last_action string"
    key = ["uri", "first_ts"]
    gap = timedelta(minutes=5)

    def changes(self, events: DataFrame) -> DataFrame:
        return self.timed_messages(events)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        with Scratch(self.output.spark) as scratch:
            fragments = scratch.store(build_burst_fragments(changes, self.gap))
            # Merging sums counts and isn't idempotent, so rely on the batch name to skip a replayed write.
            self.table.tidy(unless_holding=str(batch_id))
            merged = compute_burst_changes(self.read(), fragments, self.gap)
            self.table.append(
                merged.withColumn("batch", F.lit(batch_id)), str(batch_id)
            )

    def read(self) -> DataFrame:
        return super().read().filter(F.col("messages") > 0)
