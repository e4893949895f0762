"""Enrich each message with its resource's profile for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphwake.harvest import BatchHarvest
from graphwake.indexer import MESSAGE_RECORD_SCHEMA
from graphwake.operators import intake
from graphwake.operators.joins import prune_to_batch_keys, skew_join
from graphwake.parallel import run_concurrently
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location
from graphwake.storage.journal import DeduplicatedLog
from graphwake.storage.scratch import Scratch
from graphwake.streaming.runner import start_stream

ENRICHED_SCHEMA = (
    "seq bigint, uri string, state string, triple_count bigint, transform_key string"
)


class MessageEnricher:
    """Appends accepted messages to ``enriched`` and rejected ones to ``quarantine``, each exactly once."""

    def __init__(self, tables: Tables, output: Location):
        self.output = output
        self.harvest = BatchHarvest(
            tables, output / "mirrors", ["link_headers"], whole_graphs=True
        )
        self.enriched = DeduplicatedLog(output / "enriched", ENRICHED_SCHEMA, "seq")
        self.quarantine = DeduplicatedLog(
            output / "quarantine", MESSAGE_RECORD_SCHEMA, "seq"
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(
            intake.validate_messages(events, self.harvest.vocabulary),
            self._store,
            self.output,
            every,
        )

    def _store(self, batch: DataFrame, _batch_id: int) -> None:
        with Scratch(self.output.spark) as scratch:
            messages, _ = run_concurrently(
                scratch.spark, lambda: scratch.store(batch), self.harvest.synchronize
            )
            self.quarantine.record_unseen(messages.filter(~intake.is_accepted()))
            if (
                accepted := self.enriched.unseen(messages.filter(intake.is_accepted()))
            ) is not None:
                self.harvest.focus(accepted)
                self.enriched.record(enrich_messages(accepted, self.harvest.profiles))
                self.enriched.tidy()


def enrich_messages(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``state`` of each message's resource and, except for removals, its triple count and transform key."""
    state = (
        F.when(intake.is_removal(), "removal")
        .when(F.col("indexable").isNull(), "retrieval_failed")
        .when(F.col("indexable"), "indexable")
        .otherwise("not_indexable")
    )
    profile_cols = (
        F.when(intake.is_update(), F.col(name)).alias(name)
        for name in ("triple_count", "transform_key")
    )
    joined = skew_join(
        messages, prune_to_batch_keys(profiles, messages, "uri"), "uri", "left"
    )
    return joined.select("seq", "uri", state.alias("state"), *profile_cols)
