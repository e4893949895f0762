"""Ingest JSON message files from a landing folder into a message table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphwake.sources.messages import (
    MESSAGE_SCHEMA,
    UNREADABLE_SCHEMA,
    read_json_line_stream,
)
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal, DeduplicatedLog
from graphwake.storage.scratch import Scratch
from graphwake.streaming.runner import start_stream


class MessageLoader:
    """Loads valid lines into ``messages``, deduplicated by ``seq``, and invalid lines into ``quarantine``.

    Each file is read only once, and a duplicate message in another file is ignored.
    """

    def __init__(self, output: Location):
        self.output = output
        self.messages = DeduplicatedLog(output / "messages", MESSAGE_SCHEMA, "seq")
        self.quarantine = Journal(output / "quarantine", UNREADABLE_SCHEMA)

    def start(self, landing_folder: str, every: str | None = None) -> StreamingQuery:
        return start_stream(
            read_json_line_stream(self.output.spark, landing_folder),
            self._load,
            self.output,
            every,
        )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        with Scratch(self.output.spark) as scratch:
            self.messages.record_unseen(
                quarantine_invalid_lines(
                    self.quarantine, scratch.store(lines), batch_id
                )
            )


def quarantine_invalid_lines(
    quarantine: Journal, lines: DataFrame, batch_id: int
) -> DataFrame:
    """Append a micro-batch's invalid lines to ``quarantine`` and return the messages from the valid ones."""
    quarantine.tidy(unless_holding=str(batch_id))
    quarantine.append(lines.filter(F.col("reason").isNotNull()), str(batch_id))
    return lines.filter(F.col("reason").isNull()).select("message.*")
