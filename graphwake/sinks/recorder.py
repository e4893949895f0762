"""A sink that records URIs and requires no content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.intake import is_removal, is_update
from graphwake.sinks.base import SinkBatch, StoredSink
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal


class RecorderSink(StoredSink):
    """Tracks which URIs have ever been updated and which have ever been removed."""

    def __init__(self, output: Location, name: str = "recorder"):
        super().__init__(output, name)
        self.table = Journal(
            self.folder, "uri string, updated boolean, removed boolean"
        )

    def apply(self, batch: SinkBatch) -> None:
        action_flags = batch.deliveries.select(
            "uri", is_update().alias("updated"), is_removal().alias("removed")
        )
        self.table.append(_merged(action_flags), batch.name)

    def read(self) -> DataFrame:
        return _merged(self.table.read())

    def sizes(self) -> DataFrame:
        return self.read().select(
            F.col("uri").alias("entry"), F.lit(0).cast("bigint").alias("size")
        )

    def compact(self) -> None:
        self.table.replace(self.read())


def _merged(action_flags: DataFrame) -> DataFrame:
    return action_flags.groupBy("uri").agg(
        F.bool_or("updated").alias("updated"), F.bool_or("removed").alias("removed")
    )
