"""Start a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from graphwake.session import defaults_for_now
from graphwake.storage.folders import Location

CHECKPOINT = "checkpoint"

# State is never evicted, so keep it on disk in RocksDB rather than on the heap, and checkpoint it incrementally.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    output: Location,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch's new or updated rows and its batch ID.

    If ``every`` is a trigger interval such as '30 seconds', the query runs indefinitely. Otherwise it processes
    the available data and stops. Either way, a restart resumes from the checkpoint under ``output``,
    replaying the last batch if it didn't complete. The query is named after that folder.
    """
    writer = (
        stream.writeStream.queryName(output.path)
        .foreachBatch(on_batch)
        .outputMode("update")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so set these temporarily to avoid affecting other queries.
    with defaults_for_now(stream.sparkSession, _STATE_STORE_CONFIG):
        return writer.option("checkpointLocation", (output / CHECKPOINT).path).start()
