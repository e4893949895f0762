"""Run the indexer as a streaming job."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphwake.functions.fields import value_count
from graphwake.indexer import Indexer
from graphwake.operators.frames import stacked
from graphwake.operators.steps import Clock
from graphwake.redelivery import Redelivery
from graphwake.sinks.registry import create_builtin_sink, inventory, registered_sinks
from graphwake.sources.messages import UNREADABLE_SCHEMA
from graphwake.sources.tables import Tables
from graphwake.storage.folders import resolve_output_folder
from graphwake.storage.journal import Journal
from graphwake.storage.scratch import Scratch
from graphwake.streaming.landing import quarantine_invalid_lines
from graphwake.streaming.runner import CHECKPOINT, start_stream

# Approximate limit on the message bytes in one indexer batch, even if a single input file is larger.
MAX_BATCH_BYTES = 32 * 1024**3

# A backlog is processed in batches that each cover this much arrival time, so an interruption loses little work.
BACKLOG_SPAN = timedelta(days=10)

ARRIVALS = "arrivals"

# (batch number, messages) pairs for the indexer. A batch number of None is assigned automatically.
NumberedBatches = list[tuple[int | None, DataFrame]]


def start_indexing(
    indexer: Indexer,
    messages: DataFrame,
    requests: DataFrame | None = None,
    every: str | None = None,
    span: timedelta | None = None,
    redelivers: bool = False,
) -> StreamingQuery:
    """Run ``indexer`` on a stream of change messages and an optional stream of reindex requests.

    Both go through one query, so they share a checkpoint and never write to a sink concurrently.
    Progress reports expose input row counts as the observed metric 'arrivals'. For ``span`` see ``split_into_batches``.

    With ``redelivers``, the query also watches the harvested tables and reindexes a resource when a new file
    adds or changes its content. The set of sources can't change for an existing checkpoint.
    """

    def split_batch(batch: DataFrame, _batch_id: int) -> NumberedBatches:
        return [(None, sub_batch) for sub_batch in split_into_batches(batch, span)]

    return start_batched_indexing(
        indexer, messages, split_batch, requests, every, redelivers
    )


def start_indexing_lines(
    indexer: Indexer,
    lines: DataFrame,
    requests: DataFrame | None = None,
    every: str | None = None,
    redelivers: bool = False,
) -> StreamingQuery:
    """Like ``start_indexing``, but for parsed JSON lines. Invalid lines are quarantined in ``unreadable_lines``."""
    quarantine = Journal(indexer.output / "unreadable_lines", UNREADABLE_SCHEMA)

    def quarantine_and_split(batch: DataFrame, batch_id: int) -> NumberedBatches:
        return [
            (None, sub_batch)
            for sub_batch in split_into_batches(
                quarantine_invalid_lines(quarantine, batch, batch_id), None
            )
        ]

    return start_batched_indexing(
        indexer, lines, quarantine_and_split, requests, every, redelivers
    )


def start_batched_indexing(
    indexer: Indexer,
    source: DataFrame,
    split_batch: Callable[[DataFrame, int], NumberedBatches],
    requests: DataFrame | None = None,
    every: str | None = None,
    redelivers: bool = False,
) -> StreamingQuery:
    """Like ``start_indexing``, but uses ``split_batch`` to split each micro-batch into indexer batches."""
    streams = (
        {"messages": source}
        if requests is None
        else {"messages": source, "requests": requests}
    )
    # A new harvested file only needs to trigger a micro-batch, so none of its rows are read.
    harvest_triggers = (
        [stream.filter(F.lit(False)).select() for stream in indexer.harvest.streams()]
        if redelivers
        else []
    )
    arrivals = stacked(
        *(stream.select(F.struct("*").alias(name)) for name, stream in streams.items()),
        *harvest_triggers,
    )
    indexer.keep_to_one_clock(source)
    redelivery = Redelivery(indexer)
    if redelivers and not redelivery.content.exists():
        redelivery.note()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the source is read only once, however often the indexer scans it.
        with Scratch(indexer.spark) as scratch:
            staged = scratch.store(batch)
            rows_by_stream = {
                name: staged.filter(F.col(name).isNotNull()).select(f"{name}.*")
                for name in streams
            }
            *earlier_batches, (last_batch_number, last_messages) = split_batch(
                rows_by_stream["messages"], batch_id
            )
            for batch_number, messages in earlier_batches:
                indexer.process(messages, number=batch_number)
            indexer.process(
                last_messages, rows_by_stream.get("requests"), last_batch_number
            )
        if redelivers:
            redelivery.process(datetime.now(UTC))

    observed = arrivals.observe(
        ARRIVALS, *(F.count(name).alias(name) for name in streams)
    )
    return start_stream(observed, process_batch, indexer.output, every)


def split_into_batches(
    messages: DataFrame, span: timedelta | None, batch_bytes: int = MAX_BATCH_BYTES
) -> list[DataFrame]:
    """Split messages into ascending ``seq`` ranges: one per ``span`` of arrival time, or more if over the size limit."""
    period = (
        F.floor(F.unix_seconds("received_ts") / span.total_seconds())
        if span
        else F.lit(None)
    )
    size = F.sum(
        F.octet_length(
            F.concat_ws(
                "", "message_id", "base_url", "identifier", "event_type", "properties"
            )
        )
    )
    end_seqs = set()
    for _, min_seq, max_seq, total_bytes in (
        messages.groupBy(period).agg(F.min("seq"), F.max("seq"), size).collect()
    ):
        num_parts = total_bytes // batch_bytes + 1
        end_seqs.update(
            min_seq + (max_seq - min_seq) * part // num_parts
            for part in range(1, num_parts + 1)
        )
    start_seqs = [end + 1 for end in sorted(end_seqs)[:-1]]
    seq = F.col("seq")
    lower_bounds = [seq >= start for start in start_seqs]
    upper_bounds = [seq < start for start in start_seqs]
    return [
        messages.filter(low & high)
        for low, high in zip([F.lit(True), *lower_bounds], [*upper_bounds, F.lit(True)])
    ]


def index_changes_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    span: timedelta | None = BACKLOG_SPAN,
    redelivers: bool = False,
) -> DataFrame:
    """Stream the change messages to all registered sinks and return an inventory of each sink's contents.

    If ``every`` is a trigger interval such as '30 seconds', the job runs until its query is stopped. Messages are
    deduplicated by ``seq`` alone. A file stream never re-reads a file, so a resumed job first scans the whole source
    for missed messages, in case a file was overwritten. For ``redelivers`` see ``start_indexing``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    sinks = registered_sinks(tables, folder, is_streamed=True)
    indexer = Indexer(tables, sinks, folder)
    if (folder / CHECKPOINT).exists() and (
        missed := indexer.messages.unseen(tables.read("change_events"))
    ) is not None:
        for messages in split_into_batches(missed, span):
            indexer.process(messages)
    start_indexing(
        indexer, tables.stream("change_events"), None, every, span, redelivers
    ).awaitTermination()
    indexer.run()
    return inventory(sinks)


def indexer_service_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply messages and reindex requests to the search index, interleaved in arrival order.

    Returns one row per final document, with the message or request that last wrote it.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    index = create_builtin_sink("search", tables, folder)
    indexer = Indexer(tables, [index], folder, Clock.ARRIVAL, merge_repeats=True)
    start_indexing(
        indexer, tables.stream("change_events"), tables.stream("reindex_requests")
    ).awaitTermination()
    indexer.run()
    return index.read().select(
        "id", value_count(F.col("fields")).alias("value_count"), "seq", "request_id"
    )
