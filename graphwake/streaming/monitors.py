"""Built-in streaming jobs that monitor the change messages.

Each job processes the data available in the input tables, stops, and returns its result table. Rerunning with the
same ``output`` resumes from the checkpoint. If ``every`` is set to a trigger interval, the job runs indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession

from graphwake.sources.tables import Tables
from graphwake.storage.folders import resolve_output_folder
from graphwake.streaming.enrichment import MessageEnricher
from graphwake.streaming.fetch_lag import FetchLagTracker
from graphwake.streaming.views import (
    ChangeRates,
    EditBursts,
    FirstDeliveries,
    LiveState,
    StreamView,
)


def _run_stream_view(
    view_cls: type[StreamView],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    every: str | None,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    view = view_cls(resolve_output_folder(spark, output), tables.vocabulary)
    view.start(tables.stream("change_events"), every).awaitTermination()
    return view.read()


def live_state_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest action for each resource."""
    return _run_stream_view(LiveState, spark, data_dir, output, every)


def redelivery_filter_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate messages, no matter how often or how late the broker redelivers them."""
    return _run_stream_view(FirstDeliveries, spark, data_dir, output, every)


def change_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count updates, removals and late messages per repository and hour."""
    return _run_stream_view(ChangeRates, spark, data_dir, output, every)


def edit_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each resource's messages into edit bursts, so that each burst can be indexed once."""
    return _run_stream_view(EditBursts, spark, data_dir, output, every)


def message_enrichment_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich each message with its resource's current profile."""
    tables = Tables(spark, data_dir)
    enricher = MessageEnricher(tables, resolve_output_folder(spark, output))
    enricher.start(tables.stream("change_events"), every).awaitTermination()
    return enricher.enriched.read()


def fetch_lag_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Report for each update whether its resource's export was fetched within an hour, and with what lag."""
    tables = Tables(spark, data_dir)
    tracker = FetchLagTracker(resolve_output_folder(spark, output), tables.vocabulary)
    tracker.start(
        tables.stream("change_events"), tables.stream("export_documents"), every
    ).awaitTermination()
    return tracker.read()
