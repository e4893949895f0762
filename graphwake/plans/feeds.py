"""Sync external servers, either through individual calls or by exporting each run's net changes for bulk loading.

A bulk job appends one numbered ``feed`` per run and retains all earlier feeds. A feed is the diff between the sink's
current state and the state published so far, limited to the keys affected by unpublished batches. Each change is
therefore published exactly once, even if a run is interrupted and the next one has to resume it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.fields import FIELDS_TYPE, count_differing_fields
from graphwake.functions.rdf_terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from graphwake.functions.rdf_text import ntriples_line
from graphwake.indexer import Indexer
from graphwake.operators.dispatch import ContentRequirement
from graphwake.operators.frames import stacked
from graphwake.operators.intake import filter_arrived_before
from graphwake.plans.sync import BACKLOG_SCHEDULE
from graphwake.sinks.base import StoredSink
from graphwake.sinks.external import Client, ServiceSink
from graphwake.sinks.registry import create_builtin_sink
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location, resolve_output_folder
from graphwake.storage.journal import SNAPSHOT, DerivedTable
from graphwake.storage.scratch import Scratch


def _publish_feeds(
    tables: Tables,
    folder: Location,
    sink: StoredSink,
    feeds: DerivedTable,
    read_current: Callable[[DataFrame | None], DataFrame],
    get_changed_keys: Callable[[int], DataFrame],
    compute_diff: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run the indexer, append the diff between the published and current state as a feed, and return all feeds."""
    sink.create()
    if not feeds.exists():
        # Feed 0 is the server's initial state.
        feeds.advance(read_current(None).withColumn("feed", F.lit(0)))
    Indexer(tables, [sink], folder).run(tables.read("change_events"))

    if feeds.is_behind():
        watermark = feeds.mark()
        feeds.tidy()
        with Scratch(tables.spark) as scratch:
            keys, published_df = None, feeds.read()
            # A snapshot rewrite loses track of deleted keys, so diff incrementally only if there hasn't been one.
            if not any(
                part.batch == SNAPSHOT and part.serial > watermark
                for part in sink.table.parts()
            ):
                keys = scratch.store(get_changed_keys(watermark))
                published_df = feeds.read(keys=keys)
            feeds.advance(
                compute_diff(published_df, read_current(keys)).withColumn(
                    "feed", F.lit(feeds.next_serial() - 1)
                )
            )
    return feeds.read()


def triple_store_patch(
    spark: SparkSession, data_dir: str, output: str | None = None, after: int = 0
) -> DataFrame:
    """Export the triples that messages added to or deleted from the store as RDF Patch lines.

    Returns the feeds numbered above ``after``. No triple is both added and deleted within a feed, so its lines can be
    applied in any order and in parallel.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    store = create_builtin_sink("triples", tables, folder)
    feeds = DerivedTable(
        folder / "patches",
        f"feed bigint, {TRIPLE_SCHEMA}, is_deleted boolean",
        store.table,
        "s",
    )

    def compute_diff(published_df: DataFrame, current_df: DataFrame) -> DataFrame:
        on_server = F.max_by(~F.col("is_deleted").eqNullSafe(True), "feed").eqNullSafe(
            True
        )
        in_store = F.bool_or(F.col("feed").isNull())
        presence_df = (
            stacked(published_df, current_df)
            .groupBy(*TRIPLE_COLUMNS)
            .agg(on_server.alias("is_there"), in_store.alias("is_held"))
        )
        return presence_df.filter("is_there != is_held").withColumnRenamed(
            "is_there", "is_deleted"
        )

    patches = _publish_feeds(
        tables,
        folder,
        store,
        feeds,
        store.read,
        store.subjects_touched_after,
        compute_diff,
    )
    operation = F.when(F.col("is_deleted"), "D").otherwise("A")
    line = F.concat_ws(" ", operation, ntriples_line())
    return patches.filter(F.col("feed") > after).select(
        "s", operation.alias("operation"), line.alias("line"), "feed"
    )


def search_update_feed(
    spark: SparkSession, data_dir: str, output: str | None = None, after: int = 0
) -> DataFrame:
    """Export search index changes as JSON documents to 'add' and ids to 'delete'.

    Returns the feeds numbered above ``after``. Documents rewritten with unchanged fields are omitted.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    index = create_builtin_sink("search", tables, folder)
    feeds = DerivedTable(
        folder / "feeds",
        f"feed bigint, id string, fields {FIELDS_TYPE}",
        index.table,
        "id",
    )
    old_fields = F.col("old_fields")
    new_fields = F.col("fields")

    def read_current(ids: DataFrame | None) -> DataFrame:
        return index.read(ids).select("id", new_fields)

    def get_changed_keys(watermark: int) -> DataFrame:
        return index.table.read_after(watermark).select("id")

    def compute_diff(published_df: DataFrame, current_df: DataFrame) -> DataFrame:
        joined_df = current_df.join(
            published_df.groupBy("id").agg(
                F.max_by(new_fields, "feed").alias("old_fields")
            ),
            "id",
            "full",
        )
        return joined_df.filter(
            (old_fields.isNull() != new_fields.isNull())
            | (count_differing_fields(old_fields, new_fields) > 0)
        )

    return (
        _publish_feeds(
            tables, folder, index, feeds, read_current, get_changed_keys, compute_diff
        )
        .filter(F.col("feed") > after)
        .select(
            "id",
            F.when(new_fields.isNull(), "delete").otherwise("add").alias("operation"),
            F.to_json(F.map_from_entries(F.sort_array(new_fields))).alias("document"),
            "feed",
        )
    )


def run_external_deliveries(
    tables: Tables,
    folder: Location,
    connect: Callable[[], AbstractContextManager[Client]],
    max_attempts: int = 3,
    schedule: Sequence[datetime | None] = BACKLOG_SCHEDULE,
) -> Iterator[DataFrame]:
    """Deliver search documents through a client whose calls can fail, running once per time in ``schedule``.

    Yields each run's calls, with the number of ``attempts`` made in that run and whether they were ``delivered``.
    """
    service = ServiceSink(
        folder, "outside", ContentRequirement.NAMED_FIELDS, connect, max_attempts
    )
    indexer = Indexer(tables, [service], folder)
    attempt_count = F.size("errors") + F.col("delivered").cast("int")
    for run_number, start_time in enumerate(schedule, start=1):
        previous_batches = service.receipts.batches()
        indexer.run(filter_arrived_before(tables.read("change_events"), start_time))
        new_receipts = [
            service.receipts.read(batch)
            for batch in service.receipts.batches()
            if batch not in previous_batches
        ]
        receipts = stacked(service.receipts.no_rows(), *new_receipts)
        yield receipts.select(
            F.lit(run_number).alias("run"),
            "uri",
            "seq",
            "action",
            attempt_count.alias("attempts"),
            "delivered",
        )
