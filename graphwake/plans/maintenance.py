"""Bulk sink maintenance jobs that are not triggered by change messages.

Each job operates on the sinks in ``output``, which may be an indexer's folder as long as that indexer isn't
running. A sink that doesn't exist yet is initialized from its input table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.fields import FIELDS_TYPE
from graphwake.functions.uris import has_file_name
from graphwake.harvest import expected_documents
from graphwake.indexer import Indexer
from graphwake.operators import audits, intake, resources, subtrees
from graphwake.operators.frames import explode_field_values, stacked
from graphwake.operators.joins import skew_join
from graphwake.operators.steps import position_after
from graphwake.sinks.files import WriteOnceExportFiles, with_checksum
from graphwake.sinks.holdings import SinkContents
from graphwake.sinks.registry import stored_files
from graphwake.sinks.search import LoggedSearchIndex, SearchIndex
from graphwake.sinks.triples import TripleStore
from graphwake.sources.fetches import validate_exports
from graphwake.sources.tables import Tables
from graphwake.storage.folders import resolve_output_folder
from graphwake.storage.journal import Journal
from graphwake.storage.scratch import Scratch

# Default cutoff: log entries for messages received before this time are compacted.
COMPACTION_HORIZON = datetime(2025, 3, 24, tzinfo=UTC)


def replace_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the triple store from the current graphs of all indexable resources."""
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    store = TripleStore(
        resolve_output_folder(spark, output),
        initial=tables.read_if_present("store_triples"),
    )
    store.create()
    indexable_uris = resources.get_indexable_uris(triples, tables.vocabulary)
    store.refresh(indexable_uris, lambda df: resources.with_graphs(df, triples))
    return store.read()


def affected_subjects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preview which subjects each removal would delete from the triple store if applied in isolation."""
    tables = Tables(spark, data_dir)
    removals = intake.get_accepted_rows(
        tables.read("change_events"), tables.vocabulary
    ).filter(intake.is_removal())
    return subtrees.find_subjects_cleared_by(
        removals, SinkContents(tables, output).triples()
    )


def purge_subtrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge all subjects under removed resources from the triple store, linked or not, at any depth.

    Returns one row per subject, with the removed URI that caused its purge and its triple counts before and after.
    The report is built from the write-ahead log ``purged_subjects``, so a rerun returns the same report.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    store = TripleStore(folder, initial=tables.read_if_present("store_triples"))
    store.create()
    removed_resources = intake.get_removed_resources(
        intake.get_accepted_rows(tables.read("change_events"), tables.vocabulary)
    )
    log = Journal(
        folder / "purged_subjects",
        "s string, root string, triple_count bigint, run bigint",
    )
    subjects_to_purge = _append_to_log(
        log, subtrees.find_subjects_under(store.read(), removed_resources)
    )
    if not subjects_to_purge.isEmpty():
        store.purge(subjects_to_purge)

    return (
        stacked(log.read(), store.read().select("s", "p"))
        .groupBy("s")
        .agg(
            F.max_by("root", "run").alias("removed_by"),
            (F.zeroifnull(F.max_by("triple_count", "run")) + F.count("p")).alias(
                "triples_before"
            ),
            F.count("p").alias("triples_after"),
        )
    )


def _append_to_log(log: Journal, changes: DataFrame) -> DataFrame:
    """Append pending changes to a write-ahead log under a new ``run`` number, and read them back.

    If a run is interrupted, the next one logs any unapplied changes again. No change is applied before it is logged.
    """
    log.tidy()
    run_number = log.next_serial()
    log.append(changes.withColumn("run", F.lit(run_number)), f"run-{run_number}")
    return log.read(f"run-{run_number}")


def export_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the write-once export store for all indexable resources, and report which files are stale.

    The ``result`` for a resource is 'same' or 'differs' if its file already existed. Otherwise it is 'inserted', or
    'path_taken' if a URI that sorts earlier maps to the same path.
    """
    tables = Tables(spark, data_dir)
    files = WriteOnceExportFiles(
        resolve_output_folder(spark, output), initial=stored_files(tables, "exports")
    )
    files.create()
    indexable_uris = resources.get_indexable_uris(
        tables.read("triples"), tables.vocabulary
    )
    exports = validate_exports(tables.read("export_documents")).filter(
        F.col("usable") & has_file_name(F.col("uri"))
    )
    candidates = Scratch(spark).store(
        with_checksum(
            exports.join(indexable_uris, "uri").select(
                "uri", files.key_of_delivery().alias("path"), "content"
            )
        )
    )
    existing_files = files.read().select("path", F.col("sha256").alias("stored_sha256"))
    paths = (
        candidates.groupBy("path")
        .agg(F.min("uri").alias("owner"))
        .join(existing_files, "path", "left")
    )
    result = (
        F.when(F.col("stored_sha256") == F.col("sha256"), "same")
        .when(F.col("stored_sha256").isNotNull(), "differs")
        .when(F.col("uri") == F.col("owner"), "inserted")
        .otherwise("path_taken")
    )
    classified_df = skew_join(candidates, paths, "path").withColumn("result", result)
    metadata_columns = {
        "action": F.lit(intake.UPDATE),
        "position": position_after(files.table.read()),
    }
    inserts_df = classified_df.filter(F.col("result") == "inserted").withColumns(
        metadata_columns
    )
    files.table.append(inserts_df, f"backfill-{files.table.next_serial()}")
    return classified_df.select("uri", "path", "result")


def search_index_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert missing search documents, replace stale ones, and delete orphaned or non-indexable ones.

    Unlike a reindex, this deletes documents. It records its changes in the ``repairs`` log. A stored document whose
    transform currently fails is kept. Returns the index, one row per value, with each document's ``change``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    index = SearchIndex(folder, initial=tables.read_if_present("search_docs"))
    index.create()
    state = F.col("state")
    action = (
        F.when(state == "missing", "inserted")
        .when(state == "stale", "replaced")
        .when(state.isin("orphan", "unmarked"), "deleted")
    )
    states = audits.document_states(expected_documents(tables), index.read())
    log = Journal(
        folder / "repairs",
        f"id string, state string, action string, fields {FIELDS_TYPE}, run bigint",
    )
    repairs = _append_to_log(
        log, states.withColumn("action", action).dropna(subset="action")
    )

    position = position_after(index.table.read())
    metadata_columns = {
        "deleted": F.col("action") == "deleted",
        "position": position,
        "indexed_ts": F.current_timestamp(),
    }
    index.table.append(
        repairs.withColumns(metadata_columns), f"repair-{index.table.next_serial()}"
    )
    change = F.when(F.col("position") == position, F.col("action")).otherwise("kept")
    return explode_field_values(index.read(), "id", change.alias("change"))


def search_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: datetime = COMPACTION_HORIZON,
) -> DataFrame:
    """Write the search index's change log, then compact the entries older than ``horizon``.

    Returns the remaining entries. Replaying them produces the same index as replaying the full log.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    events = tables.read("change_events")
    log = LoggedSearchIndex(folder, "search_log", tables.read_if_present("search_docs"))
    Indexer(tables, [log], folder).run(events)
    if (cutoff_seq := intake.get_last_seq_before(events, horizon)) is not None:
        log.compact_through(cutoff_seq)
    return log.entries().select("seq", "uri", "action")
