"""Read-only reconciliation checks that detect drift between the sinks and the repositories.

Jobs read the sinks from an indexer's ``output`` folder or, if none is given, from the corresponding input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.uris import file_path, has_file_name
from graphwake.harvest import expected_documents
from graphwake.operators import audits, intake, resources, subtrees
from graphwake.operators.dispatch import ContentRequirement, SinkSpec
from graphwake.operators.joins import with_match_flag
from graphwake.operators.rdf_writers import NTRIPLES
from graphwake.plans.routing import DryRun
from graphwake.sinks.files import EXPORT_EXTENSION
from graphwake.sinks.holdings import SinkContents
from graphwake.sources.tables import Tables


def search_index_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each search document as missing, stale, orphaned or in sync."""
    tables = Tables(spark, data_dir)
    return audits.document_states(
        expected_documents(tables), SinkContents(tables, output).documents()
    ).drop("fields")


def triple_store_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the triple store with the graphs of the indexable resources, subject by subject."""
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    expected = resources.with_graphs(
        resources.get_indexable_uris(triples, tables.vocabulary), triples
    )
    return audits.subject_states(expected, SinkContents(tables, output).triples())


def file_store_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find missing, unexpectedly empty and orphaned files among the snapshots and exports."""
    tables = Tables(spark, data_dir)
    extensions = {"snapshots": NTRIPLES.extension, "exports": EXPORT_EXTENSION}
    file_structs = (
        F.struct(
            F.lit(sink).alias("sink"), F.concat("stem", F.lit(extension)).alias("path")
        )
        for sink, extension in extensions.items()
    )
    expected = (
        resources.get_indexable_uris(tables.read("triples"), tables.vocabulary)
        .filter(has_file_name(F.col("uri")))
        .withColumn("stem", file_path(F.col("uri")))
        .select("uri", F.inline(F.array(*file_structs)))
    )
    return audits.file_states(expected, SinkContents(tables, output).file_sizes())


def containment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that containment and parent links match, since reindexing follows the former and cascades the latter."""
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    vocabulary = tables.vocabulary
    return audits.link_states(
        resources.get_containment_links(triples, vocabulary),
        resources.get_parent_links(triples, vocabulary),
        resources.get_resource_uris(triples),
    )


def dangling_references(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find stored triples that still reference removed resources, since removals don't delete inbound links."""
    tables = Tables(spark, data_dir)
    removed = intake.get_removed_resources(
        intake.get_accepted_rows(tables.read("change_events"), tables.vocabulary)
    )
    return subtrees.find_dangling_links(
        SinkContents(tables, output).triples(), removed
    ).select("s", "p", "o", "removed_seq")


def history_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history files that are overwritten because several changes in the same second map to one file name."""
    dry_run = DryRun(
        Tables(spark, data_dir),
        [SinkSpec("history", ContentRequirement.NAMED_FIELDS, writes_files=True)],
    )
    empty_docs = dry_run.harvest.fields.filter(F.array_size("fields") == 0)
    return audits.name_collisions(
        with_match_flag(dry_run.deliveries(), empty_docs, "uri", "has_no_fields")
    )


def repository_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count indexable resources and those in the search index and triple store, per repository and type."""
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    vocabulary = tables.vocabulary
    membership_flags = audits.memberships(
        ["uri"],
        keyed=resources.get_transforms_with_key(
            triples, tables.read("link_headers"), vocabulary
        ),
        in_search=SinkContents(tables, output)
        .documents()
        .withColumnRenamed("id", "uri"),
        in_store=SinkContents(tables, output).triples().withColumnRenamed("s", "uri"),
    )
    resource_flags = resources.aggregate_resource_flags(triples, vocabulary).join(
        membership_flags, "uri", "left"
    )
    return audits.coverage(
        resource_flags, resources.get_resource_types(triples, vocabulary)
    )
