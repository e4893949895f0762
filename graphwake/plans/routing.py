"""Dry-run jobs that preview how the indexer would process a backlog of messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.harvest import Harvest
from graphwake.operators import dispatch, intake, resources
from graphwake.operators.dispatch import SinkSpec
from graphwake.operators.steps import messages_to_changes, step_totals
from graphwake.parallel import run_concurrently
from graphwake.sources.tables import Tables
from graphwake.storage.folders import resolve_output_folder
from graphwake.storage.journal import publish_tables


class DryRun:
    """Routes all messages in the input tables to sinks without delivering them.

    If ``specs`` is omitted, the sink specs are read from the ``sinks`` table.
    """

    def __init__(self, tables: Tables, specs: Sequence[SinkSpec] | None = None):
        self.specs = (
            dispatch.read_sink_specs(tables.read("sinks")) if specs is None else specs
        )
        self._content_types = {spec.content_type for spec in self.specs}
        self.harvest = Harvest(tables)
        run_concurrently(
            tables.spark,
            lambda: self.harvest.chains,
            lambda: self.harvest.prepare(self._content_types),
        )
        self._messages = intake.get_accepted_messages(
            tables.read("change_events"), tables.vocabulary, "received_ts"
        )

    def steps(self) -> DataFrame:
        return self.harvest.steps(messages_to_changes(self._messages))

    def step_totals(self) -> DataFrame:
        return step_totals(self._messages, self.harvest.chains)

    def with_status(self, df: DataFrame) -> DataFrame:
        return self.harvest.with_status(df, self._content_types)

    def routed(self, df: DataFrame) -> DataFrame:
        """Fan out rows with a ``uri`` and an ``action`` to every ``sink``, and add their ``outcome``."""
        return dispatch.route_to_sinks(self.with_status(df), self.specs)

    def deliveries(self) -> DataFrame:
        return self.routed(self.steps()).filter(
            F.col("outcome").isin(*dispatch.DELIVERED)
        )


def message_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive each message's URI, action and verdict, and write it to ``accepted`` or ``quarantine``."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    validated_df = intake.validate_messages(
        tables.read("change_events").distinct(), tables.vocabulary
    )
    accepted_df, quarantined_df = publish_tables(
        folder,
        accepted=validated_df.filter(intake.is_accepted()),
        quarantine=validated_df.filter(~intake.is_accepted()),
    )
    return accepted_df.unionByName(quarantined_df).select(
        "seq", "uri", "action", "verdict"
    )


def parent_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each message into its own step plus, for a binary's description, the steps cascaded to its parents."""
    return (
        DryRun(Tables(spark, data_dir), specs=[])
        .steps()
        .select("seq", "depth", "uri", "action")
    )


def dispatch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome for every step and registered sink: update, remove, skip, or a failure reason."""
    dry_run = DryRun(Tables(spark, data_dir))
    return dry_run.routed(dry_run.steps()).select(
        "seq", "depth", "sink", "uri", "outcome"
    )


def dispatch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the steps that each sink would receive, skip, reject or miss, per repository."""
    dry_run = DryRun(Tables(spark, data_dir))
    return dispatch.build_outcome_report(dry_run.routed(dry_run.step_totals()))


def collapse_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a backlog to the deliveries each sink needs, so that a frequently updated resource is written once."""
    dry_run = DryRun(Tables(spark, data_dir))
    return dispatch.compact_deliveries(
        dry_run.with_status(dry_run.steps()), dry_run.specs
    )


def retry_worklist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List, per sink, the resources whose latest updates failed due to missing content, and when the failures began."""
    dry_run = DryRun(Tables(spark, data_dir))
    latest_updates = dry_run.routed(
        dispatch.get_updates_since_last_removal(dry_run.steps())
    )
    retries = latest_updates.filter(F.col("outcome").isin(*dispatch.RETRIABLE)).select(
        "sink",
        "uri",
        "outcome",
        F.col("updates").alias("failures"),
        "first_seq",
        "last_seq",
        F.col("first_arrival").alias("waiting_since"),
    )
    return publish_tables(resolve_output_folder(spark, output), retries=retries)[0]


def harvest_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the URLs that a harvester must fetch to process the backlog, deduplicated per resource.

    Every updated resource needs its graph. An indexable resource also needs its export, and its transform if
    it declares one.
    """
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    headers = tables.read("link_headers")
    vocabulary = tables.vocabulary
    updates = DryRun(tables, specs=[]).step_totals().filter(intake.is_update())
    enriched_df = (
        updates.join(resources.get_description_links(headers), "uri", "left")
        .join(
            resources.get_indexable_uris(triples, vocabulary).withColumn(
                "indexable", F.lit(True)
            ),
            "uri",
            "left",
        )
        .join(
            resources.get_transforms_with_key(triples, headers, vocabulary),
            "uri",
            "left",
        )
    )
    description_uri = F.coalesce("described_by", "uri")
    is_indexable = F.col("indexable")
    urls = {
        "rdf": description_uri,
        "export": F.when(
            is_indexable, F.concat(description_uri, F.lit(vocabulary.export_suffix))
        ),
        "transform": F.when(
            is_indexable,
            F.concat("source_uri", F.lit(vocabulary.transform_infix), "transform_key"),
        ),
    }
    entries = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), url.alias("url"))
            for kind, url in urls.items()
        )
    )
    targets = enriched_df.select("uri", F.inline(entries), "steps").filter(
        F.col("url").isNotNull()
    )
    return publish_tables(
        resolve_output_folder(spark, output), harvest_targets=targets
    )[0]
