"""Routing of steps to sinks, with a delivery outcome for each step and sink."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.uris import has_file_name, get_repository_root
from graphwake.operators.frames import stacked
from graphwake.operators.intake import REMOVE, UPDATE, is_removal
from graphwake.operators.joins import skew_join

SKIPPED = "skip_not_indexable"
RETRIEVAL_FAILED = "retrieval_failed"
NO_TRANSFORM = "error_no_content"
REJECTED = "rejected"

# The outcome of a retried update at sinks that the retry doesn't target.
NOT_DUE = "not_due"

DELIVERED = (UPDATE, REMOVE)
RETRIABLE = (RETRIEVAL_FAILED, NO_TRANSFORM)
FAILED = (*RETRIABLE, REJECTED)

# The sink registry is compiled into the query plan, so it has to be small.
MAX_SINKS = 1000


class ContentRequirement(StrEnum):
    """The content that a sink requires to update a resource."""

    NAMED_FIELDS = "NAMEDFIELDS"
    RDF = "RDF"
    EXPORT = "JCRXML_PERSISTENCE"
    NONE = "NO_CONTENT"


class CollapseMode(StrEnum):
    """Which deliveries to keep per URI when compacting for a sink."""

    LAST = "LAST"
    FIRST = "FIRST"
    ALL = "ALL"


@dataclass(frozen=True)
class SinkSpec:
    """A sink's routing configuration. Unknown content types need no content; unknown modes keep all deliveries."""

    name: str
    content_type: str
    collapse: str = CollapseMode.ALL
    writes_files: bool = False


def read_sink_specs(sinks: DataFrame) -> list[SinkSpec]:
    """Read the table of registered sinks."""
    rows = sinks.select("sink", "content_type", "collapse", "writes_files").take(
        MAX_SINKS + 1
    )
    if len(rows) > MAX_SINKS:
        raise ValueError(f"More than {MAX_SINKS} sinks are registered.")
    return [SinkSpec(*row) for row in sorted(rows)]


def outcome(spec: SinkSpec) -> Column:
    """Return a step's outcome at one sink. Requires the columns added by ``Harvest.with_status``."""
    is_rejected = ~has_file_name(F.col("uri")) if spec.writes_files else F.lit(False)
    delivery = F.when(is_rejected, REJECTED).otherwise(F.col("action"))
    decision = (
        F.when(is_removal(), delivery)
        .when(F.col("indexable").isNull(), RETRIEVAL_FAILED)
        .when(~F.col("indexable"), SKIPPED)
    )
    if spec.content_type == ContentRequirement.NAMED_FIELDS:
        decision = decision.when(F.col("has_fields").isNull(), NO_TRANSFORM)
        decision = decision.when(~F.col("has_fields"), RETRIEVAL_FAILED)
    elif spec.content_type == ContentRequirement.EXPORT:
        decision = decision.when(F.col("has_export").isNull(), RETRIEVAL_FAILED)
    return decision.otherwise(delivery)


def route_to_sinks(steps: DataFrame, specs: Sequence[SinkSpec]) -> DataFrame:
    """Fan out each step to every sink, adding ``sink`` and ``outcome``."""
    entries = F.array(*(F.struct(F.lit(spec.name), outcome(spec)) for spec in specs))
    return steps.select(
        "*", F.inline(entries.cast("array<struct<sink: string, outcome: string>>"))
    )


def explode_sink_outcomes(steps: DataFrame, sink_names: Sequence[str]) -> DataFrame:
    """Explode each step's ``outcomes`` into ``sink`` and ``outcome`` rows for the given sinks that it targets."""
    entries = (
        F.struct(F.lit(name).alias("sink"), F.col("outcomes")[name].alias("outcome"))
        for name in sink_names
    )
    return (
        steps.select("*", F.inline(F.array(*entries)))
        .filter(F.col("outcome") != NOT_DUE)
        .drop("outcomes")
    )


def count_outcomes(steps: DataFrame, sink_names: Sequence[str]) -> DataFrame:
    """Return the ``steps`` count, ``cascaded`` count and ``last_seq`` per ``sink`` and ``outcome``.

    Steps are aggregated before they are exploded by sink, since there are few distinct combinations of outcomes.
    """
    combinations = steps.groupBy("outcomes").agg(
        F.count("*").alias("steps"),
        F.count_if(F.col("depth") > 0).alias("cascaded"),
        F.max("seq").alias("last_seq"),
    )
    return (
        explode_sink_outcomes(combinations, sink_names)
        .groupBy("sink", "outcome")
        .agg(*outcome_count_aggregates())
    )


def outcome_count_aggregates() -> list[Column]:
    return [
        F.sum("steps").alias("steps"),
        F.sum("cascaded").alias("cascaded"),
        F.max("last_seq").alias("last_seq"),
    ]


def build_outcome_report(routed_totals: DataFrame) -> DataFrame:
    """Aggregate step totals routed by ``route_to_sinks`` per repository, sink and outcome."""
    return routed_totals.groupBy(
        get_repository_root(F.col("uri")).alias("repository"), "sink", "outcome"
    ).agg(
        F.sum("steps").alias("steps"),
        F.sum("cascaded").alias("cascaded"),
        F.count_distinct("uri").alias("uris"),
        F.max("last_seq").alias("last_seq"),
    )


def compact_deliveries(steps: DataFrame, specs: Sequence[SinkSpec]) -> DataFrame:
    """Compact message step deliveries by each sink's collapse mode. ``stands_for`` counts those a row represents."""
    collapsing_specs = [
        spec
        for spec in specs
        if spec.collapse in (CollapseMode.LAST, CollapseMode.FIRST)
    ]
    passthrough_specs = [spec for spec in specs if spec not in collapsing_specs]
    is_delivered = F.col("outcome").isin(*DELIVERED)

    # A message reaches a URI at most once, so `seq` alone orders the steps of one URI.
    keeps_first = F.col("sink").isin(
        [spec.name for spec in collapsing_specs if spec.collapse == CollapseMode.FIRST]
    )
    priority = F.when(keeps_first, F.bitwise_not("seq")).otherwise(F.col("seq"))
    collapsed = (
        route_to_sinks(steps, collapsing_specs)
        .filter(is_delivered)
        .groupBy("sink", "uri")
        .agg(
            F.max_by("seq", priority).alias("seq"),
            F.max_by("depth", priority).alias("depth"),
            F.when(F.max_by(is_removal(), priority), REMOVE)
            .otherwise(UPDATE)
            .alias("outcome"),
            F.count("*").alias("stands_for"),
        )
    )
    passthrough = (
        route_to_sinks(steps, passthrough_specs)
        .filter(is_delivered)
        .withColumn("stands_for", F.lit(1).cast("bigint"))
    )
    columns = ("sink", "seq", "depth", "uri", "outcome", "stands_for")
    return stacked(collapsed.select(*columns), passthrough.select(*columns))


def get_updates_since_last_removal(steps: DataFrame) -> DataFrame:
    """Summarize the updates since the last removal, if any, for each URI whose latest step is an update.

    Updates always use the current content, so all of these have the same outcome at a given sink.
    """
    last_removals = (
        steps.filter(is_removal()).groupBy("uri").agg(F.max("seq").alias("removed_seq"))
    )
    return (
        skew_join(steps, last_removals, "uri", "left")
        .filter(F.col("removed_seq").isNull() | (F.col("seq") > F.col("removed_seq")))
        .groupBy("uri", "action")
        .agg(
            F.count("*").alias("updates"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("arrived_ts", "seq").alias("first_arrival"),
        )
    )
