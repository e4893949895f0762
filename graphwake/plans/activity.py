"""Message traffic reports for sizing the indexer and diagnosing its behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.operators import intake, statistics, timelines
from graphwake.operators.dispatch import ContentRequirement, SinkSpec
from graphwake.operators.joins import with_match_flag
from graphwake.plans.routing import DryRun
from graphwake.sources.tables import Tables
from graphwake.storage.scratch import Scratch


def _messages(tables: Tables, *columns: str) -> DataFrame:
    return intake.get_accepted_messages(
        tables.read("change_events"), tables.vocabulary, *columns
    )


def changed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which properties trigger updates and whether any field mapping uses them."""
    tables = Tables(spark, data_dir)
    usage = statistics.summarize_property_usage(
        _messages(tables, "properties").filter(intake.is_update())
    )
    mapped_properties = tables.read("field_mappings").select(
        F.col("predicate").alias("property")
    )
    return with_match_flag(usage, mapped_properties, "property", "mapped")


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that can leave sinks inconsistent: out-of-order changes, edits after removal, double removals."""
    tables = Tables(spark, data_dir)
    return timelines.find_order_anomalies(
        _messages(tables, "ts", "event_type"), tables.vocabulary, Scratch(spark)
    )


def search_index_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each document was in the search index, for point-in-time lookups."""
    tables = Tables(spark, data_dir)
    deliveries = DryRun(
        tables, [SinkSpec("search", ContentRequirement.NAMED_FIELDS)]
    ).deliveries()
    initial_uris = tables.read("search_docs").select(F.col("id").alias("uri"))
    return timelines.compute_lifespans(
        deliveries, initial_uris, Scratch(spark)
    ).withColumnRenamed("uri", "id")


def changed_resources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and weekly number of distinct changed resources per repository."""
    tables = Tables(spark, data_dir)
    # Duplicate messages don't affect distinct URI counts, so skip the deduplication shuffle.
    accepted_rows = intake.get_accepted_rows(
        tables.read("change_events"), tables.vocabulary, "received_ts"
    )
    return statistics.estimate_changed_uris(accepted_rows)


def delivery_lag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of message delivery lag per repository and day."""
    return statistics.estimate_lag_percentiles(
        _messages(Tables(spark, data_dir), "ts", "received_ts")
    )


def hot_resources_approx(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the frequently reindexed resources that account for at least ``share`` of all messages."""
    return statistics.find_frequent_uris(_messages(Tables(spark, data_dir)), share)
