"""Resolve reindex requests to the resources they cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import stacked
from graphwake.operators.intake import STARTED
from graphwake.operators.joins import skew_join
from graphwake.operators.picks import last_per_key
from graphwake.operators.steps import Clock
from graphwake.operators.traversal import LinkGraph


def get_accepted_requests(responses: DataFrame) -> DataFrame:
    started = responses.filter(F.col("status") == STARTED)
    return started.select("request_id", "requested_ts", "uri", "is_recursive")


def deduplicate_requests(requests: DataFrame, clock: Clock) -> DataFrame:
    """Keep the latest accepted request per ``uri`` and ``is_recursive``, ordered by ``clock``."""
    order = (
        F.col("request_id")
        if clock == Clock.SEQUENCE
        else F.struct("requested_ts", "request_id")
    )
    return last_per_key(
        requests.withColumn("order", order), ["uri", "is_recursive"], "order"
    ).drop("order")


def expand_request_visits(requests: DataFrame, containment: LinkGraph) -> DataFrame:
    """Return one row per accepted request and visited ``uri``, with the shortest path length as ``depth``.

    Each tree is traversed once, regardless of how many requests start at its root.
    """
    recursive = requests.filter("is_recursive").withColumnRenamed("uri", "origin")
    trees = containment.reach(recursive.select("origin")).withColumnRenamed(
        "node", "uri"
    )
    non_recursive = requests.filter(~F.col("is_recursive")).withColumn(
        "depth", F.lit(0)
    )
    columns = ("request_id", "requested_ts", "uri", "depth")
    return stacked(
        skew_join(trees, recursive, "origin").select(*columns),
        non_recursive.select(*columns),
    )


def find_superseded_requests(requests: DataFrame, containment: LinkGraph) -> DataFrame:
    """Find accepted requests fully covered by a later one, with the latest such request as ``superseded_by``.

    A recursive request covers any request that starts within its tree. A non-recursive one covers only its duplicates.
    """
    latest_requests = deduplicate_requests(requests, Clock.SEQUENCE)
    recursive_visits = expand_request_visits(
        latest_requests.filter("is_recursive"), containment
    ).withColumn("is_recursive", F.lit(True))
    last_visits = (
        stacked(recursive_visits, latest_requests)
        .groupBy("uri")
        .agg(
            F.max(F.when(F.col("is_recursive"), F.col("request_id"))).alias(
                "last_tree"
            ),
            F.max("request_id").alias("last_visit"),
        )
    )
    superseding_id = F.when(F.col("is_recursive"), F.col("last_tree")).otherwise(
        F.col("last_visit")
    )
    superseded = skew_join(requests, last_visits, "uri").filter(
        superseding_id > F.col("request_id")
    )
    return superseded.select(
        "request_id", "uri", "is_recursive", superseding_id.alias("superseded_by")
    )


def build_request_report(steps: DataFrame) -> DataFrame:
    """Count an indexer's ``steps`` and their ``uris`` per request, sink and outcome."""
    sinks = steps.schema["outcomes"].dataType.names
    sink_outcomes = (
        F.struct(F.lit(sink).alias("sink"), F.col("outcomes")[sink].alias("outcome"))
        for sink in sinks
    )
    # There are few distinct outcome combinations, so pre-aggregate by them before exploding to one row per sink.
    return (
        steps.filter(F.col("request_id").isNotNull())
        .groupBy("request_id", "outcomes")
        .agg(F.count("*").alias("steps"), F.count_distinct("uri").alias("uris"))
        .select("request_id", F.inline(F.array(*sink_outcomes)), "steps", "uris")
        .groupBy("request_id", "sink", "outcome")
        .agg(F.sum("steps").alias("steps"), F.sum("uris").alias("uris"))
    )
