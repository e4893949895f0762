"""Analyze each resource's messages in sequence order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import label_matching_rows, stacked
from graphwake.operators.intake import UPDATE, is_removal, is_update
from graphwake.operators.joins import skew_join
from graphwake.operators.ordered import (
    highest,
    with_row_number,
    with_running_aggregates,
    total,
)
from graphwake.storage.scratch import Scratch
from graphwake.vocabulary import Vocabulary


def find_order_anomalies(
    messages: DataFrame, vocabulary: Vocabulary, scratch: Scratch
) -> DataFrame:
    """Return one row per message and ``kind`` of ordering anomaly. ``messages`` needs ``ts`` and ``event_type``."""
    windowed = with_running_aggregates(
        messages,
        ["uri"],
        ["seq"],
        scratch,
        previous_seq=highest(F.col("seq")),
        previous_removal=highest(F.when(is_removal(), F.col("seq"))),
        latest_ts=highest(F.col("ts")),
    )
    follows_removal = F.col("previous_seq") == F.col("previous_removal")
    is_edit = is_update() & ~F.col("event_type").eqNullSafe(vocabulary.node_added)
    anomaly_conditions = {
        "overtaken": F.col("latest_ts") > F.col("ts"),
        "edit_after_removal": follows_removal & is_edit,
        "removed_twice": follows_removal & is_removal(),
    }
    last_seq_per_uri = windowed.groupBy("uri").agg(F.max("seq").alias("last_seq"))
    return skew_join(
        label_matching_rows(windowed, "kind", anomaly_conditions),
        last_seq_per_uri,
        "uri",
    ).select(
        "seq",
        "kind",
        "uri",
        "previous_seq",
        (F.col("seq") == F.col("last_seq")).alias("is_last"),
    )


def compute_lifespans(
    deliveries: DataFrame, initial_uris: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the contiguous periods in which each ``uri`` was present in a sink, numbered from 1.

    Each URI's deliveries are sessionized at its removals, and a session containing an update is a period.
    A URI in ``initial_uris`` counts as an update with a null ``seq``, which sorts first.
    """
    events = stacked(
        deliveries.select("uri", "seq", "action"),
        initial_uris.withColumn("action", F.lit(UPDATE)),
    )
    sessionized = with_running_aggregates(
        events, ["uri"], ["seq"], scratch, stretch=total(is_removal().cast("int"))
    )
    sessions = sessionized.groupBy("uri", "stretch").agg(
        F.bool_or(is_update()).alias("is_period"),
        F.when(F.bool_and(F.col("seq").isNotNull()), F.min("seq")).alias("from_seq"),
        F.max(F.when(is_removal(), F.col("seq"))).alias("to_seq"),
        F.count(F.when(is_update(), F.col("seq"))).alias("writes"),
    )
    periods = with_row_number(
        sessions.filter("is_period"), ["uri"], ["stretch"], "place", scratch
    )
    return periods.select(
        "uri", (F.col("place") + 1).alias("period"), "from_seq", "to_seq", "writes"
    )
