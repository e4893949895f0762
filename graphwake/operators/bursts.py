"""Sessionization of each resource's messages into edit bursts, separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphwake.functions.times import elapsed_exceeds, time_bucket
from graphwake.operators.frames import stacked
from graphwake.operators.joins import semi_join


def build_burst_fragments(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each resource's messages into time buckets of length ``gap``, which can't span two bursts.

    Each resource yields at most one row per bucket, regardless of its message volume.
    """
    return (
        messages.groupBy("uri", time_bucket(F.col("ts"), gap).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("messages"),
            F.max("seq").alias("last_seq"),
            F.max_by("action", "seq").alias("last_action"),
        )
        .drop("period")
    )


def compute_burst_changes(
    bursts: DataFrame, fragments: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new fragments into existing bursts and return the changed rows, keyed by ``uri`` and ``first_ts``.

    A burst that now starts earlier, or was merged into another, gets a tombstone row with zero messages.
    """
    intervals = stacked(
        semi_join(bursts, fragments, "uri").withColumn("is_new", F.lit(False)),
        fragments.withColumn("is_new", F.lit(True)),
    )
    # Bursts and fragments each occur at most once per `gap`, so the window size is bounded by time, not by traffic.
    window = Window.partitionBy("uri").orderBy("first_ts", "is_new")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.coalesce(
        elapsed_exceeds(gap, previous_end, F.col("first_ts")), F.lit(True)
    )
    burst_start = F.max(F.when(F.col("opens"), F.col("first_ts"))).over(window)
    sessionized = intervals.withColumn("opens", is_burst_start).withColumn(
        "start", burst_start
    )

    merged = sessionized.groupBy("uri", F.col("start").alias("first_ts")).agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("messages").alias("messages"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_action", "last_seq").alias("last_action"),
        F.bool_or("is_new").alias("has_changed"),
    )
    superseded = sessionized.filter(
        ~F.col("is_new") & (F.col("first_ts") != F.col("start"))
    )
    return stacked(
        merged.filter("has_changed").drop("has_changed"),
        superseded.select("uri", "first_ts", F.lit(0).alias("messages")),
    )
