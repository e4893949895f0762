"""Statistics on message traffic and graphs.

Estimates use fixed-size mergeable sketches, so each task shuffles one small value per group
instead of the distinct values themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphwake.functions.times import millis_between, utc_date
from graphwake.functions.uris import get_repository_root

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_MERGE_BUCKETS = 256
_DAYS_PER_WEEK = 7


def _hll_sketch(*cols: str | Column) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*cols), _REGISTER_BITS)


def _repository_and_day() -> list[Column]:
    return [
        get_repository_root(F.col("uri")).alias("repository"),
        utc_date(F.col("received_ts")).alias("day"),
    ]


def estimate_changed_uris(messages: DataFrame) -> DataFrame:
    """Estimate distinct URIs per repository, for each day and for the trailing seven-day window ending on it."""
    daily_sketches = messages.groupBy(_repository_and_day()).agg(
        _hll_sketch("uri").alias("sketch")
    )
    week_window = (
        Window.partitionBy("repository")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return daily_sketches.select(
        "repository",
        "day",
        F.hll_sketch_estimate("sketch").alias("uris_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "uris_week"
        ),
    )


def estimate_lag_percentiles(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate event-to-arrival lag in milliseconds per repository and day, for messages with both timestamps."""
    lags = messages.filter(F.col("ts").isNotNull()).withColumn(
        "lag", millis_between(F.col("ts"), F.col("received_ts"))
    )
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return lags.groupBy(_repository_and_day()).agg(
        F.count("*").alias("messages"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("lag").alias("max_ms"),
    )


def find_frequent_uris(messages: DataFrame, min_fraction: float) -> DataFrame:
    """Return every URI with at least ``min_fraction`` of the messages, and none with less than half that fraction.

    The frequent-items sketch is sized so that its count error is at most a quarter of ``min_fraction``.
    """
    top_k = int(2 / min_fraction)
    max_items_tracked = int(20 / min_fraction)
    # Merge the per-task sketches in two stages so that no single task receives all of them.
    partial_sketches = messages.groupBy(
        (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    ).agg(
        F.expr(f"approx_top_k_accumulate(uri, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail combining zero sketches.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("leaders"),
        F.sum("total").alias("total"),
    )
    estimates = summary.select(F.inline("leaders").alias("uri", "messages"), "total")
    return estimates.filter(F.col("messages") >= 0.75 * min_fraction * F.col("total"))


def summarize_property_usage(updates: DataFrame) -> DataFrame:
    """Count per property the update ``messages`` listing it, their distinct ``uris``, and those listing it ``alone``."""
    property_names = F.array_remove(
        F.array_distinct(F.split(F.trim("properties"), " *, *")), ""
    )
    mentions = updates.withColumn("names", property_names).select(
        "uri",
        F.explode("names").alias("property"),
        (F.size("names") == 1).alias("is_alone"),
    )
    return mentions.groupBy("property").agg(
        F.count("*").alias("messages"),
        F.count_distinct("uri").alias("uris"),
        F.count_if("is_alone").alias("alone"),
    )


def profile_predicates(triples: DataFrame) -> DataFrame:
    """Return each predicate's row count, max object length and estimated distinct resources, subjects and objects."""
    # The hash skips nulls, so the null flag distinguishes a datatype from a language tag with the same text.
    object_cols = ("o", "o_kind", "o_datatype", F.col("o_lang").isNull(), "o_lang")
    return triples.groupBy("p").agg(
        F.count("*").alias("row_count"),
        F.max(F.length("o")).alias("longest_object"),
        F.hll_sketch_estimate(_hll_sketch("doc_uri")).alias("resources"),
        F.hll_sketch_estimate(_hll_sketch("s")).alias("subjects"),
        F.hll_sketch_estimate(_hll_sketch(*object_cols)).alias("objects"),
    )
