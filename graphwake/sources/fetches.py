"""Fetch logs, with one row per harvester request to a repository."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import stacked
from graphwake.operators.picks import last_per_key

HTTP_OK = 200

# Status codes indicating that a resource doesn't exist: Not Found and Gone.
HTTP_ABSENT = (404, 410)

# Placeholder status used in reports for attempts that received no response.
NO_RESPONSE = 0


def is_successful() -> Column:
    """Check for status 200, the only status that carries content. Never null."""
    return F.col("status").eqNullSafe(HTTP_OK)


def has_body() -> Column:
    return is_successful() & F.col("body").isNotNull()


def get_latest_attempts(
    log: DataFrame, key_columns: Sequence[str] = ("uri",)
) -> DataFrame:
    """Return the latest attempt for each key, even if it failed and an earlier one succeeded."""
    return last_per_key(log, key_columns, "fetch_id")


def validate_exports(export_documents: DataFrame) -> DataFrame:
    """Return each resource's latest export attempt with a ``usable`` flag. The content is not parsed."""
    usable = is_successful() & F.col("content").isNotNull()
    return get_latest_attempts(export_documents.withColumn("usable", usable))


def summarize_statuses(
    logs: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count all attempts, latest attempts and failures resolved by a retry, per source and status.

    ``logs`` maps each source name to its log and the key columns that form an address in that log.
    """
    attempts = stacked(
        *(
            log.select(
                F.lit(source).alias("source"),
                F.array(*key_columns).alias("address"),
                F.coalesce("status", F.lit(NO_RESPONSE)).alias("status"),
                "fetch_id",
            )
            for source, (log, key_columns) in logs.items()
        )
    )
    per_status = attempts.groupBy("source", "address", "status").agg(
        F.max("fetch_id").alias("last_fetch"), F.count("*").alias("attempts")
    )
    # The collected list is bounded to one entry per HTTP status, however often an address was retried.
    per_address = per_status.groupBy("source", "address").agg(
        F.max_by("status", "last_fetch").alias("current"),
        F.collect_list(F.struct("status", "attempts")).alias("statuses"),
    )
    is_recovered = ~is_successful() & (F.col("current") == HTTP_OK)
    return (
        per_address.select("source", "current", F.inline("statuses"))
        .groupBy("source", "status", is_successful().alias("usable"))
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count_if(F.col("status") == F.col("current")).alias("standing"),
            F.sum(F.when(is_recovered, F.col("attempts")).otherwise(0)).alias("healed"),
        )
    )
