"""Validation of incoming change messages and reindex requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.uris import is_valid_uri, resource_uri
from graphwake.vocabulary import Vocabulary

UPDATE, REMOVE = "update", "remove"
ACCEPTED = "accepted"

STARTED, BAD_REQUEST = 200, 400

# Response messages that clients of the reindex service expect.
_STARTED_MESSAGE = "Reindexing started"
_MISSING_URI_MESSAGE = "Error: the baseURI parameter must be specified"
_INVALID_URI_MESSAGE = "Error: the baseURI is invalid"


def is_update() -> Column:
    return F.col("action") == UPDATE


def is_removal() -> Column:
    return F.col("action") == REMOVE


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def validate_messages(events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``uri``, ``action`` and ``verdict`` to each row. Also supports streaming DataFrames.

    Only the exact removal event type is a removal; any other type, or null, is an update. The verdict is
    'no_message_id', 'no_address', 'invalid_uri' or 'accepted'.
    """
    is_removal_event = F.col("event_type") == vocabulary.node_removed
    verdict = (
        F.when(F.col("message_id").isNull(), "no_message_id")
        .when(F.col("uri").isNull(), "no_address")
        .when(~is_valid_uri(F.col("uri")), "invalid_uri")
        .otherwise(ACCEPTED)
    )
    return (
        events.withColumn("uri", resource_uri(F.col("base_url"), F.col("identifier")))
        .withColumn("action", F.when(is_removal_event, REMOVE).otherwise(UPDATE))
        .withColumn("verdict", verdict)
    )


def get_accepted_rows(
    events: DataFrame, vocabulary: Vocabulary, *columns: str
) -> DataFrame:
    """Return ``seq``, ``uri``, ``action`` and ``columns`` of the accepted rows, including duplicates."""
    return (
        validate_messages(events, vocabulary)
        .filter(is_accepted())
        .select("seq", "uri", "action", *columns)
    )


def get_accepted_messages(
    events: DataFrame, vocabulary: Vocabulary, *columns: str
) -> DataFrame:
    """Return the deduplicated result of ``get_accepted_rows``. Rows that share a ``seq`` are duplicates."""
    return get_accepted_rows(events, vocabulary, *columns).distinct()


def get_last_seq_before(events: DataFrame, cutoff: datetime) -> int | None:
    """Return the highest ``seq`` received before ``cutoff``, or None if there is none."""
    return events.filter(F.col("received_ts") < cutoff).agg(F.max("seq")).first()[0]


def filter_arrived_before(events: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep messages up to the last ``seq`` received before ``cutoff``, or all messages if ``cutoff`` is None."""
    return (
        events
        if cutoff is None
        else events.filter(F.col("seq") <= F.lit(get_last_seq_before(events, cutoff)))
    )


def get_removed_resources(messages: DataFrame) -> DataFrame:
    """Return the URIs whose latest message is a removal, with its sequence number as ``removed_seq``."""
    latest = messages.groupBy("uri").agg(
        F.max("seq").alias("removed_seq"),
        F.max_by(is_removal(), "seq").alias("is_gone"),
    )
    return latest.filter("is_gone").drop("is_gone")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``uri``, ``is_recursive``, ``status`` and ``message``. Rejected requests have a null ``uri``.

    A request is recursive if ``recursive_param`` is null or exactly 'true'.
    """
    base_uri = F.col("base_uri")
    is_valid = F.col("uri").isNotNull()
    error_message = F.when(base_uri.isNull(), _MISSING_URI_MESSAGE).otherwise(
        _INVALID_URI_MESSAGE
    )
    return requests.withColumn(
        "uri", F.when(is_valid_uri(base_uri), base_uri)
    ).withColumns(
        {
            "is_recursive": F.coalesce(F.col("recursive_param") == "true", F.lit(True)),
            "status": F.when(is_valid, STARTED).otherwise(BAD_REQUEST),
            "message": F.when(is_valid, _STARTED_MESSAGE).otherwise(error_message),
        }
    )
