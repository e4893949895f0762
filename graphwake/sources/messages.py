"""Read raw change messages from JSON Lines files in a landing folder or from Kafka."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.json_text import is_json
from graphwake.operators.frames import with_columns_evaluated_once
from graphwake.sources.tables import FILE_STREAM_OPTIONS, SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["change_events"]
UNREADABLE_SCHEMA = "file string, raw string, reason string"

# Default mapping from message column to Kafka record header.
KAFKA_HEADERS = {
    "message_id": "messageId",
    "base_url": "baseURL",
    "identifier": "identifier",
    "event_type": "eventType",
    "properties": "properties",
}

RECORDS_PER_BATCH = 50_000_000

_CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Column metadata marking ``seq`` as unique but not ordered across partitions.
_PARTITION_ORDER_METADATA = {"order": "within partitions"}


def read_json_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the files that land in ``folder``, parsed with ``parse_json_lines``."""
    lines = spark.readStream.options(**FILE_STREAM_OPTIONS).text(folder)
    return parse_json_lines(
        lines.select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("raw")
        )
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw`` line into either a ``message`` or a rejection ``reason``. Blank lines are dropped."""
    raw, parsed = F.col("raw"), F.col("parsed")
    with_parsed = with_columns_evaluated_once(
        lines.filter(F.trim(raw) != ""),
        parsed=F.when(
            is_json(raw),
            F.from_json(raw, f"{MESSAGE_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string"),
        ),
    )
    reason = (
        F.when(parsed.isNull(), "bad_json")
        .when(parsed[_CORRUPT_RECORD_COLUMN].isNotNull(), "wrong_type")
        .when(parsed["seq"].isNull() | parsed["received_ts"].isNull(), "no_arrival")
    )
    message = F.when(reason.isNull(), parsed.dropFields(_CORRUPT_RECORD_COLUMN))
    return with_parsed.select(
        *lines.columns, reason.alias("reason"), message.alias("message")
    )


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a topic's messages from the earliest offset. Spark's Kafka connector must be on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": True,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": RECORDS_PER_BATCH,
    }
    return parse_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def parse_kafka_records(
    records: DataFrame, headers: Mapping[str, str] = KAFKA_HEADERS
) -> DataFrame:
    """Convert rows from Spark's Kafka source, read with ``includeHeaders``, into change messages.

    ``seq`` combines offset and partition, so it is unique within the topic. Offsets aren't comparable across
    partitions, so the indexer orders these messages by record timestamp and breaks ties by offset. Have the
    broker assign the timestamps by setting ``message.timestamp.type=LogAppendTime``. If a header is repeated,
    its last value is used.
    """
    partition_bits = 16

    def get_header(name: str) -> Column:
        matching = F.filter("headers", lambda entry: entry["key"] == name)
        return F.try_validate_utf8(
            F.try_element_at(matching, F.lit(-1))["value"].cast("string")
        )

    return records.select(
        (F.shiftleft("offset", partition_bits) + F.col("partition")).alias(
            "seq", metadata=_PARTITION_ORDER_METADATA
        ),
        *(get_header(headers[column]).alias(column) for column in KAFKA_HEADERS),
        F.col("timestamp").alias("ts"),
        F.col("timestamp").alias("received_ts"),
    )


def is_ordered_by_seq(messages: DataFrame) -> bool:
    """Return whether ``seq`` reflects arrival order across all messages. False for Kafka messages."""
    return not any(
        _PARTITION_ORDER_METADATA.items() <= column.metadata.items()
        for column in messages.schema
    )
