"""Transform responses: JSON such as ``[{"title": ["a"], "year": [1990]}]`` turned into named fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions import json_text
from graphwake.functions.fields import FIELDS_TYPE
from graphwake.operators.frames import with_columns_evaluated_once
from graphwake.sources.fetches import get_latest_attempts, is_successful

OK = "ok"

_WHITESPACE = r"[ \t\n\r]*+"


def _listing(opening: str, item: str, closing: str) -> str:
    return rf"{opening}{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+)?+{closing}"


# Fast path: nearly every body is a single object whose arrays hold only items that Spark's parser leaves unchanged.
# One regex match detects this case, which then needs only one parse. All other bodies are parsed step by step.
_SIMPLE_ARRAY = _listing(
    r"\[", rf"(?:{json_text.STRING}|-?[1-9]\d{{0,17}}|0|true|false)", r"\]"
)
_SIMPLE_OBJECT = _listing(
    r"\{", f"{json_text.STRING}{_WHITESPACE}:{_WHITESPACE}{_SIMPLE_ARRAY}", r"\}"
)
_SIMPLE_BODY = (
    rf"\A{_WHITESPACE}\[{_WHITESPACE}{_SIMPLE_OBJECT}{_WHITESPACE}\]{_WHITESPACE}\z"
)


def parse_latest_responses(transform_results: DataFrame) -> DataFrame:
    """Return the latest response for each URI and transform key, classified with ``classify_responses``."""
    return classify_responses(
        get_latest_attempts(transform_results, ("uri", "transform_key"))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the parsed ``fields`` to each response.

    The verdict is the first that applies:

    - 'fetch_failed': the status isn't 200.
    - 'bad_json': the body isn't exactly one valid JSON value.
    - 'bad_shape': the body isn't a non-empty array of objects.
    - 'bad_field': a member of the first object isn't an array of strings, numbers and booleans.
    - 'ok': ``fields`` holds the members of the first object, with numbers preserved as written.

    The members of subsequent objects are ignored. For duplicate keys, the last value is used.
    """
    body = F.col("body")
    is_plain = F.col("is_plain")
    items = F.col("items")
    fields = F.col("fields")
    plain_members = F.map_entries(
        F.get(F.from_json(body, "array<map<string, array<string>>>"), 0)
    )
    first_object = F.when(
        F.forall(items, lambda item: item.startswith("{")), F.get(items, 0)
    )
    fallback_members = F.transform(
        json_text.object_entries(first_object), _decode_tagged_member
    )
    parsed = (
        responses.withColumn(
            "is_plain",
            is_successful() & F.coalesce(body.rlike(_SIMPLE_BODY), F.lit(False)),
        )
        .withColumn("is_json", is_plain | (is_successful() & json_text.is_json(body)))
        .withColumn(
            "items",
            F.when(
                F.col("is_json") & ~is_plain,
                json_text.array_items(json_text.tag_scalars(body)),
            ),
        )
        .withColumn(
            "members", F.when(is_plain, plain_members).otherwise(fallback_members)
        )
        .withColumn(
            "fields", json_text.deduplicate_entries(F.col("members")).cast(FIELDS_TYPE)
        )
    )
    verdict = (
        F.when(~is_successful(), "fetch_failed")
        .when(~F.col("is_json"), "bad_json")
        .when(fields.isNull(), "bad_shape")
        .when(F.exists(fields["vals"], _has_nulls), "bad_field")
        .otherwise(OK)
    )
    classified = with_columns_evaluated_once(parsed, verdict=verdict, all_fields=fields)
    valid_fields = F.when(F.col("verdict") == OK, F.col("all_fields"))
    return classified.select(
        *responses.columns, "verdict", valid_fields.alias("fields")
    )


def _decode_tagged_member(member: Column) -> Column:
    """Decode a member into a key-value struct. Non-array values and non-scalar items become null."""
    items = F.when(
        member["value"].startswith("["), json_text.array_items(member["value"])
    )
    values = F.transform(items, json_text.untagged)
    return F.struct(
        json_text.untagged(member["key"]).alias("key"), values.alias("value")
    )


def _has_nulls(values: Column) -> Column:
    return values.isNull() | F.exists(values, lambda value: value.isNull())
