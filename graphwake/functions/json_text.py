"""Strict JSON parsing on top of Spark's permissive parser.

On its own, ``from_json`` accepts single quotes and trailing text, normalizes numbers (1e3 becomes
1000.0), and can't distinguish the string "[1]" from the array [1]. These expressions work around that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

# Rejects single quotes outside strings and unescaped control characters inside them.
_STRICT_STRINGS = rf"""\A(?:[^"']++|{STRING})*+\z"""

_SCALAR = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+|true|false)'
_TAG = "="


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value. The result is never null."""

    def array_length_with_suffix(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # Text that closes the wrapping array early would give the same length for both suffixes.
    is_single_value = (array_length_with_suffix("]") == 1) & (
        array_length_with_suffix(",0]") == 2
    )
    return F.coalesce(text.rlike(_STRICT_STRINGS) & is_single_value, F.lit(False))


def tag_scalars(json: Column) -> Column:
    """Convert every key, string, number and boolean in valid JSON to a tagged string.

    After parsing, use ``untagged`` to recover the original text of each.
    """
    return F.regexp_replace(json, _SCALAR, f'"{_TAG}$1$2"')


def untagged(item: Column) -> Column:
    """Strip the tag from a tagged scalar. Return null for an array, an object or a JSON null."""
    return F.when(item.startswith(_TAG), F.substr(item, F.lit(len(_TAG) + 1)))


def array_items(json: Column) -> Column:
    """Parse a JSON array, leaving nested elements as JSON text. Return null if the input isn't an array."""
    return F.from_json(json, "array<string>")


def object_entries(json: Column) -> Column:
    """Parse a JSON object into key-value entries, leaving nested values as JSON text. Duplicate keys are kept."""
    return F.map_entries(F.from_json(json, "map<string, string>"))


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
