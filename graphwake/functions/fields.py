"""Column expressions for named fields: the lists of string values that a transform extracts from a resource."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "array<struct<field: string, vals: array<string>>>"

ID_FIELD = "id"


def make_field(name: Column, values: Column) -> Column:
    return F.struct(name.alias("field"), values.alias("vals"))


def get_field_values(fields: Column, name: str) -> Column:
    """Return the values of the named field, or null if the field is missing."""
    return F.get(F.filter(fields, lambda entry: entry["field"] == name), 0)["vals"]


def get_first_value(fields: Column, name: str) -> Column:
    return F.get(get_field_values(fields, name), 0)


def value_count(fields: Column) -> Column:
    """Count the values across all fields, including duplicates. Return null for null input."""
    return F.array_size(F.flatten(fields["vals"]))


def with_id_field(fields: Column, uri: Column) -> Column:
    """Set the search document's 'id' field to the URI, overwriting any 'id' produced by the transform."""
    other_fields = F.filter(fields, lambda entry: entry["field"] != ID_FIELD)
    return F.concat(F.array(make_field(F.lit(ID_FIELD), F.array(uri))), other_fields)


def format_fields(fields: Column) -> Column:
    """Format the fields sorted by name, e.g. '{a=[v1, v2], b=[]}'. Return an empty string if there are none."""
    entries = F.transform(
        F.sort_array(fields),
        lambda entry: F.concat(
            entry["field"], F.lit("=["), F.array_join(entry["vals"], ", "), F.lit("]")
        ),
    )
    text = F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))
    return F.when(F.size(fields) > 0, text).otherwise("")


def count_differing_fields(left: Column, right: Column) -> Column:
    """Count the fields whose values differ between the two sides. A missing field is treated as an empty list."""
    symmetric_diff = F.concat(F.array_except(left, right), F.array_except(right, left))
    non_empty = F.filter(symmetric_diff, lambda entry: F.size(entry["vals"]) > 0)
    return F.array_size(F.array_distinct(non_empty["field"]))
