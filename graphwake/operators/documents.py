"""Queries over a table of documents with ``id`` and ``fields`` columns."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphwake.functions.fields import get_field_values
from graphwake.operators.frames import label_matching_rows

# (field, value) pairs, all of which a document must match.
Search = Sequence[tuple[str, str]]


def find_matching_documents(
    documents: DataFrame, searches: Mapping[str, Search]
) -> DataFrame:
    """Return the documents that match each search, labelled with its ``search_name``. Values must match exactly."""

    def matches_all(search: Search) -> Column:
        conditions = (
            F.array_contains(get_field_values(F.col("fields"), field), value)
            for field, value in search
        )
        return reduce(operator.and_, conditions, F.lit(True))

    return label_matching_rows(
        documents, "search_name", {name: matches_all(s) for name, s in searches.items()}
    )


def get_documents_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per distinct requested ``id``, with a ``found`` flag and the document's columns."""
    stored = documents.withColumn("found", F.lit(True))
    requested_ids = ids.filter(F.col("id").isNotNull()).select("id").distinct()
    return requested_ids.join(stored, "id", "left").withColumn(
        "found", F.col("found").isNotNull()
    )


def compute_facets(documents: DataFrame, top_n: int) -> DataFrame:
    """Return each field's ``top_n`` values by document count."""
    entries = documents.select(F.inline("fields")).filter(F.size("vals") > 0)
    field_counts = entries.groupBy("field").agg(F.count("*").alias("field_documents"))
    values = entries.select("field", F.explode(F.array_distinct("vals")).alias("value"))
    value_counts = values.groupBy("field", "value").agg(F.count("*").alias("documents"))
    # Spark pushes a row number limit down into each task, so a task emits at most `top_n` rows per field.
    rank = F.row_number().over(
        Window.partitionBy("field").orderBy(F.desc("documents"), "value")
    )
    top_values = value_counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    return top_values.join(field_counts, "field").select(
        "field", "place", "value", "documents", "field_documents"
    )


def profile_schema(documents: DataFrame) -> DataFrame:
    """Profile each field: how often it is populated, its maximum size, and whether all its values are integers."""
    entries = documents.select(F.inline("fields")).filter(F.size("vals") > 0)
    return entries.groupBy("field").agg(
        F.count("*").alias("documents"),
        F.sum(F.size("vals")).alias("value_count"),
        F.max(F.size("vals")).alias("max_values"),
        F.max(F.array_max(F.transform("vals", F.length))).alias("max_length"),
        F.bool_and(F.forall("vals", lambda value: value.rlike(r"\A-?[0-9]++\z"))).alias(
            "all_integers"
        ),
    )
