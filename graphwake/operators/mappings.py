"""Derive named fields directly from RDF graphs using "field = predicate" mapping rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.functions.fields import ID_FIELD
from graphwake.functions.rdf_terms import BLANK_NODE, is_link
from graphwake.operators.frames import explode_field_values, stacked
from graphwake.operators.joins import semi_join, skew_join
from graphwake.vocabulary import Vocabulary

_SOURCE_COLUMNS = ["uri", "source_uri"]


def apply_field_mappings(
    transform_keys: DataFrame,
    triples: DataFrame,
    rules: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Apply the rules to the resources in ``transform_keys`` and return distinct ``uri``, ``field``, ``value`` rows.

    A rule applies when its transform key matches the resource's and its type is either null or one of the
    types of the key's source. Values are the source's objects for the rule's predicate, excluding blank nodes.
    """
    statements = triples.withColumnsRenamed({"doc_uri": "uri", "s": "source_uri"})
    predicate_values = statements.filter(F.col("o_kind") != BLANK_NODE).select(
        *_SOURCE_COLUMNS, F.col("p").alias("predicate"), F.col("o").alias("value")
    )
    keyed_values = skew_join(
        semi_join(predicate_values, rules, "predicate"), transform_keys, _SOURCE_COLUMNS
    )
    candidates = skew_join(
        keyed_values, rules.distinct(), ["transform_key", "predicate"]
    )

    types = statements.filter(is_link(vocabulary.rdf_type)).select(
        *_SOURCE_COLUMNS, F.col("o").alias("rdf_type")
    )
    matched_types = (
        semi_join(types, rules, "rdf_type")
        .distinct()
        .withColumn("has_type", F.lit(True))
    )
    return (
        skew_join(candidates, matched_types, [*_SOURCE_COLUMNS, "rdf_type"], "left")
        .filter(F.col("rdf_type").isNull() | F.col("has_type"))
        .select("uri", "field", "value")
        .distinct()
    )


def compute_change_impact(documents: DataFrame, new_values: DataFrame) -> DataFrame:
    """Count, per transform key and field, the documents whose value set is unchanged, changed, gained or lost.

    ``documents`` has ``uri``, ``transform_key`` and the current ``fields``. The id field is excluded.
    """
    is_old, is_new = F.col("is_old"), F.col("is_new")
    values = stacked(
        explode_field_values(documents, "uri", F.lit(True).alias("is_old")),
        new_values.withColumn("is_old", F.lit(False)),
    )
    field_diffs = (
        values.filter(F.col("field") != ID_FIELD)
        .groupBy("uri", "field", "value")
        .agg(F.bool_or(is_old).alias("is_old"), F.bool_or(~is_old).alias("is_new"))
        .groupBy("uri", "field")
        .agg(
            F.bool_or(is_old).alias("is_old"),
            F.bool_or(is_new).alias("is_new"),
            F.bool_and(is_old & is_new).alias("is_same"),
        )
    )
    return (
        skew_join(field_diffs, documents.select("uri", "transform_key"), "uri")
        .groupBy("transform_key", "field")
        .agg(
            F.count_if("is_same").alias("same"),
            F.count_if(is_old & is_new & ~F.col("is_same")).alias("changed"),
            F.count_if(~is_old).alias("gained"),
            F.count_if(~is_new).alias("lost"),
        )
    )
