"""Jobs that generate suggestions for curators, using already configured resources as training data.

Both jobs hold out a test set and write their metrics on it to ``evaluation``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import is_resource_subject, is_link
from graphwake.operators import likeness, resources
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location, resolve_output_folder
from graphwake.storage.journal import publish_tables
from graphwake.storage.scratch import Scratch

logger = logging.getLogger(__name__)


def _store_and_evaluate(
    suggestions: DataFrame, folder: Location, metric_name: str, row_metric: Column
) -> DataFrame:
    (published_df,) = publish_tables(folder, suggestions=suggestions)
    test_df = published_df.filter(F.col("role") == likeness.TEST)
    summary = test_df.agg(
        F.count("*").alias("test_rows"), F.avg(row_metric).alias(metric_name)
    )
    logger.info(
        "On the held-out resources: %s",
        publish_tables(folder, evaluation=summary)[0].first().asDict(),
    )
    return published_df


def transform_key_suggestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a transform for every indexable resource, since a resource without one never reaches the search index.

    The suggestion is the most frequent key among resources with the same types, narrowed to those that
    also use the same predicates when there are enough of them.
    """
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    vocabulary = tables.vocabulary
    resource_type = F.when(
        is_link(vocabulary.rdf_type) & is_resource_subject(), F.col("o")
    )
    predicate = F.nullif(F.col("p"), F.lit(vocabulary.has_transform))
    transform_keys = resources.get_transforms_with_key(
        triples, tables.read("link_headers"), vocabulary
    )
    role = F.when(F.col("transform_key").isNull(), "unkeyed").otherwise(
        likeness.assign_train_test_split(F.col("uri"))
    )
    examples = Scratch(spark).store(
        resources.get_indexable_uris(triples, vocabulary)
        .join(likeness.build_peer_groups(triples, [resource_type, predicate]), "uri")
        .join(transform_keys, "uri", "left")
        .select(
            "uri",
            role.alias("role"),
            F.col("transform_key").alias("known_key"),
            "peers",
        )
    )
    predictions = likeness.with_majority_label(examples, "known_key", min_peers=[1, 30])
    suggestions = predictions.select(
        "uri", "role", "known_key", F.col("guess").alias("suggested_key"), "confidence"
    )
    is_correct = (F.col("suggested_key") == F.col("known_key")).cast("int")
    return _store_and_evaluate(
        suggestions, resolve_output_folder(spark, output), "accuracy", is_correct
    )


def indexable_mark_suggestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each resource's similarity to the indexable ones, to detect missing or incorrect indexable marks.

    The score is the smoothed indexable rate among resources with the same work type, refined by access and
    then by predicates. Terms from the indexing namespace are excluded to avoid label leakage.
    """
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    vocabulary = tables.vocabulary
    p, o = F.col("p"), F.col("o")
    has_no_indexing_term = ~p.rlike(vocabulary.indexing_term_pattern) & ~o.rlike(
        vocabulary.indexing_term_pattern
    )
    is_work_type = is_link(vocabulary.rdf_type) & o.startswith(
        vocabulary.work_namespace
    )
    features = [
        F.when(is_work_type & is_resource_subject() & has_no_indexing_term, o),
        F.when(
            (p == vocabulary.access) & is_resource_subject() & has_no_indexing_term, o
        ),
        F.when(has_no_indexing_term, p),
    ]
    examples = Scratch(spark).store(
        resources.aggregate_resource_flags(triples, vocabulary)
        .join(likeness.build_peer_groups(triples, features), "uri")
        .select(
            "uri",
            likeness.assign_train_test_split(F.col("uri")).alias("role"),
            "indexable",
            "peers",
        )
    )
    scores = likeness.with_smoothed_peer_rate(
        examples, "indexable", prior_weights=[1, 1, 50]
    ).drop("peers")
    squared_error = (F.col("score") - F.col("indexable").cast("int")) ** 2
    return _store_and_evaluate(
        scores,
        resolve_output_folder(spark, output),
        "mean_squared_error",
        squared_error,
    )
