"""Metadata reports on harvested resources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.uris import file_path, has_file_name
from graphwake.operators import resources, statistics
from graphwake.operators.frames import stacked
from graphwake.operators.intake import get_accepted_rows
from graphwake.operators.joins import skew_join
from graphwake.sources.tables import Tables


def indexable_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each resource's graph size, whether it is marked indexable, and whether it is a binary description."""
    tables = Tables(spark, data_dir)
    return resources.build_resource_profiles(tables.read("triples"), tables.vocabulary)


def description_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's description URI from its Link headers, and the URI to fetch its graph from."""
    headers = Tables(spark, data_dir).read("link_headers")
    descriptions = (
        headers.select("uri")
        .distinct()
        .join(resources.get_description_links(headers), "uri", "left")
    )
    return descriptions.withColumn("fetch_uri", F.coalesce("described_by", "uri"))


def transform_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transform key declared on each resource or its description, or the reason it has none."""
    tables = Tables(spark, data_dir)
    triples = tables.read("triples")
    transforms = resources.resolve_transforms(
        triples, tables.read("link_headers"), tables.vocabulary
    )
    state = F.when(F.col("source_uri").isNull(), "absent").when(
        F.col("transform_key").isNull(), "not_literal"
    )
    return (
        resources.get_resource_uris(triples)
        .join(transforms, "uri", "left")
        .withColumn("state", state.otherwise("found"))
    )


def persistence_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file path of every URI in the harvest or accepted change events, and how many URIs share it."""
    tables = Tables(spark, data_dir)
    event_uris = get_accepted_rows(
        tables.read("change_events"), tables.vocabulary
    ).select("uri")
    uris = stacked(
        tables.read("triples").select(F.col("doc_uri").alias("uri")), event_uris
    ).distinct()
    paths = uris.withColumn(
        "path", F.when(has_file_name(F.col("uri")), file_path(F.col("uri")))
    )
    paths_with_counts = skew_join(paths, paths.groupBy("path").count(), "path", "left")
    return paths_with_counts.select(
        "uri", "path", F.zeroifnull("count").alias("sharing")
    )


def predicate_statistics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate's row count and approximate distinct counts of resources, subjects and objects."""
    return statistics.profile_predicates(Tables(spark, data_dir).read("triples"))
