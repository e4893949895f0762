"""Derive per-resource metadata from the harvested graphs and headers.

A resource is a ``doc_uri`` in the triples table, and only its own graph is authoritative for it. The
functions here reduce each graph map-side, so even a very large graph adds little shuffle volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.links import extract_describedby_target
from graphwake.functions.rdf_terms import (
    LITERAL,
    TRIPLE_COLUMNS,
    is_resource_subject,
    is_link,
)
from graphwake.functions.rdf_text import ntriples_line
from graphwake.operators.joins import skew_join
from graphwake.operators.lots import (
    SALT_COLUMNS,
    SALT_KEY,
    salted_distinct,
    salted_join,
)
from graphwake.vocabulary import Vocabulary


def _uri() -> Column:
    return F.col("doc_uri").alias("uri")


def declares_type(rdf_type: str, vocabulary: Vocabulary) -> Column:
    return is_link(vocabulary.rdf_type) & (F.col("o") == rdf_type)


def marks_indexable(vocabulary: Vocabulary) -> Column:
    """Check whether a triple marks its resource as indexable, directly or via the resource's description."""
    is_description_subject = F.col("s") == F.concat(
        "doc_uri", F.lit(vocabulary.description_suffix)
    )
    return declares_type(vocabulary.indexable, vocabulary) & (
        is_resource_subject() | is_description_subject
    )


def marks_binary_description(vocabulary: Vocabulary) -> Column:
    """Check whether a triple marks its resource as a binary description. System resources are excluded."""
    is_system = F.col("doc_uri").contains(vocabulary.system_segment)
    return (
        declares_type(vocabulary.binary_description, vocabulary)
        & is_resource_subject()
        & ~is_system
    )


def marks_root(vocabulary: Vocabulary) -> Column:
    """Check whether a triple marks its resource as a repository root."""
    return declares_type(vocabulary.repository_root, vocabulary) & is_resource_subject()


def aggregate_resource_flags(
    triples: DataFrame, vocabulary: Vocabulary, *aggregates: Column
) -> DataFrame:
    """Return one row per resource with ``uri``, ``indexable``, ``binary_description`` and any extra ``aggregates``."""
    return triples.groupBy(_uri()).agg(*_marks(vocabulary), *aggregates)


def build_resource_profiles(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``aggregate_resource_flags`` columns plus each graph's distinct ``triple_count``."""
    return (
        triples.distinct()
        .groupBy(_uri())
        .agg(*_marks(vocabulary), F.count("*").alias("triple_count"))
    )


def _marks(vocabulary: Vocabulary) -> list[Column]:
    return [
        F.bool_or(marks_indexable(vocabulary)).alias("indexable"),
        F.bool_or(marks_binary_description(vocabulary)).alias("binary_description"),
    ]


def compute_graph_digests(triples: DataFrame, key: str = "doc_uri") -> DataFrame:
    """Compute a ``digest`` of the triples for each ``key``, independent of row order and duplicates."""
    hashes = salted_distinct(triples.select(key, _triple_hash()), key)
    return hashes.groupBy(key).agg(F.bit_xor("triple").alias("digest"))


def compute_digests_for_uris(
    rows: DataFrame, triples: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Like ``compute_graph_digests``, for each ``uri`` in ``rows``. Only the triples' hashes are shuffled."""
    hashes = salted_join(
        triples.select(_uri(), _triple_hash()), rows.select("uri"), "uri", counts=sizes
    ).distinct()
    return hashes.groupBy("uri").agg(F.bit_xor("triple").alias("digest"))


def _triple_hash() -> Column:
    return F.xxhash64(*TRIPLE_COLUMNS, F.col("o_datatype").isNull()).alias("triple")


def routing_triples(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Keep the triples used to route steps. A graph's other triples collapse to one blank row that shows it exists."""
    is_routing_triple = F.col("p").isin(
        vocabulary.rdf_type, vocabulary.has_parent, vocabulary.has_transform
    )
    masked_columns = (
        F.when(is_routing_triple, F.col(name)).otherwise("").alias(name)
        for name in TRIPLE_COLUMNS
    )
    return triples.select("doc_uri", *masked_columns).distinct()


def get_cascade_parents(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``uri`` and lexicographically smallest ``parent`` of each binary description that has a parent."""
    is_parent_link = is_link(vocabulary.has_parent) & is_resource_subject()
    is_description = marks_binary_description(vocabulary)
    return (
        triples.filter(is_parent_link | is_description)
        .groupBy(_uri())
        .agg(
            F.min(F.when(is_parent_link, F.col("o"))).alias("parent"),
            F.bool_or(is_description).alias("passes"),
        )
        .filter(F.col("passes") & F.col("parent").isNotNull())
        .drop("passes")
    )


def get_resource_uris(triples: DataFrame) -> DataFrame:
    return triples.select(_uri()).distinct()


def get_indexable_uris(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return get_resource_uris(triples.filter(marks_indexable(vocabulary)))


def with_graphs(
    rows: DataFrame, triples: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Join each row to every triple in the graph of its ``uri``, salting large graphs across many tasks.

    Detecting large graphs takes an extra scan unless ``sizes`` provides the triple ``count`` for each ``uri``.
    """
    return join_graphs_salted(rows, triples, sizes).drop(*SALT_COLUMNS)


def join_graphs_salted(
    rows: DataFrame, triples: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Like ``with_graphs``, but keep the ``SALT_COLUMNS`` so that deduplication needs no extra shuffle.

    Triples with the same N-Triples line share a salt bucket, even if they differ in a datatype that isn't serialized.
    """
    graphs = salted_join(
        triples.withColumnRenamed("doc_uri", "uri"),
        rows,
        "uri",
        by=[ntriples_line()],
        counts=sizes,
    )
    return graphs.withColumn(SALT_KEY, F.col("uri"))


def get_resource_types(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the distinct pairs of ``uri`` and ``rdf_type``."""
    type_triples = triples.filter(is_link(vocabulary.rdf_type) & is_resource_subject())
    return type_triples.select(_uri(), F.col("o").alias("rdf_type")).distinct()


def get_containment_links(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return edges from ``src`` to each child ``dst`` its graph lists, under any subject. May contain duplicates."""
    containment_triples = triples.filter(is_link(vocabulary.contains))
    return containment_triples.select(
        F.col("doc_uri").alias("src"), F.col("o").alias("dst")
    )


def get_parent_links(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return edges from ``src`` to its declared parent ``dst``. May contain duplicates."""
    parent_triples = triples.filter(
        is_link(vocabulary.has_parent) & is_resource_subject()
    )
    return parent_triples.select(F.col("doc_uri").alias("src"), F.col("o").alias("dst"))


def get_description_links(link_headers: DataFrame) -> DataFrame:
    """Return each ``uri`` that has a describedby Link header, with the last one's target as ``described_by``."""
    targets = link_headers.select(
        "uri", "pos", extract_describedby_target(F.col("link_value")).alias("target")
    )
    describedby_links = targets.filter(F.col("target").isNotNull())
    return describedby_links.groupBy("uri").agg(
        F.max_by("target", "pos").alias("described_by")
    )


def resolve_transforms(
    triples: DataFrame, link_headers: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return ``uri``, ``source_uri`` and ``transform_key`` for each resource that declares a transform.

    A key on the resource itself takes precedence over one on its description, and ties go to the
    smallest key. The key is null if the source declares only non-literal values.
    """
    transform_triples = triples.filter(F.col("p") == vocabulary.has_transform).select(
        _uri(), "s", F.when(F.col("o_kind") == LITERAL, F.col("o")).alias("key")
    )
    is_on_resource = F.col("s") == F.col("uri")
    precedence = F.struct(
        (~is_on_resource).alias("is_borrowed"),
        F.col("key").isNull().alias("is_unusable"),
        F.col("s").alias("source_uri"),
        F.col("key").alias("transform_key"),
    )
    return (
        skew_join(transform_triples, get_description_links(link_headers), "uri", "left")
        .filter(is_on_resource | (F.col("s") == F.col("described_by")))
        .groupBy("uri")
        .agg(F.min(precedence).alias("choice"))
        .select("uri", "choice.source_uri", "choice.transform_key")
    )


def get_transforms_with_key(
    triples: DataFrame, link_headers: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the rows of ``resolve_transforms`` with a non-null ``transform_key``."""
    return resolve_transforms(triples, link_headers, vocabulary).filter(
        F.col("transform_key").isNotNull()
    )
