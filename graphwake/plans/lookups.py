"""Jobs that query the triple store and the search index, with sample queries as defaults.

Each job queries the sinks in an indexer's ``output`` folder or, if none is given, the corresponding input tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.functions.fields import ID_FIELD, get_first_value, value_count
from graphwake.functions.rdf_terms import LITERAL, URI
from graphwake.indexer import Indexer
from graphwake.operators import documents, patterns
from graphwake.operators.documents import Search
from graphwake.operators.patterns import Pattern, literal, uri, variable
from graphwake.sinks.holdings import SinkContents
from graphwake.sinks.searchable import SearchableIndex
from graphwake.sources.tables import Tables
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal
from graphwake.storage.scratch import Scratch

SAMPLE_PATTERNS = {
    "parents": Pattern(p="urn:repo#hasParent"),
    "books": Pattern(p="urn:rdf#type", o=uri("urn:work#Book")),
    "topic": Pattern(o=literal("velmorith")),
    "bulk": Pattern(s=uri("http://archive.lumbrith.example:8080/rest/ingest")),
}

WORKS_IN_CONTEXT = (
    Pattern(variable("work"), "urn:repo#hasParent", variable("parent", URI)),
    Pattern(variable("parent"), "urn:dc#title", variable("parent_title", LITERAL)),
    Pattern(variable("work"), "urn:dc#subject", variable("concept", URI)),
    Pattern(variable("concept"), "urn:dc#title", variable("label", LITERAL)),
)

SAMPLE_SEARCHES = {
    "topic": [("subject", "velmorith")],
    "two_topics": [("subject", "velmorith"), ("subject", "quendrask")],
    "masters": [("filename", "master.tif"), ("format", "image/tiff")],
}


def _load_sink_contents(
    spark: SparkSession, data_dir: str, output: str | None
) -> SinkContents:
    return SinkContents(Tables(spark, data_dir), output)


def describe_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the outgoing and incoming triples of every URI in the triple store."""
    return patterns.count_degrees(
        _load_sink_contents(spark, data_dir, output).triples()
    )


def match_triples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    queries: Mapping[str, Pattern] = SAMPLE_PATTERNS,
) -> DataFrame:
    """Return the stored triples that match each named pattern."""
    return patterns.find_matching_triples(
        _load_sink_contents(spark, data_dir, output).triples(), queries
    )


def graph_pattern_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: Sequence[Pattern] = WORKS_IN_CONTEXT,
) -> DataFrame:
    """Join triple patterns and return the solutions: by default, works with their parents' and subjects' titles."""
    return patterns.join_patterns(
        _load_sink_contents(spark, data_dir, output).triples(), query
    )


def transitive_subject_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every concept that a work falls under, following broader terms transitively."""
    contents = _load_sink_contents(spark, data_dir, output)
    vocabulary = contents.tables.vocabulary
    matches = patterns.match_transitive_path(
        contents.triples(), vocabulary.subject, vocabulary.broader, Scratch(spark)
    )
    return matches.toDF("work", "concept", "distance")


def find_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    searches: Mapping[str, Search] = SAMPLE_SEARCHES,
) -> DataFrame:
    """Return the id and title of the documents that match each named search on exact field values."""
    matches = documents.find_matching_documents(
        _load_sink_contents(spark, data_dir, output).documents(), searches
    )
    return matches.select(
        "search_name", "id", get_first_value(F.col("fields"), "title").alias("title")
    )


def search_before_and_after_sync(
    tables: Tables, searches: DataFrame, folder: Location
) -> DataFrame:
    """Run a table of searches against the index's postings, 'before' and 'after' applying pending messages.

    ``searches`` has one row of ``search_name``, ``field`` and ``value`` per condition. Results are written to
    ``answers``: one row per ``stage``, search and document. A resumed run reuses its original 'before' results.
    """
    index = SearchableIndex(folder, initial=tables.read_if_present("search_docs"))
    results = Journal(
        folder / "answers", "stage string, search_name string, id string, title string"
    )
    with Scratch(tables.spark) as scratch:
        searches = scratch.store(searches)
        index.create()
        if results.batches() or not results.exists():
            results.replace(
                index.search(searches, scratch).withColumn("stage", F.lit("before"))
            )
        Indexer(tables, [index], folder).run(tables.read("change_events"))
        results.append(
            index.search(searches, scratch).withColumn("stage", F.lit("after")), "after"
        )
    return results.read()


def get_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up the base URI of each reindex request in the search index and summarize its document."""
    contents = _load_sink_contents(spark, data_dir, output)
    fields = F.col("fields")
    summaries = contents.documents().select(
        "id",
        get_first_value(fields, "title").alias("title"),
        value_count(fields).alias("value_count"),
        "indexed_ts",
    )
    requested_ids = contents.tables.read("reindex_requests").select(
        F.col("base_uri").alias("id")
    )
    return documents.get_documents_by_id(summaries, requested_ids).select(
        "id", "found", "title", "value_count", "indexed_ts"
    )


def field_facets(
    spark: SparkSession, data_dir: str, output: str | None = None, top_n: int = 10
) -> DataFrame:
    """Return the most frequent values of every field in the search index, except the id."""
    return documents.compute_facets(
        _load_sink_contents(spark, data_dir, output).documents(), top_n
    ).filter(F.col("field") != ID_FIELD)
