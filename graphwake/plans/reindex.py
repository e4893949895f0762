"""Jobs that reindex single resources or whole subtrees on request, independently of change messages."""

from pyspark.sql import DataFrame, SparkSession

from graphwake.harvest import Harvest
from graphwake.indexer import Indexer
from graphwake.operators.frames import explode_field_values
from graphwake.operators.intake import validate_requests
from graphwake.operators.reindex import (
    get_accepted_requests,
    build_request_report,
    find_superseded_requests,
    expand_request_visits,
)
from graphwake.sinks.registry import create_builtin_sink, registered_sinks
from graphwake.sinks.triples import TripleStore
from graphwake.sources.tables import Tables
from graphwake.storage.folders import resolve_output_folder


def reindex_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, rejecting those whose base URI is missing or invalid."""
    validated_df = validate_requests(Tables(spark, data_dir).read("reindex_requests"))
    return validated_df.select("request_id", "uri", "is_recursive", "status", "message")


def reindex_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct resources that each accepted request visits by traversing containment links."""
    tables = Tables(spark, data_dir)
    requests = get_accepted_requests(validate_requests(tables.read("reindex_requests")))
    return expand_request_visits(requests, Harvest(tables).containment).select(
        "request_id", "uri", "depth"
    )


def superseded_reindex_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending requests that can be skipped because a later request covers all of their resources."""
    tables = Tables(spark, data_dir)
    requests = get_accepted_requests(validate_requests(tables.read("reindex_requests")))
    return find_superseded_requests(requests, Harvest(tables).containment)


def reindex_all_sinks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all requests against every registered sink, and count each request's steps by outcome."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    indexer = Indexer(tables, registered_sinks(tables, folder), folder)
    indexer.run(requests=tables.read("reindex_requests"))
    return build_request_report(indexer.steps.read())


def reindex_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the search index from the requests. Returns one row per value, with the request that last wrote it."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    index = create_builtin_sink("search", tables, folder)
    Indexer(tables, [index], folder, merge_repeats=True).run(
        requests=tables.read("reindex_requests")
    )
    return explode_field_values(index.read(), "id", "request_id")


def reindex_triple_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild a lost triple store from scratch by running the requests."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    store = TripleStore(folder)
    Indexer(tables, [store], folder, merge_repeats=True).run(
        requests=tables.read("reindex_requests")
    )
    return store.read()
