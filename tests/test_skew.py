"""Tests that a hot key (a third of all rows) is split across tasks and that small batches don't shuffle large tables."""

import pytest
from pyspark.sql import functions as F

from graphwake.harvest import BatchHarvest
from graphwake.indexer import Indexer
from graphwake.operators.joins import prune_to_batch_keys, skew_join
from graphwake.operators.rdf_writers import RDF_FORMATS
from graphwake.operators.traversal import DEEP_WALK_THRESHOLD, LinkGraph
from graphwake.sinks.registry import inventory
from graphwake.sources.tables import Tables
from graphwake.storage import buckets
from graphwake.storage.journal import KeyedTable
from tests.support import (
    append_table_file,
    timestamp_at,
    row_multiset,
    make_df,
    graph,
    read_table,
    collect_rows,
)

ROW_COUNT = 90_000


@pytest.fixture
def scaled_down(configure):
    """Scale down Spark's size thresholds in proportion to the small test datasets."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


def skewed_rows(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, ROW_COUNT, numPartitions=16).select(
        key.alias("key"), F.sha2(F.hex("id"), 256).alias("payload")
    )


def largest_share(df) -> float:
    partition_sizes_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(F.xxhash64("*")))
    )
    counts = [row[1] for row in collect_rows(partition_sizes_df)]
    return max(counts) / sum(counts)


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.mark.usefixtures("scaled_down")
def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark):
    skewed_df = skewed_rows(spark)
    counts_df = skewed_df.groupBy("key").count()
    assert largest_share(skewed_df.join(counts_df, "key", "left")) > 0.33
    assert largest_share(skew_join(skewed_df, counts_df, "key", "left")) < 0.1


@pytest.mark.usefixtures("scaled_down")
def test_skew_join_splits_hot_key_when_right_side_is_empty_at_runtime(spark):
    skewed_df = skewed_rows(spark)
    empty_df = skewed_df.groupBy("key").count().filter(F.col("count") > ROW_COUNT)
    assert largest_share(skew_join(skewed_df, empty_df, "key", "left")) < 0.1


def test_skew_join_sentinel_row_never_matches(spark):
    df = make_df(spark, [("0", 0), (None, None)], "text string, number bigint")
    for join_keys in (["text"], ["number"], ["text", "number"]):
        assert skew_join(df, df.limit(0), join_keys, "left_anti").count() == 2


@pytest.mark.parametrize("kind", ["int", "decimal(20, 0)", "double", "string"])
def test_skew_join_matches_plain_join_for_mixed_key_types(spark, kind):
    left_df = spark.range(5)
    right_df = spark.range(3, 8).select(F.col("id").cast(kind))
    for how in ("left_semi", "left_anti"):
        assert row_multiset(skew_join(left_df, right_df, "id", how)) == row_multiset(
            left_df.join(right_df, "id", how)
        )


@pytest.mark.usefixtures("scaled_down")
@pytest.mark.parametrize("name", RDF_FORMATS)
def test_large_graph_serialization_is_split_across_tasks(spark, name):
    constants = {
        "path": "f",
        "s": "urn:s",
        "s_kind": "uri",
        "p": "urn:p",
        "o_kind": "literal",
        "o_lang": "en",
    }
    triples_df = skewed_rows(spark).select(
        F.col("payload").alias("o"),
        F.lit(None).cast("string").alias("o_datatype"),
        *(F.lit(value).alias(column) for column, value in constants.items()),
    )
    assert largest_share(RDF_FORMATS[name].pieces(triples_df)) < 0.1


@pytest.mark.usefixtures("scaled_down")
def test_batch_is_broadcast_only_when_known_to_be_small(spark, scratch):
    large_df = scratch.store(skewed_rows(spark))
    batch_df = scratch.store(
        make_df(spark, [("1",), ("1",), ("2",)], "key string").coalesce(1)
    )
    assert prune_to_batch_keys(large_df, batch_df, "key").count() == 2
    assert prune_to_batch_keys(large_df, large_df, "key") is large_df


@pytest.mark.usefixtures("scaled_down")
def test_large_keyed_table_merges_small_batch_on_read_with_anti_join(spark, output):
    table = KeyedTable(output, "id bigint, version int", ["id"], "version")
    table.append(spark.range(ROW_COUNT).withColumn("version", F.lit(1)), "large")
    table.append(
        make_df(spark, [(0, 0), (1, 2), (-1, 2)], "id bigint, version int").coalesce(1),
        "small",
    )
    assert "LeftAnti" in final_plan(table.current())
    assert sorted(collect_rows(table.current().groupBy("version").count())) == [
        (1, ROW_COUNT - 1),
        (2, 2),
    ]


@pytest.mark.usefixtures("scaled_down")
def test_small_traversal_of_large_graph_composes_edges_only_above_depth_threshold(
    spark, scratch, monkeypatch
):
    compose_calls = []
    original_compose = LinkGraph._compose
    monkeypatch.setattr(
        LinkGraph,
        "_compose",
        lambda self: compose_calls.append(1) or original_compose(self),
    )
    edges_df = spark.range(5000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    link_graph = LinkGraph(edges_df, scratch)
    for depth in (3, 20):
        origin_df = spark.range(1).select(F.lit(str(5000 - depth)).alias("origin"))
        depth_by_node = {
            row.node: row.depth for row in collect_rows(link_graph.reach(origin_df))
        }
        assert depth_by_node == {
            str(5000 - depth + level): level for level in range(depth + 1)
        }
        assert bool(compose_calls) == (depth > DEEP_WALK_THRESHOLD)


def test_new_export_does_not_rebuild_lookups_from_other_tables(
    spark, make_tables, output
):
    tables = Tables(
        spark,
        make_tables(triples=[row for n in range(400) for row in graph(f"urn:{n}")]),
    )
    harvest = BatchHarvest(tables, output, ["export_documents"], whole_graphs=False)
    lookups = []
    for fetch_id in range(2):
        append_table_file(
            tables.folder,
            "export_documents",
            [(fetch_id, f"urn:{fetch_id}", 200, b"", timestamp_at(0))],
        )
        harvest.synchronize()
        harvest.focus(tables.read("triples").select(F.col("doc_uri").alias("uri")))
        lookups.append((harvest.chains, harvest.marks))
        assert harvest.exported.count() == fetch_id + 1
    assert all(before is after for before, after in zip(*lookups))
