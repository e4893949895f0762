"""Tests that batch writes are atomic and idempotent, and that the library only deletes files it created."""

import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from graphwake.sources.tables import SCHEMAS, Tables
from graphwake.storage import buckets, journal
from graphwake.storage.folders import get_shared_root
from graphwake.storage.journal import (
    Journal,
    KeyedTable,
    DeduplicatedLog,
    find_superseded_folders,
)
from graphwake.storage.mirror import BucketedMirror
from graphwake.storage.scratch import Scratch, release_all
from tests.support import (
    append_table_file,
    arrow_table,
    row_multiset,
    make_df,
    collect_rows,
)


def test_append_is_idempotent_and_failed_writes_are_not_visible(spark, output):
    table = Journal(output, "id bigint, note string")
    failing_df = spark.range(8).withColumn(
        "note", F.when(F.col("id") == 7, F.raise_error("made-up failure"))
    )
    assert table.read().count() == 0
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    with pytest.raises(PySparkException):
        table.append(failing_df, "second")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert row_multiset(table.read()) == Counter([(0, None), (1, None)])

    table.append(spark.range(2, 3), "second")
    assert (table.batches(), table.read().count(), table.read("second").count()) == (
        ["first", "second"],
        3,
        1,
    )


def test_replace_retains_files_for_existing_readers(spark, output):
    table = Journal(output, "id bigint")
    table.append(spark.range(4), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 2"))
    assert (snapshot_df.count(), table.read().count(), table.batches()) == (4, 1, [])


@pytest.mark.parametrize("name", ["../elsewhere", "a.b", "", "snapshot", "merged-1"])
def test_append_rejects_unsafe_or_reserved_batch_names(spark, output, name):
    with pytest.raises(ValueError, match="can't name a batch"):
        Journal(output, "id bigint").append(spark.range(1), name)


@pytest.mark.parametrize(("first_wins", "value"), [(False, None), (True, "early")])
def test_keyed_table_deduplicates_by_version_before_and_after_compaction(
    spark, output, monkeypatch, first_wins, value
):
    monkeypatch.setattr(journal, "FEW_PARTS", 3)
    schema = "key string, version int, value string"
    table = KeyedTable(output, schema, ["key"], "version", first_wins)
    for batch_id, row in enumerate(
        [("a", 3, None), ("a", 1, "early"), ("a", 2, "middle")]
    ):
        table.append(make_df(spark, [row], schema), str(batch_id))
        table.tidy(unless_holding=str(batch_id))
    assert len(table.parts()) == 3
    assert row_multiset(table.current().select("value")) == Counter([(value,)])
    table.tidy()
    assert len(table.parts()) == 1
    assert row_multiset(table.current().select("value")) == Counter([(value,)])


def test_compaction_merges_small_parts_without_rewriting_large_base(
    spark, output, monkeypatch
):
    monkeypatch.setattr(journal, "FEW_PARTS", 4)
    table = KeyedTable(output, "id bigint, version int", ["id"], "version")
    table.append(spark.range(100_000).withColumn("version", F.lit(0)), "base")
    base_part = table.parts()[0]
    for version in range(1, 8):
        table.append(
            spark.range(version, version + 2, 1, 1).withColumn(
                "version", F.lit(version)
            ),
            str(version),
        )
        table.tidy()
        assert table.parts()[0] == base_part and len(table.parts()) < 4
    assert table.batches() == []
    assert dict(collect_rows(table.current().filter("version > 0"))) == {
        **{key: key for key in range(1, 8)},
        8: 7,
    }


def test_superseded_parts_are_retained_and_listed_excluding_in_progress_writes(
    spark, output
):
    table = Journal(output / "sinks" / "table", "id bigint")
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    table.append(spark.range(4), "batch")
    (
        table.folder / table.parts()[0].generation / "000000005.running.attempt"
    ).make_folder()
    assert [
        spark.read.parquet(part).count() for part in find_superseded_folders(output)
    ] == [1, 2]


def test_bulk_load_is_bucketed_after_small_batch_and_lookups_prune_partitions(
    spark, output, monkeypatch, scratch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    table = Journal(output, "id string", lookup_key="id")
    table.append(spark.range(200_000, numPartitions=1), "bulk")
    table.tidy()
    assert table.batches() == ["bulk"]
    table.append(spark.range(-1, 0, 1, 1), "small")
    table.tidy()
    (part,) = table.parts()
    assert part.buckets > 30 and table.read().count() == 200_001

    lookup_keys_df = spark.range(-1, 200_000, 70_000).select(F.col("id").cast("string"))
    result_df = table.read(keys=table.few_keys(lookup_keys_df, scratch))
    assert sorted(result_df.collect()) == sorted(lookup_keys_df.collect())
    plan = result_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    scan = plan.collectLeaves().head()
    assert "dynamicpruning" in scan.partitionFilters().toString()
    assert scan.metrics().apply("numPartitions").value() <= 3
    assert scan.metrics().apply("numOutputRows").value() < 20_000

    many_keys_df = spark.range(0, 200_000, 2).select(F.col("id").cast("string"))
    assert (
        table.few_keys(many_keys_df, scratch) is None
        and table.read(keys=many_keys_df.union(many_keys_df)).count() == 100_000
    )


@pytest.mark.usefixtures("small_buckets")
def test_mirror_loads_only_new_files_regardless_of_mtime_and_rebuilds_on_file_change(
    spark, make_tables, output
):
    tables = Tables(spark, make_tables(link_headers=[("a", 0, None)]))
    schema = SCHEMAS["link_headers"]

    def refresh_and_read_parts() -> list[list[str]]:
        mirror = BucketedMirror(output, tables.location("link_headers"), schema, "uri")
        mirror.refresh(mirror.source_state()[0])
        return [
            sorted(row.uri for row in collect_rows(mirror.scan([part])) if row.uri)
            for part in mirror.parts()
        ]

    assert refresh_and_read_parts() == refresh_and_read_parts() == [["a"]]
    append_table_file(tables.folder, "link_headers", [("b", 0, None)])
    os.utime(f"{tables.folder}/link_headers.parquet/part-1.parquet", (1, 1))
    assert refresh_and_read_parts() == [["a"], ["b"]]
    pq.write_table(
        arrow_table([("c", 0, None)], schema),
        f"{tables.folder}/link_headers.parquet/part-0.parquet",
    )
    assert refresh_and_read_parts() == [["b", "c"]]


def test_reading_tables_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    original_conf = dict(session.conf.getAll)
    Tables(session, sample_dir).read("sinks").count()
    assert dict(session.conf.getAll) == original_conf


def test_deduplicated_log_records_each_key_once(spark, output):
    log = DeduplicatedLog(output, "id bigint", "id")
    assert log.unseen(spark.range(0)) is None
    log.record(log.unseen(spark.range(3, 6).union(spark.range(4, 5))))
    assert log.unseen(spark.range(4, 6)) is None
    log.record(log.unseen(spark.range(1, 8)))
    assert row_multiset(log.read()) == row_multiset(spark.range(1, 8))


def test_scratch_cleanup_deletes_only_its_own_directory(spark, scratch):
    retained_df = scratch.store(spark.range(3))
    with Scratch(spark) as other_scratch:
        temp_file = Path(
            other_scratch.store(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3
    release_all()
    assert not Path(retained_df.inputFiles()[0].removeprefix("file://")).exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_root(configured_session).path == "hdfs:///shared"
