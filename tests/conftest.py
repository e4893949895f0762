import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from graphwake.session import build_session
from graphwake.storage import buckets
from graphwake.storage.folders import Location
from graphwake.storage.scratch import Scratch
from tests.support import Scan, get_file_scans, write_tables
from tests.tangle import generate_random_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs many short jobs, which finish faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
    )


@pytest.fixture
def output(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def make_tables(spark, tmp_path):
    """Return a factory that writes rows as input tables, leaves the others empty, and returns the directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "input", **rows_by_table)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Force shuffle joins and multiple partitions so that small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def small_buckets(monkeypatch):
    """Scale down the bucket limits so that small test tables are mirrored and read by key."""
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1024)
    monkeypatch.setattr(buckets, "MOST_BUCKETS", 4)


@pytest.fixture
def write_scans(monkeypatch) -> list[Scan]:
    """Record the file scans in the query plan of each Parquet write."""
    scans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        scans.extend(get_file_scans(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return scans
