"""Test helpers for building small input tables and comparing results."""

import itertools
import random
from collections import Counter, namedtuple
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphwake.indexer import SinkFailureError
from graphwake.sources.tables import SCHEMAS
from graphwake.storage.folders import Location
from graphwake.storage.journal import Journal
from graphwake.vocabulary import Vocabulary

V = Vocabulary()
BASE = "http://repo.example:8080/rest"
START = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def update(seq: int, identifier: str) -> tuple:
    return (
        seq,
        f"m{seq}",
        BASE,
        identifier,
        "urn:repo#PROPERTY_CHANGED",
        None,
        timestamp_at(seq),
        timestamp_at(seq),
    )


def removal(seq: int, identifier: str) -> tuple:
    return (
        seq,
        f"m{seq}",
        BASE,
        identifier,
        V.node_removed,
        None,
        timestamp_at(seq),
        timestamp_at(seq),
    )


def link(s: str, p: str, o: str) -> tuple:
    return s, "uri", p, o, "uri", None, None


def text(
    s: str, p: str, o: str, datatype: str | None = None, language: str | None = None
) -> tuple:
    return s, "uri", p, o, "literal", datatype, language


def graph(uri: str, *triples: tuple, indexable: bool = True) -> list[tuple]:
    """Build the rows of one resource's graph, including its rdf:type triple."""
    type_triple = link(
        uri, V.rdf_type, V.indexable if indexable else "urn:repo#Resource"
    )
    return [(uri, *triple) for triple in (type_triple, *triples)]


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def messages(spark, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, SCHEMAS["change_events"])


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write each input table as a directory with one Parquet file. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_table_file(folder, name, rows.get(name, []))
    return str(folder)


def append_table_file(folder: Path | str, name: str, rows: list[tuple]) -> None:
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary path and rename, so a running stream never reads a partial file.
    temp_path = Path(folder) / "draft"
    pq.write_table(arrow_table(rows, SCHEMAS[name]), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def read_table(folder: str, name: str) -> list[tuple]:
    """Read the rows of an input table as named tuples."""
    return _to_named_tuples(pq.read_table(Path(folder) / f"{name}.parquet"))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_named_tuples(df.toArrow())


def row_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, collect_rows(df)))


class Scan(NamedTuple):
    path: str
    columns: set[str]
    pushed_filters: str


def get_file_scans(df: DataFrame) -> list[Scan]:
    """Return the Parquet scans in a DataFrame's physical plan without triggering a Spark job."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        Scan(
            leaf.relation().location().rootPaths().head().toString(),
            set(leaf.requiredSchema().fieldNames()),
            leaf.metadata().apply("PushedFilters"),
        )
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]


def run_duckdb_query(folder: str, sql: str) -> tuple[list[str], Counter]:
    """Run a DuckDB query over the tables in ``folder`` and return its column names and row multiset."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(Path(folder) / f"{name}.parquet"))
        result = connection.sql(sql).to_arrow_table()
    return result.column_names, Counter(map(tuple, _to_named_tuples(result)))


def evaluate_expression(
    spark, column_fn, values: list, input_type: str = "string"
) -> list:
    """Apply a Column-to-Column function to ``values`` and return the results in input order."""
    input_df = make_df(spark, list(enumerate(values)), f"place int, value {input_type}")
    result_df = input_df.select("place", column_fn(F.col("value")).alias("result"))
    return [
        row.result for row in sorted(collect_rows(result_df), key=lambda row: row.place)
    ]


def generate_mutations(
    rng: random.Random, originals: list[str], insertions: list[str], count: int
) -> list[str]:
    """Return distinct strings generated by applying one or two random edits to ``originals``."""
    mutations = set()
    for _ in range(count):
        mutated = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice(["", *insertions])
                + mutated[pos + rng.randint(0, 1) :]
            )
        mutations.add(mutated)
    return sorted(mutations)


def read_output_table(folder: Location, name: str) -> DataFrame:
    """Read a table that a job published exactly once to its output directory."""
    return folder.spark.read.parquet(*(folder / name).glob("*/*"))


def read_files_under(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@contextmanager
def stopping_before(table: str, after_writes: int = 0) -> Iterator[None]:
    """Simulate a job crash before a write to the table whose path ends with ``table``.

    The first ``after_writes`` matching writes succeed.
    """
    original_write = Journal._write
    write_counter = itertools.count()

    def failing_write(self, *args, **kwargs):
        if self.folder.path.endswith(table) and next(write_counter) >= after_writes:
            raise InterruptedError(f"made-up stop before {table}")
        original_write(self, *args, **kwargs)

    expect_failure = pytest.raises(
        (InterruptedError, SinkFailureError, StreamingQueryException),
        match="made-up stop|are behind",
    )
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(Journal, "_write", failing_write)
        yield


def _to_named_tuples(table: pa.Table) -> list[tuple]:
    row_type = namedtuple("row", table.column_names, rename=True)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]
