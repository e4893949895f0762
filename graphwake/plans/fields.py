"""Jobs that build named fields and search documents, and profile them before deployment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.harvest import expected_documents, resource_fields
from graphwake.operators import documents, mappings, resources
from graphwake.operators.frames import explode_field_values
from graphwake.operators.ordered import with_row_number
from graphwake.operators.paths import Automaton
from graphwake.parallel import run_concurrently
from graphwake.program_fields import program_starts
from graphwake.sinks.search import BOOST
from graphwake.sources.programs import Programs, read_programs
from graphwake.sources.tables import Tables
from graphwake.sources.transforms import OK
from graphwake.storage.folders import resolve_output_folder
from graphwake.storage.journal import publish_tables
from graphwake.storage.scratch import Scratch


def _keys(tables: Tables) -> DataFrame:
    return resources.get_transforms_with_key(
        tables.read("triples"), tables.read("link_headers"), tables.vocabulary
    )


def _load_mapped_values(tables: Tables) -> DataFrame:
    rules = tables.read("field_mappings")
    return mappings.apply_field_mappings(
        _keys(tables), tables.read("triples"), rules, tables.vocabulary
    )


def _with_value_positions(values: DataFrame, scratch: Scratch) -> DataFrame:
    return with_row_number(values, ["uri", "field"], ["value"], "pos", scratch).select(
        "uri", "field", "pos", "value"
    )


def search_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each indexable resource's search document for bulk loading, and log the resources that have none."""
    is_ok = F.col("verdict") == OK
    with Scratch(spark) as scratch:
        expected_df = scratch.store(
            expected_documents(Tables(spark, data_dir)).filter("indexable")
        )
        documents_df, _ = publish_tables(
            resolve_output_folder(spark, output),
            documents=expected_df.filter(is_ok).select(
                "id", "fields", F.lit(BOOST).cast("float").alias("boost")
            ),
            without_document=expected_df.filter(~is_ok).select("id", "verdict"),
        )
    return explode_field_values(documents_df, "id", "boost")


def field_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and values of the search documents to help define an index schema."""
    return documents.profile_schema(
        expected_documents(Tables(spark, data_dir)).filter("indexable")
    )


def mapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each resource's named fields from the field mappings table, with values in code point order."""
    return _with_value_positions(
        _load_mapped_values(Tables(spark, data_dir)), Scratch(spark)
    )


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexed resources that the field mappings would change, per transform and field."""
    tables = Tables(spark, data_dir)
    indexable_uris = resources.get_indexable_uris(
        tables.read("triples"), tables.vocabulary
    )
    current_fields = (
        resource_fields(tables)
        .filter(F.col("verdict") == OK)
        .join(indexable_uris, "uri")
    )
    return mappings.compute_change_impact(
        Scratch(spark).store(current_fields), _load_mapped_values(tables)
    )


def path_program_fields(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    programs: Programs | None = None,
) -> DataFrame:
    """Build each resource's named fields by evaluating the path program for its transform key and type.

    This avoids a transform request to the repository for each resource. ``programs`` defaults to the
    ``transform_programs`` table. Paths start at the subject that declares the key and follow triples from any graph,
    so they may cross resources. Values are in code point order. Resources with no matching program are logged.
    """
    tables = Tables(spark, data_dir)
    programs = (
        read_programs(tables.read("transform_programs"))
        if programs is None
        else programs
    )
    automaton = Automaton(programs.values())
    with Scratch(spark) as scratch:
        inputs = program_starts(tables, programs), automaton.moves(
            tables.read("triples")
        )
        start_states, transitions = run_concurrently(
            spark, *(partial(scratch.store, df) for df in inputs)
        )
        values = automaton.values(
            automaton.walk(start_states.dropna(subset="state"), transitions, scratch)
        )
        return publish_tables(
            resolve_output_folder(spark, output),
            fields=_with_value_positions(scratch.store(values), scratch),
            without_program=start_states.filter(F.col("state").isNull()).select(
                "uri", "transform_key"
            ),
        )[0]
