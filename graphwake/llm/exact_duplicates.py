"""Exact deduplication of documents with byte-identical text, within one table or across everything in an index."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.frames import unique_column_name
from graphwake.llm.hash_index import HashIndex
from graphwake.operators.joins import skew_join
from graphwake.storage.scratch import Scratch

_ENTRY_KEY = ["hash", "link"]


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return pc.ascii_lower(texts)


def build_temporary_index(
    documents: DataFrame,
    normalizer: Callable[[pa.Array], pa.Array] = lower_ascii,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> HashIndex:
    """An index of just these documents, under ``spark.checkpoint.dir``. It stays until the application ends."""
    index = HashIndex(Scratch(documents.sparkSession).new_folder(), normalizer)
    index.add(documents, id_column, text_column)
    return index


def duplicate_groups(
    index: HashIndex, id_column: str = "doc_id", **derived_columns: Column
) -> DataFrame:
    """Return the id, keep_id, group_size and kept flag of every row added to the index.

    Among rows with identical normalized text, the one with the largest id is kept. Null and empty texts are treated as
    equal. Repeated rows each count towards group_size and get the same kept flag. Rows with a null id also count, but
    are never kept. An empty index returns no rows. ``derived_columns`` are extra output columns, computed once per
    group from its normalized ``text``.
    """
    members = index.members()
    groups = members.groupBy(_ENTRY_KEY).agg(
        F.max(F.array_max("ids")).alias("keep_id"),
        F.sum(F.size("ids")).alias("group_size"),
    )
    if derived_columns:
        derived = index.texts().select(
            *_ENTRY_KEY, *(value.alias(name) for name, value in derived_columns.items())
        )
        groups = groups.join(derived, _ENTRY_KEY)
    rows = skew_join(members, groups, _ENTRY_KEY).withColumn("id", F.explode("ids"))
    is_kept = F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False))
    return rows.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        *derived_columns
    )


def drop_exact_duplicates(
    documents: DataFrame, index: HashIndex, id_column: str = "doc_id"
) -> DataFrame:
    """Return the documents whose id is kept in one of the index's duplicate groups, with all columns unchanged."""
    join_key = unique_column_name(documents, "key")
    kept_ids = duplicate_groups(index, join_key).filter("kept").select(join_key)
    return skew_join(
        documents.withColumn(join_key, F.col(id_column).cast("long")),
        kept_ids,
        join_key,
        "left_semi",
    ).drop(join_key)
