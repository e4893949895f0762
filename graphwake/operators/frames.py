"""General-purpose DataFrame helpers."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stacked(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_broadcastable(rows: DataFrame, fraction: float = 1) -> bool:
    """Return whether a DataFrame's estimated size is within ``fraction`` of the session's broadcast threshold.

    This is the optimizer's own check and triggers no job. The estimate is based on file sizes, and is far too
    high after a join.
    """
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes
        <= fraction * rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables, counting each once. This triggers no job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        {
            table.semanticHash(): table.relation().sizeInBytes() for table in tables
        }.values()
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it, even
    into the body of a lambda. It doesn't inline the output of a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def label_matching_rows(
    rows: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per condition that it matches, with the condition's name in ``label_col``."""
    names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    # The filter is logically redundant, but unlike the array it can be pushed down to the scan.
    return rows.filter(reduce(operator.or_, conditions.values())).select(
        F.explode(names).alias(label_col), "*"
    )


def explode_field_values(
    documents: DataFrame, key: str, *extra_columns: str | Column
) -> DataFrame:
    """Explode ``fields`` into one row per value, with ``key``, field, pos, value and ``extra_columns``."""
    entries = documents.select("*", F.inline("fields"))
    return entries.select(
        key, "field", F.posexplode("vals").alias("pos", "value"), *extra_columns
    )
