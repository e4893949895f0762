"""Queries over a triples table: pattern matching, pattern joins and degree counts."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import LITERAL, URI, is_link
from graphwake.operators.frames import label_matching_rows
from graphwake.operators.joins import skew_join
from graphwake.operators.traversal import LinkGraph
from graphwake.storage.scratch import Scratch


@dataclass(frozen=True)
class Term:
    """The subject or object of a triple pattern. Fields set to None act as wildcards."""

    text: str | None = None
    kind: str | None = None
    variable: str | None = None


def uri(text: str) -> Term:
    return Term(text, URI)


def literal(text: str) -> Term:
    """Return a term that matches literals with this text, regardless of language or datatype."""
    return Term(text, LITERAL)


def variable(name: str, kind: str | None = None) -> Term:
    return Term(kind=kind, variable=name)


@dataclass(frozen=True)
class Pattern:
    s: Term = Term()
    p: str | None = None
    o: Term = Term()

    def matches(self) -> Column:
        constraints = {
            "s": self.s.text,
            "s_kind": self.s.kind,
            "p": self.p,
            "o": self.o.text,
            "o_kind": self.o.kind,
        }
        conditions = [
            F.col(name) == value
            for name, value in constraints.items()
            if value is not None
        ]
        if self.s.variable is not None and self.s.variable == self.o.variable:
            conditions.append(F.col("s") == F.col("o"))
        return reduce(operator.and_, conditions, F.lit(True))

    def solutions(self, triples: DataFrame) -> DataFrame:
        """Return the distinct bindings of this pattern's variables."""
        columns = {
            term.variable: column
            for column, term in (("s", self.s), ("o", self.o))
            if term.variable
        }
        return (
            triples.filter(self.matches())
            .select(*columns.values())
            .toDF(*columns)
            .distinct()
        )


def find_matching_triples(
    triples: DataFrame, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Find the distinct triples matching each pattern in a single scan, with its name in the ``pattern`` column."""
    conditions = {name: pattern.matches() for name, pattern in patterns.items()}
    return label_matching_rows(triples, "pattern", conditions).distinct()


def join_patterns(triples: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return the distinct variable bindings that satisfy all patterns.

    Each pattern must share a variable with an earlier one, which rules out cross joins.
    """

    def join_solutions(left: DataFrame, right: DataFrame) -> DataFrame:
        join_keys = [name for name in right.columns if name in left.columns]
        if not join_keys:
            raise ValueError(
                f"The pattern with variables {right.columns} shares none with those before it."
            )
        return skew_join(left, right, join_keys).select(
            *dict.fromkeys(left.columns + right.columns)
        )

    return reduce(join_solutions, (pattern.solutions(triples) for pattern in patterns))


def match_transitive_path(
    triples: DataFrame, first_predicate: str, repeated_predicate: str, scratch: Scratch
) -> DataFrame:
    """Find the nodes each URI reaches via one ``first_predicate`` link and zero or more ``repeated_predicate`` links.

    Returns ``s``, ``node`` and ``distance``, the minimum number of repeated links. The traversal runs once
    per target of the first link rather than once per subject.
    """
    uri_subject_triples = triples.filter(F.col("s_kind") == URI)
    first_hops = uri_subject_triples.filter(is_link(first_predicate)).select(
        "s", F.col("o").alias("origin")
    )
    graph = LinkGraph(
        uri_subject_triples.filter(is_link(repeated_predicate))
        .select("s", "o")
        .toDF("src", "dst"),
        scratch,
    )
    reachable = skew_join(
        first_hops, graph.reach(first_hops.select("origin")), "origin"
    )
    return reachable.groupBy("s", "node").agg(F.min("depth").alias("distance"))


def count_degrees(triples: DataFrame) -> DataFrame:
    """Count each URI's ``outbound`` triples, distinct outbound ``predicates`` and ``inbound`` triples."""
    endpoints = F.array(
        F.struct(F.col("s").alias("uri"), F.col("s_kind").alias("kind"), F.col("p")),
        F.struct(
            F.col("o").alias("uri"),
            F.col("o_kind").alias("kind"),
            F.lit(None).cast("string").alias("p"),
        ),
    )
    predicate_counts = (
        triples.distinct()
        .select(F.inline(endpoints))
        .filter(F.col("kind") == URI)
        .groupBy("uri", "p")
        .count()
    )
    is_inbound = F.col("p").isNull()
    return predicate_counts.groupBy("uri").agg(
        F.sum(F.when(is_inbound, 0).otherwise(F.col("count"))).alias("outbound"),
        F.count("p").alias("predicates"),
        F.sum(F.when(is_inbound, F.col("count")).otherwise(0)).alias("inbound"),
    )
