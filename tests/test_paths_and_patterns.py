"""Tests for transform programs and triple patterns on small graphs."""

from collections import Counter, defaultdict

import pytest
from graphwake.operators.patterns import Pattern, join_patterns, variable
from graphwake.plans.fields import path_program_fields
from graphwake.sources.tables import SCHEMAS
from tests.support import (
    V,
    timestamp_at,
    row_multiset,
    make_df,
    graph,
    link,
    read_table,
    collect_rows,
    text,
)


def value_lists(result_df) -> dict[tuple[str, str], list[str]]:
    field_values = defaultdict(list)
    for row in sorted(collect_rows(result_df)):
        assert row.pos == len(field_values[row.uri, row.field])
        field_values[row.uri, row.field].append(row.value)
    return dict(field_values)


def test_repeated_path_traverses_blank_nodes_and_stops_at_literals(spark, make_tables):
    bnode_triples = [
        ("a", "uri", "p", "b1", "bnode", None, None),
        ("b1", "bnode", "p", "b", "uri", None, None),
    ]
    triples = graph(
        "a", text("a", V.has_transform, "k"), text("a", "p", "lit"), *bnode_triples
    )
    rules = [
        ("k", None, "once", "<p>"),
        ("k", None, "twice", "<p> / <p>"),
        ("k", None, "repeated", "(<p>)+"),
    ]
    assert value_lists(
        path_program_fields(
            spark, make_tables(triples=triples, transform_programs=rules)
        )
    ) == {
        ("a", "once"): ["lit"],
        ("a", "twice"): ["b"],
        ("a", "repeated"): ["b", "lit"],
    }


def test_repeated_variable_binds_to_same_value(spark):
    triples = make_df(
        spark,
        [link("a", V.has_parent, "a"), link("b", V.has_parent, "a")],
        SCHEMAS["store_triples"],
    )
    assert row_multiset(
        join_patterns(triples, [Pattern(variable("x"), V.has_parent, variable("x"))])
    ) == Counter([("a",)])


def test_rejects_patterns_without_shared_variable(spark):
    triples = make_df(spark, [], SCHEMAS["store_triples"])
    with pytest.raises(ValueError, match="shares none"):
        join_patterns(
            triples, [Pattern(variable("a"), V.title), Pattern(variable("b"), V.title)]
        )
