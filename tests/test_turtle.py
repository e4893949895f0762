"""Tests for the Turtle parser against hand-written cases and a recursive reference parser. All bodies are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from graphwake.functions.iris import resolve_iri
from graphwake.sources import turtle
from tests.support import (
    V,
    timestamp_at,
    evaluate_expression,
    make_df,
    link,
    generate_mutations,
    collect_rows,
)
from tests.turtle_model import read_nested_turtle, resolve

# Examples from section 5.4 of RFC 3986.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
}

IRIS = [
    "<a>",
    "<../b#c>",
    "<>",
    "<urn:x>",
    r"<é>",
    ":",
    "e:a.b",
    r"e:a\,b%20",
    "true:a",
    "a:1",
    "base:x",
]
LITERALS = [
    "1",
    "+1.50",
    ".5",
    "-2.E3",
    "true",
    "''",
    '"]"@en-GB',
    "'''a'\n'''^^e:t",
    '"""#"" """ ^^ <t>',
    r"'\t\''",
]
DECLARATIONS = [
    "@base <http://h/p/q?r>.",
    "BASE <sub/>",
    "base<../>",
    "@prefix e: <n/> .",
    "PreFix : <urn:other#>",
]
PREFIX_HEADER = "@prefix : <urn:d#>. @prefix e: <e#>. PREFIX true: <urn:t#> prefix a: <urn:a#> PREFIX base: <urn:b#>\n"


def random_body(rng: random.Random) -> str:
    def generate_list(generate_item, separator: str, min_count: int = 1) -> str:
        return separator.join(generate_item() for _ in range(rng.randint(min_count, 2)))

    def generate_node(depth: int) -> str:
        if depth and rng.random() < 0.5:
            return (
                f"[{generate_predicates(depth - 1)}]"
                if rng.random() < 0.5
                else f"({generate_list(lambda: generate_object(depth - 1), ' ', 0)})"
            )
        return rng.choice([*IRIS, "_:b", "_:1.x", "[]", "[ # ]\n ]", "( #)\n)"])

    def generate_object(depth: int) -> str:
        return generate_node(depth) if rng.random() < 0.7 else rng.choice(LITERALS)

    def generate_predicates(depth: int) -> str:
        predicate_list = generate_list(
            lambda: f"{rng.choice(['a', *IRIS])} {generate_list(lambda: generate_object(depth), ',')}",
            rng.choice([";", ";;"]),
        )
        return predicate_list + rng.choice(["", " ;"])

    statements = [
        f"{generate_node(2)} {generate_predicates(3)} .",
        f"[{generate_predicates(1)}].",
        *rng.sample(DECLARATIONS, 3),
    ]
    return PREFIX_HEADER + "\n".join(rng.sample(statements, rng.randint(1, 5)))


def read(spark, scratch, bodies: list[str | None]) -> list[set[tuple] | str]:
    """Parse each body and return its set of triples or its rejection reason."""
    triples_df, rejected_df = turtle.parse_bodies(
        make_df(spark, list(enumerate(bodies)), "source int, body string"), V, scratch
    )
    results = [set() for _ in bodies]
    for source, reason in collect_rows(rejected_df):
        results[source] = reason
    for source, *triple in collect_rows(triples_df):
        results[source].add(tuple(triple))
    return results


def test_iri_resolution_follows_rfc_3986(spark):
    assert evaluate_expression(
        spark, lambda iri: resolve_iri(iri, F.lit(RFC_BASE)), [*RFC_EXAMPLES]
    ) == [*RFC_EXAMPLES.values()]
    paths = ["/".join(segments) for segments in product(["", ".", "..", "g"], repeat=3)]
    bases = [None, "http://h", "urn:x", "a/b", "s://h/p/../#f"]
    pairs = [list(pair) for pair in product([*RFC_EXAMPLES, *paths], bases)]
    assert evaluate_expression(
        spark, lambda p: resolve_iri(p[0], p[1]), pairs, "array<string>"
    ) == [resolve(*p) for p in pairs]


def test_returns_expected_triples_and_rejection_reasons(spark, scratch):
    def make_bnode_triple(
        s: str, p: str, o: str, kind: str = "bnode", datatype: str | None = None
    ) -> tuple:
        return s, "bnode", p, o, kind, datatype, None

    malformed_bodies = [
        "[] .",
        "(1) .",
        "1 <p> <o> .",
        "<s> <p> [<q> 1) .",
        "<s> <p> (1 .",
        "<s> <p> a .",
        "<s> <p> 1",
        "]",
        "[",
    ]
    malformed_bodies += [
        "<s> <p> [ BASE <b> ] .",
        "PREFIX e: <n> .",
        "<s> <p> (1, 2) .",
        "<s> [] <o> .",
        "@BASE <b> .",
    ]
    cases = {
        None: set(),
        " # nothing": set(),
        "<s> <p> <o>. @base <http://h/a/>. @base <b/>. <s> <../p> <#o>.": {
            link("s", "p", "o"),
            link("http://h/a/b/s", "http://h/a/p", "http://h/a/b/#o"),
        },
        "[<p> ([] 1.0)].": {
            make_bnode_triple("#1", "p", "#2"),
            make_bnode_triple("#2", V.rdf_first, "#3"),
            make_bnode_triple("#2", V.rdf_rest, "#4"),
            make_bnode_triple("#4", V.rdf_first, "1.0", "literal", "urn:xsd#decimal"),
            make_bnode_triple("#4", V.rdf_rest, V.rdf_nil, "uri"),
        },
        "[<p> " * 2000
        + "[]"
        + "]" * 2000
        + ".": {make_bnode_triple(f"#{n}", "p", f"#{n + 1}") for n in range(1, 2001)},
        "e:s e:p 1. @prefix e: <n>.": "undeclared_prefix",
        "<s> <p> ''^^e:t.": "undeclared_prefix",
        **dict.fromkeys(malformed_bodies, "bad_syntax"),
    }
    assert dict(zip(cases, read(spark, scratch, [*cases]))) == cases


@pytest.mark.usefixtures("many_partitions")
def test_random_and_fuzzed_bodies_match_reference_parser(spark, scratch):
    rng = random.Random(0)
    valid_bodies = [random_body(rng) for _ in range(300)]
    bodies = valid_bodies + generate_mutations(
        rng, valid_bodies, [*"[]();,.\"'#a1e @<\\", "[]", "^^"], 900
    )
    expected = [read_nested_turtle(body) for body in bodies]
    assert None not in expected[:300] and 200 < expected.count(None) < 850
    for body, actual, expected_triples in zip(
        bodies, read(spark, scratch, bodies), expected
    ):
        assert (None if isinstance(actual, str) else actual) == expected_triples, body
