"""Abbreviated RDF/XML nests nodes where possible and round-trips to an isomorphic graph."""

import random
from collections import defaultdict
from itertools import permutations

from graphwake.functions.rdf_text import RDF_NAMESPACE
from graphwake.operators.rdf_writers import nested_rdf_xml_pieces
from graphwake.sources.tables import SCHEMAS
from tests.rdf_model import read_rdf_xml
from tests.support import make_df, link, collect_rows, text

RDF_TYPE = f"{RDF_NAMESPACE}type"


def joined(fragments_df) -> dict[str, bytes]:
    files = defaultdict(bytes)
    for file, _, _, content in sorted(collect_rows(fragments_df)):
        files[file] += content
    return files


def serialize_as_xml(
    spark, graphs: dict[str, set[tuple]], levels: int
) -> dict[str, bytes]:
    triples_df = make_df(
        spark,
        [(uri, *triple) for uri, triples in graphs.items() for triple in triples] * 2,
        SCHEMAS["triples"],
    )
    return joined(
        nested_rdf_xml_pieces(triples_df, levels).selectExpr(
            "doc_uri", "section", "slot", "binary(text) text"
        )
    )


def is_isomorphic(left: set[tuple], right: set[tuple]) -> bool:
    """Return whether two graphs are equal up to blank node relabeling."""
    left_bnodes, right_bnodes = (
        sorted(
            {
                row[index]
                for row in triples
                for index in (0, 3)
                if row[index + 1] == "bnode"
            }
        )
        for triples in (left, right)
    )
    mappings = (
        {(old, "bnode"): new for old, new in zip(left_bnodes, permutation)}
        for permutation in permutations(right_bnodes)
    )
    return len(left_bnodes) == len(right_bnodes) and any(
        {
            (
                mapping.get(row[:2], row[0]),
                *row[1:3],
                mapping.get(row[3:5], row[3]),
                *row[4:],
            )
            for row in left
        }
        == right
        for mapping in mappings
    )


def test_nests_child_nodes_and_uses_rdf_type_as_element_name(spark):
    triples = {
        link("urn:a", RDF_TYPE, "urn:w#Book"),
        ("urn:a", "uri", "urn:w#by", "x", "bnode", None, None),
        ("x", "bnode", "urn:w#home", "urn:a#town", "uri", None, None),
        text("urn:a#town", "urn:w#name", "A & B"),
    }
    assert serialize_as_xml(spark, {"f": triples}, levels=2)["f"].decode().splitlines()[
        2:-1
    ] == [
        '  <p:Book xmlns:p="urn:w#" rdf:about="urn:a">',
        '    <p:by xmlns:p="urn:w#">',
        "      <rdf:Description>",
        '        <p:home xmlns:p="urn:w#">',
        '          <rdf:Description rdf:about="urn:a#town">',
        '            <p:name xmlns:p="urn:w#">A &amp; B</p:name>',
        "          </rdf:Description>",
        "        </p:home>",
        "      </rdf:Description>",
        "    </p:by>",
        "  </p:Book>",
    ]


def test_graphs_with_cycles_shared_nodes_and_long_chains_round_trip(spark):
    rng = random.Random(0)
    nodes = [
        *((f"n{i}", kind) for i in (1, 10, 2) for kind in ("uri", "bnode")),
        ("n1\t", "uri"),
    ]
    objects = [
        *nodes,
        *nodes,
        ("n1", "literal"),
        ("urn:w#Book", "uri"),
        (f"{RDF_NAMESPACE}Description", "uri"),
    ]

    def make_random_triple() -> tuple:
        return (
            *rng.choice(nodes),
            rng.choice(["urn:w#part", "urn:w#of", RDF_TYPE]),
            *rng.choice(objects),
            None,
            None,
        )

    graphs = {
        f"g{i}": {make_random_triple() for _ in range(rng.randint(1, 10))}
        for i in range(400)
    }
    graphs["chain"] = {
        link(f"urn:n{i}", "urn:w#next", f"urn:n{i + 1}") for i in range(30)
    }
    files = serialize_as_xml(spark, graphs, levels=2)
    assert [
        uri
        for uri, triples in graphs.items()
        if not is_isomorphic(read_rdf_xml(files[uri]), triples)
    ] == []
