"""Tests for routing messages and reindex requests to outcomes, using small hand-written cases."""

from collections import Counter, defaultdict

from graphwake.plans import catalog, reindex, routing
from tests.support import (
    BASE,
    V,
    timestamp_at,
    row_multiset,
    graph,
    link,
    removal,
    collect_rows,
    text,
    update,
    read_output_table,
)


def graph_with_transform_key(uri: str, key: str = "dc") -> list[tuple]:
    return graph(uri, text(uri, V.has_transform, key))


def binary(uri: str, *parents: str) -> list[tuple]:
    parent_links = [link(uri, V.has_parent, parent) for parent in parents]
    return graph(
        uri, link(uri, V.rdf_type, V.binary_description), *parent_links, indexable=False
    )


def test_message_intake_classifies_messages_and_quarantines_invalid_ones(
    spark, make_tables, output
):
    headers = [
        ("m", "http://h:80//", "/a", V.node_removed),
        ("m", "", "", "NODE_REMOVED"),
        (None, "http://h", "/a b", None),
        ("m", None, "/a", None),
        ("m", "http://h", "/100%", None),
    ]
    events = [
        (seq, *header, None, None, timestamp_at(seq))
        for seq, header in enumerate(headers)
    ]
    assert sorted(
        collect_rows(
            routing.message_intake(
                spark, make_tables(change_events=events * 2), output.path
            )
        )
    ) == [
        (0, "http://h:80/a", "remove", "accepted"),
        (1, "", "update", "accepted"),
        (2, "http://h/a b", "update", "no_message_id"),
        (3, None, "update", "no_address"),
        (4, "http://h/100%", "update", "invalid_uri"),
    ]
    assert (
        sorted(row[:8] for row in collect_rows(read_output_table(output, "quarantine")))
        == events[2:]
    )


def test_binary_description_update_cascades_to_min_parent_uri(spark, make_tables):
    page_uri = f"{BASE}/page"
    scan_uri = f"{BASE}/page/scan"
    system_uri = f"{BASE}/repo:system/x"
    data_dir = make_tables(
        triples=binary(scan_uri, page_uri, f"{BASE}/zz")
        + binary(page_uri, f"{BASE}/book")
        + binary(system_uri, page_uri),
        change_events=[
            update(1, "/page/scan"),
            removal(2, "/page/scan"),
            update(3, "/repo:system/x"),
        ],
    )
    assert row_multiset(
        routing.parent_cascade(spark, data_dir).drop("action")
    ) == Counter(
        [
            (1, 0, scan_uri),
            (1, 1, page_uri),
            (1, 2, f"{BASE}/book"),
            (2, 0, scan_uri),
            (3, 0, system_uri),
        ]
    )


def test_dispatch_plan_assigns_outcome_per_sink(spark, make_tables):
    expected = {
        "/whole": ["update", "update", "update"],
        "/keyless": ["error_no_content", "update", "retrieval_failed"],
        "/failed": ["retrieval_failed", "update", "retrieval_failed"],
        "/folder/": ["error_no_content", "rejected", "retrieval_failed"],
        "/unmarked": ["skip_not_indexable"] * 3,
        "/unknown": ["retrieval_failed"] * 3,
        "/removed/": ["remove", "rejected", "remove"],
    }
    valid_uri = f"{BASE}/whole"
    failed_uri = f"{BASE}/failed"
    triples = (
        graph_with_transform_key(valid_uri)
        + graph_with_transform_key(failed_uri)
        + graph(f"{BASE}/keyless")
        + graph(f"{BASE}/folder/")
    )
    data_dir = make_tables(
        sinks=[
            ("a", "NAMEDFIELDS", "LAST", False),
            ("b", "RDF", "ALL", True),
            ("c", "JCRXML_PERSISTENCE", "", False),
        ],
        change_events=[
            (removal if "removed" in path else update)(seq, path)
            for seq, path in enumerate(expected)
        ],
        triples=triples + graph(f"{BASE}/unmarked", indexable=False),
        transform_results=[
            (1, valid_uri, "dc", 200, "[{}]", timestamp_at(0)),
            (2, failed_uri, "dc", 404, "[{}]", timestamp_at(0)),
        ],
        export_documents=[
            (1, valid_uri, 200, b"", timestamp_at(0)),
            (2, failed_uri, 200, b"<a/>", timestamp_at(0)),
            (3, failed_uri, 403, b"", timestamp_at(0)),
        ],
    )
    outcomes = defaultdict(list)
    for row in sorted(collect_rows(routing.dispatch_plan(spark, data_dir))):
        outcomes[row.uri.removeprefix(BASE)].append(row.outcome)
    assert outcomes == expected


def test_transform_key_on_description_requires_describedby_header(spark, make_tables):
    def build_graph_with_description(uri: str, *extra_triples: tuple) -> list[tuple]:
        return graph(
            uri,
            text(uri + V.description_suffix, V.has_transform, "file"),
            *extra_triples,
        )

    triples = (
        build_graph_with_description("linked")
        + build_graph_with_description("unlinked")
        + build_graph_with_description("odd", link("odd", V.has_transform, "urn:dc"))
    )
    headers = [
        (uri, 0, f'<{uri}{V.description_suffix}>; rel="describedby"')
        for uri in ("linked", "odd")
    ]
    data_dir = make_tables(
        triples=triples
        + graph_with_transform_key("two", "zz")
        + graph_with_transform_key("two", "Dc"),
        link_headers=headers,
    )
    assert sorted(collect_rows(catalog.transform_keys(spark, data_dir))) == [
        ("linked", "linked" + V.description_suffix, "file", "found"),
        ("odd", "odd", None, "not_literal"),
        ("two", "two", "Dc", "found"),
        ("unlinked", None, None, "absent"),
    ]


def test_reindex_validates_requests_and_traverses_subtrees(spark, make_tables):
    children_by_uri = {"a1": ["a1/b1", "a1/b2"], "a1/b1": ["a1/b1/c1", "a1"]}
    triples = [
        row
        for uri, children in children_by_uri.items()
        for row in graph(uri, *(link(uri, V.contains, c) for c in children))
    ]
    requests = [
        (1, "a1", None, timestamp_at(0)),
        (2, "a1", "TRUE", timestamp_at(0)),
        (3, None, "true", timestamp_at(0)),
        (4, "a ^", "", timestamp_at(0)),
    ]
    data_dir = make_tables(triples=triples, reindex_requests=requests)
    assert sorted(collect_rows(reindex.reindex_request_check(spark, data_dir))) == [
        (1, "a1", True, 200, "Reindexing started"),
        (2, "a1", False, 200, "Reindexing started"),
        (3, None, True, 400, "Error: the baseURI parameter must be specified"),
        (4, None, False, 400, "Error: the baseURI is invalid"),
    ]
    assert row_multiset(reindex.reindex_walk(spark, data_dir)) == Counter(
        [
            (1, "a1", 0),
            (1, "a1/b1", 1),
            (1, "a1/b2", 1),
            (1, "a1/b1/c1", 2),
            (2, "a1", 0),
        ]
    )
