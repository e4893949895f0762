"""Generate small randomized input tables with a high rate of edge cases and invalid data.

There are few resources and many messages, so that deletes, cascades, cycles and path collisions
interact frequently. The malformed headers, bodies and files are all synthetic test data.
"""

import itertools
import json
import random

from tests.model import file_path
from tests.support import BASE, V, timestamp_at, link, text

_SECONDS_PER_DAY = 86_400
_WORDS = ["", " a", "b", "B", "velmorith", "quendrask", "12", "-7"]
_WORDS += ['q"\\', "x\ny\r\t", "\xe9", "\U0001f600", "\N{FULLWIDTH TILDE}"]
_TRANSFORM_KEYS = ["dc", "default", "DC"]
_TYPES = ["urn:work#Book", "urn:work#Photo", "urn:work#Collection"]
_MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "[{}]",
    '{"a": []}',
    '[{"a": "[1]"}]',
    '[{"a": [null]}]',
    '[{"a": ["x"]}, 1]',
    "[{",
]

PROGRAMS = [
    ("default", None, "title", f"<{V.title}>"),
    ("default", None, "title", f"<{V.has_parent}>/<{V.title}>[@en] | <{V.title}>"),
    ("default", _TYPES[0], "trail", f"(<{V.has_parent}>)* / <{V.title}>"),
    ("default", V.binary_description, "itself", f"(<{V.has_parent}>)*"),
    ("dc", _TYPES[0], "topic", f"(<{V.subject}> | <{V.title}>)+"),
    (
        "dc",
        _TYPES[0],
        "collection",
        f"(<{V.has_parent}>)+[<{V.rdf_type}> is <{_TYPES[2]}>]",
    ),
    (
        "dc",
        _TYPES[1],
        "sibling",
        f"(<{V.has_parent}> / ^<{V.has_parent}>)+ / (<{V.subject}> | <{V.broader}>)",
    ),
]


def generate_random_tables(seed: int, messages: int = 400) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    segments = ["p1", "p10", "a%20b~"]
    paths = [
        "/" + "/".join(path)
        for depth in (1, 2, 3)
        for path in itertools.product(segments, repeat=depth)
    ]
    uri_parts = [
        (BASE, path)
        for path in [*paths, "/", "/p1/", "//p1", "/p1#x", "/../p1", "/repo:system/p1"]
    ]
    uri_parts += [(BASE.replace("http", "https"), path) for path in paths[:4]]
    uri_parts += [("", ""), ("", "/p1"), ("http://h.example", ""), ("urn:x", ":\xe9")]
    uris = [base + path for base, path in uri_parts]

    triples = [
        row
        for uri in uris
        if rng.random() < 0.9
        for row in _random_graph(rng, uri, uris)
    ]
    stored_triples = [
        row[1:]
        for uri in uris
        if rng.random() < 0.6
        for row in _random_graph(rng, uri, uris)
    ]
    events = _messages(rng, uri_parts, messages)
    source_uris = uris + [uri + V.description_suffix for uri in uris]
    responses = [
        (uri, key, _random_status(rng), _random_body(rng))
        for uri in source_uris
        for key in _TRANSFORM_KEYS * 2
        if rng.random() < 0.8
    ]
    exports = [
        (
            rng.choice(uris),
            _random_status(rng),
            rng.choice([None, b"", b"\xff\x00", b"<a/>"]),
        )
        for _ in range(200)
    ]
    files = {
        file_path(uri)
        + extension: (
            sink,
            rng.choice([b"", b"<a/>", b"<urn:a> <urn:b> _:c .\r\n\xff\n"]),
            timestamp_at(0),
        )
        for sink, extension in (("snapshots", ".nt"), ("exports", ".jcr.xml"))
        for uri in rng.sample(uris, 15)
    }
    return {
        "change_events": _with_duplicates(rng, events),
        "reindex_requests": [
            (
                request_id,
                rng.choice([*uris, None, "a b"]),
                rng.choice([None, "true", "TRUE"]),
                rng.choice(events)[-1],
            )
            for request_id in range(25)
        ],
        "triples": _with_duplicates(rng, triples),
        "link_headers": _with_duplicates(
            rng, [row for uri in uris for row in _random_headers(rng, uri)]
        ),
        "transform_results": [
            (fetch_id, *row, timestamp_at(fetch_id))
            for fetch_id, row in enumerate(responses)
        ],
        "export_documents": [
            (fetch_id, *row, _random_timestamp(rng))
            for fetch_id, row in enumerate(exports)
        ],
        "rdf_bodies": [
            (fetch_id, *_random_rdf_response(rng, uris), timestamp_at(fetch_id))
            for fetch_id in range(60)
        ],
        "store_triples": _with_duplicates(
            rng, stored_triples + [row[1:] for row in rng.sample(triples, 80)]
        ),
        "search_docs": [
            (uri, _random_stored_fields(rng, uri), rng.choice([None, timestamp_at(0)]))
            for uri in rng.sample(uris, 30)
        ],
        "stored_files": [(path, *rest) for path, rest in files.items()],
        "field_mappings": [
            (rng.choice(_TRANSFORM_KEYS), rng.choice([None, *_TYPES]), field, predicate)
            for field, predicate in [
                ("title", V.title),
                ("subject", V.subject),
                ("subject", V.contains),
            ]
            * 4
        ],
        "transform_programs": PROGRAMS,
        "sinks": [
            ("search", "NAMEDFIELDS", "LAST", False),
            ("documents", "NAMEDFIELDS", "LAST", False),
            ("triples", "RDF", "ALL", False),
            ("history", "NAMEDFIELDS", "ALL", True),
            ("snapshots", "RDF", "LAST", True),
            ("exports", "JCRXML_PERSISTENCE", "FIRST", True),
            ("recorder", "NO_CONTENT", "ALL", False),
        ],
    }


def _random_graph(rng: random.Random, uri: str, uris: list[str]) -> list[tuple]:
    def get_descendants(root: str) -> list[str]:
        return [
            candidate
            for candidate in uris
            if candidate.startswith((root + "/", root + "#"))
        ]

    description_uri = uri + V.description_suffix
    other_uri = rng.choice(uris[:12])
    candidate_triples = [
        (1.0, link(uri, V.rdf_type, rng.choice(_TYPES))),
        (0.8, link(rng.choice([uri, uri, description_uri]), V.rdf_type, V.indexable)),
        (0.3, text(uri, V.rdf_type, V.indexable)),
        (0.3, link(other_uri, V.rdf_type, V.indexable)),
        (0.5, link(uri, V.rdf_type, V.binary_description)),
        (0.1, link(uri, V.rdf_type, V.repository_root)),
        (0.7, link(uri, V.has_parent, uri.rpartition("/")[0])),
        (0.3, link(uri, V.has_parent, rng.choice([uri, *uris]))),
        (0.2, text(uri, V.has_parent, "")),
        (
            0.3,
            link(
                rng.choice([uri, uri + "#members"]),
                V.contains,
                rng.choice([uri, *uris[:12]]),
            ),
        ),
        (
            0.7,
            text(
                rng.choice([uri, description_uri]),
                V.has_transform,
                rng.choice(_TRANSFORM_KEYS),
            ),
        ),
        (
            0.3,
            text(
                rng.choice([uri, description_uri]),
                V.has_transform,
                rng.choice(_TRANSFORM_KEYS),
            ),
        ),
        (0.1, link(uri, V.has_transform, "urn:dc")),
        (
            0.7,
            text(uri, V.title, rng.choice(_WORDS), language=rng.choice([None, "en"])),
        ),
        (0.4, text(uri, V.title, rng.choice(_WORDS), datatype="urn:xsd#string")),
        (0.5, text(uri, V.subject, rng.choice(_WORDS))),
        (0.5, link(uri, V.subject, rng.choice(uris))),
        (0.7, link(uri, V.broader, rng.choice(uris))),
        (0.2, (uri, "uri", V.subject, "b0", "bnode", None, None)),
        (0.2, ("b0", "bnode", V.title, rng.choice(_WORDS), "literal", None, None)),
        *((0.25, link(uri, V.contains, child)) for child in get_descendants(uri)),
        *(
            (0.3, link(uri, "urn:repo#hasChild", child))
            for child in get_descendants(uri)
        ),
        *(
            (0.2, text(child, "urn:repo#listedAs", uri))
            for child in get_descendants(uri)
        ),
        *(
            (0.1, link(other_uri, "urn:repo#hasChild", child))
            for child in get_descendants(other_uri)
        ),
    ]
    return [
        (uri, *triple)
        for probability, triple in candidate_triples
        if rng.random() < probability
    ]


def _messages(
    rng: random.Random, uri_parts: list[tuple[str, str]], count: int
) -> list[tuple]:
    event_types = [V.node_removed] * 3 + [
        V.node_added,
        "urn:repo#PROPERTY_CHANGED",
        "NODE_REMOVED",
        None,
    ]
    invalid_uri_parts = [
        (None, "/p1"),
        (BASE, None),
        (BASE, "/a b"),
        (BASE, "/100%"),
        (BASE, "/a#b#c"),
    ]
    rows = []
    for seq in rng.sample(range(-50, 10 * count), count):
        base, identifier = rng.choice(uri_parts + uri_parts[:12] + invalid_uri_parts)
        message_id = None if rng.random() < 0.03 else f"m{rng.randrange(3 * count)}"
        properties = rng.choice(
            [None, "", V.title, f" {V.title} ,,{V.title}", f"{V.subject},\tx, y z"]
        )
        base = base and base + "/" * rng.randrange(3)
        event_ts = None if rng.random() < 0.1 else _random_timestamp(rng)
        rows.append(
            (
                seq,
                message_id,
                base,
                identifier,
                rng.choice(event_types),
                properties,
                event_ts,
                _random_timestamp(rng),
            )
        )
    return rows


def _random_timestamp(rng: random.Random):
    """Sample a timestamp from a coarse grid, so that ties and exact intervals are common."""
    return timestamp_at(
        rng.choice([6, 6, 18, 25]) * _SECONDS_PER_DAY
        + 300 * rng.randrange(16)
        + rng.choice([0, 0, 0.0005])
    )


def _random_status(rng: random.Random) -> int | None:
    return rng.choice([200] * 12 + [404, 410, 500, None])


def _random_fields(rng: random.Random) -> dict[str, list]:
    names = rng.sample(["id", "ID", "title", "subject", "year"], rng.randrange(4))
    return {
        name: rng.choices(
            [12.0, True, -3] if name == "year" else _WORDS, k=rng.randrange(4)
        )
        for name in names
    }


def _random_body(rng: random.Random) -> str | None:
    return (
        rng.choice(_MALFORMED_BODIES)
        if rng.random() < 0.2
        else json.dumps([_random_fields(rng)])
    )


def _random_stored_fields(rng: random.Random, uri: str) -> list[dict]:
    fields = {**_random_fields(rng), "id": [uri]}
    return [
        {"field": name, "vals": [str(value) for value in values]}
        for name, values in fields.items()
    ]


def _random_headers(rng: random.Random, uri: str) -> list[tuple]:
    target = uri + V.description_suffix
    values = [f'<{target}>; rel="describedby"'] * 4
    values += [
        " <urn:other> ;a=b; rel = describedby ",
        f'<{target}>; title="rel=describedby"',
        target,
        None,
    ]
    return [(uri, pos, rng.choice(values)) for pos in range(rng.randrange(4))]


def _random_rdf_response(rng: random.Random, uris: list[str]) -> tuple:
    uri = rng.choice([*uris, "urn:new"])
    valid_line = f"<{uri}> <{V.rdf_type}> <{rng.choice(_TYPES)}> .\n"
    body = rng.choice(
        [None, "", valid_line, valid_line * 2, valid_line + "<urn:cut> <urn:off"]
    )
    return (
        uri,
        _random_status(rng),
        rng.choice(["text/n3", "application/n-triples", "text/html"]),
        body,
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows
