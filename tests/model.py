"""Sequential, brute-force reference implementation of the indexer in plain Python, used as a test oracle."""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from urllib.parse import quote_plus

from tests import rdf_model
from tests.support import V, read_table

_ESCAPES = str.maketrans(
    {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r", "\t": "\\t"}
)


def is_valid_uri(uri: str) -> bool:
    categories = {unicodedata.category(char) for char in uri}
    has_invalid_char = categories & {"Cc", "Zs", "Zl", "Zp"} or set(uri) & set(
        '"<>\\^`{|}'
    )
    has_valid_escapes = all(
        re.match("[0-9A-Fa-f]{2}", rest) for rest in uri.split("%")[1:]
    )
    return not has_invalid_char and uri.count("#") < 2 and has_valid_escapes


def file_path(uri: str) -> str:
    authority, *path_segments = (
        uri.split("//", 1)[1] if "//" in uri else uri[1:]
    ).split("/")
    *directories, filename = authority.split(":") + (path_segments or [""])
    segments = [directory for directory in directories if directory.strip(" ")] + [
        filename
    ]
    return "/".join(
        quote_plus(segment, safe="*").replace("~", "%7E") for segment in segments
    )


def ntriples_line(triple: tuple) -> str:
    s, s_kind, p, o, o_kind, datatype, language = triple
    annotation = (
        f"@{language}"
        if language is not None
        else f"^^<{datatype}>" if datatype is not None else ""
    )
    object_term = {
        "uri": f"<{o}>",
        "bnode": f"_:{o}",
        "literal": f'"{o.translate(_ESCAPES)}"{annotation}',
    }[o_kind]
    return f"{f'<{s}>' if s_kind == 'uri' else f'_:{s}'} <{p}> {object_term} ."


def classify_body(body: str | None) -> tuple[str, dict | None]:
    """Return the validation status of a transform response body and, if it is valid, its named fields."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return "bad_json", None
    if not (
        isinstance(parsed, list)
        and parsed
        and all(isinstance(item, dict) for item in parsed)
    ):
        return "bad_shape", None
    field_values = parsed[0].values()
    if not all(
        isinstance(items, list) and all(isinstance(item, str | bool) for item in items)
        for items in field_values
    ):
        return "bad_field", None
    bool_strings = {True: "true", False: "false"}
    return "ok", {
        name: [bool_strings.get(item, item) for item in items]
        for name, items in parsed[0].items()
    }


def bfs_depths(children: dict, start: str) -> dict[str, int]:
    depths, queue = {start: 0}, [start]
    for node in queue:
        for child in children.get(node, ()):
            if child not in depths:
                depths[child] = depths[node] + 1
                queue.append(child)
    return depths


def latest_attempts(rows: list[tuple], key_fn) -> dict:
    return {key_fn(row): row for row in sorted(rows, key=lambda row: row.fetch_id)}


def parse_response_triples(response: tuple) -> set[tuple]:
    if response.status != 200 or response.body is None:
        return set()
    if response.media_type == "application/n-triples":
        return rdf_model.read_ntriples(response.body.encode())
    try:
        return (
            rdf_model.read_turtle(response.body)
            if response.media_type == "text/n3"
            else set()
        )
    except ValueError:
        return set()


def accepted_messages(rows: list[tuple]) -> list[tuple]:
    """Return deduplicated ``(uri, row)`` pairs for the valid messages, sorted by row."""
    complete_rows = [
        row
        for row in set(rows)
        if None not in (row.message_id, row.base_url, row.identifier)
    ]
    uri_row_pairs = [
        (row.base_url.rstrip("/") + row.identifier, row)
        for row in sorted(complete_rows)
    ]
    return [(uri, row) for uri, row in uri_row_pairs if is_valid_uri(uri)]


class RepositoryModel:
    """In-memory model of the harvested tables for per-resource lookups.

    Only transform results and exports fetched earlier than ``before`` are visible. For each timestamp in ``merges``,
    the latest RDF responses fetched before it are merged into the graphs.
    """

    def __init__(self, folder: str, before=None, merges=()):
        def read_fetched_before(table_name: str, cutoff) -> list[tuple]:
            return [
                row
                for row in read_table(folder, table_name)
                if cutoff is None or row.fetched_ts < cutoff
            ]

        self.graphs = defaultdict(set)
        for row in read_table(folder, "triples"):
            self.graphs[row.doc_uri].add(tuple(row[1:]))
        for merge_ts in merges:
            for uri, response in latest_attempts(
                read_fetched_before("rdf_bodies", merge_ts), lambda row: row.uri
            ).items():
                if response.status in (404, 410):
                    self.graphs.pop(uri, None)
                elif triples := parse_response_triples(response):
                    self.graphs[uri] = triples
        self._objects = defaultdict(list)
        for uri, triples in self.graphs.items():
            for s, _, p, o, o_kind, _, _ in triples:
                self._objects[uri, s, p].append((o, o_kind))
        self._descriptions = {}
        for uri, _, header in sorted(
            read_table(folder, "link_headers"), key=lambda row: row.pos
        ):
            unquoted = re.sub(r'"(describedby)"|"[^"]*"', r"\1", header or "").replace(
                " ", ""
            )
            if unquoted.startswith("<") and "rel=describedby" in unquoted.partition(
                ">"
            )[2].split(";"):
                self._descriptions[uri] = header[
                    header.index("<") + 1 : header.index(">")
                ]
        responses = read_fetched_before("transform_results", before)
        self._responses = latest_attempts(
            responses, lambda row: (row.uri, row.transform_key)
        )
        self._exports = latest_attempts(
            read_fetched_before("export_documents", before), lambda row: row.uri
        )

    def objects(
        self, uri: str, subject: str, predicate: str, kind: str = "uri"
    ) -> list[str]:
        return [
            o for o, o_kind in self._objects[uri, subject, predicate] if o_kind == kind
        ]

    def is_indexable(self, uri: str) -> bool:
        return any(
            V.indexable in self.objects(uri, s, V.rdf_type)
            for s in (uri, uri + V.description_suffix)
        )

    def chain(self, uri: str) -> list[str]:
        chain = [uri]
        while (
            V.binary_description in self.objects(uri, uri, V.rdf_type)
            and V.system_segment not in uri
        ):
            uri = min(self.objects(uri, uri, V.has_parent), default=uri)
            if uri in chain:
                break
            chain.append(uri)
        return chain

    def children(self) -> dict[str, set[str]]:
        return {
            uri: {
                o
                for _, _, p, o, o_kind, _, _ in triples
                if (p, o_kind) == (V.contains, "uri")
            }
            for uri, triples in self.graphs.items()
        }

    def transform(self, uri: str) -> tuple[str | None, str | None]:
        """Return the URI that declares the resource's transform key, along with the key."""
        for source in (uri, self._descriptions.get(uri)):
            if self._objects[uri, source, V.has_transform]:
                return source, min(
                    self.objects(uri, source, V.has_transform, "literal"), default=None
                )
        return None, None

    def fields(self, uri: str) -> dict | None:
        response = self._responses.get(self.transform(uri))
        return (
            classify_body(response.body)[1]
            if response and response.status == 200
            else None
        )

    def export(self, uri: str) -> bytes | None:
        attempt = self._exports.get(uri)
        return attempt.content if attempt and attempt.status == 200 else None

    def update_at(self, sink: tuple, uri: str) -> tuple[str, object]:
        """Return the outcome of updating ``uri`` in a registered sink and the content the sink would receive."""
        if not self.is_indexable(uri):
            return (
                "skip_not_indexable" if self.graphs.get(uri) else "retrieval_failed"
            ), None
        content_getters = {
            "NAMEDFIELDS": self.fields,
            "RDF": self.graphs.get,
            "JCRXML_PERSISTENCE": self.export,
        }
        if (content := content_getters.get(sink.content_type, bool)(uri)) is None:
            return "retrieval_failed", None
        return (
            "rejected" if sink.writes_files and uri.endswith("/") else "update"
        ), content


class SequentialIndexer:
    """Reference indexer that models the seven built-in sinks as in-memory collections."""

    def __init__(self, folder: str):
        self.repository = RepositoryModel(folder)
        documents = read_table(folder, "search_docs")
        files = read_table(folder, "stored_files")
        self.search = {
            row.id: {entry["field"]: entry["vals"] for entry in row.fields}
            for row in documents
        }
        self.snapshots = {
            row.path: row.content for row in files if row.sink == "snapshots"
        }
        self.exports = {row.path: row.content for row in files if row.sink == "exports"}
        self.documents = {}
        self.history = {}
        self.recorder = set()
        self.triples = defaultdict(set)
        for row in read_table(folder, "store_triples"):
            self.triples[row.s].add(tuple(row))

    def take_messages(self, rows: list[tuple]) -> "SequentialIndexer":
        for uri, row in accepted_messages(rows):
            if row.event_type == V.node_removed:
                self._remove(uri, row.received_ts)
            else:
                self._cascade(uri, row.received_ts)
        return self

    def take_requests(self, rows: list[tuple]) -> "SequentialIndexer":
        children = self.repository.children()
        for _, base_uri, recursive, timestamp in sorted(rows):
            if base_uri is not None and is_valid_uri(base_uri):
                depths = bfs_depths(
                    children if recursive in (None, "true") else {}, base_uri
                )
                for uri in sorted(depths, key=lambda uri: (depths[uri], uri)):
                    self._cascade(uri, timestamp)
        return self

    def take_updates(self, uris: list[str], timestamp) -> "SequentialIndexer":
        for uri in uris:
            self._update(uri, timestamp)
        return self

    def stored_triples(self) -> Counter:
        return Counter(
            triple for triples in self.triples.values() for triple in triples
        )

    def inventory(self) -> Counter:
        sizes = {
            "search": {
                uri: sum(map(len, fields.values()))
                for uri, fields in self.search.items()
            },
            "documents": {
                uri: sum(map(len, fields.values()))
                for uri, fields in self.documents.items()
            },
            "triples": {
                subject: len(triples)
                for subject, triples in self.triples.items()
                if triples
            },
            "history": {
                name: len(text.encode()) for name, text in self.history.items()
            },
            "snapshots": {
                path: len(content) for path, content in self.snapshots.items()
            },
            "exports": {path: len(content) for path, content in self.exports.items()},
            "recorder": dict.fromkeys(self.recorder, 0),
        }
        return Counter(
            (sink, *entry)
            for sink, entries in sizes.items()
            for entry in entries.items()
        )

    def _cascade(self, uri: str, timestamp) -> None:
        for target_uri in reversed(self.repository.chain(uri)):
            if self.repository.is_indexable(target_uri):
                self._update(target_uri, timestamp)

    def _update(self, uri: str, timestamp) -> None:
        graph = self.repository.graphs[uri]
        fields = self.repository.fields(uri)
        history_text = None
        self.recorder.add(uri)
        self.triples[uri] = set()
        for triple in graph:
            self.triples[triple[0]].add(triple)
        if fields is not None:
            self.documents[uri], self.search[uri] = fields, {**fields, "id": [uri]}
            entries = ", ".join(
                f"{name}=[{', '.join(values)}]"
                for name, values in sorted(fields.items())
            )
            history_text = f"{{{entries}}}" if fields else ""
        lines = sorted({f"{ntriples_line(triple)}\n".encode() for triple in graph})
        self._write_files(
            uri, timestamp, history_text, b"".join(lines), self.repository.export(uri)
        )

    def _remove(self, uri: str, timestamp) -> None:
        self.recorder.add(uri)
        self.search.pop(uri, None)
        self.documents.pop(uri, None)
        for _, _, _, o, o_kind, _, _ in self.triples.pop(uri, ()):
            if o_kind == "uri" and o.startswith((uri + "/", uri + "#")):
                self.triples.pop(o, None)
        self._write_files(uri, timestamp, "", b"", b"")

    def _write_files(
        self,
        uri: str,
        timestamp,
        history_text: str | None,
        snapshot: bytes,
        export: bytes | None,
    ):
        if uri.endswith("/"):
            return
        self.snapshots[file_path(uri) + ".nt"] = snapshot
        if history_text is not None:
            self.history[f"{uri.rpartition('/')[2]}@{timestamp:%Y%m%d%H%M%S}"] = (
                history_text
            )
        if export is not None:
            self.exports.setdefault(file_path(uri) + ".jcr.xml", export)
