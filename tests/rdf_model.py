"""Reference RDF parsers in plain Python, used as test oracles for the production readers and writers."""

import itertools
import re
from xml.etree import ElementTree

from tests.support import V

_TOKEN = re.compile(
    r"""(?P<gap>[ \t\r\n]+|\#[^\r\n]*)
    |<(?P<iri>(?:[^\x00-\x20<>"{}|^`\\]|\\[uU])*)>
    |\"\"\"(?P<long>(?:"{0,2}(?:[^"\\]|\\.))*)\"\"\"
    |"(?P<string>(?:[^"\\\r\n]|\\.)*)"
    |@(?P<tag>[a-zA-Z]+(?:-[a-zA-Z0-9]+)*)
    |_:(?P<blank>\w(?:[\w.-]*[\w-])?)
    |(?P<name>(?:[^\W\d_](?:[\w.-]*[\w-])?)?:
        (?:(?![.-])(?:\.*(?:[\w:-]|%[0-9A-Fa-f]{2}|\\[-_~.!$&'()*+,;=/?\#@%]))+)?)
    |(?P<mark>\^\^|[.;,a])""",
    re.VERBOSE,
)
_SIMPLE_ESCAPES = dict(zip("tbnrf\"'\\", "\t\b\n\r\f\"'\\"))
_RDF = "{http://www.w3.org/1999/02/22-rdf-syntax-ns#}"


class MalformedRdfError(ValueError):
    pass


def read_ntriples_line(line: str) -> tuple | None:
    """Parse an N-Triples line into a triple, or return None for a blank line or a comment."""
    tokens = _tokenize(line)
    if not tokens:
        return None
    token_kinds = " ".join(kind for kind, _ in tokens)
    if not re.fullmatch(
        r"(iri|blank) iri (iri|blank|string|string tag|string \^\^ iri) \.", token_kinds
    ):
        raise MalformedRdfError(line)
    return read_turtle(line).pop()


def read_ntriples(body: bytes) -> set[tuple]:
    """Parse an N-Triples document, skipping malformed lines."""
    triples = set()
    for line in re.split(b"[\r\n]", body):
        try:
            triples.add(read_ntriples_line(line.decode()))
        except ValueError:
            continue
    return triples - {None}


def read_turtle(body: str) -> set[tuple]:
    tokens = _tokenize(body)[::-1]
    prefixes = {}
    triples = set()

    def next_is(*kinds: str) -> bool:
        return bool(tokens) and tokens[-1][0] in kinds

    def consume(*kinds: str) -> str:
        if not next_is(*kinds):
            raise MalformedRdfError(f"expected {kinds}")
        return tokens.pop()[1]

    def parse_iri() -> str:
        if next_is("iri"):
            return unescape(consume("iri"))
        prefix, _, local_name = consume("name").partition(":")
        if prefix not in prefixes:
            raise MalformedRdfError(f"undeclared {prefix}")
        return prefixes[prefix] + local_name.replace("\\", "")

    def parse_node() -> tuple:
        return (consume("blank"), "bnode") if next_is("blank") else (parse_iri(), "uri")

    def parse_object() -> tuple:
        if not next_is("string", "long"):
            return *parse_node(), None, None
        content = unescape(consume("string", "long"))
        if next_is("^^") and consume("^^"):
            return content, "literal", parse_iri(), None
        return content, "literal", None, consume("tag") if next_is("tag") else None

    while tokens:
        if tokens[-1] == ("tag", "prefix"):
            consume("tag")
            prefix, _, local_name = consume("name").partition(":")
            if local_name:
                raise MalformedRdfError("a prefix ends at its colon")
            prefixes[prefix] = unescape(consume("iri"))
        else:
            subject, has_more_predicates = parse_node(), True
            while has_more_predicates:
                predicate = V.rdf_type if next_is("a") and consume("a") else parse_iri()
                triples.add((*subject, predicate, *parse_object()))
                while next_is(",") and consume(","):
                    triples.add((*subject, predicate, *parse_object()))
                has_more_predicates = False
                while next_is(";") and consume(";"):
                    has_more_predicates = not next_is(".")
        consume(".")
    return triples


def read_rdf_xml(content: bytes) -> set[tuple]:
    """Parse RDF/XML into triples, naming unlabelled blank nodes b0, b1, ... in document order."""
    triples, bnode_counter = set(), itertools.count()

    def get_node(element, attribute: str) -> tuple | None:
        for name, kind in ((attribute, "uri"), ("nodeID", "bnode")):
            if (value := element.get(_RDF + name)) is not None:
                return value, kind
        return None

    def tag_to_uri(tag: str) -> str:
        return tag[1:].replace("}", "")

    def parse_description(description) -> tuple:
        subject = get_node(description, "about") or (f"b{next(bnode_counter)}", "bnode")
        if description.tag != _RDF + "Description":
            triples.add(
                (
                    *subject,
                    tag_to_uri(_RDF + "type"),
                    tag_to_uri(description.tag),
                    "uri",
                    None,
                    None,
                )
            )
        for element in description:
            object_node = (
                parse_description(*element)
                if len(element)
                else get_node(element, "resource")
            )
            annotations = element.get(_RDF + "datatype"), element.get(
                "{http://www.w3.org/XML/1998/namespace}lang"
            )
            triples.add(
                (
                    *subject,
                    tag_to_uri(element.tag),
                    *(object_node or (element.text or "", "literal")),
                    *annotations,
                )
            )
        return subject

    for description in ElementTree.fromstring(content):
        parse_description(description)
    return triples


def _tokenize(text: str) -> list[tuple[str, str]]:
    tokens, pos = [], 0
    while pos < len(text):
        if (match := _TOKEN.match(text, pos)) is None:
            raise MalformedRdfError(text[pos : pos + 20])
        pos = match.end()
        kind = match.lastgroup
        content = match[match.lastgroup]
        if kind != "gap":
            tokens.append((content if kind == "mark" else kind, content))
    return tokens


def unescape(text: str) -> str:
    def decode_escape(match: re.Match) -> str:
        if len(match[1]) > 1 and int(match[1][1:], 16) <= 0x10FFFF:
            return chr(int(match[1][1:], 16))
        if match[1] not in _SIMPLE_ESCAPES:
            raise MalformedRdfError(match[0])
        return _SIMPLE_ESCAPES[match[1]]

    decoded = re.sub(r"\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)", decode_escape, text)
    return decoded.encode("utf-16-be", "surrogatepass").decode("utf-16-be")
