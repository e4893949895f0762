"""A pure-Python recursive descent Turtle parser, used as a reference implementation in tests."""

import re
from itertools import count

from tests.rdf_model import MalformedRdfError, unescape
from tests.support import V

_TERMINALS = {
    "gap": r"[ \t\r\n]+|#[^\r\n]*",
    "iri": r'<(?:[^\x00-\x20<>"{}|^`\\]|\\[uU])*>',
    "long": r'''"""(?:"{0,2}(?:[^"\\]|\\.))*"""|\'\'\'(?:'{0,2}(?:[^'\\]|\\.))*\'\'\'''',
    "string": r""""(?:[^"\\\r\n]|\\.)*"|'(?:[^'\\\r\n]|\\.)*'""",
    "tag": "@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*",
    "blank": r"_:\w(?:[\w.-]*[\w-])?",
    "name": r"(?:[^\W\d_](?:[\w.-]*[\w-])?)?:(?:(?![.-])(?:\.*(?:[\w:-]|%[0-9A-Fa-f]{2}|\\[-_~.!$&'()*+,;=/?#@%]))+)?",
    "integer": "[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]*\.[0-9]+",
    "double": r"[+-]?(?:[0-9]+\.[0-9]*|\.?[0-9]+)[eE][+-]?[0-9]+",
    "boolean": "true|false",
    "mark": r"\^\^|[.;,a\[\]()]|(?i:prefix|base)",
}


def resolve(reference: str, base: str | None) -> str:
    """Resolve an IRI reference against a base IRI, following RFC 3986 section 5.2."""
    pattern = r"(?s)([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
    scheme, authority, path, query, fragment = re.fullmatch(pattern, reference).groups(
        ""
    )
    if scheme or base is None:
        return reference
    scheme, base_authority, base_path, base_query, _ = re.fullmatch(
        pattern, base
    ).groups("")
    if not authority and not path:
        return scheme + base_authority + base_path + (query or base_query) + fragment
    if not authority and not path.startswith("/"):
        path = (
            "/"
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1]
        ) + path
    segments = []
    while path:
        if match := re.match(r"\.\.?(/|\Z)", path):
            path = path[match.end() :]
        elif match := re.match(r"/\.(\.?)(/|\Z)", path):
            path = "/" + path[match.end() :]
            segments = segments[: -1 if match[1] else None]
        else:
            segments.append(re.match("/?[^/]*", path)[0])
            path = path[len(segments[-1]) :]
    return scheme + (authority or base_authority) + "".join(segments) + query + fragment


class TurtleParser:
    def __init__(self, text: str):
        self.tokens = _tokenize(text)[::-1]
        self.triples = set()
        self.prefixes = {}
        self.base = None
        self.numbers = count(1)
        while self.tokens:
            self.statement()

    def sees(self, *kinds: str) -> bool:
        return bool(self.tokens) and self.tokens[-1][0] in kinds

    def take(self, *kinds: str) -> str:
        if not self.sees(*kinds):
            raise MalformedRdfError(f"expected {kinds}")
        return self.tokens.pop()[1]

    def skips(self, kind: str) -> bool:
        return self.sees(kind) and bool(self.take(kind))

    def statement(self) -> None:
        if self.sees("prefix", "base"):
            return self.declaration(self.take("prefix", "base").lower())
        if self.sees("tag"):
            self.declaration(self.take("tag")[1:])
        else:
            has_property_list = self.sees("[") and self.tokens[-2:-1] != [("]", "]")]
            subject = self.node()
            if not (has_property_list and self.sees(".")):
                self.predicates(subject)
        self.take(".")

    def declaration(self, keyword: str) -> None:
        if keyword == "base":
            self.base = self.iri("iri")
        elif (
            keyword == "prefix"
            and (name := self.take("name")).index(":") == len(name) - 1
        ):
            self.prefixes[name[:-1]] = self.iri("iri")
        else:
            raise MalformedRdfError(keyword)

    def iri(self, *kinds: str) -> str:
        if (lexeme := self.take(*kinds)).startswith("<"):
            return resolve(unescape(lexeme[1:-1]), self.base)
        prefix, _, local_name = lexeme.partition(":")
        if prefix not in self.prefixes:
            raise MalformedRdfError(f"undeclared {prefix}")
        return self.prefixes[prefix] + local_name.replace("\\", "")

    def predicates(self, subject: tuple) -> None:
        predicate = V.rdf_type if self.skips("a") else self.iri("iri", "name")
        self.triples.add((*subject, predicate, *self.value()))
        while self.skips(","):
            self.triples.add((*subject, predicate, *self.value()))
        while self.skips(";"):
            if self.sees("a", "iri", "name"):
                self.predicates(subject)

    def node(self) -> tuple:
        if self.skips("("):
            return self.cells()
        if self.skips("["):
            node = f"#{next(self.numbers)}", "bnode"
            if not self.sees("]"):
                self.predicates(node)
            self.take("]")
            return node
        return (
            (self.take("blank")[2:], "bnode")
            if self.sees("blank")
            else (self.iri("iri", "name"), "uri")
        )

    def cells(self) -> tuple:
        if self.skips(")"):
            return V.rdf_nil, "uri"
        list_node = f"#{next(self.numbers)}", "bnode"
        self.triples.add((*list_node, V.rdf_first, *self.value()))
        self.triples.add((*list_node, V.rdf_rest, *self.cells(), None, None))
        return list_node

    def value(self) -> tuple:
        if self.sees("integer", "decimal", "double", "boolean"):
            kind, lexeme = self.tokens.pop()
            return lexeme, "literal", V.datatype_namespace + kind, None
        if not self.sees("string", "long"):
            return *self.node(), None, None
        content = unescape(
            self.take("long")[3:-3] if self.sees("long") else self.take("string")[1:-1]
        )
        if self.skips("^^"):
            return content, "literal", self.iri("iri", "name"), None
        return (
            content,
            "literal",
            None,
            self.take("tag")[1:] if self.sees("tag") else None,
        )


def read_nested_turtle(text: str) -> set[tuple] | None:
    """Parse a Turtle document and return its triples, or None if it is malformed."""
    try:
        return TurtleParser(text).triples
    except ValueError:
        return None


def _tokenize(text: str) -> list[tuple[str, str]]:
    """Split text into (kind, lexeme) tokens, using the longest match at each position."""
    patterns, tokens, pos = (
        {kind: re.compile(pattern) for kind, pattern in _TERMINALS.items()},
        [],
        0,
    )
    while pos < len(text):
        end, kind = max(
            (match.end(), kind)
            for kind, regex in patterns.items()
            if (match := regex.match(text, pos))
        )
        if kind != "gap":
            tokens.append(
                (text[pos:end].lower() if kind == "mark" else kind, text[pos:end])
            )
        pos = end
    return tokens
