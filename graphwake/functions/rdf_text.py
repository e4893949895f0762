"""Column expressions that serialize a triple as N-Triples, Turtle or RDF/XML from the seven triple columns."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphwake.functions import rdf_terms as terms

RDF_NAMESPACE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"

XML_HEADER = (
    f'<?xml version="1.0" encoding="UTF-8"?>\n<rdf:RDF xmlns:rdf="{RDF_NAMESPACE}">\n'
)
XML_SUBJECT_END = "  </rdf:Description>\n"
XML_FOOTER = "</rdf:RDF>\n"

# The escape character must be replaced first to avoid double-escaping the later replacements.
_STRING_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r", "\t": "\\t"}
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}

_XML_FORBIDDEN_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# Matches the longest suffix of a predicate that is a valid XML name and leaves a non-empty namespace.
_XML_LOCAL_NAME = rf"(?!\A)(?:{terms.NAME_LETTER}|_)(?:{terms.NAME_CHARACTERS}|\.)*+\z"

# Names reserved by the RDF/XML syntax, which can't be serialized as properties.
_XML_SYNTAX_NAMES = (
    "RDF",
    "Description",
    "ID",
    "about",
    "parseType",
    "resource",
    "nodeID",
    "datatype",
    "li",
)


def ntriples_line() -> Column:
    """Serialize a triple as one line with no trailing newline. URIs and blank node labels are written verbatim."""
    subject = _format_node("s", _format_iri, _identity)
    return _concat(
        subject,
        " ",
        _format_iri(F.col("p")),
        " ",
        _format_object(_format_iri, _identity),
        " .",
    )


def turtle_subject() -> Column:
    return _concat(_format_node("s", _turtle_iri, _sanitize_label), "\n")


def turtle_property() -> Column:
    return _concat(
        "    ",
        _turtle_iri(F.col("p")),
        " ",
        _format_object(_turtle_iri, _sanitize_label),
        " ;\n",
    )


def fits_rdf_xml() -> Column:
    """Check whether the predicate can be used as an element name and every character is valid in XML 1.0."""
    all_text = F.concat_ws("", "s", "p", "o", "o_datatype", "o_lang")
    is_reserved = F.col("p").isin([RDF_NAMESPACE + name for name in _XML_SYNTAX_NAMES])
    return (
        F.col("p").rlike(_XML_LOCAL_NAME)
        & ~is_reserved
        & ~all_text.rlike(_XML_FORBIDDEN_CHARS)
    )


def xml_subject() -> Column:
    return _concat("  <rdf:Description", _xml_node_attribute("s", "rdf:about"), ">\n")


def xml_property() -> Column:
    annotation = F.coalesce(
        _xml_attribute("xml:lang", F.col("o_lang")),
        _xml_attribute("rdf:datatype", F.col("o_datatype")),
        F.lit(""),
    )
    literal = _concat(
        annotation, ">", _escape(F.col("o"), _XML_ESCAPES), xml_end_tag(F.col("p"))
    )
    link = _concat(_xml_node_attribute("o", "rdf:resource"), "/>\n")
    return _concat(
        "    ",
        _xml_tag(F.col("p")),
        F.when(F.col("o_kind") == terms.LITERAL, literal).otherwise(link),
    )


def xml_element_type() -> Column:
    """Return the object of an rdf:type triple if it can be used as the subject's element name, otherwise null."""
    is_type_triple = (F.col("p") == f"{RDF_NAMESPACE}type") & (
        F.col("o_kind") == terms.URI
    )
    return F.when(
        is_type_triple
        & F.col("o").rlike(_XML_LOCAL_NAME)
        & ~F.col("o").startswith(RDF_NAMESPACE),
        F.col("o"),
    )


def xml_subject_attribute() -> Column:
    return _xml_node_attribute("s", "rdf:about")


def xml_start_tag(uri: Column, attributes: Column | str = "") -> Column:
    """Build the start tag line for an element named after a predicate or type."""
    return _concat(_xml_tag(uri), attributes, ">\n")


def xml_end_tag(uri: Column) -> Column:
    return _concat("</p:", F.regexp_extract(uri, _XML_LOCAL_NAME, 0), ">\n")


def _xml_tag(uri: Column) -> Column:
    local_name = F.regexp_extract(uri, _XML_LOCAL_NAME, 0)
    return _concat(
        "<p:",
        local_name,
        _xml_attribute("xmlns:p", F.left(uri, F.length(uri) - F.length(local_name))),
    )


def _concat(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part) for part in parts))


def _escape(text: Column, escapes: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        escapes.items(),
        text,
    )


def _identity(label: Column) -> Column:
    return label


def _sanitize_label(label: Column) -> Column:
    """Make a blank node label valid in every RDF syntax. Distinct labels remain distinct."""
    return F.when(label.rlike(r"\A[A-Za-z]\w*\z"), label).otherwise(
        _concat("_", F.hex(label))
    )


def _format_iri(uri: Column) -> Column:
    return _concat("<", uri, ">")


def _turtle_iri(uri: Column) -> Column:
    forbidden = f"[{terms.IRI_FORBIDDEN_CHARS}]"
    escaped_chars = F.transform(
        F.regexp_extract_all(uri, F.lit("(?s)."), 0),
        lambda char: F.when(
            char.rlike(forbidden), F.format_string("\\u%04X", F.ascii(char))
        ).otherwise(char),
    )
    return _format_iri(
        F.when(uri.rlike(forbidden), F.array_join(escaped_chars, "")).otherwise(uri)
    )


def _format_node(
    column: str, iri: Callable[[Column], Column], label: Callable[[Column], Column]
) -> Column:
    is_blank = F.col(f"{column}_kind") == terms.BLANK_NODE
    return F.when(is_blank, _concat("_:", label(F.col(column)))).otherwise(
        iri(F.col(column))
    )


def _format_object(
    iri: Callable[[Column], Column], label: Callable[[Column], Column]
) -> Column:
    annotation = F.coalesce(
        _concat("@", F.col("o_lang")),
        _concat("^^", iri(F.col("o_datatype"))),
        F.lit(""),
    )
    literal = _concat('"', _escape(F.col("o"), _STRING_ESCAPES), '"', annotation)
    return F.when(F.col("o_kind") == terms.LITERAL, literal).otherwise(
        _format_node("o", iri, label)
    )


def _xml_attribute(name: str, value: Column) -> Column:
    return _concat(f' {name}="', _escape(value, _XML_ESCAPES), '"')


def _xml_node_attribute(column: str, uri_attribute: str) -> Column:
    node_id_attribute = _xml_attribute("rdf:nodeID", _sanitize_label(F.col(column)))
    is_blank = F.col(f"{column}_kind") == terms.BLANK_NODE
    return F.when(is_blank, node_id_attribute).otherwise(
        _xml_attribute(uri_attribute, F.col(column))
    )
