"""Serialize graphs as N-Triples, Turtle and RDF/XML.

A graph can be too large for a single value or task, so a file is never assembled in one place. It is
represented as text pieces, roughly one per triple, that form the file when sorted by ``section`` and ``slot``.

Each writer takes triples with extra columns that identify the output file, and returns those columns
with ``section``, ``slot`` and ``text``. Triples from ``resources.join_graphs_salted`` are deduplicated
within their salt buckets, so per-task memory doesn't grow with the table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions import rdf_text
from graphwake.functions.rdf_terms import BLANK_NODE, TRIPLE_COLUMNS
from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.operators.lots import SALT_COLUMNS, distinct_across_salts
from graphwake.operators.nesting import nested_subjects, node_name

# Sort keys for the sections of a file. Each subject gets its own section.
_HEAD, _BODY, _FOOT = "0", "1", "2"

# Suffix that makes a subject's closing section sort after the sections of its nested subjects.
_AFTER_NESTED = "\x02"

# Number of salt buckets for joining a subject's triples to its layout, since one container can dominate a graph.
_SUBJECT_BUCKETS = 1 << 14

_XML_FRAME = {_HEAD: rdf_text.XML_HEADER, _FOOT: rdf_text.XML_FOOTER}


class PieceSlot(IntEnum):
    """The type of a piece, which also determines its sort order within a section."""

    FRAME = 0
    OPENING = 1
    TRIPLE = 2
    CLOSING = 3


def ntriples_pieces(graphs: DataFrame) -> DataFrame:
    line = _build_piece(
        F.lit(_BODY), PieceSlot.TRIPLE, F.concat(rdf_text.ntriples_line(), F.lit("\n"))
    )
    return _map_to_pieces(graphs, line).distinct().drop(*SALT_COLUMNS)


def turtle_pieces(graphs: DataFrame) -> DataFrame:
    """Serialize as Turtle, writing each subject once followed by its predicates and objects. Also valid N3."""
    return _serialize_by_subject(
        graphs, rdf_text.turtle_subject(), rdf_text.turtle_property(), "    .\n"
    )


def rdf_xml_pieces(graphs: DataFrame) -> DataFrame:
    """Serialize as RDF/XML, one description element per subject. Every triple must pass ``rdf_text.fits_rdf_xml``."""
    return _serialize_by_subject(
        graphs,
        rdf_text.xml_subject(),
        rdf_text.xml_property(),
        rdf_text.XML_SUBJECT_END,
        _XML_FRAME,
    )


def nested_rdf_xml_pieces(graphs: DataFrame, levels: int = 4) -> DataFrame:
    """Serialize as abbreviated (nested) RDF/XML. Every triple must pass ``rdf_text.fits_rdf_xml``.

    A subject referenced by exactly one triple is nested inside that property, up to ``levels`` deep. Nested blank
    nodes need no label. Each element is named after its subject's lexicographically smallest standard ``rdf:type``.
    A triple implied by the nesting or the element name still produces a piece, with empty text.
    """
    file_cols = _file_columns(graphs)
    nested = nested_subjects(graphs.drop(*SALT_COLUMNS), file_cols, levels)
    type_candidates = graphs.select(
        *file_cols,
        node_name("s").alias("node"),
        rdf_text.xml_element_type().alias("type")
    )
    element_types = (
        type_candidates.dropna(subset="type")
        .groupBy(*file_cols, "node")
        .agg(F.min("type").alias("type"))
    )
    nested_objects = nested.select(
        *file_cols, F.col("node").alias("object"), F.lit(True).alias("encloses")
    )

    rows = _with_structure_rows(graphs, has_frame=True)
    salt = F.pmod(F.xxhash64("o"), _SUBJECT_BUCKETS)
    rows = rows.withColumns(
        {"node": node_name("s"), "share": salt, "object": node_name("o")}
    )
    subject_key = [*file_cols, "node"]
    subject_layout = skew_join(
        rows.select(*subject_key, "share").distinct(),
        nested.join(element_types, subject_key, "full"),
        subject_key,
    )
    rows = skew_join(
        skew_join(rows, subject_layout, [*subject_key, "share"], "left"),
        nested_objects,
        [*file_cols, "object"],
        "left",
    )

    def indent_line(text: Column, extra_spaces: int) -> Column:
        return F.concat(
            F.repeat(F.lit(" "), 4 * F.zeroifnull("depth") + extra_spaces), text
        )

    parent_property = F.col("holds")
    rdf_type = F.col("type")
    subject_attr = F.when(
        parent_property.isNotNull() & (F.col("s_kind") == BLANK_NODE), ""
    ).otherwise(rdf_text.xml_subject_attribute())
    start_tag = F.coalesce(
        rdf_text.xml_start_tag(rdf_type, subject_attr),
        F.concat(F.lit("<rdf:Description"), subject_attr, F.lit(">\n")),
    )
    end_tag = F.coalesce(rdf_text.xml_end_tag(rdf_type), F.lit("</rdf:Description>\n"))
    opening = F.concat_ws(
        "",
        indent_line(rdf_text.xml_start_tag(parent_property), 0),
        indent_line(start_tag, 2),
    )
    closing = F.concat_ws(
        "",
        indent_line(end_tag, 2),
        indent_line(rdf_text.xml_end_tag(parent_property), 0),
    )
    is_implied = F.col("encloses") | (rdf_text.xml_element_type() == rdf_type)
    statement = F.when(is_implied, "").otherwise(
        indent_line(rdf_text.xml_property(), 0)
    )

    section = F.concat_ws(" ", F.lit(_BODY), F.coalesce("trail", "node"))
    closing_section = F.concat(section, F.lit(_AFTER_NESTED))
    pieces = (
        F.when(
            F.col("p").isNotNull(),
            F.array(_build_piece(section, PieceSlot.TRIPLE, statement)),
        )
        .when(F.col("s").isNull(), _header_footer_pieces(_XML_FRAME))
        .otherwise(
            F.array(
                _build_piece(section, PieceSlot.OPENING, opening),
                _build_piece(closing_section, PieceSlot.CLOSING, closing),
            )
        )
    )
    return rows.select(*file_cols, F.inline(pieces))


def build_single_piece_files(files: DataFrame, text: Column) -> DataFrame:
    """Build one file per row, with ``text`` as its entire content."""
    return _map_to_pieces(files, _build_piece(F.lit(_HEAD), PieceSlot.FRAME, text))


def _serialize_by_subject(
    graphs: DataFrame,
    opening: Column,
    statement: Column,
    closing: str,
    header_footer: Mapping[str, str] | None = None,
) -> DataFrame:
    section = F.concat_ws(" ", F.lit(_BODY), "s_kind", "s")
    subject_pieces = F.array(
        _build_piece(section, PieceSlot.OPENING, opening),
        _build_piece(section, PieceSlot.CLOSING, F.lit(closing)),
    )
    pieces = F.when(
        F.col("p").isNotNull(),
        F.array(_build_piece(section, PieceSlot.TRIPLE, statement)),
    )
    pieces = pieces.when(F.col("s").isNotNull(), subject_pieces)
    if header_footer:
        pieces = pieces.otherwise(_header_footer_pieces(header_footer))
    return _with_structure_rows(graphs, bool(header_footer)).select(
        *_file_columns(graphs), F.inline(pieces)
    )


def _with_structure_rows(graphs: DataFrame, has_frame: bool) -> DataFrame:
    """Return distinct triples plus a null-``p`` row per subject and, if ``has_frame``, a null-``s`` row per file."""
    subject_cols = ("s", "s_kind")
    null_subject = F.struct(
        *(F.lit(None).cast("string").alias(name) for name in subject_cols)
    )
    subject_structs = F.array(
        F.struct(*subject_cols), *([null_subject] if has_frame else [])
    )
    structure_rows = distinct_across_salts(_explode_structs(graphs, subject_structs))
    return stacked(graphs.distinct().drop(*SALT_COLUMNS), structure_rows)


def _header_footer_pieces(header_footer: Mapping[str, str]) -> Column:
    return F.array(
        *(
            _build_piece(F.lit(section), PieceSlot.FRAME, F.lit(text))
            for section, text in header_footer.items()
        )
    )


def _build_piece(section: Column, slot: PieceSlot, text: Column) -> Column:
    return F.struct(
        section.alias("section"), F.lit(slot.value).alias("slot"), text.alias("text")
    )


def _map_to_pieces(df: DataFrame, piece: Column) -> DataFrame:
    return _explode_structs(df, F.array(piece))


def _explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode ``structs`` into one row each, keeping the file and salt columns."""
    return df.select(
        *(name for name in df.columns if name not in TRIPLE_COLUMNS), F.inline(structs)
    )


def _file_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (*TRIPLE_COLUMNS, *SALT_COLUMNS)]


@dataclass(frozen=True)
class RdfFormat:
    """An RDF serialization format. If it can't express every triple, ``fits`` selects those it can."""

    extension: str
    pieces: Callable[[DataFrame], DataFrame]
    fits: Callable[[], Column] | None = None
    empty_graph: str = ""


NTRIPLES = RdfFormat(".nt", ntriples_pieces)
TURTLE = RdfFormat(".ttl", turtle_pieces)
N3 = RdfFormat(".n3", turtle_pieces)
RDF_XML = RdfFormat(
    ".rdf.xml",
    rdf_xml_pieces,
    rdf_text.fits_rdf_xml,
    rdf_text.XML_HEADER + rdf_text.XML_FOOTER,
)
NESTED_RDF_XML = replace(RDF_XML, pieces=nested_rdf_xml_pieces)

RDF_FORMATS = {
    "ntriples": NTRIPLES,
    "turtle": TURTLE,
    "n3": N3,
    "rdf-xml": RDF_XML,
    "nested-rdf-xml": NESTED_RDF_XML,
}
