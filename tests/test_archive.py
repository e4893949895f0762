"""Test that complete files are written to their paths, exports are write-once, and their properties can be parsed."""

import hashlib

import pyarrow as pa
import pytest

from graphwake.indexer import Indexer
from graphwake.sources import exports
from graphwake.sources.tables import Tables
from tests.support import (
    timestamp_at,
    make_df,
    graph,
    messages,
    read_table,
    collect_rows,
    update,
)


def test_parse_files_extracts_values_and_reports_errors(spark, scratch):
    # Synthetic exports, most of them deliberately malformed.
    simple_xml = (
        '<node name="n"><property name="p"><value>\xe9</value></property></node>'
    )
    nested_xml = (
        '<x:node xmlns:x="urn:x" xmlns:name="urn:y" x:name="outer" name="second"><value>stray</value>'
        "<node><property><value/></property></node><Property><value>other case</value></Property>"
        '<x:property name="p"><value> a\r\n&#13;&lt;<![CDATA[&]]><!-- no --><b>c</b></value></x:property></x:node>'
    )
    files = {
        "empty": b"",
        "nested": nested_xml.encode(),
        "wide": f'<?xml version="1.0" encoding="UTF-16"?>{simple_xml}'.encode("utf-16"),
        "marked": simple_xml.encode("utf-8-sig"),
        "cut": simple_xml.encode()[:-3],
        "unmarked": "<node/>".encode("utf-16-le"),
        "latin": simple_xml.encode("latin-1"),
        "typed": f"<!DOCTYPE node>{simple_xml}".encode(),
    }
    values_df, errors_df = exports.parse_files(
        make_df(spark, [*files.items()], "path string, content binary"), scratch
    )
    assert set(collect_rows(values_df)) == {
        ("nested", 0, None, None, ""),
        ("nested", 1, "outer", "p", " a\n\r<&c"),
        ("wide", 0, "n", "p", "\xe9"),
        ("marked", 0, "n", "p", "\xe9"),
    }
    expected_errors = {
        "cut": "not_well_formed",
        "unmarked": "not_well_formed",
        "latin": "undecodable",
        "typed": "document_type",
    }
    assert dict(collect_rows(errors_df)) == expected_errors
