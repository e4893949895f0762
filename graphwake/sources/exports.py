"""Parse properties from XML exports.

An export looks like ``<node name="n"><property name="dc:title"><value>x</value></property></node>``, with nodes nested
to any depth. Elements and attributes are matched by local name.
"""

import codecs
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.storage.scratch import Scratch

_PARSED_SCHEMA = "path string, reason string, entries array<struct<node: string, property: string, value: string>>"
_ENTRIES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("node", "property", "value"), pa.string()))
)


class _DoctypeError(Exception):
    """Raised on any DOCTYPE declaration, to prevent unbounded entity expansion."""


def parse_files(files: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Parse rows of ``path`` and ``content``, returning the values and the ``path`` and ``reason`` of rejected files.

    Each value row has its ``path``, its ``pos`` in the file, its ``node`` and ``property`` names, and its text as
    ``value``. An empty file is a tombstone and appears in neither result. A rejected file yields no values.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            reasons, entries = zip(
                *(_try_parse(content.as_py()) for content in batch["content"])
            )
            columns = {
                "reason": pa.array(reasons, pa.string()),
                "entries": pa.array(entries, _ENTRIES_ARROW_TYPE),
            }
            yield pa.record_batch({"path": batch["path"], **columns})

    non_empty = files.filter(F.octet_length("content") > 0).select("path", "content")
    parsed = scratch.store(non_empty.mapInArrow(parse_batches, _PARSED_SCHEMA))
    values = parsed.select(
        "path", F.posexplode("entries").alias("pos", "entry")
    ).select("path", "pos", "entry.*")
    return values, parsed.dropna(subset="reason").select("path", "reason")


def _try_parse(content: bytes) -> tuple[str | None, list[tuple]]:
    encoding = (
        "utf-16"
        if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
        else "utf-8"
    )
    try:
        return None, _parse_entries(content.decode(encoding))
    except UnicodeDecodeError:
        return "undecodable", []
    except expat.ExpatError:
        return "not_well_formed", []
    except _DoctypeError:
        return "document_type", []


def _parse_entries(document: str) -> list[tuple[str | None, str | None, str]]:
    # Stacks of the open elements' local names and name attributes, and the text of each open value keyed by depth.
    tags, names, open_values, entries = [], [], {}, []

    def handle_start(tag: str, attributes: dict[str, str]) -> None:
        name_values = (
            value
            for key, value in attributes.items()
            if _local_name(key) == "name" and key != "xmlns:name"
        )
        tags.append(_local_name(tag))
        names.append(next(name_values, None))
        if tags[-3:] == ["node", "property", "value"]:
            entries.append((*names[-3:-1], open_values.setdefault(len(tags), [])))

    def handle_end(_tag: str) -> None:
        open_values.pop(len(tags), None)
        del tags[-1], names[-1]

    def handle_text(text: str) -> None:
        for chunks in open_values.values():
            chunks.append(text)

    def reject_doctype(*_declaration: object) -> None:
        raise _DoctypeError

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler, parser.StartDoctypeDeclHandler = (
        handle_text,
        reject_doctype,
    )
    # Expat would infer UTF-16 from NUL bytes. U+FFFE is equally illegal but doesn't affect encoding detection.
    parser.Parse(document.replace("\0", chr(0xFFFE)), True)
    return [(node, name, "".join(chunks)) for node, name, chunks in entries]


def _local_name(name: str) -> str:
    return name.rpartition(":")[2]
