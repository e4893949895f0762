"""Resolve relative IRIs against a base IRI, following RFC 3986 section 5.2."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"

# Captures scheme, authority, path, query and fragment with their delimiters, so a group is empty only when absent.
_IRI_COMPONENTS = rf"(?s)\A({_SCHEME})?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+(#.*+)?+\z"


def is_absolute(iri: Column) -> Column:
    return iri.rlike(rf"\A{_SCHEME}")


def resolve_iri(reference: Column, base: Column) -> Column:
    """Resolve a reference against a base IRI. Return it unchanged if it has a scheme or the base is null."""
    scheme, base_authority, base_path, base_query, _ = _split_iri(base)
    _, authority, path, query, fragment = _split_iri(reference)
    is_bare_host = (base_authority != "") & (base_path == "")
    base_dir = F.when(is_bare_host, "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    merged_path = F.when((authority != "") | path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    same_document = F.concat(
        base_authority, base_path, _default_if_empty(query, base_query)
    )
    other_document = F.concat(
        _default_if_empty(authority, base_authority),
        remove_dot_segments(merged_path),
        query,
    )
    target = F.concat(
        scheme,
        F.when((authority == "") & (path == ""), same_document).otherwise(
            other_document
        ),
        fragment,
    )
    return F.when(base.isNull() | is_absolute(reference), reference).otherwise(target)


def remove_dot_segments(path: Column) -> Column:
    """Normalize a path by resolving its '.' and '..' segments. Excess '..' segments are dropped."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    padded_path = F.when(
        path.rlike(r"(?:\A|/)\.\.?\z"), F.concat(path, F.lit("/"))
    ).otherwise(path)
    segments = F.regexp_extract_all(
        F.regexp_replace(padded_path, r"\A(?:\.\.?/)++", ""), F.lit("/[^/]*+|[^/]++"), 0
    )
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), ""
    )


def _split_iri(iri: Column) -> list[Column]:
    return [F.regexp_extract(iri, _IRI_COMPONENTS, group) for group in range(1, 6)]


def _default_if_empty(value: Column, default: Column) -> Column:
    return F.when(value != "", value).otherwise(default)
