"""Column expressions for building, validating and parsing resource URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphwake.functions.times import format_utc_timestamp

# Matches a control, separator or reserved character, a second '#', or malformed percent-encoding.
_INVALID_URI_PATTERN = r'[\p{Cc}\p{Z}"<>\\^`{|}]|#[^#]*+#|%(?![0-9A-Fa-f]{2})'

_API_ROOT = "/rest/"

# The first 1-based position past the slashes of both 'http://' and 'https://'.
_HOST_SEARCH_START = 9


def resource_uri(base_url: Column, identifier: Column) -> Column:
    """Strip trailing slashes from the base URL and append the identifier. Return null if either is null."""
    return F.concat(F.rtrim(base_url, F.lit("/")), identifier)


def is_valid_uri(uri: Column) -> Column:
    """Check whether a URI is valid. Relative URIs, empty URIs and non-ASCII letters are allowed."""
    return ~uri.rlike(_INVALID_URI_PATTERN)


def get_repository_root(uri: Column) -> Column:
    """Return the prefix through the first '/rest/', else through the slash after the host, else the whole URI."""
    api_root_pos = F.instr(uri, _API_ROOT)
    host_end_pos = F.locate("/", uri, _HOST_SEARCH_START)
    return (
        F.when(api_root_pos > 1, F.left(uri, api_root_pos + (len(_API_ROOT) - 1)))
        .when(host_end_pos > 0, F.left(uri, host_end_pos))
        .otherwise(uri)
    )


def is_descendant_of(uri: Column, root: Column) -> Column:
    """Check whether ``uri`` starts with ``root`` followed by '/' or '#', so 'a/p10' isn't a descendant of 'a/p1'."""
    return uri.startswith(F.concat(root, F.lit("/"))) | uri.startswith(
        F.concat(root, F.lit("#"))
    )


def uri_prefixes(uri: Column) -> Column:
    """Return the URI and all of its ancestors, shortest first.

    Exploding this array turns a join on ``is_descendant_of`` into an equi-join.
    """
    normalized_uri = F.replace(uri, F.lit("#"), F.lit("/"))
    num_segments = F.size(F.split(normalized_uri, "/"))

    def get_prefix(depth: Column) -> Column:
        return F.left(
            uri,
            F.length(
                F.call_function("substring_index", normalized_uri, F.lit("/"), depth)
            ),
        )

    return F.transform(F.sequence(F.lit(1), num_segments), get_prefix)


def has_file_name(uri: Column) -> Column:
    """Check whether the URI has a last segment to use as a file name, i.e. it doesn't end with '/'."""
    return ~uri.endswith("/")


def file_path(uri: Column, extension: str = "") -> Column:
    """Build a resource's relative storage path from its host, port and path segments, each form-encoded.

    'http://h.example:80//a%20b' becomes 'h.example/80/a%2520b'. For a URI without '//', only the first
    character is stripped. The result is a key, not a safe file system path: it may contain '..'.
    """
    without_scheme = F.substr(uri, F.instr(uri, "//") + 2)
    authority = F.substring_index(without_scheme, "/", 1)
    segments = F.substr(without_scheme, F.length(authority) + 2)
    raw_path = F.concat(
        F.replace(authority, F.lit(":"), F.lit("/")), F.lit("/"), segments
    )
    without_blank_dirs = F.regexp_replace(raw_path, "(?<![^/]) */", "")
    encoded_path = F.replace(F.url_encode(without_blank_dirs), F.lit("%2F"), F.lit("/"))
    return F.concat(encoded_path, F.lit(extension))


def history_file_name(uri: Column, timestamp: Column) -> Column:
    """Build a file name of the form '<last URI segment>@<yyyyMMddHHmmss>'."""
    return F.concat(
        F.substring_index(uri, "/", -1), F.lit("@"), format_utc_timestamp(timestamp)
    )
