"""Regular expressions and escape handling for the RDF terms shared by N-Triples and Turtle.

The patterns follow the terminals of the W3C grammars (RDF 1.1 N-Triples and Turtle). They have no capturing
groups and use possessive quantifiers, so long literals cause neither backtracking nor stack overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

URI = "uri"
BLANK_NODE = "bnode"
LITERAL = "literal"

TRIPLE_COLUMNS = ("s", "s_kind", "p", "o", "o_kind", "o_datatype", "o_lang")
TRIPLE_SCHEMA = ", ".join(f"{name} string" for name in TRIPLE_COLUMNS)

# Non-ASCII letters that can start a name, and combining marks that can only continue one. XML uses the same ranges.
_LETTERS = (
    r"\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}-\x{200D}\x{2070}-\x{218F}"
    r"\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_COMBINING_MARKS = r"\xB7\x{300}-\x{36F}\x{203F}-\x{2040}"

# Java tests a long character class range by range, so a lookahead lets ASCII characters skip it.
NAME_LETTER = rf"\p{{Alpha}}|(?=\P{{ASCII}})[{_LETTERS}]"
NAME_CHARACTERS = rf"\w++|-|(?=\P{{ASCII}})[{_LETTERS}{_COMBINING_MARKS}]"

# A numeric escape must encode a valid character, so unpaired surrogates are rejected.
_SURROGATE = "[dD][89a-fA-F]"
_NUMERIC_ESCAPE = (
    rf"\\u(?!{_SURROGATE})\p{{XDigit}}{{4}}"
    r"|\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
    rf"|\\U(?!0000{_SURROGATE})00(?:0\p{{XDigit}}|10)\p{{XDigit}}{{4}}"
)
ESCAPE = rf"""\\[tbnrf"'\\]|{_NUMERIC_ESCAPE}"""

IRI_FORBIDDEN_CHARS = r'\x00-\x20<>"{}|^`\\'
IRI_TEXT = rf"(?:[^{IRI_FORBIDDEN_CHARS}]++|{_NUMERIC_ESCAPE})*+"
STRING_TEXT = rf'(?:[^"\\\n\r]++|{ESCAPE})*+'
LANGUAGE_TAG = "[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"

_PLAIN_TEXT_OR_ESCAPE = r"[^\\]++|(?:\\u.{4})++|\\U.{8}|\\."


def dotted_name_pattern(start_pattern: str, rest_pattern: str) -> str:
    """Build a regex for a name that may contain dots but can't end with one."""
    return rf"(?:{start_pattern})(?:\.*+(?:{rest_pattern}))*+"


def unescape(text: Column) -> Column:
    """Decode one level of escape sequences in text that matched one of the patterns above."""

    def decode_token(token: Column) -> Column:
        utf16 = F.unhex(F.replace(token, F.lit("\\u")))
        # The decoder strips one leading byte order mark, so prepend one to preserve an escaped U+FEFF.
        utf32 = F.unhex(F.replace(token, F.lit("\\U"), F.lit("0000FEFF")))
        return (
            F.when(~token.startswith("\\"), token)
            .when(token.startswith("\\u"), F.decode(utf16, "UTF-16BE"))
            .when(token.startswith("\\U"), F.decode(utf32, "UTF-32"))
            .otherwise(F.translate(F.right(token, F.lit(1)), "tbnrf", "\t\b\n\r\f"))
        )

    tokens = F.regexp_extract_all(text, F.lit(_PLAIN_TEXT_OR_ESCAPE), 0)
    return F.when(
        text.contains("\\"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def unquote(term: Column, delimiter_length: Column | int = 1) -> Column:
    """Strip ``delimiter_length`` quotes or angle brackets from each end of a term and unescape the rest."""
    return unescape(
        F.substr(
            term, F.lit(delimiter_length) + 1, F.length(term) - 2 * delimiter_length
        )
    )


def get_term_kind(term: Column) -> Column:
    """Return the kind of a serialized term, which must still have its quotes, brackets or '_:' prefix."""
    return (
        F.when(term.startswith('"'), LITERAL)
        .when(term.startswith("_"), BLANK_NODE)
        .otherwise(URI)
    )


def is_link(predicate: str) -> Column:
    """Check whether a triple has the given predicate and a URI object."""
    return (F.col("p") == predicate) & (F.col("o_kind") == URI)


def is_resource_subject() -> Column:
    """Check whether a triple's subject is the resource whose graph contains it."""
    return F.col("s") == F.col("doc_uri")
