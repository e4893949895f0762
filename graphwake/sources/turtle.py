"""Full Turtle 1.1 parser, including arbitrarily nested blank nodes and lists, base IRIs, bare numbers and booleans.

The parser is non-recursive. A regex tokenizes each body into one row per token, and window functions do the rest:

1. A running sum over the brackets gives each token its ``level``, and the last opening bracket one level up is its
   ``parent``. Tokens with the same parent form a *container*, in which a nested one appears as its opening bracket.
2. Each container is therefore flat, so a regex over its token kinds can validate its grammar.
3. Within a container, the preceding tokens determine whether a term is a subject, a predicate or an object.

All windows are partitioned by body, so they share one shuffle. Any error causes the entire body to be rejected.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from graphwake.functions import rdf_terms as terms
from graphwake.functions.iris import resolve_iri
from graphwake.operators.frames import with_columns_evaluated_once, stacked
from graphwake.sources.n3 import BRACKETED, GAP, IRI, LABELLED_NODE, PREFIX
from graphwake.sources.ntriples import Parsed
from graphwake.storage.scratch import Scratch
from graphwake.vocabulary import Vocabulary

MEDIA_TYPES = ("text/turtle", "text/n3")


def _quoted_string_pattern(mark: str) -> str:
    long_string = (
        rf"{mark * 3}(?:{mark}{{0,2}}+(?:[^{mark}\\]++|{terms.ESCAPE}))*+{mark * 3}"
    )
    return rf"{long_string}|{mark}(?:[^{mark}\\\n\r]++|{terms.ESCAPE})*+{mark}"


_STRING = "(?>{}|{})".format(*map(_quoted_string_pattern, "\"'"))
_LITERAL = rf"{_STRING}(?:{GAP}@{terms.LANGUAGE_TAG}|{GAP}\^\^{GAP}{IRI})?+"
_NUMBER = r"[+-]?+(?:(?:\d++(?:\.\d*+)?+|\.\d++)[eE][+-]?+\d++|\d*+\.\d++|\d++)"
_DECLARATION = rf"@(?:prefix(?![a-zA-Z]){GAP}{PREFIX}|base){GAP}{BRACKETED}{GAP}\.|(?i:prefix{GAP}{PREFIX}|base){GAP}{BRACKETED}"
_TOKEN = rf"{IRI}|{_LITERAL}|{LABELLED_NODE}|{_NUMBER}|{_DECLARATION}|true|false|a|\[{GAP}\]|\({GAP}\)|[\[\]();,.]"

# Captures the next token. If no token matches, it consumes the rest of the body and captures nothing.
_NEXT_TOKEN = rf"\G{GAP}(?:({_TOKEN})|(?s:.++))"

# A token's kind is a single character, determined by the first pattern that matches the start of the token.
# Punctuation and 'a' are their own kinds.
_IRI, _TEXT, _BARE, _LABEL, _ANONYMOUS, _NIL, _NAMESPACE, _BASE, _UNREADABLE = (
    "itvl_npb?"
)
_TOKEN_KIND_PATTERNS = {
    _UNREADABLE: r"\z",
    _IRI: f"<|{PREFIX}",
    _TEXT: "[\"']",
    _LABEL: "_",
    _BARE: r"[-+\dtf]|\.\d",
    _NAMESPACE: "@?[pP]",
    _BASE: "@?[bB]",
    _ANONYMOUS: r"\[[^\]]*+\]",
    _NIL: r"\([^)]*+\)",
}

# The grammar, expressed over token kinds. Each container is prefixed with its opening bracket, except at the top level.
_SUBJECT = f"[{_IRI}{_LABEL}{_ANONYMOUS}{_NIL}(]"
_OBJECT = rf"(?:{_SUBJECT}|[{_TEXT}{_BARE}\[])"
_PREDICATE = f"[{_IRI}a]{_OBJECT}(?:,{_OBJECT})*+"
_PREDICATES = f"{_PREDICATE}(?:;(?:{_PREDICATE})?+)*+"
_STATEMENT = rf"[{_NAMESPACE}{_BASE}]|{_SUBJECT}{_PREDICATES}\.|\[(?:{_PREDICATES})?+\."
_CONTAINER = rf"\A(?: (?:{_STATEMENT})*+|\[ {_PREDICATES}\]|\( {_OBJECT}++\))\z"


def parse_bodies(bodies: DataFrame, vocabulary: Vocabulary, scratch: Scratch) -> Parsed:
    """Parse rows of ``source`` and ``body``. Rejects have ``source`` and ``reason``; null or empty bodies are skipped.

    Prefixes and bases apply from their declaration onward, and a relative IRI stays relative without a base. Unlabelled
    blank nodes are numbered '#1', '#2' and so on in order of appearance, with each list cell just before its item.
    """
    token_array = F.regexp_extract_all("body", F.lit(_NEXT_TOKEN), 1)
    bodies_with_id = bodies.select(
        "source", "body", F.monotonically_increasing_id().alias("body_id")
    )
    tokens = bodies_with_id.select(
        "source", "body_id", F.posexplode(token_array).alias("place", "token")
    )
    tokens = scratch.store(_decode_tokens(tokens, vocabulary))
    tokens = _with_triples(
        _with_terms(_with_parent_brackets(_resolve_iris(tokens)), vocabulary),
        vocabulary,
    )
    is_undeclared = (F.col("name").isNotNull() & F.col("iri").isNull()).alias(
        "is_undeclared"
    )
    structure_columns = ("source", "body_id", "place", "kind", "parent", "bracket")
    parsed = scratch.store(tokens.select(*structure_columns, is_undeclared, "triples"))
    invalid = scratch.store(_find_invalid_bodies(parsed))
    valid = parsed.dropna(subset="triples").join(
        invalid.select("body_id"), "body_id", "left_anti"
    )
    return Parsed(valid.select("source", F.inline("triples")), invalid.drop("body_id"))


def _is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def _token_window(*partition_columns: str) -> WindowSpec:
    return Window.partitionBy("body_id", *partition_columns).orderBy("place")


def _last_value_where(
    condition: Column, value: Column, *partition_columns: str
) -> Column:
    """Forward-fill ``value`` from the last token that meets ``condition``, per body and ``partition_columns``."""
    return F.last(F.when(condition, value), ignorenulls=True).over(
        _token_window(*partition_columns)
    )


def _decode_tokens(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Extract each token's ``kind``, decoded ``text`` and ``language``, and the ``prefix`` and ``name`` of any IRI."""
    token = F.col("token")
    string = F.col("string")
    iri = F.col("iri")
    kind = F.coalesce(
        *(
            F.when(token.rlike(rf"\A(?:{pattern})"), kind)
            for kind, pattern in _TOKEN_KIND_PATTERNS.items()
        ),
        token,
    )
    classified = with_columns_evaluated_once(
        tokens, kind=kind, string=F.regexp_extract(token, rf"\A{_STRING}", 0)
    )

    def extract_literal_suffix(pattern: str) -> Column:
        suffix = F.regexp_extract(
            F.substr(token, F.length(string) + 1), rf"\A{GAP}{pattern}", 1
        )
        return F.when(_is_kind(_TEXT), F.nullif(suffix, F.lit("")))

    declaration_pattern = rf"\A@?+(?i:prefix|base){GAP}({PREFIX})?+{GAP}({BRACKETED})"
    raw_iri = F.when(_is_kind(_IRI), token).when(
        _is_kind(_NAMESPACE, _BASE), F.regexp_extract(token, declaration_pattern, 2)
    )
    classified = with_columns_evaluated_once(
        classified, iri=raw_iri.otherwise(extract_literal_suffix(rf"\^\^{GAP}({IRI})"))
    )

    quote_length = F.when(string.rlike(r"""\A(?:"{3}|'{3})"""), 3).otherwise(1)
    text = F.when(_is_kind(_TEXT), terms.unquote(string, quote_length)).when(
        _is_kind(_LABEL), F.substr(token, F.lit(3))
    )
    bare_type = F.when(token.isin("true", "false"), "boolean").when(
        token.rlike("[eE]"), "double"
    )
    bare_type = bare_type.when(token.contains("."), "decimal").otherwise("integer")
    is_bracketed = iri.startswith("<")
    colon_pos = F.instr(iri, ":")
    name = F.when(is_bracketed, terms.unquote(iri)).otherwise(
        F.replace(F.substr(iri, colon_pos + 1), F.lit("\\"))
    )
    prefix = F.when(
        _is_kind(_NAMESPACE), F.regexp_extract(token, declaration_pattern, 1)
    ).when(~is_bracketed, F.left(iri, colon_pos))
    return classified.select(
        "source",
        "body_id",
        "place",
        "kind",
        text.when(_is_kind(_BARE), token).alias("text"),
        extract_literal_suffix(f"@({terms.LANGUAGE_TAG})").alias("language"),
        F.when(
            _is_kind(_BARE), F.concat(F.lit(vocabulary.datatype_namespace), bare_type)
        ).alias("bare_type"),
        prefix.alias("prefix"),
        name.alias("name"),
    )


def _resolve_iris(tokens: DataFrame) -> DataFrame:
    """Add each token's expanded or resolved ``iri``, which is null if its prefix is undeclared."""

    def append_resolved_base(bases: Column, declaration: Column) -> Column:
        previous = F.try_element_at(bases, F.lit(-1))["base"]
        return F.concat(
            bases,
            F.array(
                declaration.withField(
                    "base", resolve_iri(declaration["base"], previous)
                )
            ),
        )

    # A base IRI may itself be relative to the previous base.
    declarations = F.sort_array(
        F.collect_list(F.struct("place", F.col("name").alias("base")))
    )
    chain = F.aggregate(
        declarations,
        F.array().cast("array<struct<place: int, base: string>>"),
        append_resolved_base,
    )
    chains = (
        tokens.filter(_is_kind(_BASE))
        .groupBy("source", "body_id", "kind")
        .agg(chain.alias("chain"))
    )
    tokens = stacked(
        tokens.filter(~_is_kind(_BASE)),
        chains.select("source", "body_id", "kind", F.inline("chain")),
    )

    name = F.col("name")
    is_bracketed = F.col("prefix").isNull() | _is_kind(_NAMESPACE)
    with_base = tokens.withColumn(
        "base", _last_value_where(_is_kind(_BASE), F.col("base"))
    )
    resolved = with_base.withColumn(
        "iri", F.when(is_bracketed & name.isNotNull(), resolve_iri(name, F.col("base")))
    )
    expanded = F.concat(
        _last_value_where(_is_kind(_NAMESPACE), F.col("iri"), "prefix"), name
    )
    return resolved.withColumn(
        "iri", F.when(is_bracketed, F.col("iri")).otherwise(expanded)
    )


def _with_parent_brackets(tokens: DataFrame) -> DataFrame:
    """Add the position (``parent``) and type (``bracket``) of each token's enclosing bracket, null at the top level.

    A closing bracket belongs to the container that it closes.
    """
    level_delta = (
        F.when(_is_kind("[", "("), 1).when(_is_kind("]", ")"), -1).otherwise(0)
    )
    body_window = _token_window()
    with_level = tokens.withColumns(
        {
            "level": F.sum(level_delta).over(body_window) - level_delta,
            "before": F.lag("kind").over(body_window),
        }
    )
    is_first = F.col("before").isin("[", "(")
    parent_columns = {"parent": F.col("place") - 1, "bracket": F.col("before")}
    return with_level.withColumns(
        {
            name: _last_value_where(is_first, value, "level")
            for name, value in parent_columns.items()
        }
    )


def _term_struct(
    text: Column,
    kind: str,
    datatype: Column | None = None,
    language: Column | None = None,
) -> Column:
    parts = (F.lit(part).cast("string") for part in (text, kind, datatype, language))
    return F.struct(
        *(
            part.alias(name)
            for part, name in zip(parts, ("text", "kind", "datatype", "language"))
        )
    )


def _with_terms(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each token's RDF ``term`` and, for list items, the ``cell`` that holds it."""

    def build_blank_node(number: Column) -> Column:
        return _term_struct(F.concat(F.lit("#"), number), terms.BLANK_NODE)

    is_item = F.col("bracket").eqNullSafe("(") & ~_is_kind(")")
    node_count = F.col("begun")
    new_node_count = _is_kind("[", _ANONYMOUS).cast("int")
    term = (
        F.when(_is_kind(_IRI), _term_struct(F.col("iri"), terms.URI))
        .when(
            _is_kind(_TEXT, _BARE),
            _term_struct(
                F.col("text"),
                terms.LITERAL,
                F.coalesce("iri", "bare_type"),
                F.col("language"),
            ),
        )
        .when(_is_kind("a"), _term_struct(F.lit(vocabulary.rdf_type), terms.URI))
        .when(_is_kind(_NIL), _term_struct(F.lit(vocabulary.rdf_nil), terms.URI))
        .when(_is_kind(_LABEL), _term_struct(F.col("text"), terms.BLANK_NODE))
        .when(_is_kind("[", _ANONYMOUS), build_blank_node(node_count))
        .when(_is_kind("("), build_blank_node(node_count + 1))
    )
    with_count = tokens.withColumn(
        "begun", F.sum(is_item.cast("int") + new_node_count).over(_token_window())
    )
    return with_count.withColumns(
        {
            "term": term,
            "cell": F.when(is_item, build_blank_node(node_count - new_node_count)),
        }
    )


def _with_triples(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``triples`` that each token emits: one for an object, two for a list item."""

    def build_triple(subject: Column, predicate: Column, value: Column) -> Column:
        parts = (
            subject["text"],
            subject["kind"],
            predicate,
            *(value[name] for name in ("text", "kind", "datatype")),
        )
        return F.struct(
            *(
                part.alias(name)
                for part, name in zip([*parts, value["language"]], terms.TRIPLE_COLUMNS)
            )
        )

    term = F.col("term")
    cell = F.col("cell")
    container_window = _token_window("parent")
    is_top_level = F.col("parent").isNull()
    prev_kind, second_prev_kind = (
        F.lag("kind", offset, ".").over(container_window) for offset in (1, 2)
    )
    is_start, follows_start = (
        kind.isin(".", _NAMESPACE, _BASE) for kind in (prev_kind, second_prev_kind)
    )
    is_predicate = (prev_kind == ";") | F.when(
        is_top_level, follows_start & ~is_start
    ).otherwise(is_start)
    with_roles = tokens.withColumns({"starts": is_start, "is_predicate": is_predicate})

    # Inside square brackets, the subject is the blank node created by the opening bracket.
    enclosing_node = _term_struct(F.concat(F.lit("#"), "begun"), terms.BLANK_NODE)
    subject = _last_value_where(
        F.col("starts"), F.when(is_top_level, term).otherwise(enclosing_node), "parent"
    )
    predicate = _last_value_where(F.col("is_predicate"), term["text"], "parent")
    rest = F.coalesce(
        F.lead(cell).over(container_window),
        _term_struct(F.lit(vocabulary.rdf_nil), terms.URI),
    )
    with_context = with_roles.withColumns(
        {"subject": subject, "predicate": predicate, "rest": rest}
    )

    first_and_rest = (
        (vocabulary.rdf_first, term),
        (vocabulary.rdf_rest, F.col("rest")),
    )
    item_triples = F.array(
        *(
            build_triple(cell, F.lit(predicate), value)
            for predicate, value in first_and_rest
        )
    )
    object_triples = F.array(build_triple(F.col("subject"), F.col("predicate"), term))
    is_object = term.isNotNull() & ~F.col("starts") & ~F.col("is_predicate")
    return with_context.withColumn(
        "triples",
        F.when(cell.isNotNull(), item_triples).when(is_object, object_triples),
    )


def _find_invalid_bodies(tokens: DataFrame) -> DataFrame:
    """Return the ``body_id``, ``source`` and rejection ``reason`` of each body that fails to parse."""
    kinds = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "kind")))["kind"], ""
    )
    containers = tokens.groupBy("body_id", "source", "parent", "bracket").agg(
        F.concat(F.ifnull("bracket", F.lit("")), F.lit(" "), kinds)
        .rlike(_CONTAINER)
        .alias("is_valid"),
        F.bool_or("is_undeclared").alias("is_undeclared"),
    )
    reason = F.when(F.bool_and("is_valid"), "undeclared_prefix").otherwise("bad_syntax")
    return (
        containers.filter("is_undeclared OR NOT is_valid")
        .groupBy("body_id", "source")
        .agg(reason.alias("reason"))
    )
