"""Per-file license detection using only built-in DataFrame functions.

Passages are compared with templates by the cosine similarity of their sparse TF-IDF vectors. A file that declares no
license inherits one from the nearest ancestor directory that contains a license file.

IDF is computed over the templates rather than the corpus, so a license doesn't become harder to detect when many
files use it. Terms that appear in no template get the maximum IDF.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphwake.llm.frames import checkpoint_result, join_lookup, workspace
from graphwake.llm.license_templates import ADDED_CLAUSES, RIGHTS_RESERVED, TEMPLATES
from graphwake.operators.frames import with_columns_evaluated_once
from graphwake.operators.joins import skew_join
from graphwake.storage.scratch import Scratch

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_BLANK_LINE = r"\n[^\p{L}\p{N}]*\n"
# A sentence terminator followed by optional closing punctuation and whitespace (except in "v. 2.0"), or a full-width
# terminator.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)[^\p{L}\p{N}\s\h.!?]*+[\s\h]|[\u3002\uff01\uff1f]"
_TERM = r"[\p{L}\p{N}]++(?:(?<=\d)\.\d++)?"
_VERSION_TERM = r"^v?(\d\d?(?:\.\d*[1-9])?)(?:\.0)?$"
_TITLE_VERSION = r"(?i)licen[cs]e\W++version\W++(\d++(?:\.\d++)?)"
_NEGATIONS = ["neither", "never", "no", "nor", "not"]


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Add license, origin, similarity and license_path columns to ``files`` (repository, path, text).

    The passages of a file are all of its lines and paragraphs, regardless of position, the full text if it is a
    license file, and every sentence of any of these. A passage matches its most similar template if the cosine
    similarity is at least ``threshold``. The match with the highest evidence score (similarity times template norm)
    is selected for each file, so a license text outranks a preceding "All rights reserved". Ties go to the license
    whose name sorts last.

    Licenses quote each other, and cosine similarity can miss a single decisive word, so additional rules apply. A
    passage is rejected if it has a negation that the template lacks, or if both have version numbers and none
    overlap. A license file cannot match a license whose version differs from the one in its title, or match on an
    added clause alone. A bare "All rights reserved" neither overrides an inherited license nor is reported for an
    unknown license with a versioned title. Single-word passages are ignored outside license files.

    origin is 'header' for a file that declares its license, 'license_file' for a license file itself, and 'inherited'
    for a file covered by one; license_path is the file that declares the license. An unmatched license file is
    NOASSERTION and still overrides those in ancestor directories. If no license applies, all four columns are null.
    A file with null or empty text can only inherit a license; one with a null repository or path cannot inherit.
    Duplicate rows get identical results. Existing columns with the output names are replaced and all others are
    preserved. Empty input gives empty output.
    """
    repository, path, text = (
        F.col(name).cast("string") for name in ("repository", "path", "text")
    )
    title_version = _normalize_version(
        F.when(path.rlike(_LICENSE_FILE), F.regexp_extract(text, _TITLE_VERSION, 1))
    )
    id_cols = (
        repository.alias("repository"),
        path.alias("path"),
        F.xxhash64(text).alias("digest"),
    )
    file_key = F.struct(*id_cols, title_version.alias("title_version"))
    directory_key = F.when(
        repository.isNotNull() & path.isNotNull(),
        _directory_key(repository, _parent_directories(path)),
    )

    with workspace(files.sparkSession) as scratch:
        declared_df = checkpoint_result(
            _detect_declared_licenses(
                files.select(file_key.alias("key"), text.alias("text")),
                templates,
                threshold,
                scratch,
            )
        )
        inherited_df = checkpoint_result(
            _resolve_inherited_licenses(
                files.select(directory_key.alias("key")).dropna().distinct(),
                declared_df,
            )
        )

    joined_df, declared_col = join_lookup(files, file_key, declared_df)
    joined_df, inherited_col = join_lookup(joined_df, directory_key, inherited_df)
    declared_finding = F.col(declared_col)["finding"]
    is_rights_reserved_header = (declared_finding["license"] == RIGHTS_RESERVED) & (
        declared_finding["origin"] == "header"
    )
    finding = F.coalesce(
        F.when(~is_rights_reserved_header, declared_finding),
        F.col(inherited_col)["finding"],
        declared_finding,
    )
    output_cols = {
        name: finding[name]
        for name in ("license", "origin", "similarity", "license_path")
    }
    return joined_df.withColumns(output_cols).drop(declared_col, inherited_col)


def _detect_declared_licenses(
    texts_df: DataFrame,
    templates: Mapping[str, Sequence[str]],
    threshold: float,
    scratch: Scratch,
) -> DataFrame:
    """Return a finding for every license file, and for every other file with a matching passage."""
    template_pairs = [
        (name, template)
        for name, license_templates in templates.items()
        for template in license_templates
    ]
    vectors_df = scratch.store(
        _build_template_vectors(texts_df.sparkSession, template_pairs)
    )

    is_license_file = F.col("key.path").rlike(_LICENSE_FILE)
    blocks = F.array_append(
        F.split("text", _BLANK_LINE), F.when(is_license_file, F.col("text"))
    )
    passages_df = _filter_candidate_passages(
        texts_df.select("key", F.explode(blocks).alias("block")), vectors_df, threshold
    )
    passages_df = passages_df.filter(
        is_license_file | (F.size(F.array_distinct("terms")) > 1)
    )
    passages_df = scratch.store(
        passages_df.select(
            "key", "terms", F.md5(F.array_join("terms", " ")).alias("passage")
        )
    )
    added_clause_ids = [
        template_id
        for template_id, (_, template) in enumerate(template_pairs)
        if template in ADDED_CLAUSES
    ]

    # The same notice appears in many files, so deduplicate passages and score each only once.
    matches_df = _match_templates(
        passages_df.select("passage", "terms").distinct(),
        vectors_df,
        len(template_pairs),
    )
    matches_df = skew_join(
        passages_df,
        matches_df.filter(F.col("match.similarity") >= threshold),
        "passage",
    ).filter(_is_consistent_with_template())
    fallback_match = F.expr(
        f"named_struct('evidence', 0D, 'license', '{UNRECOGNIZED}', 'similarity', NULL)"
    )
    is_standalone = ~is_license_file.eqNullSafe(True) | ~F.col("template").isin(
        added_clause_ids
    )
    candidates_df = matches_df.select(
        "key", "match", is_standalone.alias("stands_alone")
    )
    candidates_df = candidates_df.union(
        texts_df.filter(is_license_file).select("key", fallback_match, F.lit(True))
    )
    has_base_license = F.bool_or(F.col("match.license").isin(*ADDED_CLAUSES.values()))
    best_match = F.when(has_base_license, F.max("match")).otherwise(
        F.max(F.when(F.col("stands_alone"), F.col("match")))
    )

    origin = F.when(is_license_file, "license_file").otherwise("header")
    finding = F.struct(
        "match.*", origin.alias("origin"), F.col("key.path").alias("license_path")
    )
    return (
        candidates_df.groupBy("key")
        .agg(best_match.alias("match"))
        .select("key", finding.alias("finding"))
    )


def _is_consistent_with_template() -> Column:
    """Check that a passage and its file's title agree with the matched template on negations and versions."""
    passage_marks = _marks(F.col("terms"))
    template_marks = F.col("marks")
    title_version = F.col("key.title_version")
    both_have_versions = (F.size(passage_marks["versions"]) > 0) & (
        F.size(template_marks["versions"]) > 0
    )
    license_version = _normalize_version(
        F.regexp_extract("match.license", r"-(\d+\.\d+)$", 1)
    )
    return (
        (
            F.size(
                F.array_except(passage_marks["negations"], template_marks["negations"])
            )
            == 0
        )
        & (
            ~both_have_versions
            | F.arrays_overlap(passage_marks["versions"], template_marks["versions"])
        )
        & F.coalesce(
            title_version == license_version,
            title_version.isNull() | (F.col("match.license") != RIGHTS_RESERVED),
        )
    )


def _marks(terms: Column) -> Column:
    versions = F.array_compact(F.transform(terms, _normalize_version))
    return F.struct(
        F.array_intersect(terms, F.lit(_NEGATIONS)).alias("negations"),
        versions.alias("versions"),
    )


def _normalize_version(term: Column) -> Column:
    """Return the canonical form of a version term such as 'v3' or '3.0', or null for any other term."""
    return F.nullif(F.regexp_extract(term, _VERSION_TERM, 1), F.lit(""))


def _split_passages(block: Column) -> Column:
    """Return the block, its lines, and the sentences of both, as a sentence may span lines or start at a line break."""
    segments = F.array_distinct(F.array_append(F.split(block, "\n"), block))
    return F.array_union(
        segments,
        F.flatten(
            F.transform(segments, lambda segment: F.split(segment, _SENTENCE_END))
        ),
    )


def _terms(text: Column) -> Column:
    """Tokenize text into lowercase words and numbers. A version such as 2.0 is a single term."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)


def _term_frequencies(df: DataFrame, *key: str) -> DataFrame:
    exploded_df = df.select(*key, F.explode("terms").alias("term"))
    return exploded_df.groupBy(*key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _max_idf(template_count: int) -> float:
    return 1 + math.log(1 + template_count)


def _build_template_vectors(
    spark: SparkSession, template_pairs: list[tuple[str, str]]
) -> DataFrame:
    """Return one row per template and term: template, license, marks, term, idf, weight (L2-normalized) and norm."""
    names, texts = (
        F.lit([pair[i] for pair in template_pairs]).cast("array<string>")
        for i in (0, 1)
    )
    template_id = F.col("id").cast("int")
    templates_df = spark.range(len(template_pairs), numPartitions=1).select(
        template_id.alias("template"),
        F.get(names, template_id).alias("license"),
        _terms(F.get(texts, template_id)).alias("terms"),
    )
    idf = _max_idf(len(template_pairs)) - F.log1p(
        F.count("*").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * F.col("idf")
    return (
        _term_frequencies(
            templates_df.withColumn("marks", _marks(F.col("terms"))),
            "template",
            "license",
            "marks",
        )
        .withColumn("idf", idf)
        .withColumn(
            "norm", F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
        )
        .select(
            "template",
            "license",
            "marks",
            "term",
            "idf",
            (weight / F.col("norm")).alias("weight"),
            "norm",
        )
    )


def _select_key_terms(vectors_df: DataFrame, threshold: float) -> list[str]:
    """Select key terms for prefix filtering: every matching passage contains at least one of them.

    A template's shortest terms, which tend to be common in any text, cannot reach the threshold on their own as long
    as their squared weights sum to less than the squared threshold. All its remaining terms are key terms.
    """
    cumulative_squares = F.sum(F.col("weight") ** 2).over(
        Window.partitionBy("template").orderBy(F.length("term"), "term")
    )
    return _collect_terms(
        vectors_df.withColumn("squares", cumulative_squares).filter(
            F.col("squares") >= threshold**2 - 1e-6
        )
    )


def _collect_terms(vectors_df: DataFrame) -> list[str]:
    return vectors_df.agg(F.collect_set("term")).first()[0]


def _filter_candidate_passages(
    blocks_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Split blocks into tokenized passages and keep those that could reach the threshold.

    A candidate needs a key term and few enough unknown (out-of-vocabulary) terms. The squared cosine similarity is at
    most the known terms' share of the passage's squared norm. The filter uses an upper bound on that share, assuming
    that each unknown term occurs once and that all known terms have the maximum IDF and equal frequency.
    """
    key_terms = _select_key_terms(vectors_df, threshold)
    known_terms = _collect_terms(vectors_df)

    def has_key_term(terms: Column) -> Column:
        return F.exists(terms, lambda term: term.isin(key_terms))

    # Splitting never breaks up a term, so blocks without a key term can be dropped beforehand.
    blocks_df = blocks_df.filter(has_key_term(_terms(F.col("block"))))
    passages_df = blocks_df.select(
        "key",
        F.explode(F.transform(_split_passages(F.col("block")), _terms)).alias("terms"),
    )
    candidates_df = passages_df.filter(has_key_term(F.col("terms")))
    candidates_df = with_columns_evaluated_once(
        candidates_df,
        is_known=F.transform(
            F.array_distinct("terms"), lambda term: term.isin(known_terms)
        ),
    )
    num_known, num_unknown = (
        F.size(F.array_remove("is_known", excluded)) for excluded in (False, True)
    )
    known_squares = (
        num_known
        * (1 + F.log(F.try_divide(F.size("terms") - num_unknown, num_known))) ** 2
    )
    return candidates_df.filter(
        known_squares * (1 - threshold**2) >= num_unknown * threshold**2 - 1e-6
    )


def _match_templates(
    passages_df: DataFrame, vectors_df: DataFrame, template_count: int
) -> DataFrame:
    """Return each passage's most similar template, with its marks and a match (evidence, license, similarity)."""
    # These tables are small enough to broadcast: they derive from the templates, an in-memory Python value.
    idf_df = F.broadcast(vectors_df.select("term", "idf").distinct())
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(_max_idf(template_count)))
    weighted_df = _term_frequencies(passages_df, "passage").join(idf_df, "term", "left")
    passage_norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("passage")))
    normalized_df = weighted_df.select(
        "passage", "term", (tf_idf / passage_norm).alias("value")
    )
    similarities_df = (
        normalized_df.join(F.broadcast(vectors_df), "term")
        .groupBy("passage", "template", "license", "norm")
        .agg(F.round(F.sum(F.col("value") * F.col("weight")), 9).alias("similarity"))
    )
    match = F.struct(
        F.round(F.col("similarity") * F.col("norm"), 6).alias("evidence"),
        "license",
        "similarity",
    )
    best_match = F.max(
        F.struct("similarity", "license", "template", match.alias("match"))
    ).alias("best")
    best_matches_df = (
        similarities_df.groupBy("passage")
        .agg(best_match)
        .select("passage", "best.template", "best.match")
    )
    return best_matches_df.join(
        F.broadcast(vectors_df.select("template", "marks").distinct()), "template"
    )


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path."""
    return F.array_remove(F.regexp_extract_all(path, F.lit("([^/]+)/"), 1), ".")


def _directory_key(repository: Column, directories: Column) -> Column:
    return F.struct(repository.alias("repository"), directories.alias("directories"))


def _resolve_inherited_licenses(
    directories_df: DataFrame, declared_df: DataFrame
) -> DataFrame:
    """For each directory, return the finding of the nearest license file in it or in an ancestor.

    Only directories, never individual files, are exploded into their few ancestors for the equi-join.
    """
    license_dir_key = _directory_key(
        F.col("key.repository"), _parent_directories(F.col("key.path"))
    )
    licensed_dirs = declared_df.filter("finding.origin = 'license_file'").groupBy(
        license_dir_key.alias("ancestor")
    )
    licensed_dirs = licensed_dirs.agg(
        F.max("finding").withField("origin", F.lit("inherited")).alias("finding")
    )
    ancestors_df = directories_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("key.directories")))
    )
    ancestor_key = _directory_key(
        F.col("key.repository"), F.slice("key.directories", 1, "depth")
    )
    ancestors_df = ancestors_df.withColumn("ancestor", ancestor_key)
    return (
        skew_join(ancestors_df, licensed_dirs, "ancestor")
        .groupBy("key")
        .agg(F.max_by("finding", "depth").alias("finding"))
    )
