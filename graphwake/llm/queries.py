"""Predefined jobs that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.llm import bit_slices
from graphwake.llm.alignment import alignment_report
from graphwake.llm.encoders import ByteLevelEncoder, SentencePieceEncoder
from graphwake.llm.exact_duplicates import duplicate_groups, build_temporary_index
from graphwake.llm.frames import checkpoint_result
from graphwake.llm.mixing import MixtureLevel, MixtureRecipe, sample_mixture
from graphwake.llm.near_duplicates import near_duplicate_classes
from graphwake.llm.packing import pack_pieces
from graphwake.llm.quality import score_quality, train_quality
from graphwake.llm.repeats import remove_repeats
from graphwake.llm.similar_vectors import SearchConfig, similar_vector_classes
from graphwake.llm.spelling import spelling_variants, word_occurrences
from graphwake.llm.token_links import Aligner
from graphwake.llm.tokens import token_pieces
from graphwake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from graphwake.llm.training import join_labels
from graphwake.llm.words import WORD_PATTERN

SEQUENCE_TOKENS = 4096
REPEAT_WORDS = 35

_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_ID = 1

# The two vocabularies used for tokenizer alignment.
_BYTE_LEVEL_FILE = "byte_bpe_50k.json"
_SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Sources in each curated domain. All other sources map to 'web'.
_CURATED_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "papers": ("src15", "src16", "src17", "src18", "src19"),
}
_DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "papers": 0.2}
_LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity: doc_id, held_out (excluded from training), score, predicted."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _is_held_out_for_toxicity())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality: doc_id, held_out (excluded from training), score, predicted."""
    is_held_out = _fold(3) == 1
    model = train_quality(_load_examples(spark, data_dir, "quality", is_held_out))
    return _select_predictions(
        score_quality(read_table(spark, data_dir, "documents"), model), is_held_out
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents: doc_id, class_id, kept."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and summarize each document: doc_id, n_words, n_removed, kept_sha256."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, one row per sample: doc_id, domain, lang, source, n_tokens (word count), epoch."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = documents.select(
        "doc_id",
        _domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return sample_mixture(
        checkpoint_result(doc_sizes), mixture_recipe(), F.col("n_tokens")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack_pieces(
        tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by quantized inner product for every 50th vector: query_id, rank, vec_id, score."""
    quantized = bit_slices.quantize(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    matches = bit_slices.top_k(
        bit_slices.build_index(quantized), quantized.filter(F.col("id") % 50 == 0), k=5
    )
    return matches.withColumnRenamed("id", "vec_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and cosine similarity >= 0.93: vec_id, n_links, component_id, kept."""
    return similar_vector_classes(
        read_table(spark, data_dir, "embeddings"),
        SearchConfig(0.93),
        scope_column="label",
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the documents' longer words to their canonical spellings: word, form, root, n, n_near, form_n."""
    return spelling_variants(word_occurrences(read_table(spark, data_dir, "documents")))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    report = alignment_report(
        read_table(spark, data_dir, "documents"),
        build_aligner(),
        kept_of_groups=hash_groups,
    )
    return report.withColumnRenamed("groups", "groups_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate texts, ignoring ASCII case: doc_id, keep_id, group_size, kept, text_sha256."""
    return duplicate_groups(
        build_temporary_index(read_table(spark, data_dir, "documents")),
        text_sha256=F.sha2("text", 256),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on an 80% split of the labels."""
    return train_toxicity(
        _load_examples(spark, data_dir, "toxic", _is_held_out_for_toxicity())
    )


def mixture_recipe() -> MixtureRecipe:
    """Return a recipe that splits the corpus word count by domain, language, then evenly by source (max 2 epochs)."""
    levels = (
        MixtureLevel(_domain(), _DOMAIN_WEIGHTS),
        MixtureLevel("lang", _LANGUAGE_WEIGHTS, other_weight=0.05),
        MixtureLevel("source"),
    )
    return MixtureRecipe(levels, max_epochs=2)


def word_count() -> Column:
    return F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with a CRC-32 of their ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    pieces = token_pieces(
        documents, path, _EOS_ID, SEQUENCE_TOKENS, by_word=True, uncased=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def build_aligner(tokenizer_dir: str | None = None) -> Aligner:
    """Build the byte-level to SentencePiece aligner. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_level = ByteLevelEncoder.from_file(os.path.join(directory, _BYTE_LEVEL_FILE))
    return Aligner(
        byte_level,
        SentencePieceEncoder.from_file(os.path.join(directory, _SENTENCE_PIECE_FILE)),
        by_word=True,
    )


def _domain() -> Column:
    curated_domains = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in _CURATED_SOURCES.items()
    )
    return F.coalesce(*curated_domains, F.lit("web"))


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_held_out_for_toxicity() -> Column:
    return _fold(5) == 0


def _load_examples(
    spark: SparkSession, data_dir: str, label_column: str, is_held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return join_labels(read_table(spark, data_dir, "documents"), labels, label_column)


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
