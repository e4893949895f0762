"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but the
last preserve their input columns, including extra columns whose names collide with internal working columns; the last
reads only doc_id and text. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwake.llm import queries
from graphwake.llm.frames import unique_column_name
from graphwake.llm.mixing import sample_mixture
from graphwake.llm.near_duplicates import drop_near_duplicates
from graphwake.llm.packing import pack_pieces
from graphwake.llm.repeats import remove_repeats
from graphwake.llm.toxicity import drop_toxic
from graphwake.storage.scratch import Scratch


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is classified on its full text only, with null treated as empty. Retained rows are unchanged.
    """
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Texts with no words never match other documents. Rows with a null id are dropped, and identical rows are
    deduplicated.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word spans from the texts and update n_chars.

    Documents with every word removed are dropped. Those with none removed are unchanged, even if null or empty.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    cleaned_df = remove_repeats(nested_df, queries.REPEAT_WORDS)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    overrides = {"text": F.col("text"), "n_chars": n_chars}
    columns = (
        overrides.get(name, F.col("rest")[name]).alias(name) for name in docs.columns
    )
    return cleaned_df.filter("n_removed = 0 OR n_removed < n_words").select(*columns)


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero to two times to match the target word shares by domain, language and source.

    A null language or source forms its own group, and null text counts as zero words. Duplicate rows are sampled
    together.
    """
    epoch_col = unique_column_name(docs, "epoch")
    return sample_mixture(
        docs, queries.mixture_recipe(), queries.word_count(), epoch_column=epoch_col
    ).drop(epoch_col)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize and pack, returning doc_id, piece, start, length, ids, ids_crc32, sequence_id and offset per piece.

    A document sampled twice is packed twice. Null or empty text yields only the end token.
    """
    return pack_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_to_target_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping each result as Parquet until the next is written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        docs = current_scratch.store(stage(spark, docs, sf_dir))
        previous_scratch.release()
        previous_scratch = current_scratch
    return docs
