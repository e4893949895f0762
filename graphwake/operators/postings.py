"""Evaluate searches against an inverted index. Each posting maps a ``field`` and ``value`` to a document ``id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import stacked
from graphwake.operators.joins import skew_join
from graphwake.operators.ordered import with_row_number
from graphwake.storage.scratch import Scratch

TERM_COLUMNS = ["value", "field"]
POSTING_COLUMNS = [*TERM_COLUMNS, "id"]

# Each lookup batch multiplies the total number of conditions checked by this factor.
_WAVE_GROWTH_FACTOR = 4

# Number of 64-bit words in a term set's Bloom filter signature. Each term sets one bit in every word.
_SIGNATURE_WORDS = 4


def build_postings(documents: DataFrame) -> DataFrame:
    entries = documents.select("id", F.inline("fields"))
    return entries.withColumn("value", F.explode(F.array_distinct("vals"))).select(
        POSTING_COLUMNS
    )


def matches(conditions: DataFrame, postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each ``search_name`` with the ``id`` of every document that meets all its ``field``/``value`` conditions.

    Candidates come from the postings of a search's most selective condition. They are then checked against its other
    conditions in batches of increasing size, most selective first. This avoids duplicating the postings of a common
    value for every search that includes it. A condition containing a null never matches.

    Candidates can far outnumber both postings and matches, so the join that generates them filters on Bloom filter
    signatures before any candidate is shuffled. Single-condition searches need no further lookups.
    """
    conditions = conditions.select("search_name", *TERM_COLUMNS).distinct()
    relevant_postings = skew_join(
        postings.select(POSTING_COLUMNS),
        conditions.select(TERM_COLUMNS).distinct(),
        TERM_COLUMNS,
        "left_semi",
    )
    relevant_postings = scratch.store(relevant_postings.distinct())
    condition_counts = skew_join(
        conditions,
        relevant_postings.groupBy(TERM_COLUMNS).agg(F.count("*").alias("documents")),
        TERM_COLUMNS,
        "left",
    )
    ranked = scratch.store(
        with_row_number(
            scratch.store(condition_counts),
            ["search_name"],
            ["documents", *TERM_COLUMNS],
            "rank",
            scratch,
        )
    )
    rarest_term = (F.min_by(name, "rank").alias(name) for name in TERM_COLUMNS)
    searches = ranked.groupBy("search_name").agg(
        *rarest_term, F.max("rank").alias("last_rank"), _term_signature("needed")
    )
    searches = scratch.store(searches)
    last_rank = searches.agg(F.zeroifnull(F.max("last_rank"))).first()[0]

    single_term_matches = skew_join(
        relevant_postings, searches.filter("last_rank = 0"), TERM_COLUMNS
    ).select("search_name", "id")
    candidates = _find_candidates(searches.filter("last_rank > 0"), relevant_postings)
    start = 1
    end = 2
    while start <= last_rank:
        batch = ranked.filter(F.col("rank").between(start, end - 1)).select(
            "search_name", *TERM_COLUMNS
        )
        lookups = skew_join(candidates, batch, "search_name", "left")
        lookup_results = lookups.join(
            relevant_postings.withColumn("is_held", F.lit(True)),
            POSTING_COLUMNS,
            "left",
        )
        unmet_counts = lookup_results.groupBy("search_name", "id").agg(
            (F.count("field") - F.count("is_held")).alias("unmet")
        )
        candidates = unmet_counts.filter("unmet = 0").drop("unmet")
        start = end
        end = end * _WAVE_GROWTH_FACTOR
    return stacked(single_term_matches, candidates)


def _find_candidates(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each search with the documents that contain its rarest term and, by signature, may contain the rest."""
    postings_with_signature = skew_join(
        postings, postings.groupBy("id").agg(_term_signature("offered")), "id"
    )
    pairs = skew_join(postings_with_signature, searches, TERM_COLUMNS)
    search_bits = F.col("needed")
    document_bits = F.col("offered")
    for word in range(_SIGNATURE_WORDS):
        pairs = pairs.filter(
            search_bits[word].bitwiseAND(document_bits[word]) == search_bits[word]
        )
    return pairs.select("search_name", "id")


def _term_signature(output_col: str) -> Column:
    """Aggregate terms into a Bloom filter signature, which includes every bit set by any subset of those terms."""
    bit_positions = (
        F.pmod(F.xxhash64(F.lit(word), *TERM_COLUMNS), F.lit(64)).cast("int")
        for word in range(_SIGNATURE_WORDS)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return F.array(*map(F.bit_or, bit_masks)).alias(output_col)
