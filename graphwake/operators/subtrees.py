"""Find the subjects and links in a triple store that are affected by removals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import URI
from graphwake.functions.uris import uri_prefixes
from graphwake.operators.joins import semi_join, skew_join
from graphwake.operators.sweeps import is_child_link


def find_subjects_under(triples: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each URI subject ``s`` at or below a ``uri`` in ``roots``, with its longest ``root`` and ``triple_count``.

    Subjects are exploded into their URI prefixes, so this is an equi-join rather than a nested loop join.
    """
    subjects = (
        triples.filter(F.col("s_kind") == URI)
        .groupBy("s")
        .agg(F.count("*").alias("triple_count"))
    )
    prefixes = semi_join(
        subjects.withColumn("uri", F.explode(uri_prefixes(F.col("s")))), roots, "uri"
    )
    longest_matches = prefixes.groupBy("s", "triple_count").agg(
        F.max(F.length("uri")).alias("length")
    )
    return longest_matches.select(
        "s", F.left("s", "length").alias("root"), "triple_count"
    )


def find_subjects_cleared_by(removed_uris: DataFrame, triples: DataFrame) -> DataFrame:
    """Return every ``subject`` that each removed ``uri`` would delete in isolation, with its ``triple_count``."""
    removed_triples = semi_join(
        triples, removed_uris.select(F.col("uri").alias("s")), "s"
    )
    subject_and_child = F.array_compact(
        F.array("s", F.when(is_child_link(), F.col("o")))
    )
    cleared = removed_triples.select(
        F.col("s").alias("uri"), F.explode(subject_and_child).alias("s")
    ).distinct()
    triple_counts = semi_join(triples, cleared, "s").distinct().groupBy("s").count()
    return cleared.join(triple_counts, "s", "left").select(
        "uri", F.col("s").alias("subject"), F.zeroifnull("count").alias("triple_count")
    )


def find_dangling_links(triples: DataFrame, removed_uris: DataFrame) -> DataFrame:
    """Return distinct links from remaining subjects to a removed ``uri``, with the columns of ``removed_uris``."""
    links = triples.filter(F.col("o_kind") == URI).select("s", "p", "o")
    links_to_removed = skew_join(
        links, removed_uris.withColumnRenamed("uri", "o"), "o"
    ).distinct()
    return skew_join(
        links_to_removed, removed_uris.select(F.col("uri").alias("s")), "s", "left_anti"
    )
