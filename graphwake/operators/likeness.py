"""Prediction of a resource's settings from similar resources.

Resources are assigned to peer groups at increasingly fine levels, for example by their types and then
also by the predicates they use. A prediction comes from the finest group with enough training rows,
backing off to coarser ones. Fitting takes one aggregation per level and is not iterative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators.joins import skew_join

TRAIN, TEST = "train", "test"


def assign_train_test_split(uri: Column) -> Column:
    """Hold out 3/16 of resources for testing, using a hash that is deterministic across runs and platforms."""
    return F.when(F.sha2(uri, 256).rlike("^[012]"), TEST).otherwise(TRAIN)


def build_peer_groups(triples: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Return each resource's ``uri`` with ``peers``, an array of its group ID at each level.

    ``features`` holds one expression over a triple per level, null where the triple has no such feature. Peers
    at a level have the same feature sets at that level and all earlier ones. Each set is reduced to the XOR
    of its members' hashes, so one number represents a graph of any size.
    """
    hashes = F.array(
        *(
            F.when(feature.isNotNull(), F.xxhash64(feature)).otherwise(0)
            for feature in features
        )
    )
    exploded = triples.select(
        F.col("doc_uri").alias("uri"), F.posexplode(hashes).alias("level", "trait")
    )
    set_hashes = [
        F.bit_xor(F.when(F.col("level") == level, F.col("trait")).otherwise(0))
        for level in range(len(features))
    ]
    group_ids = F.array(
        *(F.xxhash64(*set_hashes[: level + 1]) for level in range(len(features)))
    )
    # Keep the last level's zeros so that a resource without any features still gets a row.
    filtered = exploded.filter(
        (F.col("trait") != 0) | (F.col("level") == len(features) - 1)
    )
    return filtered.distinct().groupBy("uri").agg(group_ids.alias("peers"))


def with_majority_label(
    df: DataFrame, label_col: str, min_peers: Sequence[int]
) -> DataFrame:
    """Add the most frequent ``label_col`` value among each row's training peers as ``guess``, with a ``confidence``.

    A level is used only if its group has at least that level's ``min_peers`` training rows. Ties go to the
    smallest label. Both columns are null if there are no training rows at all.
    """
    train_df = df.filter(F.col("role") == TRAIN)
    majority_vote = F.struct(
        F.min(F.struct(-F.col("count"), label_col))[label_col].alias("guess"),
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
    )
    global_vote = train_df.groupBy(label_col).count().agg(majority_vote).first()[0]
    fallback = F.struct(
        F.lit(global_vote["guess"]).cast(df.schema[label_col].dataType).alias("guess"),
        F.lit(global_vote["confidence"]).cast("double").alias("confidence"),
    )
    predictions = df.withColumn("best", fallback)
    for level, min_count in enumerate(min_peers):
        group = F.col("peers")[level].alias("group")
        label_counts = train_df.groupBy(group, label_col).count().groupBy("group")
        group_votes = label_counts.agg(
            F.when(F.sum("count") >= min_count, majority_vote).alias("vote")
        )
        joined = skew_join(predictions.select("*", group), group_votes, "group", "left")
        predictions = joined.select(
            *df.columns, F.coalesce("vote", "best").alias("best")
        )
    return predictions.select(*df.columns, "best.*")


def with_smoothed_peer_rate(
    df: DataFrame, flag_col: str, prior_weights: Sequence[float]
) -> DataFrame:
    """Add ``score``, the smoothed fraction of each row's training peers for which ``flag_col`` is true.

    Each level's rate is shrunk towards the coarser level's, using that level's prior weight as a pseudo-count.
    A row's own flag is excluded (leave-one-out), so an incorrect flag can't leak into its own score.
    """
    is_training = F.col("role") == TRAIN
    train_df = df.filter(is_training)
    count_aggs = (F.count("*").alias("size"), F.count_if(flag_col).alias("flagged"))

    def smoothed_rate(
        size: Column, flagged: Column, prior: Column, weight: float
    ) -> Column:
        peer_count = size - is_training.cast("int")
        flagged_peer_count = flagged - (is_training & F.col(flag_col)).cast("int")
        return F.coalesce(
            (flagged_peer_count + weight * prior) / (peer_count + weight), prior
        ).alias("score")

    size, flagged = train_df.agg(*count_aggs).first()
    scored = df.select(
        "*", smoothed_rate(F.lit(size), F.lit(flagged), F.lit(0.5), weight=1)
    )
    for level, weight in enumerate(prior_weights):
        group = F.col("peers")[level].alias("group")
        joined = skew_join(
            scored.select("*", group),
            train_df.groupBy(group).agg(*count_aggs),
            "group",
            "left",
        )
        scored = joined.select(
            *df.columns,
            smoothed_rate(F.col("size"), F.col("flagged"), F.col("score"), weight)
        )
    return scored
