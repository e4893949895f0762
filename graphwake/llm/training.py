"""Shared utilities for text classifiers: labeled examples, size-bounded sampling, and calibration."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphwake.operators.joins import skew_join

# Broadcast up to this many labels (16 bytes each) to avoid shuffling the texts.
_MAX_BROADCAST_LABELS = 1_000_000

# Per-row overhead counted against the sample's byte budget. This also bounds the number of sampled rows.
_ROW_BYTES = 256


def join_labels(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Join documents to their 0 or 1 labels to produce (text, label) training examples.

    Duplicate label rows count once. Null labels and labels with no matching document are dropped.
    """
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    labels_df = labels_df.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    labels_df = (
        F.broadcast(labels_df.distinct())
        if labels_df.count() <= _MAX_BROADCAST_LABELS
        else labels_df.distinct()
    )
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    return skew_join(texts_df, labels_df, "id").drop("id")


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Keep examples labeled 0 or 1, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return examples.select(
        text.alias("text"), F.col("label").cast("int").alias("label")
    ).filter("label IN (0, 1)")


class TrainingSample(NamedTuple):
    """Deduplicated, untruncated texts, their labels, and the sampling rate of each class."""

    texts: pa.Array
    labels: np.ndarray
    rates: np.ndarray


def sample_by_class(examples: DataFrame, sample_bytes: int) -> TrainingSample:
    """Sample at most half of ``sample_bytes`` from each class. The result is independent of partitioning."""
    class_budget = sample_bytes // 2
    sized_df = examples.withColumn(
        "bytes", F.octet_length("text").cast("long") + _ROW_BYTES
    ).filter(F.col("bytes") <= class_budget)
    bytes_by_label = dict(sized_df.groupBy("label").sum("bytes").collect())
    rates = [
        min(1.0, class_budget / bytes_by_label.get(label, class_budget))
        for label in (0, 1)
    ]

    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    sampled_df = (
        sized_df.withColumn("lot", uniform_hash)
        .filter(F.col("lot") < F.get(F.lit(rates), "label"))
        .distinct()
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("lot"))
    capped_df = sampled_df.withColumn("running", cumulative_bytes).filter(
        F.col("running") <= class_budget
    )
    sample = (
        capped_df.select("lot", "label", "text")
        .toArrow()
        .sort_by([("lot", "ascending"), ("label", "ascending")])
    )
    return TrainingSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), np.array(rates)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a weighted logistic regression on a few features and return its coefficients and loss.

    Uses Newton's method with light L2 regularization.
    """
    l2_penalty, signs = 0.1, 2.0 * labels - 1

    def loss(coefficients: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, -signs * (features @ coefficients))
            + l2_penalty * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * coefficients
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (coefficients - step / 4**exponent for exponent in range(4)), key=loss
        )
        if np.abs(step).max() < 1e-8:
            break
    return coefficients, loss(coefficients)
