"""Text quality classifier: a linear SVM on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by the n-gram's log-count ratio
between the classes, the vector is L2-normalized, and a hinge-loss model is fitted by dual coordinate descent
(Hsieh et al., ICML 2008).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphwake.llm.arrays import GOLDEN_GAMMA, run_offsets, run_indices, run_starts
from graphwake.llm.frames import apply_text_udf
from graphwake.llm.training import (
    sample_by_class,
    fit_logistic,
    sigmoid,
    filter_valid_examples,
)
from graphwake.llm.words import (
    ALPHANUMERIC,
    PUNCTUATION,
    TokenizedTexts,
    normalize_texts,
    chunk_slices,
    ngram_hashes,
)

_FEATURE_BITS = 22
_FEATURES = 1 << _FEATURE_BITS

# The log-count ratio of a rarer n-gram would only leak the labels of the few texts that contain it.
_MIN_DOC_FREQUENCY = 5

_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 40
_TOLERANCE = 0.05


@dataclass(frozen=True)
class Hyperplane:
    """Linear model parameters: the selected n-gram features, their log-count ratios and weights, and the bias."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _places(self) -> np.ndarray:
        return _build_feature_index(self.features)

    def margins(self, ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        indices = self._places[ngrams]
        text_indices = run_indices(sizes)[indices >= 0]
        indices = indices[indices >= 0]
        dot_products = np.bincount(
            text_indices, self.ratios[indices] * self.weights[indices], len(sizes)
        )
        norms = np.sqrt(
            np.bincount(text_indices, self.ratios[indices] ** 2, len(sizes))
        )
        return dot_products / np.maximum(norms, 1e-9) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """The fitted hyperplane, and the calibration offset and slope that convert a margin to log odds."""

    hyperplane: Hyperplane
    offset: float
    slope: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.offset
            + self.slope * self.hyperplane.margins(*extract_ngram_sets(texts))
        )


def train_quality(
    examples: DataFrame, cost: float = 1.0, sample_bytes: int = 24 << 20
) -> QualityModel:
    """Train on a sample of at most ``sample_bytes`` of the examples (text, label), where 1 is good and 0 is bad.

    Other labels are ignored. Scores are calibrated on out-of-fold margins, with each class reweighted to its original
    proportion. If one class has no examples, the model always predicts the other. With no examples at all, every
    score is 0.5.
    """
    sample = sample_by_class(filter_valid_examples(examples), sample_bytes)
    ngram_sets = []
    for chunk in chunk_slices(sample.texts):
        ngrams, sizes = extract_ngram_sets(sample.texts[chunk])
        ngram_sets += np.split(ngrams, run_offsets(sizes)[1:])[:-1]

    folds = np.arange(len(ngram_sets)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(ngram_sets))
    for fold in np.unique(folds):
        train_indices = np.flatnonzero(folds != fold)
        hyperplane = _fit_hyperplane(
            [ngram_sets[i] for i in train_indices], sample.labels[train_indices], cost
        )
        held_out = ngram_sets[fold::_CALIBRATION_FOLDS]
        margins[folds == fold] = hyperplane.margins(
            np.concatenate(held_out),
            np.array([len(ngram_set) for ngram_set in held_out]),
        )
    design_matrix = np.stack([np.ones(len(ngram_sets)), margins], axis=1)
    (offset, slope), _ = fit_logistic(
        design_matrix, sample.labels, sample.rates.min() / sample.rates[sample.labels]
    )
    return QualityModel(_fit_hyperplane(ngram_sets, sample.labels, cost), offset, slope)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add the probability that each full text is of good quality. Requires no shuffle.

    The score depends only on the text, so duplicate rows score the same. A null or empty text has no n-grams and is
    scored from the bias alone. An existing ``score_column`` is overwritten and all other columns are preserved.
    Empty input yields no rows.
    """
    return documents.withColumn(
        score_column, apply_text_udf(model.scores, text_column, "double")
    )


def extract_ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text as one flat array, along with the count per text.

    Features are word and punctuation unigrams and bigrams, plus 4-grams of repeat flags. A flag records only whether
    a word equals the previous one, so repetition is detected even for out-of-vocabulary words.
    """
    normalized = normalize_texts(texts)
    words = TokenizedTexts(normalized, ALPHANUMERIC)
    punctuation = TokenizedTexts(normalized, PUNCTUATION)
    repeat_flags = np.full(len(words.hashes), GOLDEN_GAMMA)
    repeat_flags[run_starts(words.owners, words.hashes)] = 1

    packed_keys = []
    for tokens, hashes, ngram_sizes in (
        (words, words.hashes, (1, 2)),
        (punctuation, punctuation.hashes, (1, 2)),
        (words, repeat_flags, (4,)),
    ):
        for n in ngram_sizes:
            valid_starts = np.flatnonzero(
                tokens.owners[n - 1 :] == tokens.owners[: max(len(hashes) - n + 1, 0)]
            )
            ngrams = (
                ngram_hashes(hashes, n)[valid_starts] >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            packed_keys.append(tokens.owners[valid_starts] << _FEATURE_BITS | ngrams)
    packed_keys = np.sort(np.concatenate(packed_keys))
    packed_keys = packed_keys[run_starts(packed_keys)]
    return (packed_keys & (_FEATURES - 1)).astype(np.int32), np.bincount(
        packed_keys >> _FEATURE_BITS, minlength=len(texts)
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each row is a sparse vector given as (indices, values). Each step solves exactly for one row's dual variable.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    signs = signs.tolist()
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = signs[i] * (float(weights.take(indices) @ values) + bias) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[indices] += delta * signs[i] * values
                bias += delta * signs[i]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _fit_hyperplane(
    ngram_sets: list[np.ndarray], labels: np.ndarray, cost: float
) -> Hyperplane:
    """Fit the SVM to the n-gram sets of labeled texts."""
    counts = np.zeros((2, _FEATURES), np.int32)
    for ngrams, label in zip(ngram_sets, labels):
        counts[label, ngrams] += 1
    features = np.flatnonzero(counts[0] + counts[1] >= _MIN_DOC_FREQUENCY).astype(
        np.int32
    )
    smoothed = counts[:, features] + 1.0
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.log(likelihoods[1] / likelihoods[0]).astype(np.float32)

    feature_index = _build_feature_index(features)
    rows = []
    for ngrams in ngram_sets:
        indices = feature_index[ngrams]
        indices = indices[indices >= 0]
        rows.append(
            (indices, ratios[indices] / max(np.linalg.norm(ratios[indices]), 1e-9))
        )
    weights, bias = dual_coordinate_descent(rows, 2 * labels - 1, len(features), cost)
    return Hyperplane(features, ratios, weights.astype(np.float32), bias)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup array from each n-gram hash to its index in ``features``, or -1 if absent."""
    feature_index = np.full(_FEATURES, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index
