"""Classify toxicity by compression distance, comparing how well two zstandard dictionaries compress a text.

One dictionary is trained on toxic text and the other on non-toxic text. Each text is split into windows, and each
window is compressed with both. A window is flagged if the toxic dictionary saves at least a calibrated number of
bytes. The score is computed from the flagged and total window counts.

Toxic and non-toxic texts share most of their vocabulary. Which rare words end up in a dictionary is random, and that
noise would mask the few discriminative words. Each dictionary is therefore trained only on common words and words
that are discriminative for its class. Every word is encoded as a fixed-width code, so short and long words save the
same number of bytes. Longer words are followed by the code of their stem, so inflections and compounds that do not
appear in the training data are still recognized.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.arrays import (
    run_value_counts,
    list_array,
    mix64,
    run_offsets,
    run_indices,
    concat_ranges,
    run_starts,
    run_sums,
)
from graphwake.llm.frames import apply_text_udf, workspace
from graphwake.llm.training import (
    TrainingSample,
    sample_by_class,
    fit_logistic,
    sigmoid,
    filter_valid_examples,
)
from graphwake.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    normalize_texts,
    chunk_slices,
    ngram_hashes,
)

_CODE_BYTES = 48
_STEM_BYTES = 6
_DICTIONARY_BYTES = 1 << 19
_COMPRESSION_LEVEL = 3

# The zstandard trainer rejects very small inputs, so pad each class with samples that match no word.
_PLACEHOLDER_SAMPLES = [bytes(4 * _CODE_BYTES)] * 8

# Minimum document frequency, as a fraction of all texts, for a word to count as common.
_COMMON_SHARE = 0.1

# A word is discriminative for a class if its frequency ratio (lift) and log-likelihood ratio exceed these values.
_MIN_LIFT = 6
_MIN_EVIDENCE = 8

# Candidate thresholds for flagging a window, in bytes saved, and the cross-validation folds used to select one.
_THRESHOLDS = (6, 12, 18, 24, 30, 36, 54, 96)
_NUM_FOLDS = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    def savings(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the bytes saved on each window of terms by the toxic dictionary relative to the non-toxic one."""
        codes = memoryview(_encode_terms(hashes))
        windows = [
            codes[_CODE_BYTES * start : _CODE_BYTES * end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return _compressed_lengths(windows, self.ordinary) - _compressed_lengths(
            windows, self.toxic
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the threshold for flagging a window, and logistic coefficients for the window counts."""

    dictionaries: CompressionDictionaries
    window_terms: int
    threshold: int
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        terms = _Terms(texts)
        window_counts, starts, ends = _compute_windows(terms, self.window_terms)
        is_flagged = (
            self.dictionaries.savings(terms.hashes, starts, ends) >= self.threshold
        )
        return sigmoid(
            _build_features(
                run_sums(is_flagged.astype(np.int64), window_counts), window_counts
            )
            @ self.coefficients
        )


def train_toxicity(
    examples: DataFrame, window_terms: int = 32, sample_bytes: int = 24 << 20
) -> ToxicityModel:
    """Train a model on (text, label) examples, where 1 is toxic and 0 is non-toxic. Other labels are ignored.

    The dictionaries are trained on a sample of at most ``sample_bytes``. The threshold and score are calibrated on all
    examples, each compressed with dictionaries trained without that example or its near-duplicates. If one class has
    no examples, every text is assigned to the other; with no examples at all, every text is classified as non-toxic.
    """
    with workspace(examples.sparkSession) as scratch:
        examples = scratch.store(filter_valid_examples(examples))
        vocabulary = _Vocabulary(sample_by_class(examples, sample_bytes))
        # Otherwise Arrow retains the sample's memory for the lifetime of the application.
        pa.default_memory_pool().release_unused()
        by_fold = [
            vocabulary.dictionaries(without_fold=fold) for fold in range(_NUM_FOLDS)
        ]
        counts = apply_text_udf(
            partial(_held_out_counts, by_fold, window_terms), "text", "array<long>"
        )
        histogram = (
            examples.select("label", counts.alias("counts"))
            .select(
                "label",
                "counts",
                F.posexplode(F.slice("counts", 2, len(_THRESHOLDS))).alias(
                    "choice", "flagged"
                ),
            )
            .groupBy(
                "choice",
                "label",
                _quantize_count(F.col("flagged")),
                _quantize_count(F.col("counts")[0]),
            )
            .count()
            .collect()
        )

    fits = []
    for threshold_index in range(len(_THRESHOLDS)):
        # Add a low-weight empty, non-toxic example as a prior for when the data is uninformative.
        rows = [
            (0, 0, 0, 0.01),
            *sorted(row[1:] for row in histogram if row.choice == threshold_index),
        ]
        labels, flagged_counts, window_counts, weights = np.array(rows).T
        fits.append(
            fit_logistic(
                _build_features(flagged_counts, window_counts), labels, weights
            )
        )
    # Among thresholds with near-minimal loss, pick the median for the widest margin on both sides.
    candidates = [
        threshold_index
        for threshold_index, (_, loss) in enumerate(fits)
        if loss <= min(loss for _, loss in fits) + 1
    ]
    best_index = candidates[len(candidates) // 2]
    return ToxicityModel(
        vocabulary.dictionaries(),
        window_terms,
        _THRESHOLDS[best_index],
        fits[best_index][0],
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the probability, from 0 to 1, that each full text is toxic. No shuffle is required.

    The score depends only on the row's text, so duplicate rows get the same score. A null or empty text is scored as
    having zero windows. An existing ``score_column`` is replaced and all other columns are preserved. Empty input
    produces empty output.
    """
    return documents.withColumn(
        score_column, apply_text_udf(model.scores, text_column, "double")
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    limit: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``limit``, unchanged."""
    return documents.filter(apply_text_udf(model.scores, text_column, "double") < limit)


class _Terms:
    """Lowercased words of each text, with longer words followed by their stem. Attributes match ``TokenizedTexts``."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(normalize_texts(texts), ALPHANUMERIC)
        long_indices = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
        self.hashes = np.insert(
            words.hashes, long_indices + 1, words.stem_hashes(_STEM_BYTES)[long_indices]
        )
        self.counts = words.counts + np.bincount(
            words.owners[long_indices], minlength=len(texts)
        )
        self.firsts = run_offsets(self.counts)[:-1]


class _Vocabulary:
    """The distinct terms of each text in a sample. Only the first of each set of near-duplicates is used."""

    def __init__(self, sample: TrainingSample):
        text_indices, hashes, fingerprints = [], [], []
        for rows in chunk_slices(sample.texts):
            terms = _Terms(sample.texts[rows])
            local_indices, distinct_hashes, _ = run_value_counts(
                terms.hashes, terms.counts
            )
            text_indices.append((local_indices + rows.start).astype(np.int32))
            hashes.append(distinct_hashes)
            fingerprints.append(_near_duplicate_fingerprints(terms))
        dict_encoded = pa.chunked_array(hashes).dictionary_encode().combine_chunks()
        self._hashes = dict_encoded.dictionary.to_numpy()
        self._terms = dict_encoded.indices.to_numpy()
        self._owners = np.concatenate(text_indices)
        self._labels = sample.labels

        fingerprints = np.concatenate(fingerprints, axis=1)
        first_indices = np.intersect1d(
            *(
                np.unique(fingerprint, return_index=True)[1]
                for fingerprint in fingerprints
            )
        )
        self._is_first = np.isin(np.arange(len(sample.labels)), first_indices)
        self._folds = fingerprints[0] % _NUM_FOLDS

    def dictionaries(self, without_fold: int = _NUM_FOLDS) -> CompressionDictionaries:
        is_train = self._is_first & (self._folds != without_fold)
        class_masks = [
            (is_train & (self._labels == label))[self._owners] for label in (0, 1)
        ]
        counts = [
            np.bincount(self._terms[class_mask], minlength=len(self._hashes))
            for class_mask in class_masks
        ]
        is_common = counts[0] + counts[1] >= _COMMON_SHARE * is_train.sum()
        trained = []
        for class_mask, class_counts, other_counts in zip(
            class_masks, counts, reversed(counts)
        ):
            selected = np.flatnonzero(
                class_mask
                & (is_common | _is_discriminative(class_counts, other_counts))[
                    self._terms
                ]
            )
            hashes_by_text = np.split(
                self._hashes[self._terms[selected]],
                run_starts(self._owners[selected])[1:],
            )
            trained.append(
                _train_dictionary([_encode_terms(hashes) for hashes in hashes_by_text])
            )
        return CompressionDictionaries(*trained)


def _is_discriminative(
    class_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Which terms, given their counts in two classes, are beyond doubt far more frequent in the first."""
    prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    totals = np.maximum(class_counts + other_counts, 1)
    llr = class_counts * np.log(np.maximum(class_counts, 1) / totals / prior)
    llr += other_counts * np.log(np.maximum(other_counts, 1) / totals / (1 - prior))
    return (class_counts * (1 - prior) > _MIN_LIFT * other_counts * prior) & (
        llr > _MIN_EVIDENCE
    )


def _train_dictionary(texts: list[bytes]) -> bytes:
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        [*texts, *_PLACEHOLDER_SAMPLES],
        k=2 * _CODE_BYTES,
        d=8,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    )
    return dictionary.as_bytes()


def _compressed_lengths(windows: list[memoryview], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _held_out_counts(
    by_fold: list[CompressionDictionaries], window_terms: int, texts: pa.Array
) -> pa.Array:
    """Return each text's window count, followed by its out-of-fold flagged count at each candidate threshold."""
    terms = _Terms(texts)
    window_counts, starts, ends = _compute_windows(terms, window_terms)
    folds = np.repeat(
        _near_duplicate_fingerprints(terms)[0] % _NUM_FOLDS, window_counts
    )
    savings = np.zeros(len(starts), np.int64)
    for fold, dictionaries in enumerate(by_fold):
        savings[folds == fold] = dictionaries.savings(
            terms.hashes, starts[folds == fold], ends[folds == fold]
        )
    counts = [
        window_counts,
        *(
            run_sums((savings >= threshold).astype(np.int64), window_counts)
            for threshold in _THRESHOLDS
        ),
    ]
    return list_array(
        np.stack(counts, axis=1).ravel(), np.full(len(window_counts), len(counts))
    )


def _encode_terms(hashes: np.ndarray) -> bytes:
    codes = mix64(hashes[:, None] + np.arange(_CODE_BYTES // 8, dtype=np.uint64))
    return codes.astype("<u8", copy=False).tobytes()


def _compute_windows(
    terms: _Terms, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window count of each text, and the start and end term offsets of each window."""
    window_counts = -(-terms.counts // window_size)
    text_indices = run_indices(window_counts)
    starts = terms.firsts[text_indices] + window_size * concat_ranges(0, window_counts)
    return (
        window_counts,
        starts,
        np.minimum(starts + window_size, (terms.firsts + terms.counts)[text_indices]),
    )


def _near_duplicate_fingerprints(terms: _Terms) -> np.ndarray:
    """Return each text's minimum and maximum trigram hash. Near-duplicates almost always share at least one."""
    fingerprints = np.zeros((2, len(terms.counts)), np.uint64)
    has_trigrams = terms.counts >= 3
    fingerprints[:] = run_sums(terms.hashes, terms.counts)
    trigram_counts = terms.counts[has_trigrams] - 2
    trigram_hashes = ngram_hashes(terms.hashes, 3)[
        concat_ranges(terms.firsts[has_trigrams], trigram_counts)
    ]
    for fingerprint, reducer in zip(fingerprints, (np.minimum, np.maximum)):
        fingerprint[has_trigrams] = reducer.reduceat(
            trigram_hashes, np.cumsum(trigram_counts) - trigram_counts
        )
    return fingerprints


def _build_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            np.ones(len(window_counts)),
            np.log1p(flagged_counts),
            np.log1p(window_counts),
        ],
        axis=1,
    )


def _quantize_count(count: Column) -> Column:
    """Round a count on a log scale to within about 3%. This limits a grouping key to a few hundred distinct values."""
    return F.round(F.expm1(F.round(F.log1p(count) * 16) / 16))
