"""Non-vectorized reference implementations of both classifiers, using Python integers, sets and regexes."""

import math
import re
from collections import Counter
from itertools import batched, pairwise

import zstandard

from graphwake.llm.quality import QualityModel
from graphwake.llm.toxicity import ToxicityModel

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_UINT64_MODULUS = 1 << 64

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_PUNCTUATION = re.compile(rb"[^0-9a-z\x80-\xff\s]+")


def toxicity_score(model: ToxicityModel, text: str | None) -> float:
    clean_compressor, toxic_compressor = (
        zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        for dictionary in (model.dictionaries.ordinary, model.dictionaries.toxic)
    )
    terms = [
        term
        for word in _find_tokens(_WORD, text)
        for term in ([word, word[:6]] if len(word) > 6 else [word])
    ]
    windows = [
        b"".join(map(_term_fingerprint, window))
        for window in batched(terms, model.window_terms)
    ]
    savings = [
        len(clean_compressor.compress(window)) - len(toxic_compressor.compress(window))
        for window in windows
    ]
    num_flagged = sum(saving >= model.threshold for saving in savings)
    bias, flagged_coef, windows_coef = model.coefficients
    return _logistic(
        bias
        + flagged_coef * math.log1p(num_flagged)
        + windows_coef * math.log1p(len(windows))
    )


def ngrams(text: str | None) -> set[int]:
    words, punctuation = (
        [_hash(token) for token in _find_tokens(pattern, text)]
        for pattern in (_WORD, _PUNCTUATION)
    )
    repeat_flags = [
        _GOLDEN if previous == word else 1
        for previous, word in pairwise([None, *words])
    ]
    flag_bigrams = [_hash_pair(*pair) for pair in pairwise(repeat_flags)]
    pairs = [
        *pairwise(words),
        *pairwise(punctuation),
        *zip(flag_bigrams, flag_bigrams[2:]),
    ]
    return {
        value >> 42
        for value in [*words, *punctuation, *(_hash_pair(*pair) for pair in pairs)]
    }


def log_count_ratios(examples: list[tuple[str, int]]) -> dict[int, float]:
    """Return the smoothed good-to-bad log-count ratio of each n-gram found in at least five distinct examples."""
    bad_counts, good_counts = Counter(), Counter()
    for text, label in set(examples):
        (good_counts if label else bad_counts).update(ngrams(text))
    features = [
        ngram for ngram, count in (bad_counts + good_counts).items() if count >= 5
    ]
    bad_total, good_total = (
        sum(counts[ngram] + 1 for ngram in features)
        for counts in (bad_counts, good_counts)
    )
    return {
        ngram: math.log(
            (good_counts[ngram] + 1) / good_total * bad_total / (bad_counts[ngram] + 1)
        )
        for ngram in features
    }


def quality_score(
    model: QualityModel, ratios: dict[int, float], text: str | None
) -> float:
    weights = dict(
        zip(model.hyperplane.features.tolist(), model.hyperplane.weights.tolist())
    )
    features = ngrams(text) & ratios.keys()
    norm = math.hypot(*(ratios[ngram] for ngram in features)) or 1
    margin = (
        sum(ratios[ngram] * weights[ngram] for ngram in features) / norm
        + model.hyperplane.bias
    )
    return _logistic(model.offset + model.slope * margin)


def _find_tokens(pattern: re.Pattern, text: str | None) -> list[bytes]:
    return pattern.findall((text or "").lower().encode())


def _term_fingerprint(term: bytes) -> bytes:
    return b"".join(
        _mix_bits(_hash(term) + part).to_bytes(8, "little") for part in range(6)
    )


def _hash(token: bytes) -> int:
    chunks = (
        int.from_bytes(token[start : start + 8], "little") + start * _GOLDEN
        for start in range(0, len(token), 8)
    )
    return (sum(map(_mix_bits, chunks)) + len(token)) % _UINT64_MODULUS


def _hash_pair(left: int, right: int) -> int:
    return _mix_bits(left * _GOLDEN + right)


def _mix_bits(value: int) -> int:
    value %= _UINT64_MODULUS
    value = (value ^ value >> 30) * _FIRST % _UINT64_MODULUS
    value = (value ^ value >> 27) * _SECOND % _UINT64_MODULUS
    return value ^ value >> 31


def _logistic(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))
