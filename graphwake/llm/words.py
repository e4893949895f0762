"""Vectorized extraction of words and n-grams from batches of texts, as byte offsets and 64-bit hashes."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphwake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    run_offsets,
    run_indices,
    concat_ranges,
    run_starts,
    run_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Alphabets: lookup tables marking which byte values belong to a word. All non-ASCII bytes count as letters, so use
# `normalize_texts` on texts with Unicode whitespace or punctuation.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))
PUNCTUATION = bytes(NON_SPACE[byte] and not ALPHANUMERIC[byte] for byte in range(256))

# ASCII replacements for non-ASCII whitespace, quotation marks and other non-word characters.
_UNICODE_REPLACEMENTS = {
    r"[^\P{Z} ]|[\x{85}\x{200B}]": " ",
    r"[\p{Pi}\p{Pf}\x{201A}\x{201E}]": '"',
    r"[^\x00-\x7F\pL\pN\pM]": "*",
}

# Process text in chunks small enough for the working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """An array of texts split into words. A null text has no words.

    ``starts`` and ``ends`` are byte offsets into ``data``, the UTF-8 bytes of the texts with a space after each.
    Text i has ``counts[i]`` words starting at word index ``firsts[i]``, and begins at byte ``text_starts[i]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, alphabet: bytes = NON_SPACE):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.text_starts = run_offsets(pc.binary_length(delimited).to_numpy())
        self.data = np.frombuffer(
            delimited.buffers()[2] or b"", np.uint8, self.text_starts[-1]
        )
        in_word = np.frombuffer(self.data.tobytes().translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        word_offsets = np.searchsorted(self.starts, self.text_starts)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return run_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(self._chunks(self.starts, lengths))

        long_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_indices] += run_sums(
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
            extra_chunk_counts,
        )
        return hashes + lengths.view(np.uint64)

    def stem_hashes(self, size: int) -> np.ndarray:
        """Return the hash of each word truncated to ``size`` bytes. ``size`` must be at most 8."""
        lengths = np.minimum(self.ends - self.starts, size)
        return mix64(self._chunks(self.starts, lengths)) + lengths.view(np.uint64)

    def _chunks(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes, capped at 8, from each offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return (
            np.ndarray(len(self.data), "<u8", padded, strides=(1,))[offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII characters other than letters, combining marks and digits."""
    for pattern, replacement in _UNICODE_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return pc.utf8_lower(texts)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position, truncated at the end of the array."""
    ngrams, current_length = hashes.copy(), 1
    while current_length < length:
        step = min(current_length, length - current_length)
        ngrams[:-step] = mix64(ngrams[:-step] * GOLDEN_GAMMA + ngrams[step:])
        current_length += step
    return ngrams


def chunk_slices(texts: pa.Array, size: int = _CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``size`` bytes each, without splitting any text."""
    starts = run_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 256)[:-1]
    boundaries = [0, *run_starts(starts // size)[1:].tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes in its ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], size):
            yield batch[rows]
