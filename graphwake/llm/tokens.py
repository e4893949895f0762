"""Tokenize documents into bounded-length pieces of token ids using a ``tokenizers`` vocabulary."""

import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from graphwake.llm.arrays import (
    binary_array,
    run_offsets,
    run_indices,
    concat_ranges,
    run_sums,
)
from graphwake.llm.words import chunk_batches, chunk_slices

# Approximate bytes of text per table of distinct words, and per tokenizer call.
_TABLE_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 19

# A worker clears its word cache once the cached words and their ids exceed this size.
_KNOWN_BYTES = 48 << 20

# Delimits words that are tokenized in a single call. Any single-token word works; a rare one is fastest.
_SEPARATOR = "^"

_TRAILING_PUNCTUATION = ".,;:!?"

# The concatenated token ids of several texts, and the token count of each text.
_TokenIds = tuple[np.ndarray, np.ndarray]


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    uncased: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only sequences longer than ``max_length``.

    Returns one row per piece: the document id, piece (zero-based), start (token offset in the document), length, and
    ids packed as little-endian uint32. A null or empty text yields only the end id. Every row is treated as a document
    regardless of its id, including null, so duplicate rows produce duplicate pieces. Other columns are ignored.

    The tokenizer file is read on the driver and broadcast to the executors. Set ``by_word`` only if the tokenizer drops
    whitespace and never uses context across it; each distinct word is then tokenized once, which is several times
    faster. Set ``uncased`` only if, in addition, a word of ASCII letters reaches the tokenizer's model lowercased, split
    from its trailing punctuation and otherwise unchanged. "Word", "word" and "word," then share one tokenized stem.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_json, by_word, uncased)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _TABLE_BYTES):
            for rows, ids, counts in encoder.value.encoded(batch["text"]):
                ids = np.insert(ids, run_offsets(counts)[1:], end_id)
                counts = counts + 1
                piece_counts = -(-counts // max_length)
                doc_indices = run_indices(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    counts[doc_indices] - piece_indices * max_length, max_length
                )
                span_columns = {
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                }
                doc_ids = batch["id"][rows].take(doc_indices)
                yield pa.record_batch(
                    {"id": doc_ids, **span_columns, "ids": binary_array(ids, lengths)}
                )

    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return (
        texts.fillna({"text": ""})
        .mapInArrow(tokenize_batches, schema)
        .withColumnRenamed("id", id_column)
    )


class Encoder:
    """Wraps a tokenizer with the fast paths of ``token_pieces``. It is built lazily, once per Python worker."""

    def __init__(self, tokenizer_json: str, by_word: bool, uncased: bool):
        self._definition = tokenizer_json
        self._by_word = by_word
        self._uncased = uncased

    def encoded(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, concatenated token ids and per-row token counts for each chunk of texts."""
        if not self._by_word:
            yield from (
                (rows, *_ids(self._tokenizer, texts[rows].to_pylist()))
                for rows in chunk_slices(texts)
            )
            return
        word_indices, word_counts, distinct_words = _dictionary_encode_words(texts)
        ids, lengths = (
            self._ids_by_stem(distinct_words)
            if self._uncased
            else self._words.ids(distinct_words)
        )
        id_offsets = run_offsets(lengths)
        word_offsets = run_offsets(word_counts)
        for rows in chunk_slices(texts):
            indices = word_indices[word_offsets[rows.start] : word_offsets[rows.stop]]
            yield rows, ids[
                concat_ranges(id_offsets[indices], lengths[indices])
            ], run_sums(lengths[indices], word_counts[rows])

    def _ids_by_stem(self, words: pa.Array) -> _TokenIds:
        """Tokenize each word as an ASCII-letter stem, which needs only the model, and a suffix. Either may be empty."""
        trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_alpha = pc.ascii_is_alpha(trimmed)
        stems = pc.if_else(is_alpha, pc.ascii_lower(trimmed), "")
        suffixes = pc.if_else(
            is_alpha, pc.ascii_ltrim(words, string.ascii_letters), words
        )
        ids, lengths = _concat_ids([self._stems.ids(stems), self._words.ids(suffixes)])
        starts, lengths = (
            np.stack(np.split(values, 2), axis=1)
            for values in (run_offsets(lengths)[:-1], lengths)
        )
        return ids[concat_ranges(starts.ravel(), lengths.ravel())], lengths.sum(axis=1)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> "_KnownWords":
        return _KnownWords(self._tokenizer)

    @cached_property
    def _stems(self) -> "_KnownWords":
        stem_tokenizer = Tokenizer(self._tokenizer.model)
        stem_tokenizer.pre_tokenizer = WhitespaceSplit()
        return _KnownWords(stem_tokenizer)


class _KnownWords:
    """Per-worker cache of token ids by word, reused across tasks. Eviction only affects performance."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def ids(self, words: pa.Array) -> _TokenIds:
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        # Otherwise Arrow retains its hash table memory, several times the size of the words, in every worker.
        pa.default_memory_pool().release_unused()
        new_words = dict_encoded.dictionary[len(self._words) :]
        indices = dict_encoded.indices.to_numpy()[len(self._words) :]
        new_ids = (
            _tokenize_words(self._tokenizer, new_words[rows].to_pylist())
            for rows in chunk_slices(new_words, _BYTES_PER_CALL)
        )
        ids, lengths = _concat_ids([self._ids, *new_ids])
        self._words, self._ids = dict_encoded.dictionary, (ids, lengths)
        if self._words.nbytes + ids.nbytes + lengths.nbytes > _KNOWN_BYTES:
            self._forget()
        return (
            ids[concat_ranges(run_offsets(lengths)[indices], lengths[indices])],
            lengths[indices],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), _ids(self._tokenizer, [])


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's dictionary index, each text's word count, and the dictionary of distinct words."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    return (
        dict_encoded.indices.to_numpy(),
        words.value_lengths().to_numpy(),
        dict_encoded.dictionary,
    )


def _concat_ids(parts: list[_TokenIds]) -> _TokenIds:
    ids, lengths = zip(*parts)
    return np.concatenate(ids), np.concatenate(lengths)


def _tokenize_words(tokenizer: Tokenizer, words: list[str]) -> _TokenIds:
    """Tokenize the words in a single call, falling back to one call per word if the separator token is ambiguous."""
    separator_ids, _ = _ids(tokenizer, [_SEPARATOR])
    ids, _ = _ids(tokenizer, [f" {_SEPARATOR} ".join([*words, ""])])
    separator_positions = np.flatnonzero(np.isin(ids, separator_ids, kind="sort"))
    if len(separator_ids) != 1 or len(separator_positions) != len(words):
        return _ids(tokenizer, words)
    return (
        np.delete(ids, separator_positions),
        np.diff(separator_positions, prepend=-1) - 1,
    )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> _TokenIds:
    # Encode one text per call to keep the tokenizer on the task's single core. Only the batch API can skip offsets.
    id_lists = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
        map(len, id_lists), np.int64
    )
