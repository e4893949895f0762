"""Align the tokens that two tokenizers produce for the same texts, using sparse incidence matrices.

Let A and B be the token-to-byte incidence matrices. Then ``A @ B.T`` has an entry for every pair of overlapping tokens.
A group ends at each byte offset where both tokenizers have a token boundary, and the same product over the
token-to-group incidence matrices links all tokens in the same group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import StrEnum
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphwake.llm.arrays import (
    binary_array,
    list_array,
    run_offsets,
    run_indices,
    run_sums,
)
from graphwake.llm.encoders import Encoder
from graphwake.llm.sparse import Csr
from graphwake.llm.words import chunk_slices

# Maximum number of words per tokenizer call.
_WORDS_PER_CALL = 128

# UTF-8 lead bytes of all two-byte and three-byte whitespace characters.
_SPACE_LEAD_OF_TWO = 0xC2
_SPACE_LEADS_OF_THREE = (0xE1, 0xE2, 0xE3)


class LinkMode(StrEnum):
    """Strategy for linking tokens across the two tokenizers."""

    OVERLAP = "overlap"
    """Link tokens whose byte ranges overlap, weighted by the number of shared bytes."""

    GROUP = "group"
    """Link all tokens in the same group, with weight 1."""


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers using the given link mode.

    Set ``by_word`` only if neither tokenizer uses context across a space that follows a non-whitespace character. Each
    distinct word in a batch is then tokenized and aligned only once. Otherwise each text is treated as a single word.
    """

    a: Encoder
    b: Encoder
    links: LinkMode = LinkMode.OVERLAP
    by_word: bool = False

    def aligned(self, texts: pa.Array) -> "AlignedTexts":
        words, word_counts = _split_words(texts, self.by_word)
        dict_encoded = words.dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()
        distinct_words = dict_encoded.dictionary
        alignments = pa.concat_batches(
            [
                self._aligned_words(distinct_words[rows])
                for rows in chunk_slices(distinct_words, 1 << 22)
            ]
        )
        is_aligned = (
            run_sums(
                (list_lengths(alignments["a_ids"]) == 0).astype(np.int64)[word_indices],
                word_counts,
            )
            == 0
        )
        return AlignedTexts(
            alignments,
            list_array(
                word_indices[np.repeat(is_aligned, word_counts)],
                word_counts * is_aligned,
            ),
        )

    def _aligned_words(self, words: pa.Array) -> pa.RecordBatch:
        """Align each word. The alignment is empty if either tokenizer fails to round-trip the word's bytes."""
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        a_parts, b_parts = [], []
        for rows, ids in self._encoded(words):
            if ids is None:
                lengths[rows] = 0
            else:
                a_parts.append(ids[0])
                b_parts.append(ids[1])
        a_ids, b_ids = (
            np.fromiter(chain.from_iterable(parts), np.int32)
            for parts in (a_parts, b_parts)
        )
        a_incidence, b_incidence = (
            Csr.of_runs(pc.binary_length(encoder.spellings).to_numpy()[ids])
            for encoder, ids in ((self.a, a_ids), (self.b, b_ids))
        )

        group_starts = a_incidence.starts[
            np.isin(a_incidence.starts, b_incidence.starts, kind="table")
        ]
        a_sizes, b_sizes = (
            np.diff(np.searchsorted(matrix.starts, group_starts))
            for matrix in (a_incidence, b_incidence)
        )
        if self.links == LinkMode.OVERLAP:
            links = a_incidence @ b_incidence.transposed()
        else:
            links = Csr.of_runs(a_sizes).transposed() @ Csr.of_runs(b_sizes)

        a_offsets, b_offsets, group_offsets = (
            np.searchsorted(starts, run_offsets(lengths))
            for starts in (a_incidence.starts, b_incidence.starts, group_starts)
        )
        link_offsets = links.starts[a_offsets]
        link_word_indices = run_indices(np.diff(link_offsets))
        columns = {
            "a_ids": (a_ids, a_offsets),
            "b_ids": (b_ids, b_offsets),
            "a_group_sizes": (a_sizes, group_offsets),
            "b_group_sizes": (b_sizes, group_offsets),
            "link_a": (links.rows() - a_offsets[link_word_indices], link_offsets),
            "link_b": (links.columns - b_offsets[link_word_indices], link_offsets),
            "link_weights": (links.values, link_offsets),
        }
        return pa.record_batch(
            {
                name: list_array(values.astype(np.int32), np.diff(offsets))
                for name, (values, offsets) in columns.items()
            }
        )

    def _encoded(
        self, words: pa.Array
    ) -> Iterator[tuple[slice, list[list[int]] | None]]:
        """Yield word slices with both tokenizers' ids. A word that may end in whitespace must be last in its slice."""
        offsets = run_offsets(pc.binary_length(words).to_numpy())
        data = concat_bytes(words)
        may_end_in_space = ~_ends_in_non_space(
            np.frombuffer(data, np.uint8), offsets[1:]
        )
        bounds = np.union1d(
            np.r_[0 : len(words) : _WORDS_PER_CALL, len(words)],
            np.flatnonzero(may_end_in_space) + 1,
        ).tolist()
        for start, stop in pairwise(bounds if self.by_word else range(len(words) + 1)):
            if (
                ids := self._ids(data[offsets[start] : offsets[stop]])
            ) or stop == start + 1:
                yield slice(start, stop), ids
            else:
                for i in range(start, stop):
                    yield slice(i, i + 1), self._ids(data[offsets[i] : offsets[i + 1]])

    def _ids(self, text_bytes: bytes) -> list[list[int]] | None:
        encoders = (self.a, self.b)
        text = text_bytes.decode()
        ids = [encoder.encode(text) for encoder in encoders]
        decoded = (
            encoder.spellings.take(pa.array(token_ids, pa.int32()))
            for encoder, token_ids in zip(encoders, ids)
        )
        return (
            ids
            if all(concat_bytes(tokens) == text_bytes for tokens in decoded)
            else None
        )


@dataclass(frozen=True)
class AlignedTexts:
    """Alignments of the distinct ``words``, with ``texts`` as lists of word indices. Links never cross word boundaries."""

    words: pa.RecordBatch
    texts: pa.ListArray

    def __getitem__(self, rows: slice) -> "AlignedTexts":
        return AlignedTexts(self.words, self.texts[rows])

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return run_sums(
            word_values[self.texts.flatten().to_numpy()], list_lengths(self.texts)
        )

    def joined(self, word_strings: pa.Array, separator: str | bytes) -> pa.Array:
        """Concatenate ``word_strings`` (one string per distinct word) in word order for each text."""
        return pc.binary_join(
            list_array(
                word_strings.take(self.texts.flatten()), list_lengths(self.texts)
            ),
            separator,
        )

    def whole(self) -> dict[str, pa.Array]:
        """Return the columns of ``words`` per text, with link positions relative to the start of the text."""
        word_rows = self.words.take(self.texts.flatten())
        word_counts = list_lengths(self.texts)
        values = {
            name: word_rows[name].flatten().to_numpy()
            for name in word_rows.column_names
        }
        for link_col, ids_col in (("link_a", "a_ids"), ("link_b", "b_ids")):
            token_offsets = run_offsets(list_lengths(word_rows[ids_col]))
            relative_offsets = token_offsets[:-1] - np.repeat(
                token_offsets[run_offsets(word_counts)[:-1]], word_counts
            )
            values[link_col] = values[link_col] + np.repeat(
                relative_offsets, list_lengths(word_rows[link_col])
            ).astype(np.int32)
        return {
            name: list_array(flat, run_sums(list_lengths(word_rows[name]), word_counts))
            for name, flat in values.items()
        }

    def linked_ids(self) -> tuple[np.ndarray, ...]:
        """Return the A and B token ids of every link in the distinct words."""
        return tuple(
            ids.values.to_numpy()[
                np.repeat(ids.offsets.to_numpy()[:-1], list_lengths(positions))
                + positions.values.to_numpy()
            ]
            for ids, positions in (
                (self.words[f"{side}_ids"], self.words[f"link_{side}"]) for side in "ab"
            )
        )

    def link_occurrences(self) -> np.ndarray:
        """Count how often each link in the distinct words occurs across the texts."""
        occurrences = np.bincount(
            self.texts.flatten().to_numpy(), minlength=len(self.words)
        )
        return np.repeat(occurrences, list_lengths(self.words["link_a"]))

    def spelled_groups(self) -> pa.Array:
        """Format the groups of each distinct word as ``a1,a2|b1;a3|b2,b3``."""
        sides = (
            list_array(
                self.words[f"{side}_ids"].values.cast(pa.string()),
                self.words[f"{side}_group_sizes"].values,
            )
            for side in "ab"
        )
        groups = pc.binary_join_element_wise(
            *(pc.binary_join(side, ",") for side in sides), "|"
        )
        return pc.binary_join(
            list_array(groups, list_lengths(self.words["a_group_sizes"])), ";"
        )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def _split_words(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it into space-prefixed words. Return words and per-text counts."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    ).fill_null("")
    data = np.frombuffer(concat_bytes(prefixed), np.uint8)
    text_starts = run_offsets(pc.binary_length(prefixed).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    if by_word:
        # Keep a text's trailing space attached to the preceding word, because an empty input gets no prefix space.
        spaces = np.flatnonzero((data == ord(" ")) & ~is_boundary[1:])
        is_boundary[spaces[_ends_in_non_space(data, spaces)]] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, text_starts)
    )


def _ends_in_non_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character before each offset in ``ends`` is guaranteed not to be whitespace."""
    last, second_last, third_last = (
        data.take(ends - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    return (
        (last > ord(" "))
        & (second_last != _SPACE_LEAD_OF_TWO)
        & ~np.isin(third_last, _SPACE_LEADS_OF_THREE)
    )


def concat_bytes(strings: pa.Array) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary())), b""
    )[0].as_py()
