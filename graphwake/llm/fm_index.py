"""A bidirectional FM-index over a vocabulary (Lam et al., 2009), queried with search schemes (Kucherov et al., 2016).

The indexed text is the cyclic string ``$word$word...``. A pattern is represented by a suffix array interval in that
text and an interval of the same size in the reversed text. The two are kept in sync, so a match can be extended in
either direction. Search is vectorized: all patterns advance together, one symbol per step.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from graphwake.llm.arrays import run_offsets, concat_ranges, run_starts

_DELIMITER = 0
_LEFT, _RIGHT = -1, 1


class Matches(NamedTuple):
    """Partial matches, stored as parallel arrays with one row per match."""

    query: np.ndarray
    place: np.ndarray
    """Position of the next query symbol to match."""
    errors: np.ndarray
    rank: np.ndarray
    """Start of the interval in the suffix array of the forward text."""
    reverse_rank: np.ndarray
    size: np.ndarray

    def take(self, indices: np.ndarray) -> "Matches":
        return Matches(*(column[indices] for column in self))

    @classmethod
    def stacked(cls, parts: Sequence["Matches"]) -> "Matches":
        return cls(*map(np.concatenate, zip(*parts)))


class WordIndex:
    """An index of distinct, non-empty words for finding those within one edit of a query."""

    def __init__(self, words: Sequence[str]):
        self._alphabet = np.unique(_code_points(words))
        text, delimiters = self._delimited(words)
        cyclic_text = text[:-1]
        suffix_array = sort_rotations(cyclic_text)
        # Suffixes that start with a delimiter sort first, and they are the only ones that need to be located.
        self._word_of_rank = np.searchsorted(delimiters, suffix_array[: len(words)])
        self._transforms = {
            _LEFT: _WaveletBwt(cyclic_text[suffix_array - 1], len(self._alphabet) + 2),
            _RIGHT: _WaveletBwt(
                cyclic_text[::-1][sort_rotations(cyclic_text[::-1]) - 1],
                len(self._alphabet) + 2,
            ),
        }

    def one_edit_from(self, queries: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return query and word indices for pairs where substituting or deleting one query code point gives the word.

        The edit falls in one half of the query, so two search schemes are needed. Each starts at the midpoint, matches
        one half exactly up to its delimiter, then reverses direction and matches the other half with one error.
        """
        text, delimiters = self._delimited(queries)
        midpoints = (delimiters[:-1] + delimiters[1:] + 1) // 2
        start_positions = {_LEFT: midpoints - 1, _RIGHT: midpoints}
        zeros = np.zeros_like(midpoints)
        size = np.full_like(midpoints, self._transforms[_LEFT].length)
        results = []
        for direction in (_LEFT, _RIGHT):
            initial = Matches(
                np.arange(len(queries)),
                start_positions[direction],
                zeros,
                zeros,
                zeros,
                size,
            )
            half_matches = self._to_delimiter(initial, text, direction, most_errors=0)
            seeds = half_matches._replace(
                place=start_positions[-direction][half_matches.query]
            )
            results.append(self._to_delimiter(seeds, text, -direction, most_errors=1))
        full_matches = Matches.stacked(results)
        one_edit_matches = full_matches.take(full_matches.errors == 1)
        return tuple(
            np.unique(
                [one_edit_matches.query, self._word_of_rank[one_edit_matches.rank]],
                axis=1,
            )
        )

    def _to_delimiter(
        self, matches: Matches, text: np.ndarray, direction: int, most_errors: int
    ) -> Matches:
        """Extend the matches in one direction, up to and including the next delimiter."""
        finished = [matches.take(slice(0))]
        while len(matches.query):
            query_symbols = text[matches.place]
            extended = self._extended(matches, query_symbols, direction)
            is_nonempty = extended.size > 0
            is_last = query_symbols == _DELIMITER
            finished.append(extended.take(is_nonempty & is_last))
            edited = self._edits(
                matches.take((matches.errors < most_errors) & ~is_last), text, direction
            )
            matches = Matches.stacked([extended.take(is_nonempty & ~is_last), *edited])
        return Matches.stacked(finished)

    def _edits(
        self, matches: Matches, text: np.ndarray, direction: int
    ) -> list[Matches]:
        """Branch each match on its next symbol: every substitution found in the indexed text, plus a deletion."""
        if not len(matches.query):
            return []
        matches, query_symbols = (
            matches._replace(errors=matches.errors + 1),
            text[matches.place],
        )
        ranks = matches.rank if direction == _LEFT else matches.reverse_rank
        match_indices, symbols = self._transforms[direction].symbols_within(
            ranks, matches.size
        )
        is_substitution = (symbols != query_symbols[match_indices]) & (
            symbols != _DELIMITER
        )
        substituted = self._extended(
            matches.take(match_indices[is_substitution]),
            symbols[is_substitution],
            direction,
        )
        # Deleting any symbol in a run of equal symbols gives the same word, so only try the last one.
        deleted = matches._replace(place=matches.place + direction)
        return [substituted, deleted.take(text[deleted.place] != query_symbols)]

    def _extended(
        self, matches: Matches, symbols: np.ndarray, direction: int
    ) -> Matches:
        """Extend each match by one symbol.

        One interval takes a backward search step. The other is shifted past the occurrences with smaller symbols,
        which sort first.
        """
        search_field, synced_field = (
            ("rank", "reverse_rank") if direction == _LEFT else ("reverse_rank", "rank")
        )
        start, size, num_smaller = self._transforms[direction].step(
            getattr(matches, search_field), matches.size, symbols
        )
        ranks = {
            search_field: start,
            synced_field: getattr(matches, synced_field) + num_smaller,
        }
        return matches._replace(place=matches.place + direction, size=size, **ranks)

    def _delimited(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as ``$word$word$`` and return the symbols and the delimiter positions.

        All code points outside the alphabet map to one reserved symbol.
        """
        code_points = _code_points(words)
        lengths = np.fromiter(map(len, words), np.int64)
        is_known = np.isin(code_points, self._alphabet)
        delimiters = run_offsets(lengths + 1)
        symbols = 1 + np.where(
            is_known, np.searchsorted(self._alphabet, code_points), len(self._alphabet)
        )
        text = np.full(delimiters[-1] + 1, _DELIMITER)
        text[concat_ranges(delimiters[:-1] + 1, lengths)] = symbols
        return text, delimiters


class _WaveletBwt:
    """A Burrows-Wheeler transform stored as a wavelet matrix, answering rank queries in log2(alphabet size) lookups."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.length = len(symbols)
        self._to_rank = run_offsets(np.bincount(symbols, minlength=alphabet_size))
        self._zeros_before: dict[int, np.ndarray] = {}
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._zeros_before[bit] = run_offsets(is_zero).astype(np.int32)
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        symbol_starts = run_starts(symbols)
        self._to_rank[symbols[symbol_starts]] -= symbol_starts

    def step(
        self, start: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending a symbol to each interval's pattern.

        Returns the new start, the new size, and the number of smaller symbols in the original interval.
        """
        bounds = np.stack([start, start + size])
        num_smaller = np.zeros_like(size)
        for bit, zeros_before in self._zeros_before.items():
            zeros = zeros_before[bounds]
            is_one = symbols >> bit & 1
            num_smaller += is_one * (zeros[1] - zeros[0])
            bounds = np.where(is_one, zeros_before[-1] + bounds - zeros, zeros)
        return bounds[0] + self._to_rank[symbols], bounds[1] - bounds[0], num_smaller

    def symbols_within(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each interval, as parallel arrays of interval indices and symbols."""
        bounds = np.stack([start, start + size])
        paths = np.arange(len(start))
        for zeros_before in self._zeros_before.values():
            zeros = zeros_before[bounds]
            bounds = np.hstack([zeros, zeros_before[-1] + bounds - zeros])
            paths = np.hstack([2 * paths, 2 * paths + 1])
            is_nonempty = bounds[0] < bounds[1]
            bounds = bounds[:, is_nonempty]
            paths = paths[is_nonempty]
        return np.divmod(paths, 2 ** len(self._zeros_before))


def sort_rotations(cyclic_text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's rotations in lexicographic order, using prefix doubling."""
    ranks, prefix_length = cyclic_text, 1
    while True:
        distinct, ranks = np.unique(
            ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length),
            return_inverse=True,
        )
        prefix_length *= 2
        if len(distinct) == len(cyclic_text) or prefix_length >= len(cyclic_text):
            return np.argsort(ranks)


def _code_points(words: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
