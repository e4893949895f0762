"""Integer matrices in compressed sparse row (CSR) format, multiplied with Gustavson's algorithm (1978)."""

from dataclasses import dataclass

import numpy as np

from graphwake.llm.arrays import (
    run_offsets,
    run_indices,
    concat_ranges,
    run_starts,
    run_sums,
)


@dataclass(frozen=True)
class Csr:
    """CSR matrix. Row i holds entries ``starts[i]`` to ``starts[i + 1]`` (exclusive), sorted by ``columns``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, sizes: np.ndarray) -> "Csr":
        """Build the incidence matrix of consecutive runs, where row i has ones in the next ``sizes[i]`` columns."""
        starts = run_offsets(sizes)
        return cls(
            starts,
            np.arange(starts[-1]),
            np.ones(starts[-1], np.int64),
            int(starts[-1]),
        )

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return run_indices(np.diff(self.starts))

    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        starts = run_offsets(np.bincount(self.columns, minlength=self.width))
        return Csr(starts, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Return the matrix product, whose row i is the sum of the rows of ``other`` weighted by the entries of row i.

        The cost scales with the number of non-zero products. All rows are computed at once: each row's accumulator
        is a slice of one shared array, which is sorted by column so that entries in the same column can be summed.
        """
        sizes = np.diff(other.starts)[self.columns]
        other_indices = concat_ranges(other.starts[self.columns], sizes)
        rows = np.repeat(self.rows(), sizes)
        columns = other.columns[other_indices]
        products = np.repeat(self.values, sizes) * other.values[other_indices]

        order = np.argsort(rows * other.width + columns, kind="stable")
        columns = columns[order]
        group_starts = run_starts(rows, columns)
        sums = run_sums(products[order], np.diff(group_starts, append=len(order)))
        return Csr(
            run_offsets(np.bincount(rows[group_starts], minlength=self.height)),
            columns[group_starts],
            sums,
            other.width,
        )
