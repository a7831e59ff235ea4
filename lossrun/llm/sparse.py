"""Compressed sparse row (CSR) matrices with row-wise multiplication (Gustavson, 1978)."""

from dataclasses import dataclass

import numpy as np

from lossrun.llm.arrays import (
    changes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class Sparse:
    """CSR matrix. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of columns and values."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, offsets: np.ndarray) -> "Sparse":
        """Build an incidence matrix with ones in row ``i`` at ``offsets[i]:offsets[i + 1]``."""
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int32), width)

    def rows(self, start: int, stop: int) -> "Sparse":
        """Return the rows from ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return Sparse(
            offsets - offsets[0],
            self.columns[entries],
            self.values[entries],
            self.width,
        )

    def transposed(self) -> "Sparse":
        """Return the transpose of this matrix."""
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        num_rows = len(self.offsets) - 1
        return Sparse(
            offsets, segment_ids(self.offsets)[order], self.values[order], num_rows
        )

    def terms(self, other: "Sparse") -> np.ndarray:
        """Count the partial products per row of ``self @ other``, an upper bound on its entries."""
        return segment_sums(np.diff(other.offsets)[self.columns], self.offsets)

    def __matmul__(self, other: "Sparse") -> "Sparse":
        """Multiply by ``other``, computing each output row as a weighted sum of its rows.

        All rows are gathered at once. Partial products are grouped by output position by merging
        their sorted runs, which takes a single pass for incidence matrices.
        """
        row_lengths = np.diff(other.offsets)[self.columns]
        entries = concat_ranges(other.offsets[self.columns], row_lengths)
        flat_indices = (
            np.repeat(segment_ids(self.offsets) * other.width, row_lengths)
            + other.columns[entries]
        )
        products = np.repeat(self.values, row_lengths) * other.values[entries]
        order = np.argsort(flat_indices, kind="stable")
        flat_indices = flat_indices[order]
        group_starts = np.flatnonzero(changes(flat_indices))
        rows, columns = np.divmod(flat_indices[group_starts], other.width)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(self.offsets) - 1))
        values = segment_sums(
            products[order], np.append(group_starts, len(flat_indices))
        )
        return Sparse(offsets, columns, values, other.width)
