"""Ragged NumPy arrays of words or characters, for vectorized text kernels."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def stacked(cls, arrays: "list[Ragged]") -> "Ragged":
        """Concatenate the rows of ``arrays`` in order."""
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.starts)), self.lengths)

    def sums(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``weights`` (one per value) within each row; an empty row sums to 0."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(non_empty), dtype)
        totals[non_empty] = np.add.reduceat(
            weights, self.starts[non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def dictionary_encode_parts(parts: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode lists of strings; return the indices of non-blank ones and the dictionary."""
    encoded = parts.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    rows = Ragged.of_lengths(indices, pc.list_value_length(parts).to_numpy())
    return rows.where(non_blank[indices]), encoded.dictionary


def words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return the word indices and their vocabulary."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))


def characters(texts: list[str], map_char: Callable[[str], int], dtype: type) -> Ragged:
    """Map each text's code points through ``map_char``, calling it once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_code_points] = [
        map_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return Ragged.of_lengths(
        lookup[code_points], np.fromiter(map(len, texts), np.int64, len(texts))
    )
