"""Sample the suffixes to index without missing any repeated substring of a given length.

Each window of ``length`` bytes selects one suffix that starts inside it, based only on the window's
content: its minimizer, the leftmost suffix whose leading bytes have the lowest hash. Identical
windows therefore select suffixes with equal heads (prefixes) regardless of position, while adjacent
windows usually select the same suffix (Grabowski and Raniszewski, "Sampling the suffix array with
minimizers", 2015).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerwash.llm.arrays import uint64_windows, run_bounds

# Windows per block, sized so that the working arrays fit in the CPU cache.
_BLOCK_SIZE = 2**15
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


class Suffixes(NamedTuple):
    """Sampled suffixes in text order. Offsets are relative to the start of the first text.

    A suffix's context, from ``start`` to ``end``, is the union of the windows that selected it.
    """

    row: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray) -> "Suffixes":
        """Select suffixes by boolean mask or index array."""
        return Suffixes(*(column[indexer] for column in self))

    def joined(self) -> "Suffixes":
        """Merge each run of suffixes with overlapping contexts into one entry spanning the run."""
        is_run_start = np.ones(len(self.row), bool)
        is_run_start[1:] = self.start[1:] >= self.end[:-1]
        return self.take(is_run_start)._replace(end=self.end[np.roll(is_run_start, -1)])


@dataclass(frozen=True)
class SuffixSampling:
    """A minimizer sampling scheme that finds all repeated substrings of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(
                f"A repeated string has at least one byte, not {self.length}."
            )

    @property
    def depth(self) -> int:
        """The byte length of a suffix's head, the prefix used as its sort and join key."""
        return min(self.length, max(8, self.length // 5))

    @property
    def choices(self) -> int:
        """The number of candidate suffixes whose head fits entirely within one window."""
        return self.length - self.depth + 1

    def sample(self, data: np.ndarray, offsets: np.ndarray) -> Suffixes:
        """Sample suffixes from concatenated texts. Windows never cross text boundaries."""
        n_windows = len(data) - self.length + 1
        if n_windows <= 0:
            return Suffixes(*np.empty((4, 0), np.int64))
        ngrams = uint64_windows(data)
        start, position = np.hstack(
            [
                block_start
                + self._choose(
                    ngrams[
                        block_start : min(block_start + _BLOCK_SIZE, n_windows)
                        + self.choices
                        - 1
                    ]
                )
                for block_start in range(0, n_windows, _BLOCK_SIZE)
            ]
        )
        run_starts = run_bounds(position)[:-1]
        start = start[run_starts]
        position = position[run_starts]
        end = np.append(start[1:], n_windows) - 1 + self.length
        row = np.searchsorted(offsets, position, "right") - 1
        start = np.maximum(start, offsets[row])
        end = np.minimum(end, offsets[row + 1])
        return Suffixes(row, position, start, end).take(end - start >= self.length)

    def _choose(self, ngrams: np.ndarray) -> np.ndarray:
        """Return two rows: the window offsets where the minimizer changes, and its new position."""
        hashes = (ngrams << np.uint64(64 - 8 * min(8, self.depth))) * _MULTIPLIER
        minimizers = (hashes & ~_LOW_32_MASK) | np.arange(len(ngrams), dtype=np.uint64)
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        run_starts = run_bounds(minimizers)[:-1]
        return np.stack(
            [run_starts, (minimizers[run_starts] & _LOW_32_MASK).view(np.int64)]
        )
