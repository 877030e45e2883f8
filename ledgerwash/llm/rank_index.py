"""A learned index from ranks to sorted offsets, using linear segments and bit-packed residuals.

Offsets that increase at a nearly constant rate, such as character or word boundaries in a text,
are well approximated by a piecewise linear function. The index stores the segments and each
offset's small residual, which together reconstruct every offset exactly (Boffa, Ferragina and
Vinciguerra, "A learned approach to quicken and compress rank/select dictionaries", 2021).
"""

import numpy as np

RESIDUAL_BITS = 4

# Fitting starts with segments of this many ranks and splits those that exceed the error bound.
_MAX_SEGMENT_LENGTH = 512
# Ranks fitted per batch, sized so that the working arrays stay in the CPU cache.
_FIT_BATCH_SIZE = 64 * _MAX_SEGMENT_LENGTH
# Slopes are fixed-point numbers, so predictions are identical on every machine.
_SLOPE_BITS = 16


class RankIndex:
    """Map ranks 0, 1, 2, ... to offsets, using about ``residual_bits`` bits per entry.

    ``offsets`` must be non-decreasing. The absolute prediction error is at most ``max_error``.
    """

    def __init__(self, offsets: np.ndarray, residual_bits: int = RESIDUAL_BITS) -> None:
        if residual_bits not in (1, 2, 4, 8):
            raise ValueError(
                f"A residual takes 1, 2, 4 or 8 bits, not {residual_bits}."
            )
        self._bits = residual_bits
        self._per_byte = 8 // residual_bits
        self.max_error = 2 ** (residual_bits - 1) - 1
        segments = [np.empty((3, 0), np.int64)]
        residuals = [np.empty(0, np.uint8)]
        for batch_start in range(0, len(offsets), _FIT_BATCH_SIZE):
            batch = offsets[batch_start : batch_start + _FIT_BATCH_SIZE].astype(
                np.int64
            )
            starts, slopes, errors = _fit_segments(batch, self.max_error)
            segments.append(np.stack([batch_start + starts, batch[starts], slopes]))
            residuals.append(self._packed(errors))
        self._starts, self._intercepts, self._slopes = np.hstack(segments)
        self._residuals = np.concatenate(residuals)

    @property
    def size(self) -> int:
        """The size of the index in bytes."""
        return 3 * self._starts.nbytes + self._residuals.nbytes

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Predict approximate offsets for the given ranks from the linear segments."""
        segment = np.searchsorted(self._starts, ranks, "right") - 1
        delta = (ranks - self._starts[segment]) * self._slopes[segment] >> _SLOPE_BITS
        return self._intercepts[segment] + delta

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return exact offsets for the given ranks by adding residuals to the predictions."""
        byte_index, slot = np.divmod(ranks, self._per_byte)
        biased_residuals = (
            self._residuals[byte_index] >> slot * self._bits & 2**self._bits - 1
        )
        return self.predict(ranks) + biased_residuals - self.max_error

    def _packed(self, errors: np.ndarray) -> np.ndarray:
        biased_residuals = (errors + self.max_error).astype(np.uint8)
        packed = biased_residuals[:: self._per_byte].copy()
        for slot in range(1, self._per_byte):
            slot_values = biased_residuals[slot :: self._per_byte]
            packed[: len(slot_values)] |= slot_values << slot * self._bits
        return packed


def _fit_segments(
    offsets: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit linear segments and return their start ranks, their slopes and the error at each rank.

    Each segment interpolates between its first and last offset. Each pass halves all segments that
    exceed ``max_error``. A two-rank segment is exact, so fitting terminates within nine passes.
    """
    errors = np.empty(len(offsets), np.int64)
    starts = np.arange(0, len(offsets), _MAX_SEGMENT_LENGTH)
    sizes = np.diff(starts, append=len(offsets))
    accepted = []
    while len(starts):
        delta = offsets[starts + sizes - 1] - offsets[starts]
        slopes = (delta << _SLOPE_BITS) // np.maximum(sizes - 1, 1)
        flat_starts = np.cumsum(sizes) - sizes
        local_ranks = np.arange(sizes.sum()) - np.repeat(flat_starts, sizes)
        ranks = np.repeat(starts, sizes) + local_ranks
        predicted = local_ranks * np.repeat(slopes, sizes) >> _SLOPE_BITS
        errors[ranks] = residuals = (
            offsets[ranks] - np.repeat(offsets[starts], sizes) - predicted
        )
        fits = np.maximum.reduceat(np.abs(residuals), flat_starts) <= max_error
        accepted.append(np.stack([starts, slopes])[:, fits])
        starts, sizes, half_sizes = starts[~fits], sizes[~fits], sizes[~fits] // 2
        starts = np.append(starts, starts + half_sizes)
        sizes = np.append(half_sizes, sizes - half_sizes)
    segments = np.hstack(accepted)
    return *segments[:, np.argsort(segments[0])], errors
