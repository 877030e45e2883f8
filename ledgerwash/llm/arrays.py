"""Conversion between Arrow batches and NumPy arrays on executors, in bounded-size chunks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwash.llm.documents import TEXT

# Intermediate arrays use tens of bytes per byte of text, so chunk the texts to bound memory usage.
CHUNK_BYTES = 2**20


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a column into row ranges of about ``chunk_bytes``. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return pairwise(run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes).tolist())


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of text. Texts must not be null."""
    for batch in batches:
        for start, end in chunk_bounds(batch[TEXT], chunk_bytes):
            yield batch[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def fixed_slices(data: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    """Extract ``width`` bytes at each offset in ``starts``, which must not be empty."""
    slices = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
    return binary_array(slices.ravel(), width * np.arange(len(starts) + 1))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as 0-based integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
