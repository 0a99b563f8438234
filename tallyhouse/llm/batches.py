"""Views of Arrow batches for NumPy code inside tasks."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Working arrays are some tens of times the text that they describe, so a batch is taken in slices of this size.
SLICE_BYTES = 2 * 2**20
WHITESPACE_PATTERN = re.compile(rb"\s")


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the ``len(strings) + 1`` bounds between them."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts of up to ``SLICE_BYTES``. A longer text is a run of its own."""
    _, bounds = to_byte_buffer(texts)
    first = 0
    while first < len(texts):
        end = max(
            first + 1,
            int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def iter_chunk_slices(
    data: bytes | np.ndarray, boundary: re.Pattern[bytes]
) -> Iterator[slice]:
    """Cover ``data`` with stretches that each end at the first ``boundary`` after ``SLICE_BYTES``."""
    start = 0
    while found := boundary.search(data, start + SLICE_BYTES):
        yield slice(start, found.start())
        start = found.start()
    yield slice(start, len(data))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of the given sizes, the number of its run and its position there."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]
