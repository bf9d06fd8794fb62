"""Split texts at guaranteed token boundaries and deduplicate the segments, so each is tokenized only once."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Batch size limit, which a single long text may exceed. Larger batches find more duplicates but need more memory.
SLICE_BYTES = 16 << 20

# Scan for split points in chunks of this size, so the working arrays fit in the CPU cache.
BYTES_AT_ONCE = 1 << 16


class Segments(NamedTuple):
    """Dictionary-encoded segments. `order[bounds[i]:bounds[i + 1]]` holds the indices into `distinct` for text i."""

    distinct: pa.BinaryArray
    order: np.ndarray
    bounds: np.ndarray


def segment_texts(
    texts: pa.Array, can_split: Callable[[np.ndarray], np.ndarray]
) -> Iterator[Segments]:
    """Split non-null binary texts into segments, yielding one batch at a time.

    `can_split` takes a byte array and returns a boolean for each adjacent pair. It may look ahead one byte past the
    pair, so a text is never split just before its last byte.
    """
    data, offsets = get_binary_buffers(texts)
    num_batches = max(1, -(-len(data) // SLICE_BYTES))
    start = 0
    while start < len(texts):
        stop = min(
            max(
                np.searchsorted(offsets, offsets[start] + len(data) // num_batches + 1),
                start + 1,
            ),
            len(texts),
        )
        batch = data[offsets[start] : offsets[stop]]
        batch_offsets = offsets[start : stop + 1] - offsets[start]
        yield _build_segments(batch, batch_offsets, can_split)
        start = stop


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer, and the value offsets into it."""
    _, offsets, data = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one value for each slice of `items` between consecutive offsets."""
    offset_buffer = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(items)]
    )


def _build_segments(
    data: np.ndarray, offsets: np.ndarray, can_split: Callable[[np.ndarray], np.ndarray]
) -> Segments:
    is_split = np.zeros(len(data) + 1, bool)
    chunks = range(0, len(is_split), BYTES_AT_ONCE)
    for pos in chunks:
        is_split[1:-1][pos : pos + BYTES_AT_ONCE] = can_split(
            data[pos : pos + BYTES_AT_ONCE + 2]
        )[:BYTES_AT_ONCE]
    is_split[offsets - 1] = False
    is_split[offsets] = True
    splits = np.concatenate(
        [
            np.flatnonzero(is_split[pos:][:BYTES_AT_ONCE]).astype(np.int32) + pos
            for pos in chunks
        ]
    )
    encoded = to_binary_array(data, splits).dictionary_encode()
    return Segments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(splits, offsets.astype(np.int32)),
    )
