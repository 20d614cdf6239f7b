"""Utilities for processing Arrow batches as flat NumPy arrays in bounded-size chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The golden ratio as an odd 64-bit multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and each value's offset followed by the total size."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` in each. An oversized value gets its own batch."""
    for batch in batches:
        offsets = byte_view(batch[column])[1]
        start = 0
        while start < batch.num_rows:
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def text_slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """Yield the texts in consecutive slices of bounded size."""
    return (
        block["text"]
        for block in split_batches(
            [pa.record_batch({"text": texts})], "text", max_bytes
        )
    )


def encoded_texts(texts: pa.Array) -> Iterator[bytes]:
    return (
        text
        for chunk in text_slices(texts)
        for text in chunk.cast(pa.large_binary()).to_pylist()
    )


def lower_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each run of characters other than letters and combining marks with one space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin where ``is_start`` is true."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of keys below 2**32. Sorting key and index as one integer is several times faster."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.astype(np.uint32).astype(np.intp)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer that diffuses every input bit across the output."""
    values = values.astype(np.uint64) * GOLDEN_RATIO_64
    values = (values ^ values >> 32) * GOLDEN_RATIO_64
    return values ^ values >> 29
