"""NumPy views of Arrow text columns, for vectorized text processing within a task.

A text column is represented as a byte array and an offsets array: text `i` is `data[offsets[i]:offsets[i+1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Expand spans in chunks of this many bytes so that their index arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


def get_text_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a string or binary column. Nulls are treated as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from data and offsets. Inverse of `get_text_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def ragged_range(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges `start, start + step, ...` of `length` values for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def slice_by_size(lengths: np.ndarray, target_size: int) -> list[slice]:
    """Split items into one or more slices, each exceeding `target_size` by at most the length of its last item."""
    split_points = run_starts(lengths_to_offsets(lengths)[:-1] // target_size)[
        1:
    ].tolist()
    return [slice(*bounds) for bounds in pairwise([0, *split_points, len(lengths)])]


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about `target_bytes`. Texts are never split, and nulls become empty."""
    texts = texts.fill_null("")
    batches = slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
    if len(batches) > 1:
        release_memory()
    return (texts[batch] for batch in batches)


def release_memory() -> None:
    """Release unused memory to the OS before a memory-intensive step.

    Python workers are reused across tasks, and Arrow and NumPy each retain their peak allocation from earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def take_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the bytes of the given spans, which may overlap."""
    batches = slice_by_size(lengths, _CHUNK_BYTES)
    return np.concatenate(
        [data[ragged_range(starts[batch], lengths[batch])] for batch in batches]
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset from 0 through `len(data)` as a big-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = values.astype(np.uint64) + ODD_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's bytes."""
    windows, hashes = sliding_uint64(data), []
    for batch in slice_by_size(lengths + 8, _CHUNK_BYTES):
        window_counts = lengths[batch] // 8 + 1
        positions = ragged_range(starts[batch], window_counts, 8)
        remaining = np.repeat(starts[batch] + lengths[batch], window_counts) - positions
        values = windows[positions] >> (8 * np.maximum(8 - remaining, 0)).astype(
            np.uint64
        )
        mixed = splitmix64_mix(values + remaining.astype(np.uint64) * ODD_MULTIPLIER)
        hashes.append(np.add.reduceat(mixed, lengths_to_offsets(window_counts)[:-1]))
    return np.concatenate(hashes)


def hash_texts(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    data, offsets = get_text_buffers(texts)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of words and each text's offset into that array."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    data, offsets = get_text_buffers(token_lists.values)
    word_indices = np.flatnonzero(np.diff(offsets))
    words = build_binary_array(
        data, np.append(offsets[word_indices], offsets[-1])
    ).view(pa.large_string())
    return words, np.searchsorted(word_indices, token_lists.offsets.to_numpy())
