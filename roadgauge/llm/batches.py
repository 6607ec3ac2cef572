"""Shared helpers for processing Arrow batches of text in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# The driver tracks every task in a stage, so cap the count. Beyond it, each task gets more work.
MAX_TASKS = 100_000

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of ``size`` bytes; the last row may overshoot."""
    for batch in batches:
        # Workers are reused, and Arrow would otherwise retain memory allocated by earlier tasks.
        pa.default_memory_pool().release_unused()
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and their offsets, including the end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine arrays of the same shape element-wise into order-dependent 64-bit hashes."""
    combined = np.zeros(hash_arrays[0].shape, np.uint64)
    for hashes in hash_arrays:
        combined ^= hashes
        combined *= _GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(32)
    return combined


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the hash of every n-gram of ``size`` words from the word hashes."""
    n_ngrams = max(len(word_hashes) - size + 1, 0)
    return combine_hashes(
        [word_hashes[start : start + n_ngrams] for start in range(size)]
    )
