"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64

_PARTS_PER_BLOCK = 64


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` chunks of at most `max_size`. An oversized item gets its own chunk."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy()


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes`. An oversized text gets its own slice."""
    return (
        slice(*bounds)
        for bounds in chunk_by_size(byte_lengths(texts) + _ROW_BYTES, max_bytes)
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Batches:
    """Regroup rows into batches of about `target_bytes` of `text`, regardless of input batching."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(
            batch["text"], target_bytes // _PARTS_PER_BLOCK
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1]["text"].nbytes + _ROW_BYTES * len(buffer[-1])
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
                release_memory()
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release unused memory to the OS, so a reused worker does not retain a task's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words in order, plus the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return words.filter(non_empty), np.diff(
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    )


def encode_by_frequency(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` as `(codes, dictionary)`, with the most frequent value first.

    Most codes are then small integers, which compress well.
    """
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return ranks[codes], encoded.dictionary.take(order)


def group_positions(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(key, indices)` per distinct key in ascending order. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices


def sum_by(keys: np.ndarray, values: np.ndarray, min_length: int = 0) -> np.ndarray:
    """Sum the integer `values` by key, for keys from 0 to at least `min_length` - 1."""
    return np.bincount(keys, values, min_length).astype(np.int64)
