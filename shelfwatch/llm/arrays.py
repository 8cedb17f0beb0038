"""Vectorized tokenization and hashing of text batches using flat arrays. Runs on executors.

A ragged array is stored as flat values plus offsets, called ``edges`` in function signatures:
list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# A worker clears its word cache when the keys and values together exceed this size.
MEMO_BYTES = 64 << 20


def release_memory() -> None:
    """Return memory freed by this worker, in this task or earlier ones, to the operating system.

    Workers are reused across tasks, and both the Arrow and libc allocators retain their peak allocation.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(edges: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum each list along the last axis. Empty lists sum to 0."""
    non_empty_indices = np.flatnonzero(np.diff(edges))
    sums = np.zeros((*values.shape[:-1], len(edges) - 1), values.dtype)
    sums[..., non_empty_indices] = np.add.reduceat(
        values, edges[non_empty_indices], axis=-1
    )
    return sums


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``weights`` sum to at most ``limit``, not counting the last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def chunk_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes to bound per-batch memory usage."""
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 16, limit)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words and offsets. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if is_non_empty.all()
        else (words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets])
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    data, offsets = to_utf8_bytes(words)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks = sliding_uint64(data)[np.repeat(offsets[:-1], block_counts) + block_offsets]
    blocks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    return list_sums(
        splitmix64(
            splitmix64(blocks) + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64
        ),
        lengths_to_offsets(block_counts),
    )


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and offsets."""
    padded_words = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    text = to_utf8_bytes(padded_words)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(padded_words).to_numpy()
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and their offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded_hashes[concat_ranges(starts, lengths)] = hash_words(words)
    rolling_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = splitmix64(rolling_hashes[concat_ranges(starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_with_cache(
    cache: dict, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return ``compute(words)``, reusing results from earlier calls with this ``cache``. Words must be distinct."""
    cached_words, cached_values = cache.get("words") or (words[:0], compute(words[:0]))
    input_indices = pc.index_in(cached_words, words).fill_null(len(words)).to_numpy()
    cache_indices = np.full(len(words) + 1, -1)
    cache_indices[input_indices] = np.arange(len(cached_words))
    miss_indices = np.flatnonzero(cache_indices[:-1] < 0)
    cache_indices[miss_indices] = len(cached_words) + np.arange(len(miss_indices))
    new_words = words.take(miss_indices)
    cached_words = pa.concat_arrays([cached_words, new_words])
    cached_values = pa.concat_arrays([cached_values, compute(new_words)])
    cache["words"] = (
        (cached_words, cached_values)
        if cached_words.nbytes + cached_values.nbytes <= MEMO_BYTES
        else None
    )
    return cached_values.take(cache_indices[:-1])
