"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words.

Two words are similar if they share three-character subsequences, contiguous or not. Each skipped
character multiplies a subsequence's weight by ``DECAY``, so 'idiiot' and 'id1ot' remain similar
to 'idiot'. Word boundaries count as characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfwatch.llm.arrays import (
    lengths_to_offsets,
    padded_code_points,
    offsets_to_parent_indices,
    concat_ranges,
    chunk_texts,
)

DECAY = 0.7
MAX_SKIPPED = 3
# Exponent applied to the cosine similarity, to downweight words that share only a few syllables.
SHARPNESS = 2
FEATURE_BITS = 20
WORD_CHUNK_BYTES = 16 << 10


class LandmarkIndex:
    """Inverted index from hashed subsequences to the landmark words that contain them."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        word_indices, features, weights = _subsequence_features(words)
        order = np.argsort(features)
        self._owners = word_indices[order]
        self._weights = weights[order]
        self._edges = lengths_to_offsets(
            np.bincount(features, minlength=1 << FEATURE_BITS)
        ).astype(np.int32)

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix of ``words`` (rows) and the landmarks (columns) in blocks of rows."""
        yield np.zeros((0, len(self.words)), np.float32)
        for chunk in chunk_texts(words, WORD_CHUNK_BYTES):
            word_indices, features, weights = _subsequence_features(words[chunk])
            starts = self._edges[features]
            counts = self._edges[features + 1] - starts
            posting_indices = concat_ranges(starts, counts)
            shape = (chunk.stop - chunk.start, len(self.words))
            flat_indices = (word_indices * shape[1]).repeat(counts) + self._owners[
                posting_indices
            ]
            cosines = np.bincount(
                flat_indices,
                weights.repeat(counts) * self._weights[posting_indices],
                shape[0] * shape[1],
            )
            cosines = cosines.astype(np.float32).reshape(shape)
            yield np.prod([cosines] * SHARPNESS, axis=0)

    def kernel(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(list(self.kernel_blocks(words)))

    def weigh(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights`` without materializing the full kernel matrix."""
        return np.concatenate(
            [
                np.einsum("wl,l->w", block, weights)
                for block in self.kernel_blocks(words)
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map: inner products of ``kernel(words) @ whitening()`` rows approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(self.kernel(self.words).astype(np.float64))
        return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
            np.float32
        )


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as sparse unit vectors of hashed subsequences, in COO form: (word indices, features, weights)."""
    code_points, offsets = padded_code_points(words)
    word_indices = offsets_to_parent_indices(offsets)
    code_points = code_points.astype(np.int64)
    remaining_chars = offsets[1:][word_indices] - np.arange(len(code_points))
    keys = []
    for skipped in range(MAX_SKIPPED + 1):
        starts = np.flatnonzero(remaining_chars > skipped + 2)
        endpoint_hashes = (
            code_points[starts] * 0x2545F4914F6CDD1D
            + code_points[starts + skipped + 2] * 0x5851F42D4C957F2D
        )
        word_gap_bits = word_indices[starts] << FEATURE_BITS + 3 | skipped
        for middle in range(1, skipped + 2):
            hashes = (
                endpoint_hashes + code_points[starts + middle] * 0x1B03738712FAD5C9
            ).view(np.uint64)
            keys.append(
                (hashes >> 64 - FEATURE_BITS).view(np.int64) << 3 | word_gap_bits
            )
    keys = np.sort(np.concatenate(keys))
    group_starts = np.flatnonzero(np.diff(keys >> 3, prepend=-1))
    weights = np.add.reduceat((DECAY ** np.arange(8))[keys & 7], group_starts)
    word_indices = keys[group_starts] >> FEATURE_BITS + 3
    features = keys[group_starts] >> 3 & (1 << FEATURE_BITS) - 1
    return (
        word_indices,
        features,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
