"""Minimal perfect hashing of 64-bit keys (BBHash), based on Limasset, Rizk, Chikhi and Peterlongo (2017).

Each level hashes the remaining keys into a bit array with two bits per key, and sets the bit of each
key that has no collision. A key's slot is the rank of its bit: the number of set bits before it. This
takes about 3.3 bits per key, and a lookup visits 1.6 levels on average.
"""

from __future__ import annotations

import numpy as np

from shelfwatch.llm.arrays import lengths_to_offsets, splitmix64


class PerfectHash:
    """Maps ``n`` keys to unique slots from 0 to ``n - 1``. Unknown keys map to -1 or to another key's slot."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self.level_words, self.words = level_words, words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys) or not levels:
            n_words = 1 + len(keys) // 32
            positions = _places(keys, len(levels), n_words)
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"), np.concatenate(levels)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (word_offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words.tolist())
        ):
            positions = _places(keys[unresolved], level, n_words)
            word_index = word_offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self.words[word_index] & bit_mask > 0
            slots[unresolved[is_set]] = (
                self._bits_before[word_index]
                + np.bitwise_count(self.words[word_index] & bit_mask - 1)
            )[is_set]
            if not len(unresolved := unresolved[~is_set]):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialise as little-endian uint64 values: level count, word count per level, then the bit array words."""
        return np.concatenate(
            [np.array([len(self.level_words)], "<u8"), self.level_words, self.words]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, int]:
        """Deserialise a hash from the start of ``data`` and return it with the number of bytes consumed."""
        level_words = np.frombuffer(data, "<u8", int.from_bytes(data[:8], "little"), 8)
        words = np.frombuffer(
            data, "<u8", int(level_words.sum()), 8 + level_words.nbytes
        )
        return cls(level_words, words), 8 + level_words.nbytes + words.nbytes


def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys) + np.uint64(level)) % np.uint64(64 * words)
    ).astype(np.int64)
