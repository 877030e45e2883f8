"""A minimal perfect hash function (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array. A key's slot is the number of set bits before its own, so n keys map
to exactly the slots 0 to n - 1, using about 3.3 bits per key and 1.6 probes on average.
"""

import numpy as np

from ledgerwash.functions.hashing import mix64

NO_SLOT = -1

_KEYS_PER_WORD = 32


class PerfectHash:
    """A hash function defined by its bit array sizes, in 64-bit words, and the words themselves."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self._sizes, self._words = sizes, words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function for distinct 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash function needs distinct keys.")
        sizes, words = [], [np.empty(0, "<u8")]
        while len(keys):
            size = len(keys) // _KEYS_PER_WORD + 1
            positions = _hash_to_bit_positions(keys, len(sizes), size)
            is_unique = np.bincount(positions, minlength=64 * size) == 1
            sizes.append(size)
            words.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(np.array(sizes, "<u8"), np.concatenate(words))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        """Serialize the array count, sizes and words as little-endian 64-bit integers."""
        num_levels = np.array([len(self._sizes)], "<u8")
        return np.concatenate([num_levels, self._sizes, self._words]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to ``NO_SLOT`` or to another key's slot."""
        slots = np.full(len(keys), NO_SLOT)
        pending, word_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self._sizes.tolist()):
            positions = _hash_to_bit_positions(keys[pending], level, size)
            word_idx = word_offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = (self._words[word_idx] & mask) != 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + size
            if not len(pending):
                break
        return slots


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(level))
    return (hashes % np.uint64(64 * num_words)).view(np.int64)
