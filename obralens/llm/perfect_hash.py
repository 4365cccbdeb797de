"""A minimal perfect hash of byte strings (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obralens.llm.words import flatten_bytes, hash_spans, mix64, lengths_to_offsets

ONE = np.uint64(1)


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions.

    Keys are hashed into a bit array. Keys that do not collide set their bit; colliding keys are
    rehashed into a smaller array at the next level. A key's slot is the rank of its bit, i.e. the
    number of set bits before it.
    """

    def __init__(self, keys: pa.Array) -> None:
        pending = _hash_keys(keys)
        if len(np.unique(pending)) < len(pending):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(pending):
            size = 64 * (len(pending) // 32 + 1)
            bit_positions = _places(pending, len(levels), size)
            levels.append(np.bincount(bit_positions, minlength=size) == 1)
            pending = pending[~levels[-1][bit_positions]]
        self._borders = lengths_to_offsets([len(level) for level in levels])
        self._bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._bits))
        self._position_by_slot = np.argsort(self.slots(keys))
        self._keys = keys

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary valid slot."""
        hashes = _hash_keys(keys)
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(self._borders, np.diff(self._borders))
        ):
            block, bit = np.divmod(start + _places(hashes[pending], level, size), 64)
            bits = self._bits[block]
            mask = ONE << bit.astype(np.uint64)
            is_set = bits & mask != 0
            rank = self._set_before[block] + np.bitwise_count(bits & (mask - ONE))
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the original key array, or -1 if it is not a key."""
        positions = self._position_by_slot[self.slots(strings)]
        is_key = pc.equal(self._keys.take(positions), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, positions, -1)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(keys)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)
