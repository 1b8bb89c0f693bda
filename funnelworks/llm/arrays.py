"""NumPy helpers for ragged arrays (flat values plus offsets) and vectorized key lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class IntHashTable:
    """An open-addressing hash table from 64-bit keys to non-negative integers, backed by two flat arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, keys.dtype)
        self._values = np.full(1 << self._bits, -1, np.int32)
        slots = self._home(keys)
        while len(keys):
            insertable = np.flatnonzero(self._values[slots] < 0)
            inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
            self._keys[slots[inserted]], self._values[slots[inserted]] = (
                keys[inserted],
                values[inserted],
            )
            keys, values, slots = (
                np.delete(pending, inserted)
                for pending in (keys, values, self._after(slots))
            )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._home(keys)
        result = self._values[slots]
        probing = np.flatnonzero((result >= 0) & (self._keys[slots] != keys))
        slots = slots[probing]
        while len(probing):
            slots = self._after(slots)
            result[probing] = values = self._values[slots]
            is_collision = (values >= 0) & (self._keys[slots] != keys[probing])
            probing = probing[is_collision]
            slots = slots[is_collision]
        return result

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
