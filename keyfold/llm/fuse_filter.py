"""Binary fuse filters: Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022).

A filter is a byte array in which each key's three slots, in three consecutive segments, XOR to the key's fingerprint.
It is immutable, uses 9 to 10 bits per key, and has no false negatives and a false positive rate of 1/256.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    """A static approximate membership filter for 64-bit keys."""

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned 64-bit keys, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper, for three slots per key.
        segment_length = 2 ** min(18, math.floor(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        slot_count = max(3, math.ceil(capacity / segment_length)) * segment_length
        for seed in itertools.count():
            positions, fingerprints = _hash(keys, seed, segment_length, slot_count)
            layers = _peel(positions, slot_count)
            if sum(len(layer) for layer, _ in layers) == len(keys):
                break
        slots = np.zeros(slot_count, np.uint8)
        for layer, assigned_slots in reversed(layers):
            slots[assigned_slots] = fingerprints[layer] ^ np.bitwise_xor.reduce(
                slots[positions[:, layer]]
            )
        return cls(seed, segment_length, slots.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        positions, fingerprints = _hash(
            keys, self.seed, self.segment_length, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[positions])
            == fingerprints
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _hash(
    keys: np.ndarray, seed: int, segment_length: int, slot_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot positions, with shape ``(3, len(keys))``, and their fingerprints."""
    hash1 = mix64(keys + np.uint64(seed))
    hash2 = mix64(hash1)
    segment = (hash1 >> 8) % (slot_count // segment_length - 2)
    positions = [
        (segment + step) * segment_length + (hash2 >> (18 * step)) % segment_length
        for step in range(3)
    ]
    return np.array(positions, np.int64), hash1.astype(np.uint8)


def _peel(
    positions: np.ndarray, slot_count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Peel the keys into layers, pairing each key with a slot that only it maps to once earlier layers are removed."""
    degrees = np.bincount(positions.ravel(), minlength=slot_count)
    # When a slot has one key left, the sum of its key indices is that key's index.
    key_index_sums = np.zeros(slot_count, np.int64)
    np.add.at(
        key_index_sums, positions.ravel(), np.tile(np.arange(positions.shape[1]), 3)
    )
    layers = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        layer, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((layer, singleton_slots[first_indices]))
        affected_slots = positions[:, layer].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(layer, 3))
        singleton_slots = affected_slots[degrees[affected_slots] == 1]
    return layers
