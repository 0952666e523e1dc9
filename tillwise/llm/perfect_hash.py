"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from collections.abc import Sequence
from itertools import count, repeat

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_MASK = 2**64 - 1


class PerfectHash:
    """Maps n distinct keys to n slots without collisions, so each lookup takes a single probe.

    Keys are bucketed by hash. Each bucket stores the displacement that maps its keys to free
    slots; a single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        self.size = len(keys)
        self._seed = next(
            s for s in count() if len(np.unique(_hashes(keys, s))) == self.size
        )
        self._displacements = self._displace(_hashes(keys, self._seed).tolist())
        self.keys = np.empty(self.size, object)
        self.keys[self._probe(keys)] = np.array(keys, object)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key, or -1 if the key is not in the table."""
        candidate_slots = self._probe(keys)
        return np.where(
            self.keys[candidate_slots] == np.array(keys, object), candidate_slots, -1
        )

    def _probe(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hashes(keys, self._seed)
        displacements = self._displacements[hashes % self.size]
        displaced_slots = _slot(
            hashes, displacements.astype(np.uint64), self.size
        ).astype(np.int64)
        return np.where(displacements < 0, -1 - displacements, displaced_slots)

    def _displace(self, hashes: list[int]) -> np.ndarray:
        buckets: dict[int, list[int]] = {}
        for key_hash in hashes:
            buckets.setdefault(key_hash % self.size, []).append(key_hash)
        displacements = np.zeros(self.size, np.int32)
        free_slots = set(range(self.size))
        for bucket, bucket_hashes in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_hashes) == 1:
                displacements[bucket] = -1 - free_slots.pop()
                continue
            for displacement in count():
                slots = {
                    _slot(key_hash, displacement, self.size)
                    for key_hash in bucket_hashes
                }
                if len(slots) == len(bucket_hashes) and slots <= free_slots:
                    break
            displacements[bucket] = displacement
            free_slots -= slots
        return displacements


def _hashes(keys: Sequence[bytes], seed: int) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys, repeat(seed)), np.uint64, len(keys))


def _slot(key_hash, displacement, size: int):
    """Map a hash and displacement to a slot. Accepts Python ints or unsigned integer arrays."""
    return (((key_hash ^ displacement) * _ODD_MULTIPLIER & _WORD_MASK) >> 32) % size
