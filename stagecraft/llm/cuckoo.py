"""A cuckoo filter over 64-bit hashes, filled, probed and emptied in batches."""

from __future__ import annotations

import numpy as np

SLOTS = 4
LOAD = 0.8
MAX_KICKS = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; 0 marks a free slot.

    A hash may be added several times and removed as often.  ``contains`` never
    misses an added hash; it errs on about one foreign hash in 8,000.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, n) / (SLOTS * LOAD)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _prints(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = hashes.astype(np.uint64)
        prints = (h >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        # The lowest bits may be the same in all hashes of a shard.
        return prints, ((h >> np.uint64(16)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        step = (prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
        return buckets ^ (step & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first = self._prints(hashes)
        second = self._other(first, prints)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add all hashes, or none and return False when they don't fit."""
        before = self.table.copy()
        prints, buckets = self._prints(hashes)
        for kick in range(MAX_KICKS):
            if not len(prints):
                return True
            at, chosen = np.unique(buckets, return_index=True)  # one for each bucket at a time
            free = self.table[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), kick % SLOTS)
            out = self.table[at, slot]
            self.table[at, slot] = prints[chosen]
            rest = np.ones(len(prints), bool)
            rest[chosen] = False
            moved = out != 0
            prints, buckets = (np.concatenate([prints[rest], out[moved]]),
                               np.concatenate([self._other(buckets[rest], prints[rest]), self._other(at[moved], out[moved])]))
        if len(prints):
            self.table = before
        return not len(prints)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one copy of each hash; every hash must have been added before."""
        prints, first = self._prints(hashes)
        for fingerprint, a, b in zip(prints, first, self._other(first, prints)):
            for bucket in (a, b):
                slot = np.flatnonzero(self.table[bucket] == fingerprint)
                if len(slot):
                    self.table[bucket, slot[0]] = 0
                    break
