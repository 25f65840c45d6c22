"""A cuckoo filter over 64-bit hashes that inserts and deletes whole arrays at once."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_ROUNDS = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """Holds 16-bit fingerprints, each in one of two buckets. `contains` never misses an inserted hash that
    was not deleted; about one in 10,000 others is reported too. Equal hashes are held as often as they
    were inserted, so callers insert a key once and delete it once."""

    def __init__(self, capacity: int):
        buckets = 1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * 0.8)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        held = cls(0)
        held.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        return held

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.asarray(hashes, np.uint64)
        prints = (hashes >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1  # zero marks a free slot
        return prints, (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        jump = (prints.astype(np.uint64) * _MIX) >> np.uint64(20)
        return buckets ^ (jump & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, buckets = self._places(hashes)
        here = (self.table[buckets] == prints[:, None]).any(axis=1)
        return here | (self.table[self._other(prints, buckets)] == prints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes; False if the table is too full, which leaves it unusable."""
        prints, buckets = self._places(hashes)
        random = np.random.default_rng(len(prints))
        for turn in range(MAX_ROUNDS):
            if not len(prints):
                return True
            # Each round serves one newcomer per bucket: it takes a free slot, or moves to its other bucket,
            # or in later rounds evicts a holder, which then moves on in its place.
            chosen = np.unique(buckets, return_index=True)[1]
            at, new = buckets[chosen], prints[chosen]
            free = self.table[at] == 0
            placed = free.any(axis=1)
            slot = np.where(placed, free.argmax(axis=1), random.integers(SLOTS, size=len(at)))
            if turn > 3:
                moving = self.table[at, slot]
                self.table[at, slot] = new
            else:
                moving = new
                self.table[at[placed], slot[placed]] = new[placed]
            moving, left = moving[~placed], at[~placed]
            waiting = np.ones(len(prints), bool)
            waiting[chosen] = False
            prints = np.concatenate([prints[waiting], moving])
            buckets = np.concatenate([buckets[waiting], self._other(moving, left)])
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before, each once."""
        for print_, bucket in zip(*self._places(hashes)):
            for at in (bucket, self._other(np.array([print_]), np.array([bucket]))[0]):
                slots = np.flatnonzero(self.table[at] == print_)
                if len(slots):
                    self.table[at, slots[0]] = 0
                    break


def build(hashes: np.ndarray) -> CuckooFilter:
    """A filter of distinct hashes, as large as they need."""
    capacity = len(hashes)
    while not (held := CuckooFilter(capacity)).insert(hashes):
        capacity *= 2
    return held
