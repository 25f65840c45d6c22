"""64-bit hashes of words and word sequences, computed for many texts at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240607)
#: A random value for every byte, and the same with A-Z as a-z.
BYTE_VALUES = _rng.integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in texts that follow each other in `data`, and how many come before the end of
    each text (with a zero in front). Words are runs of bytes other than those `between` them, ASCII white space."""
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """A hash of each word; by default A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    skipped = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(skipped, sizes)
    letters = values[data[place + np.repeat(starts, sizes)]] * powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(letters, skipped) + sizes.astype(np.uint64))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0xE7037ED1A0B428DB) + right)
