"""A similarity join of token sets by traversing a signature tree against itself.

Sets are the leaves, similar ones side by side. Each node holds the OR-combined bitmap of its sets' tokens and the
range of their sizes. Two sets have no more tokens in common than their nodes' bitmaps have bits in common, plus the
tokens that share a bit with another one of their set. A pair of nodes for which that is too little is pruned with
all pairs of sets below it, and so is one whose sets are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BITS = 4096
#: Children of a node, and pairs of nodes opened in one step.
FAN, STEP = 8, 512


class Level(NamedTuple):
    """The nodes of one level: bitmaps, least size, most tokens that others have too, most tokens without a bit of
    their own, and the lowest and highest number of a group below."""

    bits: np.ndarray
    size: np.ndarray
    common: np.ndarray
    spare: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _parents(level: Level) -> Level:
    first = np.arange(0, len(level.size), FAN)
    joined = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
    return Level(*(how.reduceat(column, first, axis=0) for how, column in zip(joined, level)))


def _regroup(levels: list[Level], group: np.ndarray) -> None:
    low = high = group
    for i, level in enumerate(levels):
        if i:
            first = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
        levels[i] = level._replace(low=low, high=high)


def _open(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of nodes that may hold similar sets which aren't connected yet."""
    apart = (level.low[a] != level.high[a]) | (level.low[b] != level.high[b]) | (level.low[a] != level.low[b])
    a, b = a[apart], b[apart]
    shared = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(level.spare[a], level.spare[b])
    most = np.minimum(shared, np.minimum(level.common[a], level.common[b]))
    fits = (100 + percent) * most >= percent * (level.size[a] + level.size[b])
    return a[fits], b[fits]


def similar_links(nodes: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all `nodes` whose `sets` (sorted tokens) are similar by `percent` per cent or more, and no
    others. Nodes already connected are not linked again."""
    order = sorted(range(len(sets)), key=lambda i: sets[i][:2].tolist())
    size = np.array([len(sets[i]) for i in order])
    tokens, name, holders = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    # A token that no other set has can't be in common; it only counts in the size.
    some = holders[name] > 1
    owner, name = np.repeat(np.arange(len(order)), size)[some], name[some]
    common = np.bincount(owner, minlength=len(order))
    first = np.cumsum(common) - common

    bits = np.zeros((len(order), BITS // 64), np.uint64)
    np.bitwise_or.at(bits, (owner, name % BITS // 64), np.uint64(1) << (name % 64).astype(np.uint64))
    group = np.arange(len(order))
    levels = [Level(bits, size, common, common - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), group, group)]
    while len(levels[-1].size) > 1:
        levels.append(_parents(levels[-1]))

    marked = np.zeros(len(tokens), bool)
    queue = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while queue:
        depth, a, b = queue.pop()
        a, b = _open(levels[depth], a, b, percent)
        if depth:
            # The pairs of their children, those that are nearest to each other on top.
            child = np.arange(FAN)
            left = np.broadcast_to((FAN * a[:, None] + child)[:, :, None], (len(a), FAN, FAN)).ravel()
            right = np.broadcast_to((FAN * b[:, None] + child)[:, None, :], (len(a), FAN, FAN)).ravel()
            real = (left <= right) & (right < len(levels[depth - 1].size))
            left, right = left[real], right[real]
            far = np.argsort(left - right, kind="stable")
            queue += [(depth - 1, left[far[i : i + STEP]], right[far[i : i + STEP]]) for i in range(0, len(far), STEP)]
            continue
        found = False
        for i in np.unique(a):
            others = b[a == i]
            others = others[group[others] != group[i]]
            if not len(others):
                continue
            own = name[first[i] : first[i] + common[i]]
            marked[own] = True
            count = common[others]
            ends = np.cumsum(count)
            hits = np.append(0, np.cumsum(marked[name[np.arange(ends[-1]) + np.repeat(first[others] - ends + count, count)]]))
            marked[own] = False
            both = hits[ends] - hits[ends - count]
            for j in others[(100 + percent) * both >= percent * (size[i] + size[others])]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    found = True
                    yield nodes[order[i]], nodes[order[j]]
        if found:
            _regroup(levels, group)
