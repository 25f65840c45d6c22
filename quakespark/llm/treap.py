"""A K2-treap: a sparse grid of whole numbers as a compressed quadtree whose cells hold their largest value.

A cell of level l covers 2^l rows and 2^l columns. Only cells with a value exist; each knows which of its four
quarters do and where the first of them lies. `best_columns` adds up some rows and finds the columns with the
largest sums. The paths of all these rows descend together, range by range of columns, and the most promising
ranges first; ranges that can't reach the best sums so far are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Ranges of columns that descend in one step.
STEP = 512
#: For each set of quarters and each quarter: how many exist before it, or -1 if it doesn't exist.
_PLACE = np.array([[(held & ((1 << q) - 1)).bit_count() if held >> q & 1 else -1 for q in range(4)] for held in range(16)])


def _spread(x: np.ndarray) -> np.ndarray:
    """The lower 31 bits of each number with a zero bit in front of each."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Treap:
    """The grid with `values` (above 0) at distinct places (`rows`, `columns`)."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        code = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(code)
        code, values = code[order], values[order].astype(np.int64)
        quarters, first, most, below = [np.zeros(len(code), np.int8)], [np.zeros(len(code), np.int64)], [values], 0
        for _ in range(self.height if len(code) else 0):
            parent = code >> 2
            start = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
            quarters.append(np.bitwise_or.reduceat(1 << (code & 3), start).astype(np.int8))
            first.append(start + below)
            below += len(code)
            values = np.maximum.reduceat(values, start)
            most.append(values)
            code = parent[start]
        # The last cell stands for all that don't exist; the root comes before it.
        self.quarters, self.first, self.most = (np.concatenate([*held, [0]]) for held in (quarters, first, most))

    def _descend(self, cells: np.ndarray, low_half: np.ndarray) -> list[np.ndarray]:
        """The cells under `cells` (range, row) in the first and in the second half of each range."""
        held, first, none = self.quarters[cells], self.first[cells], len(self.most) - 1
        places = (_PLACE[held, low_half + half] for half in (0, 1))
        return [np.where(place >= 0, first + place, none) for place in places]

    def best_columns(self, rows: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The `k` columns with the largest sums over `rows`, and these sums, which are `least` or more. Of equal
        sums, the first columns come first."""
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.most) == 1 or not len(rows):
            return found, sums
        root = np.full((1, len(rows)), len(self.most) - 2)
        queue = [(-int(self.most[root].sum()), 0, self.height, np.zeros(1, np.int64), root)]
        pushed = 1
        while queue and -queue[0][0] >= least:
            _, _, level, column, cells = heapq.heappop(queue)
            if level == 0:
                found, sums = np.append(found, column), np.append(sums, self.most[cells].sum(axis=1))
                best = np.lexsort([found, -sums])[:k]
                found, sums = found[best], sums[best]
                if len(found) == k:
                    least = max(least, int(sums[-1]))
                continue
            halves = self._descend(cells, (rows >> (level - 1) & 1) * 2)
            cells, column = np.concatenate(halves), np.concatenate([2 * column, 2 * column + 1])
            bound = self.most[cells].sum(axis=1)
            order = np.argsort(-bound, kind="stable")
            order = order[: np.searchsorted(-bound[order], -least, side="right")]
            for start in range(0, len(order), STEP):
                some = order[start : start + STEP]
                heapq.heappush(queue, (-int(bound[some[0]]), pushed, level - 1, column[some], cells[some]))
                pushed += 1
        enough = sums >= least
        return found[enough], sums[enough]
