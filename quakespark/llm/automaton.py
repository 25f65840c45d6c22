"""A minimal acyclic transducer: words to lists of integers, in one file that processes map and share.

Words share their beginnings and, through equal states, their endings. Each transition knows how many
words come before those behind it, so the walk over a word also yields its number, which finds its output.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np


class _Builder:
    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        self.words: list[int] = []

    def state(self, final: bool, arcs: list[tuple[int, int]]) -> int:
        """The one state with these arcs (byte, target) and this finality."""
        key = (final, tuple(arcs))
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(key)
            self.words.append(final + sum(self.words[target] for _, target in arcs))
        return self.known[key]


def write(path: str, outputs: dict[bytes, Iterable[int]]) -> None:
    """Compile a non-empty mapping of words to outputs into the file `path`."""
    build = _Builder()
    words = sorted(outputs)
    # The open states along the last word; closing one makes it final and shared.
    path_states: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path_states) > depth + 1:
            done = build.state(*path_states.pop())
            path_states[-1][1].append((last[len(path_states) - 1], done))

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(common)
        path_states += [[False, []] for _ in word[common:]]
        path_states[-1][0] = True
        last = word
    close(0)
    root = build.state(*path_states[0])

    used = sorted({byte for _, arcs in build.states for byte, _ in arcs})
    classes = np.zeros(256, np.uint32)
    classes[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    arcs_to = np.zeros((len(build.states) + 1, width), np.uint32)  # state 0 is a dead end
    before = np.zeros_like(arcs_to)
    for number, (final, arcs) in enumerate(build.states, 1):
        skipped = int(final)
        for byte, target in arcs:
            arcs_to[number, classes[byte]], before[number, classes[byte]] = target + 1, skipped
            skipped += build.words[target]
        before[number, 0] = final
    lists = [np.fromiter(outputs[word], np.uint32) for word in words]
    ends = np.cumsum([0, *map(len, lists)], dtype=np.uint32)
    head = np.array([width, len(arcs_to), root + 1, len(words)], np.uint32)
    with open(path, "wb") as file:
        for part in (head, classes, arcs_to, before, ends, *lists):
            file.write(part.tobytes())


class Transducer:
    """Looks words up in a file made by `write`, mapped into memory and not read as a whole."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).cast("I")
        self.width, states, self.root, words = data[:4]
        self.classes = data[4:260].tolist()
        cells, at = states * self.width, 260
        self.arcs, self.before = data[at : at + cells], data[at + cells : at + 2 * cells]
        at += 2 * cells
        self.ends, self.outputs = data[at : at + words + 1], data[at + words + 1 :]

    def get(self, word: bytes) -> memoryview | None:
        """The output of a word, or None if it is not in the lexicon."""
        state, number, width = self.root, 0, self.width
        for byte in word:
            cell = state * width + self.classes[byte]
            number += self.before[cell]
            state = self.arcs[cell]
            if not state:
                return None
        if not self.before[state * width]:
            return None
        return self.outputs[self.ends[number] : self.ends[number + 1]]
