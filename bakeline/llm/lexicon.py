"""A minimal acyclic transducer from words to token ids, laid out for memory-mapping.

Words with a common prefix share states from the start and words with a common suffix
share them towards the end. Each edge carries the number of words that sort before those
beyond it, so the sum along a word's path is the word's rank, which addresses its ids.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """Serialise ``(word, ids)`` entries; words must be distinct and not empty."""
    entries = sorted(entries)
    frozen: dict[tuple, int] = {}  # (final, edges) -> state
    sizes: list[int] = []          # words accepted from a state
    states: list[tuple] = []

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        state = frozen.get(key)
        if state is None:
            state = frozen[key] = len(states)
            states.append(key)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return state

    path: list[list] = [[0, []]]   # states of the latest word that may still grow
    last = b""
    for word, _ in entries:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(node)))
        path.extend([0, []] for _ in word[shared:])
        path[-1][0] = 1
        last = word
    while len(path) > 1:
        node = path.pop()
        path[-1][1].append((last[len(path) - 1], freeze(node)))
    root = freeze(path[0])

    labels, first, final, target, before = bytearray(), array("I"), array("I"), array("I"), array("I")
    for is_final, edges in states:
        first.append(len(labels))
        final.append(is_final)
        rank = is_final
        for label, to in edges:
            labels.append(label)
            target.append(to)
            before.append(rank)
            rank += sizes[to]
    first.append(len(labels))
    offsets, ids = array("I", [0]), array("I")
    for _, word_ids in entries:
        ids.extend(word_ids)
        offsets.append(len(ids))
    parts = [first, final, target, before, offsets, ids]
    head = array("I", [root, *map(len, parts)])
    return b"".join(p.tobytes() for p in (head, *parts)) + bytes(labels)


class Lexicon:
    """Looks words up in a compiled lexicon without loading it into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self._map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map)[: len(self._map) // 4 * 4].cast("I")
        self._root, at = numbers[0], 7
        parts = []
        for size in numbers[1:7]:
            parts.append(numbers[at:at + size])
            at += size
        self._first, self._final, self._target, self._before, self._offsets, self._ids = parts
        self._labels = at * 4

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian 32-bit integers, or None if it is unknown."""
        state, rank, labels, first = self._root, 0, self._labels, self._first
        find = self._map.find
        for i in range(len(word)):
            edge = find(word[i:i + 1], labels + first[state], labels + first[state + 1]) - labels
            if edge < 0:
                return None
            rank += self._before[edge]
            state = self._target[edge]
        if not self._final[state]:
            return None
        return self._ids[self._offsets[rank]:self._offsets[rank + 1]].tobytes()
