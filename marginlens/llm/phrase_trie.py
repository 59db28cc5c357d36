"""Counting sequences of word ids in bounded memory: a shallow trie over hash containers.

A key is a few 64-bit word ids.  The root branches on the language and the prefix
partition, which follows from the first word and some bits of the second.  Below it hang hash containers;
one that grows too large bursts into a node that branches on the next word's id.  When
all of them together are full, the largest subtrees leave as sorted runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

#: Entries that make a container burst, and entries of a whole trie that make it spill.
BURST = 1 << 13
CAPACITY = 1 << 19
#: Children of a burst container.
BRANCHES = 16


def partition(ids: np.ndarray, partitions: int) -> np.ndarray:
    """The prefix partition of each key (a row of ids).  Keys with one frequent first word spread over 16."""
    prefix = ids[:, 0] + (ids[:, 1] >> np.uint64(60)) if ids.shape[1] > 1 else ids[:, 0]
    return (prefix % np.uint64(partitions)).astype(np.int64)


class _Node:
    """A hash container, or once it has burst, one child for each value of a digit of the next word."""

    def __init__(self, depth: int, words: int):
        self.depth, self.words = depth, words
        self.counts: Counter = Counter()
        self.children: list[_Node] = []

    def add(self, ids: np.ndarray, times: np.ndarray | None = None) -> int:
        """Counts the keys; returns how many new entries that made."""
        if self.children:
            digit = (ids[:, self.depth] % np.uint64(BRANCHES)).astype(np.uint8)
            order = np.argsort(digit, kind="stable")
            bounds = np.searchsorted(digit[order], np.arange(BRANCHES + 1))
            parts = (order[a:b] for a, b in zip(bounds, bounds[1:]))
            return sum(child.add(ids[part], None if times is None else times[part]) for child, part in zip(self.children, parts) if len(part))
        before = len(self.counts)
        keys = np.ascontiguousarray(ids).view(f"V{8 * self.words}").ravel().tolist()
        self.counts.update(keys if times is None else dict(zip(keys, times.tolist())))
        made = len(self.counts) - before
        if len(self.counts) > BURST and self.depth < self.words:
            held, times = self._flat()
            self.counts = Counter()
            self.children = [_Node(self.depth + 1, self.words) for _ in range(BRANCHES)]
            self.add(held, times)
        return made

    def _flat(self) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(self.counts), dtype=np.uint64).reshape(-1, self.words)
        return ids, np.fromiter(self.counts.values(), dtype=np.int64, count=len(self.counts))

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys below this node and their counts."""
        if not self.children:
            return self._flat()
        return tuple(map(np.concatenate, zip(*(child.flat() for child in self.children), strict=True)))


def merged(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    order = np.lexsort(ids.T[::-1])
    ids, counts = ids[order], counts[order]
    starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]).any(axis=1))[: len(ids)])
    return ids[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class PhraseTrie:
    """Counts keys of ``words`` ids each; ``add`` and ``spill`` yield (language, partition, ids, counts) runs in ascending order."""

    def __init__(self, words: int, partitions: int, capacity: int = CAPACITY):
        self.words, self.partitions, self.capacity = words, partitions, capacity
        self.roots: dict[tuple[str, int], _Node] = {}
        self.sizes: Counter = Counter()

    def add(self, lang: str, ids: np.ndarray) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        to = partition(ids, self.partitions)
        order = np.argsort(to, kind="stable")
        present, starts = np.unique(to[order], return_index=True)
        for at, part in zip(present.tolist(), np.split(order, starts[1:]) if len(starts) else []):
            root = lang, at
            self.sizes[root] += self.roots.setdefault(root, _Node(min(1, self.words - 1), self.words)).add(ids[part])
        if self.sizes.total() > self.capacity:
            yield from self.spill(self.capacity // 2)

    def spill(self, leave: int = 0) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Empties whole subtrees, the largest first, until ``leave`` entries are left at most."""
        held = self.sizes.total()
        for root, size in self.sizes.most_common():
            if held <= leave:
                break
            yield *root, *merged(*self.roots.pop(root).flat())
            del self.sizes[root]
            held -= size
