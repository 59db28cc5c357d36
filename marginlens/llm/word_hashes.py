"""64-bit hashes of the words of many texts at once, in numpy, for use inside tasks."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at once; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 booleans: which bytes are members."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_set(SPACES)
#: All ASCII but letters and digits: what parts words once punctuation is ignored.
IS_PUNCTUATION = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64."""
    return _powers(base, 1 << max(10, (size - 1).bit_length()))[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of each number spread over all 64 (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def word_spans(data: np.ndarray, parting: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    np.logical_not(parting[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def running(data: np.ndarray) -> np.ndarray:
    """Sums of the data's weighted bytes up to each place, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data) + 1)[:-1], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A hash of each span, the same for equal bytes wherever they stand."""
    sums = running(data) if sums is None else sums
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def chunks(texts: Sequence[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about CHUNK_BYTES together, each with the place of its first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        if held and size + len(text) > CHUNK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held


def hashed_words(texts: Sequence[bytes], parting: np.ndarray = IS_SPACE) -> Iterator[np.ndarray]:
    """For each text in turn, the hashes of its words in order."""
    for _, held in chunks(texts):
        data = np.frombuffer(b"\n".join(held), dtype=np.uint8)
        starts, ends = word_spans(data, parting)
        hashes = span_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in held)]))
        for a, b in pairwise(bounds):
            yield hashes[a:b]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes, in order."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + hashes[j : j + len(total)]
    return mixed(total)
