"""Word shingles of whole texts as 64-bit hashes, computed a block of text at a time.

A text is lower-cased in A-Z and cut into words at ASCII white space.  Its set
holds the hashes of its distinct runs of ``k`` words; a text of fewer words is
one shingle as a whole, and a text without words has none.  The hash of a word
is a polynomial over its bytes, so one running sum over a block gives every
word's hash without a Python step per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 18
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_GAP = re.compile(rb"[\x09-\x0d ]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    up = np.full(n + 1, base, np.uint64)
    down = np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``text``, which is read in blocks that end between words."""
    hashes, starts, at = [], [], 0
    while at < len(text):
        end = at + BLOCK_BYTES
        gap = _GAP.search(text, end) if end < len(text) else None
        end = gap.start() if gap else len(text)
        part = np.frombuffer(text, np.uint8, end - at, at)
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~_SPACE[part]
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = _powers(max(BLOCK_BYTES, 1 << len(part).bit_length()))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def _grouped(texts: list[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > BLOCK_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def shingle_sets(texts: list[bytes], k: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for group in _grouped(texts):
        words, starts = word_hashes(b" ".join(group).lower())
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in group)]))
        runs = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for j in range(k):
            runs += words[j : j + len(runs)] * _PLACE[j]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= k:
                yield np.unique(runs[a : b - k + 1])
            else:
                short = words[a:b]
                yield mix((short * _PLACE[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else short
