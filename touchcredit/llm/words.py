"""Hashes of the words of a text, computed with array operations.

Words are maximal runs of bytes other than ASCII white space.  A word's hash is
a polynomial over its bytes modulo 2**64, so the hashes of all words and of all
word beginnings follow from one running sum over the text.  The values depend
on nothing but the bytes: every worker computes the same ones.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 17
SPACES = b" \t\n\x0b\x0c\r"

_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(h: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    h = np.sort(h)
    return h[np.concatenate([np.ones(min(1, len(h)), bool), h[1:] != h[:-1]])]


def _blocks(data: bytes):
    start = 0
    while len(data) - start > BLOCK:
        end = start + BLOCK
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: bytes, fold: bool = True, heads: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Hash of each word in order, then for each length in ``heads`` the hashes
    of the first so many bytes of all longer words.  ``fold`` reads A-Z as a-z."""
    parts: list[list[np.ndarray]] = [[] for _ in range(1 + len(heads))]
    table = _FOLDED if fold else _VALUES
    for block in _blocks(data):
        a = np.frombuffer(block, np.uint8)
        space = np.ones(len(a) + 2, bool)
        space[1:-1] = _SPACE[a]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(a) + 1, np.uint64)
        np.cumsum(table[a] * _power(BASE, len(a)), out=sums[1:])
        back = _power(INVERSE, len(a) + 1)
        parts[0].append(mix((sums[ends] - sums[starts]) * back[starts]))
        for k, n in enumerate(heads, 1):
            s = starts[ends - starts > n]
            parts[k].append(mix((sums[s + n] - sums[s]) * back[s] + np.uint64(n)))
    return [np.concatenate(p) for p in parts]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; shorter texts have their whole sequence as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k:k + len(out)]
    return mix(out + np.uint64(size))
