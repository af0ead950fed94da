"""Hashes of words and word n-grams, computed with numpy over a whole text.

Words are runs of characters other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
#: By whether signs belong to words: which bytes do, and a number for each byte.
_TABLES = {signs: (~gap, np.where(gap, np.uint64(0), _BYTE)) for signs, gap in ((True, _SPACE), (False, _SIGNS))}
_PLACE = [_RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(n: int) -> np.ndarray:
    """One odd factor per position in a word (or of a word in a sequence)."""
    while len(_PLACE[0]) < n:
        more = mix(np.arange(len(_PLACE[0]), 2 * len(_PLACE[0]), dtype=np.uint64) + _PLACE[0][0])
        _PLACE[0] = np.concatenate([_PLACE[0], more | np.uint64(1)])
    return _PLACE[0][:n]


def word_hashes(text: str | None, *, signs: bool = True) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order; empty without words.
    Without ``signs``, ASCII punctuation separates words too."""
    in_word, number = _TABLES[signs]
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(in_word, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    first, steps = starts[0], np.diff(starts, append=len(data))
    place = np.arange(len(data) - first) - np.repeat(starts - first, steps)
    terms = np.take(number, data[first:])
    terms *= np.take(_places(int(steps.max())), place)
    return mix(np.add.reduceat(terms, starts - first) + (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words, in order; a shorter text gives one
    hash of all its words, an empty one none."""
    if not len(words):
        return words
    width = min(n, len(words))
    factors = _places(n + 1)
    count = len(words) - width + 1
    total = np.repeat(factors[n:n + 1] * np.uint64(width), count)
    for i in range(width):
        total += words[i:i + count] * factors[i]
    return mix(total)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct n-gram hashes of a text."""
    return np.unique(ngram_hashes(word_hashes(text), n))
