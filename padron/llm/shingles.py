"""Hashed word shingles of whole texts.

Words are the runs of characters other than ASCII white space, with A-Z
lower-cased.  A text's set holds every distinct run of five words; a text with
fewer words has its whole word sequence as the only member; a text without
words has an empty set.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in text order.

    A word's hash is a polynomial in its bytes, read off one running sum over
    the text, so no Python object is made per word.
    """
    data = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=running[1:])
    back = np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((running[ends] - running[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    words = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    count = len(words) - width + 1
    out = np.full(count, np.uint64(width), dtype=np.uint64)
    for i in range(width):
        out = out * _BASE + words[i:i + count]
    return np.unique(mix(out))
