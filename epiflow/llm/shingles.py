"""Word shingles of a text as sets of 64-bit hashes, computed in NumPy.

A word is a run of bytes other than space and the control characters 9 to 13;
the letters A to Z count as lower case.
"""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """Powers 0 to n of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[sign]) <= n:
        steps = np.full(2 * n, pow(_BASE, sign, 2 ** 64), dtype=np.uint64)
        _powers[sign] = np.concatenate([np.ones(1, np.uint64), np.cumprod(steps)])
    return _powers[sign]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(_LOWER[data] * _power(1, len(data))[:len(data)])])
    return _mixed((sums[end] - sums[start]) * _power(-1, len(data))[start])


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; of all words, if fewer."""
    if len(words) == 0:
        return words
    size = min(len(words), SHINGLE_WORDS)
    last = len(words) - size + 1
    total = np.full(last, size, dtype=np.uint64)
    for k in range(size):
        total += words[k:last + k] * _PLACE[k]
    return np.unique(_mixed(total))


def content_key(words: np.ndarray) -> bytes:
    """Equal for texts with the same words in the same order."""
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()
