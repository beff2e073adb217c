"""Fixed-length numeric descriptions of whole texts, computed in NumPy."""

from __future__ import annotations

import numpy as np

GRAM_BYTES = 4


def gram_profile(text: str, size: int) -> np.ndarray:
    """Shares of the text's hashed four-byte runs in ``size`` buckets (a power of two).

    The square root of each share is taken, so that the profile has length one.
    A text of fewer than four bytes gives zeros.
    """
    data = np.frombuffer(text.encode("utf-8"), np.uint8).astype(np.uint32)
    if len(data) < GRAM_BYTES:
        return np.zeros(size)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    shift = np.uint32(32 - (size.bit_length() - 1))
    counts = np.bincount((grams * np.uint32(0x9E3779B1)) >> shift, minlength=size)
    return np.sqrt(counts / len(grams))


def writing_style(text: str) -> list[float]:
    """Shares that tell prose from lists, shouting, repetition and symbol noise."""
    words = text.split()
    n, letters = max(len(words), 1), max(len(text), 1)
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    upper = int(((data >= 65) & (data <= 90)).sum())
    digits = int(((data >= 48) & (data <= 57)).sum())
    symbols = int(((data > 32) & (data < 127)).sum()) - digits - upper - int(((data >= 97) & (data <= 122)).sum())
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [len(set(words)) / n, repeats / n, upper / letters, digits / letters, symbols / letters,
            symbols / n, min(letters / n, 50) / 10, float(len(words) == 0)]
