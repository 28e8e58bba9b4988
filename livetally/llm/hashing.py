"""Hashes of all words of a text at once, for use inside Python tasks.

A word's hash is a polynomial in its bytes modulo 2**64, mixed at the end. Numpy finds the
words of a whole buffer and hashes them without a Python loop, so a task spends a few
nanoseconds per byte.
"""

from __future__ import annotations

import re

import numpy as np

# Bytes hashed in one go; work arrays take about 40 times this.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """Splits UTF-8 text into words at ``separators`` (ASCII bytes) and hashes each word.

    With ``fold_case`` the letters A-Z count as a-z.
    """

    def __init__(self, separators: bytes, fold_case: bool = True):
        self._values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self._values = self._values[_LOWER]
        self._values |= np.uint64(1)  # so no byte of a word counts as zero
        self._values[list(separators)] = 0
        self._cut = re.compile(b"[" + re.escape(separators) + b"]")
        self._up, self._down = _powers(_BASE, 64), _powers(_INVERSE, 64)

    def _piece(self, data: bytes) -> np.ndarray:
        if len(data) > len(self._up):
            size = max(len(data), PIECE_BYTES)
            self._up, self._down = _powers(_BASE, size), _powers(_INVERSE, size)
        values = self._values[np.frombuffer(data, dtype=np.uint8)]
        inside = np.concatenate(([False], values != 0))
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        return mix(np.add.reduceat(values * self._up[: len(values)], starts) * self._down[starts])

    def words(self, data: bytes) -> np.ndarray:
        """One hash per word, in order. Long texts are cut between words."""
        parts, at = [], 0
        while len(data) - at > PIECE_BYTES:
            cut = self._cut.search(data, at + PIECE_BYTES)
            end = cut.end() if cut else len(data)
            parts.append(self._piece(data[at:end]))
            at = end
        parts.append(self._piece(data[at:]))
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def white_space_words(fold_case: bool = True) -> WordHasher:
    """Words are runs of anything but space, tab, line and page breaks."""
    return WordHasher(b"\t\n\v\f\r ", fold_case)


def letter_digit_words() -> WordHasher:
    """Words are runs of ASCII letters, digits and all characters beyond ASCII."""
    return WordHasher(bytes(b for b in range(128) if not chr(b).isalnum()))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes; empty if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:count].copy()
    for i in range(1, n):
        out = out * np.uint64(_BASE) + words[i:i + count]
    return mix(out)
