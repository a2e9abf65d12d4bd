"""Words and word fingerprints shared by the text operators.

A word is a maximal run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``, which is what ``bytes.split()`` yields on UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Entries a fingerprint cache may hold before it starts anew; it only saves time.
CACHE_WORDS = 100_000

_FIRST, _BOTH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """64-bit fingerprints of UTF-8 words, remembered between documents."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, data: bytes) -> np.ndarray:
        """The fingerprint of every word of `data`, in order."""
        if len(self) > CACHE_WORDS:
            self.clear()
        words = data.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _followed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Fingerprints of sequences followed by others; their order matters."""
    h = ((first * _FIRST) ^ second) * _BOTH
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint of every window of `n` consecutive words; none if there are fewer.

    Windows of length 2k are put together from two of length k, so the cost
    grows with the logarithm of `n`.
    """
    if len(words) < n:
        return np.empty(0, np.uint64)
    result, covered, power, length = None, 0, words, 1
    while True:
        if n & length:
            later = power[covered:]
            result = power if result is None else _followed(result[: len(later)], later)
            covered += length
        if length * 2 > n:
            return mixed(result[: len(words) - n + 1])
        power = _followed(power[:-length], power[length:])
        length *= 2


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text has none."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")
