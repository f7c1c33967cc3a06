"""Words of a text as 64-bit hashes, and hashes of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

KNOWN_WORDS = 1 << 20

#: Odd factors, one for each place in a run of words.
FACTORS = np.array([xxhash.xxh3_64_intdigest(b"place %d" % i) | 1 for i in range(16)], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``KNOWN_WORDS`` of them, then from new."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def utf8(text: str | None) -> bytes:
    """The bytes of a text; a null text is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * FACTORS[0]
    for i in range(1, size):
        total = total + words[i : i + n] * FACTORS[i]
    return mixed(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, ascending; a shorter text is one run of its own length."""
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) ^ FACTORS[len(words) : len(words) + 1]
    return np.unique(window_hashes(words, size))
