"""Hashed words and rolling word windows of whole texts, in NumPy."""

from __future__ import annotations

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words (as UTF-8 bytes), each computed once.

    ``fold`` lower-cases A to Z first. The memory starts afresh after ``most`` words.
    """

    def __init__(self, fold: bool, most: int = 1_500_000):
        super().__init__()
        self.fold, self.most = fold, most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.lower() if self.fold else word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the text's words; words end at space, tab and line or page breaks."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, by its first word."""
    if len(words) < length:
        return words[:0]
    total = np.zeros(len(words) - length + 1, np.uint64)
    for at in range(length):
        total = total * STEP + words[at:at + len(total)]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text counts as one shingle."""
    if 0 < len(words) < length:
        return windows(words, len(words))
    return np.unique(windows(words, length))
