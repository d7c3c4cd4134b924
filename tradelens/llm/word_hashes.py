"""64-bit hashes of words and word sequences, computed with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def hash_words(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text; ASCII white space divides words."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the sequences that the pairs of sequences form, in order."""
    return mix(left * _ODD + right)


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive words, by its first word.

    A run is made of two halves, and of one more word if its length is odd.
    """
    count = max(len(words) - length + 1, 0)
    if length < 2 or not count:
        return words[:count]
    half = length // 2
    halves = hash_windows(words, half)
    windows = join_hashes(halves[:count], halves[half : half + count])
    return join_hashes(windows, words[length - 1 :]) if length % 2 else windows


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:])
