"""Words of a text as 64-bit hashes, and hashes of runs of words."""

from __future__ import annotations

import numpy as np

#: Words remembered by a worker before it starts afresh.
REMEMBERED = 200_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word -> XXH64 of its UTF-8 bytes, as a Python integer."""

    def __missing__(self, word) -> int:
        from xxhash import xxh64_intdigest
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: One memory for all operators that a worker runs.
word_hashes = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """One hash for each run of ``words`` consecutive word hashes."""
    n = max(len(hashes) - words + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = (out + hashes[i:i + n]) * _STEP
    return mixed(out)
