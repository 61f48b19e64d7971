"""Words of a text as 64-bit hashes, and hashes of word runs.

A word is a run of characters other than ASCII white space, as ``bytes.split``
finds it in UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words whose hashes a worker keeps; frequent words come early, so later ones are hashed anew.
KEPT_WORDS = 1 << 17

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = h
        return h


_hashes = _Hashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same in every process."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; empty if there are fewer."""
    n = len(h) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out += h[i : i + n] * _ODD[i % len(_ODD)]
        if i % len(_ODD) == len(_ODD) - 1:
            out = mixed(out)
    return mixed(out)
