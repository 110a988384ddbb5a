"""64-bit hashes of the words and word shingles of whole texts, for use inside Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

# Multipliers of a 64-bit finaliser (SplitMix64): every input bit affects every output bit.
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text, in order, with A-Z lower-cased; none for a null text.

    Words are split at space and the controls from tab to carriage return, which is what ``bytes.split`` does.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``k`` words.

    A text of fewer words, but at least one, has its whole sequence as its only shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    k = min(k, len(words))
    runs = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        runs = mix64(runs * _STEP + words[i: len(words) - k + 1 + i] + np.uint64(k))
    return np.unique(runs)
