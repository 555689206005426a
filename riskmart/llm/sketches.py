"""Shingle sets of texts and their similarity sketches, computed for many texts at once.

The sketch has a fixed number of coordinates, and two sets agree in each with a probability equal to their
Jaccard similarity. Every element is hashed into one coordinate a round, where the smallest hash of the first
round that reached it stays. After as many rounds as there are coordinates, a round is dealt to one coordinate
alone, so every coordinate fills however small the set is; large sets are done after a few rounds. Agreement
of two sketches therefore concentrates around the similarity as it does for independent coordinates.
"""

from __future__ import annotations

import numpy as np
import xxhash

from riskmart.llm.common import REMEMBERED, held


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """64-bit hashes of 64-bit numbers, another function for each ``salt``."""
    x = x ^ np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words in a UTF-8 text.

    Words are what ASCII white space separates, with A to Z in lower case. A text with fewer words than
    ``width`` has its whole sequence of words as its only shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(held("word hashes", _WordHashes).__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = mixed(out * np.uint64(0x9FB21C651E98DF25) + hashes[k : len(hashes) - width + 1 + k], 0)
    return np.unique(out)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each of ``sets``, none of which may be empty."""
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sets), size), empty, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    flat = out.reshape(-1)
    for turn in range(2 * size):
        if not len(elements):
            break
        h = mixed(elements, turn + 1)
        at = h % np.uint64(size) if turn < size else np.full(len(h), turn - size, np.uint64)
        at = owner * size + at.astype(np.int64)
        # the round leads, so a coordinate keeps what reached it first
        value = (np.uint64(turn) << np.uint64(50)) | (mixed(h, 0) >> np.uint64(14))
        np.minimum.at(flat, at, value)
        if turn % 4 == 3 or turn >= size:
            open_sets = (out == empty).any(axis=1)
            if not open_sets.all():
                left = open_sets[owner]
                owner, elements = owner[left], elements[left]
    return out
