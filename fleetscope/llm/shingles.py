"""Hashed word shingles of whole texts, computed for many words at a time."""

from __future__ import annotations

import numpy as np

STEP = 1_000_000  # bytes of text hashed at once
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word between ASCII blanks."""
    out, at = [], 0
    while at < len(text):
        end = min(len(text), at + STEP)
        if end < len(text):  # go on to the end of the word
            ends = [i for i in (text.find(b, end) for b in (b" ", b"\n", b"\t")) if i >= 0]
            end = min(ends) if ends else len(text)
        codes = np.frombuffer(text, np.uint8, end - at, at)
        inside = ~_BLANK[codes]
        starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        if len(starts):
            letters = np.flatnonzero(inside)
            word = np.cumsum(np.isin(letters, starts, assume_unique=True)) - 1
            place = letters - starts[word]
            powers = np.cumprod(np.full(place.max() + 1, _BASE))
            first = np.searchsorted(letters, starts)
            out.append(mixed(np.add.reduceat(_VALUE[codes[letters]] * powers[place], first)))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole text if it has fewer; none without words."""
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, np.uint64(size))
    for i in range(size):
        runs = runs * _BASE + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(mixed(runs))
