"""Words of a text and hashes of runs of words, as numpy arrays.

The same words give the same hashes on every machine and in every session,
so they can be compared across tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np

_BLOCK_BYTES = 1 << 20
# Longer words are digested first, because every place in a word needs a weight of its own.
_LONG_WORD = 1 << 12

# Lower-cases A-Z and turns every other ASCII character that is not a letter or digit into a space.
_FOLDED = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32
    for c in range(256)
)


def folded_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased; null has none."""
    return text.encode().translate(_FOLDED).split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Runs of characters between ASCII white space, unchanged; null has none."""
    return text.encode().split() if text else []


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_WEIGHTS = mixed(np.arange(1, _LONG_WORD + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word; works in blocks, so a very long text needs little extra memory."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    long = np.flatnonzero(lengths > _LONG_WORD)
    words = list(words) if len(long) else words
    for i in long:
        words[i] = hashlib.blake2b(words[i]).digest()
        lengths[i] = len(words[i])
    out = np.empty(len(words), np.uint64)
    ends = np.cumsum(lengths)
    lo = 0
    while lo < len(words):
        before = ends[lo] - lengths[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, before + _BLOCK_BYTES)))
        part = lengths[lo:hi]
        starts = ends[lo:hi] - part - before
        data = np.frombuffer(b"".join(words[lo:hi]), np.uint8)
        place = np.arange(len(data)) - np.repeat(starts, part)
        out[lo:hi] = np.add.reduceat((data + np.uint64(1)) * _WEIGHTS[place], starts)
        lo = hi
    return mixed(out)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbours, made one; give the last result to ``mixed``."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, joined from runs of doubling length."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, runs, size, done = None, hashes, 1, 0
    while True:
        if n & size:
            piece = runs[done : done + count]
            out = piece if out is None else joined(out, piece)
            done += size
        if done == n:
            return mixed(out)
        runs = joined(runs[:-size], runs[size:])
        size *= 2
