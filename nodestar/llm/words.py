"""Words and word shingles of texts, computed on whole batches of UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import xxhash

from nodestar.llm.tables import Memo

SHINGLE_WORDS = 5

# For each byte of UTF-8: A-Z become a-z; a-z, digits and non-ASCII stay; all else separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else
                   b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
# Odd multipliers, one for each place in a shingle.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                   0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
WORD_HASHES = Memo(xxhash.xxh3_64_intdigest)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(WORD_BYTES).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles_of(text: bytes | None) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE_WORDS`` words, repeats included.

    A text with fewer words has one shingle made of all of them; a text without
    words has none.
    """
    words = words_of(text)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(len(hashes), SHINGLE_WORDS)
    if not width:
        return hashes
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for place in range(width):
        out += hashes[place:len(hashes) - width + 1 + place] * PLACES[place]
    return mix(out)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two multisets of shingles: sum of smaller counts over sum of larger counts."""
    if not len(a) or not len(b):
        return 0.0
    x, n = np.unique(a, return_counts=True)
    y, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = int(np.minimum(n[i], m[j]).sum())
    return common / (len(a) + len(b) - common)
