"""Hashed character and word n-grams of a text, computed on whole arrays."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letters(text: str) -> np.ndarray:
    """The lower-case letters of ``text`` as code points, with one 0 before, between and after words."""
    points = np.frombuffer(("\n" + text.lower() + "\n").encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[points]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    keep[0] = True
    return np.where(is_letter, points, 0)[keep]


def character_ngrams(points: np.ndarray, sizes: range, bits: int) -> np.ndarray:
    """Hashes (below ``2 ** bits``) of the n-grams within words.

    ``points`` come from ``letters``; an n-gram may begin or end with the 0
    that marks a word's edge, so prefixes and suffixes have hashes of their own.
    """
    edge = np.cumsum(points == 0)
    rolling, found = points.astype(np.uint32), []
    for size in range(2, sizes.stop):
        rolling = rolling[:-1] * np.uint32(0x01000193) + points[size - 1:]
        if size in sizes and len(rolling):
            inner = edge[size - 2:len(rolling) + size - 2] == edge[:len(rolling)]
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append(mixed[inner] >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            factors = np.full(1 << int(n).bit_length(), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(text: str, run: int = 1 << 20) -> np.ndarray:
    """64-bit hashes of the lower-case words (runs of letters and digits) of ``text``, in order.

    All words are hashed at once: each is a difference of two prefix sums of
    a polynomial over the bytes, moved to the same power of the base. Long
    texts are hashed in runs of about ``run`` characters that end at a space.
    """
    if len(text) > run and (cut := text.find(" ", run)) >= 0:
        parts = [word_hashes(text[:cut], len(text))]
        while cut >= 0:
            end = text.find(" ", cut + run)
            parts.append(word_hashes(text[cut:end if end >= 0 else len(text)], len(text)))
            cut = end
        return np.concatenate(parts)
    raw = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace"), np.uint8)
    inside = _WORD_BYTES[raw]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    powers, inverse = _powers_of_base(len(raw))
    sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers)
    return mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts])


def word_ngrams(text: str, size: int = 5) -> np.ndarray:
    """The sorted set of hashed n-grams of ``size`` words; a shorter text is one n-gram."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        total = total * BASE + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total))
