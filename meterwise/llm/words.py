"""Words of a text as every text operator here takes them."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd constant that spreads word codes over 64 bits before they are combined.
_SPREAD = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` codes: a polynomial in the codes, built by doubling.

    The hash of 2k codes is made from those of its two halves, so a window of any
    length takes a number of array operations that grows with its logarithm.
    """
    if len(codes) < n:
        return np.empty(0, np.uint64)
    total, done, power, weight = None, 0, codes.astype(np.uint64), _SPREAD
    length = 1
    while True:
        if n & length:
            size = len(codes) - n + 1
            part = power[done : done + size]
            total = part.copy() if total is None else total * np.uint64(weight) + part
            done += length
        if length * 2 > n:
            return mixed(total)
        power = power[:-length] * np.uint64(weight) + power[length:]
        weight = (weight * weight + 2 * length) % (1 << 64)
        length *= 2


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of near values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
