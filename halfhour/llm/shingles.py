"""Hashing the words and word shingles of many texts at once, in numpy.

Texts are laid end to end as UTF-8 bytes and every word gets the 64-bit value of a polynomial over its bytes,
read from running sums, so no Python string is made per word. Words are runs of characters other than space
and ``\\t\\n\\v\\f\\r``; ASCII capitals count as small letters, other characters are taken as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed in slices of about this many bytes, which bounds a task's memory whatever its texts' length.
SLICE_BYTES = 1_000_000

_random = np.random.default_rng(20240101)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64, kept for the next slice."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)], dtype=np.uint64)
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _INVERSE)], dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit (the splitmix64 finish)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: Iterable[str | None], limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Texts as UTF-8, in runs of about ``limit`` bytes; a null text is an empty one."""
    held, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if held and size + len(data) > limit:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's first position among them (one more at the end)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    ends_at = np.cumsum([len(t) + 1 for t in texts])
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    powers, inverses = _power_tables(len(data))
    sums = _BYTE_VALUES[data]
    sums *= powers
    np.cumsum(sums, out=sums)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts])
    return hashes, np.r_[0, np.searchsorted(starts, ends_at)]


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words, but not none, has one shingle: all its words. One without words has none.
    """
    words, bounds = word_hashes(texts)
    joined = words.copy()
    for k in range(1, width):
        joined[: len(words) - k] = joined[: len(words) - k] * _BASE + words[k:]
    joined = mix(joined)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            sets.append(np.unique(joined[start : end - width + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for word in words[start:end]:
                whole = mix(whole * _BASE + word)
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
