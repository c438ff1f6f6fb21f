"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import functools
import re

import numpy as np

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Bytes hashed at once.
BLOCK_BYTES = 1 << 20

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(2 * BLOCK_BYTES + 1, base, np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors))
    return tuple(found)


@functools.cache
def _bytes() -> np.ndarray:
    """Maps bytes to 0 for white space, else to their value plus 1, A-Z as a-z."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += 32
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; ``data`` holds at most twice ``BLOCK_BYTES``."""
    values = _bytes()[np.frombuffer(data, np.uint8)]
    inside = np.concatenate([[False], values != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


def _long_text(data: bytes) -> np.ndarray:
    """Word hashes of a text of any length, cut at white space.

    A single word longer than a block is hashed in parts.
    """
    found, at = [], 0
    while at < len(data):
        blank = _BLANK.search(data, at + BLOCK_BYTES, at + 2 * BLOCK_BYTES)
        end = blank.start() if blank else min(len(data), at + 2 * BLOCK_BYTES)
        found.append(_word_hashes(data[at:end])[0])
        at = end
    return np.concatenate(found)


def _shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    n = len(words) - size + 1
    found = np.full(n, size, np.uint64)
    for k in range(size):
        found = _mixed(found + words[k : k + n])
    return found


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct shingles of each UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle has them all as one; a text
    without words has none.
    """
    per_text: list[np.ndarray] = [np.empty(0, np.uint64)] * len(texts)
    batch: list[int] = []
    size = 0

    def flush() -> None:
        words, starts = _word_hashes(b" ".join(texts[i] for i in batch))
        ends = np.cumsum([len(texts[i]) + 1 for i in batch])
        for i, own in zip(batch, np.split(words, np.searchsorted(starts, ends[:-1]))):
            per_text[i] = own

    for i, text in enumerate(texts):
        if not text:
            continue
        if len(text) > BLOCK_BYTES // 2:
            per_text[i] = _long_text(text)
            continue
        if size + len(text) + 1 > BLOCK_BYTES:
            flush()
            batch, size = [], 0
        batch.append(i)
        size += len(text) + 1
    if batch:
        flush()
    return [np.unique(_shingle_hashes(w, min(SHINGLE_WORDS, len(w)))) if len(w) else w for w in per_text]
