"""Hashes of all words of a text buffer at once."""

from __future__ import annotations

import numpy as np

from ..functions.worker import kept

_PRIME = 0x9E3779B97F4A7C15
ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    store = kept("powers", dict)
    if len(store.get("p", ())) < n:
        for name, base in (("p", _PRIME), ("i", pow(_PRIME, -1, 1 << 64))):
            store[name] = np.multiply.accumulate(np.full(max(n, 1 << 20), base, np.uint64))
    return store["p"], store["i"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def hash_words(buf: np.ndarray, space: np.ndarray = ASCII_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every run of bytes outside ``space`` (a table of 256 flags)."""
    inside = ~space[buf]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    power, inverse = _powers(len(buf) + 1)
    sums = np.empty(len(buf) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * power[:len(buf)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * inverse[starts])


def chunks(texts: list[str | None], limit: int = 1 << 20):
    """Ranges of consecutive texts of about ``limit`` bytes, each as ``(first, count, bytes, byte lengths)``."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        held.append(raw)
        size += len(raw)
        if size >= limit or i == len(texts) - 1:
            yield first, len(held), held, np.array([len(h) for h in held])
            first, size, held = i + 1, 0, []
