"""Hashes of words, word windows and shingles for whole batches of texts at once.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. Every word of a
batch gets its 64-bit hash from one running sum over the bytes of the batch, so no word becomes
a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed together; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, 2 * SLICE_BYTES)
_INVERSES = _powers(_INVERSE, 2 * SLICE_BYTES)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and where each text's words begin (n + 1 offsets)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = _IS_SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
    fits = len(data) <= len(_POWERS)
    powers, inverses = (_POWERS, _INVERSES) if fits else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)))
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive values; empty where there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _BASE + words[i : i + n]
    return mixed(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of one text.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    if 0 < len(words) < width:
        return hash_windows(words, len(words)) + np.uint64(len(words))
    return np.unique(hash_windows(words, width))


def shingles_by_text(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of many texts at once, repeats included: the index of each one's text, and its hash.

    ``words`` and ``offsets`` come from :func:`hash_words`; the hashes equal those of :func:`shingle_set`.
    """
    sizes = np.diff(offsets)
    windows = hash_windows(words, width)
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(windows)]
    inside = np.arange(len(windows)) + width <= offsets[1:][owner]
    owners, found = [owner[inside]], [windows[inside]]
    for n in range(1, width):
        short = np.flatnonzero(sizes == n)
        if len(short):
            owners.append(short)
            found.append(hash_windows(words, n)[offsets[short]] + np.uint64(n))
    return np.concatenate(owners), np.concatenate(found)


def distinct_by_owner(owner: np.ndarray, found: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each owner's distinct values, sorted by ``weight`` (below 256, the same for equal values), then value.

    Returns owners, the start of each one's values, their number, and all values.
    """
    order = np.lexsort((found, owner if weight is None else owner * 256 + weight))
    owner, found = owner[order], found[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    owner, found = owner[fresh], found[fresh]
    first = np.ones(len(owner), bool)
    first[1:] = owner[1:] != owner[:-1]
    starts = np.flatnonzero(first)
    return owner[starts], starts, np.diff(np.append(starts, len(owner))), found


def text_slices(texts: Sequence[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of a batch of UTF-8 texts, each with the index of its first text; null becomes empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1]) + 1
        if size >= SLICE_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def words_by_text(texts: Sequence[bytes | None], lower: bool = False) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Index, bytes and word hashes of each UTF-8 text; ``lower`` folds A-Z first."""
    for first, held in text_slices(texts):
        if lower:
            held = [t.lower() for t in held]
        hashes, offsets = hash_words(held)
        for i, text in enumerate(held):
            yield first + i, text, hashes[offsets[i] : offsets[i + 1]]
