"""Word and shingle hashes of whole Arrow text columns, computed on their byte buffers.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
folded to a-z. The functions work on arrays over many documents at once: a document costs
a few array operations on its bytes instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
IS_WORD = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)
FOLDED = (np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1).astype(np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Small enough for the arrays of one step to stay in a processor's cache.
HASHED_AT_ONCE = 1 << 12
SLICE_BYTES = 1 << 18


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted different values of an array."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them serve as a hash."""
    x = x ^ np.uint64(seed * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(texts: pa.Array, at_most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive pieces of a text column with about ``at_most`` bytes each.

    No document is split, so a longer one is a piece of its own. Null texts become empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + at_most, "right")) - 1)
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a piece from ``slices`` and the offsets of its documents in them."""
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if texts.buffers()[2] is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8, ends[-1] - ends[0], ends[0])
    return data, ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the column, and where each document's words begin.

    The second array has one entry more than there are documents.
    """
    data, ends = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    change = inside[1:] != inside[:-1]
    borders = np.zeros(len(data) + 1, bool)
    borders[ends] = True
    borders &= inside[1:] & inside[:-1]
    starts = np.flatnonzero((change & inside[1:]) | borders)
    stops = np.flatnonzero((change & inside[:-1]) | borders)
    hashes = np.empty(len(starts), np.uint64)
    steps = range(0, len(starts), HASHED_AT_ONCE)
    longest = max((stops[lo : lo + HASHED_AT_ONCE][-1] - starts[lo] for lo in steps), default=1)
    up, down = powers(BASE, longest), powers(BASE_INVERSE, longest)
    for lo in steps:
        a, b = starts[lo : lo + HASHED_AT_ONCE], stops[lo : lo + HASHED_AT_ONCE]
        n = b[-1] - a[0]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(FOLDED[data[a[0] : b[-1]]] * up[:n], out=sums[1:])
        hashes[lo : lo + len(a)] = (sums[b - a[0]] - sums[a - a[0]]) * down[a - a[0]]
    return mix(hashes), np.searchsorted(starts, ends)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words, and where each document's begin.

    A document of fewer words has a single run of all of them; one without words has none.
    """
    counts = np.diff(bounds)
    stop = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    out = np.zeros(len(words), np.uint64)
    for j in range(size):
        shifted = np.zeros(len(words), np.uint64)
        shifted[: max(0, len(words) - j)] = words[j:]
        shifted[at + j >= stop] = 0
        out = out * np.uint64(BASE) + shifted
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    kept = at - np.repeat(bounds[:-1], counts) < np.repeat(runs, counts)
    return mix(out[kept]), np.concatenate([[0], np.cumsum(runs)])
