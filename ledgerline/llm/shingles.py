"""Word shingles of whole texts as 64-bit hashes, computed a slice of rows at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Bytes hashed at once, so that one very long text needs no more memory than many short ones.
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words start (one more entry than texts).

    Words are runs of bytes other than ASCII white space; a null text has none.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    cut = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[cut] = ~space[cut]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    edges = np.append(starts, len(data))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + _BLOCK, side="right")) - 1)
        lo, hi = edges[first], edges[last]
        place = np.arange(lo, hi) - np.repeat(edges[first:last], np.diff(edges[first:last + 1]))
        power = np.cumprod(np.full(int(place.max()) + 1, _STEP))
        value = _BYTE[data[lo:hi]] * power[place]
        value[space[lo:hi]] = 0
        hashes[first:last] = np.add.reduceat(value, edges[first:last] - lo)
        first = last
    return mix(hashes), np.searchsorted(starts, bounds)


def shingles(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and where each text's shingles start.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    out = np.zeros(len(words), np.uint64)
    full = max(len(words) - n + 1, 0)
    for j in range(n):
        out[:full] = out[:full] * _STEP + words[j:j + full]
    keep = np.arange(len(words)) + n <= np.repeat(starts[1:], counts)
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        power = np.cumprod(np.full(counts[i], _STEP))
        out[starts[i]], keep[starts[i]] = (words[starts[i]:starts[i + 1]] * power).sum(), True
    return mix(out[keep]), np.concatenate([[0], np.cumsum(keep)])[starts]
