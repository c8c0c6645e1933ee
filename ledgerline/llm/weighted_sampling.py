"""Consistent weighted samples of weighted term sets.

For each of k samples a term with weight S draws r and c from Gamma(2, 1) and b
from Uniform(0, 1), all fixed by the term and the sample number. With
t = floor(ln S / r + b), the term with the smallest ln c - r (t - b + 1) is taken,
together with its t. Two sets take the same (term, t) with a probability equal
to their generalised Jaccard similarity, sum of minima over sum of maxima.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.shingles import mix


#: Terms held in one block, so that a very long text needs no more memory than a short one.
_BLOCK = 2048
_SCALE = np.float32(2.0 ** -32)


def seeds(samples: int) -> np.ndarray:
    """Five odd 32-bit multipliers per sample, one for each uniform number that a term draws."""
    n = np.arange(1, 5 * samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(mix(n)) >> np.uint64(32)).astype(np.uint32).reshape(5, samples, 1) | np.uint32(1)


def _number(word: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Uniform numbers from 0 to 2**32."""
    drawn = (word * seed).view(np.int32).astype(np.float32)
    drawn += np.float32(2.0 ** 31 + 256)
    return drawn


def _gamma(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gamma(2, 1) numbers, minus the logarithm of a product of two uniform ones."""
    a *= b
    np.log(a, out=a)
    np.subtract(np.float32(64 * np.log(2)), a, out=a)
    return np.maximum(a, np.float32(1e-6), out=a)


def signature(terms: np.ndarray, weights: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """One 64-bit sample per seed of the set of distinct ``terms`` with positive ``weights``.

    The samples depend on the set alone, not on the order of its terms. An empty set gives zeros.
    """
    samples = seed.shape[1]
    best = np.full(samples, np.inf, np.float32)
    taken = np.zeros(samples, np.uint64)
    rows = np.arange(samples)
    for start in range(0, len(terms), _BLOCK):
        term = terms[start:start + _BLOCK]
        logs = np.log(weights[start:start + _BLOCK]).astype(np.float32)
        words = [mix(term + np.uint64(i)) for i in range(1, 4)]
        words = [half.astype(np.uint32) for w in words for half in (w, w >> np.uint64(32))]
        r = _gamma(_number(words[0], seed[0]), _number(words[1], seed[1]))
        cost = _gamma(_number(words[2], seed[2]), _number(words[3], seed[3]))
        np.log(cost, out=cost)
        b = _number(words[4], seed[4])
        b *= _SCALE
        t = logs / r
        t += b
        np.floor(t, out=t)
        b -= np.float32(1)
        np.subtract(t, b, out=b)
        b *= r
        cost -= b
        at = cost.argmin(axis=1)
        low = cost[rows, at]
        better = low < best
        best[better] = low[better]
        level = t[rows, at].astype(np.int64).astype(np.uint64)
        taken[better] = mix(term[at] + mix(level + np.uint64(1)))[better]
    return taken


def weighted_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> tuple[float, float]:
    """Similarity of two weighted sets, each sorted by distinct term, with their weights and without.

    With weights it is the sum of minima over the sum of maxima, without them shared terms over all terms.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = float(np.minimum(wa[i], wb[j]).sum())
    total = float(wa.sum()) + float(wb.sum()) - common
    return (common / total if total > 0 else 0.0), len(i) / max(len(a) + len(b) - len(i), 1)
