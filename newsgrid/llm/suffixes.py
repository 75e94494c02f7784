"""Suffix arrays by induced sorting, with permuted common prefixes, in NumPy.

A suffix is S-type when it is smaller than the one after it, else L-type; an
LMS position is an S-type one after an L-type one.  Sorting the LMS suffixes is
enough: one pass over the buckets upwards induces the order of all L-type
suffixes and one downwards that of all S-type ones.  The LMS suffixes are sorted
by the same method, with their substrings' ranks as symbols.

Each step of a pass takes as many neighbouring buckets as do not induce each
other, about the square root of a text's length for large alphabets, and whole
runs of one symbol, so that its work is done by array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _types(t: np.ndarray) -> np.ndarray:
    """True where a suffix is S-type; the last one, the unique smallest symbol, is."""
    n = len(t)
    differs = np.flatnonzero(t[:-1] != t[1:])
    smaller = np.ones(n, bool)
    if len(differs):
        nxt = np.searchsorted(differs, np.arange(n - 1))
        inside = nxt < len(differs)
        at = differs[np.minimum(nxt, len(differs) - 1)]
        smaller[:-1] = np.where(inside, t[at] < t[at + 1], True)
    return smaller


def _with_runs(found: np.ndarray, t: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``found``, grouped by symbol, with the suffixes that start earlier in the same runs of one symbol.

    A suffix starting k places earlier comes k turns later.
    """
    sizes = before[found] + 1
    owner = np.repeat(np.arange(len(found)), sizes)
    back = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((back, t[found][owner]))
    return (found[owner] - back)[order]


def _steps(t: np.ndarray, induced: np.ndarray, sigma: int) -> list[tuple[int, int]]:
    """Ranges of symbols none of which induces another of its range; ``induced`` are places of smaller symbols than the one before."""
    least = np.full(sigma + 1, sigma)
    np.minimum.at(least, t[induced].astype(np.int64), t[induced - 1].astype(np.int64))
    limit = np.minimum.accumulate(least[::-1])[::-1].tolist()
    steps, c = [], 0
    while c < sigma:
        steps.append((c, max(limit[c], c + 1)))
        c = steps[-1][1]
    return steps


def _inducer(t: np.ndarray, s_type: np.ndarray, ends: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from the LMS suffixes in order to all suffixes in order; ``ends`` are the buckets' ends."""
    n, sigma = len(t), len(ends)
    starts = ends - np.diff(ends, prepend=0)
    at = np.arange(n)
    changes = np.concatenate([[False], t[1:] != t[:-1]])
    before = at - np.maximum.accumulate(np.where(changes, at, 0))
    # For each pass its steps, and what a suffix does in it: 1 if it induces the one before it, 2 if it ends a run of its own type.
    sweeps = []
    for s_pass, symbols in ((False, t), (True, sigma - 1 - t.astype(np.int64))):
        induces = changes & np.concatenate([[False], s_type[:-1] == s_pass])
        steps = _steps(symbols, np.flatnonzero(induces), sigma)
        acts = induces + 2 * ((s_type == s_pass) & (before > 0)).astype(np.uint8)
        sweeps.append((s_pass, acts, [(sigma - b, sigma - a) for a, b in steps] if s_pass else steps))

    def induce(lms: np.ndarray) -> np.ndarray:
        sa = np.full(n, -1, np.int64)

        def put(source: np.ndarray, free: np.ndarray, step: int) -> None:
            """Appends suffixes to their buckets."""
            if len(source):
                symbols = t[source]
                order = np.argsort(symbols, kind="stable")
                symbols = symbols[order]
                new = np.ones(len(symbols), bool)
                np.not_equal(symbols[1:], symbols[:-1], out=new[1:])
                first = np.flatnonzero(new)
                counts, different = np.append(first[1:], len(symbols)) - first, symbols[first]
                places = np.repeat(free[different] - step * first, counts)
                places += step * at[:len(symbols)]
                sa[places] = source[order]
                free[different] += step * counts

        def sources(a: int, b: int, step: int) -> np.ndarray:
            found = sa[starts[a]:ends[b - 1]][::step]
            return found[found >= 0]

        # The LMS suffixes wait at their buckets' ends, behind the L-type ones to come.
        put(lms[::-1], ends - 1, -1)
        for s_pass, acts, steps in sweeps:
            free, step = (ends - 1, -1) if s_pass else (starts.copy(), 1)
            for a, b in steps:
                found = sources(a, b, step)
                does = acts[found]
                if (does > 1).any():
                    own = found[s_type[found] == s_pass]
                    changed = np.unique(t[own])
                    free[changed] = ends[changed] - 1 if s_pass else starts[changed]
                    put(_with_runs(own, t, before), free, step)
                    found = sources(a, b, step)
                    does = acts[found]
                put(found[(does & 1).view(bool)] - 1, free, step)
            if not s_pass:
                sa[(sa >= 0) & s_type[sa]] = -1
        if s_type[n - 1]:
            sa[0] = n - 1
        return sa

    return induce


def suffix_array(t: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``t`` in order.

    ``t`` holds integers from 0 and ends with its only 0.
    """
    n = len(t)
    if n == 1:
        return np.zeros(1, np.int64)
    sigma = int(t.max()) + 1
    # NumPy sorts 16-bit integers in linear time.
    t = t.astype(np.uint16 if sigma <= 1 << 16 else np.int32, copy=False)
    s_type = _types(t)
    lms = np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1
    ends = np.cumsum(np.bincount(t, minlength=sigma))
    induce = _inducer(t, s_type, ends)
    order = induce(lms)
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    order = order[is_lms[order]]
    names = _names(t, lms, order)
    counts = np.bincount(names)
    if len(counts) < len(lms):
        # Comparing suffixes ends at a name that occurs once, so what follows such a name matters only where it starts a tie.
        tied = counts[names] > 1
        kept = tied | np.concatenate([[True], tied[:-1]])
        kept[-1] = True
        symbol = np.zeros(len(counts), np.int64)
        symbol[names[kept]] = 1
        found = np.flatnonzero(kept)[suffix_array((np.cumsum(symbol) - 1)[names[kept]])]
        order[np.repeat(counts > 1, counts)] = lms[found[tied[found]]]
    return induce(order)


def _names(t: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the LMS substrings in text order, from the LMS positions sorted by them; equal ones share a rank."""
    length = np.empty(len(t), np.int32)
    length[lms] = np.diff(np.append(lms, lms[-1])) + 1
    same = length[order[1:]] == length[order[:-1]]
    left = np.flatnonzero(same)
    for k in range(int(length[order].max())):
        a, b = order[left], order[left + 1]
        equal = t[np.minimum(a + k, len(t) - 1)] == t[np.minimum(b + k, len(t) - 1)]
        same[left[~equal]] = False
        left = left[equal & (length[a] > k + 1)]
        if not len(left):
            break
    rank = np.empty(len(t), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(~same)])
    return rank[lms]


def permuted_common_prefixes(t: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """For each start in text order, the length shared with the suffix before it in ``sa``.

    A value is at least the previous one less 1, and exactly that where both
    suffixes follow the same symbol; only the other values are compared.
    """
    n = len(t)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    at = np.arange(n)
    own = (before <= 0) | (at == 0)
    own |= t[at - 1] != t[before - 1]
    left = np.flatnonzero(own & (before >= 0))
    shared = np.zeros(n, np.int64)
    while len(left):
        a, b = left + shared[left], before[left] + shared[left]
        inside = np.maximum(a, b) < n
        left = left[inside]
        left = left[t[a[inside]] == t[b[inside]]]
        shared[left] += 1
    reach = np.where(own, shared + at, 0)
    return np.where(before < 0, 0, np.maximum.accumulate(reach) - at)
