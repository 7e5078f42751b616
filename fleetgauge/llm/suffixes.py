"""Two-stage suffix sorting in numpy, and the repeats it shows."""

from __future__ import annotations

import numpy as np

WORD = 7  # symbols of 9 bits that fit one 64-bit number


def _words(symbols: np.ndarray, count: int) -> list[np.ndarray]:
    """``count`` arrays: the symbols i, i+7, ... of every suffix, seven to a number, padded with 0."""
    padded = np.concatenate((symbols, np.zeros(WORD * count + WORD, symbols.dtype))).astype(np.uint64)
    first = np.zeros(len(symbols) + WORD * count, np.uint64)
    for i in range(WORD):
        first = (first << np.uint64(9)) | padded[i:i + len(first)]
    return [first[WORD * k:WORD * k + len(symbols)] for k in range(count)]


def _sort_directly(at: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """``at`` in the order of the suffixes' first symbols; later words only settle ties."""
    order = at[np.argsort(words[0][at], kind="stable")]
    differs = np.ones(len(order), bool)
    differs[1:] = words[0][order[1:]] != words[0][order[:-1]]
    for word in words[1:]:
        tied = ~differs
        tied[:-1] |= ~differs[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        group = np.cumsum(differs)[places]
        order[places] = order[places][np.lexsort((word[order[places]], group))]
        differs[1:] |= word[order[1:]] != word[order[:-1]]
    return order


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``symbols`` (0 to 256) in the order of their first ``depth`` symbols or more.

    Only suffixes smaller than their successor are sorted directly.  Any other
    suffix follows from its successor's place: going through the order bucket
    by bucket, its predecessor is put at the next free place of its own bucket.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    after = np.append(symbols[1:], -1).astype(np.int32)
    now = symbols.astype(np.int32)
    changes = np.flatnonzero(now != after)  # the last position is always one
    nearest = changes[np.searchsorted(changes, np.arange(n))]
    smaller = now[nearest] < after[nearest]
    direct = _sort_directly(np.flatnonzero(smaller), _words(symbols, -(-depth // WORD)))

    begins = np.concatenate(([0], np.cumsum(np.bincount(now, minlength=257))))
    order = np.full(n, -1, np.int64)
    heads = now[direct]
    per_bucket = np.bincount(heads, minlength=257)
    order[begins[heads + 1] - per_bucket[heads] + np.arange(len(direct)) - (np.cumsum(per_bucket) - per_bucket)[heads]] = direct
    free = begins[:-1].copy()

    def induce(found: np.ndarray) -> np.ndarray:
        """Place the predecessors of ``found``; returns those that fell into the same bucket."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        bucket = now[before]
        sort = np.argsort(bucket, kind="stable")
        before, bucket = before[sort], bucket[sort]
        counts = np.bincount(bucket, minlength=257)
        order[free[bucket] + np.arange(len(before)) - (np.cumsum(counts) - counts)[bucket]] = before
        free[:] += counts
        return before[bucket == now[found[0]]] if len(found) else before

    # The last suffix has no successor and so begins its bucket.
    order[free[now[-1]]] = n - 1
    free[now[-1]] += 1
    for symbol in np.unique(now):
        waiting = order[begins[symbol]:free[symbol]]
        while len(waiting):
            waiting = induce(waiting)
        tail = order[begins[symbol + 1] - per_bucket[symbol]:begins[symbol + 1]]
        if len(tail):
            induce(tail)
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``, counted up to ``most``."""
    padded = np.concatenate((symbols, np.zeros(most, symbols.dtype)))
    lengths, open_at = np.zeros(len(order), np.int32), np.arange(1, len(order))
    for i in range(most):
        open_at = open_at[padded[order[open_at] + i] == padded[order[open_at - 1] + i]]
        lengths[open_at] += 1
    return lengths
