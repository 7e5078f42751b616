"""Word shingles of whole texts as 64-bit hashes, computed with numpy over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
# Texts are hashed together until they reach this many bytes; a longer text goes alone.
CHUNK_BYTES = 2 << 20
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: np.ndarray, in_word: np.ndarray = IN_WORD, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, from running sums of byte times power.

    ``in_word`` marks the bytes that words consist of.  With ``longest``, only
    so many first bytes of a word count.
    """
    inside = np.concatenate(([False], in_word[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    if longest:
        end = np.minimum(end, begin + longest)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)))))
    return begin, mixed((sums[end] - sums[begin]) * powers(INVERSE, len(data))[begin] + (end - begin).astype(np.uint64))


def chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of bytes other than white space, A-Z lower-cased.  A text
    of fewer than ``WORDS`` words has its whole sequence as its one shingle; without
    words, or NULL, it has none.
    """
    for chunk in chunks(texts):
        data = np.frombuffer(b"\n".join(chunk) + b"\n", np.uint8)
        begin, words = word_hashes(data)
        ends = np.cumsum([len(t) + 1 for t in chunk])
        firsts = np.searchsorted(begin, np.concatenate(([0], ends)))
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for i in range(WORDS):
            runs = mixed(runs + words[i:i + len(runs)])
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= WORDS:
                yield np.unique(runs[a:b - WORDS + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for word in words[a:b]:
                    whole = mixed(whole + word)
                yield whole
            else:
                yield np.zeros(0, np.uint64)
