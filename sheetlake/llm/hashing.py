"""Vectorised word and shingle hashes over whole batches of texts."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# For words without punctuation: every other ASCII sign counts as a space.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32

_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes], letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ASCII-whitespace-separated words of ``texts``, A-Z lower-cased.

    ``letters`` says what each byte is read as. Returns the hashes of all words in order and, per text, how many words it
    has. Word values are polynomials in the word's bytes modulo 2**64, read
    off one running sum over the batch, then mixed.
    """
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = letters[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    space = SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(space & ~before)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=running[1:])
    words = (running[ends] - running[starts]) * _powers(_INVERSE, len(data))[starts]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return mix64(words + (ends - starts).astype(np.uint64)), counts


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its ``width``-word shingles.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives an empty set.
    """
    words, counts = word_hashes(texts)
    out, at = [], 0
    for n in counts:
        w, at = words[at : at + n], at + n
        size = min(width, n)
        if size == 0:
            out.append(w)
            continue
        h = np.full(n - size + 1, size, np.uint64)
        for k in range(size):
            h = mix64(h * np.uint64(_BASE) + w[k : k + len(h)])
        h.sort()
        out.append(h[np.concatenate(([True], h[1:] != h[:-1]))])
    return out
