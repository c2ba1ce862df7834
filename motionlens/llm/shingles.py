"""Word shingles of texts as 64-bit numbers.

Words are what stands between ASCII white space, with A-Z lower-cased.  A text's
set holds its runs of five words; a shorter text is one run.  Two different runs
share a number with probability 2^-64.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
_random = np.random.default_rng(5)
BYTE = _random.integers(1, 2**63, 256, np.uint64)
PLACE = _random.integers(1, 2**63, WIDTH + 1, np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets in a row, each sorted, and where each starts (and the last ends)."""
    raw = [t.encode().lower() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    text_end = np.cumsum([len(r) + 1 for r in raw])
    gap = SPACE[data]
    word_start = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    word_end = np.flatnonzero(gap & np.r_[False, ~gap[:-1]])
    sizes = word_end - word_start
    if not len(sizes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    letters = data[~gap]
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), STEP, np.uint64))
    words = mix(np.add.reduceat(
        BYTE[letters] * powers[np.arange(len(letters)) - np.repeat(first, sizes)], first))

    bounds = np.r_[0, np.searchsorted(word_start, text_end)]
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    runs = np.minimum(left, WIDTH).astype(np.uint64) * PLACE[WIDTH]
    padded = np.r_[words, np.zeros(WIDTH, np.uint64)]
    for k in range(WIDTH):
        runs += np.where(left > k, padded[k:k + len(words)], 0) * PLACE[k]
    whole = (left >= WIDTH) | (np.arange(len(words)) == np.repeat(bounds[:-1], counts))
    runs = mix(runs[whole])
    ends = np.cumsum(np.where(counts, np.maximum(counts - WIDTH + 1, 1), 0))
    starts = np.r_[0, ends]
    for low, high in zip(starts, ends):
        runs[low:high].sort()
    new = np.r_[True, runs[1:] != runs[:-1]]
    new[starts[:-1][np.diff(starts) > 0]] = True
    return runs[new], np.r_[0, np.cumsum(new)[ends - 1] * (ends > 0)]
