"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
#: Words are separated by ASCII white space only; only A-Z is lower-cased.
SPACE_BYTES = (9, 10, 11, 12, 13, 32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every input bit spread over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn(count: int, seed: int) -> np.ndarray:
    """``count`` odd 64-bit numbers that depend on the seed and place alone."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
BYTE_CODES = drawn(256, 1)[LOWERED]
IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)
WORD_PLACES = drawn(SHINGLE_WORDS, 2)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in one array, and the number of words of each text."""
    raw = [t.encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    space = IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    starts, stops = edge[::2], edge[1::2]
    size = stops - starts
    ends = np.cumsum([len(r) for r in raw])
    count = np.diff(np.append(0, np.searchsorted(starts, ends)))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), count
    letters = data[~space]
    first = np.cumsum(size) - size
    place = np.arange(len(letters)) - np.repeat(first, size)
    sums = np.add.reduceat(BYTE_CODES[letters] * drawn(int(size.max()), 3)[place], first)
    return mixed(sums + size.astype(np.uint64)), count


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer than five words is one shingle."""
    words, count = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    runs = sum(padded[k:k + len(words)] * WORD_PLACES[k] for k in range(SHINGLE_WORDS))
    runs = mixed(runs) if len(words) else words
    sets, start = [], 0
    for n in count.tolist():
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start:start + n - SHINGLE_WORDS + 1]))
        elif n:
            short = (words[start:start + n] * WORD_PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mixed(np.array([short])))
        else:
            sets.append(words[:0])
        start += n
    return sets
