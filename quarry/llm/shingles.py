"""Hashed sets of five-word shingles for many texts at once."""

from __future__ import annotations

import numpy as np

WIDTH = 5
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# Odd multipliers for the places in a word and in a shingle, and a random number for each byte.
BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin and the last one's end.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    coded = [text.encode("utf-8", "surrogatepass").translate(LOWER) for text in texts]
    data = np.frombuffer(b" ".join([b"", *coded, b""]), dtype=np.uint8)
    blank = SPACE[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    lengths = np.flatnonzero(~blank[:-1] & blank[1:]) + 1 - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), BASE))
    words = scramble(np.add.reduceat(BYTES[data[~blank]] * powers[place], first))
    return words, np.searchsorted(starts, np.cumsum([1, *[len(text) + 1 for text in coded]]))


def shingle_sets(words: np.ndarray, bounds: np.ndarray, costs: np.ndarray | None = None) -> list:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Fewer than five words are one shingle; a text without words has none. With
    ``costs``, a number for each word, each set comes in a pair with the sums of
    its shingles' words.
    """
    weights = np.multiply.accumulate(np.full(WIDTH, STEP))
    runs = max(0, len(words) - WIDTH + 1)
    hashed = scramble(sum((words[k:k + runs] * weights[k] for k in range(WIDTH)), np.zeros(runs, dtype=np.uint64)))
    summed = None if costs is None else sum((costs[k:k + runs] for k in range(WIDTH)), np.zeros(runs, dtype=np.int64))
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= WIDTH:
            own = hashed[start:end - WIDTH + 1]
            order = None if costs is None else np.argsort(own)
            found = np.sort(own) if costs is None else own[order]
            new = np.append(True, found[1:] != found[:-1])
            sets.append(found[new] if costs is None else (found[new], summed[start:end - WIDTH + 1][order][new]))
        else:
            short = scramble((words[start:end] * weights[:end - start]).sum(keepdims=True)) if end > start else words[:0]
            sets.append(short if costs is None else (short, np.zeros(len(short), dtype=np.int64)))
    return sets
