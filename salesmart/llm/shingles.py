"""Word shingles of whole texts as sorted sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WORDS_PER_SHINGLE = 5
#: Bytes hashed at a time, so that long texts need little more memory than short ones.
BLOCK_BYTES = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _spaces() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def _letters() -> np.ndarray:
    """A fixed random number for each byte; A to Z have those of a to z."""
    table = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


SPACE, LETTER = _spaces(), _letters()


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others; no two numbers meet."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _blocks(gap: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches that begin and end with a gap between words; neighbours share that gap."""
    start = 0
    while start < len(gap) - 1:
        end = min(start + BLOCK_BYTES, len(gap) - 1)
        end += int(gap[end:].argmax())
        yield start, end + 1
        start = end


def _block_words(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte of each word of a block."""
    room = max(2 * BLOCK_BYTES, 1 << len(data).bit_length())
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[data] * _powers(int(_BASE), room)[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * _powers(int(_BASE_INVERSE), room)[starts]), starts


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and where each text's words start (one entry more).

    Words are runs of anything but a space and the control characters 9 to 13.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    gap = SPACE[data]
    words, starts = [], []
    for a, b in _blocks(gap):
        found, at = _block_words(data[a:b], gap[a:b])
        words.append(found)
        starts.append(at + a)
    text_starts = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return np.concatenate(words), np.searchsorted(np.concatenate(starts), text_starts)


def shingle_hashes(words: np.ndarray, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """A hash for each run of ``size`` words in one text, or for all its words if it has fewer."""
    n = min(size, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = mixed(total * _BASE + words[i:len(words) - n + 1 + i])
    return total


def shingle_sets(texts: list[str | None], size: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes; empty without words."""
    words, starts = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(starts, starts[1:])]
