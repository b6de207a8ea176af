"""Sets of word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablewatch.llm.buffers import ragged_positions, row_blocks

WORDS = 5
BLOCK = 1 << 17

#: ASCII white space: the space and the bytes 9 to 13.
SPACES = b" \t\n\v\f\r"


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTER = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_LETTER[65:91] = _LETTER[97:123]
_PLACE = mix((np.arange(WORDS, dtype=np.uint64) + np.uint64(1000)) * _STEP) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A to Z taken as lower case, and the number of words in each text."""
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[data] * _powers(_BASE, n), out=sums[1:])
    words = mix((sums[last] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), n)[first] + (last - first).astype(np.uint64))
    return words, np.diff(np.searchsorted(first, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, in order; a text of fewer words is one shingle, one without words none."""
    for low, high in row_blocks(offsets, BLOCK):
        part = offsets[low : high + 1] - offsets[low]
        words, counts = _word_hashes(data[offsets[low] : offsets[high]], part)
        starts = np.cumsum(counts) - counts
        room = np.maximum(counts - WORDS + 1, 0)
        at = ragged_positions(starts, room)
        found = np.zeros(len(at), np.uint64)
        for k in range(WORDS):
            found += words[at + k] * _PLACE[k]
        found = mix(found)
        end = 0
        for start, count, n in zip(starts.tolist(), counts.tolist(), room.tolist()):
            if n:
                one = np.sort(found[end : end + n])
                end += n
                yield one[np.concatenate([[True], one[1:] != one[:-1]])]
            else:
                own = (words[start : start + count] * _PLACE[:count]).sum(dtype=np.uint64, keepdims=True)
                yield mix(own + np.uint64(count)) if count else own[:0]
