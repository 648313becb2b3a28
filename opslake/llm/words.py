"""Hashes of the words and word n-grams of many texts at once.

Words are runs of bytes other than ASCII white space. A word's hash is a
polynomial over its bytes modulo 2**64, read off running sums of the whole
buffer, and mixed at the end, so the cost per byte is a few array operations.
Long texts are worked through in pieces cut at white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
ROWS = 1_000
BASE = 0x9E3779B97F4A7C15
SPACES = [0x20, *range(0x09, 0x0E)]

IS_WORD = np.ones(256, bool)
IS_WORD[SPACES] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; equal inputs stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BYTE_LOWER = BYTE.copy()
BYTE_LOWER[65:91] = BYTE[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hashes(data: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a buffer and where each word starts; no word spans a bound."""
    word = IS_WORD[data]
    begins = np.append(word, False)
    begins[1:-1] &= ~word[:-1]
    ends = np.append(False, word)
    ends[1:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = word[inner]
    ends[inner] = word[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _powers(max(PIECE * 2, 1 << len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum((BYTE_LOWER if lower else BYTE)[data] * up[:len(data)]))
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)), start


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, word hashes, offsets of the rows in them); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        part, bounds = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        if stop > row + 1 or len(part) <= PIECE:
            found, start = _hashes(part, bounds, lower)
            yield row, found, np.searchsorted(start, bounds)
        else:
            pieces, at = [], 0
            while at < len(part):
                cut = min(at + PIECE, len(part))
                while cut < len(part) and IS_WORD[part[cut]]:
                    gap = np.flatnonzero(~IS_WORD[part[cut:cut + PIECE]])
                    cut = min(len(part), cut + (int(gap[0]) if len(gap) else PIECE))
                pieces.append(_hashes(part[at:cut], np.empty(0, np.int64), lower)[0])
                at = cut
            found = np.concatenate(pieces)
            yield row, found, np.array([0, len(found)])
        row = stop


def _folded(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order."""
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i:i + len(total)]
    return mixed(total)


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of a few rows, so that what is built from them stays small."""
    return (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS))


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each row's sorted set of word n-gram hashes, letters A-Z in lower case.

    A text of fewer words has its whole sequence as its one n-gram; a text without
    words has none.
    """
    for _, words, offsets in word_hashes(texts, lower=True):
        grams = _folded(words, size)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if end - begin >= size:
                yield np.unique(grams[begin:end - size + 1])
            else:
                yield _folded(words[begin:end], end - begin) if end > begin else grams[:0]
