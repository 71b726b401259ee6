"""Words of whole texts as 64-bit hashes, for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Texts stay in their Arrow buffers: a word's hash is the difference of two
running sums over the bytes, so no string is made. Equal words have equal hashes; unequal ones
collide with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BLOCK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _folded() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_BYTE = _folded()


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n + 1, _BASE, np.uint64)
    down = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's bounds in them; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (plus the end)."""
    first, last = int(bounds[0]), int(bounds[-1])
    hashes, starts = [], []
    at = first
    while at < last:
        end = min(at + _BLOCK, last)
        if end < last:  # cut where no word is cut
            inner = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end, "right")]
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            stop = max(int(inner[-1]) if len(inner) else at, at + int(spaces[-1]) + 1 if len(spaces) else at)
            while stop == at:  # one word longer than a block
                more = data[end : end + _BLOCK]
                spaces = np.flatnonzero(_SPACE[more])
                bound = int(bounds[np.searchsorted(bounds, end, "left")])
                if len(spaces) or bound <= end + len(more):
                    stop = min(bound, end + int(spaces[0]) if len(spaces) else bound)
                else:
                    end += len(more)
            end = stop
        part = data[at:end]
        letter = ~_SPACE[part]
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        inner = bounds[(bounds > at) & (bounds < end)] - at
        begins[inner] = letter[inner]
        s = np.flatnonzero(begins)
        if len(s):
            finishes = letter.copy()
            finishes[:-1] &= ~letter[1:]
            finishes[inner - 1] = letter[inner - 1]
            e = np.flatnonzero(finishes) + 1
            up, down = _powers(max(_BLOCK, 1 << int(len(part)).bit_length()))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE[part] * up[: len(part)], out=sums[1:])
            hashes.append(mix((sums[e] - sums[s]) * down[s]))
            starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds, "left")


def ngram_hashes(words: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` words from each position on, and where each text's begin (plus the end)."""
    counts = np.maximum(np.diff(starts) - n + 1, 0)
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(_BASE) + words[k : len(words) - n + 1 + k])
    new = np.concatenate([[0], np.cumsum(counts)])
    keep = np.repeat(starts[:-1] - new[:-1], counts) + np.arange(new[-1])
    return out[keep], new


def word_batches(
    batches: Iterable[pa.RecordBatch], size: int = 4 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches whose first column is the text, of about ``size`` bytes each, with
    the slice's word hashes and where each text's words begin (plus the end)."""
    for batch in batches:
        data, bounds = text_buffers(batch.column(0))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
            words, starts = hash_words(data, bounds[row : stop + 1])
            yield batch.slice(row, stop - row), words, starts
            row = stop
