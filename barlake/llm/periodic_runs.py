"""Words that repeat periodically inside one text, such as a line printed over and over.

A run is a stretch of words in which words ``p`` places apart are equal, ``p`` being the smallest
such number, that repeats its period at least ``repeats`` times and cannot grow at either end.
Words are compared exactly; they are separated by spaces, tabs, line feeds, vertical tabs, form
feeds and carriage returns.

Runs are found by seeds and extension. In a run of period ``p`` the text equals itself shifted by
``p`` over at least ``(repeats - 1) * p`` words, so every run holds two equal n-grams of that many
words ``p`` places apart. Periods are taken in bands, each with the longest n-gram that all its
runs are sure to hold. An n-gram at least twice as long as the period has its next occurrence
exactly one period on, so each occurrence is paired with the next one only. A pair is extended in
both directions, and a table of how far each shift is covered keeps later seeds from being
extended again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_WORD = re.compile(r"[^ \t-\r]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
RESULT = "array<struct<start: bigint, length: bigint, period: bigint>>"


def bands(longest: int, repeats: int) -> Iterator[tuple[int, int]]:
    """Smallest and largest period of each band, up to ``longest``: the n-grams that the smallest
    guarantees must be at least twice as long as the largest."""
    low = 1
    while low <= longest:
        high = max(low, (repeats - 1) * low // 2)
        yield low, min(high, longest)
        low = high + 1


def _equal_until(codes: np.ndarray, at: int, shift: int, stop: int) -> int:
    """The first place from ``at`` on, before ``stop``, that differs from the word ``shift`` later."""
    step = 64
    while at < stop:
        end = min(at + step, stop)
        differs = np.flatnonzero(codes[at:end] != codes[at + shift : end + shift])
        if len(differs):
            return at + int(differs[0])
        at, step = end, step * 4
    return stop


def find_runs(codes: np.ndarray, starts: np.ndarray, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` of several texts whose words follow each other in ``codes``.

    ``starts`` has where each text's words begin, and the end. Starts count from the first text's."""
    counts = np.diff(starts)
    if not len(counts) or counts.max() < shortest:
        return []
    text = np.repeat(np.arange(len(counts)), counts)
    ends = starts[1:]
    # Running sums of hash * base**place: an n-gram's hash is a difference, moved back to place 0.
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(codes), _BASE)]))
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(codes), _BACK)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[:-1])])
    salt = text.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    runs = []
    for low, high in bands(int(counts.max()) // repeats, repeats):
        gram = max((repeats - 1) * low, shortest - low)
        if gram > len(codes):
            break
        hashes = (sums[gram:] - sums[:-gram]) * back[: len(sums) - gram]
        hashes ^= hashes >> np.uint64(29)
        hashes *= _BASE
        hashes += salt[: len(hashes)]
        place = np.flatnonzero(text[: len(hashes)] == text[gram - 1 :])
        hashes = hashes[place]
        ordered = np.sort(hashes)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            continue
        # A coarse table leaves out most n-grams that occur once, before places are sorted by hash.
        coarse = np.zeros(1 << 20, bool)
        coarse[repeated >> np.uint64(44)] = True
        seen = np.flatnonzero(coarse[hashes >> np.uint64(44)])
        order = seen[np.argsort(hashes[seen], kind="stable")]
        shift = place[order[1:]] - place[order[:-1]]
        pair = (hashes[order[1:]] == hashes[order[:-1]]) & (shift >= low) & (shift <= high)
        seeds = np.stack([shift[pair], place[order[:-1]][pair]])
        seeds = seeds[:, np.lexsort(seeds[::-1])]
        # Seeds that follow each other lie on the same stretch; its first one is enough.
        if seeds.shape[1]:
            first = np.concatenate([[True], (np.diff(seeds[0]) != 0) | (np.diff(seeds[1]) != 1)])
            seeds = seeds[:, first]
        covered: dict[int, int] = {}
        for period, at in seeds.T.tolist():
            if at < covered.get(period, 0):
                continue
            begin, end = int(starts[text[at]]), int(ends[text[at]])
            until = _equal_until(codes, at, period, end - period)
            covered[period] = until
            while at > begin and codes[at - 1] == codes[at - 1 + period]:
                at -= 1
            if until + period - at >= max(shortest, repeats * period):
                runs.append((at, until + period - at, period))
    return sorted(runs)


def _slices(texts: list[str | None], size: int) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    Columns: ``id_col``; ``runs`` (``start`` word from 0, ``length`` and ``period`` in words, by
    start, then period); ``collapsed``, the words left over, joined by single spaces. There is one
    row per input row, repeated ids included. A null text has no words, as an empty one: no runs,
    and an empty collapsed text. ``repeats`` must be at least 4: the n-grams of fewer
    repeats can be too short to tell a period from a multiple of it."""
    if repeats < 4:
        raise ValueError("repeats must be at least 4")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in _slices(texts, 2_000_000):
                words = [_WORD.findall(text or "") for text in texts[first:last]]
                starts = np.cumsum([0, *map(len, words)])
                codes = np.fromiter((hash(w) for ws in words for w in ws), np.int64, int(starts[-1])).view(np.uint64)
                found: list[list[dict]] = [[] for _ in words]
                dropped: dict[int, np.ndarray] = {}
                for at, length, period in find_runs(codes, starts, repeats, shortest):
                    i = int(np.searchsorted(starts, at, "right")) - 1
                    at -= int(starts[i])
                    found[i].append({"start": at, "length": length, "period": period})
                    dropped.setdefault(i, np.zeros(len(words[i]), bool))[at + period : at + length] = True
                for i, gone in dropped.items():
                    words[i] = [words[i][k] for k in np.flatnonzero(~gone).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(found, _RUNS), pa.array([" ".join(w) for w in words], pa.string())],
                    ["id", "runs", "collapsed"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col], docs[text_col])
    return rows.mapInArrow(run, f"id {id_type}, runs {RESULT}, collapsed string").withColumnRenamed("id", id_col)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
