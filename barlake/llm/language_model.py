"""Stupid-backoff language-model scores of whole texts, from n-gram counts over the whole corpus.

A word after another scores ``log(c(u w) / c(u))`` where the pair occurs often enough, and else
``log(a * c(w) / n)``. The texts are stored as chunks of word numbers. Each chunk lists its distinct
n-grams with their counts there; Spark partitions these lists by the n-gram's hash, where they are
summed to one count table and joined with it. A frequent n-gram is thus one row per chunk,
however often it occurs. The counts return to their chunks, where each document's scores are summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.staging import staged
from barlake.llm.words import mix, word_batches

_START = np.uint64(0x5851F42D4C957F2D)
_CHUNK = "chunk long, n_words long, start long, words binary, hashes binary, doc_ids array<long>"


def _chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of at most ``size`` words. Each text follows a start mark; a chunk that begins within a
    text repeats the word before."""
    from pyspark import TaskContext

    chunk = TaskContext.get().partitionId() << 32
    for batch, words, starts in word_batches(batches, 6 * size):
        full = np.flatnonzero(np.diff(starts))
        marked = np.insert(words, starts[:-1][full], _START)
        doc = np.cumsum(marked == _START) - 1
        ids = batch.column(1).take(pa.array(full))
        for at in range(0, len(marked) - 1, size):
            part = marked[at : at + size + 1]
            hashes, numbers = np.unique(part, return_inverse=True)
            # Without a mark in the chunk this is the number of no word.
            start = int(np.searchsorted(hashes, _START)) if (part == _START).any() else len(hashes)
            n_words = int((part[1:] != _START).sum())
            held = ids.slice(doc[at], doc[at + len(part) - 1] - doc[at] + 1).to_pylist()
            values = [chunk, n_words, start, numbers.astype(np.uint32).tobytes(), hashes.tobytes()]
            columns = [pa.array([v]) for v in values] + [pa.array([held], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "n_words", "start", "words", "hashes", "doc_ids"])
            chunk += 1


class _Grams:
    """The word pairs of a chunk: where each stands, and the hashes that name it and its words."""

    def __init__(self, start: int, words: bytes, hashes: bytes):
        numbers, self.hashes = np.frombuffer(words, np.uint32).astype(np.int64), np.frombuffer(hashes, np.uint64)
        self.doc = np.cumsum(numbers[1:] == start)
        word = numbers[1:] != start
        self.doc = self.doc[word]
        codes = numbers[:-1][word] * len(self.hashes) + numbers[1:][word]
        codes, self.place, self.counts = np.unique(codes, return_inverse=True, return_counts=True)
        self.first, self.second = np.divmod(codes, len(self.hashes))

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names of each distinct pair, and of each distinct word as first and as second of a pair."""
        pairs = mix(mix(self.hashes)[self.first] + self.hashes[self.second])
        return pairs, mix(self.hashes ^ np.uint64(1)), mix(self.hashes ^ np.uint64(2))


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, gram, n) of each chunk's distinct pairs and words."""
    for batch in batches:
        for chunk, start, words, hashes in zip(*[c.to_pylist() for c in batch.columns]):
            grams = _Grams(start, words, hashes)
            counts = [grams.counts]
            counts += [np.bincount(side, grams.counts, len(grams.hashes)).astype(np.int64) for side in (grams.first, grams.second)]
            for keys, n in zip(grams.keys(), counts):
                keys, n = keys[n > 0].view(np.int64), n[n > 0]
                for i in range(0, len(keys), 100_000):
                    part = keys[i : i + 100_000]
                    yield pa.RecordBatch.from_arrays([np.full(len(part), chunk), part, n[i : i + 100_000]], ["chunk", "gram", "n"])


def backoff_scores(
    docs: DataFrame,
    min_count: int = 2,
    backoff: float = 0.4,
    words_per_chunk: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_score`` (natural log, summed) and ``mean_log_score``.

    Counts cover every word of every text. A pair seen fewer than ``min_count`` times backs off with
    the factor ``backoff``, as a text should not vouch for itself. The first word of a text follows a
    start mark. Null and empty texts have no words, a sum of 0 and a null mean. Rows that share an
    id (or have none) are scored as one document. An empty table gives an empty result."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    chunks = staged(rows.mapInArrow(lambda batches: _chunks(batches, words_per_chunk), _CHUNK), "word-chunks")
    total = chunks.agg(F.sum("n_words")).first()[0] or 1
    listed = chunks.select("chunk", "start", "words", "hashes").mapInArrow(_listed, "chunk long, gram long, n long")
    # The lists meet the count table where it is summed, so they are shuffled once. What occurs once
    # in the corpus needs no count.
    total_n = F.sum("n").over(Window.partitionBy("gram")).alias("total")
    found = staged(listed.select("chunk", "gram", total_n).where("total > 1"), "gram-counts")

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        (row,) = chunk.to_pylist()
        grams = _Grams(row["start"], row["words"], row["hashes"])
        known, n = found["gram"].to_numpy().view(np.uint64), found["total"].to_numpy()
        order = np.argsort(known)
        known, n = np.append(known[order], np.uint64(0)), np.append(n[order], 1)

        def count(keys: np.ndarray) -> np.ndarray:
            at = np.searchsorted(known[:-1], keys)
            return np.where(known[at] == keys, n[at], 1)

        pairs, first, second = map(count, grams.keys())
        seen = np.log(pairs) - np.log(first)[grams.first]
        unseen = math.log(backoff) + np.log(second)[grams.second] - math.log(total)
        value = np.where(pairs >= min_count, seen, unseen)[grams.place]
        held = len(row["doc_ids"])
        sums, words = np.bincount(grams.doc, value, held), np.bincount(grams.doc, minlength=held)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "log_score": sums, "n_words": words})

    scored = chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(score, "doc_id long, log_score double, n_words long")
    none = rows.select("doc_id", F.lit(0.0).alias("log_score"), F.lit(0).cast("long").alias("n_words"))
    return (
        none.unionByName(scored)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
        .withColumn("mean_log_score", F.expr("try_divide(log_score, n_words)"))
    )
