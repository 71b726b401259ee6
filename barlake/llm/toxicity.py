"""Toxicity of whole texts from two Kneser-Ney word models, one of toxic and one of ordinary text.

As in Kneser-Ney smoothing, a word counts once for each distinct word it follows, so copies of a
text add nothing, and each count is discounted. The discounted mass is given out by the counts of
both classes together, so an expression rare in both tells nothing. A passage's evidence is the
difference of its two log-likelihoods divided by its length, and a document is as toxic as its
worst passage: a few insults weigh as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import staged
from barlake.llm.tokens import release_encoders
from barlake.llm.words import mix, word_batches

_START = np.uint64(0x5851F42D4C957F2D)
_FOLDS = 4
_FOUND = [f"c{label}{fold}" for label in (0, 1) for fold in range(_FOLDS)]
# One model without each fold, and one of all, each with its ordinary and its toxic counts.
_MODELS = [[f"c{label}{f}" for f in range(_FOLDS) if f != left_out] for left_out in range(_FOLDS + 1) for label in (0, 1)]
_NAMES = [f"n{i}" for i in range(len(_MODELS))]


@dataclass
class KneserNeyPair:
    """Log-likelihood of words in toxic text less that in ordinary text, by sorted word hash."""

    words: np.ndarray
    difference: np.ndarray  # one more than the words; the last is for any other word

    def evidence(self, words: np.ndarray, starts: np.ndarray, passage: int) -> np.ndarray:
        """Each text's greatest mean difference over passages of ``passage`` words; 0 without words."""
        out = np.zeros(len(starts) - 1)
        lengths = np.diff(starts)
        full = np.flatnonzero(lengths)
        if not len(full):
            return out
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        told = self.difference[np.where(known, at, len(self.words))]
        if passage > 1:
            sums = np.concatenate([[0.0], np.cumsum(told)])
            ends = np.minimum(np.arange(len(words)) + passage, np.repeat(starts[1:], lengths))
            begins = np.maximum(ends - passage, np.repeat(starts[:-1], lengths))
            told = (sums[ends] - sums[begins]) / (ends - begins)
        out[full] = np.maximum.reduceat(told, starts[:-1][full])
        return out


def _contexts(sample: DataFrame) -> DataFrame:
    """Words of the sample (text, toxic, fold) and how many distinct words they follow, by model and class."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, starts in word_batches(batches):
            column = rows.column(1).to_numpy(zero_copy_only=False) * _FOLDS + rows.column(2).to_numpy(zero_copy_only=False)
            before = np.empty_like(words)
            before[1:] = words[:-1]
            before[starts[:-1][np.diff(starts) > 0]] = _START
            bigrams = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
            keys, first, number = np.unique(bigrams, return_index=True, return_inverse=True)
            at = number * len(_FOUND) + np.repeat(column, np.diff(starts))
            found = np.bincount(at, minlength=len(_FOUND) * len(keys)).reshape(-1, len(_FOUND)) > 0
            values = [keys.view(np.int64), words[first].view(np.int64), *found.T]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["bigram", "word", *_FOUND])

    schema = "bigram long, word long, " + ", ".join(f"{c} boolean" for c in _FOUND)
    bigrams = sample.mapInArrow(find, schema).groupBy("bigram", "word").agg(*[F.max(c).alias(c) for c in _FOUND])
    return bigrams.groupBy("word").agg(
        *[F.count_if(reduce(or_, map(F.col, c))).alias(n) for c, n in zip(_MODELS, _NAMES)]
    )


def _fit(contexts: DataFrame, discount: float) -> list[KneserNeyPair] | None:
    """Models without each fold and one of all; None without text of both classes.

    Only words in more contexts than the discount come to the driver: all others differ from
    class to class by one and the same factor."""
    sums = [F.coalesce(F.sum(n), F.lit(0)) for n in _NAMES]
    sums += [F.coalesce(F.sum(F.greatest(F.col(n) - discount, F.lit(0.0))), F.lit(0.0)) for n in _NAMES]
    total, kept = np.array(contexts.agg(*sums).first(), float).reshape(2, _FOLDS + 1, 2, 1)
    if not total[-1].all():
        return None
    table = contexts.where(F.greatest(*_NAMES) > discount).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    counts = np.stack([table[n].to_numpy() for n in _NAMES]).astype(float)[:, order].reshape(_FOLDS + 1, 2, -1)
    models = []
    for count, n, k in zip(counts, np.maximum(total, 1.0), kept):
        rest = np.maximum(1 - k / n, 1e-9)
        shared = np.append(np.maximum(count.sum(0), 1.0), 1.0) / (n.sum() + 1)
        likely = np.pad(np.maximum(count - discount, 0) / n, ((0, 0), (0, 1))) + rest * shared
        models.append(KneserNeyPair(words[order], np.log(likely[1]) - np.log(likely[0])))
    return models


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression; the slope is positive."""
    a, b = 1.0, -1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        g = np.array([((p - y) * x).sum() + 0.01 * a, (p - y).sum() + 0.01 * b])
        v = p * (1 - p) + 1e-9
        h = np.array([[(v * x * x).sum() + 0.01, (v * x).sum()], [(v * x).sum(), v.sum() + 0.01]])
        step = np.linalg.solve(h, g)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -3, 3)
    return max(a, 1e-3), b


def toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    discount: float = 2.0,
    passage: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Callable[[Column], Column]:
    """Learn from labelled documents; returns a function from a text column to a score from 0 to 1.

    ``labels`` has the id and ``toxic`` (0 or 1; null is ignored). At most ``max_docs`` documents of
    each class are used, chosen by a hash of their id, which bounds the model that every worker
    loads. The score is the probability of label 1, fitted on documents each scored by a
    model that has not seen it. Null and empty texts score as a text without any evidence; without documents of
    both classes every score is 0. Only the text enters a score."""
    spark = docs.sparkSession
    picked = [
        labels.where(F.col("toxic") == c)
        .select(F.col(id_col).alias("_id"), F.lit(c).cast("long").alias("toxic"))
        .where("_id is not null")
        .dropDuplicates(["_id"])
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_docs)
        for c in (0, 1)
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # 2 * max_docs rows at most
    sample = docs.join(chosen, docs[id_col] == chosen["_id"]).select(
        docs[text_col].alias("text"), chosen["toxic"], F.pmod(F.xxhash64(chosen["_id"], F.lit(1)), F.lit(_FOLDS)).alias("fold")
    )
    models = _fit(staged(_contexts(sample), "toxic-contexts"), discount)
    if not models:
        return lambda text: F.lit(0.0)
    *partial, model = models
    held = spark.sparkContext.broadcast(partial)

    def calibrate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, starts in word_batches(batches):
            fold = rows.column(2).to_numpy(zero_copy_only=False)
            by_model = np.stack([m.evidence(words, starts, passage) for m in held.value])
            yield pa.RecordBatch.from_arrays([pa.array(by_model[fold, np.arange(len(fold))]), rows.column(1)], ["x", "y"])

    fit = sample.mapInArrow(calibrate, "x double, y long").toArrow()
    held.destroy()
    slope, intercept = _logistic(fit["x"].to_numpy(), fit["y"].to_numpy().astype(float))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        release_encoders()  # Scoring may follow packing in the same worker.
        parts = [
            shared.value.evidence(words, starts, passage)
            for _, words, starts in word_batches([pa.RecordBatch.from_arrays([text], ["text"])])
        ]
        x = np.concatenate(parts) if parts else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30))))

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, columns unchanged."""
    score = toxicity_scorer(docs, labels, text_col=text_col, **options)
    return docs.where(score(docs[text_col]) < threshold)
