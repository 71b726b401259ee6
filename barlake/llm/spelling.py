"""Spelling variants: words that differ by one letter from a much more frequent one.

Two words one letter apart have the first half or the second half of the shorter one in common. So
each word is sent to the words that share a half with it, once for each half, and searched there in
an index of the whole group. The index holds all endings of the group's words in sorted order: the
words that end in given letters are an interval of ranks, and one more letter to the left narrows it. A
search narrows the interval by the common half, goes on across the other half, and may once
take a letter that the word doesn't have. For a common first half, words are indexed backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import staged

LETTERS = "A-Za-zÀ-ÿ"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all whole texts.

    Words are runs of Latin letters (``LETTERS``) with only A-Z lower-cased, of at least ``min_length``
    letters. A null text has none. Each task adds up its own words first, so a common word is sent
    once per task or so."""
    words = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    counts.update(words(text.encode().lower().decode()))  # bytes lower-case A-Z only
                if len(counts) > 250_000:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select(docs[text_col]).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class EndingIndex:
    """All endings of some distinct words, as a table of the letter that precedes each in sorted order.

    Words are given as rows of letter numbers from 1 on, in one array, each followed by a 0."""

    def __init__(self, text: np.ndarray):
        ends = np.flatnonzero(text == 0)
        word = np.searchsorted(ends, np.arange(len(text)))
        left = ends[word] - np.arange(len(text))
        self.letters = int(text.max()) + 1
        # Sort endings by their first letters, then by the ranks of what follows, twice as far each time.
        reach = max(1, 62 // max(1, self.letters.bit_length()))
        padded = np.append(text, np.zeros(reach, text.dtype)).astype(np.int64)
        key = np.zeros(len(text), np.int64)
        for k in range(reach):
            key = key * self.letters + np.where(left >= k, padded[k : k + len(text)], 0)
        order = np.argsort(key, kind="stable")
        while True:
            if reach > left.max():
                break
            rank = np.empty(len(text), np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            after = np.where(left >= reach, rank[np.minimum(np.arange(len(text)) + reach, len(text) - 1)] + 1, 0)
            key = rank * (len(text) + 2) + after
            order = np.argsort(key, kind="stable")  # equal endings stay in the order of their words
            reach *= 2
        before = text[order - 1]
        self.size = len(text) + 1
        self.places = np.sort(before.astype(np.int64) * self.size + np.arange(len(text)))
        self.whole = np.flatnonzero(before == 0)
        self.word = word[order[self.whole]]

    def narrow(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Where the endings from ``rank`` on that ``letter`` precedes begin, once it is added."""
        return np.searchsorted(self.places, letter * self.size + rank)

    def complete(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether an interval's letters are a whole word, and which."""
        at = np.minimum(np.searchsorted(self.whole, low), len(self.whole) - 1)
        return (self.whole[at] >= low) & (self.whole[at] < high), self.word[at]


def one_letter_apart(index: EndingIndex, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word of ``text``, indexed word) that share the second half of the first, where the indexed
    word has another letter in one place or one letter more. ``text`` is written as the index's own."""
    ends = np.flatnonzero(text == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    query = np.arange(len(ends))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(index.whole), np.int64)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    depth = 0  # letters matched from the end
    while len(query):
        open_ = depth >= lengths[query] // 2
        here, at = query[open_], lengths[query[open_]] - depth
        if len(here):
            # Words that end alike are in the same interval, which is narrowed once for all of them.
            start, which = np.unique(low[open_], return_inverse=True)
            stop = np.zeros(len(start), np.int64)
            stop[which] = high[open_]
            letter = np.arange(1, index.letters)
            lows = index.narrow(letter[None, :], start[:, None])
            highs = index.narrow(letter[None, :], stop[:, None])
            node, column = np.nonzero(lows < highs)
            first = np.searchsorted(node, np.arange(len(start) + 1))
            many = np.diff(first)[which]
            source = np.repeat(np.arange(len(here)), many)
            child = np.repeat(first[which] - np.cumsum(many) + many, many) + np.arange(int(many.sum()))
            other = letter[column[child]]
            own = np.where(at[source] > 0, text[ends[here[source]] - depth - 1], 0)
            odd = other != own
            source, child = source[odd], child[odd]
            lo, hi = lows[node[child], column[child]], highs[node[child], column[child]]
            # The letter stands in place of the word's own one, or beside it.
            replaced = at[source] > 0
            who = np.concatenate([here[source[replaced]], here[source]])
            rest = np.concatenate([at[source[replaced]] - 1, at[source]])
            lo, hi = np.concatenate([lo[replaced], lo]), np.concatenate([hi[replaced], hi])
            while len(who):
                done = rest == 0
                if done.any():
                    whole, found = index.complete(lo[done], hi[done])
                    pairs.append((who[done][whole], found[whole]))
                    who, rest, lo, hi = who[~done], rest[~done], lo[~done], hi[~done]
                letter = text[ends[who] - lengths[who] + rest - 1].astype(np.int64)
                lo, hi, rest = index.narrow(letter, lo), index.narrow(letter, hi), rest - 1
                on = lo < hi
                who, rest, lo, hi = who[on], rest[on], lo[on], hi[on]
        on = depth < lengths[query]
        query, low, high = query[on], low[on], high[on]
        letter = text[ends[query] - depth - 1].astype(np.int64)
        low, high = index.narrow(letter, low), index.narrow(letter, high)
        on = low < high
        query, low, high = query[on], low[on], high[on]
        depth += 1
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _search(words: dict[str, int], looking: dict[str, int]) -> pa.RecordBatch:
    """Pairs of near words, the first from ``looking`` and the second from ``words``, with their counts."""
    points = np.frombuffer("\0".join(["", *words, *looking, ""]).encode("utf-32-le"), "<u4")
    text = np.unique(points, return_inverse=True)[1][1:]
    border = sum(map(len, words)) + len(words)
    a, b = one_letter_apart(EndingIndex(text[:border]), text[border:])
    columns = []
    for at, side in ((a, looking), (b, words)):
        columns += [pa.array(side, pa.string()).take(pa.array(at)), pa.array(side.values(), pa.int64()).take(pa.array(at))]
    return pa.RecordBatch.from_arrays(columns, ["a", "n_a", "b", "n_b"])


def near_words(vocabulary: DataFrame, block: int = 40_000) -> DataFrame:
    """All pairs of words ``a`` and ``b`` that differ by one letter put in, left out or replaced, with their
    counts ``n_a`` and ``n_b``. Each pair comes in both orders.

    ``vocabulary`` has distinct words and their ``n``. Groups that share a half are indexed together
    until a block holds ``block`` words. A larger group is cut into slices, and each slice is
    compared with each."""
    ways = vocabulary.select("n", F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word")), F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("word")))).alias("w"))
    # A word looks for words as long as itself or longer, so it is found by words as long or shorter.
    length = F.char_length("w.word")
    roles = F.array(*[F.struct(F.lit(looks).alias("looks"), (length - less).alias("length")) for looks, less in ((True, 0), (False, 0), (False, 1))])
    rows = ways.select("w.*", "n", F.explode(roles).alias("r")).select("backwards", "word", "n", "r.*")
    rows = rows.withColumn("half", F.expr("right(word, int(length / 2))"))
    group = ["backwards", "length", "half"]
    sizes = rows.where("not looks").groupBy(*group).count().where(F.col("count") > block)
    rows = rows.join(sizes.select(*group, F.ceil(F.col("count") / block).alias("slices")), group, "left")
    rows = rows.withColumn("slices", F.coalesce("slices", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), "slices")).withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
    cell = F.when(F.col("looks"), F.struct("own", "other")).otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("other")))
    rows = rows.select(F.struct(*group, cell.alias("cell")).alias("key"), "looks", "word", "n", "backwards")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, int] = {}
        looking: dict[str, int] = {}
        last = None
        for batch in batches:
            for first, looks, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if first != last and len(words) + len(looking) >= block:
                    if words and looking:
                        yield _search(words, looking)
                    words, looking = {}, {}
                last = first
                (looking if looks else words)[word] = n
        if words and looking:
            yield _search(words, looking)

    pairs = None
    for backwards in (False, True):
        side = rows.where(F.col("backwards") == backwards).repartition("key").sortWithinPartitions("key")
        found = side.select(F.xxhash64("key"), "looks", "word", "n").mapInArrow(run, "a string, n_a long, b string, n_b long")
        if backwards:
            found = found.select(F.reverse("a").alias("a"), "n_a", F.reverse("b").alias("b"), "n_b")
        pairs = pairs.unionByName(found) if pairs else found
    both = F.explode(F.array(F.struct("a", "n_a", "b", "n_b"), F.struct(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b"))))
    return pairs.select(both.alias("p")).select("p.*").distinct()


def spelling_variants(docs: DataFrame, ratio: int = 10, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """Every word of the texts (see :func:`count_words`) with the usual word it is a variant of.

    Columns: ``word``; ``form``, its near word with the most occurrences if that has at least ``ratio``
    times its own, else null (of equally frequent ones the first in code-point order); ``root``, the
    end of the chain of forms, the word itself if it has none; ``n``; ``n_near``, the number of
    near words; ``form_n``, the form's occurrences. No documents, or only null texts, give no rows."""
    words = staged(count_words(docs, min_length, min_count, text_col), "words")
    best = F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word")))
    near = near_words(words).groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    result = staged(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    # Each round doubles the steps taken along the chain, whose words are ever more frequent.
    chain = result.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = staged(chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not chain.where("moved").take(1):
            break
        chain = chain.drop("moved")
    return result.join(chain.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
