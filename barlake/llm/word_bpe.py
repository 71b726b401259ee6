"""Token ids of whole texts, and texts of token ids, for byte-pair vocabularies with word ends.

Merging a word's letters pair by pair is slow. Here a word's tokens are guessed first, the longest
match at each place, and then checked: tokens are the right ones exactly if each is what its own
letters merge to and no merge across the border of two neighbours would have come before the merges
that made them. The check runs over all neighbours of all new words at once. Only words that fail it
are merged pair by pair. Each worker remembers the words it has met.

The tokenizer file must name the parts this module knows (see :class:`WordBpe`); others raise
``ValueError``.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

_NEVER = np.int64(1) << 40


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 characters
    stand for themselves, the other bytes for the characters from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Merges:
    """The merge rules of a vocabulary and what follows from them for neighbouring tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str):
        size = max(vocabulary.values()) + 1
        self.size, self.word_end, self.ids = size, word_end, vocabulary
        self.rank = np.full(size, -1, np.int64)  # when a token is made; letters come first
        self.left, self.right = np.arange(size), np.arange(size)
        self.rule: dict[tuple[int, int], int] = {}
        self.made = [vocabulary[a + b] for a, b in merges]
        for rank, (a, b) in enumerate(merges):
            pair, made = (vocabulary[a], vocabulary[b]), self.made[rank]
            if self.rule.setdefault(pair, rank) == rank and self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, *pair
        keys = np.array([a * size + b for a, b in self.rule], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array(list(self.rule.values()), np.int64)[order]
        # A token can be proposed only if its own letters merge to it.
        made = np.flatnonzero(self.rank >= 0)
        sound = np.ones(size, bool)
        sound[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])].tolist():
            parts = [self.left[token], self.right[token]]
            sound[token] &= bool(sound[parts].all() and (self.rank[parts] < self.rank[token]).all())
        self.inner = {t: i for t, i in vocabulary.items() if sound[i] and not t.endswith(word_end)}
        self.last = {t[: -len(word_end)]: i for t, i in vocabulary.items() if sound[i] and t.endswith(word_end)}
        self.longest = max(map(len, self.last))
        self.reach: dict[str, int] = {}  # the longest token that begins with three letters
        for token in self.inner:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))

    def compatible(self, a: np.ndarray, b: np.ndarray, made: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` can stand side by side, each pair by itself.

        The merges that made both are undone, the latest first. At each step the two pieces that touch
        must have no rule that comes before the merge just undone; of equal rules the leftmost
        is applied first. ``made`` has the rank of the rule that joins the pair itself, which is then
        no obstacle."""
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        limit = np.full(len(a), _NEVER) if made is None else made.copy()
        while len(at):
            key = a * self.size + b
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            across = np.where(self.keys[found] == key, self.ranks[found], _NEVER)
            clash = across < limit
            good[at[clash]] = False
            on = ~clash & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            at, a, b = at[on], a[on], b[on]
            undo_left = self.rank[a] > self.rank[b]
            limit = np.where(undo_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return good

    def propose(self, letters: str) -> list[int]:
        """The longest token at each place of a word; empty if there is none."""
        inner, reach, last, longest = self.inner, self.reach, self.last, self.longest
        tokens, at, n = [], 0, len(letters)
        while n - at > longest or letters[at:] not in last:
            end = at + reach.get(letters[at : at + 3], 2)
            if end >= n:
                end = n - 1
            while end > at and letters[at:end] not in inner:
                end -= 1
            if end <= at:
                return []
            tokens.append(inner[letters[at:end]])
            at = end
        tokens.append(last[letters[at:]])
        return tokens

    def merge(self, letters: str) -> list[int]:
        """A word's tokens by applying the earliest rule, the leftmost first, until none is left."""
        tokens = [self.ids[c] for c in letters[:-1]] + [self.ids[letters[-1] + self.word_end]]
        if len(tokens) > 200:
            return self._merge_long(tokens)
        never, rule = len(self.made), self.rule
        ranks = [rule.get(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (first := min(ranks)) < never:
            i = ranks.index(first)
            tokens[i : i + 2] = [self.made[first]]
            del ranks[i]
            if i:
                ranks[i - 1] = rule.get((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rule.get((tokens[i], tokens[i + 1]), never)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same for very long words, in time that hardly grows faster than their length."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

        def waiting(i: int) -> list[tuple[int, int, int, int]]:
            if i < 0 or after[i] >= len(tokens):
                return []
            pair = tokens[i], tokens[after[i]]
            return [(self.rule[pair], i, *pair)] if pair in self.rule else []

        heap = list(chain.from_iterable(map(waiting, range(len(tokens)))))
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            if tokens[i] != a or after[i] >= len(tokens) or tokens[after[i]] != b:
                continue
            gone = after[i]
            tokens[i], tokens[gone], after[i] = self.made[rank], -1, after[gone]
            if after[i] < len(tokens):
                before[after[i]] = i
            for x in waiting(before[i]) + waiting(i):
                heapq.heappush(heap, x)
        return [t for t in tokens if t >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word, which is written in byte letters."""
        tokens = [self.propose(w) for w in words]
        lengths = np.array([len(t) for t in tokens])
        flat = np.fromiter(chain.from_iterable(tokens), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        beside = np.flatnonzero(owner[1:] == owner[:-1])
        failed = lengths == 0
        failed[owner[beside[~self.compatible(flat[beside], flat[beside + 1])]]] = True
        for i in np.flatnonzero(failed).tolist():
            tokens[i] = self.merge(words[i])
        return tokens


class WordBpe:
    """Encodes and decodes as the tokenizer file at ``path`` says, remembering up to ``limit`` words.

    Known parts: the normalizers NFC, lower case and white-space replacement; splitting by a pattern
    whose matches are the words; byte letters; a byte-pair model with word ends; added tokens that are
    found as they are written; no decoder, so that decoding joins tokens by spaces."""

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        split, letters = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}, {}])[:2]
        model, added = spec["model"], spec["added_tokens"]
        if not (
            steps == ["NFC", "Replace", "Lowercase"]
            and (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
            and letters.get("type") == "ByteLevel" and not letters["use_regex"] and not letters["add_prefix_space"]
            and model["type"] == "BPE" and model["end_of_word_suffix"] and not model["continuing_subword_prefix"]
            and not model["dropout"] and not model["ignore_merges"] and spec["decoder"] is None
            and not any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        ):
            raise ValueError(f"{path} has parts that this encoder does not know")
        self.library = Tokenizer.from_file(path)
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        self.ascii_words = re.compile(pattern.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.bytes = {c: b for b, c in self.letters.items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None
        self.tokens = [""] * (max([*model["vocab"].values(), *self.special.values()]) + 1)
        for token, i in chain(model["vocab"].items(), self.special.items()):
            self.tokens[i] = token
        self.limit = limit
        self.usual: set[str] = set()
        self._forget()

    def _forget(self) -> None:
        # Special tokens come first under names that no word can have.
        self.number = {(t,): n for n, t in enumerate(self.special)}
        self.starts, self.lengths = np.arange(len(self.special)), np.ones(len(self.special), np.int64)
        self.pool = np.array(list(self.special.values()), np.uint32)

    def _split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if text.isascii():
            return self.ascii_words(text.lower())
        new = set(text) - self.usual
        # Unicode versions differ in characters that Python does not know yet and in the order of rare
        # marks; there the tokenizer's own library splits the text.
        rare = {c for c in new if unicodedata.category(c) == "Cn" or c > "ᶿ" and unicodedata.combining(c)}
        self.usual |= new - rare
        if rare:
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(self.bytes[c] for c in piece).decode() for piece, _ in pieces]
        # Lower-casing letter by letter never makes a final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words(text.lower())

    def _learn(self, words: list[str]) -> None:
        made = self.merges.encode([w.encode().decode("latin-1").translate(self.letters) for w in words])
        lengths = np.array([len(t) for t in made], np.int64)
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(made), np.uint32, int(lengths.sum())))
        for word in words:
            self.number[word] = len(self.number)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if len(self.number) > self.limit or len(self.pool) > 10 * self.limit:
            self._forget()
        words = []
        for text in texts:
            if self.cut and self.cut.search(text):
                parts = self.cut.split(text)
                words.append([w for i, part in enumerate(parts) for w in ([(part,)] if i % 2 else self._split(part))])
            else:
                words.append(self._split(text))
        new = list(set(chain.from_iterable(words)).difference(self.number))
        if new:
            self._learn(new)
        return [self._ids(np.fromiter(map(self.number.__getitem__, ws), np.int64, len(ws))) for ws in words]

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.pool[places]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones included, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _coder(path: str) -> WordBpe:
    """The worker's own coder for a tokenizer file."""
    return WordBpe(path)


def _mapped(df: DataFrame, column: str, result: str, kind: str, convert, path: str, size: int = 500_000) -> DataFrame:
    """``df`` with ``column`` replaced by ``result``, made of about ``size`` characters or bytes at a time."""
    others = [df[c] for c in df.columns if c != column]
    types = ", ".join([f"{result} {kind}", *(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in df.columns if c != column)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(path)
        for batch in batches:
            values = batch.column(0).to_pylist()
            first = total = 0
            for i, value in enumerate(values):
                total += len(value or "")
                if total >= size or i + 1 == len(values):
                    made = pa.array(convert(coder, values[first : i + 1]), pa.binary() if kind == "binary" else pa.string())
                    rest = [c.slice(first, i + 1 - first) for c in batch.columns[1:]]
                    yield pa.RecordBatch.from_arrays([made, *rest], [result, *batch.schema.names[1:]])
                    first, total = i + 1, 0

    return df.select(df[column], *others).mapInArrow(run, types)


def encode_texts(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``ids``: its token ids as little-endian unsigned 32-bit integers.

    ``path`` names the tokenizer file, which every worker must be able to read. Every row stays; a null
    text is an empty one and has no ids."""

    def convert(coder: WordBpe, texts: list[str | None]) -> list[bytes]:
        return [ids.astype("<u4").tobytes() for ids in coder.encode([t or "" for t in texts])]

    return _mapped(docs, text_col, "ids", "binary", convert, path)


def decode_ids(encoded: DataFrame, path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``ids_col`` replaced by ``decoded``, the text of those ids; null ids give an empty text."""

    def convert(coder: WordBpe, ids: list[bytes | None]) -> list[str]:
        return [coder.decode(np.frombuffer(x or b"", "<u4")) for x in ids]

    return _mapped(encoded, ids_col, "decoded", "string", convert, path)
