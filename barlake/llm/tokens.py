"""Token ids of whole texts with a public byte-level BPE tokenizer.

Such a tokenizer never merges across the white space before a word, nor between a word's letters and
the punctuation after them, so the ids of a text are the ids of these pieces in order. Each worker
keeps the ids of pieces it has met and asks the tokenizer only for new ones, several times faster
than encoding every text from scratch, with the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

# A space or line feed before more white space, or at the end: such texts are cut at fewer places.
_RUN_AT_SPACE = re.compile(r" (?:\s|$)")
_RUN_AT_LINE = re.compile(r"\n(?:\s|$)")
_WORD_START = re.compile(r" (?=\S)")
_SPACE = re.compile(r"\s")
_SEGMENT = 1 << 20


class _Pieces(dict):
    """Numbers pieces in the order met; ``new`` has what must be encoded, ``joined`` known letters and an end."""

    def __init__(self, owner: WordMemoEncoder, prefix: str):
        super().__init__()
        self.owner, self.prefix = owner, prefix

    def __missing__(self, piece: str) -> int:
        owner = self.owner
        if piece[-1:] in (".", ",") and piece[:-1].isalpha():
            letters = self[piece[:-1]]
            owner.joined.append((owner.count, letters, piece[-1]))
        else:
            owner.new[self.prefix if piece.isalpha() or not _SPACE.search(piece) else None].append((owner.count, self.prefix + piece))
        number = self[piece] = owner.count
        owner.count += 1
        return number


class WordMemoEncoder:
    """Encodes texts with the tokenizer file at ``path``, remembering up to ``limit`` pieces."""

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.ends = {c: np.array(self._ids(c), np.uint32) for c in ".,"}
        # Byte-level vocabularies write a space as U+0120.
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.line = self._ids("\n")[0]
        self._forget()

    def _forget(self) -> None:
        self.count = 0
        self.new: dict[str | None, list[tuple[int, str]]] = {" ": [], "": [], None: []}
        self.joined: list[tuple[int, int, str]] = []
        self.first, self.later = _Pieces(self, ""), _Pieces(self, " ")
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.size = np.zeros(0, np.uint32), 0
        self.waiting: list[np.ndarray] = []

    def _learn(self) -> None:
        """Encode what is new and add it to the pool."""
        more = self.count - len(self.lengths)
        if not more:
            return
        self.starts, self.lengths = np.pad(self.starts, (0, more)), np.pad(self.lengths, (0, more))
        for prefix, new in self.new.items():
            # One long text is encoded faster than many words; its ids tell where a word begins.
            for i in range(0, len(new), 1024):
                numbers, texts = zip(*new[i : i + 1024])
                numbers = np.array(numbers, np.int64)
                if prefix is not None:
                    ids = np.array(self._ids("".join(texts) if prefix else "\n" + "\n".join(texts)), np.uint32)
                    begins = np.flatnonzero(self.spaced[ids] if prefix else ids == self.line)
                    if len(begins) == len(texts):
                        lengths = np.diff(np.append(begins, len(ids)))
                        self._store(numbers, lengths if prefix else lengths - 1, ids if prefix else np.delete(ids, begins))
                        continue
                encoded = [self._ids(text) for text in texts]
                self._store(numbers, np.array([len(x) for x in encoded], np.int64), np.array(list(chain.from_iterable(encoded)), np.uint32))
        self.pool, self.waiting = np.concatenate([self.pool, *self.waiting]), []
        for end, ids in self.ends.items():
            at = np.array([(n, letters) for n, letters, e in self.joined if e == end], np.int64).reshape(-1, 2)
            if len(at):
                lengths = self.lengths[at[:, 1]]
                whole = np.insert(self._gather(at[:, 1]), np.repeat(np.cumsum(lengths), len(ids)), np.tile(ids, len(at)))
                self._store(at[:, 0], lengths + len(ids), whole)
        self.pool = np.concatenate([self.pool, *self.waiting])
        self.waiting = []
        self.joined = []
        for new in self.new.values():
            new.clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _store(self, numbers: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.starts[numbers] = self.size + np.cumsum(lengths) - lengths
        self.lengths[numbers] = lengths
        self.waiting.append(ids)
        self.size += len(ids)

    def _segment(self, text: str, later: bool) -> np.ndarray:
        """Numbers of the pieces of a text; ``later``: it goes on after a space that was cut off."""
        if _RUN_AT_SPACE.search(text):
            lines = [_WORD_START.split(text)]
        elif "\n" in text and not _RUN_AT_LINE.search(text):
            lines = [line.split(" ") for line in text.split("\n")]
        else:
            lines = [text.split(" ")]
        numbers: list[int] = []
        for words in lines:
            if numbers:
                numbers.append(self.first["\n"])
            if not later:
                numbers.append(self.first[words[0]])
                del words[0]
            numbers += map(self.later.__getitem__, words)
            later = False
        if self.count - len(self.lengths) > 50_000:
            self._learn()
        return np.array(numbers, np.int64)

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.lengths) > self.limit:
            self._forget()
        numbers = [np.concatenate([self._segment(s, later) for s, later in segments(text)]) for text in texts]
        self._learn()
        return [self._gather(n) for n in numbers]

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        if not len(numbers):
            return np.zeros(0, np.uint32)
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.pool[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1])]


def segments(text: str) -> Iterator[tuple[str, bool]]:
    """Cuts a very long text before the space in front of a word; says whether that space was cut off."""
    start, later = 0, False
    while len(text) - start > _SEGMENT:
        cut = _WORD_START.search(text, start + _SEGMENT)
        if not cut:
            break
        yield text[start : cut.start()], later
        start, later = cut.end(), True
    yield text[start:], later


@lru_cache(maxsize=2)
def encoder(path: str) -> WordMemoEncoder:
    """The worker's own encoder for a tokenizer file."""
    return WordMemoEncoder(path)


def release_encoders() -> None:
    """Free the encoders that this worker keeps from earlier tasks."""
    encoder.cache_clear()


def vocabulary_size(path: str) -> int:
    """One more than the largest id of a tokenizer file."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def encoded_rows(batches: Iterable, path: str, end_id: int, chars: int = 2_000_000) -> Iterator[tuple[list, np.ndarray]]:
    """(row values, ids with the end id) of each row of Arrow batches whose first column is the text.

    A null text is empty. Texts are encoded about ``chars`` characters at a time."""
    encode = encoder(path).encode_all
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        others = list(zip(*[c.to_pylist() for c in batch.columns[1:]]))
        start, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= chars or i + 1 == len(texts):
                for row, ids in zip(others[start : i + 1], encode(texts[start : i + 1])):
                    yield row, np.append(ids, np.uint32(end_id))
                start, size = i + 1, 0
