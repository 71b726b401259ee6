"""Pack documents into training sequences under several limits at once.

A sequence is a bin with three capacities: tokens, segments (pieces of documents) and tokens that
bear loss. Full-length pieces fill a sequence alone. The rest is vector bin packing: the next piece
is the one whose demands have the greatest dot product with what the sequence has left. Where
nothing fits whole, the longest piece is cut to fill the gap, so little is padded. Each task packs
its own rows as a stream and holds a bounded number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tokens import encoded_rows

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, loss_tokens long, ids binary"
)
_FIELDS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
_PIECE_ARROW = pa.schema([*[(f, pa.int64()) for f in _FIELDS], ("ids", pa.binary())])


class SequencePacker:
    """Places the documents of one task; ``out`` gathers finished pieces as tuples in schema order."""

    def __init__(self, tokens: int, segments: int, loss: int, first_sequence: int, window: int = 1024):
        self.limits = np.array([tokens, segments, loss], float)
        self.tokens, self.loss, self.window = tokens, loss, window
        self.next_sequence = first_sequence
        self.waiting: list[tuple] = []
        self.out: list[tuple] = []

    def _size(self, start: int, prompt: int, room: int, loss: int) -> int:
        """The most tokens from ``start`` on that fit into ``room`` tokens and ``loss`` loss-bearing ones."""
        return min(room, max(0, prompt - start) + loss)

    def _place(self, piece: tuple, start: int, stop: int, offset: int) -> int:
        doc_id, ids, prompt = piece
        loss = stop - max(start, min(prompt, stop))
        self.out.append(
            (doc_id, start, stop - start, len(ids), self.next_sequence, offset, loss, ids[start:stop].astype("<u4").tobytes())
        )
        return loss

    def add(self, doc_id: int | None, ids: np.ndarray, prompt: int = 0) -> None:
        """Take a document whose first ``prompt`` tokens bear no loss."""
        start, piece = 0, (doc_id, ids, prompt)
        while self._size(start, prompt, self.tokens, self.loss) == self.tokens <= len(ids) - start:
            self._place(piece, start, start + self.tokens, 0)
            self.next_sequence += 1
            start += self.tokens
        if start < len(ids):
            self.waiting.append((piece, start))
        if len(self.waiting) >= 2 * self.window:
            self.pack(self.window)

    def pack(self, keep: int = 0) -> None:
        """Fill sequences until at most ``keep`` pieces wait."""
        pieces = [p for p, _ in self.waiting]
        starts = np.array([s for _, s in self.waiting], np.int64)
        ends = np.array([len(p[1]) for p in pieces], np.int64)
        prompts = np.minimum(np.array([p[2] for p in pieces], np.int64), ends)
        need = np.stack([ends - starts, np.ones(len(pieces)), ends - np.maximum(starts, prompts)]).astype(float)
        share = need / self.limits[:, None]
        left = len(pieces)
        while left > keep:
            room, offset = self.limits.copy(), 0
            while left and room[0] >= 1 and room[1] >= 1:
                fits = (need <= room[:, None]).all(0)
                score = np.where(fits, (room / self.limits) @ share, -1.0)
                best = int(score.argmax())
                if fits[best]:
                    stop = int(ends[best])
                else:
                    best = int(np.where(need[0] < np.inf, need[0], -1).argmax())
                    size = self._size(int(starts[best]), int(prompts[best]), int(room[0]), int(room[2]))
                    if size <= 0:
                        break
                    stop = min(int(starts[best]) + size, int(ends[best]))
                start = int(starts[best])
                loss = self._place(pieces[best], start, stop, offset)
                offset += stop - start
                room -= (stop - start, 1, loss)
                if stop == ends[best]:
                    need[:, best], share[:, best] = np.inf, 0
                    left -= 1
                else:
                    starts[best] = stop
                    need[0, best], need[2, best] = ends[best] - stop, ends[best] - max(stop, prompts[best])
                    share[:, best] = need[:, best] / self.limits
            self.next_sequence += 1
        self.waiting = [(p, int(s)) for p, s, n in zip(pieces, starts, need[0]) if n < np.inf]


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    tokens: int = 1024,
    segments: int = 64,
    loss_tokens: int | None = None,
    prompt_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text, add ``end_id``, and pack all ids into sequences of at most ``tokens``.

    Returns one row per piece: the document, where the piece begins in it and its length, the
    document's tokens, the sequence and the offset there, its loss-bearing tokens, and its ids as
    little-endian unsigned 32-bit integers. Each id lies in exactly one piece. ``prompt_col`` holds
    how many leading tokens of a document bear no loss (null: none). A null or empty text has only
    the end id; repeated rows are packed again; an empty table gives no pieces."""
    if tokens < 1 or segments < 1 or (loss_tokens is not None and loss_tokens < 1):
        raise ValueError("limits must be positive")
    loss = tokens if loss_tokens is None else loss_tokens

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = SequencePacker(tokens, segments, loss, TaskContext.get().partitionId() << 36)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*packer.out))
            packer.out = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE_ARROW)], schema=_PIECE_ARROW)

        for (doc_id, prompt), ids in encoded_rows(batches, tokenizer_path, end_id):
            packer.add(doc_id, ids, max(0, prompt or 0))
            if len(packer.out) >= 4096:
                yield flush()
        packer.pack()
        if packer.out:
            yield flush()

    prompt = F.col(prompt_col).cast("long") if prompt_col else F.lit(None).cast("long")
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"), prompt.alias("prompt"))
    return rows.mapInArrow(pack, PIECE_SCHEMA)
