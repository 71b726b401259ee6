"""Token ids on disk in as few bits as the vocabulary needs.

A token table is a folder of Parquet files in ascending document order. Each row is a block of
whole documents:

* ``part``, ``block``: the write task and the block's number in it; ``block_start``: ids before it in the part;
* ``bits``: bits per id; ``payload``: the ids, little-endian, ``bits`` each, no gaps;
* ``doc_ids`` and ``offsets``: the block's documents and where each begins, counted in ids.

Ids have one width, so id ``i`` of a block lies at bit ``i * bits``: any range can be read alone, and
numpy unpacks whole blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tokens import encoded_rows, vocabulary_size

BLOCK_SCHEMA = (
    "part int, block int, block_start long, n_ids long, bits int, payload binary, doc_ids array<long>, offsets array<long>"
)
_BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("block_start", pa.int64()),
        ("n_ids", pa.int64()),
        ("bits", pa.int32()),
        ("payload", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
    ]
)


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned ids packed into ``bits`` bits each, lowest bit first. An id that needs more is an error."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    pieces = [
        np.packbits((ids[i : i + 65536, None] >> np.arange(bits, dtype=np.uint32) & 1).astype(np.uint8), bitorder="little")
        for i in range(0, len(ids), 65536)
    ]
    return np.concatenate(pieces or [np.zeros(0, np.uint8)]).tobytes()


def unpack_ids(payload: bytes, bits: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed payload; ``stop`` is needed where the last byte is not full."""
    data = np.frombuffer(payload, np.uint8)
    stop = len(data) * 8 // bits if stop is None else stop
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(payload[start * width : stop * width], f"<u{width}").astype(np.uint32)
    out = np.zeros(stop - start, np.uint32)
    first = start * bits + np.arange(stop - start, dtype=np.int64) * bits
    for b in range(bits):
        at = first + b
        out |= (data[at >> 3] >> (at & 7) & 1).astype(np.uint32) << np.uint32(b)
    return out


def write_token_table(
    docs: DataFrame,
    root: str,
    tokenizer_path: str,
    vocabulary: int | None = None,
    end_id: int = 0,
    block_ids: int = 262_144,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, add ``end_id``, and write the ids in ascending id order under ``root``.

    A null text is empty and has only the end id; a null document id sorts first. A document is
    never split: one longer than ``block_ids`` is a block of its own. Ids take the bits that a
    ``vocabulary`` of this size needs, by default that of the tokenizer. An empty table gives a
    token table without documents."""
    bits = bits_for(vocabulary or max(vocabulary_size(tokenizer_path), end_id + 1))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        held: list[np.ndarray] = []
        size = 0

        def row() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in held], np.int64)
            values = [part, block, before, size, bits, pack_ids(np.concatenate(held), bits), doc_ids]
            values.append((np.cumsum(lengths) - lengths).tolist())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCK_ARROW)], schema=_BLOCK_ARROW)

        for (doc_id,), ids in encoded_rows(batches, tokenizer_path, end_id):
            if held and size + len(ids) > block_ids:
                yield row()
                block, before, doc_ids, held, size = block + 1, before + size, [], [], 0
            doc_ids.append(doc_id)
            held.append(ids)
            size += len(ids)
        if held:
            yield row()

    ordered = (
        docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(root)


def read_token_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(root)
    # One row per written part, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        blocks.groupBy("part")
        .agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    )
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack_ids(b["payload"], b["bits"], 0, b["n_ids"]).astype("<u4", copy=False)
                ends = [*b["offsets"][1:], b["n_ids"]]
                columns = [
                    b["doc_ids"],
                    [b["start"] + o for o in b["offsets"]],
                    [e - o for o, e in zip(b["offsets"], ends)],
                    [ids[o:e].tobytes() for o, e in zip(b["offsets"], ends)],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return (
        blocks.join(F.broadcast(parts), "part")
        .select((F.col("part_start") + F.col("block_start")).alias("start"), "n_ids", "bits", "payload", "doc_ids", "offsets")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )
