"""Near-duplicate embeddings by an inverted multi-index.

Each half of a unit vector has its own codebook, learned on a bounded sample; a pair of codewords is
a cell of the product grid. A vector lies in the cell of its two nearest codewords and looks for
partners in the cells around it, nearest first, as far as a partner at the similarity limit may lie
with the target recall. Every candidate's cosine is then computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.staging import staged


def train_codebook(sample: np.ndarray, codewords: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """k-means centres of the sample's rows; at most one per distinct row."""
    distinct = np.unique(sample, axis=0)
    centres = np.random.default_rng(seed).permutation(distinct)[:codewords]
    for _ in range(rounds):
        nearest = ((centres**2).sum(1) - 2 * sample @ centres.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def border_distances(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest codeword, and how far it must move to be nearer to each other one."""
    squares = (vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T
    nearest = squares.argmin(1)
    apart = np.sqrt(np.maximum((centres**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * centres @ centres.T, 0))
    gap = squares - squares[np.arange(len(vectors)), nearest][:, None]
    return nearest, gap / np.maximum(2 * apart[nearest], 1e-12)


def multi_sequence(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Grid cells by increasing distance, as long as ``first[i]**2 + second[j]**2 <= reach**2``."""
    import heapq

    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")

    def cost(i: int, j: int) -> float:
        return float(first[a[i]] ** 2 + second[b[j]] ** 2)

    queue = [(cost(0, 0), 0, 0)]
    while queue and queue[0][0] <= reach**2:
        _, i, j = heapq.heappop(queue)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(queue, (cost(i, j + 1), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(queue, (cost(i + 1, 0), i + 1, 0))


def embedding_links(
    vectors: DataFrame,
    similarity: float = 0.93,
    target_recall: float = 0.999,
    sample_rows: int = 20_000,
    codewords: int | None = None,
    block_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least ``similarity``. A vector
    that is null, zero, or holds null or non-finite components links with nothing, and so does one
    with a null label or id, or of another length than most. ``target_recall`` 1 visits every cell
    that can hold a partner. Rows that share an id count as one vector with the links of all. An
    empty table gives an empty result."""
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"),
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id is not null and label is not null and size(v) > 1").where(finite).where(F.exists("v", lambda x: x != 0))
    nothing = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    common = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not common:
        return nothing
    usable = usable.where(F.size("v") == common["n"])
    half = common["n"] // 2
    taken = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    sample = _unit(taken["v"].combine_chunks(), common["n"])
    size = codewords or min(1024, max(4, math.isqrt(common["count"] // 500)))
    books = [train_codebook(part, size) for part in (sample[:, :half], sample[:, half:])]
    # A partner lies at most this far away; in many dimensions little of that points at one border.
    radius = math.sqrt(2 * (1 - similarity))
    reach = radius if target_recall >= 1 else min(radius, radius / math.sqrt(common["n"]) * NormalDist().inv_cdf((1 + target_recall) / 2))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch.column(2), common["n"])
            (one, far_one), (two, far_two) = (border_distances(p, c) for p, c in zip((unit[:, :half], unit[:, half:]), books))
            own = one * size + two
            # Of two vectors, the one in the lower cell looks for the other, so no pair counts twice.
            cells = [[i * size + j for i, j in multi_sequence(a, b, reach)] for a, b in zip(far_one, far_two)]
            cells = [[o, *(c for c in found if c > o)] for o, found in zip(own.tolist(), cells)]
            units = pa.array([u.tobytes() for u in unit], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), units, pa.array(own), pa.array(cells, pa.list_(pa.int64()))],
                ["vec_id", "label", "unit", "own", "cells"],
            )

    placed = staged(
        usable.select("vec_id", "label", "v").mapInArrow(place, "vec_id long, label string, unit binary, own long, cells array<long>"),
        "embedding-cells",
    )
    # A full cell is cut into blocks; each vector that looks into the cell looks into all of them.
    blocks = placed.groupBy("label", F.col("own").alias("cell")).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    own_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    looks = placed.select("vec_id", "label", "unit", "own", F.explode("cells").alias("cell")).join(blocks, ["label", "cell"])
    looks = looks.withColumn("member_of", F.when(F.col("own") == F.col("cell"), own_block).otherwise(-1)).withColumn(
        "block", F.explode(F.sequence(F.greatest("member_of", F.lit(0)), F.col("blocks") - 1))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        unit = np.frombuffer(b"".join(table["unit"].to_pylist()), float).reshape(len(ids), -1)
        inside = np.flatnonzero(table["member_of"].to_numpy() == table["block"].to_numpy())
        order = np.full(len(ids), len(inside))
        order[inside] = np.arange(len(inside))
        root, links, changed = ids.copy(), np.zeros(len(ids), np.int64), True
        near = []
        for i in range(0, len(ids), 1024):
            # Members of the block meet once, others meet every member.
            ahead = (order[i : i + 1024, None] > np.arange(len(inside))) & (ids[i : i + 1024, None] != ids[inside])
            a, b = np.nonzero((unit[i : i + 1024] @ unit[inside].T >= similarity) & ahead)
            np.add.at(links, a + i, 1)
            np.add.at(links, inside[b], 1)
            near.append(np.stack([a + i, inside[b]]))
        a, b = np.concatenate(near, 1)
        while changed:
            lowest = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, a, lowest)
            np.minimum.at(new, b, lowest)
            changed = bool((new != root).any())
            root = new
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "root": root[found]})

    found = staged(looks.groupBy("label", "cell", "block").applyInArrow(compare, "vec_id long, links long, root long"), "embedding-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    joined = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(joined, F.col("vec_id") == F.col("id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _unit(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values**2).sum(1, keepdims=True))
