"""Interleave sources to target weights with proportionate-fair (Pfair) deadlines.

Each source's documents form blocks of equal text volume. Block ``j`` (from 0) of a source that
owns the share ``w`` of all slots is released at slot ``floor(j / w)`` and due by
``ceil((j + 1) / w)``. Earliest deadline first meets every deadline, so at any point of the mix a
source is less than one block away from its share. The schedule repeats after ``period`` slots:
only that bounded pattern is worked out ahead, everything per document is DataFrame work.

Shares that follow from the sources' own volume may belong to any number of sources. Sources of about
the same volume, and so of the same weight, take part as one, with the sum of their weights, and take
turns at its slots. There are only as many such groups as steps between the least and greatest volume.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHERS = "(others)"
NO_SOURCE = "(none)"


def slot_counts(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Slots of each source in one period, at least one each, by largest remainder."""
    if not weights:
        return {}
    total = sum(weights.values())
    share = {k: w / total * (period - len(weights)) for k, w in weights.items()}
    counts = {k: 1 + math.floor(s) for k, s in share.items()}
    by_rest = sorted(share, key=lambda k: (math.floor(share[k]) - share[k], k))
    for k in by_rest[: period - sum(counts.values())]:
        counts[k] += 1
    return counts


def edf_pattern(counts: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) of one period: at each slot, the released block with the earliest deadline."""
    period = sum(counts.values())
    waiting = [(0, k, 0) for k in sorted(counts)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    pattern = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, k, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // counts[k]), k, j))
        _, k, j = heapq.heappop(ready)
        pattern.append((k, j, slot))
        if j + 1 < counts[k]:
            heapq.heappush(waiting, ((j + 1) * period // counts[k], k, j + 1))
    return pattern


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.7,
    block_chars: int = 50_000,
    period: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Give every document its slot in the mix; nothing is dropped or repeated.

    Without ``weights``, every source weighs in by its text volume to the power of ``temperature``;
    rows without a source are one source, ``(none)``. ``weights`` maps source names to positive
    shares instead; all sources it does not name, and null, are then scheduled together as one source
    with the smallest of these shares. Once a source has run out, its part of the slots stays empty
    and the rest keep their proportions. Returns one row per document: ``row`` (the input row as a
    struct), ``doc_id``, ``mix_source``, ``block``, ``release``, ``deadline``, ``slot`` and
    ``place`` (its order within the slot). Sort by ``slot, place`` to read the mix. Within a
    source the order is a fixed shuffle by id. Empty texts count as one character. An empty table
    gives an empty result."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("doc_id"),
        docs[source_col].cast("string").alias("source"),
        (F.coalesce(F.char_length(docs[text_col]), F.lit(0)) + 1).cast("long").alias("size"),
    )
    if weights is None:
        return _by_volume(rows.withColumn("mix_source", F.coalesce("source", F.lit(NO_SOURCE))), temperature, block_chars, period)
    return _by_name(rows, weights, block_chars, period)


def _placed(rows: DataFrame, block_chars: int) -> DataFrame:
    """Each document's ``place`` in the shuffled text of its ``unit``, and the ``block`` there."""
    # A running total per unit in two steps: buckets of about sqrt(rows) rows, then their sums.
    buckets = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("shuffled", F.xxhash64("doc_id")).withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))
    before = Window.partitionBy("unit").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("unit", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("unit", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start"))
    )
    inside = Window.partitionBy("unit", "bucket").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, ["unit", "bucket"])
        .withColumn("place", F.col("before") + F.col("bucket_start"))
        .withColumn("block", F.floor(F.col("place") / F.lit(block_chars)))
    )


def _by_volume(rows: DataFrame, temperature: float, block_chars: int, period: int) -> DataFrame:
    """Slots by each source's volume to the power of ``temperature``."""
    volumes = rows.groupBy("mix_source").agg(F.sum("size").alias("volume"))
    # Steps of 5%: some 600 groups for volumes of up to 10**13.
    step = F.floor(F.log("volume") * 20).cast("string")
    is_small = F.col("volume") < block_chars
    volumes = volumes.withColumn("turn", F.when(is_small, F.concat(F.lit("small "), step)).otherwise(step))
    groups = volumes.groupBy("turn").agg(F.sum(F.pow("volume", F.lit(temperature))).alias("weight")).collect()
    # Sources that do not fill a block are shuffled together, so that their group's blocks are full.
    large = volumes.where(~is_small)
    order = Window.partitionBy("turn")
    turns = large.select(
        "mix_source",
        "turn",
        (F.row_number().over(order.orderBy(F.xxhash64("mix_source"), "mix_source")) - 1).alias("rank"),
        F.count("*").over(order).alias("members"),
        F.struct("turn", "mix_source").alias("unit"),
    )
    joint = F.struct("turn", F.lit(None).cast("string").alias("mix_source")).alias("unit")
    small = volumes.where(is_small).select("mix_source", "turn", F.lit(0).alias("rank"), F.lit(1).alias("members"), joint)
    return _scheduled(rows.join(turns.unionByName(small), "mix_source"), {g.turn: g.weight for g in groups}, block_chars, period)


def _by_name(rows: DataFrame, weights: Mapping[str, float], block_chars: int, period: int) -> DataFrame:
    """Slots by the given shares."""
    names = rows.sparkSession.createDataFrame([(k,) for k in weights], "source string")
    weights = dict(weights)
    if not rows.join(F.broadcast(names), "source", "left_anti").isEmpty():
        weights.setdefault(OTHERS, min(weights.values(), default=1.0))
    rows = (
        rows.join(F.broadcast(names.withColumn("mix_source", F.col("source"))), "source", "left")
        .withColumn("mix_source", F.coalesce("mix_source", F.lit(OTHERS)))
        .withColumns({"turn": F.col("mix_source"), "unit": F.col("mix_source"), "rank": F.lit(0), "members": F.lit(1)})
    )
    return _scheduled(rows, weights, block_chars, period)


def _scheduled(rows: DataFrame, weights: Mapping[str, float], block_chars: int, period: int) -> DataFrame:
    """Slots by the repeating pattern of the weights of each ``turn``; its ``members`` use them by ``rank``."""
    spark = rows.sparkSession
    counts = slot_counts(weights, max(period, 4 * len(weights)))
    period = sum(counts.values())
    pattern = spark.createDataFrame(edf_pattern(counts), "turn string, in_period long, in_period_slot long")
    slots = spark.createDataFrame(list(counts.items()), "turn string, slots long")
    return (
        _placed(rows, block_chars)
        .join(F.broadcast(slots), "turn")
        .withColumn("turn_block", F.col("block") * F.col("members") + F.col("rank"))
        .withColumn("in_period", F.col("turn_block") % F.col("slots"))
        .join(F.broadcast(pattern), ["turn", "in_period"])
        .select(
            "row",
            "doc_id",
            "mix_source",
            "block",
            F.floor(F.col("turn_block") * period / F.col("slots")).alias("release"),
            F.ceil((F.col("turn_block") + 1) * period / F.col("slots")).alias("deadline"),
            (F.floor(F.col("turn_block") / F.col("slots")) * period + F.col("in_period_slot")).alias("slot"),
            "place",
        )
    )


def in_mix_order(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, ordered as the mix reads them; columns unchanged."""
    return mix_sources(docs, **options).orderBy("slot", "place", "doc_id").select("row.*")
