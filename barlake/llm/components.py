"""Connected components of links that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every id hands its larger neighbours, then its
    smaller ones, to the smallest it knows. Both are joins whose hot keys Spark can split, and
    the number of rounds grows with the logarithm of the longest chain. Ids linked only with
    themselves and null links are left out."""
    star = links.dropna(subset=["a", "b"]).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    star = star.where("u > v").distinct()
    before = None
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = staged(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "components")
        state = star.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = star.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return star.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
