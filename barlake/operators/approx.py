"""One-pass approximate aggregates with stated error bounds: distinct counts (HyperLogLog
sketches), heavy hitters (frequent-items sketch) and quantiles (Greenwald-Khanna).

All of them aggregate map-side into small sketches, so a hot key or a huge day costs one
sketch per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.schemas import DAY_COLS

# Sizes (log2 of the register count) of the distinct-count sketches. Their relative standard
# error is about 1.04 / sqrt(2^lgk): 0.41% for keys, where 2% is allowed, and 0.81% for
# tickers, where 5% is allowed. The sketches merge, so per-day sketches can be combined later.
KEY_LGK = 16
TICKER_LGK = 14


def _distinct_estimate(col, lgk: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lgk))


def approx_distinct_keys(records: DataFrame) -> DataFrame:
    """Per path day: exact records, estimated distinct (ticker text, timestamp text) keys with
    null equal to null, and the share of records deduplication would drop."""
    key = F.concat_ws("\u0000", F.coalesce(F.concat(F.lit("v"), "asset_ticker"), F.lit("n")),
                      F.coalesce(F.concat(F.lit("v"), "timestamp"), F.lit("n")))
    agg = records.groupBy(*DAY_COLS).agg(
        F.count(F.lit(1)).alias("records"),
        _distinct_estimate(key, KEY_LGK).alias("distinct_keys"),
    )
    # The true count never exceeds the records, so the estimate is capped there.
    agg = agg.withColumn("distinct_keys", F.least("distinct_keys", "records"))
    return agg.withColumn("duplicate_share", 1 - F.col("distinct_keys") / F.col("records"))


def approx_distinct_tickers(records: DataFrame) -> DataFrame:
    """Per path day: estimated distinct non-null raw tickers and exact records."""
    return records.groupBy(*DAY_COLS).agg(
        _distinct_estimate(F.col("asset_ticker"), TICKER_LGK).alias("distinct_tickers"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_heavy_tickers(
    bar_records: DataFrame, min_share: float = 0.01, tracked: int = 20000, buckets: int = 64
) -> DataFrame:
    """Raw tickers holding at least ``min_share`` of all records, with estimated counts.

    Tickers are hashed into ``buckets`` disjoint buckets and each bucket keeps its own
    frequent-items sketch, so the final merge is spread over ``buckets`` tasks instead of one.
    A sketch tracking ``tracked`` items over-counts an item by at most a few N/tracked, so
    keeping estimates of at least 0.75 of ``min_share`` of N reports every ticker at the share
    and none under half of it."""
    k = int(1 / (0.5 * min_share)) + 1
    bucket = F.pmod(F.xxhash64("asset_ticker"), F.lit(buckets))
    per_bucket = bar_records.groupBy(bucket.alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(asset_ticker, {k}, {tracked})").alias("_top"),
    )
    total = F.sum("_rows").over(Window.partitionBy(F.lit(0)))
    return (
        per_bucket.withColumn("_n", total)
        .select(F.explode("_top").alias("_t"), "_n")
        .where(F.col("_t.item").isNotNull())
        .select(
            F.col("_t.item").alias("asset_ticker"),
            F.col("_t.count").cast("long").alias("records"),
            (F.col("_t.count") / F.col("_n")).alias("share"),
        )
        .where(F.col("share") >= 0.75 * min_share)
    )


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile close per path day and asset, over non-null,
    non-NaN prices; ``n`` is exact. The rank error is at most n / ``accuracy``."""
    rows = silver.where(F.col("asset").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        rows.groupBy(*DAY_COLS, "asset")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*DAY_COLS, "asset", "n", F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p95_price"))
    )
