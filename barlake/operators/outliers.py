"""A model of normal minute bars, used to flag fat-finger or corrupt prints.

A bar is judged against the asset's own bars around it: how far its price is from the closest few of them.
Prices that drift, start anew each day or come from two interleaved walks have close neighbours; a
corrupt print stands alone. How far apart neighbours normally are is learned per asset from earlier
days. Windows hold a few bars each, and the model has one row per asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.candles import DAY_ASSET, path_date, timed_bars


def neighbour_distance(silver: DataFrame, around: int = 15, close: int = 3) -> DataFrame:
    """Timed bars with ``distance``: the log price difference to the ``close``-th closest of the ``around``
    bars before and the ``around`` after it, of the same path day and asset.

    It is null for an unusable price (null, NaN, zero or negative) and where there are fewer such bars."""
    price = F.col("price")
    usable = price.isNotNull() & ~F.isnan(price) & (price > 0)
    bars = timed_bars(silver).select(*DAY_ASSET, "timestamp", "price", usable.alias("usable"), F.when(usable, F.log(price)).alias("_log"))
    near = Window.partitionBy(*DAY_ASSET).orderBy("timestamp").rowsBetween(-around, around)
    bars = bars.withColumn("_near", F.collect_list("_log").over(near))
    apart = F.array_sort(F.transform("_near", lambda x: F.abs(x - F.col("_log"))))
    # The bar itself comes first, at distance 0.
    return bars.withColumn("distance", F.when(F.col("usable"), F.get(apart, F.lit(close)))).drop("_log", "_near")


def bar_outlier_scores(silver: DataFrame, cutoff: str = "2025-10-15", threshold: float = 8.0, least: float = 0.05) -> DataFrame:
    """Learn from path days before ``cutoff`` and score the bars from ``cutoff`` on.

    ``score`` is a bar's distance from its neighbours over the asset's usual one (null without history or
    neighbours). ``outlier`` marks an unusable price, and a price more than ``least`` (in logs, about a
    share) and ``threshold`` times the usual distance away; without history ``least`` alone decides."""
    bars = neighbour_distance(silver).withColumn("_new", path_date() >= F.lit(cutoff).cast("date"))
    usual = bars.where(~F.col("_new")).groupBy("asset").agg(F.percentile_approx("distance", 0.5, 10000).alias("usual"))
    score = F.when(F.col("usual") > 0, F.col("distance") / F.col("usual"))
    far = (F.col("distance") > least) & F.coalesce(score > threshold, F.lit(True))
    reason = F.when(~F.col("usable"), "unusable_price").when(far, "price_level")
    return bars.where("_new").join(usual, "asset", "left").select(
        *DAY_ASSET, "timestamp", "price", "distance", score.alias("score"), reason.isNotNull().alias("outlier"), reason.alias("reason")
    )
