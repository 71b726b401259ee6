"""Gold price and volume measures with exact, half-up rounding.

Prices are reported with four decimals and volumes with two. Values below 1e15 are summed as decimals
with 14 places, so sums are exact and the mean can be rounded half up (away from zero) without the
double rounding a floating-point mean would suffer. Larger values have no such places as doubles and
are summed as doubles beside them. NaN counts above every
number: one NaN makes the mean, the maximum and the sum NaN. An aggregate over no values is null.

The measures are split into a partial step and a finishing step so that weekly, monthly and
lifetime roll-ups combine small per-day partials instead of re-reading every bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_SCALE = 4
VOLUME_SCALE = 2
# Doubles from here on are summed as doubles.
LARGE = 1e15
EXACT = "decimal(38,14)"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _value_parts(x: Column, prefix: str) -> list[Column]:
    finite = _finite(x)
    return [
        F.sum(F.when(finite & (F.abs(x) < LARGE), x.cast(EXACT))).cast(EXACT).alias(f"{prefix}_sum"),
        F.sum(F.when(finite & (F.abs(x) >= LARGE), x)).alias(f"{prefix}_large"),
        F.count(F.when(finite, 1)).alias(f"{prefix}_n"),
        F.max(F.isnan(x)).alias(f"{prefix}_nan"),
        F.max(x == F.lit(float("inf"))).alias(f"{prefix}_pinf"),
        F.max(x == F.lit(float("-inf"))).alias(f"{prefix}_ninf"),
    ]


def partial_measures(price: str = "price", volume: str = "volume", timestamp: str = "timestamp") -> list[Column]:
    """Aggregate columns computing the mergeable partials of the gold measures."""
    p, v = F.col(price), F.col(volume)
    return (
        _value_parts(p, "_p")
        + [F.max(p).alias("_p_max"), F.min(p).alias("_p_min")]
        + _value_parts(v, "_v")
        + [F.count(F.col(timestamp)).alias("_ticks")]
    )


def merge_partials() -> list[Column]:
    """Aggregate columns that combine partials of finer groups into coarser ones."""
    cols: list[Column] = []
    for prefix in ("_p", "_v"):
        cols += [
            F.sum(f"{prefix}_sum").cast(EXACT).alias(f"{prefix}_sum"),
            F.sum(f"{prefix}_large").alias(f"{prefix}_large"),
            F.sum(f"{prefix}_n").alias(f"{prefix}_n"),
            F.max(f"{prefix}_nan").alias(f"{prefix}_nan"),
            F.max(f"{prefix}_pinf").alias(f"{prefix}_pinf"),
            F.max(f"{prefix}_ninf").alias(f"{prefix}_ninf"),
        ]
    cols += [
        F.max("_p_max").alias("_p_max"),
        F.min("_p_min").alias("_p_min"),
        F.sum("_ticks").alias("_ticks"),
    ]
    return cols


def _special(prefix: str, value: Column) -> Column:
    nan, pinf, ninf = (F.coalesce(F.col(f"{prefix}_{k}"), F.lit(False)) for k in ("nan", "pinf", "ninf"))
    return (
        F.when(nan | (pinf & ninf), F.lit(float("nan")))
        .when(pinf, F.lit(float("inf")))
        .when(ninf, F.lit(float("-inf")))
        .when(F.col(f"{prefix}_n") == 0, F.lit(None).cast("double"))
        .otherwise(value)
    )


def _rounded(prefix: str, magnitude: Column, count: Column, scale: int) -> Column:
    total, large = F.col(f"{prefix}_sum"), F.col(f"{prefix}_large")
    exact = F.when(total < 0, -magnitude).otherwise(magnitude).cast("double")
    rough = F.round((large + F.coalesce(total.cast("double"), F.lit(0.0))) / count, scale)
    return _special(prefix, F.when(large.isNull(), exact).otherwise(rough))


def _half_up_mean(prefix: str, scale: int) -> Column:
    total, count = F.abs(F.col(f"{prefix}_sum")), F.expr(f"nullif({prefix}_n, 0)").cast("decimal(12,0)")
    near = F.round(total / count, scale).cast(f"decimal(24,{scale + 1})")
    # The quotient is itself rounded, which can lift a mean just below a half up to it.
    half = F.lit(f"{5 * 10.0 ** -(scale + 1):.{scale + 1}f}").cast(f"decimal({scale + 1},{scale + 1})")
    lifted = total < ((near - half) * count).cast(EXACT)
    return _rounded(prefix, F.when(lifted, near - half - half).otherwise(near), count.cast("double"), scale)


def _exact_sum(prefix: str, scale: int) -> Column:
    return _rounded(prefix, F.round(F.abs(F.col(f"{prefix}_sum")), scale), F.lit(1.0), scale)


def finish_measures(
    names: Sequence[str] = (
        "avg_daily_price",
        "max_daily_price",
        "min_daily_price",
        "total_daily_volume",
        "total_ticks_processed",
    ),
) -> list[Column]:
    """Final measure columns (mean, max, min, volume, ticks) computed from the partial columns."""
    avg_name, max_name, min_name, vol_name, ticks_name = names
    return [
        _half_up_mean("_p", PRICE_SCALE).alias(avg_name),
        F.col("_p_max").alias(max_name),
        F.col("_p_min").alias(min_name),
        _exact_sum("_v", VOLUME_SCALE).alias(vol_name),
        F.col("_ticks").cast("long").alias(ticks_name),
    ]


def gold_measures(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str] = (
        "avg_daily_price",
        "max_daily_price",
        "min_daily_price",
        "total_daily_volume",
        "total_ticks_processed",
    ),
    price: str = "price",
    volume: str = "volume",
    timestamp: str = "timestamp",
) -> DataFrame:
    """Group ``df`` by ``keys`` (null is its own group) and compute the gold measures in one pass."""
    parts = df.groupBy(*keys).agg(*partial_measures(price, volume, timestamp))
    return parts.select(*keys, *finish_measures(names))


def rollup_measures(partials: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Combine per-day partials (from :func:`partial_measures`) into coarser groups ``keys``."""
    merged = partials.groupBy(*keys).agg(*merge_partials())
    return merged.select(*keys, *finish_measures(names))
