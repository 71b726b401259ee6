"""Candles and per-asset price series derived from silver rows.

Every operator takes silver (or gold) DataFrames and returns a DataFrame; grouping is always by
path day and asset, whose groups are bounded by the minutes of a day, so windows stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.schemas import DAY_COLS

DAY_ASSET = [*DAY_COLS, "asset"]


def path_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The path day as a DATE."""
    return F.make_date(F.col(year).try_cast("int"), F.col(month).try_cast("int"), F.col(day).try_cast("int"))


def _not_nan(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def timed_bars(silver: DataFrame) -> DataFrame:
    """Silver rows with a non-null asset and timestamp."""
    return silver.where(F.col("asset").isNotNull() & F.col("timestamp").isNotNull())


def _candle_aggs() -> list[Column]:
    return [
        F.min_by("price_open", "timestamp").alias("open"),
        F.max("price_high").alias("high"),
        F.min("price_low").alias("low"),
        F.max_by("price", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ]


def daily_ohlc(silver: DataFrame) -> DataFrame:
    """One candle per path day and asset: first open, highest high, lowest low, last close,
    volume and bar count. NaN ranks above every number; off-date rows count in their path day."""
    return timed_bars(silver).groupBy(*DAY_ASSET).agg(*_candle_aggs())


def resampled_bars(silver: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Candles of ``width_minutes`` (dividing a day) per path day, asset and bucket, where the
    bucket starts at the timestamp floored to a multiple of the width from its own midnight."""
    if width_minutes <= 0 or 1440 % width_minutes:
        raise ValueError("width_minutes must divide 1440")
    ts = F.col("timestamp")
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    bucket = F.floor(minute_of_day / width_minutes).cast("int") * width_minutes
    start = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.floor(bucket / 60).cast("int"), bucket % 60, F.lit(0)
    )
    return (
        timed_bars(silver)
        .withColumn("bucket_start", start)
        .groupBy(*DAY_ASSET, "bucket_start")
        .agg(*_candle_aggs())
    )


def daily_returns(ohlc: DataFrame) -> DataFrame:
    """Close-to-close return against the asset's previous path day with a candle."""
    w = Window.partitionBy("asset").orderBy(path_date())
    prev_close = F.lag("close").over(w)
    usable = _not_nan("close") & prev_close.isNotNull() & ~F.isnan(prev_close) & (prev_close != 0)
    return ohlc.select(
        *DAY_ASSET,
        "close",
        F.lag(path_date()).over(w).alias("prev_day"),
        prev_close.alias("prev_close"),
        F.when(usable, F.col("close") / prev_close - 1).alias("ret"),
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Each path day's ``k`` largest absolute returns, ties by asset in binary order."""
    w = Window.partitionBy(*DAY_COLS).orderBy(F.abs("ret").desc(), F.col("asset").asc())
    return (
        returns.where(_not_nan("ret"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*DAY_COLS, "rank", "asset", "ret")
    )


def top_volume_assets(gold: DataFrame, k: int = 10) -> DataFrame:
    """Each path day's ``k`` assets with the greatest volume and their share of the day's volume."""
    usable = gold.where(F.col("asset").isNotNull() & _not_nan("total_daily_volume"))
    day_total = F.sum("total_daily_volume").over(Window.partitionBy(*DAY_COLS))
    ranked = Window.partitionBy(*DAY_COLS).orderBy(F.col("total_daily_volume").desc(), F.col("asset").asc())
    return (
        usable.withColumn("_total", day_total)
        .withColumn("rank", F.row_number().over(ranked).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            *DAY_COLS,
            "rank",
            "asset",
            "total_daily_volume",
            F.when(F.col("_total") != 0, F.col("total_daily_volume") / F.col("_total")).alias("share"),
        )
    )


def daily_vwap(silver: DataFrame) -> DataFrame:
    """Volume-weighted mean close per path day and asset, over bars with price and volume."""
    ok = _not_nan("price") & _not_nan("volume")
    weight = F.sum(F.when(ok, F.col("volume")))
    return (
        silver.where(F.col("asset").isNotNull())
        .groupBy(*DAY_ASSET)
        .agg(F.sum(F.when(ok, F.col("price") * F.col("volume"))).alias("_pv"), weight.alias("weight"),
             F.count(F.when(ok, 1)).alias("bars"))
        .select(
            *DAY_ASSET,
            F.when(F.col("weight") != 0, F.col("_pv") / F.col("weight")).alias("vwap"),
            "weight",
            "bars",
        )
    )


def positive_prices(silver: DataFrame) -> DataFrame:
    """Timed bars whose price is positive and not NaN."""
    return timed_bars(silver).where(_not_nan("price") & (F.col("price") > 0))


def daily_volatility(silver: DataFrame) -> DataFrame:
    """Sample standard deviation of successive log returns of the close per path day and asset."""
    w = Window.partitionBy(*DAY_ASSET).orderBy("timestamp")
    r = F.log(F.col("price") / F.lag("price").over(w))
    return (
        positive_prices(silver)
        .withColumn("_r", r)
        .groupBy(*DAY_ASSET)
        .agg(F.count("_r").alias("returns"), F.stddev_samp("_r").alias("volatility"))
        .withColumn("volatility", F.when(F.col("returns") >= 2, F.col("volatility")))
    )


def rolling_mean_price(gold: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the asset's daily average price over the ``days`` calendar days ending each day."""
    day_number = F.datediff(path_date(), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("asset").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return gold.where(F.col("asset").isNotNull()).select(
        *DAY_ASSET,
        F.avg("avg_daily_price").over(w).alias("rolling_avg"),
        F.count("avg_daily_price").over(w).alias("window_days"),
    )


def end_of_day_marks(silver: DataFrame, last_day: str = "2025-10-30") -> DataFrame:
    """Each asset's closing mark for every calendar day from its first close through
    ``last_day``, carrying the latest close over days without one.

    Each daily close expands into the calendar days up to the next close, so no window has to
    span an asset's whole history.
    """
    closes = (
        timed_bars(silver)
        .where(_not_nan("price"))
        .groupBy("asset", path_date().alias("marked_on"))
        .agg(F.max_by("price", "timestamp").alias("mark"))
    )
    end = F.lit(last_day).cast("date")
    nxt = F.lead("marked_on").over(Window.partitionBy("asset").orderBy("marked_on"))
    upto = F.least(F.coalesce(F.date_sub(nxt, 1), end), end)
    return (
        closes.withColumn("_upto", upto)
        .where(F.col("marked_on") <= F.col("_upto"))
        .select("asset", F.explode(F.sequence("marked_on", "_upto")).alias("day"), "mark", "marked_on")
        .select("asset", "day", "mark", "marked_on", F.datediff("day", "marked_on").alias("stale_days"))
    )


def _candle_sql() -> dict[str, str]:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    timed = f"""(select *, make_date(year::int, month::int, day::int) as path_date from ({SILVER_BACKFILL_SQL})
                 where asset is not null and "timestamp" is not null)"""
    returns = f"""
with closes as (
    select year, month, day, asset, path_date, arg_max_null(price, "timestamp") as close
    from {timed} group by all
),
lagged as (
    select *, lag(path_date) over w as prev_day, lag(close) over w as prev_close
    from closes window w as (partition by asset order by path_date)
)
select year, month, day, asset, close, prev_day, prev_close,
       case when close is not null and not isnan(close) and prev_close is not null and not isnan(prev_close)
                 and prev_close <> 0 then close / prev_close - 1 end as ret
from lagged
"""
    return {
        "daily_returns": returns,
        "top_movers": f"""
select year, month, day, rank::int as rank, asset, ret
from (select *, row_number() over (partition by year, month, day order by abs(ret) desc, asset asc) as rank
      from ({returns}) where ret is not null and not isnan(ret))
where rank <= 5
""",
        "end_of_day_marks": f"""
with closes as (
    select asset, path_date as marked_on, arg_max(price, "timestamp") as mark
    from {timed} where price is not null and not isnan(price) group by all
),
spans as (
    select *, least(coalesce(lead(marked_on) over (partition by asset order by marked_on) - 1, date '2025-10-30'),
                    date '2025-10-30') as upto
    from closes
)
select asset, unnest(generate_series(marked_on, upto, interval 1 day))::date as day, mark, marked_on
from spans where marked_on <= upto
""",
    }


# DuckDB statements of the close-based series, used to test them.
_CANDLE_SQL = _candle_sql()
DAILY_RETURNS_SQL = _CANDLE_SQL["daily_returns"]
TOP_MOVERS_SQL = _CANDLE_SQL["top_movers"]
END_OF_DAY_MARKS_SQL = (
    "select asset, day, mark, marked_on, (day - marked_on)::int as stale_days from ("
    + _CANDLE_SQL["end_of_day_marks"]
    + ")"
)
