"""Minute-series operators per path day and asset: smoothing, gap filling, coverage, jumps and
co-movement. A path day and asset holds at most a few thousand bars, so per-group windows and
pandas batches stay small however large the lake grows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.timestamps import micros_as_ntz, ntz_micros
from barlake.operators.candles import DAY_ASSET, path_date, positive_prices, timed_bars
from barlake.schemas import DAY_COLS


def _minute(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def on_path_day(silver: DataFrame) -> DataFrame:
    """Timed bars whose own date equals their path day."""
    return timed_bars(silver).where(F.to_date("timestamp") == path_date())


EMA_SCHEMA = "year string, month string, day string, asset string, timestamp long, seq long, price double, ema double"


def ema_close(silver: DataFrame, span: int = 20) -> DataFrame:
    """Exponential moving average of the close per path day and asset, restarting each day:
    the first bar's ema is its price, then ``a * price + (1 - a) * previous ema`` with
    ``a = 2 / (span + 1)``, whatever the time between bars.

    The recurrence is sequential, so each day-and-asset group (bounded by the minutes of a day)
    is evaluated in one vectorized pandas batch. Times enter it as microseconds, since pandas has no
    place for years such as 9999.
    """
    alpha = 2.0 / (span + 1)

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp", kind="stable").reset_index(drop=True)
        pdf["seq"] = range(1, len(pdf) + 1)
        pdf["ema"] = pdf["price"].ewm(alpha=alpha, adjust=False).mean()
        return pdf[["year", "month", "day", "asset", "timestamp", "seq", "price", "ema"]]

    rows = timed_bars(silver).where(F.col("price").isNotNull() & ~F.isnan("price"))
    rows = rows.select(*DAY_ASSET, ntz_micros(F.col("timestamp")).alias("timestamp"), "price")
    smoothed = rows.groupBy(*DAY_ASSET).applyInPandas(smooth, EMA_SCHEMA)
    return smoothed.withColumn("timestamp", micros_as_ntz(F.col("timestamp")))


def forward_fill_minutes(silver: DataFrame) -> DataFrame:
    """A complete minute series per path day and asset from its first bar through 23:59,
    carrying the last known close (NaN included) into minutes without a bar.

    Each minute's last bar learns the carried price and the minute of the bar that follows from one
    window, and only then fills the minutes up to it, so no filled row is ever sorted.
    """
    w = Window.partitionBy(*DAY_ASSET).orderBy("timestamp")
    minute = _minute(F.col("timestamp"))
    step = F.expr("INTERVAL 1 MINUTE")
    day_end = F.make_timestamp_ntz(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"), F.lit(23), F.lit(59), F.lit(0)
    )
    bars = on_path_day(silver).select(
        *DAY_ASSET,
        minute.alias("bar_minute"),
        F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("price"),
        F.coalesce(_minute(F.lead("timestamp").over(w)), day_end + step).alias("next_minute"),
    )
    minutes = F.explode(F.sequence("bar_minute", F.col("next_minute") - step, step)).alias("minute")
    return (
        bars.where("bar_minute < next_minute")
        .select(*DAY_ASSET, minutes, "price", "bar_minute")
        .select(*DAY_ASSET, "minute", "price", (F.col("minute") != F.col("bar_minute")).alias("filled"))
    )


def minute_coverage_gaps(silver: DataFrame) -> DataFrame:
    """Minutes present and missing per path day and asset, and the longest run of missing
    minutes between 00:00 and 23:59."""
    ts = F.col("timestamp")
    rows = on_path_day(silver).withColumn("_m", F.hour(ts) * 60 + F.minute(ts))
    agg = rows.groupBy(*DAY_ASSET).agg(
        F.array_sort(F.collect_set("_m")).alias("_ms"),
        F.min("timestamp").alias("first_minute"),
        F.max("timestamp").alias("last_minute"),
    )
    ms = F.col("_ms")
    inner = F.transform(F.sequence(F.lit(2), F.size(ms)), lambda i: F.element_at(ms, i) - F.element_at(ms, i - 1) - 1)
    gaps = F.concat(
        F.array(F.element_at(ms, 1), F.lit(1439) - F.element_at(ms, -1)),
        F.when(F.size(ms) >= 2, inner).otherwise(F.array().cast("array<int>")),
    )
    return agg.select(
        *DAY_ASSET,
        F.size(ms).cast("long").alias("minutes_present"),
        (F.lit(1440) - F.size(ms)).cast("long").alias("minutes_missing"),
        F.array_max(gaps).cast("long").alias("longest_gap"),
        "first_minute",
        "last_minute",
    )


def previous_minute(value: str) -> Column:
    """``value`` of the bar exactly one minute earlier on the same path day and asset, or null.

    A range frame of exactly sixty seconds back on the microsecond clock finds that bar in the
    same window as the current one, without a self-join."""
    micros = ntz_micros(F.col("timestamp"))
    w = Window.partitionBy(*DAY_ASSET).orderBy(micros).rangeBetween(-60_000_000, -60_000_000)
    return F.first(value).over(w)


def walk_continuity_check(silver: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Bars whose open jumps more than ``threshold`` away from the close one minute earlier."""
    rows = timed_bars(silver).withColumn("prev_close", previous_minute("price"))
    ok = (
        F.col("prev_close").isNotNull() & ~F.isnan("prev_close") & (F.col("prev_close") != 0)
        & F.col("price_open").isNotNull() & ~F.isnan("price_open")
    )
    jump = F.when(ok, F.col("price_open") / F.col("prev_close") - 1)
    return (
        rows.withColumn("jump", jump)
        .where(F.abs("jump") > threshold)
        .select(*DAY_ASSET, "timestamp", "prev_close", "price_open", "jump")
    )


def minute_returns(silver: DataFrame) -> DataFrame:
    """Log return of each bar against the bar exactly one minute earlier (both positive prices)."""
    rows = positive_prices(silver)
    return (
        rows.withColumn("ret", F.log(F.col("price") / previous_minute("price")))
        .where(F.col("ret").isNotNull())
        .select(*DAY_ASSET, "timestamp", "ret")
    )


CORRELATION_SCHEMA = "year string, month string, day string, asset_a string, asset_b string, n long, corr double"


def return_correlation(silver: DataFrame, min_overlap: int = 30, blocks: int = 4) -> DataFrame:
    """Pearson correlation of minute returns for each pair of assets per path day, over the
    minutes where both returns are defined, for pairs with at least ``min_overlap`` of them.

    The result is quadratic in the assets of a day, so the work is tiled: assets are hashed
    into ``blocks`` blocks, every asset's return series is sent to the ``blocks`` tiles
    (block i, block j) it takes part in, and each tile computes its pairs with matrix products
    in one pandas batch. A tile holds about 2/``blocks`` of a day's series, so ``blocks`` is
    sized to the assets of a day (about one block per 64 assets keeps tiles small); no row is
    ever emitted per pair and minute, and the input is read once.
    """
    rets = minute_returns(silver).select(
        *DAY_ASSET, ntz_micros(F.col("timestamp")).alias("minute"), "ret",
        F.pmod(F.xxhash64("asset"), F.lit(blocks)).cast("int").alias("block"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    tiles = rets.select("*", other).select(
        *DAY_ASSET, "minute", "ret", "block",
        F.least("block", "_other").alias("bi"),
        F.greatest("block", "_other").alias("bj"),
    )

    def pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        y, m, d, bi, bj = (pdf[c].iloc[0] for c in ("year", "month", "day", "bi", "bj"))
        block_of = pdf.groupby("asset")["block"].first()
        wide = pdf.pivot_table(index="minute", columns="asset", values="ret", aggfunc="first")
        names = sorted(wide.columns)
        wide = wide[names]
        present = wide.notna().to_numpy(dtype=float)
        overlap = present.T @ present
        corr = wide.corr(min_periods=1).to_numpy()
        blk = block_of.reindex(names).to_numpy()
        here = (np.minimum.outer(blk, blk) == bi) & (np.maximum.outer(blk, blk) == bj)
        i, j = np.nonzero(np.triu(here & (overlap >= min_overlap), 1))
        names = np.array(names, dtype=object)
        return pd.DataFrame(
            {"year": y, "month": m, "day": d, "asset_a": names[i], "asset_b": names[j],
             "n": overlap[i, j].astype(np.int64), "corr": corr[i, j]}
        )

    return tiles.groupBy(*DAY_COLS, "bi", "bj").applyInPandas(pairs, CORRELATION_SCHEMA)


def _series_sql() -> dict[str, str]:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    timed = f"""(select *, make_date(year::int, month::int, day::int) as path_date from ({SILVER_BACKFILL_SQL})
                 where asset is not null and "timestamp" is not null)"""
    return {
        "walk_continuity_check": f"""
with t as (select * from {timed}),
pairs as (
    select c.year, c.month, c.day, c.asset, c."timestamp", p.price as prev_close, c.price_open
    from t c join t p
      on c.year = p.year and c.month = p.month and c.day = p.day and c.asset = p.asset
     and p."timestamp" = c."timestamp" - interval 1 minute
)
select *, price_open / prev_close - 1 as jump
from pairs
where prev_close is not null and not isnan(prev_close) and prev_close <> 0
  and price_open is not null and not isnan(price_open) and abs(price_open / prev_close - 1) > 0.01
""",
        "minute_coverage_gaps": f"""
with t as (select * from {timed} where "timestamp"::date = path_date),
minutes as (
    select distinct year, month, day, asset, hour("timestamp") * 60 + minute("timestamp") as m from t
),
gaps as (
    select *, m - coalesce(lag(m) over (partition by year, month, day, asset order by m), -1) - 1 as gap_before
    from minutes
),
per_group as (
    select year, month, day, asset, count(*)::bigint as minutes_present,
           greatest(max(gap_before), 1439 - max(m))::bigint as longest_gap
    from gaps group by all
),
bounds as (select year, month, day, asset, min("timestamp") as first_minute, max("timestamp") as last_minute from t group by all)
select year, month, day, asset, minutes_present, (1440 - minutes_present)::bigint as minutes_missing, longest_gap,
       first_minute, last_minute
from per_group join bounds using (year, month, day, asset)
""",
    }


# DuckDB statements of the minute-series checks, used to test them.
_SERIES_SQL = _series_sql()
WALK_CONTINUITY_CHECK_SQL = _SERIES_SQL["walk_continuity_check"]
MINUTE_COVERAGE_GAPS_SQL = _SERIES_SQL["minute_coverage_gaps"]


def _forward_fill_sql() -> str:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    return f"""
with t as (
    select * from ({SILVER_BACKFILL_SQL})
    where asset is not null and "timestamp" is not null
      and "timestamp"::date = make_date(year::int, month::int, day::int)
),
bars as (select year, month, day, asset, date_trunc('minute', "timestamp") as minute, "timestamp", price from t),
firsts as (select year, month, day, asset, min(minute) as first_minute from bars group by all),
grid as (
    select year, month, day, asset,
           unnest(generate_series(first_minute, make_timestamp(year::int, month::int, day::int, 23, 59, 0),
                                  interval 1 minute)) as minute
    from firsts
),
combined as (
    select year, month, day, asset, minute, "timestamp", price, 0 as kind from bars
    union all
    select year, month, day, asset, minute, null, null, 1 from grid
),
filled as (
    select *,
           last_value(price ignore nulls) over (w rows between unbounded preceding and current row) as carried,
           lag(kind) over w as prev_kind,
           lag(minute) over w as prev_minute
    from combined
    window w as (partition by year, month, day, asset order by minute, kind, "timestamp")
)
select year, month, day, asset, minute, carried as price,
       not coalesce(prev_kind = 0 and prev_minute = minute, false) as filled
from filled
where kind = 1
"""


# DuckDB statement of the forward-filled minute series, used to test forward_fill_minutes.
FORWARD_FILL_MINUTES_SQL = _forward_fill_sql()
