"""Seeded generation of one-minute OHLCV bars for the extractor's ticker slots.

Every random draw is a hash of (seed, slot, day, minute, draw name), so the same seed gives the
same table under any partitioning or cluster size, another seed gives other values, and one
day's values do not depend on which other days are generated. The work is spread by slot and
day before the 1,440 minutes of each are expanded, a few hundred slot-days to a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.timestamps import minute_text

MINUTES_PER_DAY = 1440
SLOT_DAYS_PER_TASK = 200

# Ranges of the extractor's random draws.
MAJOR_START = (10.0, 50000.0)
ALT_START = (0.5, 150.0)
GAP = (-0.002, 0.002)
MOVE = (-0.001, 0.001)
WICK = (0.0, 0.001)
VOLUME = (1000.0, 500000.0)
LOAD_ID = (100000, 999999)


def active_slot_days(ticker_slots: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row per slot and day in [first_day, last_day] inside the slot's listing window."""
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    start = F.greatest("listed_on", first)
    stop = F.least(F.coalesce("delisted_on", last), last)
    return (
        ticker_slots.where(start <= stop)
        .select("slot_id", "asset_ticker", "tier", F.explode(F.sequence(start, stop)).alias("day"))
    )


def minute_grid(
    ticker_slots: DataFrame, first_day: str = "2025-09-01", last_day: str = "2025-10-30", partitions: int | None = None
) -> DataFrame:
    """Every active slot times every minute 0-1439 of every day; slots sharing a ticker stay
    separate rows. ``timestamp`` is the minute as ``yyyy-MM-dd HH:mm:00`` text.

    Without ``partitions``, the slots are counted first: before they are expanded, slot-days are so small
    that Spark would put them all into one task."""
    days = active_slot_days(ticker_slots, first_day, last_day)
    partitions = partitions or -(-days.count() // SLOT_DAYS_PER_TASK) or 1
    days = days.repartition(partitions, "slot_id", "day")
    grid = days.select(
        "slot_id", "asset_ticker", "tier", "day",
        F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))).alias("minute"),
    )
    return grid.withColumn("timestamp", minute_text(F.col("day"), F.col("minute")))


def uniform(seed: int, name: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of a 64-bit hash of seed, keys and name."""
    h = F.xxhash64(F.lit(seed), *keys, F.lit(name))
    return F.shiftrightunsigned(h, 11).cast("double") / float(2**53)


def _between(u: Column, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return F.lit(lo) + u * (hi - lo)


def seeded_draws(grid: DataFrame, seed: int) -> DataFrame:
    """The generator's random inputs per grid row: a start price per slot and day (tier
    ``major`` in 10-50,000, others 0.5-150), and per minute a gap, a move, two wicks, a volume
    and an integer load id, all uniform and independent."""
    slot_day = (F.col("slot_id"), F.col("day").cast("string"))
    at = (*slot_day, F.col("minute"))
    start_u = uniform(seed, "start", *slot_day)
    start = F.when(F.col("tier") == "major", _between(start_u, MAJOR_START)).otherwise(_between(start_u, ALT_START))
    lo, hi = LOAD_ID
    return grid.select(
        "*",
        start.alias("start_price"),
        _between(uniform(seed, "gap", *at), GAP).alias("gap"),
        _between(uniform(seed, "move", *at), MOVE).alias("move"),
        _between(uniform(seed, "wick_up", *at), WICK).alias("wick_up"),
        _between(uniform(seed, "wick_down", *at), WICK).alias("wick_down"),
        _between(uniform(seed, "volume", *at), VOLUME).alias("volume"),
        (F.lit(lo) + F.floor(uniform(seed, "load_id", *at) * (hi - lo + 1))).cast("long").alias("load_id"),
    )


def compound_prices(draws: DataFrame) -> DataFrame:
    """The compounding price walk per slot and day: the open is the previous unrounded close
    times (1 + gap), starting from ``start_price``, and the close is the open times (1 + move).

    The running product is a windowed sum of logarithms over the day's 1,440 minutes, so the
    walk matches a sequential loop up to floating-point error."""
    w = Window.partitionBy("slot_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.sum(F.log1p("gap") + F.log1p("move")).over(w)
    close = F.col("start_price") * F.exp(growth)
    return draws.withColumn("price_close", close).withColumn("price_open", F.col("price_close") / (1 + F.col("move")))


def minute_bars(walk: DataFrame) -> DataFrame:
    """Bronze records from the walk: prices rounded to 4 decimals, high and low from the
    unrounded body and wicks, volume rounded to 2 decimals, and the load id."""
    body_hi = F.greatest("price_open", "price_close")
    body_lo = F.least("price_open", "price_close")
    return walk.select(
        "timestamp",
        "asset_ticker",
        F.round("price_open", 4).alias("price_open"),
        F.round(body_hi * (1 + F.col("wick_up")), 4).alias("price_high"),
        F.round(body_lo * (1 - F.col("wick_down")), 4).alias("price_low"),
        F.round("price_close", 4).alias("price_close"),
        F.round("volume", 2).alias("volume_24h"),
        F.col("load_id").alias("engine_metadata_load_id"),
        "day",
        "slot_id",
    )


def generate_bars(ticker_slots: DataFrame, first_day: str, last_day: str, seed: int) -> DataFrame:
    """Seeded bronze records for all active slots and days, with ``day`` and ``slot_id``."""
    return minute_bars(compound_prices(seeded_draws(minute_grid(ticker_slots, first_day, last_day), seed)))


# DuckDB statement of the minute grid for 2025-09-01 to 2025-10-30, used to test minute_grid.
MINUTE_GRID_SQL = """
with slot_days as (
    select slot_id, asset_ticker,
           unnest(generate_series(greatest(listed_on, date '2025-09-01'),
                                  least(coalesce(delisted_on, date '2025-10-30'), date '2025-10-30'),
                                  interval 1 day))::date as day
    from ticker_slots
    where greatest(listed_on, date '2025-09-01') <= least(coalesce(delisted_on, date '2025-10-30'), date '2025-10-30')
),
minutes as (
    select slot_id, asset_ticker, day, unnest(range(0, 1440))::int as minute from slot_days
)
select slot_id, asset_ticker, day, minute,
       strftime(day + to_minutes(minute::bigint), '%Y-%m-%d %H:%M:00') as "timestamp"
from minutes
"""
