"""Deduplication of raw bars and the bronze-to-silver projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.timestamps import parse_bar_timestamp
from barlake.schemas import DAY_COLS, SILVER_COLUMNS, SILVER_RENAMES, SURVIVOR_ORDER

BAR_KEY = ["asset_ticker", "timestamp"]


def survivor_ordering(tiebreak: Sequence[str] = ()) -> list[F.Column]:
    """Ordering that puts the surviving copy of a key first."""
    return [F.col(c).desc_nulls_last() for c in [*SURVIVOR_ORDER, *tiebreak]]


def dedup_bars(df: DataFrame, keys: Sequence[str] = (*DAY_COLS, *BAR_KEY)) -> DataFrame:
    """Keep one row per ``keys`` (raw text, null equal to null): the greatest load id, then the
    greatest close, open, high, low and volume, nulls last and NaN above every number.

    ``row_number() == 1`` lets Spark cut each map partition down to its local survivors before
    the shuffle, so a key repeated a huge number of times costs one row per task on the wire.
    """
    tiebreak = ["snapshot_id"] if "snapshot_id" in df.columns else []
    w = Window.partitionBy(*keys).orderBy(*survivor_ordering(tiebreak))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def rename_columns(df: DataFrame) -> DataFrame:
    """Bronze field names to silver ones: ``asset_ticker`` to ``asset``, ``price_close`` to
    ``price`` and ``volume_24h`` to ``volume``; other columns keep their names."""
    return df.withColumnsRenamed(SILVER_RENAMES)


def typed_silver(deduped: DataFrame) -> DataFrame:
    """Parse the timestamp text and rename the bronze fields into the silver columns."""
    parsed = deduped.withColumn("timestamp", parse_bar_timestamp(F.col("timestamp")))
    return rename_columns(parsed).select(*SILVER_COLUMNS)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rows of every path day in ``bronze`` (which carries ``year, month, day``)."""
    return typed_silver(dedup_bars(bronze))


def stamp_day(df: DataFrame, year: str, month: str, day: str) -> DataFrame:
    """Set the partition columns to the run date, whatever the rows' own dates."""
    return df.withColumns({"year": F.lit(year), "month": F.lit(month), "day": F.lit(day)})


# DuckDB statement of bar deduplication over the input tables, used to test dedup_bars.
BAR_DEDUP_SQL = """
with ranked as (
    select f.year, f.month, f.day, b.asset_ticker, b."timestamp", b.snapshot_id,
           b.price_open, b.price_high, b.price_low, b.price_close, b.volume_24h, b.engine_metadata_load_id,
           row_number() over (
               partition by f.year, f.month, f.day, b.asset_ticker, b."timestamp"
               order by b.engine_metadata_load_id desc nulls last, b.price_close desc nulls last,
                        b.price_open desc nulls last, b.price_high desc nulls last,
                        b.price_low desc nulls last, b.volume_24h desc nulls last, b.snapshot_id desc
           ) as rank
    from bar_records b join snapshot_files f using (snapshot_id)
)
select * exclude (rank) from ranked where rank = 1
"""


def _silver_sql() -> str:
    from barlake.sources.bronze import BRONZE_DAY_SCAN_SQL

    return f"""
with ranked as (
    select *, row_number() over (
        partition by year, month, day, asset_ticker, "timestamp"
        order by engine_metadata_load_id desc nulls last, price_close desc nulls last,
                 price_open desc nulls last, price_high desc nulls last,
                 price_low desc nulls last, volume_24h desc nulls last
    ) as rank
    from ({BRONZE_DAY_SCAN_SQL})
)
select case when regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]')
            then try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') end as "timestamp",
       asset_ticker as asset, price_open, price_high, price_low, price_close as price, volume_24h as volume,
       engine_metadata_load_id, year, month, day
from ranked
where rank = 1
"""


# DuckDB statement of the silver table over the input tables, used to test silver_from_bronze.
SILVER_BACKFILL_SQL = _silver_sql()
