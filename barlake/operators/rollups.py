"""Gold measures rolled up to weeks, months and an asset's whole history, and the daily health
line of the whole flow.

Roll-ups first reduce silver to mergeable per-day partials (exact unit sums, counts, extremes),
so a week or a month combines a handful of partial rows per asset instead of every bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.measures import finish_measures, merge_partials, partial_measures
from barlake.operators.candles import path_date
from barlake.schemas import DAY_COLS

ROLLUP_NAMES = ("avg_price", "max_price", "min_price", "total_volume", "ticks")


def day_partials(silver: DataFrame) -> DataFrame:
    """Per path day and asset: the partial gold measures and the path day as a DATE."""
    return silver.groupBy(*DAY_COLS, "asset").agg(*partial_measures()).withColumn("_date", path_date())


def weekly_asset_metrics(silver: DataFrame) -> DataFrame:
    """Gold measures per ISO week (starting Monday) and asset, from silver, with active days."""
    monday = F.date_sub("_date", (F.dayofweek("_date") + 5) % 7)
    parts = day_partials(silver).withColumn("week_start", monday)
    merged = parts.groupBy("week_start", "asset").agg(*merge_partials(), F.count_distinct("_date").alias("days"))
    return merged.select("week_start", "asset", *finish_measures(ROLLUP_NAMES), "days")


def monthly_asset_metrics(silver: DataFrame) -> DataFrame:
    """Gold measures per path year, month and asset, from silver, with active days."""
    merged = day_partials(silver).groupBy("year", "month", "asset").agg(
        *merge_partials(), F.count_distinct("_date").alias("days")
    )
    return merged.select("year", "month", "asset", *finish_measures(ROLLUP_NAMES), "days")


def asset_lifetime_summary(silver: DataFrame) -> DataFrame:
    """Each asset over the whole history: first and last path day, active days, ticks, price
    range and volume, with the gold rounding, null and NaN rules."""
    merged = day_partials(silver).groupBy("asset").agg(
        *merge_partials(),
        F.min("_date").alias("first_day"),
        F.max("_date").alias("last_day"),
        F.count_distinct("_date").alias("days"),
    )
    avg, mx, mn, vol, ticks = finish_measures(ROLLUP_NAMES)
    return merged.select("asset", "first_day", "last_day", "days", ticks, avg, mx, mn, vol)


def market_daily_summary(snapshot_files: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One health line per path day with objects: objects and late objects (landed more than two
    days after the path day ended, or never recorded), bronze records, silver rows, null
    timestamps, distinct assets and total volume."""
    cutoff = F.to_timestamp_ntz(F.date_add(path_date(), 3).cast("string"))
    objects = snapshot_files.groupBy(*DAY_COLS).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(F.col("landed_at").isNull() | (F.col("landed_at") > cutoff), 1)).alias("late_objects"),
    )
    records = bronze.groupBy(*DAY_COLS).agg(F.count(F.lit(1)).alias("bronze_records"))
    vol_parts = partial_measures()
    silver_day = silver.groupBy(*DAY_COLS).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_timestamps"),
        F.count_distinct("asset").alias("assets"),
        *vol_parts,
    )
    total_volume = finish_measures()[3].alias("total_volume")
    silver_day = silver_day.select(*DAY_COLS, "silver_rows", "null_timestamps", "assets", total_volume)
    zero = F.lit(0).cast("long")
    return (
        objects.join(records, DAY_COLS, "left")
        .join(silver_day, DAY_COLS, "left")
        .select(
            *DAY_COLS,
            "objects",
            "late_objects",
            F.coalesce("bronze_records", zero).alias("bronze_records"),
            F.coalesce("silver_rows", zero).alias("silver_rows"),
            F.coalesce("null_timestamps", zero).alias("null_timestamps"),
            F.coalesce("assets", zero).alias("assets"),
            "total_volume",
        )
    )


def _rollup_sql() -> dict[str, str]:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL
    from barlake.plans.jobs import half_up_sql

    measures = f"""{half_up_sql("price", 4, True)} as avg_price, max(price) as max_price, min(price) as min_price,
       {half_up_sql("volume", 2, False)} as total_volume, count("timestamp") as ticks"""
    silver = f"(select *, make_date(year::int, month::int, day::int) as path_date from ({SILVER_BACKFILL_SQL}))"
    return {
        "weekly": f"""
select date_trunc('week', path_date)::date as week_start, asset, {measures},
       count(distinct path_date)::bigint as days
from {silver} group by 1, 2
""",
        "monthly": f"""
select year, month, asset, {measures}, count(distinct path_date)::bigint as days
from {silver} group by year, month, asset
""",
        "lifetime": f"""
select asset, min(path_date) as first_day, max(path_date) as last_day, count(distinct path_date)::bigint as days,
       count("timestamp") as ticks, {half_up_sql("price", 4, True)} as avg_price, max(price) as max_price,
       min(price) as min_price, {half_up_sql("volume", 2, False)} as total_volume
from {silver} group by asset
""",
        "summary": f"""
with objects as (
    select year, month, day, count(*)::bigint as objects,
           count(*) filter (where landed_at is null
                            or landed_at > make_date(year::int, month::int, day::int) + interval 3 day)::bigint as late_objects
    from snapshot_files group by year, month, day
),
records as (select year, month, day, count(*)::bigint as bronze_records from ({_bronze_sql()}) group by all),
silver as (
    select year, month, day, count(*)::bigint as silver_rows,
           count(*) filter (where "timestamp" is null)::bigint as null_timestamps,
           count(distinct asset)::bigint as assets, {half_up_sql("volume", 2, False)} as total_volume
    from ({SILVER_BACKFILL_SQL}) group by all
)
select o.year, o.month, o.day, o.objects, o.late_objects, coalesce(r.bronze_records, 0)::bigint as bronze_records,
       coalesce(s.silver_rows, 0)::bigint as silver_rows, coalesce(s.null_timestamps, 0)::bigint as null_timestamps,
       coalesce(s.assets, 0)::bigint as assets, s.total_volume
from objects o
left join records r using (year, month, day)
left join silver s using (year, month, day)
""",
    }


def _bronze_sql() -> str:
    from barlake.sources.bronze import BRONZE_DAY_SCAN_SQL

    return BRONZE_DAY_SCAN_SQL


# DuckDB statements of the roll-ups and the daily summary, used to test them.
_ROLLUP_SQL = _rollup_sql()
WEEKLY_ASSET_METRICS_SQL = _ROLLUP_SQL["weekly"]
MONTHLY_ASSET_METRICS_SQL = _ROLLUP_SQL["monthly"]
ASSET_LIFETIME_SUMMARY_SQL = _ROLLUP_SQL["lifetime"]
MARKET_DAILY_SUMMARY_SQL = _ROLLUP_SQL["summary"]
