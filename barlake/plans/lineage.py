"""Which bronze objects gold rests on, and what a late object changes in it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.measures import gold_measures
from barlake.functions.timestamps import parse_bar_timestamp
from barlake.operators.dedup import BAR_KEY, dedup_bars, rename_columns, survivor_ordering
from barlake.schemas import BRONZE_FIELDS, DAY_COLS

MEASURES = ["avg_daily_price", "max_daily_price", "min_daily_price", "total_daily_volume", "total_ticks_processed"]

# How long after its run's start an object may land, in seconds, by kind of run.
LATE_AFTER = {"scheduled": 1800, "manual": 3600, "backfill": 21600}
OTHER_LATE_AFTER = 1800


def gold_lineage(bronze: DataFrame) -> DataFrame:
    """The objects each gold row rests on: one row per path day, asset and object.

    ``bronze`` has all records with ``snapshot_id`` and path day. A silver row comes from every object
    of its day that holds the surviving record, equal in all eight fields. ``bars`` counts an
    asset's silver rows that come from the object, ``sole_bars`` those that come from no other."""
    # One row per object and record first, so that a record repeated very often costs little.
    held = bronze.select(*DAY_COLS, "snapshot_id", *BRONZE_FIELDS).distinct()
    key = [*DAY_COLS, *BAR_KEY]
    # The survivor order covers all fields outside the key: equal rank means an equal record.
    ranked = held.withColumn("_rank", F.rank().over(Window.partitionBy(*key).orderBy(*survivor_ordering())))
    sources = ranked.where(F.col("_rank") == 1).withColumn("_objects", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return sources.groupBy(*DAY_COLS, F.col("asset_ticker").alias("asset"), "snapshot_id").agg(
        F.count(F.lit(1)).alias("bars"), F.count_if(F.col("_objects") == 1).alias("sole_bars")
    )


def landing_lag(late_after: Mapping[str, float] = LATE_AFTER, other: float = OTHER_LATE_AFTER) -> tuple[Column, Column]:
    """An object's landing lag in seconds, and whether it is above what its kind of run allows.
    An unknown landing time has no lag and is not late."""
    micros = F.timestamp_diff("MICROSECOND", F.col("run_ts"), F.col("landed_at"))
    allowed = F.lit(float(other))
    for kind, seconds in late_after.items():
        allowed = F.when(F.col("run_kind") == kind, float(seconds)).otherwise(allowed)
    lag = micros / 1e6
    return lag, F.coalesce(lag > allowed, F.lit(False))


def late_object_alerts(
    bronze: DataFrame,
    snapshot_files: DataFrame,
    late_after: Mapping[str, float] = LATE_AFTER,
    other: float = OTHER_LATE_AFTER,
) -> DataFrame:
    """Objects that landed too late, with the number of gold rows that each would change by itself.

    An object's effect is measured against the day's punctual objects: ``changed_assets`` counts the
    gold rows that are new or have another measure once it is added. All late objects are worked
    out in one plan. Only assets with a bar that the object adds or replaces are aggregated again."""
    lag, late = landing_lag(late_after, other)
    files = snapshot_files.select("snapshot_id", "run_kind", lag.alias("lag_seconds"), *DAY_COLS, late.alias("_late"))
    marked = bronze.join(files.select("snapshot_id", "_late"), "snapshot_id")
    fields = [*DAY_COLS, *BRONZE_FIELDS]
    punctual = dedup_bars(marked.where(~F.col("_late")).select(*fields))
    own_key = ["snapshot_id", *DAY_COLS, *BAR_KEY]
    added = dedup_bars(marked.where("_late").select("snapshot_id", *fields), own_key)

    values = [c for c in BRONZE_FIELDS if c not in BAR_KEY]
    order = ["engine_metadata_load_id", "price_close", "price_open", "price_high", "price_low", "volume_24h"]
    old = punctual.select(*[F.col(c).alias(f"_{c}") for c in (*DAY_COLS, *BAR_KEY)], F.struct(*order).alias("_old"))
    same_bar = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*DAY_COLS, *BAR_KEY)]
    wins = F.col("_old").isNull() | (F.struct(*order) > F.col("_old"))
    changed = added.join(old, same_bar, "left").where(wins).select("snapshot_id", *DAY_COLS, *BAR_KEY, *values)

    asset = ["snapshot_id", *DAY_COLS, "asset_ticker"]
    touched = changed.select("snapshot_id", *[F.col(c).alias(f"_{c}") for c in asset[1:]]).distinct()
    same_asset = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in asset[1:]]
    kept = punctual.join(touched, same_asset).select("snapshot_id", *fields)
    after = _gold(dedup_bars(kept.unionByName(changed.select("snapshot_id", *fields)), own_key), asset)
    before = _gold(punctual, asset[1:])
    before = before.select(*[F.col(c).alias(f"_{c}") for c in before.columns], F.lit(True).alias("_known"))
    unequal = F.col("_known").isNull()
    for measure in MEASURES:
        unequal = unequal | ~F.col(measure).eqNullSafe(F.col(f"_{measure}"))
    effects = after.join(before, same_asset, "left").groupBy("snapshot_id").agg(F.count_if(unequal).alias("changed_assets"))
    return files.where("_late").join(effects, "snapshot_id", "left").select(
        "snapshot_id", "run_kind", "lag_seconds", *DAY_COLS, F.coalesce("changed_assets", F.lit(0)).alias("changed_assets")
    )


def _gold(survivors: DataFrame, keys: list[str]) -> DataFrame:
    """Gold measures of deduplicated raw bars, by ``keys``."""
    timed = survivors.withColumn("timestamp", parse_bar_timestamp(F.col("timestamp")))
    bars = rename_columns(timed).withColumnRenamed("asset", "asset_ticker")
    return gold_measures(bars, keys)
