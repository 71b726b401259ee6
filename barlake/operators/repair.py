"""Filling long gaps of an asset's day from the object that covers them best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.timestamps import parse_bar_timestamp
from barlake.operators.dedup import dedup_bars, rename_columns
from barlake.operators.series import minute_coverage_gaps, on_path_day
from barlake.schemas import BRONZE_FIELDS, DAY_COLS, SILVER_COLUMNS
from barlake.sources.lake import read_silver

ASSET_DAY = [*DAY_COLS, "asset"]


def missing_minutes(silver: DataFrame, min_gap: int = 60) -> DataFrame:
    """``minute`` of every minute without a bar, for path days and assets with a gap of ``min_gap`` minutes or more."""
    gappy = minute_coverage_gaps(silver).where(F.col("longest_gap") >= min_gap).select(*ASSET_DAY)
    minute = F.date_trunc("MINUTE", F.col("timestamp")).cast("timestamp_ntz")
    present = on_path_day(silver).groupBy(*ASSET_DAY).agg(F.collect_set(minute).alias("present"))
    day = F.make_timestamp_ntz(*[F.col(c).cast("int") for c in DAY_COLS], F.lit(0), F.lit(0), F.lit(0))
    whole = F.sequence(day, day + F.expr("interval 1439 minutes"), F.expr("interval 1 minute"))
    return gappy.join(present, ASSET_DAY).select(*ASSET_DAY, F.explode(F.array_except(whole, "present")).alias("minute"))


def gap_repair(silver: DataFrame, bronze: DataFrame, snapshot_files: DataFrame, min_gap: int = 60) -> DataFrame:
    """Silver of the assets and days that can be repaired, with the repaired minutes added.

    For each path day and asset with a long gap, the object of any day that covers most of the missing
    minutes is chosen (of equals the one of the latest run, then the greatest id). Its bars in
    missing minutes are added, ``repaired`` and with ``source_snapshot_id``; bars that are there stay
    as they are. Assets and days that no object can help are left out. ``bronze`` has all records with
    their ``snapshot_id``; ``silver`` is read more than once and should be stored."""
    missing = missing_minutes(silver, min_gap)
    raw = bronze.select("snapshot_id", *BRONZE_FIELDS).withColumn("_time", parse_bar_timestamp(F.col("timestamp")))
    raw = raw.withColumn("minute", F.date_trunc("MINUTE", F.col("_time")).cast("timestamp_ntz"))
    fill = raw.join(missing.withColumnRenamed("asset", "asset_ticker"), ["asset_ticker", "minute"])
    key = [*DAY_COLS, "asset_ticker"]
    # One row per object and minute: at most a day's minutes for each object that can help.
    covered = fill.select(*key, "snapshot_id", "minute").distinct().groupBy(*key, "snapshot_id").count()
    ranked = covered.join(snapshot_files.select("snapshot_id", "run_ts"), "snapshot_id").withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("count"), F.desc("run_ts"), F.desc("snapshot_id")))
    )
    chosen = ranked.where(F.col("_rank") == 1).select(*key, "snapshot_id")
    bars = dedup_bars(fill.join(chosen, [*key, "snapshot_id"]), [*key, "timestamp"])
    source = F.col("snapshot_id").alias("source_snapshot_id")
    added = rename_columns(bars.drop("timestamp").withColumnRenamed("_time", "timestamp")).select(*SILVER_COLUMNS, F.lit(True).alias("repaired"), source)
    kept = on_path_day(silver).join(chosen.withColumnRenamed("asset_ticker", "asset"), ASSET_DAY, "left_semi")
    return kept.select(*SILVER_COLUMNS, F.lit(False).alias("repaired"), F.lit(None).cast("long").alias("source_snapshot_id")).unionByName(added)


def repair_silver(
    spark: SparkSession, silver_root: str, bronze: DataFrame, snapshot_files: DataFrame, repairs_root: str, min_gap: int = 60
) -> DataFrame:
    """Repair stored silver and return the repaired assets and days (see :func:`gap_repair`).

    They are stored under ``repairs_root`` first. Then the added minutes are appended to their day's
    partition, so all rows that were there keep their files."""
    repaired = gap_repair(read_silver(spark, silver_root), bronze, snapshot_files, min_gap)
    repaired.write.mode("overwrite").parquet(repairs_root)
    stored = spark.read.schema(repaired.schema).parquet(repairs_root)
    added = stored.where("repaired").select(*SILVER_COLUMNS)
    added.hint("rebalance", *DAY_COLS).write.mode("append").partitionBy(*DAY_COLS).parquet(silver_root)
    return stored
