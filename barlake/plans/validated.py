"""Silver and gold from sound bars only.

Plain deduplication compares raw text and looks at no price, so a corrupt copy of a minute may win
over a good one, and two spellings of a ticker make two assets. Here spellings are repaired and
corrupt records set aside first, and only then one copy of each minute is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.tickers import normalize_ticker
from barlake.operators.dedup import dedup_bars, rename_columns
from barlake.operators.quality import broken_bar_rules
from barlake.plans.jobs import gold_backfill_job
from barlake.schemas import DAY_COLS
from barlake.sources.lake import overwrite_partitions, write_silver

_LENIENT_TIME = (
    r"(?U)^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{2}):([0-5][0-9])(?:\.0+)?Z?\s*\z"
)


def repaired_timestamp(raw: Column) -> Column:
    """The time that a bar's text names, or null.

    Beyond the plain ``yyyy-MM-dd HH:mm:ss`` this allows outer white space, one-digit months, days
    and hours, a ``T`` between date and time, a fraction of zeros and a final ``Z``. The wall clock
    is kept as written."""
    parts = [F.regexp_extract(raw, _LENIENT_TIME, i).try_cast("int") for i in range(1, 7)]
    return F.when(parts[0] > 0, F.try_make_timestamp_ntz(*parts))


def judged_records(bronze: DataFrame) -> DataFrame:
    """Bronze records with the repaired ``asset`` and ``repaired`` time, and the ``reason`` to reject them.

    The reason lists every fault, comma-joined; it is null for a sound record."""
    tickers = bronze.select(F.col("asset_ticker").alias("_ticker")).where("_ticker is not null").distinct()
    tickers = tickers.withColumn("asset", normalize_ticker("_ticker"))
    records = bronze.join(tickers, F.col("asset_ticker") == F.col("_ticker"), "left").drop("_ticker")
    records = records.withColumn("repaired", repaired_timestamp(F.col("timestamp")))
    faults = F.concat_ws(
        ",",
        F.when(F.coalesce("asset", F.lit("")) == "", "missing_asset"),
        F.when(F.col("repaired").isNull(), "bad_timestamp"),
        broken_bar_rules(close="price_close", volume="volume_24h"),
    )
    return records.withColumn("reason", F.nullif(faults, F.lit("")))


def validated_backfill_job(spark: SparkSession, bronze: DataFrame, root: str) -> None:
    """Write ``quarantine``, ``silver`` and ``gold`` under ``root`` for every path day of ``bronze``.

    The quarantine holds each rejected record as it came, with its object, path day and reason. A bar
    dated another day stays in its path day."""
    judged = judged_records(bronze)
    overwrite_partitions(judged.where("reason is not null").drop("asset", "repaired"), f"{root}/quarantine")
    sound = dedup_bars(judged.where("reason is null"), [*DAY_COLS, "asset", "repaired"])
    silver = rename_columns(sound.drop("asset_ticker", "timestamp", "reason")).withColumnRenamed("repaired", "timestamp")
    write_silver(silver, f"{root}/silver")
    gold_backfill_job(spark, f"{root}/silver", f"{root}/gold")
