"""Schemas of the three lake layers and the column names shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Partition columns of every layer: the zero-padded path day, always kept as text.
DAY_COLS = ["year", "month", "day"]

# The eight fields of a raw bronze bar record, in their fixed order.
BRONZE_FIELDS = [
    "timestamp",
    "asset_ticker",
    "price_open",
    "price_high",
    "price_low",
    "price_close",
    "volume_24h",
    "engine_metadata_load_id",
]

BRONZE_SCHEMA = StructType(
    [
        StructField("timestamp", StringType(), True),
        StructField("asset_ticker", StringType(), True),
        StructField("price_open", DoubleType(), True),
        StructField("price_high", DoubleType(), True),
        StructField("price_low", DoubleType(), True),
        StructField("price_close", DoubleType(), True),
        StructField("volume_24h", DoubleType(), True),
        StructField("engine_metadata_load_id", LongType(), True),
    ]
)

# Silver renames three bronze fields; the rest keep their names.
SILVER_RENAMES = {"asset_ticker": "asset", "price_close": "price", "volume_24h": "volume"}

SILVER_DATA_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampNTZType(), True),
        StructField("asset", StringType(), True),
        StructField("price_open", DoubleType(), True),
        StructField("price_high", DoubleType(), True),
        StructField("price_low", DoubleType(), True),
        StructField("price", DoubleType(), True),
        StructField("volume", DoubleType(), True),
        StructField("engine_metadata_load_id", LongType(), True),
    ]
)

_DAY_FIELDS = [StructField(c, StringType(), True) for c in DAY_COLS]

SILVER_SCHEMA = StructType(SILVER_DATA_SCHEMA.fields + _DAY_FIELDS)

GOLD_DATA_SCHEMA = StructType(
    [
        StructField("asset", StringType(), True),
        StructField("avg_daily_price", DoubleType(), True),
        StructField("max_daily_price", DoubleType(), True),
        StructField("min_daily_price", DoubleType(), True),
        StructField("total_daily_volume", DoubleType(), True),
        StructField("total_ticks_processed", LongType(), True),
    ]
)

GOLD_SCHEMA = StructType(GOLD_DATA_SCHEMA.fields + _DAY_FIELDS)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Order in which a surviving duplicate is chosen: the greatest value of each field in turn,
# nulls last and NaN above every number.
SURVIVOR_ORDER = [
    "engine_metadata_load_id",
    "price_close",
    "price_open",
    "price_high",
    "price_low",
    "volume_24h",
]
