"""Input tables of the jobs, stored as one Parquet file or folder each under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, with the columns each job may use.
TABLE_COLUMNS = {
    "bar_records": [
        "snapshot_id",
        "timestamp",
        "asset_ticker",
        "price_open",
        "price_high",
        "price_low",
        "price_close",
        "volume_24h",
        "engine_metadata_load_id",
    ],
    "snapshot_files": [
        "snapshot_id",
        "object_key",
        "year",
        "month",
        "day",
        "logical_date",
        "run_ts",
        "landed_at",
        "run_kind",
        "layout",
        "byte_size",
        "declared_records",
    ],
    "snapshot_text": ["snapshot_id", "line_no", "line"],
    "ticker_slots": ["slot_id", "asset_ticker", "tier", "listed_on", "delisted_on"],
    "run_requests": ["request_id", "requested_at", "run_date_arg", "target", "trigger_kind"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; the schema comes from the Parquet footers."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*TABLE_COLUMNS[name])


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
