"""Silver and gold layers: day-partitioned Parquet with zero-padded text partition values.

Writes replace only the day partitions present in the written rows (dynamic partition
overwrite), so a rerun of one day neither duplicates it nor touches the others. Writing no rows
leaves every existing partition in place. Reads always use an explicit schema, so partition
values stay text such as ``'09'`` instead of being inferred as integers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.schemas import DAY_COLS, GOLD_SCHEMA, SILVER_SCHEMA


def day_path(root: str, year: str, month: str, day: str) -> str:
    """Folder of one day partition under a layer root."""
    return f"{root.rstrip('/')}/year={year}/month={month}/day={day}"


def overwrite_partitions(df: DataFrame, root: str, keys: Sequence[str] = tuple(DAY_COLS)) -> None:
    """Write ``df`` as Parquet under ``root``, replacing only the partitions it holds.

    Rows are rebalanced by the partition keys first, so each partition is written as a few
    right-sized files rather than one small file per upstream task; adaptive execution splits
    a partition that is too large into several tasks."""
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(root)
    )


def _read_layer(spark: SparkSession, schema: StructType, root: str, day: Sequence[str] | None) -> DataFrame:
    reader = spark.read.schema(schema)
    if day is None:
        return reader.parquet(root)
    # Read the leaf folder only, so listing never walks the rest of the layer.
    return reader.option("basePath", root).parquet(day_path(root, *day))


def read_silver(spark: SparkSession, root: str, day: Sequence[str] | None = None) -> DataFrame:
    """Read silver (all days, or one ``(year, month, day)``); a missing day raises PATH_NOT_FOUND."""
    return _read_layer(spark, SILVER_SCHEMA, root, day)


def read_gold(spark: SparkSession, root: str, day: Sequence[str] | None = None) -> DataFrame:
    """Read gold (all days, or one ``(year, month, day)``); a missing day raises PATH_NOT_FOUND."""
    return _read_layer(spark, GOLD_SCHEMA, root, day)


def write_silver(df: DataFrame, root: str) -> None:
    """Write silver rows, replacing only their day partitions."""
    overwrite_partitions(df.select(*SILVER_SCHEMA.fieldNames()), root)


def write_gold(df: DataFrame, root: str) -> None:
    """Write gold rows, replacing only their day partitions."""
    overwrite_partitions(df.select(*GOLD_SCHEMA.fieldNames()), root)


def work_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run's lake under the cluster's shared checkpoint folder.

    The folder is taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    a local-mode session with neither set gets a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="barlake-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
