"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.lake import work_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The stored copy cuts the lineage and survives the loss of executors. The shuffle files behind it
    are no longer needed, so Spark is asked to remove them at once."""
    path = work_root(df.sparkSession, name)
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_stored_order(stored: DataFrame) -> DataFrame:
    """The rows of a table read from Parquet files, in the order in which they were written.

    Spark reads large files first, so without this the order holds only within a file."""
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    # Part numbers of more than five digits make longer names.
    return stored.orderBy(F.char_length(name), name, row)
