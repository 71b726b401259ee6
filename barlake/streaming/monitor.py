"""Landing-feed monitor: objects and records landed per hour of arrival, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.timestamps import instant_as_ntz, ntz_as_instant
from barlake.operators.candles import path_date

MANIFEST_SCHEMA = (
    "snapshot_id bigint, year string, month string, day string, landed_at timestamp_ntz, records bigint"
)


def object_manifest(snapshot_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per object with a known landing time and the number of records it holds."""
    counts = bronze.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("records"))
    return (
        snapshot_files.where(F.col("landed_at").isNotNull())
        .select("snapshot_id", "year", "month", "day", "landed_at")
        .join(counts, "snapshot_id", "left")
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
    )


def hourly_landing(objects: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of ``landed_at``: objects, records, path days touched and
    objects whose path day ended more than 48 hours before they landed.

    Windows never close, since an object can be listed long after it landed; the state kept is one
    small row per hour."""
    day_end = F.to_timestamp_ntz(F.date_add(path_date(), 1).cast("string"))
    late = F.col("landed_at") > day_end + F.expr("INTERVAL 48 HOURS")
    event = ntz_as_instant(F.col("landed_at"))
    return (
        objects.withColumn("_event", event)
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("records").alias("records"),
            F.size(F.collect_set(F.concat_ws("-", "year", "month", "day"))).cast("long").alias("days_touched"),
            F.count(F.when(late, 1)).alias("late_objects"),
        )
        .select(
            instant_as_ntz(F.col("w.start")).alias("window_start"),
            instant_as_ntz(F.col("w.end")).alias("window_end"),
            "objects",
            "records",
            "days_touched",
            "late_objects",
        )
    )


def start_landing_monitor(
    spark: SparkSession, manifest_root: str, results_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream object manifests from ``manifest_root`` and log updated windows per batch.

    Each micro-batch writes its updated windows to its own folder (replaced on replay), so the
    log is exactly-once; :func:`latest_windows` reads the current value of every window."""
    objects = spark.readStream.schema(MANIFEST_SCHEMA).parquet(manifest_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{results_root}/batch={batch_id:012d}"
        )

    writer = (
        hourly_landing(objects)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_windows(spark: SparkSession, results_root: str) -> DataFrame:
    """The latest reported value of every window in the monitor's log."""
    log_df = spark.read.option("recursiveFileLookup", "true").parquet(results_root)
    latest = F.row_number().over(Window.partitionBy("window_start").orderBy(F.col("batch_id").desc()))
    return log_df.withColumn("_r", latest).where(F.col("_r") == 1).drop("_r", "batch_id")
