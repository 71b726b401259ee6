"""Compaction of silver: past days stored as many small files become few right-sized ones.

A day's partition cannot be replaced in one step, so its rows are first stored whole in a side folder
(``_compaction`` under the silver root, which readers of silver skip), then written over the
partition, and then noted as done. A run that finds a stored copy without that note writes it again
before it looks for small files, so a stop at any point loses and doubles nothing. The copy is removed
by the run that made it; one left by a stopped run stays. No other job may write past days while a
compaction is unfinished.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.dates import validate_run_date
from barlake.schemas import DAY_COLS, SILVER_SCHEMA
from barlake.sources.lake import read_silver

TARGET_BYTES = 128 << 20
_DAY = r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/[^/]+$"


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Path, size and day of every data file under a layer root; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    return found.select("path", "length", *[F.regexp_extract("path", _DAY, i + 1).alias(c) for i, c in enumerate(DAY_COLS)])


def days_to_compact(spark: SparkSession, root: str, today: str, target: int = TARGET_BYTES) -> dict[tuple[str, str, str], int]:
    """Past days whose files are not right-sized, with the number of files each should have.

    A day smaller than ``target`` bytes should be one file. A larger one should have no more files than
    its size divided by ``target``, rounded up. The result has an entry per day at most."""
    _, *limit = validate_run_date(today)
    files = stored_files(spark, root).where(F.struct(*DAY_COLS) < F.struct(*[F.lit(v) for v in limit]))
    days = files.groupBy(*DAY_COLS).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).collect()
    wanted = {(r.year, r.month, r.day): max(1, math.ceil(r.bytes / target)) for r in days}
    return {day: n for r in days if r.files > (n := wanted[day := (r.year, r.month, r.day)])}


def _write(rows: DataFrame, path: str, files: dict[tuple[str, str, str], int]) -> None:
    """Write the rows of the given days, each day as its number of files, over those day partitions."""
    first, slots = 0, []
    for day, n in files.items():
        slots.append(F.when(F.struct(*DAY_COLS) == F.struct(*[F.lit(v) for v in day]), F.lit(first) + F.pmod(F.xxhash64(*SILVER_SCHEMA.fieldNames()), F.lit(n))))
        first += n
    (
        rows.repartitionById(first, F.coalesce(*slots).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*DAY_COLS)
        .parquet(path)
    )


def _files_by_day(spark: SparkSession, path: str) -> dict[tuple[str, str, str], int]:
    return {tuple(r[:3]): r[3] for r in stored_files(spark, path).groupBy(*DAY_COLS).count().collect()}


def _notes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("run string, step string").json(f"{root}/_compaction/notes")


def _note(spark: SparkSession, root: str, run: str, step: str) -> None:
    spark.createDataFrame([(run, step)], "run string, step string").coalesce(1).write.mode("append").json(f"{root}/_compaction/notes")


def compact_silver(spark: SparkSession, root: str, today: str, target: int = TARGET_BYTES) -> list[tuple[str, str, str]]:
    """Compact the days before ``today``; returns the days rewritten. No row changes, and all other
    files stay as they are, so compacting again does nothing."""
    root = root.rstrip("/")
    spark.createDataFrame([], "run string, step string").write.mode("append").json(f"{root}/_compaction/notes")
    steps: dict[str, set[str]] = {}
    for run, step in _notes(spark, root).distinct().collect():
        steps.setdefault(run, set()).add(step)
    for run in sorted(run for run, done in steps.items() if "swapped" not in done):
        _swap(spark, root, run)
    files = days_to_compact(spark, root, today, target)
    if not files:
        return []
    run = uuid.uuid4().hex
    copy = f"{root}/_compaction/{run}"
    chosen = F.struct(*DAY_COLS).isin([F.struct(*[F.lit(v) for v in day]) for day in files])
    _write(read_silver(spark, root).where(chosen), copy, files)
    # Rows stored together take less room, which can make fewer files enough.
    fewer = days_to_compact(spark, copy, today, target)
    if fewer:
        again = F.struct(*DAY_COLS).isin([F.struct(*[F.lit(v) for v in day]) for day in fewer])
        _write(read_silver(spark, root).where(again), copy, fewer)
    _note(spark, root, run, "stored")
    _swap(spark, root, run)
    folder = spark._jvm.org.apache.hadoop.fs.Path(copy)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return sorted(files)


def _swap(spark: SparkSession, root: str, run: str) -> None:
    """Write a stored copy over the partitions it was made from."""
    copy = f"{root}/_compaction/{run}"
    _write(read_silver(spark, copy), root, _files_by_day(spark, copy))
    _note(spark, root, run, "swapped")
