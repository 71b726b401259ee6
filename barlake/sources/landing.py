"""Landing bronze objects as JSON and reading them back.

Objects live under ``<bronze root>/year=YYYY/month=MM/day=DD/object=<object key>/``. Record
objects are written as JSON Lines with the eight bronze field names, so a large object is read
by many tasks; text objects keep their lines verbatim and in order. Landing an object again
replaces only that object's folder, also when it is now empty; other objects of the day stay.

Plain ``.json`` files that another writer put directly into a day's folder are read as well.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.schemas import BRONZE_FIELDS, BRONZE_SCHEMA, DAY_COLS
from barlake.sources.bronze import parse_json_lines
from barlake.sources.lake import day_path, overwrite_partitions

OBJECT_COL = "object"
_LAYOUT = DAY_COLS + [OBJECT_COL]
__all__ = [
    "OBJECT_COL",
    "land_records",
    "land_snapshot_objects",
    "land_text",
    "object_name",
    "overwrite_partitions",
    "read_bronze",
    "object_columns",
    "read_json_typed",
    "with_snapshot_id",
    "write_bronze",
]

# What follows "/year=" in a file's path: the day, then a folder ``object=<key>`` with its parts, or a plain file.
_DAY_REGEX = r"^[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/."


def object_name(object_key: str = "object_key") -> F.Column:
    """An object's name in bronze: its whole key, so that no two objects share a folder."""
    return F.col(object_key)


def _decoded(text: F.Column) -> F.Column:
    """``text`` with its percent escapes resolved; a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def object_columns() -> list[F.Column]:
    """The path day and object of each row of a bronze text scan, taken from the file's path.

    An object is a folder ``object=<key>`` or a plain file, named by its file name. A file outside
    the day folders raises an error rather than being filed under no day.

    These columns are read for every line, so the path is cut at fixed places. They are never null, so
    joins on them need no check that would read the path again."""
    path = F.col("_metadata.file_path")
    tail = F.substring_index(path, "/year=", -1)
    stray = F.raise_error(F.concat(F.lit("bronze file outside the day folders: "), path)).cast("string")
    year = F.when(tail.rlike(_DAY_REGEX), F.substring(tail, 1, 4)).otherwise(stray)
    inside = F.substring(tail, 22, 2**31 - 1)
    folder = inside.startswith("object=") & (inside == F.substring_index(path, "/", -2))
    name = F.when(folder, F.substring_index(F.substring(inside, 8, 2**31 - 1), "/", 1)).otherwise(F.substring_index(path, "/", -1))
    # Names are escaped once as a partition value and once as a path.
    values = [year, F.substring(tail, 12, 2), F.substring(tail, 19, 2), _decoded(_decoded(name))]
    return [F.coalesce(value, F.lit("")).alias(c) for value, c in zip(values, _LAYOUT)]


def is_object_file() -> F.Column:
    """Whether a scanned file is part of an object: in an object's folder, or a ``.json`` file."""
    path = F.col("_metadata.file_path")
    return path.contains("/object=") | path.endswith(".json")


def land_records(records: DataFrame, bronze_root: str) -> None:
    """Write bar records as JSON Lines objects; ``records`` has the day columns, ``object``
    and the eight bronze fields. Each object present is replaced; other objects stay.

    Records are rebalanced by object, so an object is one file unless it is large, in which
    case adaptive execution splits it into several parts that are read in parallel."""
    (
        records.select(*_LAYOUT, *BRONZE_FIELDS)
        .hint("rebalance", *_LAYOUT)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_LAYOUT)
        .json(bronze_root)
    )


def write_bronze(records: DataFrame, bronze_root: str, run_ts: _dt.datetime) -> None:
    """Land one run's records as one JSON Lines object per path day, named by the run's start
    time (``snapshot_<yyyyMMddTHHmmss>.json``). Rerunning the same run replaces its objects;
    another run adds its own. ``records`` has the day columns and the eight bronze fields."""
    name = f"snapshot_{run_ts:%Y%m%dT%H%M%S}.json"
    land_records(records.withColumn(OBJECT_COL, F.lit(name)), bronze_root)


def land_text(lines: DataFrame, bronze_root: str) -> None:
    """Write text objects verbatim: ``lines`` has the day columns, ``object``, ``line_no`` and
    ``line``.

    Lines are range-partitioned by object and line number, so each part file holds a run of
    consecutive lines in order and a very large object is written by several tasks; readers
    parse each line alone, so an object split into parts reads the same."""
    ordered = (
        lines.repartitionByRange(*_LAYOUT, "line_no")
        .sortWithinPartitions(*_LAYOUT, "line_no")
        .select(*_LAYOUT, F.col("line").alias("value"))
    )
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_LAYOUT)
        .text(bronze_root)
    )


def read_bronze(
    spark: SparkSession,
    bronze_root: str,
    days: Sequence[Sequence[str]] | None = None,
    objects: DataFrame | None = None,
) -> DataFrame:
    """Read landed bronze, all of it or the given ``(year, month, day)`` folders only, and of these all
    objects or those listed in ``objects`` by day and name (see :func:`object_columns`).

    Every object is parsed line by line with the permissive bronze rules, whatever its layout.
    Columns: ``year, month, day, object`` from the path, ``record_no`` and the eight fields.
    A day folder that does not exist raises PATH_NOT_FOUND.
    """
    paths = [bronze_root] if days is None else [day_path(bronze_root, *d) for d in days]
    # Lines end at "\n" only, as they were written; a stray carriage return stays in its line.
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    lines = raw.where(is_object_file()).select(*object_columns(), F.col("value").alias("line"))
    if objects is not None:
        lines = lines.join(F.broadcast(objects), _LAYOUT, "left_semi")
    return parse_json_lines(lines)


def read_json_typed(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Spark's own JSON reader against the fixed bronze schema, for whole files.

    It reads permissively by default (a mistyped field is null, unknown fields are ignored, a
    top-level array gives one row per element); reader options pass through, so a caller can
    ask for ``mode="FAILFAST"`` or ``multiLine="true"`` for indented files. Use
    :func:`read_bronze` for the line-by-line rules of the daily jobs.
    """
    return spark.read.schema(BRONZE_SCHEMA).options(**options).json(list(paths))


def land_snapshot_objects(
    bar_records: DataFrame,
    snapshot_files: DataFrame,
    snapshot_text: DataFrame,
    bronze_root: str,
) -> None:
    """Land every object of ``snapshot_files``: record objects from ``bar_records``, text
    objects from their lines. Two writes, each replacing only the objects it holds. An object
    without records or lines is written as one blank line, so that it replaces an earlier version."""
    files = snapshot_files.select("snapshot_id", *DAY_COLS, object_name().alias(OBJECT_COL), "layout")
    records = bar_records.join(files.where(F.col("layout") != "text").drop("layout"), "snapshot_id")
    land_records(records, bronze_root)
    text = snapshot_text.join(files.where(F.col("layout") == "text").drop("layout"), "snapshot_id")
    held = bar_records.select("snapshot_id", F.lit(False).alias("is_text")).unionByName(
        snapshot_text.select("snapshot_id", F.lit(True).alias("is_text"))
    )
    empty = files.withColumn("is_text", F.col("layout") == "text").join(held.distinct(), ["snapshot_id", "is_text"], "left_anti")
    blank = empty.select(*_LAYOUT, F.lit(1).alias("line_no"), F.lit("").alias("line"))
    land_text(text.select(*_LAYOUT, "line_no", "line").unionByName(blank), bronze_root)


def with_snapshot_id(landed: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """Attach ``snapshot_id`` to read-back bronze rows by their day and object folder."""
    files = snapshot_files.select("snapshot_id", *DAY_COLS, object_name().alias(OBJECT_COL))
    return landed.join(files, [*DAY_COLS, OBJECT_COL])


def _landing_sql() -> dict[str, str]:
    from barlake.sources.bronze import BRONZE_DAY_SCAN_SQL

    return {
        "land_snapshots": BRONZE_DAY_SCAN_SQL,
        "bronze_to_json_lines": """
select b.snapshot_id, f.year, f.month, f.day, b."timestamp", b.asset_ticker, b.price_open, b.price_high,
       b.price_low, b.price_close, b.volume_24h, b.engine_metadata_load_id
from bar_records b join snapshot_files f on f.snapshot_id = b.snapshot_id and f.layout = 'array'
""",
    }


# DuckDB statements of what landing writes and reads back, used to test the landing jobs.
LAND_SNAPSHOTS_SQL = _landing_sql()["land_snapshots"]
BRONZE_TO_JSON_LINES_SQL = _landing_sql()["bronze_to_json_lines"]
