"""Recovering bars from JSON arrays that line-by-line reading cannot use.

A snapshot written as one indented array, or cut off while it was written, has lines that are no
JSON of their own. Here an object's lines are read as one array, up to its end or the first error.
Objects are spread over the tasks. A task goes through an object's lines in order and keeps only
the text of elements that have not ended yet.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schemas import BRONZE_FIELDS, DAY_COLS
from barlake.sources.bronze import is_readable, parse_json_lines
from barlake.sources.landing import OBJECT_COL, land_records, object_name

_GAP = re.compile(r"[ \t\r\n]*")
_CHUNK = 1 << 16


def array_objects(lines: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Position (from 1) and text of every JSON object in the array that ``lines`` hold together.

    Elements of other kinds are counted but not returned. Reading stops at the end of the array or at
    the first error; an element that is cut short is lost. NaN and Infinity are numbers."""
    decode = json.JSONDecoder().raw_decode
    lines = iter(lines)
    text, at, number, more, wanted = "", 0, 0, True, _CHUNK
    expected = "["
    while True:
        # Take in whole lines: no JSON token goes over a line end, so only the end of the text can
        # hide what follows.
        parts = [text[at:]]
        size = len(parts[0])
        while more and size < wanted:
            line = next(lines, None)
            more = line is not None
            if more:
                parts.append(line + "\n")
                size += len(line) + 1
        text, at = "".join(parts), 0
        while True:
            start = _GAP.match(text, at).end()
            if start == len(text):
                break
            if expected == "[" or expected == "," and text[start] in ",]":
                if text[start] != expected:
                    return
                expected, at = "first" if expected == "[" else "element", start + 1
                continue
            if expected == "," or expected == "first" and text[start] == "]":
                return
            try:
                value, end = decode(text, start)
            except RecursionError:
                return
            except json.JSONDecodeError as error:
                if _GAP.match(text, error.pos).end() < len(text):
                    return
                break
            number += 1
            if isinstance(value, dict):
                yield number, text[start:end]
            expected, at = ",", end
        if not more:
            return
        wanted = max(_CHUNK, 2 * (len(text) - at))


def damaged_objects(snapshot_text: DataFrame) -> DataFrame:
    """``snapshot_id`` of text objects that begin as an array and have a line that cannot be read alone."""
    line = F.col("line")
    opening = F.min(F.when(line.rlike(r"\S"), F.struct("line_no", line.rlike(r"^\s*\[").alias("array"))))
    found = snapshot_text.groupBy("snapshot_id").agg(opening.alias("opening"), F.min(is_readable(line)).alias("readable"))
    return found.where(F.col("opening.array") & ~F.col("readable")).select("snapshot_id")


def recovered_records(snapshot_text: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """The bars of damaged text objects: ``snapshot_id``, ``record_no`` (the element's place in the
    array, from 1), the object's path day and the eight bronze fields, read by the usual rules."""
    text_objects = snapshot_files.where(F.col("layout") == "text").select("snapshot_id", *DAY_COLS)
    damaged = damaged_objects(snapshot_text).join(text_objects, "snapshot_id")
    lines = snapshot_text.join(damaged.select("snapshot_id"), "snapshot_id", "left_semi").select("snapshot_id", "line_no", "line")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(2).to_pylist()))
        following = next(rows, None)
        while following:
            current = following[0]

            def own_lines() -> Iterator[str]:
                nonlocal following
                while following and following[0] == current:
                    line = following[1]
                    following = next(rows, None)
                    yield line

            lines = own_lines()
            found: list[tuple[int, str]] = []
            for element in array_objects(lines):
                found.append(element)
                if len(found) == 10_000:
                    yield _batch(current, found)
                    found = []
            yield _batch(current, found)
            for _ in lines:  # what follows an error or the array's end
                pass

    ordered = lines.repartition("snapshot_id").sortWithinPartitions("snapshot_id", "line_no")
    elements = ordered.mapInArrow(run, "snapshot_id long, element int, line string")
    records = parse_json_lines(elements).drop("record_no").withColumnRenamed("element", "record_no")
    return records.join(damaged, "snapshot_id").select("snapshot_id", "record_no", *DAY_COLS, *BRONZE_FIELDS)


def _batch(snapshot_id: int, found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([snapshot_id] * len(found), pa.int64()),
            pa.array([n for n, _ in found], pa.int32()),
            pa.array([text for _, text in found], pa.string()),
        ],
        ["snapshot_id", "element", "line"],
    )


def land_recovered(records: DataFrame, snapshot_files: DataFrame, bronze_root: str) -> None:
    """Land recovered records as JSON Lines under their object's own key, where the daily job reads them.

    Each such object replaces its damaged version; objects that yielded no record stay as they are."""
    names = snapshot_files.select("snapshot_id", object_name().alias(OBJECT_COL))
    land_records(records.join(names, "snapshot_id"), bronze_root)
