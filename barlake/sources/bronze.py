"""Bronze records: permissive JSON line parsing and the per-day bronze scan.

A bronze object is JSON text. Each line is read alone against the fixed eight-field schema:

* an empty or blank line gives nothing;
* a line holding exactly one JSON object gives one record;
* a line holding exactly one JSON array of objects gives one record per element, ``[]`` none;
* any other line (cut short, part of an indented array, trailing junk) gives one record whose
  eight fields are all null.

Inside a record a missing field, a JSON null or a value of the wrong JSON type is null and the
rest of the record is kept; numeric strings ``NaN``/``Infinity``/``-Infinity`` are read as
doubles. All of this runs in Spark's own JSON parser, so it stays in the JVM and scales with the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.schemas import BRONZE_FIELDS, BRONZE_SCHEMA, DAY_COLS

_BLANK = r"^\s*$"
_TEXT_FIELDS = ("timestamp", "asset_ticker")
_DOUBLE_FIELDS = ("price_open", "price_high", "price_low", "price_close", "volume_24h")
_NON_TEXT_VALUE = r'"(timestamp|asset_ticker)"\s*:\s*[^"\s]'
# Strings that Spark's JSON reader accepts as doubles.
_NON_NUMERIC = ("NaN", "Infinity", "-Infinity", "+Infinity", "+INF", "-INF")


# Strict JSON, as a standard parser reads it: double quotes only, no comments, no unquoted
# names; NaN, Infinity and -Infinity are accepted as numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _line_items(line: Column) -> Column:
    """The JSON texts of the records a line holds, or ``[null]`` for a line that is not one."""
    trimmed = F.regexp_replace(line, r"^\s+", "")
    # Wrapped in brackets, the line is a valid one-element array exactly when it holds one
    # JSON value and nothing after it: Spark's parser alone would ignore trailing text.
    # For an object one field is enough to tell, which spares writing out all others as text.
    def single(item: str) -> Column:
        wrapped = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<{item}>", JSON_OPTIONS)
        return F.coalesce(F.size(wrapped) == 1, F.lit(False))

    elements = F.from_json(line, "array<string>", JSON_OPTIONS)
    # A string that looks like an object reads as the same text, but not as a struct.
    structs = F.from_json(line, "array<struct<timestamp: string>>", JSON_OPTIONS)
    all_objects = F.forall(elements, lambda e: F.coalesce(e.startswith("{"), F.lit(False))) & F.coalesce(
        F.forall(structs, lambda e: e.isNotNull()), F.lit(False)
    )
    return (
        F.when(trimmed.startswith("{") & single("struct<timestamp: string>"), F.array(line))
        .when(trimmed.startswith("[") & single("string") & all_objects, elements)
        .otherwise(F.array(F.lit(None).cast("string")))
    )


def is_readable(line: Column) -> Column:
    """Whether a line reads as records of its own, or is blank."""
    items = _line_items(line)
    return line.rlike(_BLANK) | (F.size(items) != 1) | items[0].isNotNull()


def parse_json_lines(df: DataFrame, line_col: str = "line", text_col: str | None = None) -> DataFrame:
    """Explode each JSON line of ``df`` into bronze records.

    Keeps the other columns of ``df``, drops ``line_col``, and adds ``record_no`` (1-based within
    the line) and the eight bronze fields. ``text_col`` names a further column for the record's own
    JSON text, which is null for a line that is no record.
    """
    keep = [c for c in df.columns if c != line_col]
    line = F.col(line_col)
    # Records are parsed inside the array, before the explode, so each is parsed once rather
    # than once per extracted field. Text fields are parsed a second time as numbers and as
    # booleans: Spark's reader turns any JSON value into text, while a number or a boolean in
    # a text field is of the wrong type and must read as null.
    text_probe = "struct<timestamp: double, asset_ticker: double>"
    flag_probe = "struct<timestamp: boolean, asset_ticker: boolean>"
    def parse(item: Column) -> Column:
        # Only a record whose text field is followed by something other than a quote can hold
        # a non-string there, so only such records pay for the extra parses.
        suspect = item.rlike(_NON_TEXT_VALUE)
        return F.struct(
            item.alias("t"),
            F.from_json(item, BRONZE_SCHEMA, JSON_OPTIONS).alias("r"),
            F.when(suspect, F.from_json(item, text_probe, JSON_OPTIONS)).alias("n"),
            F.when(suspect, F.from_json(item, flag_probe, JSON_OPTIONS)).alias("b"),
        )

    records = F.transform(_line_items(line), parse)
    items = (
        df.where(line.isNotNull() & ~line.rlike(_BLANK))
        .select(*keep, F.posexplode(records).alias("_pos", "_record"))
    )

    def field(name: str) -> Column:
        value = F.col("_record.r").getField(name)
        if name in _DOUBLE_FIELDS:
            # Spark also reads the strings "+INF", "+Infinity" and "-INF" as infinities; only
            # "Infinity" and "-Infinity" name one here.
            other_spelling = F.col("_record.t").rlike(rf'"{name}"\s*:\s*"(\+INF|\+Infinity|-INF)"')
            return F.when(~(F.abs(value) == F.lit(float("inf"))) | ~other_spelling, value).alias(name)
        if name not in _TEXT_FIELDS:
            return value.alias(name)
        as_number = F.col("_record.n").getField(name)
        as_flag = F.col("_record.b").getField(name)
        # A JSON string such as "NaN" also reads as a number; its text is then one of the
        # non-numeric spellings, which a JSON number can never print as.
        nested = value.rlike(r"^[{\[]") & F.col("_record.t").rlike(rf'(?<!\\)"{name}"\s*:\s*[{{\[]')
        wrong = nested | as_flag.isNotNull() | (as_number.isNotNull() & ~value.isin(*_NON_NUMERIC))
        return F.when(~wrong, value).alias(name)

    return items.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        *[field(f) for f in BRONZE_FIELDS],
        *([F.col("_record.t").alias(text_col)] if text_col else []),
    )


def snapshot_text_records(snapshot_text: DataFrame) -> DataFrame:
    """Records of text objects: ``snapshot_id, line_no, record_no`` and the eight fields."""
    return parse_json_lines(snapshot_text.select("snapshot_id", "line_no", "line"))


def object_days(snapshot_files: DataFrame) -> DataFrame:
    """``snapshot_id`` with the object's path day and layout."""
    return snapshot_files.select("snapshot_id", *DAY_COLS, "layout")


def bronze_scan(bar_records: DataFrame, snapshot_files: DataFrame, snapshot_text: DataFrame) -> DataFrame:
    """Every bronze record with its object and path day, whatever the object's layout.

    Records of ``array`` and ``lines`` objects come from ``bar_records``; those of ``text``
    objects are parsed from their lines. Values are unchanged and repeats stay repeated.
    Columns: ``snapshot_id, year, month, day`` and the eight bronze fields.
    """
    days = object_days(snapshot_files)
    parsed = bar_records.select("snapshot_id", *BRONZE_FIELDS).join(
        days.where(F.col("layout") != "text").drop("layout"), "snapshot_id"
    )
    text = snapshot_text_records(snapshot_text).join(
        days.where(F.col("layout") == "text").drop("layout"), "snapshot_id"
    )
    cols = ["snapshot_id", *DAY_COLS, *BRONZE_FIELDS]
    return parsed.select(*cols).unionByName(text.select(*cols))


def records_with_day(bar_records: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """``bar_records`` rows with their object's path day (no text objects)."""
    return bar_records.join(snapshot_files.select("snapshot_id", *DAY_COLS), "snapshot_id")


# DuckDB statements of the same reading rules over the input tables, used to test the readers.
SNAPSHOT_TEXT_PARSE_SQL = r"""
with lines as (
    select snapshot_id, line_no, line
    from snapshot_text
    where not regexp_full_match(line, '[ \t\n\x0b\f\r]*')
),
kinds as (
    select *, case when json_valid(line) then json_type(line::json) end as kind
    from lines
),
arrays as (
    select *, json_extract(line::json, '$[*]') as elements
    from kinds
    where kind = 'ARRAY'
),
items as (
    select snapshot_id, line_no, 1 as record_no, line::json as item from kinds where kind = 'OBJECT'
    union all
    select snapshot_id, line_no, unnest(range(1, len(elements) + 1)) as record_no, unnest(elements) as item
    from arrays
    where len(elements) > 0 and list_bool_and(list_transform(elements, lambda e: json_type(e) = 'OBJECT'))
    union all
    select snapshot_id, line_no, 1 as record_no, null::json as item
    from kinds
    where kind is null or kind not in ('OBJECT', 'ARRAY')
    union all
    select snapshot_id, line_no, 1 as record_no, null::json as item
    from arrays
    where len(elements) > 0 and not list_bool_and(list_transform(elements, lambda e: json_type(e) = 'OBJECT'))
)
select snapshot_id, line_no, record_no::int as record_no,
       case when json_type(item, '$.timestamp') = 'VARCHAR' then json_extract_string(item, '$.timestamp') end as "timestamp",
       case when json_type(item, '$.asset_ticker') = 'VARCHAR' then json_extract_string(item, '$.asset_ticker') end as asset_ticker,
       {price_open} as price_open,
       {price_high} as price_high,
       {price_low} as price_low,
       {price_close} as price_close,
       {volume_24h} as volume_24h,
       case json_type(item, '$.engine_metadata_load_id')
            when 'BIGINT' then json_extract(item, '$.engine_metadata_load_id')::bigint
            when 'UBIGINT' then try_cast(json_extract(item, '$.engine_metadata_load_id')::varchar as bigint)
       end as engine_metadata_load_id
from items
"""


def _double_field_sql(field: str) -> str:
    return (
        f"case when json_type(item, '$.{field}') in ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"then json_extract(item, '$.{field}')::double "
        f"when json_type(item, '$.{field}') = 'VARCHAR' "
        f"and json_extract_string(item, '$.{field}') in ('NaN', 'Infinity', '-Infinity') "
        f"then json_extract_string(item, '$.{field}')::double end"
    )


SNAPSHOT_TEXT_PARSE_SQL = SNAPSHOT_TEXT_PARSE_SQL.format(
    **{f: _double_field_sql(f) for f in ("price_open", "price_high", "price_low", "price_close", "volume_24h")}
)

BRONZE_DAY_SCAN_SQL = f"""
select b.snapshot_id, f.year, f.month, f.day, b."timestamp", b.asset_ticker, b.price_open, b.price_high,
       b.price_low, b.price_close, b.volume_24h, b.engine_metadata_load_id
from bar_records b join snapshot_files f on f.snapshot_id = b.snapshot_id and f.layout <> 'text'
union all
select t.snapshot_id, f.year, f.month, f.day, t."timestamp", t.asset_ticker, t.price_open, t.price_high,
       t.price_low, t.price_close, t.volume_24h, t.engine_metadata_load_id
from ({SNAPSHOT_TEXT_PARSE_SQL}) t join snapshot_files f on f.snapshot_id = t.snapshot_id and f.layout = 'text'
"""
