"""Bar timestamp text: strict parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar minute as written by the extractor: yyyy-MM-dd HH:mm:ss, every field zero-padded.
# Seconds stop at 59 so that a leap-second text never rolls into the next minute.
BAR_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_bar_timestamp(raw: Column | str) -> Column:
    """Parse bar time text into a TIMESTAMP_NTZ, or null when it is not exactly the bar format.

    Only ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time parses; white space, one-digit
    fields, ISO ``T``/``Z`` forms, fractions, impossible dates and junk give null. No time
    zone is applied, so the result does not depend on the session time zone.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw

    def part(pos: int, length: int) -> Column:
        return F.substring(raw, pos, length).try_cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(raw.rlike(BAR_TIME_REGEX) & (part(1, 4) > 0), stamp)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, without any time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)


def ntz_as_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock equals a TIMESTAMP_NTZ (for event-time watermarks,
    which need a TIMESTAMP); independent of the session time zone."""
    return F.timestamp_micros(ntz_micros(ts))


def instant_as_ntz(ts: Column) -> Column:
    """The UTC wall clock of a TIMESTAMP as TIMESTAMP_NTZ; the inverse of :func:`ntz_as_instant`."""
    return micros_as_ntz(F.timestamp_diff("MICROSECOND", F.timestamp_micros(F.lit(0)), ts))


def micros_as_ntz(micros: Column) -> Column:
    """The TIMESTAMP_NTZ so many microseconds after 1970-01-01 00:00:00; the inverse of :func:`ntz_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def minute_text(day: Column, minute: Column) -> Column:
    """Render minute ``minute`` (0-1439) of date ``day`` as ``yyyy-MM-dd HH:mm:00``."""
    return F.format_string(
        "%s %02d:%02d:00",
        F.date_format(day, "yyyy-MM-dd"),
        F.floor(minute / 60).cast("int"),
        (minute % 60).cast("int"),
    )


# DuckDB statement of timestamp parsing over the distinct raw texts, used to test the rule.
PARSE_BAR_TIMESTAMP_SQL = """
select raw,
       case when regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
            then try_strptime(raw, '%Y-%m-%d %H:%M:%S') end as parsed
from (select distinct "timestamp" as raw from bar_records)
"""
