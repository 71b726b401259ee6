"""Run-date arguments of the daily jobs: one rule, as a Spark column and as a Python check."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run date argument: four-digit year, then month and day of one or two digits, dash separated,
# with nothing before or after.
RUN_DATE_REGEX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_RUN_DATE_RE = re.compile(r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\Z")


def run_date_parts(arg: Column | str) -> Column:
    """Struct ``(valid, run_date, year, month, day)`` for a run-date argument column.

    ``valid`` is false (never null) for a null, malformed or impossible date; the other fields
    are then null. ``year``, ``month`` and ``day`` are zero-padded text, ready to name a partition.
    """
    arg = F.col(arg) if isinstance(arg, str) else arg
    y = F.regexp_extract(arg, RUN_DATE_REGEX, 1).try_cast("int")
    m = F.regexp_extract(arg, RUN_DATE_REGEX, 2).try_cast("int")
    d = F.regexp_extract(arg, RUN_DATE_REGEX, 3).try_cast("int")
    shaped = arg.isNotNull() & arg.rlike(RUN_DATE_REGEX)
    stamp = F.when(shaped & (y > 0), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))
    run_date = F.to_date(stamp)
    valid = run_date.isNotNull()
    return F.struct(
        valid.alias("valid"),
        run_date.alias("run_date"),
        F.when(valid, F.date_format(run_date, "yyyy")).alias("year"),
        F.when(valid, F.date_format(run_date, "MM")).alias("month"),
        F.when(valid, F.date_format(run_date, "dd")).alias("day"),
    )


def validate_run_date(arg: str | None) -> tuple[_dt.date, str, str, str]:
    """Check a run-date argument before a job reads anything.

    Returns the date and its zero-padded year, month and day; raises ``ValueError`` for an
    argument the daily jobs would reject (same rule as :func:`run_date_parts`).
    """
    if arg is None:
        raise ValueError("missing run date argument")
    match = _RUN_DATE_RE.match(arg)
    if not match:
        raise ValueError(f"malformed run date {arg!r}; expected YYYY-MM-DD")
    year, month, day = (int(g) for g in match.groups())
    try:
        date = _dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"impossible run date {arg!r}") from exc
    return date, f"{date.year:04d}", f"{date.month:02d}", f"{date.day:02d}"
