"""Column expressions shared by the jobs: parsing, date checks, exact rounding, ticker text."""

from barlake.functions.dates import run_date_parts, validate_run_date
from barlake.functions.measures import gold_measures, partial_measures, finish_measures
from barlake.functions.timestamps import minute_text, parse_bar_timestamp

__all__ = [
    "finish_measures",
    "gold_measures",
    "minute_text",
    "parse_bar_timestamp",
    "partial_measures",
    "run_date_parts",
    "validate_run_date",
]
