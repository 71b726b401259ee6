"""Ticker text normalization.

Spark has no built-in Unicode compatibility normalization, so it runs in a vectorized pandas UDF.
Callers apply it to distinct ticker values only, never to every bar.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_ticker_text(text: str | None) -> str | None:
    """NFKC (full-width letters become ASCII), strip outer white space, upper-case."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().upper()


def normalize_ticker(col: Column | str) -> Column:
    """Column form of :func:`normalize_ticker_text`; apply it after a ``distinct``."""

    # Defined here so the function ships to the Python workers by value.
    def normalize(values):
        import unicodedata as ud

        return values.map(lambda t: ud.normalize("NFKC", t).strip().upper(), na_action="ignore")

    udf = F.pandas_udf(normalize, StringType())
    return udf(F.col(col) if isinstance(col, str) else col)
