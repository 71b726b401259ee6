"""Plain-Python versions of the jobs' rules, used as brute-force expectations in tests.

They load the input tables with pandas and apply each rule row by row, independently of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = [
    "timestamp",
    "asset_ticker",
    "price_open",
    "price_high",
    "price_low",
    "price_close",
    "volume_24h",
    "engine_metadata_load_id",
]
_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
_BAR_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def table(folder: str, name: str) -> list[dict]:
    """Rows of a table as dicts; Arrow keeps null and NaN apart, unlike pandas."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
        return float(v.replace("Infinity", "inf"))
    return None


def _long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def _text(v):
    return v if isinstance(v, str) else None


def _record(obj) -> tuple:
    conv = [_text, _text, _double, _double, _double, _double, _double, _long]
    return tuple(f(obj.get(k)) for f, k in zip(conv, FIELDS))


NULL_RECORD = (None,) * 8


def parse_line(line: str) -> list[tuple]:
    if _BLANK.fullmatch(line):
        return []
    try:
        value = json.loads(line)
    except ValueError:
        return [NULL_RECORD]
    if isinstance(value, dict):
        return [_record(value)]
    if isinstance(value, list) and all(isinstance(e, dict) for e in value):
        return [_record(e) for e in value]
    return [NULL_RECORD]


def text_records(folder: str) -> list[tuple]:
    rows = []
    for r in table(folder, "snapshot_text"):
        sid, line_no, line = r["snapshot_id"], r["line_no"], r["line"]
        for i, rec in enumerate(parse_line(line)):
            rows.append((int(sid), int(line_no), i + 1, *rec))
    return rows


def bronze(folder: str) -> list[tuple]:
    """(snapshot_id, year, month, day, *fields) for every bronze record."""
    files = table(folder, "snapshot_files")
    day = {r["snapshot_id"]: (r["year"], r["month"], r["day"], r["layout"]) for r in files}
    out = []
    for r in table(folder, "bar_records"):
        y, m, d, layout = day[r["snapshot_id"]]
        if layout != "text":
            out.append((r["snapshot_id"], y, m, d, *[r[f] for f in FIELDS]))
    for sid, _, _, *rec in text_records(folder):
        if sid in day and day[sid][3] == "text":
            y, m, d, _ = day[sid]
            out.append((sid, y, m, d, *rec))
    return out


def _desc_key(v):
    """Sort key placing the greatest value first, nulls last, NaN above every number."""
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (0, 0)
    return (1, -v)


def dedup(rows: list[tuple], key_idx: list[int], order_idx: list[int]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(tuple(row[i] for i in key_idx), []).append(row)
    return [min(g, key=lambda r: tuple(_desc_key(r[i]) for i in order_idx)) for g in groups.values()]


def parse_time(raw):
    if raw is None:
        return None
    m = _BAR_TIME.fullmatch(raw)
    if not m:
        return None
    try:
        return dt.datetime(*(int(x) for x in m.groups()))
    except ValueError:
        return None


def silver(folder: str) -> list[dict]:
    rows = bronze(folder)
    # positions: 0 sid, 1-3 day, 4 ts, 5 ticker, 6 open, 7 high, 8 low, 9 close, 10 vol, 11 load id
    kept = dedup(rows, [1, 2, 3, 4, 5], [11, 9, 6, 7, 8, 10])
    return [
        {
            "timestamp": parse_time(r[4]),
            "asset": r[5],
            "price_open": r[6],
            "price_high": r[7],
            "price_low": r[8],
            "price": r[9],
            "volume": r[10],
            "engine_metadata_load_id": r[11],
            "year": r[1],
            "month": r[2],
            "day": r[3],
        }
        for r in kept
    ]


def half_up(values: list[float], scale: int, mean: bool):
    vals = [v for v in values if v is not None]
    if any(math.isnan(v) for v in vals):
        return float("nan")
    if not vals:
        return None
    total = sum(Decimal(repr(v)) for v in vals)
    x = total / len(vals) if mean else total
    return float(x.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def _max(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return float("nan")
    return max(vals)


def _min(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return None
    finite = [v for v in vals if not math.isnan(v)]
    return min(finite) if finite else float("nan")


def measures(rows: list[dict]) -> dict:
    prices = [r["price"] for r in rows]
    return {
        "avg": half_up(prices, 4, True),
        "max": _max(prices),
        "min": _min(prices),
        "volume": half_up([r["volume"] for r in rows], 2, False),
        "ticks": sum(r["timestamp"] is not None for r in rows),
    }


def gold(folder: str) -> dict:
    groups: dict = {}
    for r in silver(folder):
        groups.setdefault((r["year"], r["month"], r["day"], r["asset"]), []).append(r)
    return {k: measures(v) for k, v in groups.items()}


def same(a, b, rel: float = 1e-9) -> bool:
    """Equality for test values: NaN equals NaN, floats within a relative tolerance."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


_silver_cache: dict = {}


def silver_cached(folder: str) -> list[dict]:
    if folder not in _silver_cache:
        _silver_cache[folder] = silver(folder)
    return _silver_cache[folder]


def assert_same_table(got_rows, want: dict, key: list[str], cols: list[str], rel: float = 1e-9) -> None:
    """Compare Spark rows with expected ``{key tuple: {col: value}}``, NaN equal to NaN."""
    got = {}
    for r in got_rows:
        k = tuple(r[c] for c in key)
        assert k not in got, f"duplicate key {k}"
        got[k] = r
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, (sorted(missing, key=str)[:5], sorted(extra, key=str)[:5])
    for k, exp in want.items():
        for c in cols:
            assert same(got[k][c], exp[c], rel), (k, c, got[k][c], exp[c])


def group(rows, key_fn):
    out: dict = {}
    for r in rows:
        out.setdefault(key_fn(r), []).append(r)
    return out


def is_num(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))
