"""Roll-ups, quality reports, approximate aggregates and run requests against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re
import unicodedata

import pytest

from barlake import entrypoints as q
from tests import brute
from tests.brute import assert_same_table, group, is_num, silver_cached

DAYS = ["year", "month", "day"]


def _date(r):
    return dt.date(int(r["year"]), int(r["month"]), int(r["day"]))


def _rollup(rows):
    m = brute.measures(rows)
    return {"avg_price": m["avg"], "max_price": m["max"], "min_price": m["min"], "total_volume": m["volume"],
            "ticks": m["ticks"], "days": len({_date(r) for r in rows})}


ROLL_COLS = ["avg_price", "max_price", "min_price", "total_volume", "ticks", "days"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weekly_monthly_lifetime(spark, request, which):
    folder = request.getfixturevalue(which)
    silver = silver_cached(folder)
    weekly = {k: _rollup(v) for k, v in group(silver, lambda r: (_date(r) - dt.timedelta(days=_date(r).weekday()), r["asset"])).items()}
    assert_same_table(q.weekly_asset_metrics(spark, folder).collect(), weekly, ["week_start", "asset"], ROLL_COLS)
    monthly = {k: _rollup(v) for k, v in group(silver, lambda r: (r["year"], r["month"], r["asset"])).items()}
    assert_same_table(q.monthly_asset_metrics(spark, folder).collect(), monthly, ["year", "month", "asset"], ROLL_COLS)
    life = {}
    for k, v in group(silver, lambda r: (r["asset"],)).items():
        life[k] = _rollup(v)
        life[k]["first_day"] = min(_date(r) for r in v)
        life[k]["last_day"] = max(_date(r) for r in v)
    assert_same_table(q.asset_lifetime_summary(spark, folder).collect(), life, ["asset"], ROLL_COLS + ["first_day", "last_day"])


def test_rolling_and_top_volume_and_marks(spark, small):
    gold = brute.gold(small)
    rows = [dict(zip(["year", "month", "day", "asset"], k), **v) for k, v in gold.items() if k[3] is not None]
    want = {}
    for r in rows:
        d = _date(r)
        win = [o["avg"] for o in rows if o["asset"] == r["asset"] and 0 <= (d - _date(o)).days <= 6 and o["avg"] is not None]
        avg = None if not win else (float("nan") if any(math.isnan(x) for x in win) else sum(win) / len(win))
        want[(r["year"], r["month"], r["day"], r["asset"])] = {"rolling_avg": avg, "window_days": len(win)}
    assert_same_table(q.rolling_7day_price(spark, small).collect(), want, ["year", "month", "day", "asset"],
                      ["rolling_avg", "window_days"], rel=1e-9)

    top = {}
    usable = [r for r in rows if is_num(r["volume"])]
    for day, rs in group(usable, lambda r: (r["year"], r["month"], r["day"])).items():
        total = sum(r["volume"] for r in rs)
        rs.sort(key=lambda r: (-r["volume"], r["asset"].encode()))
        for rank, r in enumerate(rs[:10], 1):
            top[(*day, rank)] = {"asset": r["asset"], "total_daily_volume": r["volume"], "share": r["volume"] / total if total else None}
    assert_same_table(q.top_volume_assets(spark, small).collect(), top, ["year", "month", "day", "rank"],
                      ["asset", "total_daily_volume", "share"])

    closes = {}
    for k, rs in group([r for r in silver_cached(small) if r["asset"] is not None and r["timestamp"] is not None and is_num(r["price"])],
                       lambda r: (r["asset"], _date(r))).items():
        closes[k] = max(rs, key=lambda r: r["timestamp"])["price"]
    marks = {}
    end = dt.date(2025, 10, 30)
    for asset, keys in group(list(closes), lambda k: k[0]).items():
        days = sorted(k[1] for k in keys)
        d = days[0]
        while d <= end:
            on = max(x for x in days if x <= d)
            marks[(asset, d)] = {"mark": closes[(asset, on)], "marked_on": on, "stale_days": (d - on).days}
            d += dt.timedelta(days=1)
    assert_same_table(q.end_of_day_marks(spark, small).collect(), marks, ["asset", "day"], ["mark", "marked_on", "stale_days"])


def _records(folder):
    return [dict(zip(["snapshot_id", "year", "month", "day", *brute.FIELDS], r)) for r in brute.bronze(folder)]


def _bar_records_with_day(folder):
    keep = _array_or_lines(folder)
    return [r for r in _records(folder) if r["snapshot_id"] in keep]


def _array_or_lines(folder):
    return {f["snapshot_id"] for f in brute.table(folder, "snapshot_files") if f["layout"] != "text"}


def _nan_key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("which", ["small", "odd"])
def test_bronze_key_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = _bar_records_with_day(folder)
    def key(r):
        return (r["year"], r["month"], r["day"], r["asset_ticker"], r["timestamp"])

    groups = group(recs, key)
    want = {}
    for k, rs in groups.items():
        if len(rs) >= 2:
            want[k] = {"copies": len(rs), "variants": len({tuple(_nan_key(r[f]) for f in brute.FIELDS[2:]) for r in rs}),
                       "objects": len({r["snapshot_id"] for r in rs})}
    assert_same_table(q.duplicate_conflicts(spark, folder).collect(), want,
                      ["year", "month", "day", "asset_ticker", "timestamp"], ["copies", "variants", "objects"])

    overlap = {}
    for sid, rs in group(recs, lambda r: r["snapshot_id"]).items():
        keys = {key(r) for r in rs}
        shared = sum(1 for k in keys if len({r["snapshot_id"] for r in groups[k]}) >= 2)
        overlap[(sid,)] = {"records": len(rs), "keys": len(keys), "shared_keys": shared}
    assert_same_table(q.snapshot_overlap(spark, folder).collect(), overlap, ["snapshot_id"], ["records", "keys", "shared_keys"])

    dedup = brute.dedup([tuple(r.values()) for r in recs], [1, 2, 3, 4, 5], [11, 9, 6, 7, 8, 10])
    got = q.bar_dedup(spark, folder).collect()
    assert len(got) == len(dedup) == len(groups)
    exp = {(r[1], r[2], r[3], r[5], r[4]): r for r in dedup}
    for g in got:
        e = exp[(g.year, g.month, g.day, g.asset_ticker, g.timestamp)]
        assert [_nan_key(v) for v in (g.engine_metadata_load_id, g.price_close, g.price_open, g.price_high, g.price_low, g.volume_24h)] == \
            [_nan_key(v) for v in (e[11], e[9], e[6], e[7], e[8], e[10])]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_silver_quality_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    silver = silver_cached(folder)
    off = {}
    for k, rs in group([r for r in silver if r["timestamp"] is not None and r["timestamp"].date() != _date(r)],
                       lambda r: (r["year"], r["month"], r["day"], r["timestamp"].date())).items():
        off[k] = {"rows": len(rs), "assets": len({r["asset"] for r in rs if r["asset"] is not None})}
    assert_same_table(q.off_date_rows(spark, folder).collect(), off, ["year", "month", "day", "bar_date"], ["rows", "assets"])

    def rules(r):
        p = [r["price_open"], r["price_high"], r["price_low"], r["price"]]
        out = []
        if any(v is None for v in p):
            out.append("missing_price")
        if any(v is not None and math.isnan(v) for v in p):
            out.append("nan_price")
        if any(is_num(v) and v <= 0 for v in p):
            out.append("non_positive_price")
        o, h, lo, c = p
        if all(is_num(v) for v in (lo, o, c)) and lo > min(o, c):
            out.append("low_above_body")
        if all(is_num(v) for v in (h, o, c)) and h < max(o, c):
            out.append("high_below_body")
        if not is_num(r["volume"]) or r["volume"] <= 0:
            out.append("bad_volume")
        return out

    want = collections.Counter((r["year"], r["month"], r["day"], r["asset"], r["timestamp"], r["engine_metadata_load_id"], rule)
                               for r in silver for rule in rules(r))
    got = collections.Counter(tuple(g) for g in q.ohlc_violations(spark, folder).collect())
    assert got == want

    bronze = _records(folder)
    prof = {}
    for day, rs in group(bronze, lambda r: (r["year"], r["month"], r["day"])).items():
        for f in brute.FIELDS:
            prof[(*day, f)] = {"records": len(rs), "nulls": sum(r[f] is None for r in rs),
                               "nan": sum(isinstance(r[f], float) and math.isnan(r[f]) for r in rs)}
    assert_same_table(q.null_field_profile(spark, folder).collect(), prof, ["year", "month", "day", "field"], ["records", "nulls", "nan"])

    files = brute.table(folder, "snapshot_files")
    read = collections.Counter(r["snapshot_id"] for r in bronze)
    recon = {(f["snapshot_id"],): {"records_read": read.get(f["snapshot_id"], 0),
                                   "status": "undeclared" if f["declared_records"] is None else
                                   ("match" if f["declared_records"] == read.get(f["snapshot_id"], 0) else "mismatch")}
             for f in files}
    assert_same_table(q.snapshot_reconciliation(spark, folder).collect(), recon, ["snapshot_id"], ["records_read", "status"])

    summary = {}
    for day, fs in group(files, lambda f: (f["year"], f["month"], f["day"])).items():
        d = dt.datetime.combine(dt.date(*map(int, day)), dt.time()) + dt.timedelta(days=3)
        srows = [r for r in silver if (r["year"], r["month"], r["day"]) == day]
        summary[day] = {
            "objects": len(fs),
            "late_objects": sum(f["landed_at"] is None or f["landed_at"] > d for f in fs),
            "bronze_records": sum(1 for r in bronze if (r["year"], r["month"], r["day"]) == day),
            "silver_rows": len(srows),
            "null_timestamps": sum(r["timestamp"] is None for r in srows),
            "assets": len({r["asset"] for r in srows if r["asset"] is not None}),
            "total_volume": brute.half_up([r["volume"] for r in srows], 2, False),
        }
    assert_same_table(q.market_daily_summary(spark, folder).collect(), summary, DAYS,
                      ["objects", "late_objects", "bronze_records", "silver_rows", "null_timestamps", "assets", "total_volume"])


def _norm(t):
    return unicodedata.normalize("NFKC", t).strip().upper()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tickers(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = collections.Counter(r["asset_ticker"] for r in brute.table(folder, "bar_records") if r["asset_ticker"] is not None)
    by_norm = group(list(counts), _norm)
    variants = {(t,): {"normalized": _norm(t), "records": n, "spellings": len(by_norm[_norm(t)])}
                for t, n in counts.items() if len(by_norm[_norm(t)]) >= 2}
    assert_same_table(q.ticker_variants(spark, folder).collect(), variants, ["raw"], ["normalized", "records", "spellings"])
    slots = {r["asset_ticker"] for r in brute.table(folder, "ticker_slots")}
    slot_norm = {_norm(s) for s in slots}
    unknown = {(t,): {"normalized": _norm(t), "matches_normalized": _norm(t) in slot_norm, "records": n}
               for t, n in counts.items() if t not in slots}
    assert_same_table(q.unknown_tickers(spark, folder).collect(), unknown, ["raw"], ["normalized", "matches_normalized", "records"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approximate_aggregates_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = _bar_records_with_day(folder)
    for g in q.approx_distinct_keys(spark, folder).collect():
        rs = [r for r in recs if (r["year"], r["month"], r["day"]) == (g.year, g.month, g.day)]
        exact = len({(r["asset_ticker"], r["timestamp"]) for r in rs})
        assert g.records == len(rs)
        assert abs(g.distinct_keys - exact) <= (1 if exact < 50 else 0.02 * exact)
    for g in q.approx_distinct_tickers(spark, folder).collect():
        rs = [r for r in recs if (r["year"], r["month"], r["day"]) == (g.year, g.month, g.day)]
        exact = len({r["asset_ticker"] for r in rs if r["asset_ticker"] is not None})
        assert abs(g.distinct_tickers - exact) <= (1 if exact < 20 else 0.05 * exact)
    raw = brute.table(folder, "bar_records")
    n = len(raw)
    counts = collections.Counter(r["asset_ticker"] for r in raw if r["asset_ticker"] is not None)
    heavy = {g.asset_ticker: g for g in q.approx_heavy_tickers(spark, folder).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[t] >= 0.005 * n for t in heavy)
    assert all(abs(g.records - counts[t]) <= 0.001 * n for t, g in heavy.items())
    silver = [r for r in silver_cached(folder) if r["asset"] is not None and is_num(r["price"])]
    groups = group(silver, lambda r: (r["year"], r["month"], r["day"], r["asset"]))
    for g in q.approx_price_quantiles(spark, folder).collect():
        prices = sorted(r["price"] for r in groups[(g.year, g.month, g.day, g.asset)])
        assert g.n == len(prices)
        for qv, got in ((0.5, g.median_price), (0.95, g.p95_price)):
            target = math.ceil(qv * len(prices))
            positions = [i + 1 for i, p in enumerate(prices) if p == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(prices) + 1


def _valid(arg):
    if arg is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", arg)
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_run_requests(spark, request, which):
    folder = request.getfixturevalue(which)
    reqs = brute.table(folder, "run_requests")
    check = {}
    for r in reqs:
        d = _valid(r["run_date_arg"])
        check[(r["request_id"],)] = {"valid": d is not None, "run_date": d,
                                     "year": d and f"{d.year:04d}", "month": d and f"{d.month:02d}", "day": d and f"{d.day:02d}"}
    assert_same_table(q.run_date_check(spark, folder).collect(), check, ["request_id"], ["valid", "run_date", "year", "month", "day"])
    plan = {}
    for d, rs in group([r for r in reqs if _valid(r["run_date_arg"])], lambda r: _valid(r["run_date_arg"])).items():
        silver = any(r["target"] in ("silver", "all") for r in rs)
        plan[(d,)] = {"requests": len(rs), "needs_silver": silver,
                      "needs_gold": silver or any(r["target"] in ("gold", "all") for r in rs),
                      "last_requested_at": max(r["requested_at"] for r in rs)}
    assert_same_table(q.run_request_plan(spark, folder).collect(), plan, ["run_date"],
                      ["requests", "needs_silver", "needs_gold", "last_requested_at"])
    objects = collections.Counter((f["year"], f["month"], f["day"]) for f in brute.table(folder, "snapshot_files"))
    pre = {}
    for r in reqs:
        d = _valid(r["run_date_arg"])
        n = objects.get((f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"), 0) if d else 0
        pre[(r["request_id"],)] = {"run_date": d, "target": r["target"],
                                   "outcome": "invalid_date" if d is None else ("no_input" if n == 0 else "ready"), "objects": n}
    assert_same_table(q.run_request_precheck(spark, folder).collect(), pre, ["request_id"], ["run_date", "target", "outcome", "objects"])


def test_arrival_lag(spark, small):
    want = {}
    for f in brute.table(small, "snapshot_files"):
        la = f["landed_at"]
        want[(f["snapshot_id"],)] = {
            "lag_seconds": None if la is None else (la - f["run_ts"]).total_seconds(),
            "days_after": None if la is None else (la.date() - _date(f)).days,
        }
    assert_same_table(q.snapshot_arrival_lag(spark, small).collect(), want, ["snapshot_id"], ["lag_seconds", "days_after"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_object_date_alignment(spark, request, which):
    folder = request.getfixturevalue(which)
    files = {f["snapshot_id"]: f for f in brute.table(folder, "snapshot_files")}
    want = {}
    for sid, rs in group(_records(folder), lambda r: r["snapshot_id"]).items():
        f = files[sid]
        dates = [brute.parse_time(r["timestamp"]) for r in rs]
        dates = [d.date() for d in dates if d is not None]
        path = _date(f)
        on_path = sum(d == path for d in dates)
        want[(sid,)] = {
            "records": len(rs), "parsed": len(dates), "on_path_day": on_path,
            "on_logical_date": sum(d == f["logical_date"] for d in dates),
            "on_other_dates": sum(d != path and d != f["logical_date"] for d in dates),
            "misfiled": on_path * 2 < len(dates), "logical_date": f["logical_date"],
        }
    assert_same_table(q.object_date_alignment(spark, folder).collect(), want, ["snapshot_id"],
                      ["records", "parsed", "on_path_day", "on_logical_date", "on_other_dates", "misfiled", "logical_date"])


def test_inventory_and_slot_coverage(spark, small):
    gold = brute.gold(small)
    inv = {}
    for day, keys in group(list(gold), lambda k: k[:3]).items():
        inv[day] = {"rows": len(keys), "assets": sum(k[3] is not None for k in keys),
                    "ticks": sum(gold[k]["ticks"] for k in keys)}
    assert_same_table(q.gold_partition_inventory(spark, small).collect(), inv, DAYS, ["rows", "assets", "ticks"])

    slots = brute.table(small, "ticker_slots")
    first, last = dt.date(2025, 9, 1), dt.date(2025, 10, 30)
    tickers = {s["asset_ticker"] for s in slots}
    silver_rows = collections.Counter((r["asset"], _date(r)) for r in silver_cached(small)
                                      if r["asset"] in tickers and first <= _date(r) <= last)
    want = {}
    d = first
    while d <= last:
        for t in tickers:
            active = sum(1 for s in slots if s["asset_ticker"] == t and s["listed_on"] <= d
                         and (s["delisted_on"] is None or d <= s["delisted_on"]))
            rows = silver_rows.get((t, d), 0)
            if active or rows:
                want[(t, d)] = {"active_slots": active, "silver_rows": rows,
                                "status": "ok" if active and rows else ("missing" if active else "unlisted")}
        d += dt.timedelta(days=1)
    assert_same_table(q.ticker_slot_coverage(spark, small).collect(), want, ["asset_ticker", "day"],
                      ["active_slots", "silver_rows", "status"])
