"""Candles, returns and minute-series jobs against brute-force Python over silver rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barlake import entrypoints as q
from barlake.operators import series
from tests import brute
from tests.brute import assert_same_table, group, is_num, silver_cached

DAY_ASSET = ["year", "month", "day", "asset"]


def _timed(folder):
    return [r for r in silver_cached(folder) if r["asset"] is not None and r["timestamp"] is not None]


def _ohlc(rows):
    rows = sorted(rows, key=lambda r: r["timestamp"])
    vols = [r["volume"] for r in rows if r["volume"] is not None]
    return {
        "open": rows[0]["price_open"],
        "close": rows[-1]["price"],
        "high": brute._max([r["price_high"] for r in rows]),
        "low": brute._min([r["price_low"] for r in rows]),
        "volume": math.fsum(vols) if vols and not any(math.isnan(v) for v in vols) else (float("nan") if vols else None),
        "bars": len(rows),
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_ohlc(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {k: _ohlc(v) for k, v in group(_timed(folder), lambda r: tuple(r[c] for c in DAY_ASSET)).items()}
    assert_same_table(q.daily_ohlc(spark, folder).collect(), want, DAY_ASSET,
                      ["open", "close", "high", "low", "volume", "bars"], rel=1e-9)


def test_hourly_bars(spark, small):
    def bucket(r):
        ts = r["timestamp"]
        return (*[r[c] for c in DAY_ASSET], ts.replace(minute=0, second=0))

    want = {k: _ohlc(v) for k, v in group(_timed(small), bucket).items()}
    assert_same_table(q.hourly_bars(spark, small).collect(), want, [*DAY_ASSET, "bucket_start"],
                      ["open", "close", "high", "low", "volume", "bars"])


def test_daily_returns_and_top_movers(spark, small):
    candles = {k: _ohlc(v) for k, v in group(_timed(small), lambda r: tuple(r[c] for c in DAY_ASSET)).items()}
    want = {}
    for asset, keys in group(list(candles), lambda k: k[3]).items():
        keys.sort(key=lambda k: k[:3])
        for i, k in enumerate(keys):
            prev = keys[i - 1] if i else None
            pc = candles[prev]["close"] if prev else None
            c = candles[k]["close"]
            ok = is_num(c) and is_num(pc) and pc != 0
            want[k] = {"close": c, "prev_close": pc, "ret": c / pc - 1 if ok else None,
                       "prev_day": dt.date(*map(int, prev[:3])) if prev else None}
    got = q.daily_returns(spark, small).collect()
    assert_same_table(got, want, DAY_ASSET, ["close", "prev_close", "ret", "prev_day"])
    movers = {}
    for day, keys in group([k for k in want if is_num(want[k]["ret"])], lambda k: k[:3]).items():
        keys.sort(key=lambda k: (-abs(want[k]["ret"]), k[3].encode("utf-8")))
        for rank, k in enumerate(keys[:5], 1):
            movers[(*day, rank)] = {"asset": k[3], "ret": want[k]["ret"]}
    assert_same_table(q.top_movers(spark, small).collect(), movers, ["year", "month", "day", "rank"], ["asset", "ret"])


def test_vwap_and_volatility(spark, small):
    silver = [r for r in silver_cached(small) if r["asset"] is not None]
    vwap = {}
    for k, rows in group(silver, lambda r: tuple(r[c] for c in DAY_ASSET)).items():
        ok = [r for r in rows if is_num(r["price"]) and is_num(r["volume"])]
        w = math.fsum(r["volume"] for r in ok) if ok else None
        pv = math.fsum(r["price"] * r["volume"] for r in ok)
        vwap[k] = {"vwap": pv / w if w else None, "weight": w, "bars": len(ok)}
    assert_same_table(q.daily_vwap(spark, small).collect(), vwap, DAY_ASSET, ["vwap", "weight", "bars"], rel=1e-7)

    vol = {}
    for k, rows in group([r for r in _timed(small) if is_num(r["price"]) and r["price"] > 0],
                         lambda r: tuple(r[c] for c in DAY_ASSET)).items():
        rows.sort(key=lambda r: r["timestamp"])
        rs = [math.log(b["price"] / a["price"]) for a, b in zip(rows, rows[1:])]
        sd = None
        if len(rs) >= 2:
            m = sum(rs) / len(rs)
            sd = math.sqrt(sum((x - m) ** 2 for x in rs) / (len(rs) - 1))
        vol[k] = {"returns": len(rs), "volatility": sd}
    assert_same_table(q.daily_volatility(spark, small).collect(), vol, DAY_ASSET, ["returns", "volatility"], rel=1e-6)


def test_ema_close(spark, small):
    a = 2 / 21
    want = {}
    for k, rows in group([r for r in _timed(small) if is_num(r["price"])], lambda r: tuple(r[c] for c in DAY_ASSET)).items():
        rows.sort(key=lambda r: r["timestamp"])
        ema = None
        for i, r in enumerate(rows, 1):
            ema = r["price"] if ema is None else a * r["price"] + (1 - a) * ema
            want[(*k, r["timestamp"])] = {"seq": i, "price": r["price"], "ema": ema}
    assert_same_table(q.ema_close(spark, small).collect(), want, [*DAY_ASSET, "timestamp"], ["seq", "price", "ema"], rel=1e-9)


def _on_day(folder):
    return [r for r in _timed(folder) if r["timestamp"].date() == dt.date(int(r["year"]), int(r["month"]), int(r["day"]))]


def test_bars_dated_9999_are_smoothed_and_correlated(spark):
    # Made-up bars: the price doubles and halves in turn.
    bars = spark.range(40).selectExpr(
        "'2025' as year", "'09' as month", "'01' as day", "explode(array('A', 'B', 'C')) as asset",
        "timestampadd(MINUTE, id, timestamp_ntz'9999-12-31 00:00:00') as timestamp",
        "double(1 + id % 2) as price",
    )
    last = series.ema_close(bars).orderBy("timestamp").collect()[-1]
    assert (last.timestamp.year, last.timestamp.minute, last.seq) == (9999, 39, 40)
    found = [sorted(tuple(r)[3:6] for r in series.return_correlation(bars, blocks=b).collect()) for b in (1, 3)]
    assert found[0] == found[1] == [("A", "B", 39), ("A", "C", 39), ("B", "C", 39)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_minute_coverage_gaps(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for k, rows in group(_on_day(folder), lambda r: tuple(r[c] for c in DAY_ASSET)).items():
        minutes = {r["timestamp"].hour * 60 + r["timestamp"].minute for r in rows}
        longest = run = 0
        for m in range(1440):
            run = 0 if m in minutes else run + 1
            longest = max(longest, run)
        want[k] = {"minutes_present": len(minutes), "minutes_missing": 1440 - len(minutes), "longest_gap": longest,
                   "first_minute": min(r["timestamp"] for r in rows), "last_minute": max(r["timestamp"] for r in rows)}
    assert_same_table(q.minute_coverage_gaps(spark, folder).collect(), want, DAY_ASSET,
                      ["minutes_present", "minutes_missing", "longest_gap", "first_minute", "last_minute"])


def test_forward_fill_minutes(spark, small):
    want = {}
    for k, rows in group(_on_day(small), lambda r: tuple(r[c] for c in DAY_ASSET)).items():
        rows.sort(key=lambda r: r["timestamp"])
        by_minute = group(rows, lambda r: r["timestamp"].replace(second=0, microsecond=0))
        start = min(by_minute)
        end = start.replace(hour=23, minute=59)
        price, t = None, start
        while t <= end:
            for r in by_minute.get(t, []):
                if r["price"] is not None:
                    price = r["price"]
            want[(*k, t)] = {"price": price, "filled": t not in by_minute}
            t += dt.timedelta(minutes=1)
    assert_same_table(q.forward_fill_minutes(spark, small).collect(), want, [*DAY_ASSET, "minute"], ["price", "filled"])


def _prev_minute_pairs(rows):
    by_ts = {r["timestamp"]: r for r in rows}
    for r in rows:
        p = by_ts.get(r["timestamp"] - dt.timedelta(minutes=1))
        if p is not None:
            yield p, r


def test_walk_continuity_check(spark, small):
    want = {}
    for k, rows in group(_timed(small), lambda r: tuple(r[c] for c in DAY_ASSET)).items():
        for p, r in _prev_minute_pairs(rows):
            if is_num(p["price"]) and p["price"] != 0 and is_num(r["price_open"]):
                jump = r["price_open"] / p["price"] - 1
                if abs(jump) > 0.01:
                    want[(*k, r["timestamp"])] = {"prev_close": p["price"], "price_open": r["price_open"], "jump": jump}
    assert_same_table(q.walk_continuity_check(spark, small).collect(), want, [*DAY_ASSET, "timestamp"],
                      ["prev_close", "price_open", "jump"])


def test_return_correlation(spark, small):
    rets = {}
    usable = [r for r in _timed(small) if is_num(r["price"]) and r["price"] > 0]
    for k, rows in group(usable, lambda r: tuple(r[c] for c in DAY_ASSET)).items():
        for p, r in _prev_minute_pairs(rows):
            rets.setdefault(k[:3], {}).setdefault(k[3], {})[r["timestamp"]] = math.log(r["price"] / p["price"])
    want = {}
    for day, assets in rets.items():
        names = sorted(assets)
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                common = sorted(set(assets[a]) & set(assets[b]))
                if len(common) < 30:
                    continue
                x = [assets[a][t] for t in common]
                y = [assets[b][t] for t in common]
                mx, my = sum(x) / len(x), sum(y) / len(y)
                sxy = sum((u - mx) * (v - my) for u, v in zip(x, y))
                sxx = sum((u - mx) ** 2 for u in x)
                syy = sum((v - my) ** 2 for v in y)
                corr = sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None
                want[(*day, a, b)] = {"n": len(common), "corr": corr}
    assert_same_table(q.return_correlation(spark, small).collect(), want,
                      ["year", "month", "day", "asset_a", "asset_b"], ["n", "corr"], rel=1e-6)


def test_outlier_model_flags_fat_finger_prints(spark):
    import random

    rnd = random.Random(5)
    rows = []
    start = dt.datetime(2025, 10, 10)
    price = 100.0
    # Made-up minute bars for the test: a quiet random walk, then a thousand-fold print and a
    # negative print on the scored day.
    for minute in range(2 * 1440):
        ts = start + dt.timedelta(minutes=minute)
        price *= 1 + rnd.uniform(-0.001, 0.001)
        p = price
        if ts == dt.datetime(2025, 10, 11, 12, 0):
            p = price * 1000
        if ts == dt.datetime(2025, 10, 11, 13, 0):
            p = -price
        rows.append((ts, "AAA", p, f"{ts:%Y}", f"{ts:%m}", f"{ts:%d}"))
    silver = spark.createDataFrame(rows, "timestamp timestamp_ntz, asset string, price double, year string, month string, day string")
    from barlake.operators.outliers import bar_outlier_scores

    flagged = {r.timestamp: r.reason for r in bar_outlier_scores(silver, "2025-10-11").where("outlier").collect()}
    assert flagged[dt.datetime(2025, 10, 11, 12, 0)] in ("return_jump", "price_level")
    assert flagged[dt.datetime(2025, 10, 11, 13, 0)] == "unusable_price"
    assert len(flagged) <= 4  # the prints and the minutes right after them, nothing else


def test_outlier_model_leaves_interleaved_walks_alone(spark):
    import random

    from barlake.operators.outliers import bar_outlier_scores

    rnd = random.Random(9)
    rows, corrupt = [], set()
    # Made-up bars: two walks far apart take turns at random, start anew each day, and a few prints are corrupt.
    for day in (10, 11):
        for asset in ("AAA", "BBB", "CCC"):
            walks = [rnd.uniform(1, 10), rnd.uniform(1000, 5000)]
            for minute in range(600):
                walks = [w * (1 + rnd.uniform(-0.003, 0.003)) for w in walks]
                ts = dt.datetime(2025, 10, day) + dt.timedelta(minutes=minute)
                price = walks[rnd.random() < 0.3]
                if minute in (0, 300, 599):
                    price *= 10_000_000
                    corrupt.add((asset, ts))
                rows.append((ts, asset, price, "2025", "10", str(day)))
    silver = spark.createDataFrame(rows, "timestamp timestamp_ntz, asset string, price double, year string, month string, day string")
    scored = bar_outlier_scores(silver, "2025-10-11").collect()
    flagged = {(r.asset, r.timestamp) for r in scored if r.outlier}
    assert {c for c in corrupt if c[1].day == 11} <= flagged and len(flagged) < 0.01 * len(scored) + 9
    assert bar_outlier_scores(silver.limit(0)).count() == 0
