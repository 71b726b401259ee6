"""Lake jobs: landing, daily runs, reruns, merges, audits, streams and generation."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barlake import entrypoints as q
from barlake.functions.dates import validate_run_date
from barlake.operators import generator
from barlake.plans import jobs
from barlake.schemas import BRONZE_SCHEMA
from barlake.sources import landing
from barlake.sources.bronze import parse_json_lines
from barlake.sources.lake import read_gold, read_silver, write_silver
from tests import brute
from tests.brute import group, silver_cached


def _bag(rows, cols):
    return collections.Counter(tuple("NaN" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in cols) for r in rows)


SILVER_COLS = ["timestamp", "asset", "price_open", "price_high", "price_low", "price", "volume",
               "engine_metadata_load_id", "year", "month", "day"]
GOLD_KEY = ["year", "month", "day", "asset"]
GOLD_COLS = GOLD_KEY + ["avg_daily_price", "max_daily_price", "min_daily_price", "total_daily_volume", "total_ticks_processed"]


def _gold_expected(folder, days=None):
    out = {}
    for k, m in brute.gold(folder).items():
        if days is None or k[:3] in days:
            out[k] = {"avg_daily_price": m["avg"], "max_daily_price": m["max"], "min_daily_price": m["min"],
                      "total_daily_volume": m["volume"], "total_ticks_processed": m["ticks"]}
    return out


def test_land_snapshots_round_trip(spark, small):
    got = q.land_snapshots(spark, small).collect()
    want = [dict(zip(["snapshot_id", "year", "month", "day", *brute.FIELDS], r)) for r in brute.bronze(small)]
    cols = ["snapshot_id", "year", "month", "day", *brute.FIELDS]
    assert _bag(got, cols) == _bag(want, cols)


def test_bronze_to_json_lines_round_trip(spark, small):
    arrays = {f["snapshot_id"] for f in brute.table(small, "snapshot_files") if f["layout"] == "array"}
    got = q.bronze_to_json_lines(spark, small).collect()
    want = [dict(zip(["snapshot_id", "year", "month", "day", *brute.FIELDS], r)) for r in brute.bronze(small) if r[0] in arrays]
    cols = ["snapshot_id", *brute.FIELDS]
    assert _bag(got, cols) == _bag(want, cols)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_silver_day_run_and_daily_run(spark, request, which):
    folder = request.getfixturevalue(which)
    got = q.silver_day_run(spark, folder).collect()
    day = (got[0].year, got[0].month, got[0].day)
    want = [r for r in silver_cached(folder) if (r["year"], r["month"], r["day"]) == day]
    assert _bag(got, SILVER_COLS) == _bag(want, SILVER_COLS)
    brute.assert_same_table(q.daily_run(spark, folder).collect(), _gold_expected(folder, {day}), GOLD_KEY, GOLD_COLS[4:])


def test_day_job_checks(spark, scratch_dir):
    with pytest.raises(ValueError):
        jobs.silver_day_job(spark, f"{scratch_dir}/nowhere", f"{scratch_dir}/silver", "2026-13-01")
    with pytest.raises(ValueError):
        jobs.gold_day_job(spark, f"{scratch_dir}/nowhere", f"{scratch_dir}/gold", " 2026-01-05")
    with pytest.raises(AnalysisException):
        jobs.silver_day_job(spark, f"{scratch_dir}/nowhere", f"{scratch_dir}/silver", "2026-1-5")
    assert validate_run_date("2025-9-3")[1:] == ("2025", "09", "03")
    report = jobs.daily_run(spark, "2025-02-30", lambda: None, "a", "b", "c")
    assert not report.ok and report.failed_step == "check_date" and report.completed == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_backfill_restart_and_merge(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _gold_expected(folder)
    brute.assert_same_table(q.backfill_restart(spark, folder).collect(), want, GOLD_KEY, GOLD_COLS[4:])
    brute.assert_same_table(q.gold_upsert_merge(spark, folder).collect(), want, GOLD_KEY, GOLD_COLS[4:])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_streams_end_equal_to_backfill(spark, request, which):
    folder = request.getfixturevalue(which)
    got = q.streaming_silver(spark, folder).collect()
    assert _bag(got, SILVER_COLS) == _bag(silver_cached(folder), SILVER_COLS)
    brute.assert_same_table(q.streaming_gold(spark, folder).collect(), _gold_expected(folder), GOLD_KEY, GOLD_COLS[4:])


def test_streaming_monitor(spark, small):
    counts = collections.Counter(r[0] for r in brute.bronze(small))
    want = {}
    for f in brute.table(small, "snapshot_files"):
        if f["landed_at"] is None:
            continue
        start = f["landed_at"].replace(minute=0, second=0, microsecond=0)
        w = want.setdefault((start,), {"window_end": start + dt.timedelta(hours=1), "objects": 0, "records": 0,
                                       "days": set(), "late_objects": 0})
        w["objects"] += 1
        w["records"] += counts.get(f["snapshot_id"], 0)
        w["days"].add((f["year"], f["month"], f["day"]))
        end = dt.datetime(int(f["year"]), int(f["month"]), int(f["day"])) + dt.timedelta(days=1)
        w["late_objects"] += f["landed_at"] > end + dt.timedelta(hours=48)
    for w in want.values():
        w["days_touched"] = len(w.pop("days"))
    brute.assert_same_table(q.streaming_snapshot_monitor(spark, small).collect(), want, ["window_start"],
                            ["window_end", "objects", "records", "days_touched", "late_objects"])


def test_audit_and_diff(spark, small):
    cutoff = dt.datetime(2025, 10, 15)
    files = brute.table(small, "snapshot_files")
    early = {f["snapshot_id"] for f in files if f["landed_at"] is not None and f["landed_at"] <= cutoff}
    stored = {}
    full = _gold_expected(small)
    # Gold of the early objects only, computed by the same brute-force rules.
    early_rows = [r for r in brute.bronze(small) if r[0] in early]
    kept = brute.dedup(early_rows, [1, 2, 3, 4, 5], [11, 9, 6, 7, 8, 10])
    srows = [{"timestamp": brute.parse_time(r[4]), "asset": r[5], "price": r[9], "volume": r[10],
              "year": r[1], "month": r[2], "day": r[3]} for r in kept]
    for k, rows in group(srows, lambda r: (r["year"], r["month"], r["day"], r["asset"])).items():
        m = brute.measures(rows)
        stored[k] = {"avg_daily_price": m["avg"], "max_daily_price": m["max"], "min_daily_price": m["min"],
                     "total_daily_volume": m["volume"], "total_ticks_processed": m["ticks"]}
    want = {}
    for k in set(stored) | set(full):
        if k not in stored:
            want[k] = {"status": "missing"}
        elif k not in full:
            want[k] = {"status": "extra"}
        elif any(not brute.same(stored[k][c], full[k][c], 0) for c in stored[k]):
            want[k] = {"status": "differs"}
    brute.assert_same_table(q.gold_silver_audit(spark, small).collect(), want, GOLD_KEY, ["status"])

    before = {(r["year"], r["month"], r["day"], r["asset"], r["timestamp"]): r for r in srows
              if r["asset"] is not None and r["timestamp"] is not None}
    after = {(r["year"], r["month"], r["day"], r["asset"], r["timestamp"]): r for r in silver_cached(small)
             if r["asset"] is not None and r["timestamp"] is not None}
    diff = {}
    for k in set(before) | set(after):
        if k not in before:
            diff[k] = {"change": "insert", "old_price": None, "new_price": after[k]["price"]}
        elif k not in after:
            diff[k] = {"change": "delete", "old_price": before[k]["price"], "new_price": None}
    got = {tuple(r[c] for c in ["year", "month", "day", "asset", "timestamp"]): r for r in q.silver_day_diff(spark, small).collect()}
    for k, exp in diff.items():
        assert got[k].change == exp["change"]
    assert all(r.change == "update" for k, r in got.items() if k not in diff)


def test_partition_overwrite_rules(spark, scratch_dir):
    """Reruns replace one day, other days stay byte for byte, and an empty result keeps the old
    partition."""
    bronze = f"{scratch_dir}/bronze"
    silver = f"{scratch_dir}/silver"
    # Made-up bars for the test.
    rec = spark.createDataFrame(
        [("2026", "01", "05", "a.json", "2026-01-05 00:00:00", "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
         ("2026", "01", "06", "b.json", "2026-01-06 00:00:00", "AAA", 2.0, 2.0, 2.0, 2.0, 2.0, 2)],
        "year string, month string, day string, object string, timestamp string, asset_ticker string, "
        "price_open double, price_high double, price_low double, price_close double, volume_24h double, "
        "engine_metadata_load_id long",
    )
    landing.land_records(rec, bronze)
    jobs.silver_day_job(spark, bronze, silver, "2026-01-05")
    jobs.silver_day_job(spark, bronze, silver, "2026-01-06")
    other = f"{silver.replace('file:', '')}/year=2026/month=01/day=06"
    before = {n: open(os.path.join(other, n), "rb").read() for n in os.listdir(other)}
    landing.land_records(rec.where("day = '05'").withColumn("object", F.lit("c.json")).withColumn("engine_metadata_load_id", F.lit(9)), bronze)
    jobs.silver_day_job(spark, bronze, silver, "2026-01-05")
    jobs.silver_day_job(spark, bronze, silver, "2026-01-05")
    assert {n: open(os.path.join(other, n), "rb").read() for n in os.listdir(other)} == before
    rows = read_silver(spark, silver).collect()
    assert sorted((r.day, r.engine_metadata_load_id) for r in rows) == [("05", 9), ("06", 2)]
    write_silver(read_silver(spark, silver).where("false"), silver)
    assert read_silver(spark, silver).count() == 2


def test_json_line_rules(spark):
    # Made-up lines covering each parsing rule.
    lines = [
        '{"timestamp": "t1", "asset_ticker": "A", "price_open": "1.5", "price_high": true, "price_close": 2, "extra": 1}',
        '[{"timestamp": "t2"}, {"asset_ticker": "B", "engine_metadata_load_id": 1.5}]',
        "[]",
        "   ",
        '{"timestamp": "t3"},',
        '{"timestamp": "t4"} trailing',
        '[{"timestamp": "t5"}, {"timestamp": "t6"',
        '  {"price_low": "NaN", "volume_24h": "-Infinity", "asset_ticker": "\\u00c9"}  ',
        "[1, 2]",
        '{"timestamp": "t9", "price_open": NaN}',
        "{'timestamp': 'single quotes'}",
        '{"timestamp": "t11", }',
        '{"timestamp": 20251010, "asset_ticker": true, "price_close": 1}',
        '{"timestamp": "NaN", "asset_ticker": "Infinity"}',
        '{"timestamp": "t14", "price_open": "+INF", "price_high": "Infinity", "price_low": "-INF"}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    by_line = {r.line_no: r for r in parse_json_lines(df).collect()}
    assert set(by_line) == {0, 1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14}
    assert (by_line[14].price_open, by_line[14].price_high, by_line[14].price_low) == (None, float("inf"), None)
    assert (by_line[12].timestamp, by_line[12].asset_ticker, by_line[12].price_close) == (None, None, 1.0)
    assert (by_line[13].timestamp, by_line[13].asset_ticker) == ("NaN", "Infinity")
    assert by_line[9].timestamp == "t9" and math.isnan(by_line[9].price_open)
    assert by_line[10].timestamp is None and by_line[11].timestamp is None
    assert by_line[0].price_open is None and by_line[0].price_high is None and by_line[0].price_close == 2.0
    assert math.isnan(by_line[7].price_low) and by_line[7].volume_24h == float("-inf")
    assert by_line[5].timestamp is None and by_line[4].timestamp is None and by_line[8].timestamp is None
    assert by_line[0].asset_ticker == "A" and by_line[7].asset_ticker == "\u00c9"
    records_1 = sorted((r.record_no, r.timestamp, r.asset_ticker, r.engine_metadata_load_id)
                       for r in parse_json_lines(df).where("line_no = 1").collect())
    assert records_1 == [(1, "t2", None, None), (2, None, "B", None)]


def test_generator_laws(spark, small):
    slots = q.Tables(spark, small).ticker_slots
    bars = generator.generate_bars(slots, "2025-09-01", "2025-09-02", 7)
    rows = bars.collect()
    for r in rows:
        assert r.price_low <= min(r.price_open, r.price_close) <= max(r.price_open, r.price_close) <= r.price_high
        assert 1000 <= r.volume_24h <= 500000 and 100000 <= r.engine_metadata_load_id <= 999999
    per = collections.Counter((r.slot_id, r.day) for r in rows)
    assert set(per.values()) == {1440}
    again = generator.minute_bars(generator.compound_prices(generator.seeded_draws(
        generator.minute_grid(slots.repartition(3), "2025-09-01", "2025-09-02", partitions=5), 7)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    other_seed = generator.generate_bars(slots, "2025-09-01", "2025-09-01", 8).select("price_close").collect()
    assert sorted(r.price_close for r in other_seed) != sorted(r.price_close for r in rows if r.day == dt.date(2025, 9, 1))
    one_day = generator.generate_bars(slots, "2025-09-02", "2025-09-02", 7).collect()
    assert sorted(map(tuple, one_day)) == sorted(tuple(r) for r in rows if r.day == dt.date(2025, 9, 2))


def test_compound_prices_follow_the_loop(spark, small):
    slots = q.Tables(spark, small).ticker_slots
    draws = generator.seeded_draws(generator.minute_grid(slots, "2025-09-03", "2025-09-03"), 11)
    walk = generator.compound_prices(draws).collect()
    for _, rows in group(walk, lambda r: (r.slot_id, r.day)).items():
        rows.sort(key=lambda r: r.minute)
        close = rows[0].start_price
        for r in rows:
            opened = close * (1 + r.gap)
            close = opened * (1 + r.move)
            assert math.isclose(r.price_open, opened, rel_tol=1e-9) and math.isclose(r.price_close, close, rel_tol=1e-9)


def test_generated_day_to_gold(spark, small):
    got = q.generated_day_to_gold(spark, small).collect()
    slots = [s for s in brute.table(small, "ticker_slots")
             if s["listed_on"] <= dt.date(2025, 9, 1) and (s["delisted_on"] is None or dt.date(2025, 9, 1) <= s["delisted_on"])]
    assert sorted(r.asset for r in got) == sorted({s["asset_ticker"] for s in slots})
    assert {r.total_ticks_processed for r in got} == {1440}


def test_read_json_typed_options(spark, scratch_dir):
    # Made-up snapshot files for the test: an indented array and a one-line array.
    indented = os.path.join(scratch_dir, "indented.json")
    with open(indented, "w", encoding="utf-8") as f:
        f.write('[\n  {"timestamp": "2026-01-05 00:00:00", "asset_ticker": "AAA", "price_close": 1.5},\n'
                '  {"timestamp": "2026-01-05 00:01:00", "asset_ticker": "AAA", "price_close": "bad"}\n]\n')
    rows = landing.read_json_typed(spark, [indented], multiLine="true").collect()
    assert [(r.timestamp, r.price_close) for r in rows] == [("2026-01-05 00:00:00", 1.5), ("2026-01-05 00:01:00", None)]
    assert landing.read_json_typed(spark, [indented]).count() == 4  # one row per line without multiLine


def test_text_fields_and_array_elements_of_the_wrong_type_are_null(spark):
    # Made-up lines: nested values in text fields, and strings that look like records.
    lines = ['{"timestamp": {"a": 1}, "asset_ticker": ["B"], "price_close": 2}', '["{\\"timestamp\\": \\"t\\"}"]',
             '{"timestamp": "{x}", "asset_ticker": "[y]"}']
    rows = parse_json_lines(spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")).collect()
    got = {r.line_no: (r.timestamp, r.asset_ticker, r.price_close) for r in rows}
    assert got == {0: (None, None, 2.0), 1: (None, None, None), 2: ("{x}", "[y]", None)}


def test_day_without_bronze_stays_open_until_it_lands(spark, scratch_dir):
    roots = [f"{scratch_dir}/{name}" for name in ("bronze", "silver", "gold", "state")]
    days = [("2025", "09", "01"), ("2025", "09", "02")]
    for landed in days:
        # A made-up record.
        record = [(*landed, "one.json", "-".join(landed) + " 00:00:00", "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1)]
        names = ["year", "month", "day", "object", *BRONZE_SCHEMA.fieldNames()]
        landing.land_records(spark.createDataFrame(record, names), roots[0])
        assert jobs.resumable_backfill(spark, days, *roots) == [landed]
    assert read_gold(spark, roots[2]).count() == 2


def test_daily_run_stops_at_a_failing_step(spark, scratch_dir):
    roots = [f"{scratch_dir}/{name}" for name in ("bronze", "silver", "gold")]
    report = jobs.daily_run(spark, "2025-09-01", None, *roots)
    assert report.completed == ["check_date"] and report.failed_step == "silver"


def test_command_line_rejects_bad_dates_before_spark():
    from barlake.cli import main

    assert main(["silver", "--date", "2025-02-30", "--bronze", "b", "--silver", "s"]) == 1
    assert main(["rerun", "--dates", "2025-10-01,junk", "--bronze", "b", "--silver", "s", "--gold", "g"]) == 1


def test_watermark_dedup_keeps_one_bar_per_ticker_and_minute(spark, tiny):
    got = q.streaming_watermark_dedup(spark, tiny).collect()
    keys = collections.Counter((r.asset_ticker, r.minute) for r in got)
    assert keys and max(keys.values()) == 1
    parsed = {(r[5], brute.parse_time(r[4])) for r in brute.bronze(tiny) if r[5] is not None and brute.parse_time(r[4])}
    assert {(t, m.replace(tzinfo=None)) for t, m in keys} <= {(t, ts.replace(second=0)) for t, ts in parsed}


def _early_gold(folder, cutoff):
    files = brute.table(folder, "snapshot_files")
    early = {f["snapshot_id"] for f in files if f["landed_at"] is not None and f["landed_at"] <= cutoff}
    kept = brute.dedup([r for r in brute.bronze(folder) if r[0] in early], [1, 2, 3, 4, 5], [11, 9, 6, 7, 8, 10])
    rows = [{"timestamp": brute.parse_time(r[4]), "asset": r[5], "price": r[9], "volume": r[10],
             "year": r[1], "month": r[2], "day": r[3]} for r in kept]
    out = {}
    for k, rs in group(rows, lambda r: (r["year"], r["month"], r["day"], r["asset"])).items():
        m = brute.measures(rs)
        out[k] = {"avg_daily_price": m["avg"], "max_daily_price": m["max"], "min_daily_price": m["min"],
                  "total_daily_volume": m["volume"], "total_ticks_processed": m["ticks"]}
    return out


def test_day_rerun_and_late_days(spark, small):
    cutoff = dt.datetime(2025, 10, 15)
    files = brute.table(small, "snapshot_files")
    late = [f for f in files if f["landed_at"] is None or f["landed_at"] > cutoff]
    late_days = {(f["year"], f["month"], f["day"]) for f in late}
    day = max(late_days)
    want = {k: v for k, v in _early_gold(small, cutoff).items() if k[:3] != day}
    want.update(_gold_expected(small, {day}))
    brute.assert_same_table(q.day_rerun(spark, small).collect(), want, GOLD_KEY, GOLD_COLS[4:])

    records = collections.Counter(r[1:4] for r in brute.bronze(small))
    listing = {}
    for d in late_days:
        fs = [f for f in late if (f["year"], f["month"], f["day"]) == d]
        known = [f["landed_at"] for f in fs if f["landed_at"] is not None]
        listing[d] = {"late_objects": len(fs), "latest_landed_at": max(known) if known else None, "records": records.get(d, 0)}
    brute.assert_same_table(q.late_snapshot_rerun(spark, small).collect(), listing, ["year", "month", "day"],
                            ["late_objects", "latest_landed_at", "records"])


def test_bronze_day_scan_matches_brute_force(spark, odd):
    cols = ["snapshot_id", "year", "month", "day", *brute.FIELDS]
    want = [dict(zip(cols, r)) for r in brute.bronze(odd)]
    assert _bag(q.bronze_day_scan(spark, odd).collect(), cols) == _bag(want, cols)


def test_seeded_draw_ranges(spark, small):
    slots = q.Tables(spark, small).ticker_slots
    draws = generator.seeded_draws(generator.minute_grid(slots, "2025-09-01", "2025-09-03"), 3).collect()
    tiers = {s["slot_id"]: s["tier"] for s in brute.table(small, "ticker_slots")}
    starts = collections.defaultdict(set)
    for r in draws:
        starts[(r.slot_id, r.day)].add(r.start_price)
        lo, hi = (10, 50000) if tiers[r.slot_id] == "major" else (0.5, 150)
        assert lo <= r.start_price <= hi
        assert -0.002 <= r.gap <= 0.002 and -0.001 <= r.move <= 0.001
        assert 0 <= r.wick_up <= 0.001 and 0 <= r.wick_down <= 0.001
        assert 1000 <= r.volume <= 500000 and 100000 <= r.load_id <= 999999
    assert all(len(v) == 1 for v in starts.values())
    assert len({r.load_id for r in draws}) > len(draws) // 2
