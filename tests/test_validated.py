"""Silver and gold from sound bars only, against a row-by-row version of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barlake import entrypoints as q
from barlake.plans.validated import repaired_timestamp, validated_backfill_job
from barlake.sources.lake import read_gold
from barlake.sources.tables import Tables
from tests import brute

MEASURES = {"avg_daily_price": "avg", "max_daily_price": "max", "min_daily_price": "min", "total_daily_volume": "volume", "total_ticks_processed": "ticks"}
_TIME = re.compile(r"(\d{4})-(\d\d?)-(\d\d?)[ T](\d\d?):(\d\d):(\d\d)(\.0+)?Z?", re.ASCII)


def _time(raw):
    found = _TIME.fullmatch((raw or "").strip())
    try:
        return found and dt.datetime(*map(int, found.groups()[:6]))
    except ValueError:
        return None


def _sound(opened, high, low, close, volume) -> bool:
    values = [opened, high, low, close, volume]
    if any(v is None or math.isnan(v) or v <= 0 for v in values):
        return False
    return low <= min(opened, close) and high >= max(opened, close)


def _expected(folder):
    rejected, sound = Counter(), []
    for r in brute.bronze(folder):
        asset, time = unicodedata.normalize("NFKC", r[5] or "").strip().upper(), _time(r[4])
        if asset and time and _sound(*r[6:11]):
            sound.append((*r[:4], time, asset, *r[6:]))
        else:
            rejected[r[0], r[1:4], r[4], r[5]] += 1
    groups = defaultdict(list)
    for r in brute.dedup(sound, [1, 2, 3, 4, 5], [11, 9, 6, 7, 8, 10]):
        groups[(*r[1:4], r[5])].append({"timestamp": r[4], "price": r[9], "volume": r[10]})
    measures = {k: brute.measures(rows) for k, rows in groups.items()}
    return rejected, {k: {c: m[n] for c, n in MEASURES.items()} for k, m in measures.items()}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_only_sound_bars_count(spark, request, scratch_dir, tables):
    folder = request.getfixturevalue(tables)
    rejected, gold = _expected(folder)
    assert rejected and gold
    validated_backfill_job(spark, q.bronze_of(Tables(spark, folder)), scratch_dir)
    brute.assert_same_table(read_gold(spark, f"{scratch_dir}/gold").collect(), gold, ["year", "month", "day", "asset"], list(MEASURES))
    rows = spark.read.option("inferSchema", False).parquet(f"{scratch_dir}/quarantine").collect()
    kept = Counter((r.snapshot_id, (str(r.year), f"{int(r.month):02d}", f"{int(r.day):02d}"), r.timestamp, r.asset_ticker) for r in rows)
    assert kept == rejected and all(r.reason for r in rows)


def test_repaired_timestamps(spark):
    texts = ["2025-10-01 09:05:00", " 2025-1-2T9:05:00.000Z\n", "2025-10-01 09:05:00Z", "2025-10-01 09:05:00.5", "2025-02-30 09:05:00", "2025-10-01", "0000-01-01 00:00:00", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(repaired_timestamp(F.col("t"))).collect()]
    day = dt.datetime(2025, 10, 1, 9, 5)
    assert got == [day, dt.datetime(2025, 1, 2, 9, 5), day, *[None] * 6]
