"""Bronze parsing, silver and gold against brute-force Python versions of the same rules."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import Row

from barlake.functions.dates import run_date_parts
from barlake.functions.timestamps import parse_bar_timestamp
from barlake import entrypoints as q
from barlake.functions.measures import gold_measures
from barlake.operators.dedup import silver_from_bronze
from barlake.schemas import BRONZE_SCHEMA
from tests import brute


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _multiset(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshot_text_parse_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    got = q.snapshot_text_parse(spark, folder).collect()
    assert _multiset(got) == _multiset(brute.text_records(folder))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_silver_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = q.silver_backfill(spark, folder).collect()
    want = brute.silver(folder)
    cols = list(want[0].keys())
    assert _multiset([tuple(r[c] for c in cols) for r in got]) == _multiset(
        [tuple(r[c] for c in cols) for r in want]
    )


@pytest.mark.parametrize("which", ["small", "odd"])
def test_gold_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.year, r.month, r.day, r.asset): r for r in q.gold_backfill(spark, folder).collect()}
    want = brute.gold(folder)
    assert set(got) == set(want)
    for key, m in want.items():
        r = got[key]
        assert brute.same(r.avg_daily_price, m["avg"]), (key, r, m)
        assert brute.same(r.max_daily_price, m["max"]), (key, r, m)
        assert brute.same(r.min_daily_price, m["min"]), (key, r, m)
        assert brute.same(r.total_daily_volume, m["volume"]), (key, r, m)
        assert r.total_ticks_processed == m["ticks"]


def test_golden_day(spark):
    """A hand-computed day covering the survivor, off-date rows, junk text and nulls."""
    # Made-up bars for the test.
    rows = [
        ("2026-01-05 00:00:00", "AAA", 10.0, 10.6, 9.9, 10.5, 100.25, 100001),
        ("2026-01-05 00:01:00", "AAA", 10.5, 11.2, 10.4, 11.0, 200.5, 100002),
        ("2026-01-05 00:01:00", "AAA", 10.5, 12.2, 10.4, 12.0, 300.0, 100003),
        ("2026-01-04 23:59:00", "AAA", 9.0, 9.6, 8.9, 9.5, 50.0, 100004),
        ("junk", "BBB", 2.0, 2.1, 1.9, 2.0, 10.0, 100005),
        ("other junk", "BBB", 4.0, 4.1, 3.9, 4.0, 20.0, 100006),
        ("2026-01-05 00:00:00", "BBB", None, None, None, None, 5.0, 100007),
        ("2026-01-05 00:00:00", None, 1.0, 1.0, 1.0, 1.0, None, 100008),
    ]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA).selectExpr(
        "'2026' as year", "'01' as month", "'05' as day", "*"
    )
    silver = silver_from_bronze(bronze)
    assert silver.count() == 7
    gold = {r.asset: r for r in gold_measures(silver, ["asset"]).collect()}
    assert gold["AAA"] == Row(
        asset="AAA",
        avg_daily_price=10.6667,
        max_daily_price=12.0,
        min_daily_price=9.5,
        total_daily_volume=450.25,
        total_ticks_processed=3,
    )
    assert (gold["BBB"].avg_daily_price, gold["BBB"].max_daily_price, gold["BBB"].min_daily_price) == (3.0, 4.0, 2.0)
    assert (gold["BBB"].total_daily_volume, gold["BBB"].total_ticks_processed) == (35.0, 1)
    assert (gold[None].avg_daily_price, gold[None].total_daily_volume, gold[None].total_ticks_processed) == (1.0, None, 1)


def test_half_up_rounding_and_nan(spark):
    # Made-up prices and volumes for the test.
    df = spark.createDataFrame(
        [("a", 0.00005, 0.005), ("a", 0.0, 0.0), ("b", -0.00015, 1.0), ("b", 0.0, None),
         ("c", float("nan"), 1.0), ("c", 1.0, 2.0), ("d", None, None)],
        "asset string, price double, volume double",
    ).selectExpr("*", "timestamp'2026-01-01 00:00:00' as timestamp")
    got = {r.asset: r for r in gold_measures(df, ["asset"]).collect()}
    assert got["a"].avg_daily_price == 0.0  # mean 0.000025 rounds to 0.0000
    assert got["a"].total_daily_volume == 0.01  # 0.005 rounds half up
    assert got["b"].avg_daily_price == -0.0001  # mean -0.000075, half away from zero
    assert math.isnan(got["c"].avg_daily_price) and math.isnan(got["c"].max_daily_price)
    assert got["c"].min_daily_price == 1.0
    assert got["d"].avg_daily_price is None and got["d"].total_daily_volume is None


def test_measures_of_very_large_and_very_fine_values(spark):
    # Made-up prices and volumes for the test.
    df = spark.createDataFrame(
        [("a", 1e16, 1e17), ("b", 1e31, 1.0), ("b", 1e31, 2.5), ("c", 0.00004999999999, 1e15), ("d", 0.0001, 0.1),
         ("d", 0.0, 0.2), ("e", 0.00014999999999, 1.0), ("e", 0.00015, 1.0), ("e", 0.00015, 1.0)],
        "asset string, price double, volume double",
    ).selectExpr("*", "timestamp'2026-01-01 00:00:00' as timestamp")
    got = {r.asset: (r.avg_daily_price, r.total_daily_volume) for r in gold_measures(df, ["asset"]).collect()}
    assert got == {"a": (1e16, 1e17), "b": (1e31, 3.5), "c": (0.0, 1e15), "d": (0.0001, 0.3), "e": (0.0001, 3.0)}


def test_text_ending_in_a_line_break_is_no_time_and_no_date(spark):
    rows = spark.createDataFrame([("2025-09-03 10:00:00\n", "2025-09-03\n")], "t string, d string")
    row = rows.select(parse_bar_timestamp("t").alias("t"), run_date_parts("d")["valid"].alias("valid")).first()
    assert row.t is None and row.valid is False
