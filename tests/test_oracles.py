"""Jobs against DuckDB statements of the same results over the same input tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

from barlake import entrypoints as q
from barlake.functions.timestamps import PARSE_BAR_TIMESTAMP_SQL
from barlake.operators.candles import DAILY_RETURNS_SQL, END_OF_DAY_MARKS_SQL, TOP_MOVERS_SQL
from barlake.operators.dedup import BAR_DEDUP_SQL, SILVER_BACKFILL_SQL
from barlake.operators.generator import MINUTE_GRID_SQL
from barlake.operators.quality import (
    BAD_TIMESTAMP_QUARANTINE_SQL,
    DUPLICATE_CONFLICTS_SQL,
    NULL_FIELD_PROFILE_SQL,
    OBJECT_DATE_ALIGNMENT_SQL,
    OFF_DATE_ROWS_SQL,
    OHLC_VIOLATIONS_SQL,
    SNAPSHOT_ARRIVAL_LAG_SQL,
    SNAPSHOT_OVERLAP_SQL,
    SNAPSHOT_RECONCILIATION_SQL,
    STREAMING_SNAPSHOT_MONITOR_SQL,
    TICKER_SLOT_COVERAGE_SQL,
)
from barlake.operators.rollups import (
    ASSET_LIFETIME_SUMMARY_SQL,
    MARKET_DAILY_SUMMARY_SQL,
    MONTHLY_ASSET_METRICS_SQL,
    WEEKLY_ASSET_METRICS_SQL,
)
from barlake.operators.series import (
    FORWARD_FILL_MINUTES_SQL,
    MINUTE_COVERAGE_GAPS_SQL,
    WALK_CONTINUITY_CHECK_SQL,
)
from barlake.plans.jobs import (
    DAILY_RUN_SQL,
    DAY_RERUN_SQL,
    GOLD_BACKFILL_SQL,
    GOLD_PARTITION_INVENTORY_SQL,
    GOLD_SILVER_AUDIT_SQL,
    LATE_SNAPSHOT_RERUN_SQL,
    SILVER_DAY_DIFF_SQL,
    SILVER_DAY_RUN_SQL,
)
from barlake.plans.requests import RUN_DATE_CHECK_SQL, RUN_REQUEST_PLAN_SQL, RUN_REQUEST_PRECHECK_SQL
from barlake.sources.bronze import BRONZE_DAY_SCAN_SQL, SNAPSHOT_TEXT_PARSE_SQL
from barlake.sources.landing import BRONZE_TO_JSON_LINES_SQL, LAND_SNAPSHOTS_SQL
from barlake.sources.tables import TABLE_COLUMNS

CASES = {
    "run_date_check": (q.run_date_check, RUN_DATE_CHECK_SQL),
    "run_request_plan": (q.run_request_plan, RUN_REQUEST_PLAN_SQL),
    "run_request_precheck": (q.run_request_precheck, RUN_REQUEST_PRECHECK_SQL),
    "duplicate_conflicts": (q.duplicate_conflicts, DUPLICATE_CONFLICTS_SQL),
    "snapshot_overlap": (q.snapshot_overlap, SNAPSHOT_OVERLAP_SQL),
    "snapshot_arrival_lag": (q.snapshot_arrival_lag, SNAPSHOT_ARRIVAL_LAG_SQL),
    "bar_dedup": (q.bar_dedup, BAR_DEDUP_SQL),
    "parse_bar_timestamp": (q.parse_bar_timestamp_table, PARSE_BAR_TIMESTAMP_SQL),
    "minute_grid": (q.minute_grid, MINUTE_GRID_SQL),
    "bad_timestamp_quarantine": (q.bad_timestamp_quarantine, BAD_TIMESTAMP_QUARANTINE_SQL),
    "snapshot_text_parse": (q.snapshot_text_parse, SNAPSHOT_TEXT_PARSE_SQL),
    "bronze_day_scan": (q.bronze_day_scan, BRONZE_DAY_SCAN_SQL),
    "silver_backfill": (q.silver_backfill, SILVER_BACKFILL_SQL),
    "gold_backfill": (q.gold_backfill, GOLD_BACKFILL_SQL),
    "gold_partition_inventory": (q.gold_partition_inventory, GOLD_PARTITION_INVENTORY_SQL),
    "off_date_rows": (q.off_date_rows, OFF_DATE_ROWS_SQL),
    "null_field_profile": (q.null_field_profile, NULL_FIELD_PROFILE_SQL),
    "snapshot_reconciliation": (q.snapshot_reconciliation, SNAPSHOT_RECONCILIATION_SQL),
    "weekly_asset_metrics": (q.weekly_asset_metrics, WEEKLY_ASSET_METRICS_SQL),
    "monthly_asset_metrics": (q.monthly_asset_metrics, MONTHLY_ASSET_METRICS_SQL),
    "asset_lifetime_summary": (q.asset_lifetime_summary, ASSET_LIFETIME_SUMMARY_SQL),
    "market_daily_summary": (q.market_daily_summary, MARKET_DAILY_SUMMARY_SQL),
    "ohlc_violations": (q.ohlc_violations, OHLC_VIOLATIONS_SQL),
    "daily_returns": (q.daily_returns, DAILY_RETURNS_SQL),
    "top_movers": (q.top_movers, TOP_MOVERS_SQL),
    "end_of_day_marks": (q.end_of_day_marks, END_OF_DAY_MARKS_SQL),
    "walk_continuity_check": (q.walk_continuity_check, WALK_CONTINUITY_CHECK_SQL),
    "minute_coverage_gaps": (q.minute_coverage_gaps, MINUTE_COVERAGE_GAPS_SQL),
    "ticker_slot_coverage": (q.ticker_slot_coverage, TICKER_SLOT_COVERAGE_SQL),
    "land_snapshots": (q.land_snapshots, LAND_SNAPSHOTS_SQL),
    "bronze_to_json_lines": (q.bronze_to_json_lines, BRONZE_TO_JSON_LINES_SQL),
    "silver_day_run": (q.silver_day_run, SILVER_DAY_RUN_SQL),
    "daily_run": (q.daily_run, DAILY_RUN_SQL),
    "late_snapshot_rerun": (q.late_snapshot_rerun, LATE_SNAPSHOT_RERUN_SQL),
    "streaming_snapshot_monitor": (q.streaming_snapshot_monitor, STREAMING_SNAPSHOT_MONITOR_SQL),
    "object_date_alignment": (q.object_date_alignment, OBJECT_DATE_ALIGNMENT_SQL),
    "gold_silver_audit": (q.gold_silver_audit, GOLD_SILVER_AUDIT_SQL),
    "silver_day_diff": (q.silver_day_diff, SILVER_DAY_DIFF_SQL),
    "day_rerun": (q.day_rerun, DAY_RERUN_SQL),
    "forward_fill_minutes": (q.forward_fill_minutes, FORWARD_FILL_MINUTES_SQL),
}


def _canon(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_COLUMNS:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = collections.Counter(tuple(_canon(v) for v in r) for r in df.collect())
    rel = duck(folder).execute(sql)
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    want = collections.Counter(tuple(_canon(v) for v in r) for r in rel.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
