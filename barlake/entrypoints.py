"""Named jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables (one Parquet file
per table) and returns the job's result as a lazy DataFrame. Jobs that maintain a lake write
it under a fresh folder inside the session's checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barlake.functions.timestamps import parse_bar_timestamp
from barlake.operators import approx, candles, drift, generator, outliers, quality, repair, rollups, series
from barlake.operators.dedup import dedup_bars, silver_from_bronze
from barlake.plans import jobs, lineage, requests, validated
from barlake.schemas import BRONZE_FIELDS, DAY_COLS, GOLD_SCHEMA
from barlake.sources import bronze as bronze_src
from barlake.sources import landing, recovery
from barlake.sources.lake import overwrite_partitions, read_gold, read_silver, work_root, write_gold, write_silver
from barlake.sources.tables import Tables
from barlake.streaming import bronze_stream, monitor
from barlake.streaming import dedup as stream_dedup

# Side table of bronze records set aside for a missing or unparseable timestamp.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
        StructField("raw_timestamp", StringType()),
        StructField("asset_ticker", StringType()),
        StructField("price_close", DoubleType()),
        StructField("engine_metadata_load_id", LongType()),
        StructField("reason", StringType()),
    ]
)


def bronze_of(t: Tables) -> DataFrame:
    """Every bronze record of the tables with its object and path day."""
    return bronze_src.bronze_scan(t.bar_records, t.snapshot_files, t.snapshot_text)


def silver_of(t: Tables) -> DataFrame:
    """Silver rows of every path day, computed in memory from the tables."""
    return silver_from_bronze(bronze_of(t))


def stored_silver(spark: SparkSession, t: Tables) -> DataFrame:
    """Silver written once to a table in the session's shared folder and read back, for jobs
    that read silver more than once: each reuse is then a scan, not a new deduplication."""
    root = work_root(spark, "silver")
    jobs.silver_backfill_job(bronze_of(t), root)
    return read_silver(spark, root)


def gold_of(t: Tables) -> DataFrame:
    """Gold rows of every path day, computed in memory from the tables."""
    return jobs.gold_from_silver(silver_of(t))


# ---------------------------------------------------------------- bronze reading and dedup


def snapshot_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the raw text objects, parsed line by line against the bronze schema."""
    return bronze_src.snapshot_text_records(Tables(spark, folder).snapshot_text)


def bronze_day_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All bronze records of each path day, whatever the object layout, unchanged."""
    return bronze_of(Tables(spark, folder))


def bar_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One raw bar per path day, ticker text and timestamp text, with a fixed survivor."""
    t = Tables(spark, folder)
    deduped = dedup_bars(bronze_src.records_with_day(t.bar_records, t.snapshot_files))
    return deduped.select(*DAY_COLS, "asset_ticker", "timestamp", "snapshot_id", *BRONZE_FIELDS[2:])


def parse_bar_timestamp_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw timestamp text of the bar records and the timestamp it parses to."""
    raw = Tables(spark, folder).bar_records.select(F.col("timestamp").alias("raw")).distinct()
    return raw.select("raw", parse_bar_timestamp(F.col("raw")).alias("parsed"))


# ---------------------------------------------------------------- silver and gold layers


def silver_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver for every path day and return the written table."""
    t = Tables(spark, folder)
    silver_root = work_root(spark, "silver")
    jobs.silver_backfill_job(bronze_of(t), silver_root)
    return read_silver(spark, silver_root)


def gold_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver, then gold for every path day, and return the written gold mart."""
    t = Tables(spark, folder)
    root = work_root(spark, "lake")
    jobs.silver_backfill_job(bronze_of(t), f"{root}/silver")
    jobs.gold_backfill_job(spark, f"{root}/silver", f"{root}/gold")
    return read_gold(spark, f"{root}/gold")


def validated_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write quarantine, silver and gold with only sound bars counted, and return the gold mart."""
    root = work_root(spark, "validated")
    validated.validated_backfill_job(spark, bronze_of(Tables(spark, folder)), root)
    return read_gold(spark, f"{root}/gold")


def gold_in_memory(spark: SparkSession, folder: str) -> DataFrame:
    """The gold mart computed in one plan from the tables, without writing any layer."""
    return gold_of(Tables(spark, folder))


# ---------------------------------------------------------------- candles and price series


def daily_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Daily candle per path day and asset."""
    return candles.daily_ohlc(silver_of(Tables(spark, folder)))


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles per path day and asset."""
    return candles.resampled_bars(silver_of(Tables(spark, folder)), 60)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day close returns per asset."""
    return candles.daily_returns(candles.daily_ohlc(silver_of(Tables(spark, folder))))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's five largest absolute returns."""
    return candles.top_movers(candles.daily_returns(candles.daily_ohlc(silver_of(Tables(spark, folder)))))


def daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average close per path day and asset."""
    return candles.daily_vwap(silver_of(Tables(spark, folder)))


def daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday volatility of minute log returns per path day and asset."""
    return candles.daily_volatility(silver_of(Tables(spark, folder)))


def ema_close(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential moving average (span 20) of the minute close per path day and asset."""
    return series.ema_close(silver_of(Tables(spark, folder)), 20)


def rolling_7day_price(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-calendar-day rolling mean of each asset's daily average price."""
    return candles.rolling_mean_price(gold_of(Tables(spark, folder)), 7)


def end_of_day_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's closing mark for every calendar day through 2025-10-30."""
    return candles.end_of_day_marks(silver_of(Tables(spark, folder)), "2025-10-30")


def top_volume_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten assets by traded volume and their share of the day."""
    return candles.top_volume_assets(gold_of(Tables(spark, folder)), 10)


def forward_fill_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Complete minute series per path day and asset with the last close carried forward."""
    return series.forward_fill_minutes(silver_of(Tables(spark, folder)))


def minute_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Minute coverage and the longest gap per path day and asset."""
    return series.minute_coverage_gaps(silver_of(Tables(spark, folder)))


def walk_continuity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose open jumps more than 1% from the previous minute's close."""
    return series.walk_continuity_check(silver_of(Tables(spark, folder)), 0.01)


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise correlation of minute returns per path day (at least 30 shared minutes)."""
    return series.return_correlation(silver_of(Tables(spark, folder)), 30)


# ---------------------------------------------------------------- roll-ups


def weekly_asset_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold measures per ISO week and asset, from silver."""
    return rollups.weekly_asset_metrics(silver_of(Tables(spark, folder)))


def monthly_asset_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold measures per month and asset, from silver."""
    return rollups.monthly_asset_metrics(silver_of(Tables(spark, folder)))


def asset_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset over its whole history."""
    return rollups.asset_lifetime_summary(silver_of(Tables(spark, folder)))


def market_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One health line per path day of the whole flow."""
    t = Tables(spark, folder)
    return rollups.market_daily_summary(t.snapshot_files, bronze_of(t), stored_silver(spark, t))


# ---------------------------------------------------------------- data quality


def records_of(t: Tables) -> DataFrame:
    """Bar records with their object's path day."""
    return bronze_src.records_with_day(t.bar_records, t.snapshot_files)


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze keys seen more than once in a day and whether their copies disagree."""
    return quality.duplicate_conflicts(records_of(Tables(spark, folder)))


def snapshot_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, how many of its keys arrive in another object of the same day."""
    return quality.snapshot_overlap(records_of(Tables(spark, folder)))


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Logged record counts against records read, per object."""
    t = Tables(spark, folder)
    return quality.snapshot_reconciliation(t.snapshot_files, bronze_of(t))


def bad_timestamp_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze records with missing or unparseable timestamps to a day-partitioned side
    table and return the table."""
    root = work_root(spark, "quarantine")
    landing.overwrite_partitions(quality.bad_timestamps(records_of(Tables(spark, folder))), root)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(root).select(*QUARANTINE_SCHEMA.fieldNames())


def ohlc_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bars breaking the shape of a price bar, one row per broken rule."""
    return quality.ohlc_violations(silver_of(Tables(spark, folder)))


def null_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and NaN values per path day and bronze field."""
    return quality.null_field_profile(bronze_of(Tables(spark, folder)))


def off_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows filed under a path day other than their own date."""
    return quality.off_date_rows(silver_of(Tables(spark, folder)))


def ticker_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker spellings differing only by case, width or outer white space."""
    return quality.ticker_variants(Tables(spark, folder).bar_records)


def unknown_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tickers matching no extractor slot."""
    t = Tables(spark, folder)
    return quality.unknown_tickers(t.bar_records, t.ticker_slots)


def object_date_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, its records' bar dates against its path day and logical date."""
    t = Tables(spark, folder)
    return quality.object_date_alignment(t.snapshot_files, bronze_of(t))


def snapshot_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late each object landed."""
    return quality.snapshot_arrival_lag(Tables(spark, folder).snapshot_files)


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct bar keys per path day and the share dedup will drop."""
    return approx.approx_distinct_keys(records_of(Tables(spark, folder)))


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raw tickers per path day."""
    return approx.approx_distinct_tickers(records_of(Tables(spark, folder)))


def approx_heavy_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers holding at least 1% of all records."""
    return approx.approx_heavy_tickers(Tables(spark, folder).bar_records, 0.01)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile close per path day and asset."""
    return approx.approx_price_quantiles(silver_of(Tables(spark, folder)))


# ---------------------------------------------------------------- run requests


def run_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run-date arguments validated as the daily jobs do."""
    return requests.run_date_check(Tables(spark, folder).run_requests)


def run_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """One work item per requested run date."""
    return requests.run_request_plan(Tables(spark, folder).run_requests)


def run_request_precheck(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of every requested run."""
    t = Tables(spark, folder)
    return requests.run_request_precheck(t.run_requests, t.snapshot_files)


# ---------------------------------------------------------------- generation

GENERATED_FIRST_DAY = "2025-09-01"
GENERATED_LAST_DAY = "2025-10-30"
GENERATION_SEED = 20250901


def minute_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every active slot times every minute of 2025-09-01 to 2025-10-30."""
    grid = generator.minute_grid(Tables(spark, folder).ticker_slots, GENERATED_FIRST_DAY, GENERATED_LAST_DAY)
    return grid.select("slot_id", "asset_ticker", "day", "minute", "timestamp")


def seeded_draws(spark: SparkSession, folder: str) -> DataFrame:
    """The generator's random draws per grid row for a fixed seed."""
    grid = generator.minute_grid(Tables(spark, folder).ticker_slots, GENERATED_FIRST_DAY, GENERATED_LAST_DAY)
    return generator.seeded_draws(grid, GENERATION_SEED).select(
        "slot_id", "day", "minute", "start_price", "gap", "move", "wick_up", "wick_down", "volume", "load_id"
    )


def compound_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The compounding minute price walk per slot and day."""
    grid = generator.minute_grid(Tables(spark, folder).ticker_slots, GENERATED_FIRST_DAY, GENERATED_LAST_DAY)
    walk = generator.compound_prices(generator.seeded_draws(grid, GENERATION_SEED))
    return walk.select("slot_id", "day", "minute", "start_price", "gap", "move", "price_open", "price_close")


# ---------------------------------------------------------------- landing and lake jobs

LATE_CUTOFF = "2025-10-15 00:00:00"
LANDED_COLUMNS = ["snapshot_id", *DAY_COLS, *BRONZE_FIELDS]


def _landed_by(files: DataFrame, cutoff: str) -> DataFrame:
    """Objects landed on or before ``cutoff``; an unknown landing time counts as after it."""
    return files.where(F.col("landed_at").isNotNull() & (F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz")))


def _land(t: Tables, files: DataFrame, bronze_root: str) -> None:
    landing.land_snapshot_objects(t.bar_records, files, t.snapshot_text, bronze_root)


def _busiest_day(files: DataFrame) -> tuple[str, str, str]:
    """The path day with the most objects (the latest such day on ties)."""
    row = (
        files.groupBy(*DAY_COLS).count()
        .orderBy(F.col("count").desc(), *[F.col(c).desc() for c in DAY_COLS])
        .select(*DAY_COLS)
        .first()
    )
    return tuple(row)


def _latest_late_day(files: DataFrame, cutoff: str) -> tuple[str, str, str]:
    """The latest path day that received an object after ``cutoff`` (else the latest day)."""
    late = files.join(_landed_by(files, cutoff).select("snapshot_id"), "snapshot_id", "left_anti")
    row = late.select(*DAY_COLS).orderBy(*[F.col(c).desc() for c in DAY_COLS]).first()
    if row is None:
        row = files.select(*DAY_COLS).orderBy(*[F.col(c).desc() for c in DAY_COLS]).first()
    return tuple(row)


def land_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Land every object under its bronze day prefix and read the bronze root back."""
    t = Tables(spark, folder)
    root = work_root(spark, "bronze")
    _land(t, t.snapshot_files, root)
    return landing.with_snapshot_id(landing.read_bronze(spark, root), t.snapshot_files).select(*LANDED_COLUMNS)


def bronze_to_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the records of one-line JSON array objects as JSON Lines objects under the same
    day prefix, then read them back; other objects are not touched."""
    t = Tables(spark, folder)
    root = work_root(spark, "bronze")
    arrays = t.snapshot_files.where(F.col("layout") == "array")
    records = t.bar_records.join(
        arrays.select("snapshot_id", *DAY_COLS, landing.object_name().alias(landing.OBJECT_COL)), "snapshot_id"
    )
    landing.land_records(records, root)
    return landing.with_snapshot_id(landing.read_bronze(spark, root), arrays).select(*LANDED_COLUMNS)


def silver_lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver for every path day, then read the whole silver root back."""
    return silver_backfill(spark, folder)


def gold_lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver and gold for every path day, then read the whole gold root back."""
    return gold_backfill(spark, folder)


def gold_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Day partitions of the written gold mart with row, asset and tick totals."""
    return jobs.gold_partition_inventory(gold_backfill(spark, folder))


def silver_day_run(spark: SparkSession, folder: str) -> DataFrame:
    """Land the busiest path day's objects, run the daily silver job for it, return the day."""
    t = Tables(spark, folder)
    day = _busiest_day(t.snapshot_files)
    root = work_root(spark, "lake")
    _land(t, t.snapshot_files.where(F.struct(*DAY_COLS) == F.struct(*[F.lit(v) for v in day])), f"{root}/bronze")
    jobs.silver_day_job(spark, f"{root}/bronze", f"{root}/silver", "-".join(day))
    return read_silver(spark, f"{root}/silver", day)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run for the busiest path day: land, silver, gold; returns the day's gold."""
    t = Tables(spark, folder)
    day = _busiest_day(t.snapshot_files)
    root = work_root(spark, "lake")
    files = t.snapshot_files.where(F.struct(*DAY_COLS) == F.struct(*[F.lit(v) for v in day]))
    report = jobs.daily_run(
        spark, "-".join(day), lambda: _land(t, files, f"{root}/bronze"),
        f"{root}/bronze", f"{root}/silver", f"{root}/gold",
    )
    if not report.ok:
        raise RuntimeError(f"run {report.run_date} failed at {report.failed_step}: {report.error}")
    return read_gold(spark, f"{root}/gold", day)


def gold_day_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily silver and gold jobs for the busiest path day; returns that gold day."""
    return daily_run(spark, folder)


def backfill_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every path day in date order, pausing after three days and leaving the next
    day half written, then restart; returns the whole gold mart after the restart."""
    t = Tables(spark, folder)
    root = work_root(spark, "lake")
    bronze, silver, gold, state = (f"{root}/{n}" for n in ("bronze", "silver", "gold", "state"))
    _land(t, t.snapshot_files, bronze)
    days = [tuple(r) for r in t.snapshot_files.select(*DAY_COLS).distinct().collect()]
    done = jobs.resumable_backfill(spark, days, bronze, silver, gold, state, max_days=3)
    pending = sorted(set(days) - set(done))
    if pending:
        try:
            jobs.silver_day_job(spark, bronze, silver, "-".join(pending[0]))
        except Exception as exc:
            if not jobs.is_missing_path(exc):
                raise
    jobs.resumable_backfill(spark, days, bronze, silver, gold, state)
    return read_gold(spark, gold)


def _history_then_all(spark: SparkSession, t: Tables, cutoff: str) -> tuple[str, str, str, str]:
    """Build silver and gold from the objects landed by ``cutoff``, then land the rest."""
    root = work_root(spark, "lake")
    bronze, silver, gold = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    early = _landed_by(t.snapshot_files, cutoff)
    _land(t, early, bronze)
    jobs.silver_backfill_job(landing.read_bronze(spark, bronze), silver)
    jobs.gold_backfill_job(spark, silver, gold)
    late = t.snapshot_files.join(early.select("snapshot_id"), "snapshot_id", "left_anti")
    _land(t, late, bronze)
    return root, bronze, silver, gold


def day_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Build history from objects landed by the cutoff, land the rest, rerun the latest day
    that received late objects; returns the whole gold mart."""
    t = Tables(spark, folder)
    day = _latest_late_day(t.snapshot_files, LATE_CUTOFF)
    _, bronze, silver, gold = _history_then_all(spark, t, LATE_CUTOFF)
    jobs.silver_day_job(spark, bronze, silver, "-".join(day))
    jobs.gold_day_job(spark, silver, gold, "-".join(day))
    return read_gold(spark, gold)


def _of_late_days(files: DataFrame, cutoff: str) -> DataFrame:
    """All objects of the path days that received an object after ``cutoff``."""
    late = files.join(_landed_by(files, cutoff).select("snapshot_id"), "snapshot_id", "left_anti")
    return files.join(late.select(*DAY_COLS).distinct(), DAY_COLS, "left_semi")


def late_days(t: Tables, cutoff: str) -> DataFrame:
    """Path days that received objects after ``cutoff``, with their late objects, latest known
    landing time and bronze records across all objects of the day."""
    files = t.snapshot_files
    late = files.join(_landed_by(files, cutoff).select("snapshot_id"), "snapshot_id", "left_anti")
    listed = late.groupBy(*DAY_COLS).agg(
        F.count(F.lit(1)).alias("late_objects"), F.max("landed_at").alias("latest_landed_at")
    )
    records = bronze_of(t).groupBy(*DAY_COLS).agg(F.count(F.lit(1)).alias("records"))
    return listed.join(records, DAY_COLS, "left").select(
        *DAY_COLS, "late_objects", "latest_landed_at", F.coalesce("records", F.lit(0)).alias("records")
    )


def late_snapshot_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """List the days with late objects and rerun silver and gold for exactly those days."""
    t = Tables(spark, folder)
    listing = late_days(t, LATE_CUTOFF)
    days = [tuple(r) for r in listing.select(*DAY_COLS).collect()]
    _, bronze, silver, gold = _history_then_all(spark, t, LATE_CUTOFF)
    jobs.rerun_days(spark, bronze, silver, gold, days)
    return listing


def gold_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the late days' fresh gold into a mart built from early objects; returns the mart."""
    t = Tables(spark, folder)
    root = work_root(spark, "lake")
    early = _landed_by(t.snapshot_files, LATE_CUTOFF)
    early_t_gold = jobs.gold_from_silver(
        silver_from_bronze(bronze_src.bronze_scan(t.bar_records, early, t.snapshot_text))
    )
    write_gold(early_t_gold, f"{root}/gold")
    files = _of_late_days(t.snapshot_files, LATE_CUTOFF)
    batch = jobs.gold_from_silver(silver_from_bronze(bronze_src.bronze_scan(t.bar_records, files, t.snapshot_text)))
    jobs.merge_gold_days(batch, f"{root}/gold")
    return read_gold(spark, f"{root}/gold")


def gold_silver_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit gold built from early objects against a fresh aggregation of silver built from
    all objects."""
    t = Tables(spark, folder)
    root = work_root(spark, "lake")
    early = _landed_by(t.snapshot_files, LATE_CUTOFF)
    write_gold(
        jobs.gold_from_silver(silver_from_bronze(bronze_src.bronze_scan(t.bar_records, early, t.snapshot_text))),
        f"{root}/gold",
    )
    write_silver(silver_of(t), f"{root}/silver")
    expected = jobs.gold_from_silver(read_silver(spark, f"{root}/silver"))
    return jobs.audit_gold(read_gold(spark, f"{root}/gold"), expected)


def silver_day_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to silver when the objects landed after the cutoff are added. Other days cannot
    change, so only the days of such objects are read."""
    t = Tables(spark, folder)
    files = _of_late_days(t.snapshot_files, LATE_CUTOFF)
    before, after = (
        silver_from_bronze(bronze_src.bronze_scan(t.bar_records, some, t.snapshot_text))
        for some in (_landed_by(files, LATE_CUTOFF), files)
    )
    return jobs.silver_diff(before, after)


def ticker_slot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Slot listing windows against the days with silver bars, 2025-09-01 to 2025-10-30."""
    t = Tables(spark, folder)
    return quality.ticker_slot_coverage(t.ticker_slots, silver_of(t), GENERATED_FIRST_DAY, GENERATED_LAST_DAY)


def bar_outlier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score bars from 2025-10-15 on against each asset's model of the earlier days."""
    return outliers.bar_outlier_scores(stored_silver(spark, Tables(spark, folder)), "2025-10-15")


def generate_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Generate seeded bars for every slot and day, land one bronze object per day, and read
    the bronze records back."""
    t = Tables(spark, folder)
    root = work_root(spark, "bronze")
    bars = generator.generate_bars(t.ticker_slots, GENERATED_FIRST_DAY, GENERATED_LAST_DAY, GENERATION_SEED)
    _land_generated(bars, root)
    return landing.read_bronze(spark, root).select(*BRONZE_FIELDS)


GENERATION_RUN_TS = dt.datetime(2025, 11, 1, 10, 0, 0)


def _land_generated(bars: DataFrame, bronze_root: str) -> None:
    """Land generated bars as one bronze object per day, written by one generation run."""
    by_day = bars.select(
        F.date_format("day", "yyyy").alias("year"),
        F.date_format("day", "MM").alias("month"),
        F.date_format("day", "dd").alias("day"),
        *BRONZE_FIELDS,
    )
    landing.write_bronze(by_day, bronze_root, GENERATION_RUN_TS)


def generated_day_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 2025-09-01, land it, run its silver and gold jobs, and return its gold."""
    t = Tables(spark, folder)
    root = work_root(spark, "lake")
    run_date = GENERATED_FIRST_DAY
    bars = generator.generate_bars(t.ticker_slots, run_date, run_date, GENERATION_SEED)
    _land_generated(bars, f"{root}/bronze")
    jobs.silver_day_job(spark, f"{root}/bronze", f"{root}/silver", run_date)
    jobs.gold_day_job(spark, f"{root}/silver", f"{root}/gold", run_date)
    return read_gold(spark, f"{root}/gold", tuple(run_date.split("-")))


def requested_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Work off all run requests, each on the bronze landed by then; store how each ended and return the gold mart."""
    t = Tables(spark, folder)
    root = work_root(spark, "requests")
    bronze = bronze_of(t)
    outcomes = requests.request_outcomes(t.run_requests, bronze, t.snapshot_files)
    outcomes.write.parquet(f"{root}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{root}/outcomes")
    overwrite_partitions(requests.requested_gold(outcomes, bronze, t.snapshot_files), f"{root}/gold")
    columns = [*GOLD_SCHEMA.fieldNames(), "request_id"]
    schema = StructType([*GOLD_SCHEMA.fields, StructField("request_id", LongType())])
    return spark.read.schema(schema).parquet(f"{root}/gold").select(*columns)


# ---------------------------------------------------------------- provenance and repair


def gold_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze objects that each gold row rests on, with the bars only they hold."""
    return lineage.gold_lineage(bronze_of(Tables(spark, folder)))


def late_object_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that landed later than their kind of run allows, with the gold rows each would change."""
    t = Tables(spark, folder)
    return lineage.late_object_alerts(bronze_of(t), t.snapshot_files)


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """JSON fields and types the text objects really hold per day, and the values the fixed schema loses."""
    t = Tables(spark, folder)
    return drift.feed_schema_drift(t.snapshot_text, t.snapshot_files)


def damaged_snapshot_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the bars of indented and cut-off text objects and land them where the daily job reads."""
    t = Tables(spark, folder)
    root = work_root(spark, "recovery")
    records = recovery.recovered_records(t.snapshot_text, t.snapshot_files)
    records.write.parquet(f"{root}/records")
    records = spark.read.schema(records.schema).parquet(f"{root}/records")
    recovery.land_recovered(records, t.snapshot_files, f"{root}/bronze")
    return records


def asset_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps of an hour or more in stored silver from the objects that cover them best."""
    t = Tables(spark, folder)
    root = work_root(spark, "repair")
    jobs.silver_backfill_job(bronze_of(t), f"{root}/silver")
    return repair.repair_silver(spark, f"{root}/silver", bronze_of(t), t.snapshot_files, f"{root}/repairs")


# ---------------------------------------------------------------- streams


def _stream_lake(spark: SparkSession, folder: str) -> str:
    """Land the objects known by the cutoff, run the stream, land the rest, run it again from
    its checkpoint; returns the lake root."""
    t = Tables(spark, folder)
    root = work_root(spark, "stream")
    bronze = f"{root}/bronze"
    early = _landed_by(t.snapshot_files, LATE_CUTOFF)
    late = t.snapshot_files.join(early.select("snapshot_id"), "snapshot_id", "left_anti")
    for wave in (early, late):
        _land(t, wave, bronze)
        query = bronze_stream.start_lake_stream(
            spark, bronze, f"{root}/state", f"{root}/silver", f"{root}/gold", f"{root}/checkpoint"
        )
        query.awaitTermination()
    return root


def streaming_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver kept current by the bronze stream, after all objects have arrived."""
    return read_silver(spark, f"{_stream_lake(spark, folder)}/silver")


def streaming_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold kept current by the bronze stream, after all objects have arrived."""
    return read_gold(spark, f"{_stream_lake(spark, folder)}/gold")


def streaming_snapshot_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Objects and records landed per hour, computed by the landing-feed stream."""
    t = Tables(spark, folder)
    root = work_root(spark, "monitor")
    manifest = monitor.object_manifest(t.snapshot_files, bronze_of(t))
    manifest.write.mode("overwrite").parquet(f"{root}/manifest")
    query = monitor.start_landing_monitor(spark, f"{root}/manifest", f"{root}/windows", f"{root}/checkpoint")
    query.awaitTermination()
    return monitor.latest_windows(spark, f"{root}/windows")


def streaming_watermark_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bars deduplicated on ticker and minute by the watermarked bronze stream."""
    t = Tables(spark, folder)
    root = work_root(spark, "dedup-stream")
    _land(t, t.snapshot_files, f"{root}/bronze")
    query = stream_dedup.start_watermark_dedup(spark, f"{root}/bronze", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")
