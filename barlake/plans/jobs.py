"""Daily bronze-to-silver and silver-to-gold jobs, backfills and reruns.

Each job is one DataFrame plan and one write. Day partitions are replaced with dynamic partition
overwrite, so reruns are idempotent and never touch other days.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.dates import validate_run_date
from barlake.functions.measures import gold_measures
from barlake.operators.dedup import BAR_KEY, dedup_bars, silver_from_bronze, stamp_day, typed_silver
from barlake.schemas import DAY_COLS, GOLD_COLUMNS
from barlake.sources.landing import read_bronze
from barlake.sources.lake import read_silver, write_gold, write_silver

log = logging.getLogger(__name__)


def gold_from_silver(silver: DataFrame) -> DataFrame:
    """Gold rows for every path day and asset of ``silver``."""
    return gold_measures(silver, [*DAY_COLS, "asset"]).select(*GOLD_COLUMNS)


def silver_day_job(spark: SparkSession, bronze_root: str, silver_root: str, run_date: str) -> None:
    """Rebuild silver partition ``run_date`` from every bronze object of that path day.

    The date is checked before anything is read; a day without bronze fails with a missing-path
    error and writes nothing. Rows dated another day stay in the run's partition.
    """
    _, year, month, day = validate_run_date(run_date)
    bronze = read_bronze(spark, bronze_root, [(year, month, day)])
    silver = stamp_day(typed_silver(dedup_bars(bronze, BAR_KEY)).drop(*DAY_COLS), year, month, day)
    write_silver(silver, silver_root)


def gold_day_job(spark: SparkSession, silver_root: str, gold_root: str, run_date: str) -> None:
    """Recompute gold partition ``run_date`` from silver partition ``run_date`` only."""
    _, year, month, day = validate_run_date(run_date)
    silver = read_silver(spark, silver_root, (year, month, day))
    gold = gold_measures(silver, ["asset"])
    write_gold(stamp_day(gold, year, month, day), gold_root)


def silver_backfill_job(bronze: DataFrame, silver_root: str) -> None:
    """Write silver for every path day of ``bronze`` in one plan and one write."""
    write_silver(silver_from_bronze(bronze), silver_root)


def gold_backfill_job(spark: SparkSession, silver_root: str, gold_root: str) -> None:
    """Aggregate every stored silver day into gold, replacing only the days written."""
    write_gold(gold_from_silver(read_silver(spark, silver_root)), gold_root)


def lake_backfill(spark: SparkSession, bronze_root: str, silver_root: str, gold_root: str) -> None:
    """Write silver, then gold, for every day folder of a bronze root, whatever its objects look like."""
    silver_backfill_job(read_bronze(spark, bronze_root), silver_root)
    gold_backfill_job(spark, silver_root, gold_root)


def rerun_days(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    gold_root: str,
    days: Sequence[Sequence[str]],
) -> None:
    """Rebuild silver, then gold, for the listed ``(year, month, day)`` partitions only.

    All days go through one silver write and one gold write. A listed day without bronze fails
    with a missing-path error before anything is written.
    """
    days = [tuple(d) for d in days]
    if not days:
        return
    bronze = read_bronze(spark, bronze_root, days)
    write_silver(silver_from_bronze(bronze), silver_root)
    silver = read_silver(spark, silver_root).where(
        F.struct(*DAY_COLS).isin([F.struct(*[F.lit(v) for v in d]) for d in days])
    )
    write_gold(gold_from_silver(silver), gold_root)


@dataclass
class RunReport:
    """Outcome of a multi-step run: the steps that finished and the one that failed, if any."""

    run_date: str
    completed: list[str] = field(default_factory=list)
    failed_step: str | None = None
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.failed_step is None


def run_steps(run_date: str, steps: Sequence[tuple[str, Callable[[], None]]]) -> RunReport:
    """Run named steps in order and stop at the first failure, reporting the outcome."""
    report = RunReport(run_date)
    for name, step in steps:
        try:
            step()
        except Exception as exc:  # the report carries the failure; later steps must not run
            log.error("step %s of run %s failed: %s", name, run_date, exc)
            report.failed_step, report.error = name, f"{type(exc).__name__}: {exc}"
            return report
        report.completed.append(name)
    return report


def daily_run(
    spark: SparkSession,
    run_date: str,
    land: Callable[[], None] | None,
    bronze_root: str,
    silver_root: str,
    gold_root: str,
) -> RunReport:
    """One scheduled run: land the day's bronze, then silver, then gold, stopping at a failure.

    ``land`` writes the day's bronze objects, or is None where they have landed already; the date is
    checked before it runs.
    """

    def check() -> None:
        validate_run_date(run_date)

    return run_steps(
        run_date,
        [
            ("check_date", check),
            *([("land_bronze", land)] if land else []),
            ("silver", lambda: silver_day_job(spark, bronze_root, silver_root, run_date)),
            ("gold", lambda: gold_day_job(spark, silver_root, gold_root, run_date)),
        ],
    )


def is_missing_path(exc: Exception) -> bool:
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return bool(cond and cond() == "PATH_NOT_FOUND")


def completed_days(spark: SparkSession, state_root: str) -> set[tuple[str, str, str]]:
    """Days recorded as complete in a backfill's progress log (a small table of day keys)."""
    try:
        log_df = spark.read.schema("year string, month string, day string").parquet(f"{state_root}/completed")
    except Exception as exc:
        if is_missing_path(exc):
            return set()
        raise
    return {tuple(r) for r in log_df.distinct().collect()}


def mark_complete(spark: SparkSession, state_root: str, day: Sequence[str]) -> None:
    """Append one day to the progress log; recording a day twice is harmless."""
    row = spark.createDataFrame([tuple(day)], "year string, month string, day string")
    row.coalesce(1).write.mode("append").parquet(f"{state_root}/completed")


def resumable_backfill(
    spark: SparkSession,
    days: Sequence[Sequence[str]],
    bronze_root: str,
    silver_root: str,
    gold_root: str,
    state_root: str,
    max_days: int | None = None,
) -> list[tuple[str, str, str]]:
    """Run silver, then gold, for each day oldest first, skipping days already complete.

    A day is recorded as complete only after both of its partitions are written, so a day
    interrupted half way is redone from scratch on restart; dynamic overwrite means the redo
    leaves no rows of the earlier attempt. ``max_days`` stops after that many newly completed
    days (a planned pause). A day whose bronze has not arrived stays open for a later call. Returns the
    days completed by this call.
    """
    done = completed_days(spark, state_root)
    finished: list[tuple[str, str, str]] = []
    for day in sorted(tuple(d) for d in days):
        if day in done:
            continue
        if max_days is not None and len(finished) >= max_days:
            break
        run_date = "-".join(day)
        try:
            silver_day_job(spark, bronze_root, silver_root, run_date)
        except Exception as exc:
            if not is_missing_path(exc):
                raise
            log.warning("no bronze for %s yet", run_date)
            continue
        try:
            gold_day_job(spark, silver_root, gold_root, run_date)
        except Exception as exc:
            # A day whose objects hold no records has no silver, and so no gold, partition.
            if not is_missing_path(exc):
                raise
        mark_complete(spark, state_root, day)
        finished.append(day)
    return finished


def merge_gold_days(batch: DataFrame, gold_root: str) -> None:
    """Merge freshly computed gold days into a mart: every day present in ``batch`` replaces
    all of that day's rows (assets missing from the batch disappear), other days stay.
    Merging the same batch again changes nothing."""
    write_gold(batch, gold_root)


MEASURES = ["avg_daily_price", "max_daily_price", "min_daily_price", "total_daily_volume", "total_ticks_processed"]


def audit_gold(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Every path day and asset where a stored gold mart disagrees with the expected one:
    ``missing`` (expected only), ``extra`` (stored only) or ``differs`` (some measure differs,
    null equal to null and NaN equal to NaN). A null asset is a group."""
    s = stored.select(*DAY_COLS, "asset", *[F.col(m).alias(f"s_{m}") for m in MEASURES], F.lit(True).alias("_s"))
    e = expected.select(*DAY_COLS, "asset", *[F.col(m).alias(f"e_{m}") for m in MEASURES], F.lit(True).alias("_e"))
    cond = [s[c] == e[c] for c in DAY_COLS] + [s["asset"].eqNullSafe(e["asset"])]
    joined = s.join(e, cond, "full_outer")
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"s_{m}").eqNullSafe(F.col(f"e_{m}"))
    status = (
        F.when(F.col("_s").isNull(), "missing").when(F.col("_e").isNull(), "extra").when(differs, "differs")
    )
    return joined.select(
        *[F.coalesce(s[c], e[c]).alias(c) for c in DAY_COLS],
        F.when(F.col("_s").isNotNull(), s["asset"]).otherwise(e["asset"]).alias("asset"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


SILVER_KEY = [*DAY_COLS, "asset", "timestamp"]
SILVER_VALUES = ["price_open", "price_high", "price_low", "price", "volume", "engine_metadata_load_id"]


def silver_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted, deleted and updated silver bars between two versions, keyed by path day, asset
    and timestamp (rows with a null asset or timestamp take no part). Unchanged bars are absent."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        keyed = df.where(F.col("asset").isNotNull() & F.col("timestamp").isNotNull())
        return keyed.select(*SILVER_KEY, *[F.col(c).alias(f"{tag}_{c}") for c in SILVER_VALUES], F.lit(True).alias(f"_{tag}"))

    joined = side(before, "o").join(side(after, "n"), SILVER_KEY, "full_outer")
    changed = F.lit(False)
    for c in SILVER_VALUES:
        changed = changed | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = F.when(F.col("_o").isNull(), "insert").when(F.col("_n").isNull(), "delete").when(changed, "update")
    return joined.select(
        *SILVER_KEY, change.alias("change"), F.col("o_price").alias("old_price"), F.col("n_price").alias("new_price")
    ).where(F.col("change").isNotNull())


def gold_partition_inventory(gold: DataFrame) -> DataFrame:
    """Day partitions of a gold mart with their rows, non-null assets and tick totals."""
    return gold.groupBy(*DAY_COLS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("asset").alias("assets"),
        F.sum("total_ticks_processed").cast("long").alias("ticks"),
    )


def half_up_sql(col: str, scale: int, mean: bool) -> str:
    """DuckDB aggregate expression: the exact mean (or sum) of ``col`` rounded half away from
    zero to ``scale`` decimals, NaN if any value is NaN, null over no values."""
    units = f"sum(case when isfinite({col}) then round({col} * 1e{scale + 4})::hugeint end)"
    n = f"count({col}) filter (where isfinite({col}))"
    divisor = f"({n} * 10000)" if mean else "10000"
    return (
        f"case when bool_or(isnan({col})) then 'NaN'::double when {n} = 0 then null "
        f"else sign({units}) * ((2 * abs({units}) + {divisor}) // (2 * {divisor})) / 1e{scale} end"
    )


def _gold_sql() -> str:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    return f"""
select asset,
       {half_up_sql("price", 4, True)} as avg_daily_price,
       max(price) as max_daily_price,
       min(price) as min_daily_price,
       {half_up_sql("volume", 2, False)} as total_daily_volume,
       count("timestamp") as total_ticks_processed,
       year, month, day
from ({SILVER_BACKFILL_SQL})
group by year, month, day, asset
"""


# DuckDB statement of the gold mart over the input tables, used to test gold_from_silver.
GOLD_BACKFILL_SQL = _gold_sql()

GOLD_PARTITION_INVENTORY_SQL = f"""
select year, month, day, count(*)::bigint as rows, count(asset)::bigint as assets,
       sum(total_ticks_processed)::bigint as ticks
from ({GOLD_BACKFILL_SQL})
group by year, month, day
"""

# The path day a single-day run picks when none is given: the one with the most objects, the
# latest such day on ties.
BUSIEST_DAY_SQL = """
select year, month, day from snapshot_files group by year, month, day
order by count(*) desc, year desc, month desc, day desc limit 1
"""


def _day_run_sql() -> dict[str, str]:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    pick = f"(year, month, day) in ({BUSIEST_DAY_SQL})"
    return {
        "silver": f"select * from ({SILVER_BACKFILL_SQL}) where {pick}",
        "gold": f"select * from ({GOLD_BACKFILL_SQL}) where {pick}",
    }


SILVER_DAY_RUN_SQL = _day_run_sql()["silver"]
DAILY_RUN_SQL = _day_run_sql()["gold"]


def _late_days_sql(cutoff: str = "2025-10-15 00:00:00") -> str:
    from barlake.sources.bronze import BRONZE_DAY_SCAN_SQL

    return f"""
with late as (select * from snapshot_files where landed_at is null or landed_at > timestamp '{cutoff}'),
listed as (
    select year, month, day, count(*)::bigint as late_objects, max(landed_at) as latest_landed_at
    from late group by year, month, day
),
records as (select year, month, day, count(*)::bigint as records from ({BRONZE_DAY_SCAN_SQL}) group by all)
select l.year, l.month, l.day, l.late_objects, l.latest_landed_at, coalesce(r.records, 0)::bigint as records
from listed l left join records r using (year, month, day)
"""


# DuckDB statement of the days with objects landed after the default cutoff.
LATE_SNAPSHOT_RERUN_SQL = _late_days_sql()


def _over_objects(sql: str, condition: str) -> str:
    """``sql`` with every read of snapshot_files limited to the objects meeting ``condition``."""
    import re

    placeholder = "__objects__"
    limited = re.sub(r"\bsnapshot_files\b", placeholder, sql)
    return limited.replace(placeholder, f"(select * from snapshot_files where {condition})")


def _rerun_sql(cutoff: str = "2025-10-15 00:00:00") -> dict[str, str]:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    early = f"landed_at is not null and landed_at <= timestamp '{cutoff}'"
    gold_early = _over_objects(GOLD_BACKFILL_SQL, early)
    silver_early = _over_objects(SILVER_BACKFILL_SQL, early)
    measures = ["avg_daily_price", "max_daily_price", "min_daily_price", "total_daily_volume", "total_ticks_processed"]
    differs = " or ".join(f"s.{m} is distinct from e.{m}" for m in measures)
    values = ["price_open", "price_high", "price_low", "price", "volume", "engine_metadata_load_id"]
    changed = " or ".join(f"b.{v} is distinct from a.{v}" for v in values)
    timed = "where asset is not null and \"timestamp\" is not null"
    return {
        "audit": f"""
select coalesce(s.year, e.year) as year, coalesce(s.month, e.month) as month, coalesce(s.day, e.day) as day,
       case when s.year is null then e.asset else s.asset end as asset,
       case when s.year is null then 'missing' when e.year is null then 'extra' when {differs} then 'differs' end as status
from ({gold_early}) s
full join ({GOLD_BACKFILL_SQL}) e
  on s.year = e.year and s.month = e.month and s.day = e.day and s.asset is not distinct from e.asset
where s.year is null or e.year is null or {differs}
""",
        "diff": f"""
select year, month, day, asset, "timestamp",
       case when b._present is null then 'insert' when a._present is null then 'delete' else 'update' end as change,
       b.price as old_price, a.price as new_price
from (select *, true as _present from ({silver_early}) {timed}) b
full join (select *, true as _present from ({SILVER_BACKFILL_SQL}) {timed}) a
  using (year, month, day, asset, "timestamp")
where b._present is null or a._present is null or {changed}
""",
        "day_rerun": f"""
with d as (
    select year, month, day from snapshot_files
    where landed_at is null or landed_at > timestamp '{cutoff}'
    order by year desc, month desc, day desc limit 1
)
select g.* from ({gold_early}) g anti join d using (year, month, day)
union all
select g.* from ({GOLD_BACKFILL_SQL}) g semi join d using (year, month, day)
""",
    }


# DuckDB statements of the audit, the silver diff and the one-day rerun for the default cutoff.
GOLD_SILVER_AUDIT_SQL = _rerun_sql()["audit"]
SILVER_DAY_DIFF_SQL = _rerun_sql()["diff"]
DAY_RERUN_SQL = _rerun_sql()["day_rerun"]
