"""Data-quality reports over bronze and silver: duplicates, overlaps, bad timestamps, broken bars,
missing fields, object reconciliation and ticker spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.tickers import normalize_ticker
from barlake.functions.timestamps import parse_bar_timestamp
from barlake.operators.candles import path_date
from barlake.schemas import BRONZE_FIELDS, DAY_COLS

BRONZE_KEY = [*DAY_COLS, "asset_ticker", "timestamp"]
VALUE_FIELDS = BRONZE_FIELDS[2:]


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Bronze keys (path day, ticker text, timestamp text) seen at least twice, with the number
    of copies, of distinct value tuples (null equal to null, NaN to NaN) and of objects."""
    return (
        records.groupBy(*BRONZE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*VALUE_FIELDS)).alias("variants"),
            F.count_distinct("snapshot_id").alias("objects"),
        )
        .where(F.col("copies") >= 2)
    )


def snapshot_overlap(records: DataFrame) -> DataFrame:
    """Per object: its records, its distinct bar keys, and how many of those keys also occur in
    another object of the same path day."""
    keyed = records.groupBy("snapshot_id", *BRONZE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    objects_per_key = F.count(F.lit(1)).over(Window.partitionBy(*BRONZE_KEY))
    return (
        keyed.withColumn("_shared", objects_per_key >= 2)
        .groupBy("snapshot_id", *DAY_COLS)
        .agg(
            F.sum("_n").alias("records"),
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("_shared"), 1)).alias("shared_keys"),
        )
    )


def snapshot_reconciliation(snapshot_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each object's logged record count against the records read from it."""
    read = bronze.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("records_read"))
    return (
        snapshot_files.select("snapshot_id", "object_key", "layout", "declared_records")
        .join(read, "snapshot_id", "left")
        .select(
            "snapshot_id",
            "object_key",
            "layout",
            "declared_records",
            F.coalesce("records_read", F.lit(0)).alias("records_read"),
        )
        .withColumn(
            "status",
            F.when(F.col("declared_records").isNull(), "undeclared")
            .when(F.col("declared_records") == F.col("records_read"), "match")
            .otherwise("mismatch"),
        )
    )


def bad_timestamps(records: DataFrame) -> DataFrame:
    """Bronze records whose timestamp is missing or does not parse, with the reason."""
    reason = F.when(F.col("timestamp").isNull(), "missing").when(
        parse_bar_timestamp(F.col("timestamp")).isNull(), "unparseable"
    )
    return records.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "snapshot_id",
        *DAY_COLS,
        F.col("timestamp").alias("raw_timestamp"),
        "asset_ticker",
        "price_close",
        "engine_metadata_load_id",
        "reason",
    )


def _number(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def broken_bar_rules(close: str = "price", volume: str = "volume") -> Column:
    """Names of the rules of a well-formed price bar that a row breaks, as an array."""
    prices = ["price_open", "price_high", "price_low", close]
    body = ["price_open", close]
    rules = [
        ("missing_price", F.exists(F.array(*[F.col(c).isNull() for c in prices]), lambda x: x)),
        ("nan_price", F.exists(F.array(*[F.coalesce(F.isnan(c), F.lit(False)) for c in prices]), lambda x: x)),
        ("non_positive_price", F.exists(F.array(*[_number(c) & (F.col(c) <= 0) for c in prices]), lambda x: x)),
        (
            "low_above_body",
            _number("price_low") & _number("price_open") & _number(close)
            & (F.col("price_low") > F.least(*body)),
        ),
        (
            "high_below_body",
            _number("price_high") & _number("price_open") & _number(close)
            & (F.col("price_high") < F.greatest(*body)),
        ),
        ("bad_volume", ~_number(volume) | (F.col(volume) <= 0)),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def ohlc_violations(silver: DataFrame) -> DataFrame:
    """One row per silver bar and broken rule of a well-formed price bar."""
    return silver.select(
        *DAY_COLS, "asset", "timestamp", "engine_metadata_load_id", F.explode(broken_bar_rules()).alias("rule")
    )


def null_field_profile(bronze: DataFrame) -> DataFrame:
    """Per path day and bronze field: records, nulls and NaNs (0 for text and integer fields).

    Counts are aggregated per day first and only then unpivoted into one row per field."""
    doubles = {"price_open", "price_high", "price_low", "price_close", "volume_24h"}
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in BRONZE_FIELDS:
        aggs.append(F.count(F.when(F.col(f).isNull(), 1)).alias(f"n_{f}"))
        nan = F.count(F.when(F.isnan(f), 1)) if f in doubles else F.lit(0).cast("long")
        aggs.append(nan.alias(f"x_{f}"))
    per_day = bronze.groupBy(*DAY_COLS).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), F.col(f"n_{f}").alias("nulls"), F.col(f"x_{f}").alias("nan"))
                for f in BRONZE_FIELDS
            ]
        )
    ).alias("_f")
    return per_day.select(*DAY_COLS, "records", stacked).select(
        *DAY_COLS, "_f.field", "records", "_f.nulls", "_f.nan"
    )


def off_date_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose own date differs from their path day, per path day and bar date."""
    return (
        silver.where(F.col("timestamp").isNotNull())
        .withColumn("bar_date", F.to_date("timestamp"))
        .where(F.col("bar_date") != path_date())
        .groupBy(*DAY_COLS, "bar_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("asset").alias("assets"))
    )


def ticker_counts(bar_records: DataFrame) -> DataFrame:
    """Distinct non-null raw tickers with their record counts and normalized form.

    Normalization runs once per distinct spelling, after the aggregation."""
    counts = (
        bar_records.where(F.col("asset_ticker").isNotNull())
        .groupBy(F.col("asset_ticker").alias("raw"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return counts.withColumn("normalized", normalize_ticker("raw"))


def ticker_variants(bar_records: DataFrame) -> DataFrame:
    """Raw tickers whose normalized form (NFKC, trimmed, upper case) has two or more spellings."""
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        ticker_counts(bar_records)
        .withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("raw", "normalized", "records", "spellings")
    )


def unknown_tickers(bar_records: DataFrame, ticker_slots: DataFrame) -> DataFrame:
    """Raw tickers matching no slot ticker exactly, and whether their normalized form does."""
    slot_raw = ticker_slots.select(F.col("asset_ticker").alias("raw")).distinct()
    slot_norm = (
        ticker_slots.select("asset_ticker").distinct()
        .select(normalize_ticker("asset_ticker").alias("normalized"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        ticker_counts(bar_records)
        .join(slot_raw, "raw", "left_anti")
        .join(slot_norm, "normalized", "left")
        .select("raw", "normalized", F.coalesce("_hit", F.lit(False)).alias("matches_normalized"), "records")
    )


def snapshot_arrival_lag(snapshot_files: DataFrame) -> DataFrame:
    """How late each object landed after its run started, and how many days after its path day."""
    return snapshot_files.select(
        "snapshot_id",
        *DAY_COLS,
        "run_kind",
        (F.timestamp_diff("MICROSECOND", "run_ts", "landed_at") / 1e6).alias("lag_seconds"),
        F.datediff(F.to_date("landed_at"), path_date()).alias("days_after"),
    )


def ticker_slot_coverage(ticker_slots: DataFrame, silver: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per slot ticker and day of [first_day, last_day]: slots listed that day against silver
    rows with exactly that asset; ``ok``, ``missing`` (listed, no bars) or ``unlisted``."""
    from barlake.operators.generator import active_slot_days

    listed = (
        active_slot_days(ticker_slots, first_day, last_day)
        .groupBy("asset_ticker", "day")
        .agg(F.count(F.lit(1)).cast("int").alias("active_slots"))
    )
    tickers = ticker_slots.select(F.col("asset_ticker").alias("asset")).distinct()
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    bars = (
        silver.withColumn("_d", path_date())
        .where(F.col("_d").between(lo, hi))
        .join(tickers, "asset", "left_semi")
        .groupBy(F.col("asset").alias("asset_ticker"), F.col("_d").alias("day"))
        .agg(F.count(F.lit(1)).alias("silver_rows"))
    )
    both = listed.join(bars, ["asset_ticker", "day"], "full_outer")
    slots = F.coalesce("active_slots", F.lit(0)).cast("int")
    rows = F.coalesce("silver_rows", F.lit(0)).cast("long")
    return both.select(
        "asset_ticker",
        "day",
        slots.alias("active_slots"),
        rows.alias("silver_rows"),
        F.when((slots > 0) & (rows > 0), "ok").when(slots > 0, "missing").otherwise("unlisted").alias("status"),
    )


# DuckDB statements of the same results over the input tables, used to test the jobs above.
RECORDS_WITH_DAY_SQL = """
select b.*, f.year, f.month, f.day
from bar_records b join snapshot_files f using (snapshot_id)
"""

DUPLICATE_CONFLICTS_SQL = f"""
select year, month, day, asset_ticker, "timestamp",
       count(*)::bigint as copies,
       count(distinct row(price_open, price_high, price_low, price_close, volume_24h, engine_metadata_load_id))::bigint as variants,
       count(distinct snapshot_id)::bigint as objects
from ({RECORDS_WITH_DAY_SQL})
group by year, month, day, asset_ticker, "timestamp"
having count(*) >= 2
"""

SNAPSHOT_OVERLAP_SQL = f"""
with keyed as (
    select snapshot_id, year, month, day, asset_ticker, "timestamp", count(*) as n
    from ({RECORDS_WITH_DAY_SQL})
    group by all
),
shared as (
    select *, count(*) over (partition by year, month, day, asset_ticker, "timestamp") >= 2 as is_shared
    from keyed
)
select snapshot_id, year, month, day,
       sum(n)::bigint as records, count(*)::bigint as keys, count(*) filter (where is_shared)::bigint as shared_keys
from shared
group by snapshot_id, year, month, day
"""

SNAPSHOT_ARRIVAL_LAG_SQL = """
select snapshot_id, year, month, day, run_kind,
       epoch_us(landed_at - run_ts) / 1e6 as lag_seconds,
       (landed_at::date - make_date(year::int, month::int, day::int))::int as days_after
from snapshot_files
"""


def object_date_alignment(snapshot_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per object: how its records' own bar dates line up with its path day and its run's
    logical date, and whether the object looks filed under the wrong day (most parsed records
    dated on another day than the path day)."""
    bar_date = F.to_date(parse_bar_timestamp(F.col("timestamp")))
    files = snapshot_files.select("snapshot_id", "logical_date", path_date().alias("_path_date"))
    counted = (
        bronze.select("snapshot_id", bar_date.alias("_bar_date"))
        .join(files, "snapshot_id")
        .groupBy("snapshot_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("_bar_date").alias("parsed"),
            F.count(F.when(F.col("_bar_date") == F.col("_path_date"), 1)).alias("on_path_day"),
            F.count(F.when(F.col("_bar_date") == F.col("logical_date"), 1)).alias("on_logical_date"),
            F.count(
                F.when((F.col("_bar_date") != F.col("_path_date")) & (F.col("_bar_date") != F.col("logical_date")), 1)
            ).alias("on_other_dates"),
        )
    )
    return (
        snapshot_files.select("snapshot_id", *DAY_COLS, "logical_date")
        .join(counted, "snapshot_id", "left")
        .fillna(0, ["records", "parsed", "on_path_day", "on_logical_date", "on_other_dates"])
        .withColumn("misfiled", F.col("on_path_day") * 2 < F.col("parsed"))
    )

BAD_TIMESTAMP_QUARANTINE_SQL = f"""
select snapshot_id, year, month, day, "timestamp" as raw_timestamp, asset_ticker, price_close,
       engine_metadata_load_id,
       case when "timestamp" is null then 'missing' else 'unparseable' end as reason
from ({RECORDS_WITH_DAY_SQL})
where "timestamp" is null
   or not regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]')
   or try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') is null
"""


def _silver_based_sql() -> dict[str, str]:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL
    from barlake.sources.bronze import BRONZE_DAY_SCAN_SQL

    doubles = {"price_open", "price_high", "price_low", "price_close", "volume_24h"}
    profile = " union all ".join(
        f"""select year, month, day, '{f}' as field, count(*)::bigint as records,
                   count(*) filter (where "{f}" is null)::bigint as nulls,
                   {f"count(*) filter (where isnan({f}))" if f in doubles else "0"}::bigint as nan
            from bronze group by year, month, day"""
        for f in BRONZE_FIELDS
    )
    return {
        "off_date_rows": f"""
select year, month, day, "timestamp"::date as bar_date, count(*)::bigint as rows,
       count(distinct asset)::bigint as assets
from ({SILVER_BACKFILL_SQL})
where "timestamp" is not null and "timestamp"::date <> make_date(year::int, month::int, day::int)
group by year, month, day, "timestamp"::date
""",
        "null_field_profile": f"with bronze as ({BRONZE_DAY_SCAN_SQL}) {profile}",
        "snapshot_reconciliation": f"""
with r as (select snapshot_id, count(*) as n from ({BRONZE_DAY_SCAN_SQL}) group by snapshot_id)
select f.snapshot_id, f.object_key, f.layout, f.declared_records, coalesce(r.n, 0)::bigint as records_read,
       case when f.declared_records is null then 'undeclared'
            when f.declared_records = coalesce(r.n, 0) then 'match' else 'mismatch' end as status
from snapshot_files f left join r using (snapshot_id)
""",
    }


# DuckDB statements of the silver- and bronze-based reports, used to test them.
_REPORT_SQL = _silver_based_sql()
OFF_DATE_ROWS_SQL = _REPORT_SQL["off_date_rows"]
NULL_FIELD_PROFILE_SQL = _REPORT_SQL["null_field_profile"]
SNAPSHOT_RECONCILIATION_SQL = _REPORT_SQL["snapshot_reconciliation"]


def _violations_sql() -> str:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    def num(c: str) -> str:
        return f"({c} is not null and not isnan({c}))"

    prices = ["price_open", "price_high", "price_low", "price"]
    rules = {
        "missing_price": " or ".join(f"{c} is null" for c in prices),
        "nan_price": " or ".join(f"coalesce(isnan({c}), false)" for c in prices),
        "non_positive_price": " or ".join(f"({num(c)} and {c} <= 0)" for c in prices),
        "low_above_body": f"{num('price_low')} and {num('price_open')} and {num('price')} and price_low > least(price_open, price)",
        "high_below_body": f"{num('price_high')} and {num('price_open')} and {num('price')} and price_high < greatest(price_open, price)",
        "bad_volume": f"not {num('volume')} or volume <= 0",
    }
    cases = ", ".join(f"case when {cond} then '{name}' end" for name, cond in rules.items())
    return f"""
select year, month, day, asset, "timestamp", engine_metadata_load_id, rule
from (select *, unnest([{cases}]) as rule from ({SILVER_BACKFILL_SQL}))
where rule is not null
"""


# DuckDB statement of the bar-shape rules over silver, used to test ohlc_violations.
OHLC_VIOLATIONS_SQL = _violations_sql()


def _slot_coverage_sql() -> str:
    from barlake.operators.dedup import SILVER_BACKFILL_SQL

    first, last = "date '2025-09-01'", "date '2025-10-30'"
    start = f"greatest(listed_on, {first})"
    stop = f"least(coalesce(delisted_on, {last}), {last})"
    return f"""
with listed as (
    select asset_ticker, day, count(*)::int as active_slots
    from (select asset_ticker, unnest(generate_series({start}, {stop}, interval 1 day))::date as day
          from ticker_slots where {start} <= {stop})
    group by all
),
bars as (
    select asset as asset_ticker, make_date(year::int, month::int, day::int) as day, count(*)::bigint as silver_rows
    from ({SILVER_BACKFILL_SQL})
    where asset in (select asset_ticker from ticker_slots)
      and make_date(year::int, month::int, day::int) between {first} and {last}
    group by all
)
select asset_ticker, day, coalesce(active_slots, 0)::int as active_slots, coalesce(silver_rows, 0)::bigint as silver_rows,
       case when coalesce(active_slots, 0) > 0 and coalesce(silver_rows, 0) > 0 then 'ok'
            when coalesce(active_slots, 0) > 0 then 'missing' else 'unlisted' end as status
from listed full join bars using (asset_ticker, day)
"""


# DuckDB statement of slot coverage for 2025-09-01 to 2025-10-30, used to test it.
TICKER_SLOT_COVERAGE_SQL = _slot_coverage_sql()


def _object_sql() -> dict[str, str]:
    from barlake.sources.bronze import BRONZE_DAY_SCAN_SQL

    bar_date = (
        "case when regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
        "then try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S')::date end"
    )
    return {
        "object_date_alignment": f"""
with b as (select snapshot_id, {bar_date} as bar_date from ({BRONZE_DAY_SCAN_SQL})),
f as (select snapshot_id, year, month, day, logical_date, make_date(year::int, month::int, day::int) as path_date
      from snapshot_files)
select f.snapshot_id, year, month, day, logical_date,
       count(b.snapshot_id)::bigint as records,
       count(bar_date)::bigint as parsed,
       count(*) filter (where bar_date = path_date)::bigint as on_path_day,
       count(*) filter (where bar_date = logical_date)::bigint as on_logical_date,
       count(*) filter (where bar_date <> path_date and bar_date <> logical_date)::bigint as on_other_dates,
       count(*) filter (where bar_date = path_date) * 2 < count(bar_date) as misfiled
from f left join b using (snapshot_id)
group by f.snapshot_id, year, month, day, logical_date
""",
        "streaming_snapshot_monitor": f"""
with counts as (select snapshot_id, count(*) as n from ({BRONZE_DAY_SCAN_SQL}) group by snapshot_id),
objects as (
    select f.*, coalesce(c.n, 0) as n from snapshot_files f left join counts c using (snapshot_id)
    where f.landed_at is not null
)
select date_trunc('hour', landed_at) as window_start, date_trunc('hour', landed_at) + interval 1 hour as window_end,
       count(*)::bigint as objects, sum(n)::bigint as records,
       count(distinct (year, month, day))::bigint as days_touched,
       count(*) filter (where landed_at > make_date(year::int, month::int, day::int) + interval 3 day)::bigint
           as late_objects
from objects
group by 1, 2
""",
    }


OBJECT_DATE_ALIGNMENT_SQL = _object_sql()["object_date_alignment"]
STREAMING_SNAPSHOT_MONITOR_SQL = _object_sql()["streaming_snapshot_monitor"]
