"""Run requests: validating run-date arguments, planning work per date, and dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import run_date_parts
from barlake.operators.dedup import silver_from_bronze
from barlake.plans.jobs import gold_from_silver
from barlake.schemas import DAY_COLS


def run_date_check(run_requests: DataFrame) -> DataFrame:
    """Each request's argument checked as the daily jobs check it, with its partition values."""
    p = run_date_parts("run_date_arg")
    return run_requests.select(
        "request_id", p["valid"].alias("valid"), p["run_date"].alias("run_date"),
        p["year"].alias("year"), p["month"].alias("month"), p["day"].alias("day"),
    )


def run_request_plan(run_requests: DataFrame) -> DataFrame:
    """One work item per valid run date: how many requests, whether silver and gold must be
    rebuilt (gold always follows a silver rebuild) and the latest request time."""
    p = run_date_parts("run_date_arg")
    valid = run_requests.withColumn("_p", p).where(F.col("_p.valid"))
    silver = F.max(F.col("target").isin("silver", "all"))
    gold = F.max(F.col("target").isin("gold", "all"))
    return (
        valid.groupBy(F.col("_p.run_date").alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(silver, F.lit(False)).alias("needs_silver"),
            F.coalesce(gold, F.lit(False)).alias("_gold"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .select(
            "run_date", "requests", "needs_silver",
            (F.col("_gold") | F.col("needs_silver")).alias("needs_gold"), "last_requested_at",
        )
    )


def run_request_precheck(run_requests: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """Dry run of every request: ``invalid_date``, ``no_input`` (no object under the path day)
    or ``ready``, with the number of objects found."""
    objects = snapshot_files.groupBy(*DAY_COLS).agg(F.count(F.lit(1)).alias("_objects"))
    checked = run_requests.withColumn("_p", run_date_parts("run_date_arg")).select(
        "request_id", "target", "_p.valid", "_p.run_date", "_p.year", "_p.month", "_p.day"
    )
    n = F.coalesce("_objects", F.lit(0)).cast("long")
    return checked.join(objects, DAY_COLS, "left").select(
        "request_id",
        "run_date",
        "target",
        F.when(~F.col("valid"), "invalid_date").when(n == 0, "no_input").otherwise("ready").alias("outcome"),
        F.when(F.col("valid"), n).otherwise(F.lit(0).cast("long")).alias("objects"),
    )


def request_outcomes(run_requests: DataFrame, bronze: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """How every request ends if all are worked off by time of request, then id, on the bronze landed by then.

    Columns: ``request_id``, ``requested_at``, ``target``, the path day, ``exit_status`` (0 or 1), ``reason``
    of a failure (``invalid_date``, ``invalid_target``, ``no_bronze``, ``no_silver``) and ``silver_at``, when the
    day's silver was last built before or by the request. Dates are checked before anything else.

    What silver holds depends only on when it was last built: objects stay once landed. So no request
    has to be run to know its outcome."""
    checked = run_requests.withColumn("_p", run_date_parts("run_date_arg")).select(
        "request_id", "requested_at", "target", *[F.col(f"_p.{c}").alias(c) for c in DAY_COLS],
        F.when(~F.col("_p.valid"), "invalid_date").when(~F.col("target").isin("silver", "gold", "all"), "invalid_target").alias("reason"),
    )
    with_records = bronze.select("snapshot_id", F.lit(True).alias("_held")).distinct()
    arrivals = snapshot_files.join(with_records, "snapshot_id", "left").groupBy(*DAY_COLS).agg(
        F.min("landed_at").alias("_first"), F.min(F.when(F.col("_held"), F.col("landed_at"))).alias("_first_records")
    )
    runs = checked.where("reason is null").drop("reason").join(arrivals, DAY_COLS, "left")
    wants_silver = F.col("target") != "gold"
    built = F.when(wants_silver & (F.col("requested_at") >= F.col("_first_records")), F.col("requested_at"))
    so_far = Window.partitionBy(*DAY_COLS).orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("silver_at", F.last(built, ignorenulls=True).over(so_far))
    no_bronze = wants_silver & ~F.coalesce(F.col("requested_at") >= F.col("_first"), F.lit(False))
    no_silver = (F.col("target") != "silver") & F.col("silver_at").isNull()
    runs = runs.withColumn("reason", F.when(no_bronze, "no_bronze").when(no_silver, "no_silver"))
    outcomes = runs.drop("_first", "_first_records").unionByName(checked.where("reason is not null"), allowMissingColumns=True)
    return outcomes.select(
        "request_id", "requested_at", "target", *DAY_COLS, F.col("reason").isNotNull().cast("int").alias("exit_status"), "reason", "silver_at"
    )


def requested_gold(outcomes: DataFrame, bronze: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """The gold mart after the last request, with the ``request_id`` of each day's last successful gold step.

    Each day's gold is computed once, from the objects that the silver which that step read was built from."""
    steps = outcomes.where((F.col("exit_status") == 0) & (F.col("target") != "silver"))
    last = steps.groupBy(*DAY_COLS).agg(F.max(F.struct("requested_at", "request_id", "silver_at")).alias("_last"))
    read = snapshot_files.join(last, DAY_COLS).where(F.col("landed_at") <= F.col("_last.silver_at")).select("snapshot_id")
    gold = gold_from_silver(silver_from_bronze(bronze.join(read, "snapshot_id", "left_semi")))
    return gold.join(last.select(*DAY_COLS, "_last.request_id"), DAY_COLS).select(*gold.columns, "request_id")


# DuckDB statements of the same results over the input tables, used to test the jobs above.
RUN_DATE_CHECK_SQL = """
with parsed as (
    select request_id,
           case when regexp_full_match(run_date_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     and split_part(run_date_arg, '-', 1) <> '0000'
                then try_strptime(split_part(run_date_arg, '-', 1) || '-'
                                  || lpad(split_part(run_date_arg, '-', 2), 2, '0') || '-'
                                  || lpad(split_part(run_date_arg, '-', 3), 2, '0'), '%Y-%m-%d')::date
           end as run_date
    from run_requests
)
select request_id, run_date is not null as valid, run_date,
       strftime(run_date, '%Y') as year, strftime(run_date, '%m') as month, strftime(run_date, '%d') as day
from parsed
"""

RUN_REQUEST_PLAN_SQL = f"""
with checked as ({RUN_DATE_CHECK_SQL}),
valid as (
    select c.run_date, r.target, r.requested_at
    from checked c join run_requests r using (request_id)
    where c.valid
)
select run_date,
       count(*)::bigint as requests,
       bool_or(target in ('silver', 'all')) as needs_silver,
       bool_or(target in ('silver', 'gold', 'all')) as needs_gold,
       max(requested_at) as last_requested_at
from valid
group by run_date
"""

RUN_REQUEST_PRECHECK_SQL = f"""
with checked as ({RUN_DATE_CHECK_SQL}),
objects as (select year, month, day, count(*)::bigint as n from snapshot_files group by all)
select c.request_id, c.run_date, r.target,
       case when not c.valid then 'invalid_date' when coalesce(o.n, 0) = 0 then 'no_input' else 'ready' end as outcome,
       case when c.valid then coalesce(o.n, 0) else 0 end::bigint as objects
from checked c
join run_requests r using (request_id)
left join objects o on o.year = c.year and o.month = c.month and o.day = c.day
"""
