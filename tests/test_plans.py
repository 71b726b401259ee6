"""Plan shapes that matter at scale: map-side reduction, pruning, no pairwise joins."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from barlake import entrypoints as q
from barlake.operators import generator
from barlake.schemas import BRONZE_FIELDS, DAY_COLS
from barlake.sources import landing
from barlake.sources.lake import read_silver, write_silver


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_limits_each_task_before_the_shuffle(spark, small):
    text = plan(q.silver_of(q.Tables(spark, small)))
    head = text.split("\n\n")[0]
    # One group limit runs before the exchange (map side) and one after it.
    assert head.count("WindowGroupLimit") == 2
    assert head.index("Exchange") < head.rindex("WindowGroupLimit")
    assert "PushedFilters: [IsNotNull(layout), Not(EqualTo(layout,text))" in text


def test_gold_aggregates_with_partial_hash_aggregation(spark, small):
    text = plan(q.gold_in_memory(spark, small)).split("\n\n")[0]
    assert text.count("HashAggregate") == 2 and "SortAggregate" not in text


def test_silver_day_reads_prune_partitions(spark, small, scratch_dir):
    root = f"{scratch_dir}/silver"
    write_silver(q.silver_of(q.Tables(spark, small)), root)
    df = read_silver(spark, root).where((F.col("year") == "2025") & (F.col("month") == "10") & (F.col("day") == "21"))
    text = plan(df.select("asset", "price"))
    assert "PartitionFilters: [isnotnull(year" in text and "ReadSchema: struct<asset:string,price:double>" in text


def test_pairwise_jobs_never_build_all_pairs_with_joins(spark, small):
    text = plan(q.return_correlation(spark, small))
    assert "FlatMapGroupsInPandas" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert bad not in text


def test_slot_days_are_spread_before_they_are_expanded(spark):
    slots = spark.range(40).selectExpr("id as slot_id", "concat('T', id) as asset_ticker", "'alt' as tier", "date'2025-01-01' as listed_on", "cast(null as date) as delisted_on")
    walk = generator.compound_prices(generator.seeded_draws(generator.minute_grid(slots, "2025-09-01", "2025-10-30"), 1))
    sizes = [r["count"] for r in walk.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40 * 60 * 1440 and max(sizes) < 2 * generator.SLOT_DAYS_PER_TASK * 1440


def test_joins_on_bronze_objects_do_not_read_the_path_again(spark, scratch_dir):
    day = spark.sql("select '2025' year, '09' month, '01' day, 'a/b+c %.json' object")
    bars = day.selectExpr("*", "'2025-09-01 00:00:00' timestamp", "'X' asset_ticker", *[f"1D {c}" for c in BRONZE_FIELDS[2:7]], "1L engine_metadata_load_id")
    landing.land_records(bars, scratch_dir)
    joined = landing.read_bronze(spark, scratch_dir).join(day, [*DAY_COLS, landing.OBJECT_COL])
    assert joined.count() == 1
    assert "isnotnull(coalesce" not in plan(joined).lower() and "isnotnull(split" not in plan(joined).lower()
    assert not any(landing.read_bronze(spark, scratch_dir).schema[c].nullable for c in [*DAY_COLS, landing.OBJECT_COL])


def test_filled_minutes_are_never_sorted(spark, small):
    head = plan(q.forward_fill_minutes(spark, small)).split("\n\n")[0]
    # Plans list the last step first: the minutes are filled in after the only sort of a group's bars.
    assert head.index("Generate") < head.index("Window") and head[: head.index("Generate")].count("Sort") == 0
